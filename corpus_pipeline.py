"""From raw documents to packed training sequences.

The stages run in order, each on all that its predecessor kept: documents of poor quality or with
toxic language go, one document of each group of near copies stays, personal data is masked, and
the rest is packed into sequences of token ids. Between stages the documents are written to the
session's shared folder and read again, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxclaims.llm.personal_data import mask_personal_data
from rxclaims.llm.quality import score_quality
from rxclaims.llm.queries import keep_labels, tokenizer_file
from rxclaims.llm.simhash import without_near_copies
from rxclaims.llm.texts import read_table
from rxclaims.llm.window_packing import pack_windows
from rxclaims.session import fresh_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier, fitted on the labelled ones, accepts."""
    return score_quality(docs, keep_labels(spark, sf_dir)).where("quality_keep").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without near copies of a document with a smaller id."""
    return without_near_copies(docs, shingle=3, radius=3)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with addresses and numbers of people replaced by their kinds."""
    return mask_personal_data(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, piece by piece, in sequences of at most 4,096."""
    spec = tokenizer_file("word_bpe_49k.json").read_text(encoding="utf-8")
    return pack_windows(docs, spec, end_id=2, width=4096)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", drop_near_copies),
    ("personal data", mask_identifiers),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns what the last one wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
