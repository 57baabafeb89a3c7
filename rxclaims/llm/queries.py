"""The training-data operators over a folder of tables.

Each function takes the session and the folder; tokenizer files are read from the folder that
the environment variable TOKENIZER_DIR names on the driver.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxclaims.llm.embedding_dedup import embedding_components
from rxclaims.llm.license_scan import scan_licenses
from rxclaims.llm.page_text import extract_text
from rxclaims.llm.personal_data import find_personal_data
from rxclaims.llm.piece_codec import encode_pieces
from rxclaims.llm.quality import score_quality
from rxclaims.llm.sequence_packing import pack_sequences
from rxclaims.llm.simhash import simhash_components
from rxclaims.llm.spellings import count_words, group_spellings
from rxclaims.llm.texts import read_table
from rxclaims.llm.token_alignment import score_alignment
from rxclaims.llm.token_counts import count_tokens
from rxclaims.llm.topk_search import top_inner_products
from rxclaims.llm.window_packing import pack_windows


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that are linked at a cosine of 0.95 or more."""
    return embedding_components(read_table(spark, folder, "embeddings"), cosine=0.95)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    return top_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(read_table(spark, folder, "documents")).drop("spans")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact tokens of every document, and whether they exceed a context of 1,024."""
    spec = tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8")
    return count_tokens(read_table(spark, folder, "documents"), spec, limit=1024)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids in binary rows of 2,048, filled by best-fit decreasing."""
    spec = tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8")
    return pack_sequences(read_table(spark, folder, "documents"), spec, end_id=50256, width=2048)


def document_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    return encode_pieces(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model").read_bytes())


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of at most 4,096, in reading order."""
    spec = tokenizer_file("word_bpe_49k.json").read_text(encoding="utf-8")
    return pack_windows(read_table(spark, folder, "documents"), spec, end_id=2, width=4096, with_ids=False)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked at 3 or fewer differing bits."""
    return simhash_components(read_table(spark, folder, "documents"), shingle=3, radius=3)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by fixed formats and by contexts learned from them."""
    return find_personal_data(read_table(spark, folder, "documents"))


def keep_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Which labelled documents are worth keeping: of good quality and not toxic."""
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    return read_table(spark, folder, "labels").select("doc_id", good.alias("keep"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The co-trained classifier's score of every document, and whether it is kept."""
    scored = score_quality(read_table(spark, folder, "documents"), keep_labels(spark, folder))
    return scored.select("doc_id", "quality_score", "quality_keep")


def word_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent words with the usual spelling of each, where about one word in 199 has a planted slip."""
    return group_spellings(count_words(read_table(spark, folder, "documents"), every=199), shortest=6, least=5, ratio=5)


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document's byte-level tokens and SentencePiece pieces match, measured by the corpus."""
    spec = tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8")
    return score_alignment(read_table(spark, folder, "documents"), spec, tokenizer_file("piece_bpe_32k.model").read_bytes())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without menus, notices, adverts, comments and the like."""
    return extract_text(read_table(spark, folder, "pages"))
