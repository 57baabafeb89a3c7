"""Every operator on documents takes an empty table, and treats repeated rows as rows of their own."""

from __future__ import annotations

import pytest
from helpers import documents, tokenizer_file

from rxclaims.llm.license_scan import scan_licenses
from rxclaims.llm.personal_data import find_personal_data, mask_personal_data
from rxclaims.llm.piece_codec import encode_pieces
from rxclaims.llm.quality import score_quality
from rxclaims.llm.sequence_packing import pack_sequences
from rxclaims.llm.simhash import simhash_components, without_near_copies
from rxclaims.llm.window_packing import pack_windows


def spec(name):
    return tokenizer_file(name).read_text(encoding="utf-8")


def no_labels(docs):
    return docs.sparkSession.createDataFrame([], "doc_id long, keep boolean")


ROW_BY_ROW = {
    "licenses": scan_licenses,
    "pieces": lambda docs: encode_pieces(docs, tokenizer_file("piece_bpe_32k.model").read_bytes()),
    "fingerprints": simhash_components,
    "personal data": find_personal_data,
    "masking": mask_personal_data,
    "quality": lambda docs: score_quality(docs, no_labels(docs)),
    "windows": lambda docs: pack_windows(docs, spec("word_bpe_49k.json"), end_id=2, width=64).where("start = 0"),
}
OTHERS = {"sequences": lambda docs: pack_sequences(docs, spec("byte_bpe_50k.json"), end_id=50256, width=64), "copies": without_near_copies}


@pytest.mark.parametrize("name", [*ROW_BY_ROW, *OTHERS])
def test_empty_table(spark, name):
    assert (ROW_BY_ROW | OTHERS)[name](documents(spark).where("false")).count() == 0


@pytest.mark.parametrize("name", ROW_BY_ROW)
def test_repeated_rows(spark, name):
    docs = documents(spark, ["one two three", None, "", "under the MIT license, a@b.example"])
    assert ROW_BY_ROW[name](docs.union(docs)).count() == 8
