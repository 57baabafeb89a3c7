"""Small tables that the tests of the training-data operators build."""

from __future__ import annotations

import os
from pathlib import Path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, block string, kind string"
# Made up for the tests: odd spacing, letters outside Latin, special strings, long runs.
TEXTS = [
    None, "", " ", "word", "Two words", "the cat sat on the mat. " * 30, "the cat sat on the mat. " * 30,
    "a<|endoftext|>b <|startoftext|> c", "Σας ΣΑΣ é é naïve  \n\n x\t", "don't I'LL 12345 ²³ 🙂🙂 漢字 ١٢٣",
    " " * 70 + "x" + " " * 15, "▁a ▁▁b\x00\x1c", "x" * 30_000, "no end " * 9_000,
]


def documents(spark, texts=TEXTS, first=0):
    """A documents table whose further columns have names that operators use inside."""
    rows = [(first + i, t, "en", None, None if t is None else len(t), "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)
