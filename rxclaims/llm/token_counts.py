"""Exact token counts with a whole-token shortcut.

Most words of a text are single tokens. ``whole_tokens`` proves once, for every string of the
vocabulary, whether the tokenizer splits it off as one pre-token and encodes it as one token.
Counting then looks pre-tokens up in that set, one token each, and runs merges only for the
rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from rxclaims.llm.pretokens import Pretokenizer, PretokenCache, per_process
from rxclaims.llm.texts import texts_of


def whole_tokens(spec: str) -> frozenset[str]:
    """The vocabulary strings that are one pre-token and encode alone as exactly one token."""
    splitter = Pretokenizer(spec)
    tokenizer = splitter.plain
    strings = {tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size())}
    strings = [s for s in strings if s and "�" not in s and splitter.split(s) == [s]]
    return frozenset(s for s in strings if len(splitter.merged(s)) == 1)


class TokenCounter(Pretokenizer):
    """Counts tokens of whole texts: 1 for a proven pre-token, merges for any other."""

    def __init__(self, spec: str, whole: frozenset[str]):
        super().__init__(spec)
        self.cost = PretokenCache(self._merged, dict.fromkeys(whole, 1))

    def _merged(self, piece: str) -> int:
        return len(self.merged(piece))

    def count(self, text: str) -> int:
        total = 0
        for part, special in self.segments(text):
            if special is not None:
                total += 1
            elif (pieces := self.split(part)) is None:
                total += len(self.tokenizer.encode(part, add_special_tokens=False).ids)
            else:
                total += sum(map(self.cost.__getitem__, pieces))
        return total


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 1024) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer_json`` is the content of a tokenizers-library file. No special tokens are added;
    special strings inside a text count as the one token that the library makes of them. A null
    text counts as empty: 0 bytes, 0 tokens. Repeated rows are counted each; other columns are
    ignored. Texts are never cut, and no row is moved between tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, whole_tokens(tokenizer_json)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = per_process(TokenCounter, *shared.value)
        for ids, texts in texts_of(batches):
            n = [counter.count(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(n, pa.int64()), pa.array([x > limit for x in n], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
