"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Both tokenizers cut a text's bytes into tokens. Tokens that overlap are linked, and the corpus tells
how many documents hold each linked pair, so that embeddings or vocabularies can be carried over.

Very long documents are cut into byte ranges, each tokenizer at a place of its own where its tokens
surely end. The ranges are coded in tasks of their own, and their fragments combined in a tree
(:mod:`rxclaims.llm.token_fragments`).
"""

from __future__ import annotations

import hashlib
import pickle
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rxclaims.llm.pretokens import TokenIds, per_process
from rxclaims.llm.texts import ROWS_AT_ONCE
from rxclaims.llm.token_fragments import NO_GROUPS, Fragment, Groups, Tokens, Vocabularies
from rxclaims.session import fresh_folder

LONG = 1 << 17  # characters from which on a document is cut, and of each of its ranges
FAN = 8  # neighbouring fragments that one task combines
CODED_AT_ONCE = 50  # texts whose piece ids are held together; few enough for a processor's cache
BROADCAST_PAIRS = 500_000  # most pairs whose counts are sent to every task

# Places where no token reaches across: before white space that follows on a word. Only a plain space
# ends a piece for sure, and only if something comes behind it.
FIRST_SEAM = re.compile(r"(?<=\S)\s")
SECOND_SEAM = re.compile("(?<=[^\\s▁]) (?=.)", re.DOTALL)

ALIGNED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, pairs array<long>, times array<int>"
)


class Aligner(Vocabularies):
    """Codes texts with a byte-level tokenizer file and a SentencePiece model."""

    def __init__(self, files: tuple[str, bytes]):
        spec, model = files
        self.byte_level = TokenIds(spec)
        # Special strings inside texts are plain text.
        self.byte_level.specials = {}
        self.byte_level.tokenizer.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_proto=model)
        entries = self.byte_level.tokenizer.get_vocab(with_added_tokens=True)
        super().__init__(max(entries.values()) + 1, self.pieces.get_piece_size())
        self.first_sizes = np.zeros(self.first, np.int64)
        for entry, i in entries.items():
            self.first_sizes[i] = len(entry)  # one character for each byte
        names = [self.pieces.id_to_piece(i) for i in range(self.second)]
        self.second_sizes = np.array([1 if self.pieces.is_byte(i) else len(p.replace("▁", " ").encode()) for i, p in enumerate(names)])

    def tokens(self, first: str, first_at: int, second: str, pieces: list[int], second_at: int) -> tuple[Tokens, Tokens, bool]:
        """The tokens of two ranges of a text, both with a space in front, that begin at the given bytes, and
        whether they give back the text. ``pieces`` are the ids of the second range."""
        a = np.frombuffer(self.byte_level.encode(first), "<u4").astype(np.int64)
        b = np.array(pieces, np.int64)
        ends = first_at + np.cumsum(self.first_sizes[a]), second_at + np.cumsum(self.second_sizes[b])
        intact = all(int(e[-1]) - at == len(t.encode()) if len(e) else not t for e, at, t in zip(ends, (first_at, second_at), (first, second)))
        return Tokens(a, ends[0]), Tokens(b, ends[1]), intact

    def coded(self, first: str, first_at: int, second: str, second_at: int) -> Fragment:
        """The fragment of two ranges of a text."""
        a, b, intact = self.tokens(first, first_at, second, self.pieces.encode(second[1:]) if second else [], second_at)
        fragment = self.fragment(a, b)
        fragment.intact = intact
        return fragment

    def aligned(self, texts: list[str | None]) -> Iterator[Groups]:
        """The groups of whole texts."""
        for at in range(0, len(texts), CODED_AT_ONCE):
            some = [t or "" for t in texts[at : at + CODED_AT_ONCE]]
            for text, pieces in zip(some, self.pieces.encode(some, num_threads=1)):
                text = f" {text}" if text else ""
                a, b, intact = self.tokens(text, 0, text, pieces, 0)
                yield self.close(a, b, 0) if intact else NO_GROUPS


def _rows(rows: list[tuple[int, int | None, Groups]], keep_groups: bool) -> pa.RecordBatch:
    columns = [
        [r[0] for r in rows], [r[1] for r in rows], *([getattr(r[2], n) for r in rows] for n in ("n_a", "n_b", "n_groups", "n_links")),
        [hashlib.sha256(r[2].text.encode()).hexdigest() if r[2].text else "" for r in rows], [r[2].text if keep_groups else None for r in rows],
        [r[2].pairs for r in rows], [r[2].times for r in rows],
    ]
    kinds = [pa.int64()] * 6 + [pa.string()] * 2 + [pa.list_(pa.int64()), pa.list_(pa.int32())]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in ALIGNED.split(", ")])


def ranges(text: str, size: int) -> Iterator[tuple[str, int, str, int]]:
    """A text cut in order into ranges of about ``size`` characters for each tokenizer, with the bytes
    where they begin. Where a tokenizer finds no place to cut, its range goes on."""
    at, begun = [0, 0], [0, 0]
    for end in range(size, len(text) + size, size):
        parts = []
        for k, seam in enumerate((FIRST_SEAM, SECOND_SEAM)):
            found = seam.search(text, max(end, at[k])) if end < len(text) else None
            cut = at[k] if at[k] > end else found.start() if found else len(text)
            parts += [text[at[k] : cut], begun[k]]
            begun[k] += len(parts[-2].encode())
            at[k] = cut
        yield tuple(parts)


def align_tokens(docs: DataFrame, spec: str, model: bytes, keep_groups: bool = True) -> DataFrame:
    """One row per document with the columns of :data:`ALIGNED`.

    ``spec`` is the content of a byte-level tokenizer file, which codes a space and the text, and ``model`` that
    of a SentencePiece model that puts a space in front itself. ``groups`` are the smallest runs of bytes in
    which tokens of both end together, as ids: ``a1,a2|b1;a3|b2,b3``. ``pairs`` are the distinct linked
    pairs as a * (size of the second vocabulary) + b, and ``times`` how often each occurs. Null and
    empty texts, and texts that their tokens do not give back, have no tokens. Repeated rows give a row
    each; ``row`` tells them apart.
    """
    shared = docs.sparkSession.sparkContext.broadcast((spec, model))
    own = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    is_long = F.coalesce(F.length("text") > LONG, F.lit(False))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = per_process(Aligner, shared.value)
        for whole in batches:
            for batch in (whole.slice(at, ROWS_AT_ONCE) for at in range(0, whole.num_rows, ROWS_AT_ONCE)):
                rows = zip(batch["row"].to_pylist(), batch["doc_id"].to_pylist(), aligner.aligned(batch["text"].to_pylist()))
                yield _rows(list(rows), keep_groups)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "text"))):
                for part, (a, a_at, b, b_at) in enumerate(ranges(f" {text}", LONG)):
                    yield pa.RecordBatch.from_pylist([{"row": -1 - row, "doc_id": doc_id, "part": part, "a": a, "a_at": a_at, "b": b, "b_at": b_at}], cut_schema)

    cut_schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64()), ("a", pa.string()), ("a_at", pa.int64()), ("b", pa.string()), ("b_at", pa.int64())])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = per_process(Aligner, shared.value)
        for batch in batches:
            for r in batch.to_pylist():
                fragment = pickle.dumps(aligner.coded(r["a"], r["a_at"], r["b"], r["b_at"]))
                yield pa.RecordBatch.from_pylist([{"row": r["row"], "doc_id": r["doc_id"], "part": r["part"], "fragment": fragment}])

    def combined(table: pa.Table) -> pa.Table:
        aligner = per_process(Aligner, shared.value)
        rows = table.sort_by("part").to_pylist()
        fragment = pickle.loads(rows[0]["fragment"])
        for r in rows[1:]:
            fragment = aligner.combine(fragment, pickle.loads(r["fragment"]))
        return pa.Table.from_pylist([{**rows[0], "part": rows[0]["part"] // FAN, "fragment": pickle.dumps(fragment)}], table.schema)

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = per_process(Aligner, shared.value)
        for batch in batches:
            for r in batch.to_pylist():
                yield _rows([(r["row"], r["doc_id"], aligner.whole(pickle.loads(r["fragment"])))], keep_groups)

    parts = "row long, doc_id long, part long, fragment binary"
    long = own.where(is_long)
    longest = long.agg(F.max(F.length("text"))).first()[0] or 0
    # Every range in a task of its own choosing, however few documents hold them.
    fragments = long.mapInArrow(cut, "row long, doc_id long, part long, a string, a_at long, b string, b_at long").repartition("row", "part").mapInArrow(coded, parts)
    reach = -(-(longest + 1) // LONG)
    while reach > 1:
        fragments = fragments.groupBy("row", F.expr(f"part div {FAN}")).applyInArrow(combined, parts)
        reach = -(-reach // FAN)
    return own.where(~is_long).mapInArrow(aligned, ALIGNED).union(fragments.mapInArrow(finished, ALIGNED))


def pair_counts(aligned: DataFrame, second: int) -> DataFrame:
    """``pair, docs, best``: in how many documents each linked pair occurs, and whether no other pair of its
    first token occurs in more. ``second`` is the size of the second vocabulary."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs")).withColumn("a", F.expr(f"pair div {second}"))
    # One row for each token of a vocabulary.
    most = F.broadcast(counts.groupBy("a").agg(F.max("docs").alias("most")))
    return counts.join(most, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def score_alignment(docs: DataFrame, spec: str, model: bytes) -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    ``n_best`` counts the document's links whose pair is one of the most common ones of its first token in the
    corpus, and ``count_sum`` adds up in how many documents the pair of each link occurs. Without tokens all
    are 0 and the digest is empty; see :func:`align_tokens`.
    """
    spark = docs.sparkSession
    path = fresh_folder(spark, "aligned-tokens")
    align_tokens(docs, spec, model, keep_groups=False).write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    counts = pair_counts(aligned, SentencePieceProcessor(model_proto=model).get_piece_size()).checkpoint()

    # The most common pairs make up nearly all links. Their counts go to every task, at most so many; the links
    # of all other pairs are shuffled.
    sizes = counts.groupBy(F.floor(F.log2("docs")).cast("int").alias("power")).count().sort(F.desc("power")).collect()
    common, least = 0, 1 << 62
    for r in sizes:
        common += r["count"]
        if common > BROADCAST_PAIRS:
            break
        least = 1 << r["power"]
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    known = links.join(F.broadcast(counts.where(F.col("docs") >= least)), "pair", "left")
    # Links with a known count share a key of their document's own, which no pair has.
    rare = F.when(F.col("docs").isNull(), F.col("pair")).otherwise(-1 - F.abs("row"))
    totals = [F.sum(F.col("times") * F.col("docs")).alias("sum"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum("times").alias("times")]
    sums = known.groupBy("row", rare.alias("key")).agg(*totals)
    others = counts.where(F.col("docs") < least).withColumnRenamed("pair", "key")
    rest = sums.join(others, "key", "left").groupBy("row").agg(
        F.sum(F.coalesce("sum", F.col("times") * F.col("docs"))).alias("count_sum"), F.sum(F.coalesce("n_best", F.when(F.col("best"), F.col("times")))).alias("n_best")
    )
    zero = F.lit(0).cast("long")
    return aligned.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256"
    )
