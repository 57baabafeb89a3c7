"""Groups words with their spelling variants by walking a trie that lies in a Spark table.

Words of a corpus that differ in one character are mostly slips and variants of the frequent one. To
find all such pairs without comparing words with each other, the words form a trie whose edges
are rows of a table. States ``(word, edited text, position, node)`` are joined with the edges
level by level: a state that finds no edge is gone, and one that ends at a word's last node is a
neighbour.

Every edit lies in the second half of the word or of its reversal, so the trie is entered at half
a word's length, in both directions. There it branches little, and no node is shared by a large
part of all words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxclaims.llm.texts import texts_of
from rxclaims.session import checkpoint_root

RUN = re.compile("[A-Za-zÀ-ÿ]+")
COUNTED_AT_ONCE = 200_000  # words that a task counts before it passes them on


def damaged(doc_id: int | None, word: str, every: int) -> str:
    """``word``, or what a reproducible typing slip makes of it in one of ``every`` documents."""
    code = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
    at = code % len(word)
    return word if code % every else word[:at] + word[at + 1 :]


def count_words(docs: DataFrame, every: int | None = None) -> DataFrame:
    """``word, n``: the runs of letters of all texts, A-Z in lower case, with their occurrences.

    With ``every``, about one in so many words of a document loses a letter; see :func:`damaged`.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for ids, texts in texts_of(batches):
            for doc_id, text in zip(ids.to_pylist(), texts):
                # Lower-casing bytes leaves letters outside A-Z as they are.
                own = Counter(RUN.findall(text.encode().lower().decode()))
                if every:
                    for word, n in own.items():
                        counts[damaged(doc_id, word, every)] += n
                else:
                    counts.update(own)
            if len(counts) >= COUNTED_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
                counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return docs.select("doc_id", "text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _prefixes(shortest: int):
    """Every prefix of at least ``shortest`` characters as a node, with the character behind it."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
                node = xxhash.xxh64(text[:shortest].encode())
                for depth in range(shortest, len(text)):
                    rows.append((key, depth, node.intdigest() - (1 << 63), text[depth]))
                    node.update(text[depth].encode())
                rows.append((key, len(text), node.intdigest() - (1 << 63), ""))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], ["key", "depth", "node", "following"])

    return listed


def _part(text: str, start: Column, length: Column | None = None) -> Column:
    """The characters of a column from the 0-based ``start``; up to the end without a ``length``."""
    return F.substring(text, start + 1, F.length(text) if length is None else length)


def _walk(texts: DataFrame, shortest: int) -> DataFrame:
    """``text, near``: texts and those of them that one edit in the second half turns them into.

    A replaced character only by a larger one, and no added ones: the other text finds the pair then.
    ``shortest`` is half the length of the shortest text.
    """
    keyed = texts.select("text", F.xxhash64("text").alias("key"))
    prefixes = keyed.select("key", "text").mapInArrow(_prefixes(shortest), "key long, depth int, node long, following string")
    # Prefixes that one single way leads out of are no nodes, so an edge may hold many characters.
    nodes = prefixes.groupBy("node").agg(F.min("following").alias("low"), F.max("following").alias("high")).where("low < high or low = ''")
    steps = prefixes.join(nodes.select("node", F.expr("low = ''").alias("whole")), "node")
    paths = steps.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("depth", "node", "whole"))).alias("path"))
    paths = keyed.join(paths, "key").select("text", "path").checkpoint()

    along = paths.select("text", F.explode(F.arrays_zip(F.expr("slice(path, 1, size(path) - 1)").alias("a"), F.expr("slice(path, 2, size(path))").alias("b"))).alias("e"))
    edges = along.select(
        F.col("e.a.node").alias("node"), _part("text", F.col("e.a.depth"), F.col("e.b.depth") - F.col("e.a.depth")).alias("label"),
        F.col("e.b.node").alias("child"), F.col("e.b.whole").alias("whole"),
    ).distinct().checkpoint()

    # First step: leave the own path at a node, by another character or by leaving the own one out.
    at = paths.select("text", F.explode("path").alias("p")).select("text", F.col("p.depth").alias("depth"), F.col("p.node").alias("node"), "p.whole")
    at = at.where("depth >= floor(length(text) / 2) and depth < length(text)")
    depth, label = F.col("depth"), F.col("label")
    size, own = F.length("label"), _part("text", F.col("depth"), F.lit(1))
    replaced = (label > own) & (_part("label", F.lit(1)) == _part("text", depth + 1, size - 1)) & (F.substring("label", 1, 1) != own)
    dropped = (F.substring("label", 1, 1) != own) & (label == _part("text", depth + 1, size))
    before = F.substring("text", F.lit(1), depth)
    moved = at.drop("whole").join(edges, "node").select("text", "child", "whole", F.inline(F.array_compact(F.array(
        F.when(replaced, F.struct(F.concat(before, F.substring("label", 1, 1), _part("text", depth + 1)).alias("near"), (depth + size).alias("place"))),
        F.when(dropped, F.struct(F.concat(before, _part("text", depth + 1)).alias("near"), (depth + size).alias("place"))),
    ))))
    shorter = at.where("whole and depth = length(text) - 1").select("text", before.alias("near"))
    frontier = moved.checkpoint()
    found = [shorter]
    while frontier.limit(1).count():
        found.append(frontier.where("whole and place = length(near)").select("text", "near"))
        ahead = frontier.where("place < length(near)").select("text", "near", "place", F.col("child").alias("node"), _part("near", F.col("place"), F.lit(1)).alias("first"))
        steps = edges.withColumn("first", F.substring("label", 1, 1))
        frontier = ahead.join(steps, ["node", "first"]).where(F.col("label") == _part("near", F.col("place"), F.length("label"))).select(
            "text", "child", "whole", "near", (F.col("place") + F.length("label")).alias("place")
        ).checkpoint()
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def near_words(words: DataFrame, shortest: int = 6) -> DataFrame:
    """``word, near``: all pairs of the distinct ``words`` that one inserted, deleted or replaced
    character tells apart, in both directions. Words need ``shortest`` characters or more, 2 at least."""
    checkpoint_root(words.sparkSession)
    words = words.select(F.col("word").alias("text"))
    half = shortest // 2
    back = _walk(words.select(F.reverse("text").alias("text")), half)
    pairs = _walk(words, half).union(back.select(F.reverse("text"), F.reverse("near")))
    return pairs.union(pairs.select("near", "text")).distinct().toDF("word", "near")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of ``word, form`` ends. Chains have no loops. Each pass doubles
    the steps that a word has gone."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if not roots.where("moved").limit(1).count():
            return roots.drop("moved")
        roots = roots.drop("moved")


def group_spellings(counts: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """One row per word of at least ``shortest`` characters and ``least`` occurrences: ``word, form,
    root, n, n_near, form_n``.

    ``counts`` has distinct words with their ``n``; rows with a null are left out. ``n_near`` counts the
    words at one edit. The most frequent of these (ties: the smallest) is the word's ``form`` if
    it occurs ``ratio`` times as often. ``root`` is where following the forms ends, the word itself if it
    has none.
    """
    checkpoint_root(counts.sparkSession)
    words = counts.where((F.length("word") >= shortest) & (F.col("n") >= least)).select("word", "n").checkpoint()
    near = near_words(words, shortest).join(words.toDF("near", "near_n"), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    chosen = -F.col("best.rank") >= ratio * F.col("n")
    formed = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, F.col("best.near")).alias("form"), F.when(chosen, -F.col("best.rank")).alias("form_n")
    ).checkpoint()
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
