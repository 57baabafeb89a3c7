"""Personal data by fixed formats, extended by contexts learned from the corpus.

Addresses and numbers that match a strict format are the seeds. The word before a seed is its
lexical pattern. Spark joins patterns and instances into a graph and scores both in turn: a
pattern is as good as the instances behind it, an instance as good as its best pattern.
Identifiers that no format matches, but that stand behind a word used almost only before one kind
of personal data, are then reported too, however many they are: only what cannot be of that kind
speaks against such a word. Where a word mostly stands before ordinary text, unknown identifiers
behind it count against it as well.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxclaims.llm.texts import ROWS_AT_ONCE, texts_of
from rxclaims.session import checkpoint_root

KINDS = ["email", "ip", "card", "phone"]

# A look-behind lets a match begin only where its run of characters begins, which is where the
# leftmost match begins anyway; long runs then cost no more than their length.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_AT_RUN = re.compile(r"(?<![A-Za-z0-9._%+-])" + EMAIL.pattern)
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Tokens that may be identifiers hold an at sign or a digit.
CANDIDATE = re.compile(r"(?<!\S)(?=[^\s@]*[@0-9])\S+")
LEAST_DIGITS = 5  # of a number that may be an identifier
WHOLE = 7  # digits of a token that can be a number on its own, rather than a group of one
SLOTS = 1 << 20  # marks for telling words, a table of fixed size
LEAST_INSTANCES = 10  # different instances that must support a pattern
NUMBER, ADDRESS, OTHER = -1, -2, -3  # identifier-like tokens that no format matches
CONFIDENT = 0.9


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything that a format matches, by kind and place."""
    spans = []
    if "@" in text:
        at = 0
        while m := EMAIL.match(text, at) or EMAIL_AT_RUN.search(text, at):
            spans.append((0, *m.span()))
            at = m.end()
    if "." in text:
        spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((2, *m.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def word_before(text: str, start: int) -> str:
    """The last word before a place, or the part of its own word before it, in lower case."""
    size = 64
    while True:
        part = text[max(0, start - size) : start]
        words = part.split()
        if size >= start or len(words) > 1 or (words and part[0].isspace()):
            return words[-1].lower() if words else ""
        size *= 8


def candidates(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int, str, str]]:
    """(kind, start, end, word before, instance) of seeds and of other identifier-like tokens.

    Groups of digits with single spaces between them, such as ``(555) 123 4567``, are one number.
    """
    taken = sorted((start, end) for _, start, end in spans)
    found = list(spans)
    numbers = []  # start, end and digits
    k, follows = 0, -1  # where the next group of the last number would begin
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if k < len(taken) and taken[k][0] < end:
            continue
        token = m[0].rstrip(".,;:!?)\"'")
        digits = sum(map(token.count, "0123456789"))
        if "@" in token[1:-1]:
            found.append((ADDRESS, start, start + len(token)))
        elif any(map(str.isalpha, token)):
            if digits >= LEAST_DIGITS:
                found.append((OTHER, start, start + len(token)))
        elif digits:
            if start == follows and text[start - 1] in " \xa0" and (digits < WHOLE or numbers[-1][2] < LEAST_DIGITS):
                numbers[-1][1:] = start + len(token), numbers[-1][2] + digits
            else:
                numbers.append([start, start + len(token), digits])
                depth = 0
            depth += m[0].count("(") - m[0].count(")")
            ends = digits >= WHOLE or depth < 0 or m[0][len(token) :] not in ("", ")")
            follows = -1 if ends else end + 1
    found += [(NUMBER, start, end) for start, end, digits in numbers if digits >= LEAST_DIGITS]
    out = []
    for kind, start, end in found:
        before = word_before(text, start)
        if before or kind >= 0:
            out.append((kind, start, end, before, hashlib.md5(text[start:end].encode()).hexdigest()))
    return out


def as_text(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


class Marked(dict):
    """Whether a word's slot is marked, for words seen before; bounded in size."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks

    def __missing__(self, word: str) -> bool:
        if len(self) >= 500_000:
            self.clear()
        self[word] = found = bool(self.marks[zlib.crc32(word.encode()) % SLOTS])
        return found


def plain_followers(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``word, plain``: before how many different tokens that are no identifiers each of ``words`` stands.

    The tasks get a table of fixed size that marks the words by a hash. What else it lets through is dropped
    by the join with ``words``.
    """
    slots = [r[0] for r in words.select((F.crc32(F.encode("word", "utf-8")) % SLOTS).alias("slot")).distinct().collect()]
    marks = np.zeros(SLOTS, bool)
    marks[slots] = True
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = Marked(shared.value)
        for _, texts in texts_of(batches):
            found = set()
            for text in texts:
                tokens = text.lower().split()
                if not any(map(marked.__getitem__, tokens)):
                    continue
                starts = sorted(c[1] for c in candidates(text, base_spans(text)))
                word = ""
                for m in re.finditer(r"\S+", text):
                    token = m[0].lower()
                    if word and marked[word]:
                        k = bisect_left(starts, m.start())
                        if k == len(starts) or starts[k] >= m.end():
                            found.add((word, hashlib.md5(token.encode()).hexdigest()))
                    word = token
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.string()) for k in (0, 1)], ["word", "follower"])

    followers = docs.select("doc_id", "text").mapInArrow(pairs, "word string, follower string").distinct()
    return followers.join(words.select("word"), "word", "left_semi").groupBy("word").agg(F.count("*").alias("plain"))


def learned_spans(scanned: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id, content, extra``: the spans of identifiers that only the words before them give away.

    ``scanned`` holds the candidates of each of the ``docs``. Repeated documents count once.
    """
    places = scanned.select("doc_id", "content", F.explode("found").alias("f")).select("doc_id", "content", "f.*").where("word <> ''")
    graph = places.select("word", "instance", "kind").distinct().checkpoint()
    size = graph.groupBy("word").agg(
        F.count("*").alias("size"), *(F.count_if(F.col("kind") == k).alias(c) for c, k in (("numbers", NUMBER), ("addresses", ADDRESS))),
        F.greatest(*(F.count_if(F.expr(f"kind = {k} or kind = {NUMBER if k else ADDRESS}")) for k in range(len(KINDS)))).alias("fitting"),
    )
    # Only words with something to reveal that nothing else already rules out.
    open_words = size.where(f"numbers + addresses > 0 and fitting >= {LEAST_INSTANCES} and fitting >= {CONFIDENT} * size").checkpoint()
    plain = plain_followers(docs if open_words.limit(1).count() else docs.limit(0), open_words)
    # The share of ordinary text behind a word is the weight of unknown identifiers against it.
    size = open_words.join(plain, "word", "left").withColumn("doubt", F.expr("coalesce(plain, 0) / (coalesce(plain, 0) + size)")).checkpoint()
    known = graph.where("kind >= 0").select("instance", F.col("kind").alias("learned")).distinct().withColumn("score", F.lit(1.0))
    before, count = -1, 0
    while count > before:
        patterns = (
            graph.join(known, "instance").where(f"kind = learned or {ALIKE}").groupBy("word", "learned")
            .agg(F.sum("score").alias("gained"), F.count("*").alias("support"), F.count_if(F.col("kind") < 0).alias("revealed"))
            .where(F.col("support") >= LEAST_INSTANCES).join(size, "word")
            .withColumn("unknown", F.expr("if(learned = 0, addresses, numbers) - revealed"))
            .select("word", "learned", F.expr("gained / (size - unknown * (1 - doubt))").alias("score"))
            .where(F.col("score") >= CONFIDENT).checkpoint()
        )
        # What a pattern reveals can support others, until a round finds no new one.
        before, count = count, patterns.count()
        if count > before:
            gained = graph.join(patterns, "word").where(ALIKE).select("instance", "learned", "score")
            known = known.union(gained).groupBy("instance", "learned").agg(F.max("score").alias("score")).checkpoint()
    return (
        places.join(patterns, "word").where(ALIKE).groupBy("doc_id", "content")
        .agg(F.collect_set(F.struct(F.col("learned").alias("kind"), "start", "end")).alias("extra"))
    )


# Which learned kinds a token can be: addresses are e-mail, numbers are anything else.
LEARNED = " learned spans"  # a name that no table's own column has
ALIKE = f"((kind = {ADDRESS} and learned = 0) or (kind = {NUMBER} and learned > 0))"
SCANNED = (
    "doc_id long, content long, n_email long, n_ip long, n_card long, n_phone long, base string, "
    "found array<struct<kind: int, start: int, end: int, word: string, instance: string>>"
)


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """The seeds of every document, with the candidates and the words before them; see ``SCANNED``."""
    item = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("word", pa.string()), ("instance", pa.string())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, ROWS_AT_ONCE)):
            rows = []
            for text in batch["text"].to_pylist():
                text = text or ""
                spans = base_spans(text)
                counts = [sum(s[0] == k for s in spans) for k in range(4)]
                rows.append((*counts, as_text(spans), [dict(zip(("kind", "start", "end", "word", "instance"), c)) for c in candidates(text, spans)]))
            kinds = [pa.int64()] * 4 + [pa.string(), pa.list_(item)]
            columns = [batch["doc_id"], batch["content"], *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "content", *(f"n_{k}" for k in KINDS), "base", "found"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("content"), "text").mapInArrow(scanned, SCANNED)


def with_learned(table: DataFrame, content: Column, learned: DataFrame) -> DataFrame:
    """``table`` with the ``learned_spans`` of each row's document; a null id is an id like others."""
    learned = learned.select(F.col("doc_id").alias("learned_id"), F.col("content").alias("learned_content"), F.col("extra").alias("learned_spans"))
    same = table["doc_id"].eqNullSafe(learned["learned_id"]) & (content == learned["learned_content"])
    return table.join(learned, same, "left").select(*(table[c] for c in table.columns), learned["learned_spans"].alias(LEARNED))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.

    The counts and the digest are of the spans that a format matches; ``spans`` lists these and
    the learned ones as ``kind:start:end`` in code points, by kind and start, joined by commas. A
    null or empty text has none. Repeated rows give a row each; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    scanned = scan_personal_data(docs).checkpoint()
    own = F.transform(F.filter("found", lambda s: s["kind"] >= 0), lambda s: F.struct(*(s[k].alias(k) for k in ("kind", "start", "end"))))
    every = F.array_sort(F.concat(own, F.coalesce(LEARNED, F.filter(own, lambda s: F.lit(False)))))
    names = F.array(*map(F.lit, KINDS))
    return with_learned(scanned, scanned["content"], learned_spans(scanned, docs)).select(
        "doc_id", *(f"n_{k}" for k in KINDS), F.sha2("base", 256).alias("base_sha256"),
        F.array_join(F.transform(every, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",").alias("spans"),
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with every span of personal data replaced by its kind in brackets, such as
    ``[email]``, and ``n_chars`` set to the new length where it was not null. All rows and columns
    stay; a null text stays null."""
    checkpoint_root(docs.sparkSession)
    learned = learned_spans(scan_personal_data(docs).select("doc_id", "content", "found").where(F.size("found") > 0).checkpoint(), docs)
    columns, schema = docs.columns, docs.schema

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                texts = []
                for text, learned in zip(batch["text"].to_pylist(), batch.column(len(columns)).to_pylist()):
                    if text:
                        spans = base_spans(text) + [(s["kind"], s["start"], s["end"]) for s in learned or []]
                        done, parts = 0, []
                        for start, kind, end in sorted((a, k, b) for k, a, b in spans):
                            if start >= done:
                                parts += [text[done:start], f"[{KINDS[kind]}]"]
                            done = max(done, end)
                        text = "".join(parts) + text[done:]
                    texts.append(text)
                new = {"text": pa.array(texts, pa.string())}
                if "n_chars" in columns:
                    lengths = [None if n is None or t is None else len(t) for n, t in zip(batch["n_chars"].to_pylist(), texts)]
                    new["n_chars"] = pa.array(lengths, batch["n_chars"].type)
                yield pa.RecordBatch.from_arrays([new.get(c, batch[c]) for c in columns], columns)

    return with_learned(docs, F.xxhash64(docs["text"]), learned).mapInArrow(masked, schema)
