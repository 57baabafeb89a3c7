"""A quality classifier that learns from few labels by co-training.

Two classifiers look at a document from different sides: one at the words and marks of its text,
one at its metadata. Each round, both are fitted, and each one's most confident verdicts on all
other documents teach the other: per feature, Spark counts the documents judged good and bad, and
the log-odds of these counts become evidence that the next fit weighs. Features share a table of
fixed size for this, by a hash, so it stays as small however many words a corpus has. At the end a
small model weighs the two calibrated views, and every document gets one score.

Only the labelled documents are sampled; the exchange and the scoring cover every document.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxclaims.llm.texts import ROWS_AT_ONCE
from rxclaims.session import checkpoint_root

SAMPLE = 8_000  # labelled documents that the fit reads
ROUNDS = 3
CONFIDENT = 0.98
LEAST_DOCUMENTS = 8  # documents, labelled or confidently judged, that a feature must occur in
SLOTS = 1 << 18  # of the evidence table; features are dealt to them by a hash
CHANCE = 15.0  # squared standard errors by which a feature must tell the labels apart
SHRINK = 0.1
TOKENS = re.compile(r"\w+|[^\w\s]+")


def text_features(text: str) -> set[str]:
    """The distinct words and punctuation runs, in lower case, and how much the text repeats and
    shouts, each in tenths for texts of similar length."""
    tokens = TOKENS.findall(text)
    found = set(tokens)
    length = min(len(tokens).bit_length(), 12)
    varied = 10 * len(found) // max(1, len(tokens))
    loud = 10 * sum(map(str.isupper, found)) // max(1, len(found))
    return {t.lower() for t in found} | {f" varied {length} {varied}", f" loud {loud}"}


def metadata_features(lang: str | None, source: str | None, n_chars: int | None) -> set[str]:
    return {f"lang {lang}", f"source {source}", f"size {(n_chars or 0).bit_length()}", f"{lang} from {source}"}


class Slots(dict):
    """The slot of each feature seen before; bounded in size."""

    def __missing__(self, feature: str) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[feature] = slot = zlib.crc32(feature.encode()) % SLOTS
        return slot

    def of(self, features: Iterable[str]) -> list[int]:
        return list(map(self.__getitem__, features))


class Scorer(NamedTuple):
    """A fitted view: the weights of features of labelled documents, the evidence of all others, a constant."""

    weights: dict[str, float]
    evidence: np.ndarray | None
    bias: float

    def margin(self, found: set[str], slots: Slots) -> float:
        """The log-odds of a document with these features."""
        known = sum([self.weights[f] for f in self.weights.keys() & found])
        return self.bias + known + (0.0 if self.evidence is None else float(self.evidence[slots.of(found)].sum()))


class View:
    """Logistic regression over the presence of features."""

    def __init__(self, features: list[str], rows: pa.ListArray):
        """``rows`` lists for each document the numbers of its ``features``."""
        self.features = features
        self.weights = np.zeros(len(features))
        self.bias = 0.0
        self.sizes = rows.value_lengths().to_numpy()
        self.columns = rows.flatten().to_numpy()
        self.rows = np.repeat(np.arange(len(rows)), self.sizes)
        self.evidence = np.zeros(0)
        self.sums, self.middle, self.width, self.trust = np.zeros(len(rows)), 0.0, 1.0, 0.0

    def learn(self, evidence: np.ndarray, sums: np.ndarray) -> None:
        """Takes the log-odds of features among other documents, and their sum for each row."""
        self.evidence, self.middle, self.width = evidence, float(sums.mean()), float(sums.std()) or 1.0
        self.sums = (sums - self.middle) / self.width

    def margins(self) -> np.ndarray:
        """The log-odds of every row given at first."""
        return np.bincount(self.rows, self.weights[self.columns], len(self.sizes)) + self.trust * self.sums + self.bias

    def _telling(self, labels: np.ndarray) -> np.ndarray:
        """Features whose share among the two kinds of labelled rows differs beyond chance."""
        n = len(self.weights)
        good, bad = ((labels == k).sum() + 1 for k in (1, 0))
        in_good, in_bad = (np.bincount(self.columns, labels[self.rows] == k, n) for k in (1, 0))
        share = (in_good + in_bad + 1) / (good + bad)
        return (in_good / good - in_bad / bad) ** 2 >= CHANCE * share * (1 - np.minimum(share, 0.99)) * (1 / good + 1 / bad)

    def fit(self, labels: np.ndarray, steps: int = 400) -> None:
        """Learns from the rows whose label is 0 or 1; others are NaN. Each weight has a step
        width of its own, so that rare telling words are learned as fast as common ones."""
        known = ~np.isnan(labels)
        self.weights[:], self.bias, self.trust = 0.0, 0.0, 0.0
        used = known[self.rows] & self._telling(labels)[self.columns]
        rows, columns = self.rows[used], self.columns[used]
        squares, bias_square, trust_square = np.full(len(self.weights), 1e-8), 1e-8, 1e-8
        for _ in range(steps):
            margins = np.bincount(rows, self.weights[columns], len(labels)) + self.trust * self.sums + self.bias
            error = np.where(known, 1 / (1 + np.exp(-np.clip(margins, -30, 30))) - np.nan_to_num(labels), 0)
            slope = np.bincount(columns, error[rows], len(self.weights)) + SHRINK * self.weights
            squares += slope**2
            self.weights -= 0.3 * slope / np.sqrt(squares)
            slope = error @ self.sums + SHRINK * self.trust
            trust_square += slope**2
            self.trust -= 0.3 * slope / np.sqrt(trust_square)
            bias_square += error.sum() ** 2
            self.bias -= 0.3 * error.sum() / np.sqrt(bias_square)

    def scorer(self) -> Scorer:
        trust = float(self.trust) / self.width
        weights = {f: w for f, w in zip(self.features, self.weights.tolist()) if w}
        return Scorer(weights, trust * self.evidence if trust else None, float(self.bias) - trust * self.middle)


def calibrated(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of the views' log-odds and a constant, by Newton's method."""
    x = np.column_stack([margins, np.ones(len(margins))])
    w = np.array([1.0] + [0.0] * (x.shape[1] - 1))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + 0.1 * (w - np.eye(len(w))[0])
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return w


def co_train(views: list[View], labels: np.ndarray, exchange: Callable[[list[tuple]], list[tuple]]) -> tuple:
    """Both fitted views (text first) and the weights that combine them. ``labels`` is 1 for documents to keep
    and 0 for others. A fifth of the labels is kept for the calibration. ``exchange`` turns the scorers of both
    views into what each ``View.learn`` takes."""
    held = np.arange(0, len(labels), 5)
    lesson = labels.copy()
    lesson[held] = np.nan
    for turn in range(ROUNDS):
        for view in views:
            view.fit(lesson)
        if turn < ROUNDS - 1:
            for view, learned in zip(views, exchange([v.scorer() for v in views])):
                view.learn(*learned)
    return views[0].scorer(), views[1].scorer(), calibrated(np.column_stack([v.margins()[held] for v in views]), labels[held])


def confident_counts(others: DataFrame, scorers: list[Scorer]) -> DataFrame:
    """``view, slot, good, bad``: in how many documents that the other view is sure about the features of
    each slot occur. Slot -1 stands for all of these documents."""
    shared = others.sparkSession.sparkContext.broadcast(scorers)
    sure = float(np.log(CONFIDENT / (1 - CONFIDENT)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, facts = shared.value
        slots, counts = Slots(), np.zeros((2, 2, SLOTS + 1), np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                occurred: list[list[int]] = [[], [], [], []]
                for r in whole.slice(at, ROWS_AT_ONCE).to_pylist():
                    found = text_features(r["text"] or ""), metadata_features(r["lang"], r["source"], r["n_chars"])
                    for view, margin in enumerate((facts.margin(found[1], slots), words.margin(found[0], slots))):
                        if abs(margin) >= sure:
                            occurred[2 * view + (margin < 0)] += {*slots.of(found[view]), SLOTS}
                for k, own in enumerate(occurred):
                    np.add.at(counts[k // 2, k % 2], own, 1)
        for view in (0, 1):
            used = np.flatnonzero(counts[view].any(axis=0))
            columns = [np.full(len(used), view, np.int32), np.where(used == SLOTS, -1, used), *counts[view][:, used]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["view", "slot", "good", "bad"])

    rows = others.mapInArrow(counted, "view int, slot long, good long, bad long")
    return rows.groupBy("view", "slot").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))


def evidence_of(counts: DataFrame) -> list[np.ndarray]:
    """For each view the log-odds of the slots whose share among good and bad documents differs beyond chance, 0 for others."""
    counts = counts.where(f"good + bad >= {LEAST_DOCUMENTS}").checkpoint()
    totals = {r["view"]: (r["good"] + 1, r["bad"] + 1) for r in counts.where("slot = -1").collect()}
    out = []
    for view in (0, 1):
        good, bad = totals.get(view, (1, 1))
        telling = (
            counts.where(f"view = {view} and slot >= 0").withColumn("share", F.expr(f"(good + bad + 1) / {good + bad}"))
            .where(f"pow(good / {good} - bad / {bad}, 2) >= {CHANCE}D * share * (1 - least(share, 0.99D)) * {1 / good + 1 / bad!r}D")
            .select("slot", F.expr(f"ln((good + 1) / {good + 1}) - ln((bad + 1) / {bad + 1})").alias("odds")).toArrow()
        )
        evidence = np.zeros(SLOTS)
        evidence[telling["slot"].to_numpy()] = telling["odds"].to_numpy()
        out.append(evidence)
    return out


def metadata_columns(docs: DataFrame) -> list:
    """lang, source and n_chars, or nulls where the table has no such column."""
    kinds = {"lang": "string", "source": "string", "n_chars": "long"}
    return [(F.col(c) if c in docs.columns else F.lit(None)).cast(k).alias(c) for c, k in kinds.items()]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS_AT_ONCE):
            rows = whole.slice(at, ROWS_AT_ONCE).to_pylist()
            words = [list(text_features(r["text"] or "")) for r in rows]
            facts = [list(metadata_features(r["lang"], r["source"], r["n_chars"])) for r in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["keep"] for r in rows], pa.bool_()), pa.array(words, pa.list_(pa.string())), pa.array(facts, pa.list_(pa.string()))],
                ["keep", "words", "facts"],
            )


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple:
    """The co-trained model from at most about ``sample`` labelled documents and all others.
    ``labels`` has ``doc_id`` and a boolean ``keep``; rows with nulls are left out, and of
    contradicting labels False counts. Without labels, everything is kept."""
    labels = labels.where("doc_id is not null and keep is not null").groupBy("doc_id").agg(F.min("keep").alias("keep"))

    part = min(1.0, sample / max(1, labels.count()))
    labels = F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000)))
    own = docs.select("doc_id", "text", *metadata_columns(docs))
    others = own.join(labels, "doc_id", "left_anti")
    checkpoint_root(docs.sparkSession)
    sampled = own.join(labels, "doc_id").mapInArrow(_features, "keep boolean, words array<string>, facts array<string>").checkpoint()
    # The features that enough labelled documents share; the sample's size bounds their number.
    shared = {
        view: [r[0] for r in sampled.select(F.explode(view)).groupBy("col").count().where(F.col("count") >= LEAST_DOCUMENTS).sort("col").collect()]
        for view in ("words", "facts")
    }
    numbers = {view: {f: k for k, f in enumerate(features)} for view, features in shared.items()}

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                pa.array([[numbers[view][f] for f in row if f in numbers[view]] for row in batch[view].to_pylist()], pa.list_(pa.int32()))
                for view in numbers
            ]
            yield pa.RecordBatch.from_arrays([batch["keep"], *rows], ["keep", *numbers])

    rows = sampled.mapInArrow(numbered, "keep boolean, words array<int>, facts array<int>").toArrow()
    verdicts = rows["keep"].cast(pa.int8()).cast(pa.float64()).to_numpy()
    if not len(verdicts):
        return Scorer({}, None, 0.0), Scorer({}, None, 0.0), np.array([0.0, 0.0, 10.0])

    def exchange(scorers: list[Scorer]) -> list[tuple]:
        evidence = evidence_of(confident_counts(others, scorers))
        shared_evidence = docs.sparkSession.sparkContext.broadcast(evidence)

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            slots = Slots()
            for batch in batches:
                sums = [
                    pa.array([odds[slots.of(row)].sum() for row in batch[view].to_pylist()], pa.float64())
                    for view, odds in zip(numbers, shared_evidence.value)
                ]
                yield pa.RecordBatch.from_arrays(sums, [*numbers])

        sums = sampled.mapInArrow(summed, "words double, facts double").toArrow()
        return [(odds, sums[view].to_numpy()) for view, odds in zip(numbers, evidence)]

    return co_train([View(shared[view], rows[view].combine_chunks()) for view in numbers], verdicts, exchange)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, sample: int = SAMPLE) -> DataFrame:
    """All rows and columns of ``docs``, with ``quality_score`` (0 to 1) and ``quality_keep``.

    A null text counts as empty and null metadata as a value of its own. Columns of these two
    names are replaced.
    """
    docs = docs.drop("quality_score", "quality_keep")
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels, sample))
    columns = docs.columns
    # The last column, whatever the table's own names are.
    inner = docs.select(*(docs[c] for c in columns), F.struct(*metadata_columns(docs)).alias(" quality inputs"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, facts, weights = shared.value
        slots = Slots()
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                margins = np.array([
                    (words.margin(text_features(text or ""), slots), facts.margin(metadata_features(**facts_of), slots), 1.0)
                    for text, facts_of in zip(batch["text"].to_pylist(), batch.column(len(columns)).to_pylist())
                ]).reshape(-1, 3)
                score = 1 / (1 + np.exp(-np.clip(margins @ weights, -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c] for c in columns), pa.array(score), pa.array(score >= threshold)],
                    [*columns, "quality_score", "quality_keep"],
                )

    schema = docs.schema.add("quality_score", "double").add("quality_keep", "boolean")
    return inner.mapInArrow(scored, schema)
