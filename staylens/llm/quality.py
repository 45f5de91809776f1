"""Text quality by a factorisation machine: learned weights of features and of how pairs of them go together.

A text's features are its hashed words, what its structure measures fall into, and metadata.  Each feature has a
weight and a short vector; a pair counts as much as its two vectors agree.  The sum over all pairs is half of
(sum of vectors)**2 - sum of vectors**2, so scoring takes time in proportion to the features, not to their pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.support import map_columns, stored, utf8
from staylens.llm.words import FOLDED, hash_spans, word_spans
from staylens.session import ship_package

WORD_BITS = 16
METADATA_BITS = 10
#: Bins of each structure measure.
BINS = 40
#: Length of the features' vectors.
FACTORS = 8
#: Characters of labelled text that a model learns from, about; more rows than that are sampled by their id's hash.
TRAINING_CHARS = 40_000_000
EPOCHS = 6
BATCH = 128
RATE = 0.1

_CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?", "!", "#*$%&|<>", "\n", "@/_=+-(){}[]\"'")
_MEASURES = len(_CLASSES) + 4
_SIZE = (1 << WORD_BITS) + _MEASURES * BINS + (1 << METADATA_BITS)


def _structure(text: bytes, words: np.ndarray, raw: np.ndarray) -> list[float]:
    """Measures of a text from 0 to 1: shares of kinds of characters, words said again, and sizes."""
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256) if text else np.zeros(256)
    n, n_words = max(len(text), 1), max(len(words), 1)
    shares = [seen[list(c.encode())].sum() / n for c in _CLASSES]
    return [*shares, seen[192:].sum() / n, 1 - len(np.unique(words)) / n_words, min((raw != 32).sum() / n_words / 64, 1),
            min(np.log2(n_words) / 32, 1)]


def features(text: bytes, metadata: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and values of a text's features; an empty text has only structure and metadata."""
    raw, starts, ends = word_spans(text, FOLDED)
    words = hash_spans(raw, starts, ends)
    buckets, counts = np.unique(words >> np.uint64(64 - WORD_BITS), return_counts=True)
    values = np.sqrt(counts) / np.sqrt(max(len(words), 1))  # of length 1 together, whatever the text's length
    # Small shares differ more than large ones, so bins are narrow there.
    bins = np.log2(1 + 255 * np.array(_structure(text, words, raw))) / 8 * (BINS - 1)
    places = (1 << WORD_BITS) + np.arange(_MEASURES) * BINS + bins.astype(np.int64)
    given = [_SIZE - 1 - crc32(m.encode()) % (1 << METADATA_BITS) for m in metadata]
    ids = np.concatenate((buckets.astype(np.int64), places, np.array(given, np.int64)))
    return ids, np.concatenate((values, np.full(_MEASURES + len(given), 0.5)))


@dataclass
class FactorisationMachine:
    """Scores sets of features; ``metadata`` names the columns whose values are among them."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    metadata: tuple[str, ...] = ()

    def raw_scores(self, ids: np.ndarray, values: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of several texts, whose features begin at ``firsts``, and the sums of their vectors."""
        scaled = self.vectors[ids] * values[:, None]
        sums = np.add.reduceat(scaled, firsts)
        alone = np.add.reduceat((scaled**2).sum(axis=1), firsts)
        return self.bias + np.add.reduceat(self.weights[ids] * values, firsts) + ((sums**2).sum(axis=1) - alone) / 2, sums

    def probabilities(self, ids: np.ndarray, values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw_scores(ids, values, firsts)[0], -30, 30)))


def fit(ids: np.ndarray, values: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> FactorisationMachine:
    """Fit a machine to labelled texts by gradient steps whose size shrinks with each feature's past gradients."""
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.0, np.zeros(_SIZE), rng.normal(0, 0.01, (_SIZE, FACTORS)))
    past, past_bias = np.full((_SIZE, FACTORS + 1), 1e-6), 1e-6
    firsts = np.cumsum(sizes) - sizes
    for _ in range(EPOCHS):
        order = rng.permutation(len(sizes))
        for k in range(0, len(order), BATCH):
            rows = order[k : k + BATCH]
            own = np.repeat(np.arange(len(rows)), sizes[rows])
            begin = np.cumsum(sizes[rows]) - sizes[rows]
            at = firsts[rows][own] + np.arange(len(own)) - begin[own]
            i, x = ids[at], values[at]
            score, sums = model.raw_scores(i, x, begin)
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[rows]) / len(rows)
            slope = np.empty((len(i), FACTORS + 1))
            slope[:, 0] = 1
            slope[:, 1:] = sums[own] - model.vectors[i] * x[:, None]
            slope *= (error[own] * x)[:, None]
            sort = np.argsort(i, kind="stable")
            i = i[sort]
            edge = np.flatnonzero(np.concatenate(([True], np.diff(i) != 0)))
            touched, slope = i[edge], np.add.reduceat(slope[sort], edge)
            past[touched] += slope**2
            step = RATE * slope / np.sqrt(past[touched])
            model.weights[touched] -= step[:, 0]
            model.vectors[touched] -= step[:, 1:]
            past_bias += error.sum() ** 2
            model.bias -= RATE * error.sum() / past_bias**0.5
    return model


def _with_metadata(docs: DataFrame, metadata: tuple[str, ...]) -> list:
    """The text and one array of "name=value" texts, null included."""
    given = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("\0"))) for c in metadata]
    return [F.col("text"), F.array(*given).cast("array<string>").alias("_metadata")]


def learn(docs: DataFrame, labels: DataFrame, label: str = "label", metadata: tuple[str, ...] = (),
          training_chars: int = TRAINING_CHARS) -> FactorisationMachine:
    """Learn from the texts of ``docs`` (doc_id, text, metadata columns) that ``labels`` (doc_id, ``label`` 0 or 1) names.

    Null labels are left out; a document with several counts by their mean.  About ``training_chars`` characters
    are learned from.  Without any labelled texts, every score will be near one half.
    """
    place = F.xxhash64("doc_id")
    # Every text counts as 1,000 characters at least, so few enough ids are chosen to send them to all tasks.
    sizes = docs.select("doc_id", F.greatest(F.length("text"), F.lit(1000)).alias("size"))
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.avg(label).alias("_label"))
    labelled = stored(sizes.join(known, "doc_id").groupBy("doc_id").agg(F.sum("size").alias("size"),
                                                                       F.first("_label").alias("_label")), "labelled")
    total = labelled.agg(F.sum("size")).first()[0] or 0
    if total > training_chars:
        labelled = labelled.where(F.pmod(place, F.lit(1 << 20)) < int((1 << 20) * training_chars / total))
    rows = docs.join(F.broadcast(labelled.select("doc_id", "_label")), "doc_id")

    def extract(batch: pa.RecordBatch) -> dict:
        found = [features(t, m) for t, m in zip(utf8(batch.column("text")), batch.column("_metadata").to_pylist(),
                                                strict=True)]
        return {"place": batch.column("place"), "label": batch.column("label"), "ids": [f[0] for f in found],
                "values": [f[1].astype(np.float32) for f in found]}

    table = map_columns(rows.select(place.alias("place"), F.col("_label").alias("label"),
                                    *_with_metadata(rows, metadata)), extract,
                        "place long, label double, ids array<int>, values array<float>").toArrow()
    table = table.sort_by([("place", "ascending"), ("label", "ascending")]).combine_chunks()
    ids, values = (table.column(c).combine_chunks() for c in ("ids", "values"))
    sizes = ids.value_lengths().to_numpy().astype(np.int64)
    model = fit(ids.flatten().to_numpy().astype(np.int64), values.flatten().to_numpy().astype(np.float64), sizes,
                table.column("label").to_numpy())
    model.metadata = tuple(metadata)
    return model


def score_texts(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Return (doc_id, score), one row for each row of ``docs``; the score is the probability of label 1.

    Null texts count as empty and are scored by their structure and metadata.  Only the text and the metadata
    columns that the model names have an influence.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 5 MB, whatever it was learned from

    def score(batch: pa.RecordBatch) -> dict:
        scores = []
        for text, given in zip(utf8(batch.column("text")), batch.column("_metadata").to_pylist(), strict=True):
            scores.append(float(shared.value.probabilities(*features(text, given), np.zeros(1, np.int64))[0]))
        return {"doc_id": batch.column("doc_id"), "score": scores}

    return map_columns(docs.select(F.col("doc_id").cast("long"), *_with_metadata(docs, model.metadata)), score,
                       "doc_id long, score double")
