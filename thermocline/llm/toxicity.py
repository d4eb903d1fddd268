"""Toxicity scores from a linear classifier on character n-grams.

Each different n-gram of a text is a feature, scaled by the naive Bayes
log-count ratio that it shows in toxic and in other labelled texts; a logistic
regression weighs the scaled features.  N-grams fall into a fixed number of
hashed buckets, so the model has the same size for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.llm.textbytes import mix

SHORTEST, LONGEST = 3, 5
BUCKET_BITS = 18
BLOCK_CHARACTERS = 1 << 19

# The model is fitted on so many labelled documents at most.
TRAINING_DOCUMENTS = 4000
PENALTY = 0.03
TOXIC_FROM = 0.3

_LOWER = np.arange(128, dtype=np.uint32)
_LOWER[ord("A"):ord("Z") + 1] += 32
_CODE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xBF58476D1CE4E5B9)


def ngram_buckets(text: str | None, last_seen: np.ndarray | None = None) -> np.ndarray:
    """The different buckets of a text's n-grams, with A-Z in lower case and a space at both ends.

    ``last_seen`` is working memory that calls may share: int64, one place per bucket.
    """
    last_seen = np.zeros(1 << BUCKET_BITS, np.int64) if last_seen is None else last_seen
    text, found = f" {text or ''} ", []
    for at in range(0, max(1, len(text) - SHORTEST + 1), BLOCK_CHARACTERS):
        codes = np.frombuffer(text[at:at + BLOCK_CHARACTERS + LONGEST - 1].encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(codes < 128, _LOWER[np.minimum(codes, 127)], codes).astype(np.uint64) * _CODE
        hashes, parts = codes, []
        for n in range(2, LONGEST + 1):
            hashes = (hashes[:-1] ^ (hashes[:-1] >> np.uint64(29))) * _STEP + codes[n - 1:]
            if n >= SHORTEST:
                parts.append(mix(hashes) >> np.uint64(64 - BUCKET_BITS))
        found.append(_different(np.concatenate(parts).astype(np.int64), last_seen))
    return found[0] if len(found) == 1 else _different(np.concatenate(found), last_seen)


def _different(buckets: np.ndarray, last_seen: np.ndarray) -> np.ndarray:
    places = np.arange(len(buckets))
    last_seen[buckets] = places
    return buckets[last_seen[buckets] == places]


@dataclass
class Model:
    """One weight per bucket and an offset; ``weights`` is None without toxic or without other examples."""

    weights: np.ndarray | None
    offset: float

    def score(self, buckets: np.ndarray) -> float:
        """How likely the text is toxic, from 0 to 1."""
        if self.weights is None:
            return self.offset
        total = float(self.weights[buckets].sum()) / max(1, len(buckets)) ** 0.5 + self.offset
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _minimum(loss, at: np.ndarray, steps: int = 60, memory: int = 8) -> np.ndarray:
    """Where a smooth convex function is least, by limited-memory quasi-Newton steps."""
    value, slope = loss(at)
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        way, shares = slope.copy(), []
        for moved, turned in reversed(pairs):
            shares.append(moved @ way / (moved @ turned))
            way -= shares[-1] * turned
        way *= pairs[-1][0] @ pairs[-1][1] / (pairs[-1][1] @ pairs[-1][1]) if pairs else 1 / max(1.0, float(np.linalg.norm(slope)))
        for (moved, turned), share in zip(pairs, reversed(shares), strict=True):
            way += (share - turned @ way / (moved @ turned)) * moved
        length = 1.0
        while True:
            new_value, new_slope = loss(at - length * way)
            if new_value <= value - 1e-4 * length * (slope @ way) or length < 1e-8:
                break
            length /= 2
        moved, turned = -length * way, new_slope - slope
        if moved @ turned > 1e-12:
            pairs = [*pairs, (moved, turned)][-memory:]
        done = abs(value - new_value) <= 1e-5 * abs(value)
        at, value, slope = at + moved, new_value, new_slope
        if done:
            break
    return at


def fit(texts: list[np.ndarray], toxic: np.ndarray, penalty: float = PENALTY) -> Model:
    """A model from each labelled text's buckets and its label (true: toxic).

    With labels of one kind only, every text scores 1 or 0 accordingly; without
    any, 0.
    """
    toxic = np.asarray(toxic, float)
    if not len(toxic) or toxic.min() == toxic.max():
        return Model(None, float(toxic.max()) if len(toxic) else 0.0)
    size = 1 << BUCKET_BITS
    counts = np.ones((2, size))
    for buckets, label in zip(texts, toxic.astype(int), strict=True):
        counts[label, buckets] += 1
    ratios = np.log(counts[1] / (toxic.sum() + 2)) - np.log(counts[0] / ((1 - toxic).sum() + 2))
    sizes = np.array([len(x) for x in texts])
    scales = np.maximum(1, sizes) ** -0.5

    def loss(at: np.ndarray) -> tuple[float, np.ndarray]:
        weights, value, slope = at[:-1] * ratios, penalty / 2 * float(at @ at), np.zeros(size)
        offset_slope = 0.0
        for first in range(0, len(texts), 250):  # only one block of texts is copied at a time
            where = slice(first, first + 250)
            buckets, scale = np.concatenate(texts[where]), scales[where]
            row = np.repeat(np.arange(len(scale), dtype=np.int32), sizes[where])
            total = np.bincount(row, weights[buckets], len(scale)) * scale + at[-1]
            value += float(np.logaddexp(0, total).sum() - toxic[where] @ total)
            error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - toxic[where]
            slope += np.bincount(buckets, (error * scale)[row], size)
            offset_slope += error.sum()
        return value, np.append(slope * ratios, offset_slope) + penalty * at

    found = _minimum(loss, np.zeros(size + 1))
    return Model((found[:-1] * ratios).astype(np.float32), float(found[-1]))


def train(labelled: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> Model:
    """Fits a model on rows with ``text`` and ``toxic`` (1 or 0), at most ``training_documents`` of them.

    The sample is the same in every run.  One task holds its n-grams and fits.
    """
    sample = labelled.where("toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("text"), "toxic").limit(training_documents)

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic, last_seen = [], [], np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            texts += [ngram_buckets(x.as_py(), last_seen).astype(np.int32) for x in batch.column(0)]
            toxic += batch.column(1).to_pylist()
        model = fit(texts, np.array(toxic))
        yield pa.RecordBatch.from_arrays([pa.array([None if model.weights is None else model.weights.tobytes()], pa.binary()),
                                          pa.array([model.offset])], names=["weights", "offset"])

    fitted_model = sample.repartition(1).mapInArrow(fitted, "weights binary, offset double").first()
    weights, offset = fitted_model or (None, 0.0)  # an empty sample starts no task
    return Model(None if weights is None else np.frombuffer(bytes(weights), np.float32), offset)


def score(docs: DataFrame, model: Model, text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 per row; a null text scores as an empty one.

    A column that already has the score's name is replaced.
    """
    weights, offset = model.weights, model.offset

    @F.pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own, last_seen = Model(weights, offset), np.zeros(1 << BUCKET_BITS, np.int64)
        for texts in parts:
            yield pd.Series([own.score(ngram_buckets(x, last_seen)) for x in texts], dtype=float)

    return docs.withColumn(score_column, scored(text_column))


def held_out(id_column: str = "doc_id") -> Column:
    """True for a quarter of the documents, picked by id, that no model learns from."""
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2


def toxicity_model(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> Model:
    """Trains on documents with a label in ``labels`` (``doc_id``, ``toxic``) that are not held out.

    Picks the documents before it reads any text; repeated labels count once.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_documents)
    return train(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"), training_documents)
