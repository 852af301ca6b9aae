"""A quality classifier built from compression.

A text compresses better with a dictionary of texts like it.  Two zstandard
dictionaries are built, one from labelled good texts and one from bad ones.
A text is compressed with both, piece by piece so that the dictionary
matters as much at its end as at its start, and the normalised difference of
the compressed sizes tells which class it resembles.  A logistic calibration
turns that difference, that of the worst piece, and how far the text
compresses at all (texts that repeat themselves shrink to nothing) into the
probability that a text is good.

Training takes at most ``sample_rows`` labelled rows of each class, picked
by a hash of their id.  The calibration sees each text compressed with
dictionaries built without it, from the other half of the sample.  Everything else covers all
rows.  Null and empty texts score like each other, repeated rows alike; an
empty table stays empty.  Both classes must occur among the labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.storage import short_batches

PIECE_BYTES = 2048
DICTIONARY_BYTES = 110_000
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of both classes and the calibration of their sizes."""

    good: bytes
    bad: bytes
    center: tuple[float, ...]
    spread: tuple[float, ...]
    low: tuple[float, ...]
    high: tuple[float, ...]
    weights: tuple[float, ...]


def pieces(text: bytes) -> list[bytes]:
    return [text[i:i + PIECE_BYTES] for i in range(0, max(len(text), 1), PIECE_BYTES)]


@lru_cache(maxsize=8)
def compressor(dictionary: bytes):
    import zstandard

    shared = zstandard.ZstdCompressionDict(dictionary)
    shared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False, write_dict_id=False)


def size_features(text: bytes, good: bytes, bad: bytes) -> list[float]:
    """What the compressed sizes of a text say about it.

    The normalised size difference of the whole text and of its worst piece,
    and the compression ratio of the whole text and of its tightest piece.
    """
    parts = pieces(text)
    g = np.array([len(compressor(good).compress(p)) for p in parts], float)
    b = np.array([len(compressor(bad).compress(p)) for p in parts], float)
    raw = np.array([len(p) for p in parts], float) + 20
    difference = (b - g) / np.maximum(g, b)
    return [(b.sum() - g.sum()) / max(g.sum(), b.sum()), (difference * raw).min() / raw.max(),
            np.log(g.sum() / raw.sum()), np.log((np.minimum(g, b) / raw).min())]


def design(features: np.ndarray, center, spread) -> np.ndarray:
    x = np.clip((features - np.asarray(center)) / np.asarray(spread), -6, 6)
    return np.column_stack([np.ones(len(x)), x, x**2])


def probability(x: np.ndarray, weights) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ np.asarray(weights), -30, 30)))


def fitted_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton steps that never raise the loss."""

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.logaddexp(0, z).sum() - y @ z + ridge / 2 * w @ w)

    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = probability(x, w)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        size = 1.0
        while size > 1e-6 and loss(w + size * step) > loss(w):
            size /= 2
        if size <= 1e-6 or np.abs(size * step).max() < 1e-8:
            break
        w = w + size * step
    return w


def dictionary(texts: list[bytes]) -> bytes:
    """A zstandard dictionary of what the texts have in common."""
    import zstandard

    samples = [p for t in texts for p in pieces(t) if p]
    if not samples:
        raise ValueError("no labelled text of one class to learn from")
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 2), samples).as_bytes()
    except zstandard.ZstdError:  # too little text to select from: take it as it is
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> QualityModel:
    """Fit on the texts of ``docs`` that ``labels`` (id, 0/1 label) covers.

    The sample is drawn among the labels, so only its texts (at most
    ``sample_rows`` of each class) are looked up and reach the driver.
    """
    picked = [labels.where(F.col(label_col) == label).select(F.col(id_col), F.lit(label).alias("label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(sample_rows) for label in (0, 1)]
    rows = docs.select(id_col, F.coalesce(text_col, F.lit("")).cast("binary").alias("text")).join(
        F.broadcast(picked[0].union(picked[1])), id_col).collect()
    rows.sort(key=lambda r: (r[id_col], r.text))
    texts = {label: [bytes(r.text) for r in rows if r.label == label] for label in (0, 1)}

    def dictionaries(fold: int | None) -> tuple[bytes, bytes]:
        """Of good and bad texts, without every other one if a fold is held back."""
        kept = {label: [t for i, t in enumerate(ts) if fold is None or i % 2 != fold] for label, ts in texts.items()}
        return dictionary(kept[1] or texts[1]), dictionary(kept[0] or texts[0])

    features, y = [], []
    for fold in (0, 1):
        good, bad = dictionaries(fold)
        for label, ts in texts.items():
            features += [size_features(t, good, bad) for t in ts[fold::2]]
            y += [label] * len(ts[fold::2])
    features, (good, bad) = np.array(features), dictionaries(None)
    center, spread = features.mean(0), features.std(0) + 1e-6
    weights = fitted_logistic(design(features, center, spread), np.array(y, float))
    return QualityModel(good, bad, tuple(center), tuple(spread), tuple(features.min(0)), tuple(features.max(0)),
                        tuple(weights))


def score(text: Column, model: QualityModel, spark: SparkSession) -> Column:
    """Probability that ``text`` is of good quality."""
    short_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        m = shared.value
        if texts.empty:
            return pd.Series([], dtype=float)
        # A text that a dictionary was built from compresses better than any the calibration has seen.
        features = np.clip([size_features(t, m.good, m.bad) for t in texts], m.low, m.high)
        return pd.Series(probability(design(features, m.center, m.spread), m.weights))

    return scored(F.coalesce(text, F.lit("")).cast("binary"))
