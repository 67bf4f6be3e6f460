"""Quality classifier over simple statistics of a text.

Random Fourier features turn the statistics into a vector whose inner products approximate a
Gaussian kernel, so a linear ridge regression on them fits curved boundaries. Its normal
equations are sums over rows: each partition adds up its own, and only the sums travel.
Isotonic regression over the fitted scores then makes the result a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.llm.common import stored, text_or_empty
from probelake.llm.language_id import held_out

THRESHOLD = 0.7
PARTIAL_SUMS = 16
SCORE_BINS = 1000
# Groups of ASCII characters whose shares are statistics; all other bytes are letters of other scripts.
CHARACTERS = [
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" ",
    b"\n",
    b".,",
    b"!?",
    b"|",
    b"#$%&*+=<>@^_~\\/{}[]()",
]
CHARACTER_GROUP = np.full(256, len(CHARACTERS), np.uint8)
for _group, _characters in enumerate(CHARACTERS):
    CHARACTER_GROUP[list(_characters)] = _group


def text_statistics(text: str) -> list[float]:
    """Character shares, word lengths, repetition of words and lines, and size, all between 0 and about 3."""
    raw = text.encode("utf-8", "surrogatepass")
    size = max(1, len(raw))
    shares = np.bincount(CHARACTER_GROUP[np.frombuffer(raw, np.uint8)], minlength=len(CHARACTERS) + 1) / size
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x]
    counts = Counter(words)
    n = max(1, len(words))
    return [
        *np.sqrt(shares).tolist(),
        np.log1p(len(raw)) / 5,
        np.log1p(size / n) / 2,
        len(counts) / n,
        max(counts.values(), default=0) / n,
        len(set(lines)) / max(1, len(lines)),
        sum(map(len, words[::2])) / size,
    ]


def statistics(docs: DataFrame) -> DataFrame:
    """``(doc_id, held_out, stats)`` of every whole text; a null text counts as empty."""

    @F.arrow_udf("array<double>")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([text_statistics(x.as_py()) for x in texts], pa.list_(pa.float64()))

    return docs.select("doc_id", held_out().alias("held_out"), compute(text_or_empty()).alias("stats"))


@dataclass(frozen=True)
class FourierFeatures:
    """``cos(w x + b)`` for random ``w`` and ``b``; inner products approximate a Gaussian kernel of ``width``."""

    mean: np.ndarray
    scale: np.ndarray
    width: float = 4.0
    count: int = 256
    seed: int = 7

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        draw = np.random.default_rng(self.seed)
        frequency = draw.normal(size=(stats.shape[1], self.count)) / self.width
        shift = draw.uniform(0, 2 * np.pi, self.count)
        waves = np.cos((stats - self.mean) / self.scale @ frequency + shift) * np.sqrt(2 / self.count)
        return np.hstack([waves, np.ones((len(stats), 1))])


def as_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def summed(rows: DataFrame, part: callable) -> np.ndarray | None:
    """The sum of ``part(batch)`` over all batches: per partition, then in few tasks, then here."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from as_row(sum_of(part(b) for b in batches if b.num_rows))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from as_row(sum_of(np.frombuffer(x.as_py()) for b in batches for x in b["total"]))

    def sum_of(values: Iterator[np.ndarray]) -> np.ndarray | None:
        total = None
        for x in values:
            total = x if total is None else total + x
        return total

    def as_row(total: np.ndarray | None) -> list[pa.RecordBatch]:
        return [] if total is None else [pa.RecordBatch.from_pydict({"total": [total.astype(float).tobytes()]})]

    few = rows.mapInArrow(add, "total binary").repartition(PARTIAL_SUMS).mapInArrow(merge, "total binary").collect()
    return sum_of(np.frombuffer(x.total) for x in few)


def pool_violators(weight: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Isotonic regression: the closest non-decreasing values, by merging neighbours that fall."""
    blocks: list[list[float]] = []
    for w, v in zip(weight, value, strict=True):
        blocks.append([w, v, 1])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            w2, v2, n2 = blocks.pop()
            w1, v1, n1 = blocks.pop()
            blocks.append([w1 + w2, (w1 * v1 + w2 * v2) / (w1 + w2), n1 + n2])
    return np.repeat([v for _, v, _ in blocks], [int(n) for *_, n in blocks])


@dataclass(frozen=True)
class QualityModel:
    """Scores statistics with a probability of quality."""

    features: FourierFeatures
    coefficients: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def fitted(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.coefficients

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.fitted(stats), self.raw, self.probability), 0, 1)


def fit(labelled: DataFrame, ridge: float = 1e-3) -> QualityModel | None:
    """Fit ``labelled (stats, label)``; None without rows. All rows count, in sums of fixed size."""

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = as_matrix(batch["stats"])
        return np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)])

    total = summed(labelled.select("stats"), moments)
    if total is None:
        return None
    mean, square = total[1:].reshape(2, -1) / total[0]
    features = FourierFeatures(mean, np.sqrt(np.maximum(square - mean**2, 1e-6)))

    def equations(batch: pa.RecordBatch) -> np.ndarray:
        x = features(as_matrix(batch["stats"]))
        return np.hstack([x.T @ x, x.T @ batch["label"].to_numpy()[:, None]]).ravel()

    sums = summed(labelled, equations).reshape(features.count + 1, -1)
    gram = sums[:, :-1] / total[0] + ridge * np.eye(len(sums)) / features.count
    model = QualityModel(features, np.linalg.solve(gram, sums[:, -1] / total[0]), np.zeros(1), np.zeros(1))

    @F.arrow_udf("double")
    def fitted(stats: pa.Array) -> pa.Array:
        return pa.array(model.fitted(as_matrix(stats)))

    bins = (
        labelled.select(F.round(fitted("stats") * SCORE_BINS).alias("bin"), "label")
        .select(F.greatest(F.lit(-SCORE_BINS), F.least(F.lit(2 * SCORE_BINS), "bin")).alias("bin"), "label")
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("label"))
        .orderBy("bin")
        .toPandas()
    )
    level = pool_violators(bins["n"].to_numpy(float), bins["label"].to_numpy(float))
    # The centres of equal levels are joined by lines, so that the order of scores is kept between them.
    middles = [np.flatnonzero(level == v).mean() for v in np.unique(level)]
    raw = np.interp(middles, np.arange(len(bins)), bins["bin"].to_numpy(float)) / SCORE_BINS
    return QualityModel(features, model.coefficients, raw, np.unique(level))


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document from 0 to 1; higher means that a reviewer more likely marks it as good.

    Labels of the held-out quarter are never read. Null labels and labels of unknown documents
    don't count. Without any label all scores are 0.5.
    """
    rows = stored(statistics(docs))
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("double").alias("label"))
    labelled = stored(rows.where("not held_out").join(known, "doc_id").select("stats", "label"))
    model = fit(labelled)

    @F.arrow_udf("double")
    def score(stats: pa.Array) -> pa.Array:
        return pa.array(model(as_matrix(stats)) if model else np.full(len(stats), 0.5))

    return rows.select("doc_id", "held_out", score("stats").alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
