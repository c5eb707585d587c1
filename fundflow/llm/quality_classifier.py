"""Quality classifier: kernel ridge regression over document statistics.

A dozen statistics describe each text.  Random Fourier features approximate a
Gaussian kernel over them, so the kernel model becomes a linear one whose normal
equations are sums over documents: each task adds up its own, and Spark adds up
the tasks'.  Isotonic regression then turns the ridge scores into probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.config import fresh_dir
from fundflow.llm.words import lower_words

#: Random features, width of the Gaussian kernel in standard deviations, and ridge penalty per document.
FEATURES = 128
BANDWIDTH = 3.0
PENALTY = 1e-3
#: Steps of the ridge score within which documents are calibrated together.
CALIBRATION_STEPS = 2000

_STATISTICS = 13


def text_statistics(text: str | None) -> list[float]:
    """Numbers that describe a text's length, characters, words and lines; an empty text has all zero."""
    words = lower_words(text)
    if not words:
        return [0.0] * _STATISTICS
    raw = text.encode("utf-8", "surrogatepass")
    size = len(raw)

    def share(characters: bytes) -> float:
        return (size - len(raw.translate(None, characters))) / size

    # The white space of lower_words: a text with a word has a line.
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\v\f")]
    distinct = set(words)
    pairs = set(zip(words, words[1:], strict=False))
    return [
        math.log1p(len(words)),
        math.log(sum(map(len, words)) / len(words)),
        len(distinct) / len(words) * math.log1p(len(words)),
        len(pairs) / len(words),
        math.log(len(lines) / len(words)),
        len(set(lines)) / len(lines),
        math.sqrt(share(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        math.sqrt(share(b"0123456789")),
        math.sqrt(share(b"#*$%&|<>{}[]\\^~=+_@")),
        math.sqrt(share(b"!?")),
        math.sqrt(share(b".,;:")),
        math.sqrt(share(b"()\"'/-")),
        math.log(max(map(len, words))),
    ]


def statistics(text: Column) -> Column:
    """``text_statistics`` of a column."""

    @F.pandas_udf("array<double>")
    def describe(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([text_statistics(text) for text in batch])

    return describe(text)


class QualityModel:
    """Scaling, random features, ridge weights and calibration."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray):
        random = np.random.default_rng(6)
        self.mean, self.deviation = mean, np.where(deviation > 1e-9, deviation, 1.0)
        self.directions = random.standard_normal((_STATISTICS, FEATURES)) / BANDWIDTH
        self.phases = random.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.steps, self.shares = np.zeros(1), np.full(1, 0.5)

    def features(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.mean) / self.deviation, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(rows), 1))])

    def ridge(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.ridge(rows), self.steps, self.shares), 0, 1)


def _rows(batch: pd.Series) -> np.ndarray:
    return np.array(batch.tolist(), float).reshape(len(batch), _STATISTICS)


def _normal_equations(labelled: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray, int]:
    """Sums over the labelled documents of features times features, and of features times label."""
    width = FEATURES + 1

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width + 1))
        for batch in batches:
            features = model.features(_rows(batch["stats"]))
            total += features.T @ np.column_stack([features, batch["label"].to_numpy(float)])
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    cells = labelled.mapInPandas(add_up, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow().to_pandas()
    total = np.zeros(width * (width + 1))
    total[cells["cell"]] = cells["value"]
    total = total.reshape(width, width + 1)
    return total[:, :-1], total[:, -1], round(total[-1, -2])


def pool_adjacent(shares: list[float], counts: list[float]) -> list[float]:
    """The non-decreasing sequence closest to ``shares`` in squares weighted by ``counts``."""
    blocks: list[list[float]] = []
    for share, count in zip(shares, counts, strict=True):
        blocks.append([share, count, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            b, a = blocks.pop(), blocks.pop()
            n = a[1] + b[1]
            blocks.append([(a[0] * a[1] + b[0] * b[1]) / n, n, a[2] + b[2]])
    return [share for share, _, width in blocks for _ in range(int(width))]


def fit_quality(labelled: DataFrame) -> QualityModel:
    """The model fitted on all rows of ``labelled`` (columns stats, label)."""
    columns = [F.get("stats", F.lit(i)) for i in range(_STATISTICS)]
    scale = labelled.agg(*[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]).first()
    numbers = np.array([value or 0.0 for value in scale])
    model = QualityModel(numbers[:_STATISTICS], numbers[_STATISTICS:])
    squares, products, n = _normal_equations(labelled, model)
    if not n:
        return model
    model.weights = np.linalg.solve(squares + PENALTY * n * np.eye(len(squares)), products)

    @F.pandas_udf("double")
    def ridge(stats: pd.Series) -> pd.Series:
        return pd.Series(model.ridge(_rows(stats)))

    step = F.round(ridge("stats") * (CALIBRATION_STEPS / 2)).cast("long")
    counted = (
        labelled.select(F.greatest(F.lit(-CALIBRATION_STEPS), F.least(F.lit(CALIBRATION_STEPS), step)).alias("step"), "label")
        .groupBy("step")
        .agg(F.count("*").alias("n"), F.avg("label").alias("share"))
        .orderBy("step")
        .toArrow().to_pandas()
    )
    model.steps = counted["step"].to_numpy(float) / (CALIBRATION_STEPS / 2)
    model.shares = np.array(pool_adjacent(counted["share"].tolist(), counted["n"].tolist()))
    return model


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    train: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """id_col and ``score``, the probability of label 1, for every document.

    ``train`` is a condition on ``id_col`` that says whose labels may be learnt from; all of those are
    used, null labels left out.  Only the text is scored; null and empty texts have statistics of zero
    and a score like any other.  Repeated rows get equal scores.  Without labels every score is 0.5.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "quality-classifier")
    docs.select(F.col(id_col).alias("id"), statistics(F.col(text_col)).alias("stats")).write.parquet(f"{folder}/statistics")
    described = spark.read.parquet(f"{folder}/statistics")
    known = labels.where(train & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    )
    model = fit_quality(described.join(known, "id").select("stats", "label"))

    @F.pandas_udf("double")
    def score(stats: pd.Series) -> pd.Series:
        return pd.Series(model.score(_rows(stats)))

    return described.select(F.col("id").alias(id_col), score("stats").alias("score"))
