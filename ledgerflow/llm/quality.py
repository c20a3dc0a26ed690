"""Quality scores from statistics of a text.

Random Fourier features of the statistics stand in for a Gaussian kernel. Ridge regression
on them needs only sums over documents, which Spark adds up across partitions, and isotonic
regression turns its output into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.labelled import first_by_hash, labelled_ids, texts_of
from ledgerflow.session import ship_code, work_dir

# Labelled documents that the classifier is fitted on, at most.
LABELLED_TEXTS = 20_000
FOURIER_FEATURES = 128
KERNEL_WIDTH = 4.0
RIDGE = 1e-2

STATISTICS = 14
_MARKS = re.compile(r"[^\w\s.,;:'’\"()-]")


def text_statistics(text: str | None) -> list[float]:
    """Statistics of the whole text: size, letter case, marks, word lengths and repetition. Null counts as empty."""
    text = text or ""
    words = text.split()
    n, chars = max(len(words), 1), max(len(text), 1)
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line]
    letters = max(sum(map(str.isalpha, text)) if not text.isascii() else len(re.findall("[A-Za-z]", text)), 1)
    runs = Counter(zip(words, words[1:], words[2:]))
    marked = sum(not word[-1].isalnum() and word[-1] not in ".,;:!?'\")" for word in words)
    return [
        np.log1p(len(words)),
        len(text) / n,
        letters / chars,
        len(re.findall("[A-ZÀ-Þ]", text)) / letters,
        len(re.findall("[0-9]", text)) / chars,
        len(_MARKS.findall(text)) / chars,
        marked / n,
        text.count("!") / n,
        text.count("|") / n,
        len(counts) / n,
        max(counts.values(), default=0) / n,
        1 - len(runs) / max(len(words) - 2, 1) if len(words) > 2 else 0.0,
        1 - len(set(lines)) / max(len(lines), 1),
        sum(a == b for a, b in zip(words, words[1:])) / n,
    ]


def _statistics(texts: pd.Series) -> np.ndarray:
    return np.array([text_statistics(text) for text in texts], np.float64).reshape(-1, STATISTICS)


@dataclass
class FourierFeatures:
    """cos(x · directions + phases) of standardised statistics; the same seed gives the same features."""

    mean: np.ndarray
    scale: np.ndarray
    seed: int = 7

    def __call__(self, x: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(self.seed)
        directions = random.normal(0, 1 / KERNEL_WIDTH, (STATISTICS, FOURIER_FEATURES))
        phases = random.uniform(0, 2 * np.pi, FOURIER_FEATURES)
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        waves = np.cos(x @ directions + phases) * np.sqrt(2 / FOURIER_FEATURES)
        return np.column_stack([waves, np.ones(len(x))])


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Corner points of the rising function of ``x`` nearest to ``y`` (pooling adjacent violators)."""
    order = np.argsort(x, kind="stable")
    blocks: list[list[float]] = []  # sum of y, count, sum of x
    for a, b in zip(x[order], y[order]):
        blocks.append([b, 1, a])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [p + q for p, q in zip(blocks[-1], last)]
    total, count, place = np.array(blocks).T
    return place / count, total / count


@dataclass
class QualityModel:
    """Scores texts; 1 is good quality. Without labels to learn from every score is ``constant``."""

    features: FourierFeatures | None = None
    weights: np.ndarray | None = None
    corners: tuple[np.ndarray, np.ndarray] | None = None
    constant: float = 1.0

    def score(self, texts: pd.Series) -> np.ndarray:
        if self.features is None:
            return np.full(len(texts), self.constant)
        return np.interp(self.features(_statistics(texts)) @ self.weights, *self.corners)

    def column(self, text: str) -> Column:
        """The score of the text column ``text``."""
        model = self

        @F.pandas_udf("double")
        def quality(texts: pd.Series) -> pd.Series:
            return pd.Series(model.score(texts))

        return quality(F.col(text))


def _normal_equations(rows: DataFrame, features: FourierFeatures) -> tuple[np.ndarray, np.ndarray]:
    """Sums of f·fᵀ and f·label over all rows. Every batch gives one row per feature, which Spark adds up."""
    size = FOURIER_FEATURES + 1

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            f = features(np.stack(batch["x"]))
            total += f.T @ np.column_stack([f, batch["label"]])
        yield pd.DataFrame({"row": np.arange(size), "sums": list(total)})

    sums = rows.select("x", "label").mapInPandas(partial, "row int, sums array<double>")
    added = sums.groupBy("row").agg(*[F.sum(F.col("sums")[at]).alias(f"c{at}") for at in range(size + 1)])
    total = np.array([row[1:] for row in added.orderBy("row").collect()], np.float64)
    return total[:, :-1], total[:, -1]


def train_quality(docs: DataFrame, labels: DataFrame, may_learn: Column) -> QualityModel:
    """Fit on documents for which ``may_learn`` (a condition on doc_id) holds.

    ``labels`` has doc_id and quality (0 or 1). At most LABELLED_TEXTS texts are used: three
    quarters for the regression, the others to calibrate it. Where there are too few, or all
    have one label, every score is the mean label (1 without any).
    """
    spark = docs.sparkSession
    ship_code(spark)
    chosen = first_by_hash(labelled_ids(labels, "quality").where(may_learn), LABELLED_TEXTS)

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_statistics(texts)))

    stored = work_dir(spark, "quality")
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    texts_of(docs, chosen).select(statistics("text").alias("x"), "label", calibrates.alias("calibrates")).write.parquet(stored)
    rows = spark.read.schema("x array<double>, label int, calibrates boolean").parquet(stored)

    moments = [f(F.col("x")[at]) for f in (F.avg, F.stddev_pop) for at in range(STATISTICS)]
    kinds = "count(distinct label, calibrates)"
    seen, label, *moments = rows.agg(F.expr(kinds), F.avg("label"), *moments).first()
    if seen < 4:
        return QualityModel(constant=1.0 if label is None else label)
    mean, spread = np.array(moments, np.float64).reshape(2, STATISTICS)
    features = FourierFeatures(mean, np.maximum(spread, 1e-6))
    squares, products = _normal_equations(rows.where("not calibrates"), features)
    weights = np.linalg.solve(squares + RIDGE * np.eye(len(squares)), products)
    kept = rows.where("calibrates").select("x", "label").toPandas()
    corners = isotonic(features(np.stack(kept["x"])) @ weights, kept["label"].to_numpy(np.float64))
    return QualityModel(features, weights, corners)
