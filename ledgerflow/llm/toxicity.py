"""Toxicity scores learnt from confirmed toxic examples and unlabelled text.

Only some toxic documents are known, and the rest of the corpus is unlabelled rather than
clean. The classifier therefore minimises a positive-unlabelled risk: the loss on known
toxic texts, weighted by the share of toxic documents, plus what the unlabelled texts lose
as clean ones beyond the part that hidden toxic texts among them explain. That second part
cannot be negative in truth, so the estimate is kept from falling below zero.

Features are words and word beginnings, each counted once a text, whatever its length.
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

# Bounds of what the classifier is trained on.
TOXIC_EXAMPLES = 4_000
UNLABELLED_TEXTS = 12_000
FEATURES = 2_000
# A feature is used only if chance hardly explains how often toxic texts have it.
LEAST_SURPRISE = 8.0

BEGINNINGS = (4, 5, 6)
_WORD = re.compile(r"\w+")


def text_features(text: str) -> set[str]:
    """Lower-case words of ``text`` and, marked by a dash, the beginnings of longer words."""
    words = set(_WORD.findall(text.lower()))
    return words.union(*({f"{w[:n]}-" for w in words if len(w) > n} for n in BEGINNINGS))


@dataclass
class ToxicityModel:
    """A linear classifier over the presence of features."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is toxic. Null counts as empty, whose score is the bias alone."""
        weights, total = self.weights, self.bias
        for feature in text_features(text or ""):
            if feature in weights:
                total += weights[feature]
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    def column(self, text: str) -> Column:
        """The score of the text column ``text``."""
        model = self

        @F.pandas_udf("double")
        def toxicity(texts: pd.Series) -> pd.Series:
            return texts.map(model.score).astype("float64")

        return toxicity(F.col(text))


def _loss_slope(margin: np.ndarray) -> np.ndarray:
    """Slope of log(1 + exp(-margin))."""
    return -1 / (1 + np.exp(np.clip(margin, -30, 30)))


def train_positive_unlabelled(
    toxic: list[np.ndarray], unlabelled: list[np.ndarray], share: float, features: int, steps: int = 400, decay: float = 1e-3
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled risk by gradient steps (Adam).

    ``toxic`` and ``unlabelled`` hold the feature numbers of each text, ``share`` is the
    share of toxic texts in the corpus.
    """
    counts = np.array([len(x) for x in toxic + unlabelled])
    which = np.concatenate(toxic + unlabelled).astype(np.int64)
    text = np.repeat(np.arange(len(counts)), counts)
    p = len(toxic)
    w, m, v = np.zeros(features + 1), np.zeros(features + 1), np.zeros(features + 1)
    w[-1] = np.log(share / (1 - share))
    for step in range(1, steps + 1):
        z = np.bincount(text, w[which], len(counts)) + w[-1]
        clean = np.logaddexp(0, z)  # loss of a text as a clean one
        hidden = clean[p:].mean() - share * clean[:p].mean()
        slope = np.zeros(len(counts))
        slope[:p] = share * _loss_slope(z[:p]) / p
        sign = 1.0 if hidden >= 0 else -1.0
        if hidden < 0:
            slope[:p] = 0  # below zero, only the clean part is corrected
        slope[p:] -= sign * _loss_slope(-z[p:]) / (len(counts) - p)
        slope[:p] += sign * share * _loss_slope(-z[:p]) / p
        gradient = np.append(np.bincount(which, slope[text], features) + decay * share * w[:-1], slope.sum())
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        w -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def _feature_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = {True: Counter(), False: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[toxic].update(text_features(text))
        for toxic, found in counts.items():
            yield pd.DataFrame({"feature": list(found), "toxic": toxic, "texts": list(found.values())})


def train_toxicity(docs: DataFrame, labels: DataFrame, may_learn: Column) -> ToxicityModel:
    """Train on documents for which ``may_learn`` (a condition on doc_id) holds.

    ``labels`` has doc_id and toxic (0 or 1). At most TOXIC_EXAMPLES toxic texts and
    UNLABELLED_TEXTS texts of any kind are used. The share of toxic documents is estimated
    from all labels that may be learnt from. Without a toxic example every score is 0.
    """
    spark = docs.sparkSession
    ship_code(spark)
    known = labelled_ids(labels, "toxic").where(may_learn)
    share = known.agg(F.avg("label")).first()[0]
    if not share:
        return ToxicityModel({}, -30.0)
    share = min(share, 0.95)
    toxic = first_by_hash(known.where("label = 1").select("doc_id"), TOXIC_EXAMPLES)
    others = first_by_hash(docs.select("doc_id").where(may_learn), UNLABELLED_TEXTS)
    chosen = toxic.withColumn("toxic", F.lit(True)).union(others.withColumn("toxic", F.lit(False)))
    stored = work_dir(spark, "toxicity")
    texts_of(docs, chosen).select("text", "toxic").write.parquet(stored)
    sample = spark.read.schema("text string, toxic boolean").parquet(stored)

    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if not sizes.get(True) or not sizes.get(False):
        return ToxicityModel({}, -30.0)
    counts = sample.mapInPandas(_feature_counts, "feature string, toxic boolean, texts long").groupBy("feature")
    in_toxic = F.coalesce(F.sum(F.when(F.col("toxic"), F.col("texts"))), F.lit(0))
    in_any = F.coalesce(F.sum(F.when(~F.col("toxic"), F.col("texts"))), F.lit(0))
    # how surprising a feature's count in toxic texts is at its rate in all texts (Poisson deviance)
    expected = (F.col("others") + 0.5) * (sizes[True] / sizes[False])
    surprise = F.col("count") * F.log(F.col("count") / expected) - (F.col("count") - expected)
    telling = counts.agg(in_toxic.alias("count"), in_any.alias("others")).where(F.col("count") > 2 * expected)
    telling = telling.select("feature", surprise.alias("surprise")).where(F.col("surprise") >= LEAST_SURPRISE)
    names = [row["feature"] for row in telling.orderBy(F.desc("surprise"), "feature").limit(FEATURES).collect()]
    if not names:
        return ToxicityModel({}, float(np.log(share / (1 - share))))
    number = {name: at for at, name in enumerate(names)}

    @F.pandas_udf("array<int>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: sorted(number[f] for f in text_features(text) if f in number))

    rows = sample.select("toxic", found("text").alias("found")).collect()
    by_kind = {kind: [np.array(row["found"], np.int64) for row in rows if row["toxic"] == kind] for kind in (True, False)}
    weights, bias = train_positive_unlabelled(by_kind[True], by_kind[False], share, len(names))
    return ToxicityModel({name: float(w) for name, w in zip(names, weights) if abs(w) > 1e-3}, bias)
