"""Text quality from trusted good texts and unlabelled ones.

Only good texts are labelled; the rest is a mixture of good and bad. The share
of good ones in it (the class prior) is estimated first. A linear model then
minimises the non-negative unbiased risk: the loss of calling good texts bad,
plus the loss of calling unlabelled texts good, less the part of it that the good
ones among them cause, held at zero from below.

Features describe style, not words: how often each run of three character kinds
(lower case, upper case, digit, space, single marks, ...) occurs, and how often a
word repeats the one before.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glycolens.llm.arrow import byte_slices
from glycolens.llm.sampling import fold, sample_ids

# Character kinds: each string is one kind; other ASCII marks share kind 0.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r", ".",
         ",;:", "!?", "'\"()-", "*#$%&@", "<>{}[]|\\/=_+~^`"]
N_KINDS = len(KINDS) + 2
KIND = np.zeros(256, dtype=np.int32)
for _number, _characters in enumerate(KINDS, 1):
    KIND[list(_characters.encode())] = _number
KIND[128:] = N_KINDS - 1
N_FEATURES = N_KINDS ** 3 + 1


def style(text: str) -> np.ndarray:
    """Square roots of the shares of runs of three character kinds and of repeated words."""
    kinds = KIND[np.frombuffer(text.encode(), dtype=np.uint8)]
    if len(kinds) < 3:
        return np.zeros(N_FEATURES, dtype=np.float32)
    runs = (kinds[:-2] * N_KINDS + kinds[1:-1]) * N_KINDS + kinds[2:]
    shares = np.bincount(runs, minlength=N_FEATURES) / len(runs)
    words = text.split()
    shares[-1] = sum(map(eq, words, words[1:])) / max(1, len(words))
    return np.sqrt(shares).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 300,
        rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights (the last is the bias) that minimise the non-negative unbiased risk."""
    used = np.append(np.maximum(good.max(0), unlabelled.max(0)) > 0, True)
    good, unlabelled = (np.hstack([x, np.ones((len(x), 1), np.float32)])[:, used]
                        for x in (good, unlabelled))
    weights, mean, square = (np.zeros(good.shape[1], np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        # Logistic losses; the chance of the wrong answer is the size of the gradient.
        of_good, of_rest = good @ weights, unlabelled @ weights
        negative = np.logaddexp(0, of_rest).mean() - prior * np.logaddexp(0, of_good).mean()
        gradient = (unlabelled.T @ sigmoid(of_rest) / len(unlabelled)
                    - prior * (good.T @ sigmoid(of_good)) / len(good))
        if negative >= 0:
            gradient = gradient - prior * (good.T @ sigmoid(-of_good)) / len(good)
        else:
            gradient = -gradient  # step back until the risk of the bad class is not negative
        gradient = gradient + decay * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weights = weights - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    full = np.zeros(len(used))
    full[used] = weights
    return full


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled.

    A model that tells the two samples apart is fitted on half of each. Above any
    score, the other halves hold at least that share times as many unlabelled
    texts as good ones; the smallest such ratio is the estimate.
    """
    weights = fit(good[::2], unlabelled[::2], 0.5)
    of_good, of_rest = (np.sort(x[1::2] @ weights[:-1]) for x in (good, unlabelled))
    cuts = np.quantile(of_good, np.linspace(0, 0.9, 91))
    above_good = 1 - np.searchsorted(of_good, cuts) / len(of_good)
    above_rest = 1 - np.searchsorted(of_rest, cuts) / len(of_rest)
    slack = np.sqrt(np.log(20) / (2 * len(of_rest))) + np.sqrt(np.log(20) / (2 * len(of_good)))
    ratio = (above_rest + slack) / above_good
    best = int(np.argmin(ratio))
    return float(np.clip(above_rest[best] / above_good[best], 0.05, 0.98))


def _features(docs: DataFrame, ids: DataFrame) -> np.ndarray:
    def styles(batches):
        for part in byte_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [pa.array([style(t).astype("<f2").tobytes() for t in part.column("text").to_pylist()])],
                ["style"])

    rows = docs.join(F.broadcast(ids), "doc_id").select("text").mapInArrow(styles, "style binary")
    found = rows.orderBy("style").collect()
    return np.array([np.frombuffer(r["style"], "<f2") for r in found], dtype=np.float32)


def score_quality(docs: DataFrame, good_ids: DataFrame, learn: Column, sample: int = 3000,
                  threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: near 1 for good, near 0 for bad ones.

    ``good_ids`` lists trusted good documents (column ``doc_id``); ``learn`` is a
    condition over ``doc_id`` that both they and the unlabelled texts must meet to
    be learned from. At most ``sample`` of either kind are used, chosen by hash;
    all rows are scored, with their text alone. Returns ``doc_id, score,
    predicted`` (1 from ``threshold`` on). A null text is an empty one; short texts
    without features get the score of the model's bias. With nothing to learn from,
    every score is 0.5. Repeated rows are scored each.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    good = _features(source, sample_ids(good_ids.where(learn), sample))
    rest = _features(source, sample_ids(source.where(learn), sample))
    if len(good) >= 4 and len(rest) >= 4:
        weights = fit(good, rest, estimate_prior(good, rest))
    else:
        weights = np.zeros(N_FEATURES + 1)
    id_type = source.schema["doc_id"].dataType.simpleString()

    def score(batches):
        for part in byte_slices(batches, "text"):
            values = [float(style(t) @ weights[:-1]) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sigmoid(np.array(values) + weights[-1]))],
                ["doc_id", "score"])

    return source.mapInArrow(score, f"doc_id {id_type}, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def score_quality_job(spark: SparkSession, base: str) -> DataFrame:
    """Quality of the ``documents`` table; a fifth of the ids is held out from learning."""
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    good = spark.read.parquet(f"{base}/labels.parquet").where("quality = 1")
    found = score_quality(spark.read.parquet(f"{base}/documents.parquet"), good, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
