"""Language identification with string kernels.

A text is the set of byte n-grams of its lower-cased form, for several n at once
(the blended spectrum). The kernel of two texts is the cosine of their sets. A
few landmark texts per language stand for all others (Nystroem approximation),
and one ridge regression per language is solved on the kernel values. Both steps
are linear in the n-gram sets, so they fold into one weight per n-gram and
language, and scoring is a matrix product per batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glycolens.llm.arrow import byte_slices
from glycolens.llm.sampling import fold, sample_by_class

GRAMS = (1, 2, 3, 4)
SIZE_BITS = 15
BLOCK = 256
UNKNOWN = "und"


def gram_sets(texts: list[str]) -> np.ndarray:
    """Presence of every hashed n-gram (columns) in every text (rows)."""
    present = np.zeros((len(texts), 1 << SIZE_BITS), dtype=np.uint8)
    for row, text in enumerate(texts):
        raw = np.frombuffer(text.lower().encode(), dtype=np.uint8).astype(np.uint32)
        code = np.zeros(len(raw) + 1, dtype=np.uint32)
        for n in range(1, min(max(GRAMS), len(raw)) + 1):
            code = code[:-1] * np.uint32(257) + raw[n - 1:] + np.uint32(1)
            if n in GRAMS:
                mixed = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)
                present[row, mixed >> np.uint32(32 - SIZE_BITS)] = 1
    return present


def unit_sets(texts: list[str]) -> np.ndarray:
    """The same, scaled to length 1, so that a product of two rows is their kernel."""
    present = gram_sets(texts).astype(np.float32)
    return present / np.maximum(np.sqrt(present.sum(1, keepdims=True)), 1)


def fit_weights(landmarks: np.ndarray, kernel: np.ndarray, classes: np.ndarray, n_classes: int,
                ridge: float) -> np.ndarray:
    """Weights per n-gram and class from landmark sets and the sample's kernel values; the
    last ones give 1 for all texts of the sample."""
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    keep = values > 1e-6 * max(values.max(), 1e-12)
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = kernel @ root
    share = np.bincount(classes, minlength=n_classes)[classes]
    weight = (1 / share)[:, None]  # every language counts alike
    target = np.where(classes[:, None] == np.arange(n_classes), 1.0, -1.0)
    target = np.column_stack([target, np.ones(len(classes))])
    gram = features.T @ (weight * features) + ridge * np.eye(features.shape[1])
    return (landmarks.T @ (root @ np.linalg.solve(gram, features.T @ (weight * target)))
            ).astype(np.float32)


def _fit(docs: DataFrame, learn: Column, landmarks: int, sample: int, ridge: float):
    """Learned languages in order, and the weights."""
    ids = sample_by_class(docs.where(learn), "lang", sample)
    chosen = (docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
              .where(F.col("text").rlike(r"\p{L}")))

    def sets(batches):
        for part in byte_slices(batches, "text"):
            for row, text in zip(part.to_pylist(), part.column("text").to_pylist()):
                codes = np.flatnonzero(gram_sets([text])[0]).astype("<u2").tobytes()
                yield pa.RecordBatch.from_pylist([{"lang": row["class"], "codes": codes}])

    anchors = (chosen.where(F.col("rank") <= landmarks).mapInArrow(sets, "lang string, codes binary")
               .orderBy("lang", "codes").collect())
    if not anchors:
        return [], None
    marks = np.zeros((len(anchors), 1 << SIZE_BITS), dtype=np.float32)
    for row, anchor in enumerate(anchors):
        codes = np.frombuffer(anchor["codes"], "<u2")
        marks[row, codes] = 1 / np.sqrt(len(codes))

    def kernels(batches):
        for part in byte_slices(batches, "text"):
            texts = part.column("text").to_pylist()
            for at in range(0, len(texts), BLOCK):
                values = unit_sets(texts[at:at + BLOCK]) @ marks.T
                yield pa.RecordBatch.from_arrays(
                    [part.column("class").slice(at, BLOCK),
                     pa.array([v.tobytes() for v in values.astype("<f4")])], ["lang", "kernel"])

    rows = chosen.mapInArrow(kernels, "lang string, kernel binary").orderBy("lang", "kernel").collect()
    langs = sorted({r["lang"] for r in rows})
    kernel = np.array([np.frombuffer(r["kernel"], "<f4") for r in rows], dtype=np.float64)
    classes = np.array([langs.index(r["lang"]) for r in rows])
    return langs, fit_weights(marks, kernel, classes, len(langs), ridge)


def identify_languages(docs: DataFrame, learn: Column, landmarks: int = 48, sample: int = 600,
                       ridge: float = 1e-3, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """Predict the language of every whole text.

    The model is fitted on texts with a language where ``learn`` (a condition
    over ``doc_id``) holds: at most ``sample`` of every language, chosen by hash,
    with the first ``landmarks`` of them as landmarks. All rows are scored, with
    their text alone. Returns ``doc_id, lang_pred, score, likeness``; the score (0 to
    1) compares the learned languages with each other. ``likeness`` is about 1 for texts in
    learned languages, mixed ones too, and near 0 for texts unlike all of them. A text that is null or has
    no letter is ``und`` with score 0 and likeness null, as is every text if there is
    nothing to learn from. Repeated rows are scored each.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                         F.col(lang_col).cast("string").alias("lang"))
    langs, weights = _fit(source, learn, landmarks, sample, ridge)
    id_type = source.schema["doc_id"].dataType.simpleString()

    def score(batches):
        for part in byte_slices(batches, "text"):
            for at in range(0, part.num_rows, BLOCK):
                block = part.slice(at, BLOCK)
                values = unit_sets(block.column("text").to_pylist()) @ weights
                values, likeness = values[:, :-1], values[:, -1]
                chance = np.exp(4 * (values - values.max(1, keepdims=True)))
                best = values.argmax(1)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array([langs[b] for b in best]),
                     pa.array(1 / chance.sum(1).astype(float)), pa.array(likeness.astype(float)),
                     block.column("letters")],
                    ["doc_id", "lang_pred", "score", "likeness", "letters"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = source.select("doc_id", "text", letters.alias("letters"))
    if langs:
        rows = rows.mapInArrow(score, f"doc_id {id_type}, lang_pred string, score double, likeness double, "
                                     "letters boolean")
    else:
        rows = rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(None).cast("double").alias("likeness"), "letters")
    return rows.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN)
                       .alias("lang_pred"),
                       F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
                       F.when(F.col("letters"), F.col("likeness")).alias("likeness"))


def identify_languages_job(spark: SparkSession, base: str) -> DataFrame:
    """Languages of the ``documents`` table; a quarter of the ids is held out from learning."""
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    found = identify_languages(spark.read.parquet(f"{base}/documents.parquet"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "likeness")
