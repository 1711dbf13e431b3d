"""Clean, deduplicate and pack a corpus: documents in, training sequences out.

Every stage takes ``(spark, docs, base)`` and returns the documents that go on, with
the columns of ``documents``; the last one returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycolens.llm.benchmarks import find_benchmark_items
from glycolens.llm.language import UNKNOWN, identify_languages
from glycolens.llm.packing import pack_documents
from glycolens.llm.repeats import remove_repeats
from glycolens.llm.simhash import near_copies
from glycolens.session import fresh_dir


# Texts this unlike the learned languages go. Short ones have few n-grams, so they get the benefit of the doubt.
UNLIKE, UNLIKE_IF_SHORT, SHORT_CHARS = 0.65, 0.5, 200


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents without a recognisable language: null, without letters, or unlike all languages
    of the table. Repeated rows go or stay together."""
    found = identify_languages(docs, F.lit(True)).where((F.col("lang_pred") == UNKNOWN) | (F.col("likeness") < UNLIKE))
    short = F.length(docs["text"]) < SHORT_CHARS
    unlike = found["likeness"] < F.when(short, UNLIKE_IF_SHORT).otherwise(UNLIKE)
    gone = (docs["doc_id"] == found["doc_id"]) & ((found["lang_pred"] == UNKNOWN) | unlike)
    return docs.join(found, gone, "left_anti")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    copies = near_copies(docs).where(F.col("doc_id") != F.col("component_id"))
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut strings of 100 bytes that occur earlier; documents left empty by it go."""
    cut = remove_repeats(docs, whole_characters=True, carry=docs.columns)
    text = F.when(F.size("removed") > 0, F.col("kept").cast("string")).otherwise(F.col("carried.text"))
    changed = {"text": F.col("_text"), "n_chars": F.coalesce(F.length("_text"), F.lit(0)).cast("long")}
    return (cut.withColumn("_text", text).where("size(removed) = 0 or trim(_text) != ''")
            .select(*(changed.get(name, F.col("carried")[name]).alias(name) for name in docs.columns)))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = find_benchmark_items(docs, spark.read.parquet(f"{base}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack what is left into sequences of at most 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing the result of each."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name.replace(' ', '-')}")
        result = stage(spark, docs, base)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
