"""Corpus operators over the test tables: held-out accuracy, recall, and the pipeline."""

import base64
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from glycolens.llm import language, neighbours, quality
from glycolens.session import materialize


def test_languages_held_out(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    rows = language.identify_languages_job(spark, base).where("held_out").join(truth, "doc_id").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.98


def test_texts_unlike_every_language_are_dropped(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    draw = random.Random(3)
    junk = [draw.randbytes(400).hex(), base64.b64encode(draw.randbytes(900)).decode(),
            "".join(draw.choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(2000))]  # made up for the test
    rows = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(junk)], "doc_id long, text string")
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(rows, allowMissingColumns=True), base)
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert not ids & {-1, -2, -3}
    good = spark.read.parquet(f"{base}/labels.parquet").where("quality = 1").join(docs, "doc_id")
    assert {r["doc_id"] for r in good.select("doc_id").collect()} <= ids


def test_quality_held_out(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    truth = spark.read.parquet(f"{base}/labels.parquet")
    rows = quality.score_quality_job(spark, base).where("held_out").join(truth, "doc_id").collect()
    assert np.mean([r["quality"] == r["predicted"] for r in rows]) > 0.97


def test_neighbour_recall(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    usable = {r["vec_id"]: np.array(r["embedding"], dtype=float) for r in rows
              if r["embedding"] and None not in r["embedding"] and np.isfinite(r["embedding"]).all() and any(r["embedding"])}
    ids = np.array(sorted(usable))
    units = np.array([usable[i] / np.linalg.norm(usable[i]) for i in ids])
    want = set()
    for at in np.flatnonzero(ids % 50 == 0):
        near = units @ units[at]
        near[at] = -2
        want |= {(ids[at], ids[other]) for other in np.argsort(-near, kind="stable")[:5]}
    got = neighbours.nearest_neighbours_job(spark, odd).collect()
    assert len(got) == len(want) and len({(r["query_id"], r["vec_id"]) for r in got} & want) >= 0.9 * len(want)


def test_equal_vectors_are_all_found(spark):
    rows = [(i, [1.0, 0.0]) for i in range(60)] + [(60, None), (61, [0.0, 0.0]), (62, [float("nan"), 1.0]), (63, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, table["vec_id"] == 3).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [0, 1, 2, 4, 5]
    assert neighbours.nearest_neighbours(table.limit(0), table["vec_id"] == 3).count() == 0


def test_queries_are_not_multiplied_by_shards_in_the_driver(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(1, 60)], "vec_id long, embedding array<double>")
    index = materialize(neighbours.build_index(table, shard_rows=10), "small-shards")
    found = neighbours.search_index(index, table.where("vec_id % 5 = 0"), k=2)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    near = {r["query_id"]: r["vec_id"] for r in found.where("rank = 1").collect()}
    assert len(near) == 11 and all(abs(a - b) == 1 for a, b in near.items())


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_pipeline_packs_what_its_stages_keep(spark, data_root, name):
    base = os.path.join(data_root, name)
    packed = corpus_pipeline.run(spark, base)
    assert packed.count() > 0
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0
