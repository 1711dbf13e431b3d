"""Fill-in-the-middle texts, stored token sequences and whitened embeddings, each against a plain version."""

import hashlib
import os
import random
import re
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from glycolens.llm import infilling, sequences, whitening

SCHEMA = "doc_id long, text string, ids int, `form` string"
ODD = [None, "", "\n", "\n\n\n", "a", "a\nb", "a\r\nb\n", "one\ntwo\nthree\nfour\n", "x <S> y\n", "<", "<\nS>\n<S\n",
       "é\nü\n日本\n" * 50, "one\ntwo\nthree\nfour\n", "word " * 5000, "<|endoftext|> x<|endoftext|>\n", "y\x00z \x1c\x85 w"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns whose names the operators also use."""
    return spark.createDataFrame([(i, text, None, None) for i, text in enumerate(ODD)], SCHEMA)


def vocabulary(name):
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)
    if not os.path.exists(path):
        pytest.skip("no vocabulary files")
    return path


def plain_infilling(doc_id, text, percent, spm_percent):
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    spm = h[3] % 100 < spm_percent
    return (len(units), "spm" if spm else "psm", len(prefix), len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}")


@pytest.mark.parametrize("percent, spm_percent", [(100, 50), (40, 100)])
def test_infilling_equals_a_plain_version_and_can_be_undone(docs, percent, spm_percent):
    out = infilling.fill_in_middle(docs, percent=percent, spm_percent=spm_percent)
    rows = out.withColumn("back", infilling.restored()).collect()
    assert {r["doc_id"]: tuple(r)[1:-1] for r in rows} == {
        i: plain_infilling(i, text or "", percent, spm_percent) for i, text in enumerate(ODD)}
    assert all(r["back"] == (ODD[r["doc_id"]] or "") for r in rows)
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0
    assert infilling.fill_in_middle(docs.select(F.lit(None).cast("long").alias("doc_id"), "text")).count() == len(ODD)


def test_lines_of_long_texts(monkeypatch):
    monkeypatch.setattr(infilling, "MATCH_CHARS", 7)
    draw = random.Random(1)
    for _ in range(200):
        text = "".join(draw.choice("ab\n") for _ in range(draw.randrange(60)))
        assert infilling.line_ends(text).tolist() == [m.end() for m in re.finditer(r"[^\n]*\n|[^\n]+", text)]


def random_texts(many):
    draw = random.Random(2)
    signs = [*"ab1é日'.,;:!?)\n\t ", "\xa0", "\u180e", "\ufeff", "\u2028", "\x1c", "\x85", "e\u0301", "  ", "'s", "'ll",
             " the", "<|endoftext|>", "\r\n"]
    return ["".join(draw.choice(signs) for _ in range(draw.randrange(25))) for _ in range(many)]


@pytest.mark.parametrize("length", [8, 1024])
def test_stored_sequences(spark, length):
    path = vocabulary("byte_bpe_50k.tiktoken")
    from tokenizers import Tokenizer
    encode = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")).encode
    texts = ODD + random_texts(3000)
    docs = spark.createDataFrame([(i, text, None, None) for i, text in enumerate(texts)], SCHEMA)
    want = [encode(text or "", add_special_tokens=False).ids + [2] for text in texts]
    folder = f"{tempfile.mkdtemp(prefix='sequences-')}/store"
    got = sequences.write_sequences(docs.repartition(5), path, folder, length).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == list(range(len(texts)))
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in got] == want
    starts = np.cumsum([0, *map(len, want)]).tolist()
    assert [(r["start"], r["n_tokens"]) for r in got] == list(zip(starts, map(len, want)))
    # The files by themselves: equal lengths, and masks that leave out the padding only.
    files = sorted(name for name in os.listdir(folder) if re.fullmatch(r"part-\d+-[0-9a-f]+\.arrow", name))
    tokens = []
    for file in map(sequences.SequenceFile, (f"{folder}/{name}" for name in files)):
        for ids, mask in map(file.__getitem__, range(len(file))):
            mask = mask.to_numpy(zero_copy_only=False)
            assert len(ids) == len(mask) == length and not ids[~mask].any()
            tokens += ids[mask].tolist()
    assert tokens == [token for ids in want for token in ids]
    with pytest.raises(Exception, match="already holds"):
        sequences.write_sequences(docs, path, folder, length)


def test_no_documents_make_an_empty_store(spark, docs):
    folder = f"{tempfile.mkdtemp(prefix='sequences-')}/store"
    assert sequences.write_sequences(docs.limit(0), vocabulary("byte_bpe_50k.tiktoken"), folder).count() == 0


def test_checksums_of_the_stored_table(spark, odd):
    path = vocabulary("byte_bpe_50k.json")
    from tokenizers import Tokenizer
    encode = Tokenizer.from_file(path).encode
    before = 0
    texts = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").orderBy("doc_id").limit(60).collect()
    got = {r["doc_id"]: r for r in sequences.write_sequences_job(spark, odd).collect()}
    for doc_id, text in texts:
        ids = np.array(encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert tuple(got[doc_id]) == (doc_id, before, len(ids), zlib.crc32(ids.tobytes()))
        before += len(ids)


def table(spark, vectors):
    """Vectors with ids, with columns whose names the operator also uses."""
    return spark.createDataFrame([(i, v, None, None) for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<double>, n int, x int")


def check_whitening(spark, vectors, components, rtol=1e-7):
    usable = {i: v for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all()}
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in usable.items()}
    fit = np.array(sorted({tuple(x) for x in whole.values()}))
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    rows = whitening.whiten(table(spark, vectors), components).collect()
    assert sorted((r["vec_id"], r["component"]) for r in rows) == [
        (i, c) for i in sorted(whole) for c in range(1, components + 1)]
    signs = {}
    for r in rows:
        x, c = whole[r["vec_id"]], r["component"] - 1
        assert r["n"] == n and r["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
        want = (x - sums / n) @ directions[:, c] / np.sqrt(values[c])
        sign = signs.setdefault(c, np.sign(want * r["whitened"])) if abs(want) > 1e-3 else signs.get(c, 1)
        assert abs(abs(r["whitened"]) - abs(want)) < 1e-6 and (abs(want) < 1e-3 or sign * want * r["whitened"] > 0)
        assert np.isclose(r["explained"], values[c] / values.sum(), rtol=rtol) and r["identity_error"] < 1e-9


def test_whitening_equals_the_eigenvectors_of_the_covariance(spark):
    draw = np.random.default_rng(4)
    rows = (draw.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5] + 3).tolist()
    odd = [None, [float("nan")] * 6, [None] + [1.0] * 5, [float("inf")] * 6]
    check_whitening(spark, rows + odd + rows[:1] * 200, 4)


def test_whitening_dependent_columns(spark):
    draw = np.random.default_rng(5)
    a = np.floor(draw.normal(size=(200, 3)) * [2000, 300, 40])
    rows = np.column_stack([a, a[:, 0] + a[:, 1], np.full(200, 7), a[:, 0]]) / 256
    check_whitening(spark, rows.tolist(), 3)
    assert whitening.whiten(table(spark, rows.tolist()), 6).where("component > 3").count() == 0


def test_whitening_without_spread(spark):
    assert whitening.whiten(table(spark, [[1.0, 2.0]] * 5)).count() == 0
    assert whitening.whiten(table(spark, [None, []])).count() == 0
    assert whitening.whiten(table(spark, [[1.0]]).limit(0)).count() == 0
    # Vectors of another length than most are left out; huge values have no whole deviation.
    assert whitening.whiten(table(spark, [[1.0, 2.0], [2.0, 1.0], [3.0]]), 1).count() == 2
    assert whitening.whiten(table(spark, [[1e15, 0.0], [0.0, 1.0]]), 1).where("deviation is null").count() == 2
