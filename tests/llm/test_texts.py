"""Corpus operators on small, odd tables, each against a plain version of itself."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from glycolens.llm import benchmarks, language, licenses, packing, quality, repeats, simhash, suffixes, tokens, urls
from glycolens.llm.graph import connected_components

VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, length int, `key` string"
ODD = [None, "", " ", "\n\n", "a", "Hello  world !\n", "<|endoftext|> x<|endoftext|>", "é" * 300, "ab" * 4000,
       "the cat sat on the mat " * 200, "the cat sat on the mat " * 200, "日本語のテキスト" * 90, "x\x00y \x1c z"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns whose names the operators also use."""
    return spark.createDataFrame([(i, text, None, None) for i, text in enumerate(ODD)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name):
    path = os.path.join(VOCABULARIES, name)
    if not os.path.exists(path):
        pytest.skip("no vocabulary files")
    return path


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts(docs, empty, name):
    path = vocabulary(name)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        encode = SentencePieceProcessor(model_file=path).encode
    else:
        from tokenizers import Tokenizer
        encode = lambda text, t=Tokenizer.from_file(path): t.encode(text, add_special_tokens=False).ids
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in tokens.token_counts(docs, path).collect()}
    assert got == {i: (len((t or "").encode()), len(encode(t or ""))) for i, t in enumerate(ODD)}
    assert tokens.token_counts(empty, path).count() == 0


def test_packing_is_gapless_and_keeps_all_ids(docs, empty):
    path = vocabulary("byte_bpe_50k.tiktoken")
    from tokenizers import Tokenizer
    encoder = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, path, capacity=64, with_ids=True).orderBy("sequence_id", "offset").collect()
    ends, texts = {}, {}
    for r in rows:
        assert r["offset"] == ends.get(r["sequence_id"], 0) and zlib.crc32(r["ids"]) == r["ids_crc32"]
        ends[r["sequence_id"]] = r["offset"] + r["length"]
        texts.setdefault(r["doc_id"], {})[r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
    assert max(ends.values()) <= 64
    for i, text in enumerate(ODD):
        want = encoder.encode(text or "", add_special_tokens=False).ids + [2]
        assert sum((part for _, part in sorted(texts[i].items())), []) == want
    assert packing.pack_documents(empty, path).count() == 0


def test_plan_needs_few_sequences():
    random.seed(1)
    for _ in range(20):
        lengths = [random.randint(1, 100) for _ in range(3000)]
        counts = {n: lengths.count(n) for n in set(lengths)}
        filled = {}
        runs = sorted(packing.plan_sequences(counts, 100))
        for (length, rank, first, offset), after in zip(runs, [*runs[1:], (0, 0)]):
            many = (after[1] if after[0] == length else counts[length]) - rank
            for sequence in range(first, first + many):
                filled.setdefault(sequence, []).append((offset, length))
        for items in filled.values():
            ends = [0, *np.cumsum([length for _, length in sorted(items)])]
            assert [offset for offset, _ in sorted(items)] == ends[:-1] and ends[-1] <= 100
        assert len(filled) <= 1.02 * max(sum(lengths) / 100, sum(n > 50 for n in lengths)) + 1


def test_suffix_array():
    random.seed(2)
    for _ in range(1500):
        text = [random.randint(0, random.choice([0, 1, 2, 90])) for _ in range(random.randint(0, 25))]
        text *= random.randint(1, 3)
        want = sorted(range(len(text)), key=lambda i: text[i:])
        assert suffixes.suffix_array(np.array(text, dtype=np.int64)).tolist() == want


def without_repeats(rows, length):
    """Kept bytes by a set of all strings seen."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - length + 1):
            if raw[at:at + length] in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(raw[at:at + length])
        out[doc_id] = bytes(b for b, g in zip(raw, gone) if not g)
    return out


@pytest.mark.parametrize("largest", [2000, 1])
def test_repeats(spark, docs, empty, monkeypatch, largest):
    monkeypatch.setattr(repeats, "MOST_SNIPPETS", largest)  # 1: all buckets count as too large
    random.seed(3)
    parts = ["".join(random.choice("ab é") for _ in range(random.randint(1, 240))) for _ in range(20)]
    rows = [(100 + i, "".join(random.choice(parts) for _ in range(random.randint(0, 8)))) for i in range(40)]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(both).collect()}
    assert got == without_repeats([*enumerate(ODD), *rows], 100)
    assert repeats.remove_repeats(empty).count() == 0
    whole = repeats.remove_repeats(both, whole_characters=True, carry=["text"]).collect()
    assert all(bytes(r["kept"]).decode() == (r["carried"]["text"] or "") or r["removed"] for r in whole)


def test_only_parts_that_can_repeat_are_sorted():
    random.seed(5)
    anchor, one, two, three = (bytes(random.choices(range(256), k=k)) for k in (20, 80, 80, 80))
    snippet = lambda doc_id, before, behind: (doc_id, 7, 81, 80, before + anchor + behind)
    assert repeats.parts_to_sort([snippet(1, one, two), snippet(2, two, three)], 100) == []
    # The 40 bytes before the anchor are the same in both, so are the strings that hold all of them.
    found = repeats.parts_to_sort([snippet(1, one, two), snippet(2, two[:40] + one[40:], three)], 100)
    assert found == [(1, 7, 41, 80, one + anchor + two[:40]), (2, 7, 41, 80, two[:40] + one[40:] + anchor + three[:40])]
    # The same behind the anchor: of strings with less than 40 bytes before it.
    found = repeats.parts_to_sort([snippet(1, one, three), snippet(2, two, three)], 100)
    assert found == [(1, 48, 40, 39, one[41:] + anchor + three), (2, 48, 40, 39, two[41:] + anchor + three)]


def test_a_repeated_text_is_one_row(spark):
    random.seed(7)
    text, other = ("".join(random.choices("abcdefgh", k=2000)) for _ in range(2))
    rows = [(1, text), (2, text), (3, other), (4, text[500:1500] + other[:700])]
    found = repeats.snippets(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), 100)
    known = {(r["doc_id"], r["start"], r["many"]) for r in found.where("repeated").collect()}
    assert (2, 0, 1901) in known and len(known) == 3


@pytest.mark.parametrize("length", [20, 51])
def test_repeats_of_other_lengths(spark, length):
    random.seed(6)
    parts = ["".join(random.choices("ab", k=random.randint(1, 90))) for _ in range(12)]
    rows = [(i, "".join(random.choices(parts, k=random.randint(0, 6)))) for i in range(30)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length)
    assert {r["doc_id"]: bytes(r["kept"]) for r in found.collect()} == without_repeats(rows, length)


@pytest.mark.parametrize("broadcast", ["-1", "10MB"])
def test_texts_are_shuffled_once_to_cut_repeats(spark, docs, broadcast):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        found = repeats.remove_repeats(docs, carry=["length"])
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ReusedExchange" in plan


def plain_fingerprint(text):
    import re
    import xxhash
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies(docs, empty):
    got = {r["doc_id"]: r for r in simhash.near_copies(docs).collect()}
    prints = {i: plain_fingerprint(text) for i, text in enumerate(ODD)}
    assert {i: r["simhash"] % (1 << 64) for i, r in got.items()} == prints
    group = dict.fromkeys(prints)
    for i in prints:
        group[i] = min((group[j] for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2), default=i)
    assert {i: r["component_id"] for i, r in got.items()} == group
    assert simhash.near_copies(empty).count() == 0


@pytest.mark.parametrize("most", [1, 2, 3])
@pytest.mark.parametrize("largest", [3, 4096])
def test_near_links_connect_what_is_near(spark, largest, most):
    random.seed(4)
    values = [random.getrandbits(63) for _ in range(40)]
    for _ in range(160):
        values.append(random.choice(values) ^ sum({1 << random.randrange(63) for _ in range(random.randint(1, 3))}))
    values, group = sorted(set(values)), {}
    for value in values:
        near = {group[v] for v in group if (v ^ value).bit_count() <= most}
        group = {v: value if g in near else g for v, g in group.items()} | {value: value}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "simhash long"), most, largest=largest)
    root = {r["node"]: r["root"] for r in connected_components(links).collect()}
    pairs = lambda of: {(a, b) for a in values for b in values if of(a) == of(b)}
    assert pairs(group.get) == pairs(lambda v: root.get(v, v))


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_benchmark_items(spark, docs, empty):
    random.seed(5)
    letters = "abcdefgh "
    items = ["".join(random.choice(letters) for _ in range(90)).strip() for _ in range(12)]
    texts = []
    for i in range(60):
        copy = list(random.choice(items))
        for _ in range(random.randint(0, 8)):  # made-up typing errors
            copy[random.randrange(len(copy))] = random.choice(["", "x", "yz"])
        texts.append("".join(random.choice(letters) for _ in range(50)) + "".join(copy) + " tail")
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, items[0])], "item_id long, text string")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {tuple(r) for r in benchmarks.find_benchmark_items(rows, bench).collect()}
    want = set()
    for i, text in enumerate(texts):
        for key, item in [*enumerate(items), (92, items[0])]:
            edits = plain_distance(benchmarks.normalise(item), benchmarks.normalise(text))
            if edits <= int(len(benchmarks.normalise(item)) * benchmarks.EDIT_SHARE):
                want.add((i, key, edits))
    assert got == want and want
    assert {tuple(r) for r in benchmarks.find_benchmark_items(rows, bench, items_at_once=4).collect()} == want
    assert benchmarks.find_benchmark_items(docs, bench).count() == 0
    assert benchmarks.find_benchmark_items(empty, bench.limit(0)).count() == 0


def test_url_rules(spark):
    hosts = ["a.example.net", "EXAMPLE.com", "x.org", "org", "notexample.com", "net:80", "b.c.example.com"]
    pages = [None, "", "no scheme", "http://", "://net/", "http://a.net?x=/de/"]
    pages += [f"http://{h}{p}" for h in hosts for p in ("", "/", "/de/1", "/en/", "/fr", "/fr/?q=1", "/DE/#x")]
    rows = urls.judge_urls(spark.createDataFrame(list(enumerate(pages)), "page_id long, url string"), urls.RULES)
    for row in rows.collect():
        host, path = urls.split_url(pages[row["page_id"]])
        fits = [rule for rule in urls.RULES for own, _, start in [rule.partition("/")]
                if ("." + host).endswith("." + own) and path.startswith("/" + start)]
        best = max(fits, key=len, default=None)
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, best, urls.RULES.get(best, "allow"))


def test_cascade_is_exact():
    keys = [f"k{i}" for i in range(4000)]
    listed = set(keys[:900])
    first = urls.Bloom(listed, 0.3, 0)
    cascade = urls.build_cascade(first, listed, {k for k in keys if k in first} - listed)
    assert {k for k in keys if k in cascade} == listed and len(cascade.levels) > 2


def test_licenses(spark, docs, empty):
    texts = ["Words.\nReleased under the MIT License.\nMore.", "This work is licenced under the GNU General Public "
             "License, version 3.", "You need a license to drive.", "Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0."]
    rows = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in rows} == {(0, "MIT"), (1, "GPL-3.0"), (3, "CC-BY-NC-4.0"), (4, "CC-BY-4.0")}
    assert [r["start"] for r in rows if r["doc_id"] == 0] == [7]
    assert licenses.find_licenses(docs).count() == licenses.find_licenses(empty).count() == 0


def test_all_licenses_of_a_line_are_found():
    find = licenses.Matcher(licenses.NOTICES)
    line = "Text under CC BY 4.0, code released under the MIT License"
    assert [(name, line[start:start + 5]) for name, start, *_ in find(line)] == [("CC-BY-4.0", "under"), ("MIT", "relea")]
    long = "this is one line of many words " * 60
    notices = "The software is licensed under the GNU General Public License, version 3. ", "Licensed under CC BY-SA 4.0. "
    found = find(long + notices[0] + long + notices[1] + long)
    assert [(name, start) for name, start, *_ in found] == [
        ("GPL-3.0", len(long) + notices[0].index("licensed")), ("CC-BY-SA-4.0", 2 * len(long) + len(notices[0]))]
    assert [f[0] for f in find("Licensed under the Apache License, Version 2.0 or the MIT license.")] == ["Apache-2.0", "MIT"]
    assert not find("Unlike the MIT License, this one is long.")


GNU_HEADER = """
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
MPL_HEADER = """
/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
BSD_TEXT = """
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
BSD_THIRD = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


@pytest.mark.parametrize("name, text", [
    ("GPL-2.0", GNU_HEADER.format("", "2")), ("GPL-3.0", GNU_HEADER.format("", "3")),
    ("LGPL-2.1", GNU_HEADER.format("Lesser ", "2.1")), ("LGPL-3.0", GNU_HEADER.format("Lesser ", "3")),
    ("AGPL-3.0", GNU_HEADER.format("Affero ", "3")), ("MPL-2.0", MPL_HEADER),
    ("BSD-2-Clause", BSD_TEXT.format("")), ("BSD-3-Clause", BSD_TEXT.format(BSD_THIRD)),
    ("CC-BY-SA-3.0", "under a Creative Commons Attribution-ShareAlike 3.0 Unported License"),
    ("ISC", """Permission to use, copy, modify, and distribute this software for any
     purpose with or without fee is hereby granted, provided that the above
     copyright notice and this permission notice appear in all copies."""),
    ("Zlib", """Permission is granted to anyone to use this software for any purpose,
     including commercial applications, and to alter it and redistribute it
     freely, subject to the following restrictions:"""),
    ("BSL-1.0", """Permission is hereby granted, free of charge, to any person or organization
     obtaining a copy of the software and accompanying documentation covered by
     this license (the "Software") to use, reproduce, display, distribute it"""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the
     terms of the Eclipse Public License v2.0 which accompanies this distribution""")])
def test_standard_license_wordings(name, text):
    find = licenses.Matcher(licenses.NOTICES)
    assert [f[0] for f in find(text)] == [f[0] for f in find(" ".join(text.split()))] == [name]


def test_compression_chooses_the_licenses_to_confirm(monkeypatch):
    """It passes over most licenses and none that a search with all of them finds; without it, nothing is found."""
    find, other = licenses.Matcher(licenses.NOTICES), "this is one line of many other words here " * 9
    texts = [other + text.format("", 3) + other for text in (GNU_HEADER, MPL_HEADER, BSD_TEXT)]
    texts += [other * n + text + ". " + other for name, text in licenses.NOTICES[::17] if name for n in (0, 1)]
    ranked, tried = find.rank, []
    monkeypatch.setattr(find, "rank", lambda *a: tried.append(out := ranked(*a)) or out)
    chosen = [[f[0] for f in find(text)] for text in texts]
    assert all(saved == sorted(saved, reverse=True) for saved in ([s for s, _ in out] for out in tried))
    monkeypatch.setattr(find, "rank", lambda raw, alone: [(0, templates) for templates, _ in find.licenses])
    assert [[f[0] for f in find(text)] for text in texts] == chosen and sum(map(bool, chosen)) > 20
    monkeypatch.setattr(find, "rank", ranked)
    find.licenses = [(templates, find.plain) for templates, _ in find.licenses]
    assert not any(find(text) for text in texts)


def test_every_license_template_finds_itself():
    find = licenses.Matcher(licenses.NOTICES)
    first = ("or ", "and ")  # these go on with a list
    assert not [(name, text) for name, text in licenses.NOTICES
                if name and not text.startswith(first) and [f[0] for f in find(text)] != [name]]


def test_models_on_odd_tables(docs, empty):
    everything = F.lit(True)
    odd = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en"))
    found = {r["doc_id"]: r for r in language.identify_languages(odd, everything).collect()}
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == {0, 1, 2, 3} and found[9]["lang_pred"] == "en"
    assert language.identify_languages(empty.withColumn("lang", F.lit("en")), everything).count() == 0
    scores = quality.score_quality(docs, docs.where("doc_id > 6"), everything).collect()
    assert len(scores) == len(ODD) and all(0 <= r["score"] <= 1 for r in scores)
    assert quality.score_quality(empty, empty, everything).count() == 0


def test_letters_always_get_a_learned_language(spark):
    """Texts in languages that were not learned are told apart by their likeness alone."""
    learned = [("the cat sat on the mat and looked at the other cats of the house " * n, "en") for n in range(1, 9)] + [
        ("die Katze saß auf der Matte und sah die anderen Katzen des Hauses an " * n, "de") for n in range(1, 9)]
    other = ["def f(x):\n    return {x: [x] * 3}\n" * 20, "Съешь же ещё этих мягких французских булок " * 20, "ж"]
    rows = [(i, text, lang) for i, (text, lang) in enumerate(learned + [(text, None) for text in other])]
    got = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True))
    found = {r["doc_id"]: r for r in got.collect()}
    assert {r["lang_pred"] for r in found.values()} == {"en", "de"}
    assert all(found[i]["lang_pred"] == lang and found[i]["likeness"] > 0.5 for i, (_, lang) in enumerate(learned))
    assert found[16]["likeness"] < 0.5 and found[17]["likeness"] < 0.5
