"""License notices in documents, recognised by conditional compression.

A text that repeats a license's wording compresses better when the compressor has
just seen that wording. The words around every mention of a license are compressed
with each license's templates as a raw zstandard dictionary. The licenses are ranked by
the bytes that this saves; those that save any are confirmed, in this order, by aligning
their templates with the words.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycolens.llm.arrow import byte_slices

# How licenses are called, by SPDX identifier.
NAMES = [
    ("MIT", "MIT License"), ("MIT", "Expat License"),
    ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache 2.0"),
    *((f"{short}-{version}", name) for short, kind, version in [
        ("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Library ", "2.0"), ("LGPL", "Lesser ", "2.1"),
        ("LGPL", "Lesser ", "3.0"), ("AGPL", "Affero ", "3.0")]
      for name in (f"GNU {kind}General Public License, version {version}", f"{short} {version}",
                   f"version {version} of the GNU {kind}General Public License")),
    ("MPL-2.0", "Mozilla Public License, version 2.0"), ("MPL-2.0", "MPL 2.0"),
    *((f"BSD-{n}-Clause", name) for n in (2, 3) for name in (f"BSD {n}-Clause License", f"{n}-Clause BSD License")),
    ("CC0-1.0", "CC0 1.0"), ("CC0-1.0", "Creative Commons Zero 1.0"),
    ("ISC", "ISC License"), ("Zlib", "zlib License"), ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("EPL-2.0", "Eclipse Public License, version 2.0"), ("EPL-2.0", "Eclipse Public License v2.0"), ("EPL-2.0", "EPL 2.0"),
]
CREATIVE_COMMONS = [
    (f"CC-BY{short}-{version}", name) for version in ("2.0", "2.5", "3.0", "4.0")
    for short, long in [("", ""), ("-SA", "-ShareAlike"), ("-NC", "-NonCommercial"), ("-ND", "-NoDerivatives"),
                        ("-NC-SA", "-NonCommercial-ShareAlike"), ("-NC-ND", "-NonCommercial-NoDerivatives")]
    for name in (f"CC BY{short} {version}", f"Creative Commons Attribution{long} {version}")]
PHRASES = ["under the {}", "under either the {}", "under both the {}", "under the terms of the {}",
           "Released under the {}", "Licensed under the {}", "This work is licensed under the {}", "OSI Approved {}",
           "or the {}", "and the {}"]
GNU_HEADER = ("free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public "
              "License as published by the Free Software Foundation, either version {} of the License")

# Standard notices, headers, titles and distinguishing clauses by SPDX identifier.
NOTICES = [
    *((name, phrase.format(called)) for name, called in NAMES + CREATIVE_COMMONS for phrase in PHRASES),
    *CREATIVE_COMMONS,
    *((name, f"SPDX-License-Identifier: {name}") for name in dict(NAMES)),
    *(("MIT", phrase) for phrase in ("Licensed under MIT", "Released under MIT", "or MIT")),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", GNU_HEADER.format("", 2)),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", GNU_HEADER.format("", 3)),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.0", GNU_HEADER.format("Library ", 2)),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.1", GNU_HEADER.format("Lesser ", 2.1)),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", GNU_HEADER.format("Lesser ", 3)),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", GNU_HEADER.format("Affero ", 3)),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    # What follows the second condition tells the BSD licenses apart; a text cut before it is only "BSD".
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", "materials provided with the distribution. This software is provided by the"),
    ("BSD-3-Clause", "materials provided with the distribution. Neither the name of the"),
    ("BSD-3-Clause", "materials provided with the distribution. The name of the author may not be used to endorse"),
    ("BSD-4-Clause", "All advertising materials mentioning features or use of this software must display the "
                     "following acknowledgement"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial "
             "applications, and to alter it and redistribute it freely, subject to the following restrictions"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of "
                "the software and accompanying documentation covered by this license"),
    # Licenses that are named within the text of another one.
    *((None, "combine any covered work with a work licensed under version 3 of the GNU "
             f"{kind}General Public License into a single combined work") for kind in ("", "Affero ")),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]

# Single words, since a notice may break its line anywhere. Every notice holds one.
MARKS = (r"(?i)licen[sc]e|\bhereby\b|\bredistribut|\bdistribution\b|\badvertising\b|\bunencumbered\b|gpl|\bmpl\b|"
         r"\bapache\b|\bepl\b|\bbsd\b|(?-i:\bMIT\b)|\bunder\s+(the\s+)?mit\b|\bcc0|\bcc[ -]by|\bcommons\b")
WORD = re.compile(r"[A-Za-z]+|[0-9]+(?:\.[0-9]+)*")
SPELLINGS = {"licence": "license", "licenced": "licensed", "v": "version", "gplv": "gpl", "lgplv": "lgpl",
             "agplv": "agpl", "mplv": "mpl", "noderivs": "noderivatives"}
ARTICLES = {"the", "a", "an"}
# Words that tell licenses apart, as numbers do: a notice has all of its template's and no others of OTHER.
OTHER = {"lesser", "library", "affero", "nc", "nd", "sa", "noncommercial", "noderivatives", "sharealike"}
NAMING = OTHER | {"mit", "expat", "apache", "gnu", "gpl", "lgpl", "agpl", "mozilla", "mpl", "bsd", "cc", "by",
                  "commons", "attribution", "general", "neither", "advertising", "isc", "zlib", "boost", "eclipse",
                  "epl", "organization"}
STEP = 128
PADDING = " " * 64  # very short inputs are stored as they are, and the end of a dictionary is not searched
LEAST_SAVED = 1  # bytes; the shortest notices save two
SETTINGS = zstandard.ZstdCompressionParameters(window_log=17, chain_log=14, hash_log=14, search_log=6, min_match=3,
                                               target_length=64, strategy=zstandard.STRATEGY_BTOPT)
NEVER = 1 << 20


def words(text: str) -> tuple[list[str], list[int]]:
    """Words without articles, in one spelling, and their offsets."""
    out, offsets = [], []
    for found in WORD.finditer(text):
        word = found[0].lower()
        word = SPELLINGS.get(word, word).removesuffix(".0")
        if word not in ARTICLES:
            out.append(word)
            offsets.append(found.start())
    return out, offsets


def windows(text: str, offsets: list[int], reach: int) -> list[tuple[int, int]]:
    """Overlapping ranges of words that hold every run of ``reach`` words around a mark."""
    regions = []
    for mark in re.finditer(MARKS, text):
        at = int(np.searchsorted(offsets, mark.start(), side="right"))
        first, last = max(at - reach, 0), min(at + reach, len(offsets))
        if regions and first <= regions[-1][1]:
            regions[-1][1] = last
        else:
            regions.append([first, last])
    return [(a, min(a + STEP + reach, last)) for first, last in regions
            for a in range(first, max(last - reach, first + 1), STEP)]


class Template:
    """One wording of a license, ready to align."""

    def __init__(self, name: str | None, text: str):
        self.name, self.words = name, words(text)[0]
        self.naming = {w for w in self.words if w in NAMING or w[0].isdigit()}
        self.most = len(self.words) // 4

    def align(self, own: np.ndarray, extra: np.ndarray) -> list[tuple[int, int]]:
        """Ranges of words that repeat the wording from its first word on, with at most
        a quarter of it missing or put in between."""
        size = len(own)
        at = np.arange(size)
        crossed = np.cumsum(extra) * size
        # Cost of the best alignment that ends at each word, times size, plus the distance of its start from the end.
        cost = np.where(own == self.words[0], size - 1 - at, NEVER * size)
        cost = np.minimum.accumulate(cost - crossed) + crossed
        for word in self.words[1:]:
            matched = np.where(own == word, np.concatenate([[NEVER * size], cost[:-1]]), NEVER * size)
            missing = cost + (NEVER if word in self.naming else 1) * size
            cost = np.minimum.accumulate(np.minimum(matched, missing) - crossed) + crossed
        ends = np.flatnonzero(cost // size <= self.most)
        best = {}
        for end in ends.tolist():
            start = size - 1 - int(cost[end]) % size
            if start not in best or cost[end] < cost[best[start]]:
                best[start] = end
        return [(start, end + 1) for start, end in best.items()]


class Matcher:
    """Finds all licenses that a text gives notice of."""

    def __init__(self, notices: list[tuple[str | None, str]]):
        templates = [Template(name, text) for name, text in notices]
        self.reach = max(len(t.words) + t.most for t in templates)
        self.plain = zstandard.ZstdCompressor(compression_params=SETTINGS)
        self.licenses = []
        for name in dict(notices):
            own = [t for t in templates if t.name == name]
            wording = " ".join(w for t in own for w in t.words) + PADDING
            seen = zstandard.ZstdCompressionDict(wording.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.licenses.append((own, zstandard.ZstdCompressor(compression_params=SETTINGS, dict_data=seen)))

    def rank(self, raw: bytes, alone: int) -> list[tuple[int, list[Template]]]:
        """Bytes saved and templates of the licenses that save any of the ``alone`` bytes, most first."""
        saved = [(alone - len(primed.compress(raw)), templates) for templates, primed in self.licenses]
        return sorted((s for s in saved if s[0] >= LEAST_SAVED), key=lambda s: -s[0])

    def __call__(self, text: str) -> list[tuple[str, int, int, list[str]]]:
        """License, offset of its first notice, bytes saved and missing words."""
        own, offsets = words(text)
        found = []
        for first, last in windows(text, offsets, self.reach):
            part = own[first:last]
            present, raw = set(part), (" ".join(part) + PADDING).encode()
            alone, array = len(self.plain.compress(raw)), np.array(part)
            extra = np.array([NEVER if w in OTHER else 1 for w in part])
            for saved, templates in self.rank(raw, alone):
                fitting = (t for t in templates if t.naming <= present and t.words[0] in present)
                found += [(first + a, first + b, saved, t) for t in fitting for a, b in t.align(array, extra)]
        out, ends, passed = {}, set(), 0
        for start, end, saved, template in sorted(found, key=lambda f: (f[0], -f[1], -f[2])):
            if template.name is None:
                passed = max(passed, end)
            if start < passed:
                continue
            if template.words[0] in ("or", "and") and start not in ends:
                continue  # goes on with a list of licenses, so one must come right before
            ends.add(end)
            if template.name not in out:
                match = SequenceMatcher(None, template.words, own[start:end], autojunk=False)
                missing = [w for tag, a, b, _, _ in match.get_opcodes() if tag in ("delete", "replace")
                           for w in template.words[a:b]]
                out[template.name] = template.name, offsets[start], saved, missing
        if len(out) > 1 and any(name.startswith("BSD-") for name in out):
            out.pop("BSD", None)
        return list(out.values())


def find_licenses(docs: DataFrame, notices: list[tuple[str | None, str]] = NOTICES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """License notices in every whole text.

    Returns ``doc_id, license, start, saved_bytes, missing_words``: one row per
    license of a document, with the character offset of its first notice, the bytes
    that the license's templates saved, and the words of the fitting one that the notice lacks. Null and
    empty texts have none; repeated rows are searched each. No shuffle.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def find(batches):
        matcher = Matcher(notices)
        for part in byte_slices(batches, "text"):
            part = part.filter(pc.match_substring_regex(part.column("text"), MARKS))
            out = [(row, *found) for row, text in enumerate(part.column("text").to_pylist())
                   for found in matcher(text)]
            if out:
                row, name, start, saved, missing = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(name), pa.array(start, pa.int64()),
                     pa.array(saved, pa.int64()), pa.array(missing, pa.list_(pa.string()))],
                    ["doc_id", "license", "start", "saved_bytes", "missing_words"])

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(find, f"doc_id {id_type}, license string, start long, saved_bytes long, "
                                   "missing_words array<string>")


def find_licenses_job(spark: SparkSession, base: str) -> DataFrame:
    """License notices in the ``documents`` table."""
    return find_licenses(spark.read.parquet(f"{base}/documents.parquet"))
