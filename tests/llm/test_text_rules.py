"""Quality rules, licenses, decontamination and preference pairs, by hand or brute force."""

from __future__ import annotations

import base64
import random
import re
import string
from collections import Counter

import zstandard
from pyspark.sql import functions as F

from starhouse.llm.compression_bands import keep_good_text, quality_signals, repeated_window_words, text_signals
from starhouse.llm.decontaminate import drop_contaminated, with_contamination
from starhouse.llm.license_rules import scan_licenses, signature_rules
from starhouse.llm.preference_format import format_preferences
from starhouse.llm.words import WORD

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(WORD, (text or "").translate(LOWER))


def test_repeated_windows():
    assert repeated_window_words([b"a", b"b", b"c", b"d", b"e", b"x", b"a", b"b", b"c", b"d", b"e"]) == 10
    assert repeated_window_words([b"a"] * 7) == 7
    assert repeated_window_words([b"a"] * 5) == 0


def test_compression_bands_reject_extremes_and_keep_prose(spark, documents, texts):
    noise = base64.b64encode(random.Random(1).randbytes(6000)).decode()  # made up: encoded random bytes
    noise = " ".join(noise[i:i + 40] for i in range(0, len(noise), 40))
    rows = spark.createDataFrame([(1, noise), (2, texts[47]), (3, texts[46]), (4, None), (5, "")], "doc_id long, text string")
    assert [r.doc_id for r in keep_good_text(rows).collect()] == [2]
    assert keep_good_text(documents).columns == documents.columns
    row = rows.limit(0).union(spark.createDataFrame([(1, "a # b\n\n a\na # b ")], rows.schema)).union(
        spark.createDataFrame([(2, "a\na\nb")], rows.schema)).select(quality_signals(F.col("text")).alias("q")).select("q.*").collect()
    assert tuple(row[0])[:6] == (7, 8, 2, 0, 0, True)
    assert tuple(row[1])[:6] == (3, 3, 0, 1, 0, True)


def test_word_statistics_equal_brute_force(spark, odd_documents):
    more = spark.createDataFrame([(100, "a b c d e\r\na b c d e\n\n \n#$ %&\n#$ %&\u00a0x"), (101, "\u2003 \x0b\x1cq"), (102, "w " * 9)],
                                 "doc_id long, text string")
    rows = odd_documents.select("doc_id", "text").union(more)
    expected = []
    for doc_id, text in rows.collect():
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
        counts = Counter(windows)
        repeated = {i + n for i, window in enumerate(windows) if counts[window] > 1 for n in range(5)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected.append((doc_id, len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
                         len(repeated), len(own) < 10 or 100 * len(repeated) > 20 * len(own)))
    got = rows.select("doc_id", quality_signals(F.col("text")).alias("q")).select("doc_id", "q.*").collect()
    assert sorted(repr(tuple(r)[:7]) for r in got) == sorted(map(repr, expected))
    assert not any(r.kept for r in got if r.base_failed)
    assert keep_good_text(odd_documents.limit(0)).count() == 0


def test_encoded_passages_are_found_wherever_they_stand(texts):
    compressor = zstandard.ZstdCompressor(level=1)
    prose = texts[47].encode().decode("ascii", "ignore")
    noise = base64.b64encode(random.Random(2).randbytes(6000)).decode()  # made up: encoded random bytes
    for own, encoded in ((4096, 4000), (1000, 3000), (8192, 4000), (700, 500)):
        for text in (f"{prose[:own]} {noise[:encoded]}", f"{noise[:encoded]} {prose[:own]}"):
            assert not text_signals(text, compressor)[6], (own, encoded)
    for length in (300, 1000, 2047, 2048, 5000, 8191, 8192, 12_000):
        assert text_signals(prose[:length], compressor)[6::2] == (True, 0), length


def test_license_places_and_suppression(spark):
    texts = ["Licensed under the Apache License, Version 2.0. MIT-License", "GNU General Public License v3", "permit license",
             None, "", "nothing here", "SPDX-License-Identifier: ISC license; Apache License apache license"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = scan_licenses(rows).collect()
    got = {r.doc_id: tuple(r)[1:-1] for r in found}
    assert got[0] == (10, 2, 3, 8, "apache,mit", "apache,apache-2.0,mit", 0.9)
    assert got[1] == (5, 1, 1, 1, "gpl", "gpl,gpl-3.0", 0.6)
    assert got[2] == (2, 0, None, None, "", "", 0.0)
    assert got[3] == got[4] == (0, 0, None, None, "", "", 0.0)
    assert got[6] == (9, 2, 5, 7, "apache", "apache,isc", 1.0)
    places = {r.doc_id: [(d.word, d.n_words, d.label, d.certainty) for d in r.detections] for r in found}
    assert places[0] == [(3, 5, "apache-2.0", 0.9), (8, 2, "mit", 0.6)]
    assert places[6] == [(3, 2, "isc", 1.0), (5, 2, "apache", 0.6), (7, 2, "apache", 0.6)]
    assert places[3] == places[5] == []
    assert len(signature_rules()) > 200 and scan_licenses(rows.limit(0)).count() == 0


def test_licenses_are_found_wherever_they_stand_in_long_texts(spark):
    # Made up: phrases at and around the places where long texts are parted, and a text full of them.
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    texts = []
    for at in (0, 899, 900, 998, 999, 1000, 1001, 1099, 1100, 1998, 1999, 2500):
        own = ["word"] * at + "GNU General Public License version 2".split() + ["word"] * 700 + ["MIT", "License"]
        texts.append(" ".join(own))
    texts += ["MIT License, apache license; " * 2000, "license " * 3000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in scan_licenses(rows).collect():
        own = words(texts[row.doc_id])
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(own))
                  if own[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert tuple(row)[1:6] == (len(own), len(places), min(starts, default=None), max(starts, default=None),
                                   ",".join(sorted({label for _, label in places})))
        if row.doc_id < 12:
            at = own.index("gnu")
            assert [(d.word, d.n_words, d.label) for d in row.detections] == [(at, 6, "gpl-2.0"), (at + 706, 2, "mit")]


def test_licenses_of_real_tags_and_texts(spark):
    cases = {
        "SPDX-License-Identifier: MIT": "mit", "// SPDX-License-Identifier: Apache-2.0": "apache-2.0", "Apache-2.0": "apache-2.0",
        "SPDX-License-Identifier: GPL-3.0-only": "gpl-3.0", "MPL-2.0": "mpl-2.0", "# SPDX-License-Identifier: ISC": "isc",
        "SPDX-License-Identifier: (Apache-2.0 OR MIT)": "apache-2.0,mit", '{"license": "ISC"}': "isc", "LGPL-2.1-or-later": "lgpl-2.1",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause", "lessons at MIT in vim and Ruby": "",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software": "boost-1.0",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided": "bsd",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice": "isc",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "3. This notice may not be removed. Altered source versions must be plainly marked as such": "zlib",
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "doc_id int, text string")
    got = {r.doc_id: r.labels for r in scan_licenses(rows).collect()}
    assert {text: got[i] for i, text in enumerate(cases)} == cases
    patterns = [rule["pattern"] for rule in signature_rules()]
    assert len(set(patterns)) == len(patterns)


def test_contamination_equals_brute_force(spark, odd_documents, texts):
    long, short = words(texts[47]), words(texts[20])
    items = [(1, " ".join(long[100:130])), (2, " ".join(long[120:135]).upper()), (3, " ".join(short[1:3])), (4, None), (5, ","),
             (None, " ".join(long[500:510])), (6, "no such words stand in any of these texts at all here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(item)
    expected = []
    for row in odd_documents.collect():
        own, hit, ids = words(row.text), set(), set()
        for window, of in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    ids |= of
        expected.append((row.doc_id, len(own), len(hit), sorted(str(i) for i in ids if i is not None), bool(hit)))
    for options in ({}, {"broadcast_shingles": 7}):
        got = with_contamination(odd_documents, benchmark, **options).collect()
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    assert drop_contaminated(odd_documents, benchmark).count() == sum(not e[4] for e in expected) > 0
    assert drop_contaminated(odd_documents, benchmark.limit(0)).count() == odd_documents.count()


def test_preferences_share_the_longest_prefix(spark):
    # Made-up chat turns.
    shared = [(1, "user", "Hi"), (2, "assistant", "Hello")]
    sides = {"chosen": [*shared, (3, "user", "Why?"), (4, "assistant", "So.")], "rejected": [*shared, (3, "user", "Why?"), (4, "assistant", None)]}
    turns = [(7, side, *t) for side, own in sides.items() for t in own] + [(8, "chosen", 1, "user", "x")]
    rows = spark.createDataFrame(turns, "conv_id long, side string, turn int, role string, text string")
    got = {r.conv_id: r for r in format_preferences(rows, "{role}: {text}\n").collect()}
    assert got[7].prompt == "user: Hi\nassistant: Hello\nuser: Why?\n"
    assert [tuple(t) for t in got[7].chosen] == [("assistant: So.\n", True)]
    assert [tuple(t) for t in got[7].rejected] == [("assistant: \n", True)]
    assert (got[8].prompt, [tuple(t) for t in got[8].chosen], got[8].rejected) == ("", [("user: x\n", False)], [])
    assert format_preferences(rows.limit(0)).count() == 0


def test_preferences_equal_brute_force(spark):
    # Made-up chat turns of few texts, so that sides often share some.
    rnd = random.Random(4)
    pairs = {conv: {side: [(n, rnd.choice(["user", "assistant"]), rnd.choice(["a", "a", "a", None, ""])) for n in range(rnd.randint(0, 5))]
                    for side in ("chosen", "rejected")} for conv in range(60)}
    rows = [(conv, side, *turn) for conv, sides in pairs.items() for side, turns in sides.items() for turn in turns]
    rnd.shuffle(rows)
    found = format_preferences(spark.createDataFrame(rows, "conv_id long, side string, turn int, role string, text string"), "{role}: {text}|")
    got = {r.conv_id: (r.prompt, [tuple(t) for t in r.chosen], [tuple(t) for t in r.rejected]) for r in found.collect()}
    expected = {}
    for conv, sides in pairs.items():
        chosen, rejected = sides["chosen"], sides["rejected"]
        shared = next((i for i, (a, b) in enumerate(zip(chosen, rejected)) if a != b), min(len(chosen), len(rejected)))
        written = {side: [(f"{role}: {text or ''}|", role == "assistant") for _, role, text in turns] for side, turns in sides.items()}
        if chosen or rejected:
            expected[conv] = ("".join(text for text, _ in written["chosen"][:shared]), written["chosen"][shared:], written["rejected"][shared:])
    assert got == expected
