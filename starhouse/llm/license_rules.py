"""License detection by ordered signature rules.

A text's words, lower-cased and joined by single spaces, are searched with
hand-written patterns for license names, identifiers such as "Apache-2.0", and
sentences of the licenses themselves, which often come without a title.
A pattern is tried only if the text holds its keyword.
Where detections overlap, one that lies inside another of equal or better rank
is suppressed, so "apache license version 2 0" is not also "apache license".
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.words import letter_words

# label | keyword | pattern of the name, over words joined by single spaces.
NAMES = """
mit | mit | mit (style |type )?licen[cs]e
mit | expat | expat licen[cs]e
mit-0 | attribution | mit no attribution( license)?
apache | apache | apache license
apache-1.0 | apache | apache( software)? license (version |v ?)?1 0
apache-1.1 | apache | apache( software)? license (version |v ?)?1 1
apache-2.0 | apache | apache( software)? license (version |v ?)?2( 0)?
gpl | general | general public license
gpl-1.0 | general | (gnu )?general public license (version |v ?)1( 0)?
gpl-2.0 | general | (gnu )?general public license (version |v ?)2( 0)?
gpl-3.0 | general | (gnu )?general public license (version |v ?)3( 0)?
gpl-2.0 | gplv2 | (gnu )?gplv2
gpl-3.0 | gplv3 | (gnu )?gplv3
lgpl | lesser | (gnu )?lesser general public license
lgpl-2.1 | lesser | (gnu )?lesser general public license (version |v ?)2 1
lgpl-3.0 | lesser | (gnu )?lesser general public license (version |v ?)3( 0)?
lgpl-2.0 | library | (gnu )?library general public license( (version |v ?)2( 0)?)?
agpl | affero | (gnu )?affero general public license
agpl-3.0 | affero | (gnu )?affero general public license (version |v ?)3( 0)?
gfdl | documentation | (gnu )?free documentation license( (version |v ?)1 [1-3])?
bsd | bsd | bsd (style )?license
bsd-2-clause | bsd | ((simplified|freebsd|2 clause|two clause) bsd|bsd (2|two) clause)( license)?
bsd-3-clause | bsd | ((new|modified|revised|3 clause|three clause) bsd|bsd (3|three) clause)( license)?
bsd-4-clause | bsd | ((original|4 clause|four clause) bsd|bsd (4|four) clause)( license)?
0bsd | bsd | (zero clause bsd|bsd zero clause|0 clause bsd)( license)?
isc | isc | isc license
mpl | mozilla | mozilla public license
mpl-1.1 | mozilla | mozilla public license (version |v ?)?1 1
mpl-2.0 | mozilla | mozilla public license (version |v ?)?2( 0)?
epl-1.0 | eclipse | eclipse public license (version |v ?)?1( 0)?
epl-2.0 | eclipse | eclipse public license (version |v ?)?2( 0)?
edl-1.0 | eclipse | eclipse distribution license( (version |v ?)?1( 0)?)?
cddl-1.0 | cddl | cddl( (version |v ?)?1 0)?
cddl | distribution | common development and distribution license
cpl-1.0 | common | common public license( (version |v ?)?1( 0)?)?
eupl-1.2 | european | european union public licen[cs]e( (version |v ?)?1 [12])?
cecill | cecill | cecill( free software)?( license)?( agreement)?
artistic-2.0 | artistic | artistic license (version |v ?)?2( 0)?
artistic | artistic | artistic license
zlib | zlib | zlib( libpng)? license
libpng | libpng | libpng license
boost-1.0 | boost | boost software license( (version |v ?)?1( 0)?)?
unlicense | unlicense | (the )?unlicense
wtfpl | wtfpl | wtfpl
cc0 | cc0 | cc0( 1 0)?( universal)?
cc-by | attribution | creative commons attribution( license)?
cc-by-4.0 | cc | cc by 4 0
cc-by-3.0 | cc | cc by 3 0
cc-by-sa | sharealike | creative commons attribution sharealike
cc-by-sa-4.0 | cc | cc by sa 4 0
cc-by-sa-3.0 | cc | cc by sa 3 0
cc-by-nc | noncommercial | creative commons attribution noncommercial
cc-by-nc-4.0 | cc | cc by nc 4 0
cc-by-nc-sa | cc | cc by nc sa( [34] 0)?
cc-by-nc-nd | cc | cc by nc nd( [34] 0)?
cc-by-nd | cc | cc by nd( [34] 0)?
creative-commons | creative | creative commons( public)? licen[cs]e
public-domain | domain | (released|placed|dedicated) (in|into|to) the public domain
psf-2.0 | python | python software foundation license( (version |v ?)?2)?
php-3.01 | php | php license( (version |v ?)?3 01?)?
ruby | ruby | ruby license
ofl-1.1 | font | (sil )?open font license( (version |v ?)?1 1)?
openssl | openssl | openssl license
postgresql | postgresql | postgresql licen[cs]e
ncsa | ncsa | (university of illinois )?ncsa( open source)? license
upl-1.0 | universal | universal permissive license( (version |v ?)?1( 0)?)?
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
odbl-1.0 | database | open (data commons open )?database license( (version |v ?)?1( 0)?)?
odc-by-1.0 | commons | open data commons attribution license( (version |v ?)?1( 0)?)?
bsl-1.1 | business | business source license( (version |v ?)?1 1)?
sspl-1.0 | server | server side public license( (version |v ?)?1)?
elastic-2.0 | elastic | elastic license( (version |v ?)?2( 0)?)?
openrail | responsible | (open )?responsible ai license
proprietary | rights | all rights reserved
""".strip()

# Identifiers and short names that mean a license wherever they stand.
IDENTIFIERS = """
apache-1.0 | apache | apache 1 0
apache-1.1 | apache | apache 1 1
apache-2.0 | apache | apache 2 0
apache-2.0 | asl | asl (version |v ?)?2( 0)?
gpl | gpl | (gnu )?gpl
gpl-1.0 | gpl | (gnu )?gpl (version |v ?)?1( 0)?( only| or later)?
gpl-2.0 | gpl | (gnu )?gpl (version |v ?)?2( 0)?( only| or later)?
gpl-3.0 | gpl | (gnu )?gpl (version |v ?)?3( 0)?( only| or later)?
gpl-2.0 | gpl2 | gpl2
gpl-3.0 | gpl3 | gpl3
lgpl | lgpl | (gnu )?lgpl
lgpl-2.0 | lgpl | (gnu )?lgpl (version |v ?)?2( 0)?( only| or later)?
lgpl-2.1 | lgpl | (gnu )?lgpl (version |v ?)?2 1( only| or later)?
lgpl-3.0 | lgpl | (gnu )?lgpl (version |v ?)?3( 0)?( only| or later)?
lgpl-2.1 | lgplv2 | (gnu )?lgplv2 1
lgpl-3.0 | lgplv3 | (gnu )?lgplv3
agpl | agpl | (gnu )?agpl
agpl-1.0 | agpl | (gnu )?agpl (version |v ?)?1( 0)?( only| or later)?
agpl-3.0 | agpl | (gnu )?agpl (version |v ?)?3( 0)?( only| or later)?
agpl-3.0 | agplv3 | (gnu )?agplv3
gfdl | gfdl | (gnu )?gfdl( 1 [1-3])?( invariants| no invariants)?( only| or later)?
mpl-1.0 | mpl | mpl (version |v ?)?1 0
mpl-1.1 | mpl | mpl (version |v ?)?1 1
mpl-2.0 | mpl | mpl (version |v ?)?2 0( no copyleft exception)?
epl-1.0 | epl | epl (version |v ?)?1 0
epl-2.0 | epl | epl (version |v ?)?2 0
cddl-1.1 | cddl | cddl (version |v ?)?1 1
cpl-1.0 | cpl | cpl 1 0
cpal-1.0 | cpal | cpal 1 0
eupl-1.1 | eupl | eupl (version |v ?)?1 1
eupl-1.2 | eupl | eupl (version |v ?)?1 2
ecl-2.0 | ecl | ecl 2 0
efl-2.0 | efl | efl 2 0
afl-2.1 | afl | afl 2 1
afl-3.0 | afl | afl 3 0
osl-3.0 | osl | osl 3 0
rpl-1.5 | rpl | rpl 1 5
qpl-1.0 | qpl | qpl 1 0
lppl-1.3c | lppl | lppl 1 3[ac]
artistic-1.0 | artistic | artistic 1 0( perl| cl8)?
artistic-2.0 | artistic | artistic 2 0
boost-1.0 | bsl | bsl 1 0
bsl-1.1 | busl | busl 1 1
sspl-1.0 | sspl | sspl 1 0
elastic-2.0 | elastic | elastic 2 0
upl-1.0 | upl | upl 1 0
ofl-1.0 | ofl | ofl 1 0( rfn| no rfn)?
ofl-1.1 | ofl | ofl 1 1( rfn| no rfn)?
odbl-1.0 | odbl | odbl( 1 0)?
odc-by-1.0 | odc | odc by 1 0
pddl-1.0 | pddl | pddl 1 0
cdla-permissive-2.0 | cdla | cdla permissive 2 0
cdla-permissive-1.0 | cdla | cdla permissive 1 0
cdla-sharing-1.0 | cdla | cdla sharing 1 0
cc-by-1.0 | cc | cc by 1 0
cc-by-2.0 | cc | cc by 2 0
cc-by-2.5 | cc | cc by 2 5
cc-by-sa-2.0 | cc | cc by sa 2 0
cc-by-sa-2.5 | cc | cc by sa 2 5
cc-by-nc-2.0 | cc | cc by nc 2 0
cc-by-nc-3.0 | cc | cc by nc 3 0
ms-pl | ms | ms pl
ms-rl | ms | ms rl
psf-2.0 | psf | psf 2 0
php-3.0 | php | php 3 0
php-3.01 | php | php 3 01
zpl-2.1 | zpl | zpl 2 1
blueoak-1.0.0 | blueoak | blueoak 1 0 0
mulanpsl-2.0 | mulanpsl | mulanpsl 2 0
unicode-3.0 | unicode | unicode 3 0
cecill-2.1 | cecill | cecill 2 1
cecill-b | cecill | cecill b
cecill-c | cecill | cecill c
""".strip()

# Identifiers that are ordinary words or names elsewhere: they count after "SPDX-License-Identifier:" only.
TAGGED = """
mit | mit | mit
mit-0 | mit | mit 0
isc | isc | isc
zlib | zlib | zlib
libpng | libpng | libpng( 2 0)?
x11 | x11 | x11
ncsa | ncsa | ncsa
ruby | ruby | ruby
python-2.0 | python | python 2 0( 1)?
postgresql | postgresql | postgresql
openssl | openssl | openssl
vim | vim | vim
curl | curl | curl
json | json | json
tcl | tcl | tcl
icu | icu | icu
ijg | ijg | ijg
ftl | ftl | ftl
hpnd | hpnd | hpnd
w3c | w3c | w3c
ntp | ntp | ntp
intel | intel | intel
beerware | beerware | beerware
afl-3.0 | academic | academic free license 3 0
bsd-1-clause | bsd | bsd 1 clause
bsd-2-clause-patent | bsd | bsd 2 clause patent
bsd-3-clause-clear | bsd | bsd 3 clause clear
0bsd | 0bsd | 0bsd
""".strip()
# Right after the tag, or after an operator of its expression.
TAG = "license identifier |license identifier [a-z0-9 ]{1,40} and |license identifier [a-z0-9 ]{1,40} or "

# Names of one word in a field such as "license": "MIT", or after "licensed under".
FIELDS = """
mit | mit | (?<=license |licensed under |licensed under the )(mit|mit x11)
isc | isc | (?<=license |licensed under |licensed under the )isc
bsd | bsd | (?<=license |licensed under |licensed under the )bsd
zlib | zlib | (?<=license |licensed under |licensed under the )zlib
0bsd | 0bsd | (?<=license |licensed under |licensed under the )0bsd
mpl | mpl | (?<=license |licensed under |licensed under the )mpl
eupl | eupl | (?<=license |licensed under |licensed under the )eupl
""".strip()

# Sentences of license texts and of the notices that licenses ask for.
SENTENCES = """
mit | granted | permission is hereby granted free of charge( to any person obtaining a copy)?
mit | substantial | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit-0 | furnished | permission is hereby granted free of charge( [^ ]+){20,80} furnished to do so the software is provided
boost-1.0 | organization | permission is hereby granted free of charge to any person or organization obtaining a copy of the software
ofl-1.1 | font | permission is hereby granted free of charge to any person obtaining a copy of the font software
ncsa | deal | to deal with the software without restriction
x11 | consortium | the name of the x consortium shall not be used in advertising
json | evil | the software shall be used for good not evil
isc | fee | permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted provided that
0bsd | fee | permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted the software is provided
hpnd | fee | permission to use copy modify and distribute this software and its documentation for any purpose (and )?without fee is hereby granted
postgresql | agreement | for any purpose without fee and without a written agreement is hereby granted
bsd | redistribution | redistribution and use in source and binary forms( with or without modification( are permitted)?)?
bsd-3-clause | endorse | neither the names? of ([^ ]+ ){1,30}may be used to endorse or promote products derived from this software
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
openssl | openssl | this product includes software developed by the openssl project
apache-1.1 | apache | this product includes software developed by the apache software foundation
apache-2.0 | contributor | subject to the terms and conditions of this license each contributor hereby grants to you a perpetual
apache-2.0 | applicable | unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
gpl | redistribute | you can redistribute it and or modify it under the terms of the gnu general public license
gpl | freedom | the licenses for most software are designed to take away your freedom to share and change it
gpl-2.0 | published | gnu general public license as published by the free software foundation (either )?version 2
gpl-3.0 | published | gnu general public license as published by the free software foundation (either )?version 3
gpl-3.0 | copyleft | the gnu general public license is a free copyleft license for software and other kinds of works
lgpl-2.0 | published | gnu library general public license as published by the free software foundation (either )?version 2
lgpl-2.1 | published | gnu lesser general public license as published by the free software foundation (either )?version 2 1
lgpl-3.0 | published | gnu lesser general public license as published by the free software foundation (either )?version 3
lgpl-3.0 | incorporates | this version of the gnu lesser general public license incorporates the terms and conditions of version 3
agpl-3.0 | published | gnu affero general public license as published by the free software foundation (either )?version 3
agpl-3.0 | copyleft | the gnu affero general public license is a free copyleft license for software and other kinds of works
gfdl | document | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2.0 | form | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | contents | the contents of this file are subject to the mozilla public license version 1 1
cddl | contents | the contents of this file are subject to the terms of the common development and distribution license
epl | accompanying | the accompanying program is provided under the terms of this eclipse public license
zlib | misrepresented | the origin of this software must not be misrepresented
zlib | altered | altered source versions must be plainly marked as such
unlicense | unencumbered | this is free and unencumbered software released into the public domain
cc0 | waived | has waived all copyright and related or neighboring rights
cc-by-4.0 | attribution | creative commons attribution 4 0 international( public)?( license)?
cc-by-sa-4.0 | sharealike | creative commons attribution sharealike 4 0 international( public)?( license)?
cc-by-nc-4.0 | noncommercial | creative commons attribution noncommercial 4 0 international( public)?( license)?
artistic | package | the intent of this document is to state the conditions under which a package may be copied
upl-1.0 | upl | either this complete permission notice or at a minimum a reference to the upl must be included
bsl-1.1 | licensor | the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use
elastic-2.0 | hosted | you may not provide the software to third parties as a hosted or managed service
beerware | retain | as long as you retain this notice you can do whatever you want with this stuff
""".strip()

# Signatures with their rank and certainty; of two equally long detections the lower rank stands.
GROUPS = ((1, 1.0, f"(?={{name}}(?![^ ]))(?<={TAG}){{name}}", TAGGED),
          (2, 0.9, "{name}", SENTENCES), (3, 0.6, "{name}", NAMES), (3, 0.6, "{name}", IDENTIFIERS), (3, 0.6, "{name}", FIELDS))
# Words right before a name that make it more certain.
CONTEXTS = (
    (1.0, "license identifier $"),
    (0.9, "(licensed|released|distributed|published|available|provided) under (the )?((terms|conditions) of )?(the )?(gnu )?$"),
)
CONTEXT_LENGTH = 80
# A text is searched in parts of so many words, each with the words around it that a pattern and its context may need.
PART_WORDS, AROUND_WORDS = 1000, 100
# Phrases whose every place counts, whatever else covers it.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def signature_rules() -> list[dict]:
    """All rules in order: the signatures of every group, then the plain phrases."""
    rules = [
        {"label": label, "keyword": keyword, "rank": rank, "certainty": certainty, "phrase": False,
         "pattern": f"(?<![^ ]){form.replace('{name}', f'({name})')}(?![^ ])"}
        for rank, certainty, form, lines in GROUPS for label, keyword, name in (line.split(" | ") for line in lines.splitlines())]
    return rules + [
        {"label": label, "keyword": phrase.split()[0], "rank": 4, "certainty": 0.5, "phrase": True,
         "pattern": f"(?<![^ ]){phrase}(?![^ ])"} for phrase, label in PHRASES.items()]


RULE_TYPE = "array<struct<label:string,keyword:string,rank:int,certainty:double,phrase:boolean,pattern:string>>"


def _detections(text: Column, rule: Column) -> Column:
    """Where one rule matches: start and stop in characters, with what the rule says."""
    # split() gives what stands between the matches, so the lengths add up to positions.
    found = F.array(F.struct(F.regexp_extract_all(text, rule["pattern"], F.lit(0)).alias("hits"),
                             F.split(text, rule["pattern"], -1).alias("gaps")))

    def place(both: Column) -> Column:
        def length(parts: Column) -> Column:
            return F.length(F.array_join(parts, ""))

        return F.transform(both["hits"], lambda hit, i: F.struct(
            (length(F.slice(both["gaps"], F.lit(1), i + 1)) + length(F.slice(both["hits"], F.lit(1), i))).alias("start"),
            F.length(hit).alias("size"), rule["label"].alias("label"), rule["rank"].alias("rank"),
            rule["certainty"].alias("certainty"), rule["phrase"].alias("phrase")))

    return F.flatten(F.transform(found, place))


def _standing(detections: Column) -> Column:
    """Detections that do not lie inside a longer one, or an equally long one of better rank."""
    def covers(other: Column, one: Column) -> Column:
        inside = (other["start"] <= one["start"]) & (other["start"] + other["size"] >= one["start"] + one["size"])
        return inside & ((other["size"] > one["size"]) | (other["rank"] < one["rank"]))

    return F.filter(detections, lambda one: ~F.exists(detections, lambda other: covers(other, one)))


def _certainty(text: Column, detection: Column) -> Column:
    """What the rule says, or more if the words before the detection do."""
    before = F.substring(text, F.greatest(detection["start"] - CONTEXT_LENGTH, F.lit(0)) + 1,
                         F.least(detection["start"], F.lit(CONTEXT_LENGTH)))
    return F.greatest(detection["certainty"], *(F.when(before.rlike(f"(?<![^ ]){words}"), certainty) for certainty, words in CONTEXTS))


def _parts(words: Column, keywords: Column) -> Column:
    """The text in parts: the words that are its own, and the number, keywords and text of those it shows."""
    def part(start: Column) -> Column:
        first = F.greatest(start - AROUND_WORDS, F.lit(0))
        shown = F.slice(words, first + 1, start - first + PART_WORDS + AROUND_WORDS)
        return F.struct(start.alias("start"), first.alias("first"), F.array_intersect(keywords, shown).alias("present"),
                        F.array_join(shown, " ").alias("text"))

    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(PART_WORDS)), part)


def _found_in(part: Column) -> Column:
    """Places of the plain phrases, and the standing detections, that start in the part's own words."""
    def n_words_before(length: Column, start: Column | int = 0) -> Column:
        return F.length(F.regexp_replace(F.substring(part["text"], F.lit(start) + 1, length), "[^ ]", "")).cast("long")

    def own(found: Column) -> Column:
        return F.filter(found, lambda d: (d["word"] >= part["start"]) & (d["word"] < part["start"] + PART_WORDS))

    phrases = F.transform(F.filter(part["all"], lambda d: d["phrase"]), lambda d: F.struct(
        (part["first"] + n_words_before(d["start"])).alias("word"), d["label"].alias("label")))
    standing = F.transform(_standing(part["all"]), lambda d: F.struct(
        (part["first"] + n_words_before(d["start"])).alias("word"), (n_words_before(d["size"], d["start"]) + 1).alias("n_words"),
        d["label"].alias("label"), d["rank"].alias("rank"), _certainty(part["text"], d).alias("certainty")))
    return F.struct(own(phrases).alias("phrases"), own(standing).alias("standing"))


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document row: its words, the places of the plain phrases, and the licenses found.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the plain
    phrases (word numbers from 0, null if there are none). ``labels`` adds what the
    rules that were not suppressed say. ``score`` is the greatest certainty among
    them, 0 without any. ``detections`` holds every rule match that was not suppressed:
    the number of its first word, how many words it has, its label, rank (lower is
    better) and certainty. Null and empty texts have no words; repeated rows repeat.
    Texts are searched part by part, so the time grows with their length and no faster.
    """
    rules = signature_rules()
    keywords = F.lit(sorted({r["keyword"] for r in rules}))

    def detected(part: Column) -> Column:
        tried = F.filter(F.from_json(F.lit(json.dumps(rules)), RULE_TYPE), lambda rule: F.array_contains(part["present"], rule["keyword"]))
        return F.struct(part["start"].alias("start"), part["first"].alias("first"), part["text"].alias("text"),
                        F.flatten(F.transform(tried, lambda rule: _detections(part["text"], rule))).alias("all"))

    texts = documents.select(F.col(id_column).alias("doc_id"), letter_words(F.col(text_column)).alias("words"))
    parts = texts.select("doc_id", F.size("words").cast("long").alias("n_words"), _parts(F.col("words"), keywords).alias("parts"))
    searched = parts.select("doc_id", "n_words", F.transform(
        F.filter("parts", lambda part: F.size(part["present"]) > 0), detected).alias("parts"))
    found = searched.select("doc_id", "n_words", F.transform("parts", _found_in).alias("found"))
    results = found.select("doc_id", "n_words", F.flatten("found.phrases").alias("phrases"),
                           F.array_sort(F.array_distinct(F.flatten("found.standing"))).alias("standing"))
    words, base = F.transform("phrases", lambda p: p["word"]), F.transform("phrases", lambda p: p["label"])
    named = F.concat(base, F.transform("standing", lambda d: d["label"]))

    def joined(labels: Column) -> Column:
        return F.coalesce(F.array_join(F.array_sort(F.array_distinct(labels)), ","), F.lit(""))

    return results.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        joined(base).alias("base_labels"), joined(named).alias("labels"),
        F.coalesce(F.array_max(F.transform("standing", lambda d: d["certainty"])), F.lit(0.0)).alias("score"),
        F.col("standing").alias("detections"))
