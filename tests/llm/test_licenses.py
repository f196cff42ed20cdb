import random
from re import _parser

from flightmart.llm.licenses import LICENSES, PHRASES, SPDX_IDS, license_report, license_rules
from tests.llm.brute import words

TEXTS = {
    1: "This work is licensed under CC-BY 4.0. All rights reserved.",
    2: "Licensed under the Apache License, Version 2.0 (the License)",
    3: "GNU General Public License, version 3; all rights, reserved: CC by cc BY",
    4: "SPDX-License-Identifier: MIT", 5: None, 6: "", 7: "ccby all rights are reserved",
    8: "word " * 20000 + "All rights reserved", 9: "the MIT students commit apaches",
}


def test_phrases_equal_brute_force_and_labels(spark):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")
    rows = {r.doc_id: r for r in license_report(docs).collect()}
    for i, text in TEXTS.items():
        w, places = words(text), []
        for phrase, label in PHRASES:
            p = phrase.split()
            places += [(k, label) for k in range(len(w)) if w[k:k + len(p)] == p]
        starts = [k for k, _ in places]
        got = rows[i]
        assert (got.n_words, got.n_base, got.first_word, got.last_word) == (
            len(w), len(places), min(starts, default=None), max(starts, default=None))
        assert got.base_labels == ",".join(sorted({x for _, x in places})) and 0 <= got.score <= 1
        assert {x for _, x in places} <= set(got.labels.split(","))
    assert rows[2].labels == "apache-2.0" and "gpl-3.0" in rows[3].labels and rows[4].labels == "mit"
    assert rows[9].labels == "" and rows[5].score == 0
    assert license_report(docs.limit(0)).count() == 0


def test_inner_detection_is_dropped(spark):
    (row,) = license_report(spark.createDataFrame([(1, "released under the MIT License")], "doc_id long, text string")).collect()
    assert [(p.label, p.first_word, p.n_words) for p in row.places] == [("mit", 0, 5)]
    assert len(license_rules()) > 200


def _example(parsed, r):
    """A random text that a parsed pattern matches."""
    out = b""
    for kind, value in parsed:
        match str(kind):
            case "LITERAL":
                out += bytes([value])
            case "IN":
                kind, value = r.choice(value)
                out += bytes([value if str(kind) == "LITERAL" else r.randint(*value)])
            case "BRANCH":
                out += _example(r.choice(value[1]), r)
            case "SUBPATTERN":
                out += _example(value[3], r)
            case "MAX_REPEAT":
                least, most, part = value
                out += b"".join(_example(part, r) for _ in range(r.randint(least, min(most, least + 1))))
    return out


def test_every_match_of_a_rule_holds_a_keyword():
    r = random.Random(5)
    for rule in license_rules():
        parsed = _parser.parse(rule.pattern.pattern)
        for _ in range(60):
            text = _example(parsed, r)
            assert rule.pattern.search(b" " + text + b" "), (rule, text)
            assert rule.keywords & set(text.split()), (rule, text)


def test_notices_that_stand_alone(spark):
    texts = {"Licensed under the GPLv3": "gpl", "LGPLv2": "lgpl", "AGPLv3": "agpl", "gpl3": "gpl", "May not be copied": "no-redistribution",
             "must not be redistributed": "no-redistribution",
             "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {list(texts)[x.doc_id]: x.labels for x in license_report(docs).collect()} == texts


def _labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [set(filter(None, x.labels.split(","))) for x in license_report(docs).orderBy("doc_id").collect()]


def test_words_that_also_name_licenses_are_no_notice(spark):
    texts = ["Boost your sales today", "compressed with zlib", "Python 2.0 and PHP 3.01", "the ISC students of MIT", "unlicensed copies"]
    assert _labels(spark, texts) == [set()] * len(texts)
    assert _labels(spark, ["Boost Software License 1.0", "the zlib license"]) == [{"boost-1.0"}, {"zlib"}]


def test_every_license_is_found_by_its_spdx_identifier(spark):
    known = [label for label, _, _ in LICENSES]
    found = _labels(spark, [f"SPDX-License-Identifier: {SPDX_IDS.get(label, label).upper()}" for label in known])
    assert [label for label, own in zip(known, found) if label not in own] == []
    assert _labels(spark, ["license = GPL-3.0-or-later", "MPL-2.0"]) == [{"gpl-3.0"}, {"mpl-2.0"}]


def test_file_headers_give_the_version(spark):
    header = ("you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by "
              "the Free Software Foundation{} either version {} of the License, or (at your option) any later version.")
    found = _labels(spark, [header.format("", ",", 3), header.format("", ";", 2), header.format("Lesser ", ";", 2.1),
                            header.format("Affero ", ",", 3), "subject to the terms of the Mozilla Public License, v. 2.0."])
    assert found == [{"gpl", "gpl-3.0"}, {"gpl", "gpl-2.0"}, {"gpl", "lgpl-2.1"}, {"gpl", "agpl-3.0"}, {"mpl-2.0"}]
