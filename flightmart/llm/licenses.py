"""License notices by ordered signature rules.

A rule is a pattern over a text's lower-case words, with keywords, a label, a
priority and a weight.  Every match holds one of the keywords as a whole word, so
only rules with a keyword among the text's words run.
A detection inside another one of the same or higher priority is dropped, so a
full notice hides the bare name within it; the few phrases in ``PHRASES`` always
count.  The score of a text is the weight of its strongest detection.

Odd input: a NULL or empty text has no words, no labels and the score 0.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.words import plain_words, text_function

#: Phrases that count wherever their words stand, with their labels.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

#: Label, keyword, and the license's name as a pattern over words.
LICENSES = (
    ("mit", "mit", r"mit"),
    ("mit-0", "mit", r"mit (no attribution|0)"),
    ("apache-1.1", "apache", r"apache( software)?( license)? (version )?1 1"),
    ("apache-2.0", "apache", r"apache( software)?( license)? (version )?2( 0)?"),
    ("bsd-2-clause", "bsd", r"(bsd 2 clause|(2|two) clause bsd|simplified bsd)"),
    ("bsd-3-clause", "bsd", r"(bsd 3 clause|(3|three) clause bsd|(new|modified|revised) bsd)"),
    ("bsd-4-clause", "bsd", r"(bsd 4 clause|(4|four) clause bsd|original bsd)"),
    ("0bsd", "bsd", r"(0|zero) ?clause bsd"),
    ("isc", "isc", r"isc"),
    ("zlib", "zlib", r"zlib( libpng)?"),
    ("boost-1.0", "boost", r"boost( software)?( license)?( (version )?1 0)?"),
    ("gpl-1.0", "gnu", r"gnu (general public license|gpl) (v|version )?1( 0)?"),
    ("gpl-2.0", "gnu", r"gnu (general public license|gpl) (v|version )?2( 0)?"),
    ("gpl-3.0", "gnu", r"gnu (general public license|gpl) (v|version )?3( 0)?"),
    ("lgpl-2.0", "gnu", r"gnu (library|lesser) general public license (v|version )?2( 0)?"),
    ("lgpl-2.1", "gnu", r"gnu lesser general public license (v|version )?2 1"),
    ("lgpl-3.0", "gnu", r"gnu lesser general public license (v|version )?3( 0)?"),
    ("agpl-3.0", "affero", r"(gnu )?affero general public license( (v|version )?3( 0)?)?"),
    ("gfdl-1.3", "documentation", r"gnu free documentation license( (v|version )?1 [0-3])?"),
    ("mpl-1.1", "mozilla", r"mozilla public license (v|version )?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public license( (v|version )?2( 0)?)?"),
    ("epl-1.0", "eclipse", r"eclipse public license (v|version )?1( 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public license( (v|version )?2( 0)?)?"),
    ("cddl-1.0", "distribution", r"common development and distribution license( (version )?1 [01])?"),
    ("cpl-1.0", "common", r"common public license( (version )?1 0)?"),
    ("eupl-1.2", "european", r"european union public licen[cs]e( (v|version )?1 [0-2])?"),
    ("osl-3.0", "open", r"open software license( (v|version )?3( 0)?)?"),
    ("afl-3.0", "academic", r"academic free license( (v|version )?3( 0)?)?"),
    ("artistic-1.0", "artistic", r"artistic license 1( 0)?"),
    ("artistic-2.0", "artistic", r"artistic license( 2( 0)?)?"),
    ("python-2.0", "python", r"python software foundation license( version 2)?"),
    ("php-3.01", "php", r"php license( version 3 0 ?1)?"),
    ("ruby", "ruby", r"ruby license"),
    ("openssl", "openssl", r"openssl( and ssleay)? license"),
    ("ofl-1.1", "font", r"sil open font license( (version )?1 1)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("cc0-1.0", "cc0", r"cc0( 1 0)?"),
    ("cc-by-4.0", "attribution", r"creative commons attribution( 4 0)?( international)?"),
    ("cc-by-3.0", "attribution", r"creative commons attribution 3 0( unported)?"),
    ("cc-by-sa-4.0", "attribution", r"creative commons attribution share ?alike( [34] 0)?( international)?"),
    ("cc-by-nc-4.0", "attribution", r"creative commons attribution non ?commercial( [34] 0)?( international)?"),
    ("cc-by-nd-4.0", "attribution", r"creative commons attribution no ?deriv(ative)?s( [34] 0)?( international)?"),
    ("cc-by-nc-sa-4.0", "attribution", r"creative commons attribution non ?commercial share ?alike( [34] 0)?"),
    ("cc-by-nc-nd-4.0", "attribution", r"creative commons attribution non ?commercial no ?deriv(ative)?s( [34] 0)?"),
    ("cc-by-sa", "cc", r"cc by sa( [1-4] [05])?"),
    ("cc-by-nc", "cc", r"cc by nc( [1-4] [05])?"),
    ("cc-by-nd", "cc", r"cc by nd( [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa( [1-4] [05])?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd( [1-4] [05])?"),
    ("odbl-1.0", "database", r"open (data commons open )?database license( v?1 0)?"),
    ("odc-by-1.0", "commons", r"open data commons attribution license( v?1 0)?"),
    ("ogl-3.0", "government", r"open government licen[cs]e( v?[1-3]( 0)?)?"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("bsl-1.1", "business", r"business source license( 1 1)?"),
    ("sspl-1.0", "server", r"server side public license( (v|version )?1( 0)?)?"),
    ("elastic-2.0", "elastic", r"elastic license( 2 0)?"),
    ("llama", "llama", r"llama ([234] )?community license( agreement)?"),
    ("openrail", "openrail", r"(creativeml |bigscience )?openrail( m)?"),
)
#: Names of one word that mean nothing but the license.
UNMISTAKABLE = ("cc0-1.0", "unlicense", "wtfpl", "openrail")
#: SPDX identifiers that differ from the label, and the abbreviations that mark
#: an identifier also where nothing else speaks of licenses.
SPDX_IDS = {"boost-1.0": "bsl-1.0", "bsl-1.1": "busl-1.1", "ogl-3.0": "ogl-uk-3.0"}
ABBREVIATIONS = ("gpl", "lgpl", "agpl", "gfdl", "mpl", "epl", "cddl", "eupl", "osl", "afl", "ofl", "odbl", "sspl", "cc")
#: Label, name and version in the notice that starts a source file.
FILE_HEADERS = (
    ("gpl-1.0", "general", "1( 0)?"), ("gpl-2.0", "general", "2( 0)?"), ("gpl-3.0", "general", "3( 0)?"),
    ("lgpl-2.0", "(library|lesser) general", "2( 0)?"), ("lgpl-2.1", "lesser general", "2 1"),
    ("lgpl-3.0", "lesser general", "3( 0)?"), ("agpl-3.0", "affero general", "3( 0)?"),
)
#: Words around a name, priority and weight: a whole notice, an identifier, a
#: mention with the word license, and the bare name of a license that cannot
#: be taken for anything else.
FORMS = (
    (r"(is |are )?(free software )?(re)?(licensed|distributed|released|published|available|provided) under "
     r"(the )?(terms of |conditions of )?(the )?{}( licen[cs]e)?", 4, 1.0),
    (r"spdx license identifier {}( only| or later)?", 4, 1.0),
    (r"(see|under|subject to|permission of) (the )?(terms of )?(the )?{} licen[cs]e( agreement)?", 3, 0.9),
    (r"(the )?{} licen[cs]e", 2, 0.7),
    (r"licen[cs]e {}", 2, 0.7),
)
#: Notices without the name of a license: label, keywords, pattern, priority, weight.
NOTICES = (
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy", 5, 1.0),
    ("isc", "fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee",
     5, 1.0),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification", 5, 1.0),
    ("public-domain", "domain", r"(released|dedicated|placed) (in|in ?to|to) the public domain", 4, 0.9),
    ("public-domain", "domain", r"public domain", 1, 0.5),
    ("copyright", "copyright", r"copyright (c )?[12][0-9]{3}", 1, 0.6),
    ("gpl", "gpl gpl1 gpl2 gpl3 gplv1 gplv2 gplv3", r"(gnu )?gpl( ?v?[123])?", 1, 0.6),
    ("lgpl", "lgpl lgpl2 lgpl3 lgplv2 lgplv3", r"(gnu )?lgpl( ?v?[23])?( 1)?", 1, 0.6),
    ("agpl", "agpl agpl3 agplv3", r"(gnu )?agpl( ?v?3)?", 1, 0.6),
    ("no-redistribution", "copied reproduced redistributed",
     r"(may|must) not be (copied|reproduced|redistributed)", 2, 0.8),
    ("no-redistribution", "permission", r"without (the )?(prior |express )*(written )?permission", 2, 0.7),
)


@dataclass(frozen=True)
class Rule:
    label: str
    keywords: frozenset[bytes]
    pattern: re.Pattern
    priority: int
    weight: float
    phrase: bool = False


def _rule(label, keywords, pattern, priority, weight, phrase=False) -> Rule:
    # Only whole words match; every word has one blank on either side.
    return Rule(label, frozenset(keywords.encode().split()), re.compile(rb"(?<= )" + pattern.encode() + rb"(?= )"),
                priority, weight, phrase)


def license_rules() -> list[Rule]:
    """All rules in order of priority; forms and licenses combine."""
    rules = [_rule(label, phrase.split()[0], phrase, 1, 0.6, True) for phrase, label in PHRASES]
    # Of two rules for the same words the first counts: an identifier names the license exactly.
    for label, _, _ in LICENSES:
        words = re.sub("[-.]", " ", SPDX_IDS.get(label, label)) + "( only| or later)?"
        rules.append(_rule(label, "spdx", f"spdx license identifier {words}", 4, 1.0))
        if words.split()[0] in ABBREVIATIONS:
            rules.append(_rule(label, words.split()[0], words, 2, 0.7))
    rules += [_rule(label, keyword, form.format(f"({name})"), priority, weight)
              for label, keyword, name in LICENSES for form, priority, weight in FORMS]
    rules += [_rule(label, keyword, name, 1, 0.6) for label, keyword, name in LICENSES
              if label in UNMISTAKABLE or not re.fullmatch(name, keyword)]
    rules += [_rule(label, "gnu", f"gnu {name} public license as published by the free software foundation "
                                  f"(either )?version {version} of the license", 5, 1.0)
              for label, name, version in FILE_HEADERS]
    rules += [_rule(*notice) for notice in NOTICES]
    return sorted(rules, key=lambda r: -r.priority)


_PLACE = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()),
                    ("weight", pa.float64()), ("phrase", pa.bool_())])
_RESULT = pa.struct([("n_words", pa.int64()), ("places", pa.list_(_PLACE))])
RESULT_TYPE = ("struct<n_words: bigint, places: array<struct<label: string, first_word: bigint, n_words: bigint, "
               "weight: double, phrase: boolean>>>")


def _detect(rules: list[Rule], by_keyword: dict[bytes, list[int]], words: list[bytes]) -> list[dict]:
    numbers = sorted({k for w in by_keyword.keys() & set(words) for k in by_keyword[w]})
    if not numbers:
        return []
    text = b" " + b" ".join(words) + b" "
    found = [(m.start(), m.end(), k) for k in numbers for m in rules[k].pattern.finditer(text)]
    if not found:
        return []
    blanks = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 32)
    begin, end = (np.searchsorted(blanks, [f[i] for f in found]) for i in (0, 1))
    # In order of start, longer first: a detection is inside an earlier one of
    # its priority or higher exactly when the furthest end so far covers it.
    furthest: dict[int, int] = {}
    places = []
    for i in np.lexsort(([f[2] for f in found], -end, begin)).tolist():
        rule = rules[found[i][2]]
        inside = any(e >= end[i] for p, e in furthest.items() if p >= rule.priority)
        if not inside or rule.phrase:
            places.append({"label": rule.label, "first_word": int(begin[i]) - 1, "n_words": int(end[i] - begin[i]) + 1,
                           "weight": rule.weight, "phrase": rule.phrase})
        furthest[rule.priority] = max(furthest.get(rule.priority, 0), int(end[i]))
    return places


def license_notices(text: Column | str) -> Column:
    """The number of words of a text and its license detections by place."""
    rules = license_rules()
    by_keyword: dict[bytes, list[int]] = {}
    for k, rule in enumerate(rules):
        for keyword in rule.keywords:
            by_keyword.setdefault(keyword, []).append(k)

    def compute(texts):
        each = map(plain_words, texts)
        return [{"n_words": len(words), "places": _detect(rules, by_keyword, words)} for words in each]

    return text_function(RESULT_TYPE, _RESULT, compute)(text)


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: places and labels of the fixed phrases, all labels, and the score."""
    found = docs.select("doc_id", license_notices("text").alias("f")).select(
        "doc_id", "f.n_words", "f.places", F.filter("f.places", lambda p: p["phrase"]).alias("base"))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform("base", lambda p: p["first_word"])
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("base").alias("base_labels"), labels("places").alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["weight"])), F.lit(0.0)).alias("score"), "places")
