"""Quality rules, licence notices and personal data."""

import itertools
import random
import re
from re import _parser

import numpy as np
from frames import documents, words
from pacewatch.llm import license_scan, personal_data, quality_rules


def test_statistics_match_plain_counting():
    r = random.Random(4)
    for _ in range(400):
        text = "".join(r.choice(["a", "b", "ab", " ", " ", "\n", "#", "É", "\t", "!", "\xa0"]) for _ in range(r.randint(0, 80)))
        found = dict(zip(quality_rules.STATISTICS, quality_rules.statistics(text)))
        every = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(every[i : i + 5]) for i in range(len(every) - 4)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert found["n_words"] == len(every)
        assert found["word_chars"] == sum(map(len, every))
        assert found["n_symbols"] == sum(c in "#*$%&|<>" for w in every for c in w)
        assert found["n_dup_lines"] == len(lines) - len(set(lines))
        assert found["n_repeat_words"] == len(inside)


def test_rules_hold_on_unseen_rows():
    random_rows = np.random.default_rng(5)

    def rows(n):
        a, b, c = random_rows.random((3, n))
        return {"a": a, "b": b, "c": c}, (a > 0.8) | ((b < 0.3) & (c > 0.6))

    rules = quality_rules.learn_rules(*rows(6000))
    values, bad = rows(6000)
    caught = np.zeros(6000, bool)
    for tests in rules:
        caught |= quality_rules._covered(tests, values, np.ones(6000, bool))
    assert (caught == bad).mean() > 0.95


def test_no_labels_leave_only_the_base_rules(spark):
    docs = documents(spark, [words(1, 30), "too short", None, "again and again it is " * 8])
    judged = quality_rules.judge(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert {r.row.doc_id: r.kept for r in judged} == {0: True, 1: False, 2: False, 3: False}


def test_license_phrases_and_rules():
    text = "Under the GNU\nGeneral-Public License, or the MIT License. See: mit  license"
    n_words, n_base, first, last, base, labels, score = license_scan.scan(text)
    assert (n_words, n_base, first, last, base) == (13, 3, 2, 11, "gpl,mit")
    assert set(base.split(",")) <= set(labels.split(",")) and 0 < score <= 1
    assert license_scan.scan("Licensed under CC BY-NC 4.0.")[4:6] == ("cc-by", "cc-by,cc-by-nc")
    assert license_scan.scan("SPDX-License-Identifier: Apache-2.0")[5:] == ("apache-2.0", 1.0)
    assert license_scan.scan("a license to drive") == (4, 0, None, None, "", "", 0.0)
    assert license_scan.scan("") == (0, 0, None, None, "", "", 0.0)


def test_phrase_at_the_start_of_a_text():
    assert license_scan.scan("CC BY 4.0, Jane Doe")[:5] == (6, 1, 0, 0, "cc-by")


def test_notices_without_the_word_license():
    labels = lambda text: license_scan.scan(text)[5:]
    assert labels("Released under the GNU GPL v3") == ("gpl-3.0", 0.9)
    assert labels("Distributed under BSD 3-Clause") == ("bsd-3-clause", 0.9)
    assert labels("Available under Apache 2.0") == ("apache-2.0", 0.9)
    assert labels("Jane Doe, MPL 2.0") == ("mpl-2.0", 0.5)
    assert labels("mit 0,5 Prozent auf Apache 2.4") == ("", 0.0)
    assert labels("Lizenz von Jane Doe, MIT-0") == ("mit-0", 0.5)


def written_out(parsed) -> list[str]:
    """Every text that a parsed pattern without endless repeats accepts."""
    parts = []
    for kind, value in parsed:
        match str(kind):
            case "LITERAL":
                parts.append([chr(value)])
            case "IN":
                parts.append([chr(c) for _, c in value])
            case "SUBPATTERN":
                parts.append(written_out(value[-1]))
            case "BRANCH":
                parts.append([text for branch in value[1] for text in written_out(branch)])
            case "MAX_REPEAT":
                assert value[:2] == (0, 1)
                parts.append(["", *written_out(value[2])])
            case other:
                raise ValueError(other)
    return ["".join(text) for text in itertools.product(*parts)]


def test_every_name_of_a_license_holds_a_keyword():
    for label, keywords, name in license_scan.LICENSES + license_scan.BARE_NAMES:
        for text in written_out(_parser.parse(name)):
            assert set(keywords.split("|")) & set(text.split()), (label, text)


def test_bare_names_count_only_in_notices():
    labels = lambda text: license_scan.scan(text)[5]
    for text, label in {
        "SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: ISC": "isc",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
        "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0",
        "Licensed under MIT": "mit",
        "licensed under the GPL": "gpl",
        "Relicensed under the terms of the Artistic": "artistic",
        "License: BSD": "bsd",
        "Creative Commons Attribution 2.0": "cc-by-2.0",
        "Creative Commons Attribution": "cc-by",
        "She studied at MIT and moved to Boost Mobile.": "",
        "He lost his license. Ruby and Python are languages; Apache is a people.": "",
        "Attribution is hard, by and large; ISC meets on Monday, the GPL is debated.": "",
        "available under the counter, distributed under Boost pressure": "",
    }.items():
        assert labels(text) == label, text


def test_texts_of_licenses_without_their_names():
    labels = lambda text: set(license_scan.scan(text)[5].split(","))
    assert labels(
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
        'documentation files (the "Software"), to deal'
    ) == {"mit"}
    clause = "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided"
    assert labels(clause) == {"bsd"}
    assert labels(
        clause + " that... Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software"
    ) == {"bsd", "bsd-3-clause"}
    assert labels("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                  "is hereby granted") == {"isc"}
    assert labels("you may not use this file except in compliance with the License. You may obtain a copy of the License at\n"
                  "# http://www.apache.org/licenses/LICENSE-2.0") == {"apache-2.0"}
    assert labels("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                  "Public License as published") == {"gpl"}
    assert labels("Permission is hereby granted to enter, free of charge.") == {""}


def base_places(text: str) -> tuple:
    """Number, first and last place and labels of the base phrases, word by word."""
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)]
    found = [
        (i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.decode().split()
    ]
    places = [i for i, _ in found]
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted({l for _, l in found}))


def test_license_scan_of_a_table_equals_plain_search(spark):
    r = random.Random(8)
    parts = ["GNU", "general", "Public", "license", "apache", "CC", "BY", "mit", "MIT license", "x", "É", "\x7f", "0"]
    texts = [None, "", "cc by " * 30_000, *("".join(r.choice(parts) + r.choice([" ", "-", "\n", ""]) for _ in range(r.randint(0, 40))) for _ in range(300))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(1, "", "x")], "doc_id long, text string, score string")
    rows = license_scan.scan_licenses(docs).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert tuple(row)[1:6] == base_places(texts[row.doc_id] or ""), texts[row.doc_id]
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
    assert license_scan.scan_licenses(docs.limit(0)).collect() == []


def test_names_in_full():
    labels = lambda text: license_scan.scan(text)[5]
    assert labels("Creative Commons Attribution-NonCommercial-NoDerivs 3.0") == "cc-by-nc-nd"
    assert labels("Creative Commons Attribution-NoDerivs 3.0") == "cc-by-nd"
    assert labels("Open Data Commons Attribution License") == "odc-by-1.0"
    assert labels("General Public License, version 2") == "gpl-2.0"
    assert labels("the FreeBSD License") == "bsd-2-clause"


def test_longer_notices_take_in_the_ones_inside_them():
    found = license_scan.detections(b" gnu lesser general public license version 3 ")
    assert [rule.label for _, _, rule in found] == ["lgpl-3.0"]


def test_pattern_spans():
    # The addresses and numbers are invented.
    text = "é a.b@c.de, 10.0.0.300 10.0.0.1, 4111 1111 1111 1111, +1 (555) 010-9999 x@y"
    assert [(kind, text[a:b]) for kind, a, b in personal_data.pattern_spans(text)] == [
        ("email", "a.b@c.de"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]


def test_model_finds_unseen_spans_and_spares_plain_text():
    model = personal_data.trained_model()
    right = wanted = given = 0
    for text, spans in personal_data.examples(300, seed=99):
        found = set(model.find(text))
        right, wanted, given = right + len(found & set(spans)), wanted + len(spans), given + len(found)
    assert right / wanted > 0.75 and right / given > 0.8
    base, every = personal_data.find_personal_data("In 2024 about 300 people read chapter 4.2 of it.", model)
    assert base == every == []


def test_long_lists_lose_no_number():
    # The numbers are invented.
    numbers = [f"({200 + k}) 555-{1000 + 7 * k}" for k in range(300)]
    text = ", ".join(numbers)
    _, every = personal_data.find_personal_data(text, personal_data.trained_model())
    assert [text[a:b] for _, a, b in every] == numbers


def test_personal_data_rows(spark):
    rows = personal_data.personal_data(documents(spark, [None, "", "write to a@b.de"])).collect()
    assert [(r.n_email, r.spans) for r in sorted(rows, key=lambda r: r.doc_id)] == [(0, ""), (0, ""), (1, "email:9:15")]
