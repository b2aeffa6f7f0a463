"""Licence notices in documents, found by ordered signature rules."""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewatch.session import ship_package

#: Texts are read as lower-case words parted by single spaces; marks between words don't count.
WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
#: Phrases that always give their label, wherever their words follow each other.
PHRASES = {b"gnu general public license": "gpl", b"apache license": "apache", b"cc by": "cc-by", b"mit license": "mit"}

#: Licences: label, words of which one must occur, and how the licence is called (as a pattern of words).
LICENSES = [
    ("gpl-1.0", "gpl|general", "(?:gnu )?(?:gpl|general public license)(?: version)? v?1(?: 0)?"),
    ("gpl-2.0", "gpl|general", "(?:gnu )?(?:gpl|general public license)(?: version)? v?2(?: 0)?"),
    ("gpl-3.0", "gpl|general", "(?:gnu )?(?:gpl|general public license)(?: version)? v?3(?: 0)?"),
    ("lgpl-2.1", "lgpl|lesser", "(?:gnu )?(?:lgpl|lesser general public license)(?: version)? v?2 1"),
    ("lgpl-3.0", "lgpl|lesser", "(?:gnu )?(?:lgpl|lesser general public license)(?: version)? v?3(?: 0)?"),
    ("lgpl", "lgpl|lesser", "(?:gnu )?(?:lgpl|lesser general public license)"),
    ("agpl-3.0", "agpl|affero", "(?:gnu )?(?:agpl|affero general public license)(?: version)? v?3(?: 0)?"),
    ("agpl", "agpl|affero", "(?:gnu )?(?:agpl|affero general public license)"),
    ("gfdl", "gfdl|documentation", "(?:gnu )?(?:gfdl|free documentation license)(?:(?: version)? 1 [123])?"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("apache-2.0", "apache", "apache(?: software)?(?: license)?(?: version)? 2(?: 0)?"),
    ("mit-0", "mit", "mit (?:0|no attribution license)"),
    ("expat", "expat", "expat license"),
    ("bsd-0-clause", "bsd|0bsd", "(?:0bsd|(?:bsd )?zero clause bsd(?: license)?)"),
    ("bsd-2-clause", "bsd|freebsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: license)?"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: license)?"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)(?: license)?"),
    ("bsd", "bsd", "bsd license"),
    ("isc", "isc", "isc license"),
    ("zlib", "zlib", "zlib(?: libpng)? license"),
    ("libpng", "libpng", "libpng license"),
    ("mpl-1.1", "mpl|mozilla", "(?:mpl|mozilla public license)(?: version)? 1 1"),
    ("mpl-2.0", "mpl|mozilla", "(?:mpl|mozilla public license)(?: version)? 2(?: 0)?"),
    ("epl-1.0", "epl|eclipse", "(?:epl|eclipse public license)(?: version)?(?: v)? 1(?: 0)?"),
    ("epl-2.0", "epl|eclipse", "(?:epl|eclipse public license)(?: version)?(?: v)? 2(?: 0)?"),
    ("edl-1.0", "edl|eclipse", "(?:edl|eclipse distribution license)(?: version)?(?: v)? 1(?: 0)?"),
    ("cddl-1.0", "cddl|distribution", "(?:cddl|common development and distribution license)(?:(?: version)? 1 0)?"),
    ("cpl-1.0", "cpl|common", "(?:cpl|common public license)(?: version)? 1(?: 0)?"),
    ("eupl-1.2", "eupl|european", "(?:eupl|european union public licen[cs]e)(?:(?: version)?(?: v)? 1 2)?"),
    ("artistic-1.0", "artistic", "artistic(?: license)?(?: version)? 1(?: 0)?"),
    ("artistic-2.0", "artistic", "artistic(?: license)?(?: version)? 2(?: 0)?"),
    ("boost-1.0", "boost|bsl", "(?:bsl 1 0|boost software license(?:(?: version)? 1 0)?)"),
    ("python-2.0", "python|psf", "(?:psf|python(?: software foundation)?) license(?:(?: version)? 2(?: 0)?)?"),
    ("php-3.01", "php", "php license(?:(?: version)? 3 01)?"),
    ("ruby", "ruby", "ruby license"),
    ("perl", "perl", "same terms as perl(?: itself)?"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("openssl", "openssl", "openssl license"),
    ("curl", "curl", "curl license"),
    ("x11", "x11", "x11 license"),
    ("ms-pl", "microsoft|ms", "(?:ms pl|microsoft public license)"),
    ("ms-rl", "microsoft|ms", "(?:ms rl|microsoft reciprocal license)"),
    ("ofl-1.1", "ofl|font", "(?:sil )?(?:ofl|open font license)(?:(?: version)? 1 1)?"),
    ("odbl-1.0", "odbl|database", "(?:odbl|open database license)(?:(?: version)?(?: v)? 1(?: 0)?)?"),
    ("odc-by-1.0", "odc|open", "(?:odc by|open data commons attribution license)(?:(?: version)?(?: v)? 1(?: 0)?)?"),
    ("pddl-1.0", "pddl|odc", "(?:pddl|odc public domain dedication and licen[cs]e)(?: 1 0)?"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("cc0-1.0", "cc0|zero", "(?:cc0|creative commons zero)(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "nd|noderivatives|noderivs", "(?:cc by nc nd|creative commons attribution noncommercial noderiv(?:ative)?s)(?: [1234] 0)?"),
    ("cc-by-nc-sa", "sa|sharealike", "(?:cc by nc sa|creative commons attribution noncommercial sharealike)(?: [1234] 0)?"),
    ("cc-by-nc", "nc|noncommercial", "(?:cc by nc|creative commons attribution noncommercial)(?: [1234] 0)?"),
    ("cc-by-nd", "nd|noderivatives|noderivs", "(?:cc by nd|creative commons attribution noderiv(?:ative)?s)(?: [1234] 0)?"),
    ("cc-by-sa", "sa|sharealike", "(?:cc by sa|creative commons attribution sharealike)(?: [1234] 0)?"),
    ("cc-by-4.0", "by|attribution", "(?:cc by|creative commons attribution) 4 0"),
    ("cc-by-3.0", "by|attribution", "(?:cc by|creative commons attribution) 3 0"),
    ("cc-by-2.5", "by|attribution", "(?:cc by|creative commons attribution) 2 5"),
    ("cc-by-2.0", "by|attribution", "(?:cc by|creative commons attribution) 2 0"),
    ("cc-by-1.0", "by|attribution", "(?:cc by|creative commons attribution) 1 0"),
    ("cc-by", "attribution", "creative commons attribution"),
    ("public-domain", "domain", "(?:released into|dedicated to|placed in|in) the public domain"),
]

#: Names that mean a licence only in a notice that says so ("SPDX-License-Identifier: MIT", "licensed under the GPL").
BARE_NAMES = [
    ("agpl", "agpl", "agpl"),
    ("apache", "apache", "apache"),
    ("artistic", "artistic", "artistic"),
    ("boost-1.0", "boost|bsl", "(?:boost|bsl)"),
    ("bsd", "bsd", "bsd(?: style)?"),
    ("cddl-1.0", "cddl", "cddl"),
    ("curl", "curl", "curl"),
    ("epl", "epl|eclipse", "(?:epl|eclipse public license)"),
    ("gpl", "gpl|general", "(?:gnu )?(?:gpl|general public license)"),
    ("isc", "isc", "isc"),
    ("lgpl", "lgpl", "lgpl"),
    ("libpng", "libpng", "libpng(?: 2 0)?"),
    ("mit", "mit|expat", "(?:mit(?: x11)?|expat)"),
    ("mpl", "mpl|mozilla", "(?:mpl|mozilla public license)"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)?"),
    ("openssl", "openssl", "openssl"),
    ("php-3.01", "php", "php(?: 3 01)?"),
    ("postgresql", "postgresql", "postgresql"),
    ("python-2.0", "python|psf", "(?:python|psf)(?: 2 0)?"),
    ("ruby", "ruby", "ruby"),
    ("vim", "vim", "vim"),
    ("x11", "x11", "x11"),
    ("zlib", "zlib", "zlib"),
]
#: Sentences by which the text of a licence, or its notice in a file's header, is known without any name.
TEXTS = [
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "noninfringement", "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement"),
    ("isc", "hereby", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", "neither the names? of (?:[^ ]+ ){1,12}nor the names of (?:its|their|any) contributors may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("boost-1.0", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("apache-2.0", "compliance", "you may not use this file except in compliance with the license you may obtain a copy of the license at https? www apache org licenses license 2 0"),
    ("gpl", "redistribute", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute", "this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", "you just do what the fuck you want to"),
    ("ofl-1.1", "font", "this font software is licensed under the sil open font license"),
]

#: How a notice names a licence ({}): priority, certainty, pattern.  The first outweigh the later ones.
NOTICES = [
    (4, 1.0, "spdx license identifier {}"),
    (3, 0.9, "(?:licensed|released|distributed|published|available|provided) under (?:the )?(?:terms of )?(?:the )?{}(?: license)?"),
    (2, 0.7, "(?:license|licence|licenses)(?: is| are| type| name)? (?:the )?{}"),
    (1, 0.5, "{}"),
]
#: Bare names that also count right after the word license ("License: BSD"); the others are words of prose too.
ACRONYMS = {"agpl", "bsd", "cddl-1.0", "epl", "gpl", "isc", "lgpl", "mit", "mpl", "ncsa", "zlib"}
#: Notices in which a bare name counts.
TAGS = [
    (4, 1.0, "spdx license identifier {}"),
    (3, 0.9, "(?:re)?licensed under (?:the )?(?:terms of )?(?:the )?{}"),
    (3, 0.9, "(?:released|distributed|published|available|provided) under (?:the )?(?:terms of )?(?:the )?{} licen[cs]e"),
]
#: Names that often mean something else ("mit 0,5 Prozent", "Apache 2.4").  Alone, they count only beside a word for licence.
UNSURE = {b" apache 2", b" freebsd", b" mit 0"}


class Rule(NamedTuple):
    label: str
    keywords: frozenset[bytes]
    priority: int
    certainty: float
    pattern: re.Pattern


def _rules(notices: list[tuple], names: list[tuple]) -> list[Rule]:
    return [
        Rule(label, frozenset(keys.encode().split(b"|")), priority, certainty,
             re.compile(b" (?:%s)(?= )" % notice.format(f"(?:{name})").encode()))
        for priority, certainty, notice in notices for label, keys, name in names
    ]


RULES = (
    _rules([(5, 1.0, "{}")], TEXTS) + _rules(NOTICES, LICENSES) + _rules(TAGS, BARE_NAMES)
    + _rules([(2, 0.7, "licen[cs]e(?: is| type| name)? {}")], [name for name in BARE_NAMES if name[0] in ACRONYMS])
)


def detections(words: bytes) -> list[tuple[int, int, Rule]]:
    """Notices in spaced words as (start, end, rule) by start.

    Only rules whose keyword occurs are tried.  A detection that lies within one of a higher
    or the same priority is part of it and dropped.
    """
    present = set(words.split())
    sure = b"licen" in words or b"lizenz" in words
    found = [
        (m.start(), m.end(), rule)
        for rule in RULES if not present.isdisjoint(rule.keywords) for m in rule.pattern.finditer(words)
        if sure or m.group() not in UNSURE
    ]
    found.sort(key=lambda d: (d[0], -d[1], -d[2].priority))
    kept, reached = [], [0] * (1 + max(rule.priority for rule in RULES))
    for start, end, rule in found:
        if max(reached[rule.priority :]) < end:
            kept.append((start, end, rule))
            reached[rule.priority] = end
    return kept


def scan(text: str) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text."""
    split = text.encode("utf-8", "replace").translate(WORDS).split()
    words = b" " + b" ".join(split) + b" "
    places, base = [], set()
    for phrase, label in PHRASES.items():
        at = passed = 0
        while (found := words.find(b" " + phrase + b" ", at)) >= 0:
            passed += words.count(b" ", at, found)
            places.append(passed)
            base.add(label)
            at = found
            passed, at = passed + 1, at + 1
    kept = detections(words)
    labels = base | {rule.label for _, _, rule in kept}
    score = max([0.5 * bool(base), *(rule.certainty for _, _, rule in kept)])
    ends = (min(places), max(places)) if places else (None, None)
    return len(split), len(places), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), float(score)


COLUMNS = {
    "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
    "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(),
}


def _scanned(batches):
    for batch in batches:
        rows = [scan(text.as_py() or "") for text in batch.column("text")]
        columns = zip(*rows) if rows else [[]] * len(COLUMNS)
        yield pa.record_batch(
            [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, COLUMNS.values()))],
            ["doc_id", *COLUMNS],
        )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence labels of every whole text, one row per document.

    ``n_base`` counts the places of the base phrases and ``first_word`` / ``last_word`` are their
    first and last start (null without one); ``labels`` adds the labels of the signature rules to
    ``base_labels``; ``score`` is the certainty of the surest notice, 0 without any.  A missing
    text counts as empty; repeated rows are scanned one by one; an empty table stays empty.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _scanned,
        "doc_id long, n_words long, n_base long, first_word long, last_word long,"
        " base_labels string, labels string, score double",
    )
