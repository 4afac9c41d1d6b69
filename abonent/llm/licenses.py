"""License scan by conditional compression.

A block of text that quotes a license shrinks when it is compressed with that
license's wording as a dictionary. Each block around license vocabulary is
compressed with every template, and the templates are ranked by the bytes they
save. From the best on, the exact differences in wording decide: the first
template that the block repeats, whatever its line breaks and comment marks, is
the notice. What stands before and behind it is searched again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Notices by license, in their usual wording.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MIT", "Licensed under the MIT License."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Licensed under the ISC License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
]
for _id, _name, _version in [
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("AGPL-3.0", "Affero General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("LGPL-2.0", "Library General", "2"),
]:
    for _work in ("program", "library"):
        TEMPLATES.append((_id, f"This {_work} is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} Public License as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version."))
    TEMPLATES.append((_id, f"licensed under the GNU {_name} Public License, version {_version}."))
for _id, _name in [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    for _version, _scope in [("4.0", "International"), ("3.0", "Unported"), ("2.0", "Generic")]:
        TEMPLATES.append((f"CC-{_id}-{_version}", f"licensed under a Creative Commons {_name} {_version} {_scope} License."))
        TEMPLATES.append((f"CC-{_id}-{_version}", f"Licensed under CC {_id} {_version}."))
for _id, _name in [("MIT", "MIT License"), ("Apache-2.0", "Apache License, Version 2.0"), ("ISC", "ISC License"), ("BSD-2-Clause", "BSD 2-Clause License"),
                   ("BSD-3-Clause", "BSD 3-Clause License"), ("MPL-2.0", "Mozilla Public License, version 2.0")]:
    TEMPLATES.append((_id, f"Distributed under the {_name}."))
for _id, _name, _version in [("GPL-2.0", "GPL", "2"), ("GPL-3.0", "GPL", "3"), ("AGPL-3.0", "AGPL", "3"), ("LGPL-2.1", "LGPL", "2.1"), ("LGPL-3.0", "LGPL", "3")]:
    TEMPLATES += [(_id, f"under the {_name}{_form}{_version}") for _form in ("v", " v", "-", " version ")]
for _id in sorted({i for i, _ in TEMPLATES}):
    TEMPLATES += [(_id, f"SPDX-License-Identifier: {_id}{_form}") for _form in (("", "-only", "-or-later") if "GPL" in _id else ("",))]
TEMPLATES = list(dict.fromkeys(TEMPLATES))
# Words that tell licenses apart: a notice that departs from a template in one of them is another license.
_TELLING = re.compile(r"mit|apache|gnu|general|affero|lesser|library|mozilla|isc|bsd|[al]?gplv?|cc0?|by(-\w+)*|attribution.*|commons|international|unported|generic")
_DENIAL = re.compile(r"\b(not|never|neither|no longer|isn't|aren't)(\s+\w+){0,3}\s*$", re.I)
VOCABULARY = ("licen", "copyright", "permission is hereby", "redistribut", "gpl")
BEFORE, AFTER = 300, 400  # characters of a block before and after a word of the vocabulary
LONGEST = 1500  # characters a notice may take up, comment marks and indents included
ALIKE = 0.9  # share of a template's words that a confirmed block repeats in order
_HIT = re.compile("|".join(VOCABULARY), re.I)
_WORDS = re.compile(r"[\w.+-]*\w")
_BREAK = re.compile(r"\s*\n[\s#*/;%!>-]*")  # a line break and the comment marks of the next line
_WANTED = [[w.lower() for w in _WORDS.findall(t)] for _, t in TEMPLATES]


@lru_cache(maxsize=1)
def _compressors() -> tuple:
    """A compressor without and one with each template as raw dictionary."""
    level = 3
    raw = lambda text: zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=level), [zstandard.ZstdCompressor(level=level, dict_data=raw(t)) for _, t in TEMPLATES]


def blocks(text: str) -> list[tuple[int, int]]:
    """Stretches of the whole text around license vocabulary, across lines, merged where they overlap."""
    out: list[tuple[int, int]] = []
    for hit in _HIT.finditer(text):
        begin, end = max(0, hit.start() - BEFORE), min(len(text), hit.end() + AFTER)
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], end
        else:
            out.append((begin, end))
    return out


def wording(have: list[tuple[str, int, int]], want: list[str]) -> tuple[int, int, float, list[str]] | None:
    """Where words with their places repeat a template, how much of it, and the differing words; None if nowhere."""
    words = [w for w, _, _ in have]
    known = set(words)
    if sum(w in known for w in want) < ALIKE * len(want):
        return None
    spare = int((1 - ALIKE) * len(want))  # words that may differ
    whole = SequenceMatcher(None, words, want, autojunk=False)
    spans = [(0, len(words))]
    while spans:
        low, high = spans.pop()
        anchor = whole.find_longest_match(low, high, 0, len(want))
        if anchor.size * (spare + 1) < len(want) - spare:
            continue  # too few words differ to break a notice into shorter runs
        first = max(anchor.a - anchor.b - spare, low)
        part = words[first : min(anchor.a - anchor.b + len(want) + spare, high)]
        compared = SequenceMatcher(None, want, part, autojunk=False)
        runs = [m for m in compared.get_matching_blocks() if m.size]
        begin, end = runs[0].b, runs[-1].b + runs[-1].size
        changes = [
            (want[a:b], part[max(c, begin) : min(d, end)]) for kind, a, b, c, d in compared.get_opcodes() if kind != "equal"
        ]
        alike = sum(m.size for m in runs) / len(want)
        other = any(_TELLING.fullmatch(w) or w[0].isdigit() for gone, _ in changes for w in gone)
        other |= any(_TELLING.fullmatch(w) or w in ("not", "never") for _, new in changes for w in new)
        if alike >= ALIKE and not other:
            listed = [" ".join([*(f"-{w}" for w in gone), *(f"+{w}" for w in new)]) for gone, new in changes if gone or new]
            return have[first + begin][1], have[first + end - 1][2], alike, listed
        spans += [(anchor.a + anchor.size, high), (low, anchor.a)]
    return None


def _notices(text: str, begin: int, end: int) -> list[dict]:
    """The notices between two places: the best match, then those before and behind it."""
    plain, primed = _compressors()
    found, parts = [], [(begin, end)]
    while parts:
        at, stop = parts.pop()
        block = text[at:stop]
        if not _HIT.search(block):
            continue
        data = _BREAK.sub(" ", block).encode("utf-8", "surrogatepass")
        size = len(plain.compress(data))
        gains = [size - len(with_template.compress(data)) for with_template in primed]
        have = [(m[0].lower(), m.start(), m.end()) for m in _WORDS.finditer(block)]
        for k in sorted(range(len(gains)), key=lambda k: -gains[k]):
            if gains[k] <= 0:
                break
            place = wording(have, _WANTED[k])
            if place:
                a, b, alike, changes = place
                # "not licensed under ..." names a license but grants none.
                if not _DENIAL.search(re.split(r"[.!?;]\s", block[max(0, a - 60) : a])[-1]):
                    found.append({
                        "license": TEMPLATES[k][0], "begin": at + a, "end": at + b, "saved_bytes": gains[k], "alike": alike,
                        "changes": changes,
                    })
                parts += [(at, at + a), (at + b, stop)]
                break
    return found


def scan(text: str) -> list[dict]:
    """The licenses quoted in one text, in order."""
    found = []
    for at, end in blocks(text):
        while at < end:
            # Long blocks go by overlapping windows; a notice belongs to the window that holds it whole.
            stop = min(at + 2 * LONGEST, end)
            border = end if stop == end else at + LONGEST
            held = [f for f in _notices(text, at, stop) if f["begin"] < border]
            found += held
            at = max([border, *(f["end"] for f in held)])
    found.sort(key=lambda f: f["begin"])
    for f, following in zip(found, found[1:], strict=False):
        # Both BSD licenses open alike; the third clause tells them apart.
        if f["license"] == "BSD-2-Clause" and following["license"] == "BSD-3-Clause" and text[following["begin"] :][:7].lower() == "neither":
            if following["begin"] - f["end"] < LONGEST:
                f["license"] = "BSD-3-Clause"
    return found


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License notices in the whole texts: doc_id, license, begin, end, saved_bytes, alike, changes.

    One row per notice found; begin and end count characters, ``changes`` lists
    the words by which it departs from the template. Null and empty texts have
    none, repeated rows are scanned each, other columns are ignored.
    """
    names = ["license", "begin", "end", "saved_bytes", "alike", "changes"]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.string())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *f.values()) for i, t in zip(*(c.to_pylist() for c in batch.columns), strict=True) for f in scan(t)]
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            arrays = [pa.array(c, t) for c, t in zip(columns, [pa.int64(), *kinds], strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *names])

    lower = F.lower("text")
    mentions = lower.contains(VOCABULARY[0])
    for word in VOCABULARY[1:]:
        mentions |= lower.contains(word)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter(mentions)
    return rows.mapInArrow(
        run, "doc_id long, license string, begin long, end long, saved_bytes long, alike double, changes array<string>"
    )
