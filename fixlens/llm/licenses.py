"""Find license notices in documents, with the part of the notice that is there and its place.

Winnowed fingerprints. A notice keeps the least hash of every few neighbouring word n-grams.
The fingerprints of all templates form an inverted index, which a task holds in
memory. A document's fingerprints pick templates and places in it, and a banded
sequence alignment of the words there tells how much of the template matches. A full license text is aligned by the
longest chain of its fingerprints, so lines put into it don't end the match and its length costs little.
"""

import json
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixlens.llm.blocks import Block, shingles, text_blocks, words

#: Short notices by which texts state their license, and full license texts.
NOTICES = {
    "BSD-permission": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met:",
    "MIT": "Released under the MIT License.",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction",
}
for _version in ("1.0", "1.1", "2.0"):
    _named = f"Licensed under the Apache License, Version {_version}"
    NOTICES[f"Apache-{_version}"] = f"{_named}."
NOTICES["Apache-2.0-header"] = f"{_named} (the \"License\"); you may not use this file except in " \
    "compliance with the License. You may obtain a copy of the License at"
for _short, _family, _versions in (
    ("GPL", "", ("1", "2", "3")), ("LGPL", "Library ", ("2",)), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", ("3",)),
):
    for _version in _versions:
        _id = f"{_short}-{_version}" if "." in _version else f"{_short}-{_version}.0"
        NOTICES[_id] = f"This work is licensed under the GNU {_family}General Public License, version {_version}."
        NOTICES[f"{_id}-header"] = (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{_family}General Public License as published by the Free Software Foundation, either version {_version} of the License, "
            "or (at your option) any later version."
        )
for _short, _long in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NOTICES[f"CC-{_short}-{_version}"] = f"Licensed under CC {_short} {_version}."
        NOTICES[f"CC-{_short}-{_version}-header"] = f"This work is licensed under a Creative Commons {_long} {_version}"
    NOTICES[f"CC-{_short}-4.0-title"] = f"Creative Commons {_long} 4.0 International Public License"
for _version in ("1.0", "2.0"):
    NOTICES[f"EPL-{_version}-title"] = f"Eclipse Public License - v {_version} THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS " \
        "ECLIPSE PUBLIC LICENSE"

NOTICES |= {
    "AGPL-3.0-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "BSD-2-Clause": "Released under the BSD 2-Clause License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "CC0-1.0": "Licensed under CC0 1.0.",
    "EPL-1.0-header": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
    "EPL-2.0-header": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "ISC": "Released under the ISC License.",
    "MPL-1.1-header": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use "
    "this file except in compliance with the License.",
    "MPL-2.0-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    **json.loads(resources.files("fixlens.llm").joinpath("license_texts.json").read_text("utf-8")),
}

#: Names and versions in the first lines of a notice, by which it differs from those of other licenses.
_TELLING = re.compile(
    r"(?:GNU )?(?:(?:Lesser|Library|Affero) )?General Public License(?:,?\s+version [\d.]+)?|version [\d.]+ of the License"
    r"|(?:Apache|Mozilla Public|Eclipse Public|Boost Software|Artistic|Free Documentation|MIT|ISC) License"
    r"(?:\s*[,-]?\s*(?:version|v\.?)? ?[\d.]+)?|BSD \d-Clause|CC BY[A-Z-]* [\d.]+|Attribution[A-Z-]* [\d.]+|CC0 [\d.]+", re.IGNORECASE)
_FIRST_LINES = 400

_CODE = np.arange(256)
_BETWEEN = ~(((_CODE >= 48) & (_CODE < 58)) | ((_CODE >= 65) & (_CODE < 91)) | ((_CODE >= 97) & (_CODE < 123)) | (_CODE >= 128))

_GRAM, _NEIGHBOURS, _BAND = 3, 2, 8

#: Templates of more words are aligned by chains.
_LONG = 100


def fingerprints(hashes: np.ndarray) -> np.ndarray:
    """Places of the word n-grams that are the least of some run of neighbours."""
    grams = shingles(hashes, _GRAM)
    if len(grams) < _NEIGHBOURS:
        return np.arange(len(grams))
    runs = np.lib.stride_tricks.sliding_window_view(grams, _NEIGHBOURS)
    return np.unique(np.arange(len(runs)) + runs.argmin(axis=1))


def align(template: np.ndarray, text: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Longest common subsequence within a band about the diagonal ``shift``: matches, and the first and last matched word of the text."""
    best = {0: (0, -1, -1)}
    row = {}
    for i, word in enumerate(template):
        new = {}
        for j in range(max(0, i + shift - _BAND), min(len(text), i + shift + _BAND + 1)):
            options = [new.get(j - 1, best[0]), row.get(j, best[0])]
            if text[j] == word:
                count, first, _ = row.get(j - 1, best[0])
                options.append((count + 1, j if first < 0 else first, j))
            new[j] = max(options, key=lambda o: (o[0], o[1] - o[2]))
        row = new
    return max(row.values(), key=lambda o: (o[0], o[1] - o[2]), default=best[0])


def chains(template: np.ndarray, text: np.ndarray, anchors: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """As ``align``, for each copy of a long template: ``anchors`` are places in the text and the template with equal n-grams.

    Equal words next to an anchor count, so of a changed passage only runs shorter than an n-gram are missed.
    """
    by_shift = sorted(anchors, key=lambda a: a[0] - a[1])
    shifts = np.array([at - k for at, k in by_shift])
    # Copies lie at least a template apart; what is put into one copy moves its anchors by less.
    cuts = [0, *(np.flatnonzero(np.diff(shifts) > len(template) // 4) + 1), len(shifts)]
    for a, b in zip(cuts, cuts[1:]):
        ends: list[int] = []
        last: list[int] = []
        before, copy = [-1] * (b - a), sorted(by_shift[a:b], key=lambda x: (x[0], -x[1]))
        for i, (_, k) in enumerate(copy):
            n = bisect_left(ends, k)
            before[i] = last[n - 1] if n else -1
            ends[n:n + 1], last[n:n + 1] = [k], [i]
        chain, i = [], last[-1]
        while i >= 0:
            chain.append(copy[i])
            i = before[i]
        count, first, to, k_to = 0, -1, 0, 0
        for at, k in reversed(chain):
            passed = max(to - at, k_to - k, 0)
            if passed >= _GRAM:
                continue
            at, k = at + passed, k + passed
            while at > to and k > k_to and text[at - 1] == template[k - 1]:
                at, k = at - 1, k - 1
            start = at
            while at < len(text) and k < len(template) and text[at] == template[k]:
                at, k = at + 1, k + 1
            count, first, to, k_to = count + at - start, start if first < 0 else first, at, k
        yield count, first, to - 1


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return words(Block(0, data, np.array([0, len(data)])), _BETWEEN).hashes


def _index(templates: dict[str, str]) -> tuple[dict[str, np.ndarray], dict[int, list[tuple[str, int]]]]:
    hashes, index = {}, defaultdict(list)
    for name, text in templates.items():
        hashes[name] = _hashes(text)
        grams = shingles(hashes[name], _GRAM)
        for at in fingerprints(hashes[name]):
            index[int(grams[at])].append((name, int(at)))
    return hashes, index


def find_licenses(
    docs: DataFrame, templates: dict[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text", percent: int = 80
) -> DataFrame:
    """License notices in whole texts: id, ``license``, ``coverage`` (matched percent of the template's words),
    ``start`` and ``end`` (code points, end exclusive).

    ``templates`` maps names to notices, ``NOTICES`` by default; each task indexes them, so they should be a library
    of notices, not a corpus. At least ``percent`` of a template's words must match in order, and the license's name
    and version in its first lines without a word between them. Where notices
    overlap, the one with the most matched words is reported, of equals the first by name. Null texts hold none.
    Rows without an id and repeated rows are reported as they come. Other columns are ignored.
    """
    hashes, index = _index(NOTICES if templates is None else templates)
    known = np.array(sorted(index), np.uint64)
    telling = {
        name: [_hashes(m[0]).tobytes() for m in _TELLING.finditer(text[:_FIRST_LINES])]
        for name, text in (NOTICES if templates is None else templates).items()
    }

    def of_text(text: np.ndarray, found: np.ndarray, grams: np.ndarray) -> list[tuple[int, int, str, int, int]]:
        """(-matches, -coverage, template, first word, last word) at the places that the index names, best first."""
        notices, short, long = [], set(), defaultdict(list)
        for at in found.tolist():
            for name, k in index[int(grams[at])]:
                if len(hashes[name]) > _LONG:
                    long[name].append((at, k))
                else:
                    short.add((name, at - k))
        for name, anchors in long.items():
            # Each run of equal words has its anchors, so fewer than one for 50 words can't cover a template.
            if len(anchors) * 50 < len(hashes[name]):
                continue
            for matches, first, last in chains(hashes[name], text, anchors):
                if 100 * matches >= percent * len(hashes[name]) and all(t in text[first:last + 1].tobytes() for t in telling[name]):
                    notices.append((-matches, -(100 * matches // len(hashes[name])), name, first, last))
        for name, at in short:
            template, low = hashes[name], max(0, at - _BAND)
            near = text[low:max(0, at + len(template) + _BAND)]
            if 100 * np.isin(template, near).sum() < percent * len(template) or any(t not in near.tobytes() for t in telling[name]):
                continue
            matches, first, last = align(template, near, at - low)
            if 100 * matches >= percent * len(template) and all(t in near[first:last + 1].tobytes() for t in telling[name]):
                notices.append((-matches, -(100 * matches // len(template)), name, low + first, low + last))
        return sorted(notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in text_blocks(batch.column(1)):
                w = words(block, _BETWEEN)
                grams = shingles(w.hashes, _GRAM)
                hits = np.flatnonzero(np.isin(grams, known))
                text = np.searchsorted(w.ranges, hits, "right") - 1
                for t in np.unique(text):
                    a, b = w.ranges[t], w.ranges[t + 1]
                    taken: list[tuple[int, int]] = []
                    for _, coverage, name, first, last in of_text(w.hashes[a:b], hits[text == t] - a, grams[a:]):
                        if all(last < x or first > y for x, y in taken):
                            taken.append((first, last))
                            begin, start, end = block.bounds[t], w.start[a + first], w.end[a + last]
                            before = len(block.data[begin:start].tobytes().decode())
                            rows.append((block.first + t, name, -coverage, before, before + len(block.data[start:end].tobytes().decode())))
            row, name, coverage, start, end = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row, pa.int64())), pa.array(name, pa.string()),
                *(pa.array(x, pa.int64()) for x in (coverage, start, end)),
            ], ["id", "license", "coverage", "start", "end"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, license string, coverage long, start long, end long"
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)
