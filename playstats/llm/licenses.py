"""Finding licence notices by comparing passages with templates.

Passages are compared with each template by the Dice coefficient of their word pairs: twice the
common pairs, divided by all pairs of both. A passage may begin and end at any word, so notices are
found inside longer lines, across line breaks and in comment blocks. To reach the threshold, it must
hold most pairs of the template. This bounds the size of the templates that a text can match, and
only texts that hold enough of a template's pairs are searched for it.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain
from math import ceil
from pathlib import Path
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Least Dice coefficient of a match.
SIMILARITY = 0.8

#: Notices as they stand in files and on pages, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
        "except in compliance with the License.",
    ],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license.", "Released under the BSD 3-Clause License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files (the \"Software\"), to deal in the Software without "
        "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:",
    ],
}

#: Header of files under a licence of the GNU project.
_GNU_HEADER = (
    "This {work} is free software; you can redistribute it and/or modify it under the terms of the {call} "
    "as published by the Free Software Foundation; either version {version} of the License, or (at your "
    "option) any later version."
)

#: Names by which notices call a licence.
NAMES = {
    "0BSD": ["Zero-Clause BSD License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "EPL-1.0": ["Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "GPL-1.0": ["GNU General Public License, version 1"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}

_CC_PARTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def known_notices() -> dict[str, list[str]]:
    """``TEMPLATES`` with the standard file headers, short notices and full texts of common licences."""
    notices = defaultdict(list, {name: list(of) for name, of in TEMPLATES.items()})
    verbs = "licensed", "released", "distributed"
    for name, calls in NAMES.items():
        notices[name] += [f"{verb} under the {call}" for call in calls for verb in verbs]
    for short, long in _CC_PARTS.items():
        for version, area in _CC_VERSIONS.items():
            notices[f"CC-{short}-{version}"] += [
                f"Licensed under CC {short} {version}.",
                f"licensed under a Creative Commons {long} {version} {area} License",
                f"licensed under the Creative Commons {long} {version} {area} License",
            ]
    for name, call, version, work in (
        ("GPL-2.0", "GNU General Public License", "2", "program"),
        ("GPL-3.0", "GNU General Public License", "3", "program"),
        ("LGPL-2.0", "GNU Library General Public License", "2", "library"),
        ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "library"),
        ("LGPL-3.0", "GNU Lesser General Public License", "3", "library"),
        ("AGPL-3.0", "GNU Affero General Public License", "3", "program"),
    ):
        notices[name].append(_GNU_HEADER.format(call=call, version=version, work=work))
        notices[name].append(
            f"This {work} is free software: you can redistribute it and/or modify it under the terms of the "
            f"{call} version {version} as published by the Free Software Foundation."
        )
    notices["MPL-2.0"].append(
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
        "the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    )
    notices["BSD-3-Clause"].append(
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:"
    )
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        notices[path.stem].append(path.read_text(encoding="utf-8"))
    for name, of in notices.items():
        of.append(f"SPDX-License-Identifier: {name}")
    return dict(notices)


_WORD = re.compile(r"[a-z]+|\d+(?:\.\d+)*")


def word_pairs(text: str) -> set[tuple[str, str]]:
    """Neighbouring words of the normalised text, its start and end included."""
    words = ["", *_WORD.findall(text.lower()), ""]
    return set(zip(words, words[1:], strict=False))


class Notice(NamedTuple):
    license: str
    n_words: int
    pairs: set[tuple[str, str]]
    #: Pairs between words, of which a passage must hold so many to reach the threshold.
    needed: int


class Found(NamedTuple):
    similarity: float
    license: str
    start: int
    end: int


def closest_beginning(words: Sequence[str], pairs: set[tuple[str, str]]) -> tuple[float, int]:
    """The best similarity of ``pairs`` to the first words, and the number of these words."""
    best, seen, common = (0.0, 0), set(), ("", words[0]) in pairs
    for n, word in enumerate(words, 1):
        if n > 1 and (pair := (words[n - 2], word)) not in seen:
            seen.add(pair)
            common += pair in pairs
        similarity = 2 * (common + ((word, "") in pairs)) / (len(seen) + 2 + len(pairs))
        if similarity > best[0]:
            best = similarity, n
    return best


class Scanner:
    """Templates by their word pairs."""

    def __init__(self, templates: Mapping[str, list[str]] = TEMPLATES, least: float = SIMILARITY):
        self.least = least
        self.notices: list[Notice] = []
        self.holding: dict[tuple[str, str], list[int]] = defaultdict(list)
        for name, notices in templates.items():
            for notice in notices:
                pairs = word_pairs(notice)
                # The first and the last word may match without a pair.
                needed = max(1, ceil(least * len(pairs) / (2 - least) - 1e-9) - 2)
                self.notices.append(Notice(name, len(_WORD.findall(notice.lower())), pairs, needed))
        # By size, so that a text is compared only with the notices that are short enough for it.
        self.notices.sort(key=lambda n: n.needed)
        self.sizes = [n.needed for n in self.notices]
        for i, notice in enumerate(self.notices):
            for pair in filter(all, notice.pairs):
                self.holding[pair].append(i)
        self.known = set(self.holding)

    def possible(self, words: list[str]) -> list[Notice]:
        """The notices of which the text holds enough word pairs."""
        common = self.known.intersection(zip(words, words[1:], strict=False))
        fitting = bisect_right(self.sizes, len(common))
        if not fitting:
            return []
        counts = Counter(
            chain.from_iterable(
                of if of[-1] < fitting else of[: bisect_left(of, fitting)]
                for of in map(self.holding.__getitem__, common)
            )
        )
        return [self.notices[i] for i, n in counts.items() if n >= self.sizes[i]]

    def passages(self, words: list[str], notice: Notice) -> Iterator[Found]:
        """Passages like the notice, the best one around every window that holds most of its pairs."""
        hits = [i for i, p in enumerate(zip(words, words[1:], strict=False)) if p in notice.pairs]
        held: Counter[tuple[str, str]] = Counter()
        first, best = 0, (0, 0, 0)
        for hit in hits:
            held[words[hit], words[hit + 1]] += 1
            while hits[first] < hit + 2 - max(2, notice.n_words):
                pair = words[hits[first]], words[hits[first] + 1]
                held[pair] -= 1
                if not held[pair]:
                    del held[pair]
                first += 1
            if best[0] and hits[first] >= best[2]:
                yield self.fitted(words, notice, best[2])
                best = 0, 0, 0
            if len(held) > best[0]:
                best = len(held), hits[first], hit + 2
        if best[0]:
            yield self.fitted(words, notice, best[2])

    def fitted(self, words: list[str], notice: Notice, end: int) -> Found:
        """The passage most like the notice among those around its window that ends at ``end``."""
        reach = 2 * notice.n_words
        before = words[max(0, end - reach) : end][::-1]
        start = end - closest_beginning(before, {(b, a) for a, b in notice.pairs})[1]
        similarity, n = closest_beginning(words[start : start + reach], notice.pairs)
        return Found(similarity, notice.license, start, start + n)

    def scan(self, text: str | None) -> dict[str, float]:
        """The best similarity for every licence found.

        Where passages overlap, the one that covers more words with more likeness counts, so a
        licence is not taken for a similar one or for a part that it shares with others.
        """
        words = _WORD.findall((text or "").lower())
        likely = chain.from_iterable(self.passages(words, n) for n in self.possible(words))
        matches = [f for f in likely if f.similarity >= self.least]
        matches.sort(key=lambda f: (-(f.similarity**2) * (f.end - f.start), f.license))
        found: dict[str, float] = {}
        taken = bytearray(len(words))
        for f in matches:
            if not any(taken[f.start : f.end]):
                taken[f.start : f.end] = b"\1" * (f.end - f.start)
                found[f.license] = max(f.similarity, found.get(f.license, 0.0))
        return found


def with_licenses(
    docs: DataFrame, templates: Mapping[str, list[str]] | None = None, text: str = "text"
) -> DataFrame:
    """Add ``licenses``: identifier and similarity of every licence that a document names.

    Compared are ``templates``, or else :func:`known_notices`. Sorted by identifier; empty for texts without a notice, NULL and empty texts. Other columns
    pass through; one called ``licenses`` is replaced.
    """
    scanner = Scanner(known_notices() if templates is None else templates)
    match = T.StructType(
        [T.StructField("license", T.StringType()), T.StructField("similarity", T.DoubleType())]
    )

    @F.pandas_udf(T.ArrayType(match))
    def scanned(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [
                [{"license": n, "similarity": s} for n, s in sorted(scanner.scan(t).items())]
                for t in texts
            ]
        )

    return docs.drop("licenses").withColumn("licenses", scanned(F.col(text)))
