"""Licence notices in texts, found by how well known wordings help to compress them.

Text around every word of licensing is compressed alone and with each template as zstandard
dictionary.  Templates that save bytes are confirmed in that order by their wording: a notice is a
stretch that differs from the template in few words and in none that names the licence or its version.
Where several templates fit a stretch, the one that saves most of its bytes counts, less a byte for each
word that differs.

Null and empty texts have no notices.  Repeated notices are all reported.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import cache
from itertools import accumulate

import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from gapstar.llm.license_texts import LONG_TEMPLATES

# Usual wordings of short licence notices, by SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
                   "except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction.'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This file is licensed under the Mozilla Public License, Version 2.0."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    *((f"CC-{terms}-{version}", f"Licensed under CC {terms} {version}.")
      for version in ("4.0", "3.0", "2.5", "2.0") for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
)

#: Share of a template's words that a notice may word otherwise.
MOST_DIFFERENT = 0.25

_WORD = re.compile(r"[\w.-]*\w")
_NAMES = re.compile(r"[A-Z0-9]")
_PLAIN = {"licensed", "released", "this", "permission", "license", "version", "software"}

# Short notices speak of licensing; the long ones have their first naming word.
_SPEAKS_OF_LICENCE = re.compile("|".join(["licen[sc]e", "permission is", "public domain", *sorted(
    {naming.split()[0] for _, naming, text in LONG_TEMPLATES if "license" not in text.lower()})]), re.IGNORECASE)

#: Sizes of templates, in characters, that share candidate blocks: savings show best in blocks little longer than
#: the notice.
_SIZES = (60, 250, max(len(text) for *_, text in LONG_TEMPLATES))


def _words(text: str) -> list[tuple[int, int, str]]:
    return [(*m.span(), m.group().lower()) for m in _WORD.finditer(text)]


def _identifier_lines() -> Iterator[tuple[str, str]]:
    """Lines that name each known licence by its SPDX identifier, as source files have them."""
    for name in dict.fromkeys(name for name, *_ in (*TEMPLATES, *LONG_TEMPLATES)):
        for form in ("", "-only", "-or-later") if "GPL" in name else ("",):
            yield name, f"SPDX-License-Identifier: {name}{form}"


@cache
def _compressors() -> tuple[zstandard.ZstdCompressor, list[tuple]]:
    """One compressor without dictionary; each template's name, words, naming words, size class and own compressor."""
    short = [(name, {m.group().lower() for m in _WORD.finditer(text) if _NAMES.search(m.group())} - _PLAIN, text)
             for name, text in (*TEMPLATES, *_identifier_lines())]
    own = []
    for name, naming, text in short + [(name, set(naming.split()), text) for name, naming, text in LONG_TEMPLATES]:
        raw = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(level=3)
        size = next(size for size in _SIZES if len(text) <= size)
        own.append((name, [word for *_, word in _words(text)], naming, size, zstandard.ZstdCompressor(dict_data=raw)))
    return zstandard.ZstdCompressor(level=3), own


def _blocks(text: str, size: int) -> Iterator[tuple[int, int]]:
    """Stretches around all words of licensing; each notice worded like a template of this size is whole in one."""
    reach = 3 * size // 2  # other words, line breaks and comment signs take room, too
    start = stop = 0
    for match in _SPEAKS_OF_LICENCE.finditer(text):
        if match.start() - reach > stop:
            if stop:
                yield max(start, 0), stop
            start = match.start() - reach
        stop = match.end() + reach
        while stop - start > 4 * reach:
            yield max(start, 0), start + 3 * reach
            start += 2 * reach
    if stop:
        yield max(start, 0), stop


def find_notices(text: str) -> list[tuple[int, int, str, int, str]]:
    """Notices as (start, end, licence, bytes saved by its template, wording differences).

    Differences list the template's words that are missing with ``-`` and others with ``+``.
    """
    plain, templates = _compressors()
    found = set()
    for size in _SIZES:
        own = [(i, template) for i, template in enumerate(templates) if template[3] == size]
        for start, stop in _blocks(text, size):
            spans = _words(text[start:stop])
            words = [word for *_, word in spans]
            raw = text[start:stop].encode()
            alone = len(plain.compress(raw))
            savings = [(len(template[-1].compress(raw)) - alone, i) for i, template in own]
            for i in [i for more, i in sorted(savings) if more < 0]:
                found |= {(start + spans[first][0], start + spans[last - 1][1], i, missing, extra)
                          for first, last, missing, extra in _matches(*templates[i][1:3], words)}
    ranked = []
    for start, end, i, missing, extra in found:
        raw, (name, *_, own) = text[start:end].encode(), templates[i]
        saved = len(plain.compress(raw)) - len(own.compress(raw))
        if saved > 0:
            differences = " ".join([f"-{w}" for w in missing] + [f"+{w}" for w in extra])
            ranked.append((len(missing) + len(extra) - saved, start, end, name, saved, differences))
    kept: list[tuple[int, int, str, int, str]] = []
    for _, start, end, *rest in sorted(ranked):
        at = bisect(kept, (start,))
        if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or end <= kept[at][0]):
            kept.insert(at, (start, end, *rest))
    return kept


def _matches(wanted: list[str], naming: set[str], words: list[str]) -> Iterator[tuple[int, int, tuple, tuple]]:
    """Places (first, last) in ``words`` that are worded like a template, with its missing and other words."""
    if not naming.issubset(words):
        return
    most = int(MOST_DIFFERENT * len(wanted))
    width, least = len(wanted) + most, len(wanted) - most
    known = set(wanted)
    hits = [0, *accumulate(word in known for word in words)]
    parts: list[tuple[int, int]] = []
    for first in range(max(1, len(words) - least + 1)):
        last = min(first + width, len(words))
        if hits[last] - hits[first] < least:
            continue
        if parts and first <= parts[-1][1] and last - parts[-1][0] <= 3 * width:
            parts[-1] = parts[-1][0], last
        else:
            parts.append((max(0, first - width) if parts and first <= parts[-1][1] else first, last))
    while parts:
        start, stop = parts.pop()
        if stop - start < least:
            continue
        same = _densest(SequenceMatcher(None, wanted, words[start:stop], False).get_matching_blocks()[:-1])
        if not same:
            continue
        first, last = start + same[0].b, start + same[-1].b + same[-1].size
        kept = {start + j for m in same for j in range(m.b, m.b + m.size)}
        had = {j for m in same for j in range(m.a, m.a + m.size)}
        missing = tuple(word for j, word in enumerate(wanted) if j not in had)
        extra = tuple(words[j] for j in range(first, last) if j not in kept)
        if len(missing) + len(extra) <= most and naming.issubset(words[j] for j in kept):
            yield first, last, missing, extra
        parts += [(start, first), (last, stop)]


def _densest(same: list) -> list:
    """The run of matching stretches with most words in it after taking off those between them."""
    best, run, worth, most = [], [], 0, 0
    for match in same:
        gap = match.b - run[-1].b - run[-1].size if run else 0
        if worth <= gap:
            run, worth, gap = [], 0, 0
        run, worth = [*run, match], worth - gap + match.size
        if worth > most:
            best, most = run, worth
    return best


def notices_column(text: Column) -> Column:
    """Array of the licence notices of a text, in order."""

    @F.pandas_udf("array<struct<start: int, end: int, license: string, saved_bytes: int, differences: string>>")
    def notices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        keys = ("start", "end", "license", "saved_bytes", "differences")
        for batch in batches:
            yield pd.Series([[dict(zip(keys, n)) for n in find_notices(text)] if text else [] for text in batch], dtype=object)

    return notices(text)
