"""License notices in documents: winnowed fingerprints pick candidates, alignment confirms them.

Each template is a word sequence.  Of the hashes of its word runs, the smallest in every window is
kept, and an inverted index maps those fingerprints to templates and places.  Fingerprints found in
a document vote for a template at an offset; the words there are aligned with the template inside a
narrow band, which tolerates small edits and gives the covered share and the span.  Whole license texts are
compared without a band.  Related licenses are told apart by version numbers and words like "Lesser".
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.hashing import WORD_CODES, RangeHash, mixed, word_bounds
from tablewash.llm.rows import flat, in_slices, text_bytes

_GNU = ("{0}: you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software Foundation, "
        "either version {2} of the License, or (at your option) any later version.")
_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"), "GPL-3.0": ("General Public License", "3"), "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"), "LGPL-3.0": ("Lesser General Public License", "3"), "AGPL-3.0": ("Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Notices by which texts state their license.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "MIT": ["Released under the MIT License."],
    "ISC": ["Released under the ISC License."],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    **{name: [f"This work is licensed under the GNU {title}, version {version}.", _GNU.format("This program is free software", title, version)]
       for name, (title, version) in _GNU_LICENSES.items()},
    **{f"CC-{short}-4.0": [f"This work is licensed under a Creative Commons {title} 4.0 International License.", f"Licensed under CC {short} 4.0."]
       for short, title in _CREATIVE_COMMONS.items()},
}
#: Whole license texts, from the files beside this module.
TEXTS = {path.stem: path.read_text("utf-8") for path in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}
TEMPLATES = {name: [*NOTICES.get(name, []), *([TEXTS[name]] if name in TEXTS else [])] for name in sorted(NOTICES.keys() | TEXTS.keys())}
#: Words that tell related licenses apart; a notice must agree with its template in all of them.
TELLING = "0 1 2 3 4 5 affero lesser library sharealike noncommercial noderivatives noderivs sa nc nd"
WHOLE_TEXT = 80  # templates of more words are compared without a band
MATCHES = "license string, template int, coverage double, start long, stop long"
_PUNCTUATION = np.ones(256, bool)
_PUNCTUATION[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("0"), ord("9") + 1), *range(128, 256)]] = False


def _words(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words without case or punctuation, and their starts and stops."""
    plain = np.where(_PUNCTUATION[text], np.uint8(0x20), text)
    start, stop = word_bounds(plain)
    return RangeHash(plain, WORD_CODES).ranges(start, stop), start, stop


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = words[:count].copy()
    for k in range(1, size):
        total = mixed(total) + words[k : k + count]
    return mixed(total)


class TemplateIndex:
    """Fingerprints of all templates, sorted, with the template and place of each."""

    def __init__(self, templates: dict[str, list[str]], run: int = 3, window: int = 3):
        self.run, self.texts = run, [(name, text) for name, texts in templates.items() for text in texts]
        self.words = [_words(np.frombuffer(text.encode(), np.uint8))[0] for _, text in self.texts]
        self.telling = _words(np.frombuffer(TELLING.encode(), np.uint8))[0]
        prints = set()
        for k, words in enumerate(self.words):
            hashes = _runs(words, run)
            for at in range(max(1, len(hashes) - window + 1)):
                part = hashes[at : at + window]
                lowest = at + len(part) - 1 - int(part[::-1].argmin())
                prints.add((int(hashes[lowest]), k, lowest))
        self.prints, self.template, self.place = (np.array(c, t) for c, t in zip(zip(*sorted(prints), strict=True), (np.uint64, np.int64, np.int64), strict=True))

    def _agree(self, wanted: np.ndarray, words: np.ndarray) -> bool:
        """Whether both have the same telling words in the same order."""
        return np.array_equal(wanted[np.isin(wanted, self.telling)], words[np.isin(words, self.telling)])

    def scan(self, text: np.ndarray, least: float, band: int) -> list[tuple[str, int, float, int, int]]:
        """Matches in a text: license, template, coverage, first byte and end."""
        words, start, stop = _words(text)
        hashes = _runs(words, self.run)
        low, high = (np.searchsorted(self.prints, hashes, side) for side in ("left", "right"))
        votes = {(int(self.template[k]), int(at - self.place[k])) for at in np.flatnonzero(high > low) for k in range(low[at], high[at])}
        found = []
        regions = set()
        for template, offset in sorted(votes):
            wanted = self.words[template]
            if len(words) < least * len(wanted):
                continue
            if len(wanted) > WHOLE_TEXT:
                slack = len(wanted) // 5
                regions.add((template, offset // slack * slack))
                continue
            first = max(0, offset - band)
            matched = align(wanted, words[first : offset + len(wanted) + band], offset - first, band)
            if matched and len(matched) >= least * len(wanted) and self._agree(wanted, words[first + matched[0] : first + matched[-1] + 1]):
                found.append((len(matched) / len(wanted), len(matched), template, first + matched[0], first + matched[-1] + 1))
        for template, offset in sorted(regions):
            wanted = self.words[template]
            slack = len(wanted) // 5
            first = max(0, offset - slack // 2)
            part = words[first : max(0, offset + len(wanted) + 2 * slack)]
            if np.isin(wanted, part).sum() >= least * len(wanted):
                shared, a, b = common_words(wanted, part)
                # a relative's whole text differs in its title
                if shared >= least * len(wanted) and self._agree(wanted[:5], part[a : a + 5]):
                    found.append((shared / len(wanted), shared, template, first + a, first + b))
        chosen: list[tuple[str, int, float, int, int]] = []
        taken = np.zeros(len(words), bool)
        for coverage, _, template, a, b in sorted(found, key=lambda m: (-m[1], -m[0], m[2], m[3])):
            if not taken[a:b].any():
                taken[a:b] = True
                chosen.append((self.texts[template][0], template, coverage, int(start[a]), int(stop[b - 1])))
        return sorted(chosen, key=lambda m: m[3])


def common_words(wanted: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Length of the longest common subsequence, and where it starts and ends in ``words``.

    Each word updates one row of the comparison table, kept as the bits of a number.
    """

    def reach(wanted: list[int], words: list[int]) -> tuple[int, int]:
        places: dict[int, int] = {}
        for k, word in enumerate(wanted):
            places[word] = places.get(word, 0) | 1 << k
        full = row = (1 << len(wanted)) - 1
        best = end = 0
        for k, word in enumerate(words, 1):
            if same := row & places.get(word, 0):
                row = ((row + same) | (row - same)) & full
                if (count := len(wanted) - row.bit_count()) > best:
                    best, end = count, k
        return best, end

    wanted, words = wanted.tolist(), words.tolist()
    best, end = reach(wanted, words)
    return best, end - reach(wanted[::-1], words[:end][::-1])[1], end


def align(wanted: np.ndarray, words: np.ndarray, offset: int, band: int) -> list[int]:
    """Places in ``words`` of the longest common subsequence within ``band`` words of a diagonal."""
    n, width = len(wanted), 2 * band + 1
    best = np.zeros((n + 1, width + 1), np.int32)
    equal = np.zeros((n, width), bool)
    for i in range(n - 1, -1, -1):
        for d in range(width - 1, -1, -1):
            j = i + offset + d - band
            equal[i, d] = 0 <= j < len(words) and words[j] == wanted[i]
            skip = best[i + 1, d - 1] if d else 0
            best[i, d] = max(skip, best[i, d + 1], best[i + 1, d] + 1 if equal[i, d] else 0)
    places, i, d = [], 0, int(best[0].argmax())
    while i < n and d < width and best[i, d]:
        if equal[i, d] and best[i, d] == best[i + 1, d] + 1:
            places.append(i + offset + d - band)
            i += 1
        elif best[i, d] == best[i, d + 1]:
            d += 1
        else:
            i, d = i + 1, d - 1
    return places


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, id_col: str = "doc_id", text_col: str = "text",
                  least: float = 0.8, band: int = 4) -> DataFrame:
    """License notices in whole texts, one row per notice found.

    Returns ``id``, ``license``, ``template`` (its number), ``coverage`` (share of the template's
    words found in order), and the bytes from ``start`` to ``stop``.  Case, punctuation and line
    breaks don't count; in a short notice up to ``band`` words may be added or missing.  Of overlapping matches the
    longest stays.  Texts without a notice, NULL and empty ones among them, have no row.
    """
    index = TemplateIndex(templates or TEMPLATES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.int32(), pa.float64(), pa.int64(), pa.int64()]
        for batch in in_slices(batches):
            values, offsets = flat(batch.column("bytes"))
            found = [(row, *m) for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)) for m in index.scan(values[a:b], least, band)]
            if found:
                row, *columns = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row)), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                                                 ["id", "license", "template", "coverage", "start", "stop"])

    texts = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("bytes"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, {MATCHES}")
