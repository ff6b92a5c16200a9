"""Licence notices in text, by the Dice coefficient of word bigrams with known notices.

Texts are normalised to lower-case words. Runs of words of about a template's size are compared with it,
wherever they stand in a text. Bigrams that the templates know are counted for all runs at once first, so
that only runs that can reach the wanted coefficient are compared.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator, Mapping, Sequence
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripledger.llm.blocks import TextBlock, text_blocks, windows
from tripledger.llm.contamination import NOT_ALNUM

LEAST_DICE = 0.8


def _gnu(name: str, short: str, version: str) -> tuple[str, ...]:
    """Short notices and standard headers of a GNU licence, with later versions allowed and without."""
    headers = [f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
               f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
               "any later version." for work in ("program", "library")]
    only = (f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} "
            f"version {version} as published by the Free Software Foundation.")
    return (f"This work is licensed under the GNU {name}, version {version}.", f"Licensed under the {short} version {version}.",
            *headers, only)


# Marks of Creative Commons licences, and how their notices spell them out.
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _creative_commons(version: str, reach: str) -> dict[str, tuple[str, ...]]:
    """Notices of all Creative Commons licences of a version."""
    spell = lambda words: words if version == "4.0" else words.replace("NoDerivatives", "NoDerivs")
    return {f"CC-{mark}-{version}": (
        f"Licensed under CC {mark} {version}.",
        f"This work is licensed under a Creative Commons {spell(words)} {version} {reach} License.")
        for mark, words in CREATIVE_COMMONS.items()}


def _full_text(licence: str) -> str:
    return (files("tripledger.llm") / "licence_texts" / f"{licence}.txt").read_text(encoding="utf-8")


def _affero_terms() -> str:
    """The terms of AGPL-3.0: those of GPL-3.0 under another name and with another section 13."""
    terms = _full_text("GPL-3.0").partition("TERMS AND CONDITIONS")[2]
    before, _, after = terms.partition("13. Use with the GNU Affero General Public License.")
    rename = lambda text: text.replace("GNU General Public", "GNU Affero General Public")
    return rename(before) + _NETWORK_USE + rename(after[after.index("14. Revised Versions"):])


_NETWORK_USE = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently
offer all users interacting with it remotely through a computer network (if your version supports such interaction) an
opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a
network server at no charge, through some standard or customary means of facilitating copying of software.
"""
_BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
              "following conditions are met:")
_BSD_SOURCE = ("Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
               "disclaimer.")
_BSD_BINARY = ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
               "disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_CREDIT = ("All advertising materials mentioning features or use of this software must display the following acknowledgement: "
               "This product includes software developed by the organization.")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission.")
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""


def _bsd(*clauses: str) -> tuple[str, str]:
    """The conditions of a BSD licence, without and with its disclaimer."""
    conditions = " ".join([_BSD_START, *[f"{i}. {clause}" for i, clause in enumerate(clauses, 1)]])
    return conditions, f"{conditions} {_BSD_WARRANTY}"


# Notices by SPDX identifier.
NOTICES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under the MIT License.", "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "GPL-3.0": (*_gnu("General Public License", "GPL", "3"), _full_text("GPL-3.0")),
    "GPL-2.0": (*_gnu("General Public License", "GPL", "2"), _full_text("GPL-2.0")),
    "LGPL-3.0": (*_gnu("Lesser General Public License", "LGPL", "3"), _full_text("LGPL-3.0")),
    "LGPL-2.1": (*_gnu("Lesser General Public License", "LGPL", "2.1"), _full_text("LGPL-2.1")),
    "LGPL-2.0": (*_gnu("Library General Public License", "LGPL", "2"), _full_text("LGPL-2.0")),
    "AGPL-3.0": (*_gnu("Affero General Public License", "AGPL", "3"), _affero_terms()),
    "BSD-4-Clause": _bsd(_BSD_SOURCE, _BSD_BINARY, _BSD_CREDIT, _BSD_NAMES),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.", *_bsd(_BSD_SOURCE, _BSD_BINARY, _BSD_NAMES)),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", *_bsd(_BSD_SOURCE, _BSD_BINARY)),
    # Without its clauses, the opening doesn't tell which of them it is.
    "BSD-2-Clause OR BSD-3-Clause": (_BSD_START,),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "MPL-1.1": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use "
        "this file except in compliance with the License.",),
    "Apache-1.1": ("Licensed under the Apache License, Version 1.1.",),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    **_creative_commons("4.0", "International"),
    **_creative_commons("3.0", "Unported"),
    "CC0-1.0": ("Released under CC0 1.0.", "This work is dedicated to the public domain under CC0 1.0 Universal."),
}
# The one-line form that source files use, for each identifier.
NOTICES = {name: (*texts, *([] if " " in name else [f"SPDX-License-Identifier: {name}"])) for name, texts in NOTICES.items()}
# A notice after one of these words and at most one other says that the licence doesn't hold ("isn't" ends in the word t).
NEGATIONS = ("not", "never", "t")
# Up to this many bigrams that tell close relatives apart are all needed; of more, half is enough.
FEW_BIGRAMS = 8


def bigram_sets(block: TextBlock) -> list[np.ndarray]:
    """The distinct word bigrams of each text, hashed; a single word counts as one."""
    words = block.runs(NOT_ALNUM)
    grams, bounds = windows(words.hashes(), words.bounds, 2)
    return [np.unique(grams[bounds[i]:bounds[i + 1]]) for i in range(len(block))]


def dice(a: np.ndarray, b: np.ndarray) -> float:
    """Twice the shared bigrams over the bigrams of both."""
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / max(len(a) + len(b), 1)


class Templates:
    """Notices as bigram sets, searched for at every place of a text."""

    def __init__(self, notices: Mapping[str, Sequence[str]], least_dice: float):
        rows = [(name, text.lower()) for name, texts in notices.items() for text in texts]
        self.names, self.sets, lengths = [name for name, _ in rows], [], []
        for _, block in text_blocks(pa.record_batch({"text": [t for _, t in rows]})):
            self.sets += bigram_sets(block)
            lengths += np.maximum(np.diff(block.runs(NOT_ALNUM).bounds) - 1, 1).tolist()
        self.lengths = lengths
        self.known = np.unique(np.concatenate(self.sets))
        self.member = np.stack([np.isin(self.known, s, assume_unique=True) for s in self.sets])
        # Bigrams that a template has and a near relative has not: its name or version. Relatives are near when
        # what they share is enough to reach the coefficient.
        self.telling = []
        for name, own in zip(self.names, self.sets):
            close: dict[str, np.ndarray] = {}
            for other, grams in zip(self.names, self.sets):
                shared = len(np.intersect1d(own, grams, assume_unique=True))
                if other != name and abs(len(own) - len(grams)) <= 3 and 2 * shared >= least_dice * (shared + len(own)):
                    close[other] = min(close.get(other, own), np.setdiff1d(own, grams, assume_unique=True), key=len)
            self.telling.append([(t, len(t) if len(t) <= FEW_BIGRAMS else len(t) / 2) for t in close.values()])
        for _, block in text_blocks(pa.record_batch({"text": [" ".join(NEGATIONS)]})):
            self.negations = set(block.runs(NOT_ALNUM).hashes().tolist())
        self.least = least_dice
        # With sizes a and b the coefficient is at most 2 min(a, b) / (a + b).
        self.ratio = least_dice / (2 - least_dice)

    def _closest_run(self, grams: np.ndarray, template: int) -> tuple[int, int]:
        """The part of a short run of bigrams that agrees best with a template.

        The coefficient reaches ``least`` where the sum of 2 for each shared bigram less ``least`` for each bigram
        reaches ``least`` times the template's size, so the part with the largest sum is wanted.
        """
        _, first = np.unique(grams, return_index=True)
        gain = np.full(len(grams), -self.least)
        gain[first[np.isin(grams[first], self.sets[template], assume_unique=True)]] += 2
        sums = np.append(0, np.cumsum(gain))
        lowest = np.minimum.accumulate(sums)
        end = int(np.argmax(sums - lowest))
        return int(np.argmin(sums[:end + 1])), end

    def search(self, texts: TextBlock) -> list[Found]:
        """Places in texts that are close to a notice; where several overlap, only the one that explains most words."""
        words = texts.runs(NOT_ALNUM)
        hashes = words.hashes()
        grams, bounds = windows(hashes, words.bounds, 2)
        first_word = words.bounds[:-1] - bounds[:-1]
        place = np.minimum(np.searchsorted(self.known, grams), len(self.known) - 1)
        at = np.flatnonzero(self.known[place] == grams)
        place, owner = place[at], np.searchsorted(bounds, at, "right") - 1
        found = set()
        for k, (size, length) in enumerate(zip(map(len, self.sets), self.lengths)):
            own = self.member[k][place]
            hits, texts_hit = at[own], owner[own]
            # Shared bigrams in the run of the template's length that starts at each of them.
            shared = np.searchsorted(hits, np.minimum(hits + length, bounds[texts_hit + 1])) - np.arange(len(hits))
            able = np.flatnonzero(shared >= self.ratio * size - 1e-9)
            # The fullest run of every stretch as long as the template.
            able = able[np.lexsort((-shared[able], hits[able] // length, texts_hit[able]))]
            stretch = np.stack([texts_hit[able], hits[able] // length])
            for i in able[np.append(True, (np.diff(stretch) != 0).any(axis=0))[:len(able)]].tolist():
                text = int(texts_hit[i])
                low = max(int(hits[i]) - length // 2, int(bounds[text]))
                near = grams[low:min(int(hits[i]) + length + length // 2 + 1, int(bounds[text + 1]))]
                start, end = self._closest_run(near, k)
                part = np.unique(near[start:end])
                score = dice(part, self.sets[k])
                first = low + start + first_word[text]
                if not self.negations.isdisjoint(hashes[max(first - 2, words.bounds[text]):first].tolist()):
                    continue
                if score >= self.least and all(np.isin(t, part).sum() >= needed for t, needed in self.telling[k]):
                    # Shared bigrams less those that only one side has.
                    weight = round((1.5 * score - 1) * (len(part) + size))
                    found.add(Found(text, -weight, -score, low + start, low + end, k))
        chosen: list[Found] = []
        taken: dict[int, list[tuple[int, int]]] = {}
        for f in sorted(found):
            spans = taken.setdefault(f.text, [])
            i = bisect(spans, (f.start, f.end))
            if (not i or spans[i - 1][1] < f.start) and (i == len(spans) or f.end < spans[i][0]):
                spans.insert(i, (f.start, f.end))
                chosen.append(f)
        return [f._replace(start=int(words.starts[f.start + first_word[f.text]]),
                           end=int(words.ends[min(f.end + first_word[f.text], words.bounds[f.text + 1] - 1)])) for f in chosen]


class Found(NamedTuple):
    """A place close to a notice; the best come first in order. Places are bigrams while searching, then bytes."""

    text: int
    weight: int
    dice: float
    start: int
    end: int
    template: int


def _notice(block: TextBlock, start: int, end: int, text: int) -> str:
    """The text of some words with the marks that touch them."""
    low, high = int(block.bounds[text]), int(block.bounds[text + 1])
    while start > low and block.data[start - 1] > 0x20:
        start -= 1
    while end < high and block.data[end] > 0x20:
        end += 1
    return block.data[start:end].tobytes().decode("utf-8", "replace")


def licence_notices(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES,
                    least_dice: float = LEAST_DICE) -> DataFrame:
    """Licences whose notice stands in a document: doc_id, licence, dice, notice (the text found), one row per pair.

    A notice is found wherever it stands, also within a line. Of several places with the same licence, the one
    with the highest coefficient is returned, and of equal ones the first. A NULL or empty text has none.
    Repeated rows are searched one by one.
    """
    templates = Templates(notices, least_dice)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch):
                best: dict[tuple[int, str], Found] = {}
                for f in templates.search(block.lower_ascii()):
                    key = (f.text, templates.names[f.template])
                    if key not in best or (f.dice, f.start) < (best[key].dice, best[key].start):
                        best[key] = f
                pairs = sorted(best)
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id").take(pa.array([d for d, _ in pairs], pa.int64())),
                    "licence": pa.array([x for _, x in pairs], pa.string()),
                    "dice": pa.array([-best[p].dice for p in pairs], pa.float64()),
                    "notice": pa.array([_notice(block, best[p].start, best[p].end, p[0]) for p in pairs], pa.string())})

    schema = T.StructType([docs.schema["doc_id"], T.StructField("licence", T.StringType()),
                           T.StructField("dice", T.DoubleType()), T.StructField("notice", T.StringType())])
    return docs.select("doc_id", "text").mapInArrow(search, schema)
