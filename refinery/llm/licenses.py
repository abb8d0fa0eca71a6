"""Licence notices in texts: where templates may fit, those that help most to compress the passage are checked first.

The check compares words. Line breaks and punctuation may differ, in short notices also words that don't name a licence,
and in full licence texts a few words, such as the names of the holders. SPDX lines are taken as they are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from importlib import resources
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Usual notices by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC0-1.0": "Released under CC0 1.0 Universal",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
}
#: Words of a notice that may vary; any other difference from the template means another licence.
_FREE = {"a", "and", "are", "distributed", "document", "is", "license", "licensed", "licence", "licenced", "of", "released", "software", "text", "the", "this", "under", "version", "work"}
_GRANTS = {"distributed", "license", "licensed", "licence", "licenced", "released"}
_WORD = re.compile(r"\w+(?:\.\w+)*")
_SENTENCE_END = re.compile(r"[.;!?]\s|\n\s*\n")
_SPDX = re.compile(r"SPDX-License-Identifier:\s*(\(*\w[\w.+:-]*(?<![.:-])\)*(?:\s+(?:AND|OR|WITH)\s+\(*\w[\w.+:-]*(?<![.:-])\)*)*)")
#: Most free words in a row inside a notice.
_FREE_RUN = 8
#: Templates of at least so many words are full licence texts, found by their phrases of five words.
_FULL_TEXT, _PHRASE = 60, 5

Word = tuple[str, int, int]


class Place(NamedTuple):
    """Words `start` to `end` of a text, where a template may fit; in short notices, those that name the licence."""

    start: int
    end: int
    template: int


def full_texts() -> list[tuple[str, str]]:
    """The licence texts of this package with their SPDX identifiers."""
    files = resources.files("refinery.llm").joinpath("license_texts").iterdir()
    return sorted((file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in files if file.name.endswith(".txt"))


def _phrases(words: list[str]) -> Iterator[tuple[str, ...]]:
    return zip(*(words[k:] for k in range(_PHRASE)), strict=False)


class LicenseScanner:
    """Finds where templates may fit, ranks them by compression and confirms them by their wording."""

    def __init__(self, templates: dict[str, str] | None = None) -> None:
        named = list(templates.items()) if templates else [*TEMPLATES.items(), *full_texts()]
        self.names = [name for name, _ in named]
        self.templates = [[w.lower() for w in _WORD.findall(text)] for _, text in named]
        #: Words of which a text must have all but `spare`.
        self.naming = [words if len(words) >= _FULL_TEXT else [w for w in words if w not in _FREE] for words in self.templates]
        self.needed = [set(words) for words in self.naming]
        self.spare = [min(len(words) // 10, 60) if len(words) >= _FULL_TEXT else 0 for words in self.templates]
        self.phrases: list[dict[tuple[str, ...], int]] = []
        for words in self.templates:
            counts = Counter(_phrases(words)) if len(words) >= _FULL_TEXT else {}
            self.phrases.append({phrase: k for k, phrase in enumerate(_phrases(words)) if counts.get(phrase) == 1})
        self.primed = []
        for _, text in named:
            content = zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.primed.append(zstandard.ZstdCompressor(level=3, dict_data=content))

    def scan(self, text: str | None) -> list[tuple[str, int, int, str]]:
        """Notices as (licence, start, end, differing words), each place once."""
        text = text or ""
        lines = [(m.group(1), m.start(), m.end(), "") for m in _SPDX.finditer(text)]
        present = {word.lower() for word in set(_WORD.findall(text))}
        possible = [
            k
            for k, needed in enumerate(self.needed)
            if needed and len(present) >= len(needed) - self.spare[k] and len(needed & present) >= len(needed) - self.spare[k]
        ]
        if not possible:
            return lines
        words = [(m.group().lower(), m.start(), m.end()) for m in _WORD.finditer(text)]
        found = lines[:]
        for block in self._blocks(sorted(place for k in possible for place in (self._text_places if self.phrases[k] else self._places)(k, words))):
            kept = lines[:]
            for place in self._ranked(block, text, words):
                notice = self._confirmed(place, text, words)
                if notice and all(notice[2] <= start or end <= notice[1] for _, start, end, _ in kept):
                    kept.append(notice)
            found += kept[len(lines) :]
        return sorted(found, key=lambda notice: notice[1:3])

    def _places(self, template: int, words: list[Word]) -> Iterator[Place]:
        """Where the words that name the licence follow each other with only free words between them."""
        first, *others = self.naming[template]
        for start, (word, _, _) in enumerate(words):
            if word != first:
                continue
            at = start
            for other in others:
                at = next((k for k in range(at + 1, min(at + _FREE_RUN + 2, len(words))) if words[k][0] not in _FREE), start)
                if at == start or words[at][0] != other:
                    break
            else:
                yield Place(start, at + 1, template)

    def _text_places(self, template: int, words: list[Word]) -> Iterator[Place]:
        """Where enough phrases of a full text stand at about the same distances as in the template."""
        phrases, spare, size = self.phrases[template], self.spare[template], len(self.templates[template])
        runs: list[list[tuple[int, int]]] = []
        for at, phrase in enumerate(_phrases([word for word, _, _ in words])):
            if (k := phrases.get(phrase)) is not None:
                if not runs or abs((at - runs[-1][-1][0]) - (k - runs[-1][-1][1])) > spare:
                    runs.append([])
                runs[-1].append((at, k))
        for run in runs:
            if len(run) >= len(phrases) - _PHRASE * spare:
                yield Place(max(run[0][0] - run[0][1], 0), min(run[-1][0] - run[-1][1] + size, len(words)), template)

    @staticmethod
    def _blocks(places: list[Place]) -> Iterator[list[Place]]:
        """Places that may share words, together."""
        block: list[Place] = []
        end = 0
        for place in places:
            if block and place.start - end > 2 * _FREE_RUN:
                yield block
                block = []
            end = max(end, place.end)
            block.append(place)
        if block:
            yield block

    def _ranked(self, block: list[Place], text: str, words: list[Word]) -> list[Place]:
        """The places of a block, those of the template that saves most bytes first."""
        templates = {place.template for place in block}
        if len(templates) == 1:
            return block
        passage = text[words[block[0].start][1] : words[max(place.end for place in block) - 1][2]].lower().encode("utf-8", "replace")
        size = {k: len(self.primed[k].compress(passage)) for k in templates}
        return sorted(block, key=lambda place: (size[place.template], place))

    def _confirmed(self, place: Place, text: str, words: list[Word]) -> tuple[str, int, int, str] | None:
        """The notice around a place, with the free words of its sentence that the template has too."""
        wanted, naming = self.templates[place.template], self.naming[place.template]
        low, high = place.start, place.end
        if self.phrases[place.template]:
            notice, changes = self._compared(place.template, words[low:high], [(0, high - low, 0, len(wanted))])
            return notice if changes <= self.spare[place.template] else None
        while low and place.start - low < _FREE_RUN and words[low - 1][0] in _FREE and not _SENTENCE_END.search(text, words[low - 1][2], words[low][1]):
            low -= 1
        while high < len(words) and high - place.end < _FREE_RUN and words[high][0] in _FREE and not _SENTENCE_END.search(text, words[high - 1][2], words[high][1]):
            high += 1
        given = [word for word, _, _ in words[low:high]]
        if len(naming) < 3 and _GRANTS.isdisjoint(given):
            return None
        head = wanted.index(naming[0])
        tail = len(wanted) - wanted[::-1].index(naming[-1])
        start, end = place.start - low, place.end - low
        return self._compared(place.template, words[low:high], [(0, start, 0, head), (start, end, head, tail), (end, len(given), tail, len(wanted))])[0]

    def _compared(self, template: int, words: list[Word], parts: list[tuple[int, int, int, int]]) -> tuple[tuple[str, int, int, str], int]:
        """The notice in some words and its number of changes, each part compared with its part of the template."""
        given, wanted, same = [word for word, _, _ in words], self.templates[template], []
        for a, a_end, b, b_end in parts:
            blocks = SequenceMatcher(None, given[a:a_end], wanted[b:b_end], autojunk=b_end - b > 1000).get_matching_blocks()
            same += [(a + block.a + k, b + block.b + k) for block in blocks for k in range(block.size)]
        taken, kept = {a for a, _ in same}, {b for _, b in same}
        first, last = min(taken), max(taken)
        changes = [f"-{word}" for k, word in enumerate(wanted) if k not in kept] + [f"+{given[k]}" for k in range(first, last) if k not in taken]
        return (self.names[template], words[first][1], words[last][2], " ".join(changes)), len(changes)


def license_notices(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """One row per notice: doc_id, license, start and end (code points, end exclusive) and differences.

    `differences` lists words of the template that are missing (-) or added (+); it is empty for the exact wording.
    Null and empty texts have no notices. Repeated rows each get theirs; other columns are ignored.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = LicenseScanner(templates)
        for batch in batches:
            rows = [(doc_id, *notice) for doc_id, text in batch.itertuples(index=False) for notice in scanner.scan(text)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "start", "end", "differences"]).astype({"doc_id": "Int64"})

    schema = "doc_id long, license string, start long, end long, differences string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(read, schema)
