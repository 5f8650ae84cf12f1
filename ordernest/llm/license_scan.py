"""Find licence notices in texts with a suffix automaton of licence words.

The automaton accepts every run of words that occurs in some licence template.
Reading a text word by word, its state gives the longest run ending there that
the templates hold (the matching statistics). Long runs that follow each other
in a template are chained into a span; a template counts as present when its
span covers enough of it. Short phrases are templates that must occur whole.

Most words of a text can't continue any match, so a text is first reduced to the
places where two neighbouring words occur side by side in a template; only those
runs pass through the automaton.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordernest.llm.wordhash import text_chunks, word_hashes
from ordernest.sources.tables import read_table

# Phrases that name a licence.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met"""
_GNU_NOTICE = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}General Public License
as published by the Free Software Foundation"""

# Licence texts, and the notices by which texts and source files declare a licence.
TEMPLATES = {
    "agpl": [_GNU_NOTICE.format(work="program", name="Affero "),
             "This work is licensed under the GNU Affero General Public License, version 3."],
    "apache": ["""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License.""", """Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""],
    "bsd": [_BSD_CONDITIONS, _BSD_CONDITIONS + """: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name
of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without
specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY,
OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "gpl": [_GNU_NOTICE.format(work="program", name=""), "This work is licensed under the GNU General Public License, version 3."],
    "isc": ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies."""],
    "lgpl": [_GNU_NOTICE.format(work="library", name="Lesser "),
             "This work is licensed under the GNU Lesser General Public License, version 3."],
    "mit": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
            """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. """ + _AS_IS],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "reserved": ["All rights reserved."],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
}

# Words of the shortest run that a chain uses, words between two runs of a chain
# at most, and the share of a template that a chain must cover.
LEAST_RUN = 3
MOST_GAP = 8
LEAST_COVER = 0.75

# A-Z become a-z, every other ASCII character that is no digit a space.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


class LicenseAutomaton:
    """A suffix automaton over the words of all templates and phrases."""

    def __init__(self, templates: Mapping[str, Sequence[str]], phrases: Mapping[str, str]):
        texts = [(label, t) for label, ts in templates.items() for t in ts]
        self.templates = [(label, word_hashes([t.encode().translate(_PLAIN)])[0].tolist()) for label, t in texts]
        spoken = [(label, word_hashes([p.encode().translate(_PLAIN)])[0].tolist()) for p, label in phrases.items()]
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        pairs = set()
        for number, (_, words) in enumerate([*self.templates, *spoken]):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, word)
                if number < len(self.templates):
                    self.ends[last].add((number, at))
            pairs |= set(zip(words, words[1:]))
        # an end of a long run is also an end of its suffixes
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            self.ends[self.link[state]] |= self.ends[state]
        self.phrases: list[list[tuple[str, int]]] = [[] for _ in self.link]
        for label, words in spoken:
            state = 0
            for word in words:
                state = self.next[state][word]
            self.phrases[state].append((label, len(words)))
        for state in sorted(range(1, len(self.link)), key=lambda s: self.length[s]):
            self.phrases[state] = self.phrases[state] + self.phrases[self.link[state]]
        self.pairs = np.unique(np.array([self.pair(np.uint64(a), np.uint64(b)) for a, b in pairs], dtype=np.uint64))

    @staticmethod
    def pair(a, b):
        with np.errstate(over="ignore"):
            return a * np.uint64(0x9E3779B97F4A7C15) + b

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A copy of ``target`` for the shorter runs that reach it from ``state``."""
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        """Append ``word`` to the run that ends in ``last``; a template starts from state 0."""
        target = self.next[last].get(word)
        if target is not None:
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
        return new

    def scan(self, words: np.ndarray) -> tuple[list[tuple[int, str]], list[tuple[int, int, int]]]:
        """Phrases as ``(start, label)`` and longest runs as ``(start, length, state)``."""
        phrases, runs = [], []
        if len(words) < 2:
            # a lone word is a run of a one-word template at most, too short to count
            return phrases, runs
        near = self.pair(words[:-1], words[1:])
        place = np.minimum(np.searchsorted(self.pairs, near), len(self.pairs) - 1)
        starts = np.flatnonzero(self.pairs[place] == near)
        if not len(starts):
            return phrases, runs
        breaks = np.flatnonzero(np.diff(starts) > 1)
        for i, j in zip(starts[np.append(0, breaks + 1)].tolist(), starts[np.append(breaks, len(starts) - 1)].tolist()):
            state, held = 0, 0
            for at, word in enumerate(words[i:j + 2].tolist(), i):
                if word not in self.next[state] and held >= LEAST_RUN:
                    runs.append((at - held, held, state))
                while state and word not in self.next[state]:
                    state = self.link[state]
                    held = self.length[state]
                if word in self.next[state]:
                    state, held = self.next[state][word], held + 1
                phrases += [(at - size + 1, label) for label, size in self.phrases[state] if size <= held]
            if held >= LEAST_RUN:
                runs.append((j + 2 - held, held, state))
        return phrases, runs

    def spans(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Chains of runs as ``(label, start, end, cover)`` where they cover enough of a template.

        Licences share wording. Where a chain lies mostly within one that matches more
        words, only the other stays.
        """
        open_: dict[int, tuple[int, int, int, int]] = {}  # template: text start, text end, template end, words covered
        found = []

        def close(template: int) -> None:
            start, end, _, covered = open_.pop(template)
            cover = covered / len(self.templates[template][1])
            if cover >= LEAST_COVER:
                found.append((covered, cover, self.templates[template][0], start, end))

        for start, size, state in sorted(runs):
            for template, at in sorted(self.ends[state]):
                first = at - size + 1
                if template in open_:
                    begin, end, reached, covered = open_[template]
                    if start <= end + MOST_GAP and at > reached and first > reached - size:
                        open_[template] = (begin, start + size, at, covered + min(size, at - reached))
                        continue
                    close(template)
                open_[template] = (start, start + size, at, size)
        for template in list(open_):
            close(template)
        best: list[tuple[str, int, int, float]] = []  # apart from each other, but for less than half a chain
        starts: list[int] = []
        for _, cover, label, start, end in sorted(found, key=lambda s: (-s[0], -s[1], s[2:])):
            at = bisect(starts, start)
            if all(2 * (min(end, e) - max(start, b)) < end - start for _, b, e, _ in best[max(at - 2, 0):at + 2]):
                best.insert(at, (label, start, end, cover))
                starts.insert(at, start)
        return sorted(best, key=lambda s: (s[1], s[2], s[0]))


def scan_licenses(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES,
                  phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): ``doc_id, n_words, n_base`` (places
    where a phrase stands), ``first_word`` and ``last_word`` (the smallest and largest
    start of those places, in words from 0), ``base_labels``, ``labels`` (with those
    of covered templates; both sorted and joined by commas), ``score`` (the largest
    share of a template that is covered, 1 for a phrase) and ``spans``.

    Words are runs of letters, digits and non-ASCII characters, A-Z as a-z. A NULL
    or empty text has no words and no labels. Repeated rows are scanned once each.
    """
    fields = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("cover", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LicenseAutomaton(templates, phrases)
        for part, texts in text_chunks(batches, "text"):
            hashes, ends = word_hashes([t.translate(_PLAIN) for t in texts])
            rows, begin = [], 0
            for end in ends.tolist():
                places, runs = automaton.scan(hashes[begin:end])
                spans = automaton.spans(runs)
                base = {label for _, label in places}
                starts = [at for at, _ in places]
                rows.append((end - begin, len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                             ",".join(sorted(base | {s[0] for s in spans})), 1.0 if base else max((s[3] for s in spans), default=0.0),
                             [dict(zip(("label", "first_word", "end_word", "cover"), s)) for s in spans]))
                begin = end
            types = (pa.int64(),) * 4 + (pa.string(), pa.string(), pa.float64(), pa.list_(fields))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
             "score double, spans array<struct<label:string,first_word:long,end_word:long,cover:double>>")


def scan_licenses_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scan every text of ``documents``."""
    return scan_licenses(read_table(spark, source_dir, "documents"))
