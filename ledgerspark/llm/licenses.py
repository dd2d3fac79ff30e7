"""Licence wording in texts, matched with templates that mark what may vary.

A template is the wording of a licence or notice with two kinds of markup:
``<<beginOptional>>...<<endOptional>>`` may be left out, and
``<<var;words=0-12>>`` stands for that many words of any kind.  Templates are
compiled into one automaton over words.  It accepts a place of a text only if
all mandatory words stand there in their order, without others between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_batches

#: Turns every ASCII character but digits and letters into a space.
SEPARATORS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))

#: Phrases that name a licence, with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
<<var;words=1-12>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer. <<beginOptional>>2.
<<endOptional>> Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY <<var;words=1-12>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
EVENT SHALL <<var;words=1-12>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""


def gnu_notice(name: str, version: str) -> str:
    """How works name a GNU licence and its version."""
    return f"""under the <<beginOptional>>terms of the<<endOptional>> GNU {name} <<beginOptional>>as published by the Free
Software Foundation<<endOptional>>, <<beginOptional>>either<<endOptional>> version {version}"""


#: Licence texts and notices by label (SPDX identifiers in lower case).
TEMPLATES = {
    "mit-text": f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be
included in all copies or substantial portions of the Software. {WARRANTY}""",
    "isc": """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND <<var;words=1-8>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var;words=1-8>> BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE
OR PERFORMANCE OF THIS SOFTWARE.""",
    "bsd-2-clause": f"{BSD_CONDITIONS} {BSD_DISCLAIMER}",
    "bsd-3-clause": f"""{BSD_CONDITIONS} <<beginOptional>>3.<<endOptional>> Neither the name of <<var;words=1-20>> may be used
to endorse or promote products derived from this software without specific prior written permission. {BSD_DISCLAIMER}""",
    "mit-notice": "<<beginOptional>>is<<endOptional>> released under the MIT License",
    "apache-2.0": """Licensed under the Apache License<<beginOptional>>,<<endOptional>> Version 2.0""",
    "gpl-2.0": gnu_notice("General Public License", "2"),
    "gpl-3.0": gnu_notice("General Public License", "3"),
    "lgpl-2.1": gnu_notice("Lesser General Public License", "2.1"),
    "lgpl-3.0": gnu_notice("Lesser General Public License", "3"),
    "agpl-3.0": gnu_notice("Affero General Public License", "3"),
    "cc-by-nc-4.0": """licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>Creative Commons
<<endOptional>> CC BY-NC 4.0""",
}


def all_templates() -> dict[str, str]:
    """``TEMPLATES`` and the long licences, from their first condition to their last.

    Only the driver reads these files; workers get the automaton.
    """
    texts = (files(__package__) / "license_texts").iterdir()
    return TEMPLATES | {f"{p.name.removesuffix('.txt')}-text": p.read_text("utf-8") for p in texts if p.name.endswith(".txt")}


def split_words(text: str | None) -> list[bytes]:
    """Runs of ASCII digits and letters and of all other characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(SEPARATORS).lower().split()


class WordAutomaton:
    """All templates as one non-deterministic automaton over words."""

    def __init__(self, templates: dict[str, str]):
        self.words: list[dict[bytes, int]] = [{}]
        self.any: list[int | None] = [None]
        self.skips: list[list[int]] = [[]]
        self.accepts: dict[int, str] = {}
        for label, template in templates.items():
            first = self._state()
            self.skips[0].append(first)
            self.accepts[self._add(first, re.split(r"(<<.*?>>)", template, flags=re.S))] = label
        self.start = self._reach([0])
        self.first = {word for s in self.start for word in self.words[s]}

    def _state(self) -> int:
        self.words.append({})
        self.any.append(None)
        self.skips.append([])
        return len(self.words) - 1

    def _add(self, at: int, parts: list[str]) -> int:
        opened: list[int] = []
        for part in parts:
            if part == "<<beginOptional>>":
                opened.append(at)
            elif part == "<<endOptional>>":
                end = self._state()
                self.skips[at].append(end)
                self.skips[opened.pop()].append(end)
                at = end
            elif part.startswith("<<var"):
                least, most = map(int, re.search(r"words=(\d+)-(\d+)", part).groups())
                end = self._state()
                for k in range(most + 1):
                    if k >= least:
                        self.skips[at].append(end)
                    if k < most:
                        self.any[at] = after = self._state()
                        at = after
                at = end
            else:
                for word in split_words(part):
                    after = self._state()
                    self.words[at][word] = after
                    at = after
        return at

    def _reach(self, states: Iterable[int]) -> frozenset[int]:
        found, todo = set(), list(states)
        while todo:
            if (state := todo.pop()) not in found:
                found.add(state)
                todo += self.skips[state]
        return frozenset(found)

    def matches(self, words: list[bytes], at: int) -> set[str]:
        """Labels of the templates whose wording begins at word ``at``."""
        states, labels = self.start, set()
        while states:
            labels |= {self.accepts[s] for s in states if s in self.accepts}
            if at == len(words):
                break
            word, after = words[at], []
            for s in states:
                if word in self.words[s]:
                    after.append(self.words[s][word])
                if self.any[s] is not None:
                    after.append(self.any[s])
            states, at = self._reach(after), at + 1
        return labels


def scan(text: str | None, automaton: WordAutomaton, phrases: dict[str, str]) -> dict:
    """What ``license_scan`` returns for one text."""
    words = split_words(text)
    spread = b" " + b" ".join(words) + b" "
    places, base, labels = [], set(), set()
    for phrase, label in phrases.items():
        wanted = b" " + b" ".join(split_words(phrase)) + b" "
        at, place, last = spread.find(wanted), 0, 0
        while at >= 0:
            place, last = place + spread.count(b" ", last, at), at
            places.append(place)
            base.add(label)
            at = spread.find(wanted, at + 1)
    if not automaton.first.isdisjoint(words):
        for at, word in enumerate(words):
            if word in automaton.first:
                labels |= automaton.matches(words, at)
    return {"n_words": len(words), "n_base": len(places), "first_word": min(places, default=None),
            "last_word": max(places, default=None), "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(base | labels)), "score": 1.0 if labels else 0.5 if base else 0.0}


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 templates: dict[str, str] | None = None, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """The licence wording of every row: ``id`` and these columns.

    ``n_words`` counts the text's words; ``n_base``, ``first_word`` and
    ``last_word`` count the places of ``phrases`` and give the first and last of
    them as word positions from 0 (null without any); ``base_labels`` are the
    labels of these phrases, ``labels`` also those of templates that match;
    both are distinct, sorted and joined by commas.  ``score`` is 1 if a
    template matches, 0.5 if only a phrase names a licence, else 0.  A null
    text counts as an empty one.  Without ``templates``, those of ``all_templates``
    are used.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    automaton = WordAutomaton(all_templates() if templates is None else templates)
    out = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                     ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                     ("score", pa.float64())])

    def run(batches):
        for batch in batches:
            found = pa.RecordBatch.from_pylist([scan(t, automaton, phrases) for t in batch.column(1).to_pylist()], out)
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], ["id", *out.names])

    return rows.transform(map_batches, run, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_base long, "
                                "first_word long, last_word long, base_labels string, labels string, score double")
