"""Finds license notices with templates whose markup tells what may vary.

A template is the notice's wording with three kinds of markup: optional regions,
which a text may leave out, replaceable ones, which stand for a few words of any
kind, such as a holder's name, and choices between given wordings.  It is compiled
into an automaton over words; a text matches where all other words follow exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from importlib.resources import files

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
CURLY_QUOTE = re.compile(rb"\xe2\x80[\x98-\x9f]")

# Phrases that name a license, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    " <<any:|1|a|i>> Redistributions of source code must retain the <<any:above copyright|copyright>> notice, this list of conditions and the following disclaimer."
    " <<any:|2|b|ii>> Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
    " in the documentation and/or other materials provided with the distribution. ")
_BSD_ENDORSEMENT = (
    "<<any:|3|c|iii>> Neither the <<any:name|names>> <<var:1-30>> may be used to endorse or promote products derived from this software without specific prior written permission. ")
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY <<var:1-20>> \"AS IS\" AND ANY <<any:EXPRESS|EXPRESSED>> OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF"
    " MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<var:1-20>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,"
    " EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS"
    " INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY"
    " WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")


def _gnu_notice(name: str, version: str) -> str:
    """The notice that the GNU licenses ask to put into each file."""
    return (
        f"free software<<any:|: |; >> you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation"
        f"<<any:; either version {version} of the License, or (at your option) any later version|; version {version} of the License|; version {version}"
        f"|; version {version} of the License only|, version {version} only>>."
        " <<var:1-6>> is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS"
        f" FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."
        f" You should have received a copy of the GNU {name} along with <<var:1-6>>")


def _creative_commons() -> dict[str, str]:
    """A template per variant and version, for the short name, the long name and the address."""
    names = {"nc": "NonCommercial", "sa": "ShareAlike", "nd": "NoDerivatives"}
    found = {}
    for terms in ("", "nc", "sa", "nd", "nc-sa", "nc-nd"):
        short, parts = "-".join(["by", *terms.split()]), [x for x in terms.split("-") if x]
        long = " ".join(["Attribution", *(names[x] for x in parts)])
        spelled = {long, long.replace("NonCommercial", "Non-Commercial"), long.replace("ShareAlike", "Share Alike"), long.replace("NoDerivatives", "NoDerivs"),
                   long.replace("NonCommercial", "Non-Commercial").replace("ShareAlike", "Share Alike").replace("NoDerivatives", "No Derivatives")}
        ways = "|".join([f"CC {short}", f"creativecommons.org/licenses/{short}", *(f"Creative Commons {x}" for x in sorted(spelled))])
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found[f"cc-{short}-{version}"] = f"<<any:{ways}>> {version}"
    return found


# <<beginOptional>> ... <<endOptional>> may be missing; <<var:1-4>> stands for one to four words; <<any:one|two>> for one of
# the wordings.  A plain label stands for a license named with its version, -notice for its notice, -text for its whole text.
TEMPLATES = {
    "apache-2.0": "<<beginOptional>>licensed under the<<endOptional>> Apache License<<beginOptional>>, Version<<endOptional>> 2.0",
    "apache-2.0-notice":
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use <<var:1-4>> except in compliance with the License. You may obtain a copy of the"
        " License at <<beginOptional>><<any:http|https>>://<<endOptional>>www.apache.org/licenses/LICENSE-2.0<<any:|.html|.txt>> Unless required by applicable law or agreed to in writing, software"
        " distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."
        " See the License for the specific language governing permissions and limitations under the License.",
    "gpl-2.0": "GNU General Public License<<beginOptional>> as published by the Free Software Foundation; either<<endOptional>> version 2",
    "gpl-3.0": "GNU General Public License<<beginOptional>> as published by the Free Software Foundation, either<<endOptional>> version 3",
    "gpl-2.0-notice": _gnu_notice("General Public License", "2"),
    "gpl-3.0-notice": _gnu_notice("General Public License", "3"),
    "lgpl-2.1": "GNU Lesser General Public License<<beginOptional>> as published by the Free Software Foundation; either<<endOptional>> version 2.1",
    "lgpl-3.0": "GNU Lesser General Public License<<beginOptional>> as published by the Free Software Foundation; either<<endOptional>> version 3",
    "lgpl-2.1-notice": _gnu_notice("Lesser General Public License", "2.1"),
    "lgpl-3.0-notice": _gnu_notice("Lesser General Public License", "3"),
    "agpl-3.0": "GNU Affero General Public License<<beginOptional>> as published by the Free Software Foundation; either<<endOptional>> version 3",
    "agpl-3.0-notice": _gnu_notice("Affero General Public License", "3"),
    "mpl-2.0": "Mozilla Public License, <<any:v|version|>> 2.0",
    "mpl-2.0-notice":
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file,"
        " You can obtain one at <<any:http|https>>://mozilla.org/MPL/2.0",
    **_creative_commons(),
    "mit-notice": "<<beginOptional>>this <<var:1-3>> is<<endOptional>> released under the<<beginOptional>> terms of the<<endOptional>> MIT License",
    "mit-text":
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files<<beginOptional>> (the"
        " \"Software\")<<endOptional>>, to deal in <<var:1-2>> without restriction, including without limitation the rights to use, copy, modify, merge, publish,"
        " distribute, <<any:sublicense|sub-license>>, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the"
        " following conditions: The above copyright notice and this permission notice<<beginOptional>> (including the next paragraph)<<endOptional>> shall be included in"
        " all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT"
        " LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND <<any:NONINFRINGEMENT|NON-INFRINGEMENT>>. IN NO EVENT SHALL <<var:1-20>> BE"
        " LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR"
        " THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "bsd-2-clause-text": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "bsd-3-clause-text": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "isc-text":
        "Permission to use, copy, modify, <<any:and/or|and>> distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright"
        " notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED \"AS IS\" AND <<var:1-20>> <<any:DISCLAIMS|DISCLAIM>> ALL WARRANTIES WITH REGARD TO THIS SOFTWARE"
        " INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var:1-20>> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL"
        " DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT"
        " OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
}
# Longer texts are files named by their labels.
TEXTS = ("apache-2.0-text", "gpl-2.0-text", "gpl-3.0-text", "lgpl-2.1-text", "lgpl-3.0-text", "mpl-2.0-text")


def words(text: bytes) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return WORD.findall(text.lower())


class Automaton:
    """A template as states joined by words; state 0 is the start."""

    def __init__(self, template: str):
        self.steps: list[list[tuple[bytes | None, int]]] = [[]]  # None stands for any word
        self.skips: list[list[int]] = [[]]
        self.mandatory: set[bytes] = set()
        opened: list[int] = []
        for part in re.split(r"(<<.*?>>)", template):
            if part == "<<beginOptional>>":
                opened.append(len(self.steps) - 1)
            elif part == "<<endOptional>>":
                self.skips[opened.pop()].append(len(self.steps) - 1)
            elif part.startswith("<<var:"):
                least, most = map(int, part[6:-2].split("-"))
                first = len(self.steps) - 1
                for _ in range(most):
                    self._step(None)
                for state in range(first + least, first + most):
                    self.skips[state].append(first + most)
            elif part.startswith("<<any:"):
                first, ends = len(self.steps) - 1, []
                for wording in part[6:-2].split("|"):
                    self.skips[first].append(self._state())
                    for word in words(wording.encode()):
                        self._step(word)
                    ends.append(len(self.steps) - 1)
                last = self._state()
                for state in ends:
                    self.skips[state].append(last)
            else:
                for word in words(part.encode()):
                    self._step(word)
                    if not opened:
                        self.mandatory.add(word)
        self.first = {word for state in self._reach({0}) for word, _ in self.steps[state]}

    def _state(self) -> int:
        self.steps.append([])
        self.skips.append([])
        return len(self.steps) - 1

    def _step(self, word: bytes | None) -> None:
        self.steps[-1].append((word, len(self.steps)))
        self._state()

    def _reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.skips[todo.pop()]:
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def accepts(self, text: list[bytes], at: int) -> int:
        """Where the longest match from this place on ends; 0 if the template doesn't match."""
        states, end = self._reach({0}), 0
        while states:
            if len(self.steps) - 1 in states:
                end = at
            if at >= len(text):
                break
            states = self._reach({to for state in states for word, to in self.steps[state] if word is None or word == text[at]})
            at += 1
        return end


@lru_cache(maxsize=1)
def _automata() -> dict[str, Automaton]:
    texts = {label: files(__package__).joinpath("licenses", f"{label}.txt").read_text("utf-8") for label in TEXTS}
    return {label: Automaton(template) for label, template in (TEMPLATES | texts).items()}


@lru_cache(maxsize=1)
def _starts() -> set[bytes]:
    return {words[0] for words, _ in _phrases()} | {w for a in _automata().values() for w in a.first if w}


@lru_cache(maxsize=1)
def _phrases() -> list[tuple[list[bytes], str]]:
    return [(phrase.encode().split(), label) for phrase, label in PHRASES.items()]


def _places(found: list[bytes], raw: bytes) -> dict[bytes, list[int]]:
    """Where the words stand with which a phrase or a template can start."""
    there: dict[bytes, list[int]] = {}
    starts = _starts()
    if any(w in raw for w in starts):
        for place, word in enumerate(found):
            if word in starts:
                there.setdefault(word, []).append(place)
    return there


def _matching(found: list[bytes], there: dict[bytes, list[int]], raw: bytes) -> set[str]:
    """Labels of the templates that match; what another license's wording mentions inside doesn't count."""
    spans = []
    for label, automaton in _automata().items():
        starts = [i for w in automaton.first for i in there.get(w, ())]
        if starts and all(w in raw for w in automaton.mandatory):
            spans += [(i, end, label) for i in starts if (end := automaton.accepts(found, i))]
    wide = [x for x in spans if x[2].endswith(("-notice", "-text"))]
    return {label for start, end, label in spans
            if not any(s <= start and end <= e and e - s > end - start and not other.startswith(label) for s, e, other in wide)}


def scan(text: str | None) -> tuple[int, int, int | None, int | None, str, str, float]:
    """A text's words, phrase places (count, first, last), labels by phrases, all labels, and score."""
    raw = (text or "").encode("utf-8", "surrogatepass").lower()
    found = WORD.findall(raw)
    there = _places(found, raw)
    places, base = [], set()
    for phrase, label in _phrases():
        hits = [i for i in there.get(phrase[0], ()) if found[i:i + len(phrase)] == phrase]
        places += hits
        base |= {label} if hits else set()
    if b"\xe2\x80" in raw:  # templates have no curly quotes, which count as letters otherwise
        unquoted = WORD.findall(CURLY_QUOTE.sub(b" ", raw))
        more = _matching(unquoted, _places(unquoted, raw), raw)
    else:
        more = _matching(found, there, raw)
    score = 1.0 if more else 0.5 if base else 0.0
    return len(found), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(base | more)), score


def scan_licenses(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with what :func:`scan` finds in each text.

    Adds ``n_words``, ``n_base``, ``first_word``, ``last_word``, ``base_labels``,
    ``labels`` and ``score``: 1 if a template matches, one half if only a phrase names
    a license, else 0.  Columns of these names are replaced.  A null text is empty.
    """
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    @F.pandas_udf("n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double")
    def scanned(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            rows = pd.DataFrame([scan(x) for x in texts], columns=names)
            yield rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn("_found", scanned(text_column)).select(*(c for c in docs.columns if c not in names), "_found.*")
