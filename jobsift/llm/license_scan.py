"""License scan: licenses and notices written as templates with optional and replaceable regions.

A template is compiled to an automaton over words. Mandatory words must stand as written, an
optional region (``[[ ... ]]``) may be left out as a whole, and a replaceable region (``{{n}}``)
takes one to n words of any kind. A text carries a license if the automaton accepts some run of
its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from jobsift.llm.chunks import read, text_rows

#: Phrases that name a license wherever they stand, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: The usual disclaimers; the parties they name are replaceable.
MIT_DISCLAIMER = """the software is provided as is without warranty of any kind express or implied including but not
    limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall
    {{20}} be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising
    from out of or in connection with the software or the use or other dealings in the software"""
ISC_DISCLAIMER = """[[the]] software is provided as is and {{20}} [[disclaims]] [[disclaim]] all warranties with regard to
    this software including all implied warranties of merchantability and fitness in no event shall {{20}} be liable for
    any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or
    profits whether in an action of contract negligence or other tortious action arising out of or in connection with the
    use or performance of this software"""
BSD_DISCLAIMER = """this software is provided by {{20}} as is and any express or implied warranties including but not limited
    to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {{20}}
    be liable for any direct indirect incidental special exemplary or consequential damages including but not limited to
    procurement of substitute goods or services loss of use data or profits or business interruption however caused and on
    any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any
    way out of the use of this software even if advised of the possibility of such damage"""
BSD_CONDITIONS = """redistribution and use [[of this software]] in source and binary forms with or without modification are
    permitted provided that the following conditions are met [[{{1}}]] redistributions of source code must retain the above
    copyright notice this list of conditions and the following disclaimer [[{{1}}]] redistributions in binary form must
    reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or
    other materials provided with the distribution"""
BSD_ADVERTISING = """[[{{1}}]] all advertising materials mentioning features or use of this software must display the following
    [[acknowledgement]] [[acknowledgment]] this product includes software developed by {{20}}"""
BSD_ENDORSEMENTS = tuple(f"""[[{{{{1}}}}]] {names} be used to endorse or promote products derived from this software without specific
    prior written permission""" for names in (
    "neither the [[name]] [[names]] of {{20}} nor the names of {{8}} may", "the [[name]] [[names]] of {{20}} may not"))

#: The GNU licenses by label, with their names and versions.
GNU = (
    ("gpl-2.0", "general public license", "2"), ("gpl-3.0", "general public license", "3"),
    ("lgpl-2.0", "library general public license", "2"), ("lgpl-2.1", "lesser general public license", "2 1"),
    ("lgpl-3.0", "lesser general public license", "3"), ("agpl-3.0", "affero general public license", "3"),
)


def whole_texts() -> list[tuple[str, str]]:
    """The terms of long licenses, from files named by label."""
    files = sorted(resources.files("jobsift.llm").joinpath("licenses").iterdir(), key=lambda file: file.name)
    return [(file.name.removesuffix(".txt"), file.read_text("ascii")) for file in files if file.name.endswith(".txt")]


#: Whole licenses and the notices that refer to one, by label.
TEMPLATES = (
    ("mit", "released under the [[terms of the]] mit license"),
    ("mit", "licensed under the [[terms of the]] mit license"),
    ("mit", f"""permission is hereby granted free of charge to any person obtaining a copy of this software and associated
        documentation files the software to deal in the software without restriction including without limitation the rights
        to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to
        whom the software is furnished to do so subject to the following conditions the above copyright notice and this
        permission notice [[including the next paragraph]] shall be included in all copies or substantial portions of the
        software {MIT_DISCLAIMER}"""),
    ("isc", f"""permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is hereby
        granted provided that the above copyright notice and this permission notice appear in all copies {ISC_DISCLAIMER}"""),
    ("0bsd", f"""permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is hereby
        granted {ISC_DISCLAIMER}"""),
    ("bsd-2-clause", f"{BSD_CONDITIONS} {BSD_DISCLAIMER}"),
    *(("bsd-3-clause", f"{BSD_CONDITIONS} {endorsement} {BSD_DISCLAIMER}") for endorsement in BSD_ENDORSEMENTS),
    *(("bsd-4-clause", f"{BSD_CONDITIONS} {BSD_ADVERTISING} {endorsement} {BSD_DISCLAIMER}") for endorsement in BSD_ENDORSEMENTS),
    ("zlib", """this software is provided as is without any express or implied warranty in no event will the authors be held
        liable for any damages arising from the use of this software permission is granted to anyone to use this software for
        any purpose including commercial applications and to alter it and redistribute it freely subject to the following
        restrictions [[1]] the origin of this software must not be misrepresented you must not claim that you wrote the
        original software if you use this software in a product an acknowledgment in the product documentation would be
        appreciated but is not required [[2]] altered source versions must be plainly marked as such and must not be
        misrepresented as being the original software [[3]] this notice may not be removed or altered from any source
        distribution"""),
    ("bsl-1.0", """permission is hereby granted free of charge to any person or organization obtaining a copy of the software and
        accompanying documentation covered by this license the software to use reproduce display distribute execute and
        transmit the software and to prepare derivative works of the software and to permit third parties to whom the software
        is furnished to do so all subject to the following the copyright notices in the software and this entire statement
        including the above license grant this restriction and the following disclaimer must be included in all copies of the
        software in whole or in part and all derivative works of the software unless such copies or derivative works are solely
        in the form of machine executable object code generated by a source language processor the software is provided as is
        without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness
        for a particular purpose title and non infringement in no event shall the copyright holders or anyone distributing the
        software be liable for any damages or other liability whether in contract tort or otherwise arising from out of or in
        connection with the software or the use or other dealings in the software"""),
    ("unlicense", f"""this is free and unencumbered software released into the public domain anyone is free to copy modify publish
        use compile sell or distribute this software either in source code form or as a compiled binary for any purpose
        commercial or non commercial and by any means in jurisdictions that recognize copyright laws the author or authors of
        this software dedicate any and all copyright interest in the software to the public domain we make this dedication for
        the benefit of the public at large and to the detriment of our heirs and successors we intend this dedication to be an
        overt act of relinquishment in perpetuity of all present and future rights to this software under copyright law
        {MIT_DISCLAIMER}"""),
    ("apache-2.0", "licensed under the apache license version 2 0 [[the license]]"),
    ("mpl-2.0", "subject to the terms of the mozilla public license [[version]] [[v]] 2 0"),
    ("mpl-2.0", "licensed under the mozilla public license [[version]] [[v]] 2 0"),
    *((label, f"licensed under the [[terms of the]] gnu {name} version {version} [[of the license]]") for label, name, version in GNU),
    *((label, f"under the terms of version {version} of the gnu {name}") for label, name, version in GNU),
    *((label, f"gnu {name} as published by the free software foundation version {version}") for label, name, version in GNU),
    *((f"{label}-or-later", f"gnu {name} as published by the free software foundation either version {version} "
                            "[[of the license]] or at your option any later version") for label, name, version in GNU),
    ("cc-by-4.0", "licensed under [[a]] [[the]] creative commons attribution 4 0 [[international]] license"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0"),
    *whole_texts(),
)

#: A-Z to lower case, and every ASCII character that is no letter or digit to a space.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Typographic quotation marks in UTF-8; templates are compared without them.
TYPED_QUOTES = re.compile(rb"\xe2\x80[\x98-\x9f]")


class TokenAutomaton:
    """``states[i]`` lists the steps out of state i: a word (None: any) and the state it leads to."""

    def __init__(self, template: str):
        self.states: list[list[tuple[bytes | None, int]]] = [[]]
        skips: dict[int, list[int]] = {}
        opened = []
        self.mandatory = []
        for token in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|[^\s\[\]{}]+", template):
            here = len(self.states) - 1
            if token == "[[":
                opened.append(here)
            elif token == "]]":
                skips.setdefault(opened.pop(), []).append(here)
            else:
                word = None if token[0] == "{" else token.encode()
                for n in range(int(token.strip("{}")) if word is None else 1):
                    if n:
                        skips.setdefault(here + n, []).append(here + int(token.strip("{}")))
                    self.states[-1].append((word, len(self.states)))
                    self.states.append([])
                if word and not opened:
                    self.mandatory.append(word)
        self.final = len(self.states) - 1
        self.skips = skips
        self.anchor = max(self.mandatory, key=len)

    def closure(self, states: set[int]) -> set[int]:
        """These states and those reached by leaving out optional regions."""
        ready, todo = set(), list(states)
        while todo:
            if (state := todo.pop()) not in ready:
                ready.add(state)
                todo += self.skips.get(state, [])
        return ready

    def accepts(self, words: list[bytes], start: int) -> int:
        """The number of words of the shortest accepted run from ``start``, or 0."""
        states = self.closure({0})
        for at in range(start, len(words)):
            states = self.closure({to for s in states for word, to in self.states[s] if word in (None, words[at])})
            if self.final in states:
                return at + 1 - start
            if not states:
                break
        return 0


@cache
def compiled(templates: tuple[tuple[str, str], ...]) -> list[tuple[str, TokenAutomaton, set[bytes]]]:
    """Each template's automaton with the words that it can begin with."""
    found = []
    for label, template in templates:
        automaton = TokenAutomaton(template)
        first = {word for state in automaton.closure({0}) for word, _ in automaton.states[state]}
        if None in first or automaton.final in automaton.closure({0}):
            raise ValueError(f"a template must begin with a mandatory or optional word: {template}")
        found.append((label, automaton, first))
    return found


def scan_text(text: bytes, phrases: dict[str, str], templates: tuple[tuple[str, str], ...]) -> tuple:
    """``n_words, n_base, first_word, last_word, base_labels, labels, score`` of one text."""
    words = text.translate(WORD_BYTES).split()
    joined = b" %s " % b" ".join(words)
    places, labels = [], set()
    for phrase, label in phrases.items():
        wanted = b" %s " % phrase.encode()
        at, seen, before = joined.find(wanted), 0, 0
        while at >= 0:
            before, seen = before + joined.count(b" ", seen, at), at
            places.append(before)
            labels.add(label)
            at = joined.find(wanted, at + 1)
    if TYPED_QUOTES.search(text):
        words = TYPED_QUOTES.sub(b" ", text).translate(WORD_BYTES).split()
        joined = b" %s " % b" ".join(words)
    found = set()
    for label, automaton, first in compiled(templates):
        if b" %s " % automaton.anchor in joined:
            if any(automaton.accepts(words, at) for at, word in enumerate(words) if word in first):
                found.add(label)
    score = 1.0 if found else 0.5 if labels else 0.0
    join = lambda names: ",".join(sorted(names))
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            join(labels), join(labels | found), score)


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES,
                  templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """The licenses that each document names.

    Words are runs of letters, digits and characters beyond ASCII. ``n_base`` counts the places
    where a phrase stands, ``first_word`` and ``last_word`` are the smallest and largest of them
    (null if there are none) and ``base_labels`` their labels; ``labels`` adds those of accepted
    templates. ``score`` is 1 for an accepted template, 0.5 for a phrase alone, else 0. A null
    text counts as empty. Repeated rows stay, and other columns aren't read.
    """
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_rows(batches):
            rows = [scan_text(text or b"", phrases, templates) for text in batch.column(1).to_pylist()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *names])

    return documents.select(documents["doc_id"].cast("long"), documents["text"].cast("binary")).mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses the documents carry, to keep or drop them by their terms."""
    return scan_licenses(read(spark, folder, "documents"))
