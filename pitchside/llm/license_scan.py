"""Finding licence notices by matching them against marked-up templates.

A template is the wording of a notice.  ``[...]`` encloses words that may be
left out, and ``{n}`` stands for up to n words of any kind (a name, a title).
Everything else is mandatory and must appear exactly, in order.  Each template
is compiled into an automaton over words.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from pitchside.llm.common import ascii_lower_words, map_texts
from pitchside.sources.tables import read_table

# Short phrases that name a licence, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Wording of licence notices, by licence.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("mit", "[released] [distributed] [licensed] under the [terms of the] mit license"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software "
        "and associated documentation files the software to deal in the software without restriction including without "
        "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software "
        "and to permit persons to whom the software is furnished to do so subject to the following conditions the above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    ),
    ("gpl-3.0", "licensed under the gnu general public license version 3 [0]"),
    (
        "gpl-2.0-or-later",
        "under the terms of the gnu general public license as published by the free software foundation "
        "either version 2 [of the license] or [at your option] any later version",
    ),
    (
        "gpl-3.0-or-later",
        "under the terms of the gnu general public license as published by the free software foundation "
        "either version 3 [of the license] or [at your option] any later version",
    ),
    (
        "lgpl-2.1-or-later",
        "under the terms of the gnu lesser general public license as published by the free software foundation "
        "either version 2 1 [of the license] or [at your option] any later version",
    ),
    (
        "lgpl-3.0-or-later",
        "under the terms of the gnu lesser general public license as published by the free software foundation "
        "either version 3 [of the license] or [at your option] any later version",
    ),
    (
        "agpl-3.0-or-later",
        "under the terms of the gnu affero general public license as published by the free software foundation "
        "either version 3 [of the license] or [at your option] any later version",
    ),
    ("cc-by-4.0", "licensed under [a] [the] creative commons attribution 4 0 [international] [public] license"),
    ("cc-by-sa-4.0", "licensed under [a] [the] creative commons attribution sharealike 4 0 [international] [public] license"),
    ("cc-by-nc-4.0", "licensed under [a] [the] creative commons attribution noncommercial 4 0 [international] [public] license"),
    ("cc-by-4.0", "licensed under [a] [the] [creative commons] cc by 4 0"),
    ("cc-by-sa-4.0", "licensed under [a] [the] [creative commons] cc by sa 4 0"),
    ("cc-by-nc-4.0", "licensed under [a] [the] [creative commons] cc by nc 4 0"),
    (
        "bsd-3-clause",
        "redistribution and use in source and binary forms with or without modification are permitted "
        "provided that the following conditions are met {90} neither the name of {12} may be used to endorse or "
        "promote products derived from this software without specific prior written permission",
    ),
    (
        "bsd-2-clause",
        "redistribution and use in source and binary forms with or without modification are permitted "
        "provided that the following conditions are met [1] redistributions of source code must retain the above "
        "copyright notice this list of conditions and the following disclaimer [2] redistributions in binary form must "
        "reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation "
        "and or other materials provided with the distribution this software is provided by",
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee "
        "is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]


class TokenAutomaton:
    """Accepts word sequences that follow a template; see the module's text for the markup."""

    def __init__(self, template: str):
        # A state is a place in the template.  step[s]: the word that leads on from s;
        # skip[s]: places reached without a word; a place in ``free`` takes any word.
        self.step: list[bytes | None] = []
        self.skip: dict[int, list[int]] = {}
        self.free: set[int] = set()
        runs: list[list[bytes]] = [[]]
        opened: list[int] = []
        for mark in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
            here = len(self.step)
            if mark == "[":
                opened.append(here)
                runs.append([])
            elif mark == "]":
                self.skip.setdefault(opened.pop(), []).append(here)
                runs.append([])
            elif mark[0] == "{":
                width = int(mark[1:-1])
                for k in range(width):
                    self.free.add(here + k)
                    self.skip.setdefault(here + k, []).append(here + width)
                self.step += [None] * width
                runs.append([])
            else:
                self.step.append(mark.encode())
                if not opened:
                    runs[-1].append(mark.encode())
        self.end = len(self.step)
        # A run of mandatory words that every accepted text holds; texts without it are passed over.
        self.anchor = b" " + b" ".join(max(runs, key=lambda run: sum(map(len, run)))) + b" "
        self.first = {self.step[s] for s in self._reach({0}) if s < self.end}

    def _reach(self, states: set[int]) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            for nxt in self.skip.get(todo.pop(), ()):
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        return seen

    def accepts_at(self, words: list[bytes], start: int) -> bool:
        states = self._reach({0})
        for word in words[start:start + self.end]:
            states = self._reach({s + 1 for s in states if s in self.free or s < self.end and self.step[s] == word})
            if self.end in states:
                return True
            if not states:
                return False
        return False

    def found_in(self, words: list[bytes], joined: bytes) -> bool:
        """Whether the notice stands anywhere in a text, given as words and as those words joined by spaces."""
        if self.anchor not in joined:
            return False
        return any(word in self.first and self.accepts_at(words, i) for i, word in enumerate(words))


def phrase_places(joined: bytes, phrase: bytes) -> list[int]:
    """Word positions at which a phrase starts, in words joined (and enclosed) by spaces."""
    places, at, word, counted = [], joined.find(phrase), 0, 0
    while at >= 0:
        word += joined.count(b" ", counted, at)
        counted = at
        places.append(word)
        at = joined.find(phrase, at + 1)
    return places


def _scanner():
    phrases = [(b" " + p.encode() + b" ", label) for p, label in PHRASES.items()]
    automata = [(label, TokenAutomaton(t)) for label, t in TEMPLATES]

    def scan(texts):
        rows = []
        for text in texts:
            words = ascii_lower_words(text or b"")
            joined = b" " + b" ".join(words) + b" "
            places, base = [], set()
            for phrase, label in phrases:
                if found := phrase_places(joined, phrase):
                    places += found
                    base.add(label)
            notices = {label for label, automaton in automata if automaton.found_in(words, joined)}
            rows.append((
                len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | notices)), 1.0 if notices else 0.5 if base else 0.0,
            ))
        return list(zip(*rows, strict=True))

    return scan


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices in every document's whole text.

    ``n_base`` counts the places of the short phrases, ``first_word`` and
    ``last_word`` are the word positions of the first and last, null without
    any.  ``labels`` adds the licences whose full notice is present.  ``score``
    is 1 with a full notice, 0.5 with a phrase only, else 0.  A null text has
    no words; repeated rows give repeated results.
    """
    return map_texts(
        docs,
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
        _scanner,
    )


def run_license_scan(spark: SparkSession, tables: str) -> DataFrame:
    return scan_licenses(read_table(spark, tables, "documents"))
