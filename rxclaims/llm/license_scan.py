"""Licence detection with a generalised suffix automaton of licence wordings.

The automaton holds every run of words of all templates. A document's words are streamed
through it once; after each word it knows the longest run ending there that some template
contains (the matching statistics). Long runs of one template that follow each other in its
order are chained into a covered span, and a template that is covered well names its licence,
even where words were changed, dropped or put in between.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from rxclaims.llm.texts import texts_of

# Short phrases that name a licence wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Wordings of common licence notices, by label.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("mit", "released under the mit license"),
    ("mit", "spdx license identifier mit"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("apache-2", "spdx license identifier apache 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd", "spdx license identifier bsd"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("isc", "spdx license identifier isc"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software"),
    ("boost", "distributed under the boost software license version 1 0"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("gpl-3", "spdx license identifier gpl 3 0"),
    ("gpl-2", "spdx license identifier gpl 2 0"),
    ("gpl", "licensed under the gnu general public license"),
    ("gpl", "is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "licensed under the gnu lesser general public license"),
    ("lgpl", "is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("lgpl", "spdx license identifier lgpl"),
    ("agpl", "licensed under the gnu affero general public license"),
    ("agpl", "is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation"),
    ("agpl", "spdx license identifier agpl"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2", "spdx license identifier mpl 2 0"),
    ("epl", "made available under the terms of the eclipse public license"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nd", "licensed under cc by nd 4 0"),
    ("cc-by-nd", "licensed under a creative commons attribution noderivatives 4 0 international license"),
    ("cc-by-nc-sa", "licensed under cc by nc sa 4 0"),
    ("cc-by-nc-sa", "licensed under a creative commons attribution noncommercial sharealike 4 0 international license"),
    ("cc-by-nc-nd", "licensed under cc by nc nd 4 0"),
    ("cc-by-nc-nd", "licensed under a creative commons attribution noncommercial noderivatives 4 0 international license"),
    ("cc0", "to the extent possible under law has waived all copyright and related or neighboring rights to this work"),
    ("cc0", "spdx license identifier cc0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SHORTEST_RUN = 3
WIDEST_GAP = 8
COVERED = 0.8


class LicenseAutomaton:
    """All runs of words of the templates; ``scan`` gives the findings of one text."""

    def __init__(self, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES):
        self.phrases = [(p.split(), label) for p, label in phrases.items()]
        self.templates = [(t.split(), label) for label, t in templates]
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        # For each state, where its run first ends in each template that contains it.
        self.places: list[dict[int, int]] = [{}]
        for number, (words, _) in enumerate(self.templates):
            last = 0
            for place, word in enumerate(words):
                last = self._extended(last, word)
                self.places[last].setdefault(number, place)
        for words, _ in self.phrases:
            last = 0
            for word in words:
                last = self._extended(last, word)
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True)
        for state in by_length:
            above = self.places[self.link[state]]
            for number, place in self.places[state].items():
                above[number] = min(place, above.get(number, place))
        # The phrases that end wherever a state's run ends, with their numbers of words.
        self.ending: list[list[int]] = [[] for _ in self.next]
        own = {self._walked(words): k for k, (words, _) in enumerate(self.phrases)}
        for state in reversed(by_length):
            self.ending[state] = self.ending[self.link[state]] + ([own[state]] if state in own else [])
        self.known = {word for follow in self.next for word in follow}

    def _state(self, length: int, follow: dict[str, int], link: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.places.append({})
        return len(self.next) - 1

    def _split(self, before: int, word: str) -> int:
        """The state of exactly the run of ``before`` and ``word``, split off if need be."""
        target = self.next[before][word]
        if self.length[target] == self.length[before] + 1:
            return target
        twin = self._state(self.length[before] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = twin
        while before >= 0 and self.next[before].get(word) == target:
            self.next[before][word] = twin
            before = self.link[before]
        return twin

    def _extended(self, last: int, word: str) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _walked(self, words: list[str]) -> int:
        state = 0
        for word in words:
            state = self.next[state][word]
        return state

    def scan(self, text: str) -> tuple[int, list[tuple[int, str]], list[tuple[int, int, str, float, int]]]:
        """Number of words; (first word, label) of each phrase; (first word, last word, label,
        share covered, words covered) of each chained template span."""
        words = WORDS.findall(text.translate(LOWER) if not text.isascii() else text.lower())
        known = self.known
        phrases: list[tuple[int, str]] = []
        runs: list[tuple[int, int, int]] = []  # last word, number of words, state
        state = size = 0
        before = -2
        for at in [i for i, word in enumerate(words) if word in known]:
            word = words[at]
            was, was_size = state, size
            if at != before + 1:
                state = size = 0
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if was_size >= SHORTEST_RUN and (at != before + 1 or size < was_size):
                runs.append((before, was_size, was))
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            for k in self.ending[state]:
                if size >= len(self.phrases[k][0]):
                    phrases.append((at - len(self.phrases[k][0]) + 1, self.phrases[k][1]))
            before = at
        if size >= SHORTEST_RUN:
            runs.append((before, size, state))
        return len(words), phrases, self._chained(runs)

    def _chained(self, runs: list[tuple[int, int, int]]) -> list[tuple[int, int, str, float, int]]:
        """Runs of a template, in its order and close together, joined into spans."""
        spans: list[tuple[int, int, str, float, int]] = []
        open_spans: dict[int, list[int]] = {}  # template: first word, last word, last place, words covered

        def close(number: int) -> None:
            first, last, _, covered = open_spans.pop(number)
            words, label = self.templates[number]
            spans.append((first, last, label, min(1.0, covered / len(words)), covered))

        for last, size, state in runs:
            for number, place in self.places[state].items():
                span = open_spans.get(number)
                if span and (place <= span[2] or last - size - span[1] > WIDEST_GAP):
                    close(number)
                    span = None
                if span is None:
                    open_spans[number] = [last - size + 1, last, place, size]
                else:
                    new = min(size, place - span[2], last - span[1])
                    span[1:] = [last, place, span[3] + new]
        for number in list(open_spans):
            close(number)
        return spans


def most_specific(spans: list[tuple[int, int, str, float, int]]) -> list[tuple[int, int, str, float]]:
    """Of well covered spans that overlap, the one with the most words of its template in the text.

    Notices of related licences differ in a word or two, so their templates cover much the same place; the
    one that names the right licence fits more of it. A span stands if no better one overlaps it.
    """
    kept: list[tuple[int, int, str, float]] = []
    for span in sorted(spans, key=lambda s: (-s[4], -s[3], s[:3])):
        if all(span[1] < k[0] or k[1] < span[0] for k in kept):
            kept.append(span[:4])
    return sorted(kept)


def scan_licenses(docs: DataFrame, automaton: LicenseAutomaton | None = None) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score, spans``.

    ``n_base`` counts every place where the words of a phrase stand one behind the other, and
    ``first_word`` and ``last_word`` are the smallest and largest of their starts (null if there
    is none). ``labels`` adds the labels of templates that a chained span covers by at least
    four fifths; ``spans`` lists those spans, of overlapping ones the most specific. ``score`` is the best covered share of a template,
    and 1 where a phrase stands. A null or empty text has no words and no labels. Repeated rows
    give a row each; other columns are ignored. The automaton's size is that of the templates.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automaton or LicenseAutomaton())
    span = pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("label", pa.string()), ("covered", pa.float64())])
    kinds = [pa.int64()] * 5 + [pa.string(), pa.string(), pa.float64(), pa.list_(span)]
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = shared.value.scan
        for doc_ids, texts in texts_of(batches):
            rows = []
            for doc_id, text in zip(doc_ids.to_pylist(), texts):
                n_words, phrases, spans = scan(text)
                starts = [p[0] for p in phrases]
                base = {p[1] for p in phrases}
                found = most_specific([s for s in spans if s[3] >= COVERED])
                score = 1.0 if phrases else max((s[3] for s in spans), default=0.0)
                rows.append((
                    doc_id, n_words, len(phrases), min(starts, default=None), max(starts, default=None),
                    ",".join(sorted(base)), ",".join(sorted(base | {s[2] for s in found})), score,
                    [dict(zip(("first_word", "last_word", "label", "covered"), s)) for s in found],
                ))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(
        scanned,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, spans array<struct<first_word: long, last_word: long, label: string, covered: double>>",
    )
