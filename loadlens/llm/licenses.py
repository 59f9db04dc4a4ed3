"""Licence notices in texts, found by a suffix automaton over the words of licence templates.

The automaton holds every run of consecutive words of every template. A text streams through it word
by word, which gives the longest run ending at each word and where it stands in the templates. Runs
that cannot grow are chained, in template order, into spans; a span that covers enough of a template
carries its label. Words that no template has reset the automaton, so only the stretches between
them are streamed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from loadlens.llm.texts import ALPHANUMERIC, Words, word_slices
from loadlens.sources.tables import read_table

#: Phrases that are counted wherever they stand, and the label each gives.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Licence notices, label first. A label may have several.
TEMPLATES = (
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)

LEAST_RUN = 3
MOST_GAP = 12
LEAST_COVER = 0.75


def _word_hashes(text: str) -> list[int]:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return Words(data, np.array([0, len(data)]), ALPHANUMERIC).hashes.tolist()


class TemplateAutomaton:
    """Generalised suffix automaton of several word sequences.

    ``places[state]`` lists (template, last word) for each place where the state's runs end, and
    ``phrases[state]`` lists (phrase, its length) for the phrases that end a run of the state.
    """

    def __init__(self, templates: Sequence[Sequence[int]], phrases: Sequence[Sequence[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        ends: list[list[tuple[int, int]]] = []
        for t, words in enumerate([*templates, *phrases]):
            last = 0
            for k, word in enumerate(words):
                last = self._extend(last, word)
                ends += [[] for _ in range(len(self.next) - len(ends))]
                if t < len(templates):
                    ends[last].append((t, k))
        self.places = ends
        longest_first = sorted(range(1, len(self.next)), key=lambda s: -self.length[s])
        for state in longest_first:
            if (above := self.link[state]) > 0:
                self.places[above] = sorted({*self.places[above], *self.places[state]})
        self.phrases: list[list[tuple[int, int]]] = [[] for _ in self.next]
        for p, words in enumerate(phrases):
            state = 0
            for word in words:
                state = self.next[state][word]
            self.phrases[state].append((p, len(words)))
        for state in reversed(longest_first):
            self.phrases[state] = self.phrases[state] + self.phrases[self.link[state]]

    def _new(self, follow: dict[int, int], link: int, length: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, at: int, word: int) -> int:
        """The state of the run that ``at``'s longest run and ``word`` make, cut off a longer one if need be."""
        target = self.next[at][word]
        if self.length[target] == self.length[at] + 1:
            return target
        clone = self._new(dict(self.next[target]), self.link[target], self.length[at] + 1)
        self.link[target] = clone
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = clone
            at = self.link[at]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._new({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def stream(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """State and length of the longest run that ends at each word."""
        state = length = 0
        for word in words:
            while word not in self.next[state] and state:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


def chain(runs: list[tuple[int, int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Join one template's runs into spans: start, end (exclusive) and template words covered.

    A run is (first text word, end, first template word, end). It continues a span if it comes after
    it in text and template, no more than MOST_GAP text words later; shared words count once.
    """
    open_: list[int] = []
    for start, end, low, high in sorted(runs, key=lambda r: (r[1], r[3])):
        if open_ and open_[3] < high and open_[1] < end and start - open_[1] <= MOST_GAP:
            new = min(high - open_[3], end - open_[1], high - low)
            open_ = [open_[0], end, open_[2] + new, high]
        elif not open_ or start >= open_[1] or high - low > open_[2]:
            if open_:
                yield open_[0], open_[1], open_[2]
            open_ = [start, end, high - low, high]
    if open_:
        yield open_[0], open_[1], open_[2]


class LicenseScanner:
    """Finds phrases and template spans in the word hashes of a text."""

    def __init__(self, templates: Sequence[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES):
        sequences = [_word_hashes(text) for _, text in templates]
        parts = [_word_hashes(text) for text in phrases]
        self.labels, self.sizes = [label for label, _ in templates], [len(s) for s in sequences]
        self.phrase_labels = list(phrases.values())
        self.automaton = TemplateAutomaton(sequences, parts)
        self.known = np.array(sorted({w for s in [*sequences, *parts] for w in s}), dtype=np.uint64)
        self.shortest = min(LEAST_RUN, *(len(p) for p in parts))
        self.low_bits = np.zeros(1 << 16, dtype=bool)
        self.low_bits[(self.known & np.uint64(0xFFFF)).astype(np.int64)] = True

    def stretches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every run of known words of one text that is long enough to match."""
        maybe = np.flatnonzero(self.low_bits[(words.hashes & np.uint64(0xFFFF)).astype(np.int64)])
        near = np.searchsorted(self.known, words.hashes[maybe]).clip(max=len(self.known) - 1)
        at = maybe[self.known[near] == words.hashes[maybe]]
        text = np.searchsorted(words.first, at, side="right")
        breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(text) != 0)) + 1
        starts, ends = at[np.r_[0, breaks]] if len(at) else at, at[np.r_[breaks - 1, -1]] + 1 if len(at) else at
        long = ends - starts >= self.shortest
        return starts[long], ends[long]

    def scan(self, hashes: np.ndarray, stretches: Sequence[tuple[int, int]]) -> tuple[list, list]:
        """Phrases as (start, label) and spans as (label, start, end, share of the template)."""
        machine, phrases, runs = self.automaton, [], {}
        for first, end in stretches:
            path = list(machine.stream(hashes[first:end].tolist()))
            for k, (state, length) in enumerate(path):
                at = first + k + 1
                phrases += [(at - n, self.phrase_labels[p]) for p, n in machine.phrases[state] if n <= length]
                if length >= LEAST_RUN and (k + 1 == len(path) or path[k + 1][1] <= length):
                    for t, last in machine.places[state]:
                        runs.setdefault(t, []).append((at - length, at, last + 1 - length, last + 1))
        spans = [(self.labels[t], start, end, min(1.0, covered / self.sizes[t]))
                 for t, own in runs.items() for start, end, covered in chain(own)]
        return phrases, spans


FOUND = ("doc_id bigint, n_words bigint, phrases array<struct<start:bigint,label:string>>, "
         "spans array<struct<label:string,start:bigint,end:bigint,cover:double>>")
_PHRASE = pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())]))
_SPAN = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("cover", pa.float64())]))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and template spans of every text, one row per row of ``docs``.

    ``phrases`` has each place of a phrase (start word, label), ``spans`` each chained stretch of a
    template with the share of the template that it covers, however small. Null and empty texts have
    no words and empty lists, repeated rows are each reported, an empty table gives no rows, and
    columns other than doc_id and text are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner()
        for batch in batches:
            ids = batch.column("doc_id")
            for row, end, words in word_slices(batch.column("text"), ALPHANUMERIC):
                phrases: list[list] = [[] for _ in range(end - row)]
                spans: list[list] = [[] for _ in range(end - row)]
                starts, ends = scanner.stretches(words)
                cuts = np.searchsorted(starts, words.first)
                for i in np.flatnonzero(np.diff(cuts)):
                    own, first = slice(cuts[i], cuts[i + 1]), words.first[i]
                    text = words.hashes[first : words.first[i + 1]]
                    phrases[i], spans[i] = scanner.scan(text, list(zip(starts[own] - first, ends[own] - first, strict=True)))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, end - row), pa.array(words.counts()),
                     pa.array([[{"start": int(s), "label": x} for s, x in p] for p in phrases], _PHRASE),
                     pa.array([[{"label": x, "start": int(s), "end": int(e), "cover": c} for x, s, e, c in p] for p in spans], _SPAN)],
                    ["doc_id", "n_words", "phrases", "spans"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(scan, FOUND)


def label_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of ``documents`` with its licence phrases, labels and best template cover."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    base = F.array_distinct(F.col("phrases")["label"])
    own = F.filter("spans", lambda s: s["cover"] >= LEAST_COVER)["label"]
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(F.col("phrases")["start"]).alias("first_word"), F.array_max(F.col("phrases")["start"]).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, own)), ",").alias("labels"),
        F.greatest(F.coalesce(F.array_max(F.col("spans")["cover"]), F.lit(0.0)),
                   F.when(F.size("phrases") > 0, 1.0).otherwise(0.0)).alias("score"))
