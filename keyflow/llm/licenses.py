"""Find licence notices and licence texts in documents.

The known texts form one generalised suffix automaton over words. Streaming a document through it
gives, at every word, the longest stretch ending there that occurs in each known text. Long
stretches that follow one another in the document and in the known text are chained into a span,
which counts if it covers most of that text, so a repeated clause is no licence. Short phrases are
recognised in the same pass.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflow.llm import textscan
from keyflow.sources.tables import read_table

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Customary notices and opening clauses of public licences.
TEXTS = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]

LONG_MATCH = 6
COVERED = 0.8
_GAP = 12


def _words(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


class Automaton:
    """Suffix automaton of several word sequences; it knows where each stretch occurs in them."""

    def __init__(self, sequences: list[list[int]]):
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        self.ends: list[dict[int, list[int]]] = [{} for _ in self.step]  # by sequence: where a state's stretches end
        for number, sequence in enumerate(sequences):
            state = 0
            for end, word in enumerate(sequence, 1):
                state = up = self.step[state][word]
                while up > 0:  # each suffix of this prefix ends here too
                    self.ends[up].setdefault(number, []).append(end)
                    up = self.link[up]
        self._longest: dict[int, dict[int, tuple[int, list[int]]]] = {0: {}}

    def longest(self, state: int) -> dict[int, tuple[int, list[int]]]:
        """By sequence: the length of the state's longest suffix that it holds, and where that ends."""
        path = []
        while state not in self._longest:
            path.append(state)
            state = self.link[state]
        known = self._longest[state]
        for state in reversed(path):
            known = known | {number: (self.length[state], ends) for number, ends in self.ends[state].items()}
            self._longest[state] = known
        return known

    def _add(self, length: int, step: dict[int, int], link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        return len(self.step) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for exactly the stretch that leads from `state` over `word`."""
        target = self.step[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new, state = self._add(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def read(self, sequence: list[int]):
        """For each word: the state and length of the longest known stretch that ends there."""
        state = length = 0
        for word in sequence:
            while state and word not in self.step[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.step[state]:
                state = self.step[state][word]
                length += 1
            else:
                length = 0
            yield state, length


class Licences:
    """The automaton of texts and phrases, with tables that pick out the words worth reading."""

    def __init__(self, texts=TEXTS, phrases=PHRASES):
        self.labels = [label for label, _ in texts] + list(phrases.values())
        cut = [_words(text) for text in [*(t for _, t in texts), *phrases]]
        self.sizes, self.texts = [len(c) for c in cut], len(texts)
        names = sorted({w for c in cut for w in c})
        data, offsets = textscan.flat(pa.array(names))
        hashes = textscan.span_hashes(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        number = {names[old]: new + 1 for new, old in enumerate(order.tolist())}
        sequences = [[number[w] for w in c] for c in cut]
        self.automaton = Automaton(sequences)
        self.least = [min(LONG_MATCH, size) for size in self.sizes[: self.texts]]
        self.pairs = np.unique([a << 32 | b for s in sequences for a, b in zip(s, s[1:])] or [-1])
        # Length of the shortest phrase that ends in each word.
        self.closing = np.full(len(names) + 1, np.iinfo(np.int64).max)
        self.phrase_at = {}  # state of each phrase
        for p, s in enumerate(sequences[self.texts :], self.texts):
            self.closing[s[-1]] = min(self.closing[s[-1]], len(s))
            state = 0
            for word in s:
                state = self.automaton.step[state][word]
            self.phrase_at.setdefault(state, []).append(p)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, place + 1, 0)

    def runs(self, number: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of words that can hold a phrase or a long match."""
        joined = np.zeros(len(number) + 1, bool)  # whether a word continues a known pair
        pair = number[:-1].astype(np.int64) << 32 | number[1:]
        joined[1:-1] = self.pairs[np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)] == pair
        joined[offsets] = False
        known = number > 0
        begins = np.flatnonzero(known & ~joined[:-1])
        stops = np.flatnonzero(known & ~joined[1:]) + 1
        sizes = stops - begins
        place = np.arange(len(number))
        place[known] -= np.repeat(begins, sizes)
        closed = np.append(0, np.cumsum(known & (self.closing[number] <= place + 1)))
        worth = (sizes >= min(self.least, default=np.inf)) | (closed[stops] > closed[begins])
        return begins[worth], stops[worth]

    def scan(self, run: list[int], at: int, phrases: list, matches: list) -> None:
        """Read one run of words that begins at word `at` of its document."""
        automaton, before = self.automaton, {}
        for i, (state, length) in enumerate([*automaton.read(run), (0, 0)]):
            now = {n: (min(length, most), ends) for n, (most, ends) in automaton.longest(state).items() if n < self.texts}
            for n, (size, ends) in before.items():
                if size >= self.least[n] and (n not in now or now[n][0] <= size):
                    matches.append((n, at + i - size, at + i, ends))
            before, up = now, state
            while up > 0:
                for p in self.phrase_at.get(up, ()):
                    if length >= self.sizes[p]:
                        phrases.append((at + i + 1 - self.sizes[p], self.labels[p]))
                up = automaton.link[up]

    def spans(self, matches: list) -> list[tuple[int, int, str, float]]:
        """Chain each known text's matches in its own order, and keep spans that cover most of it.

        Of overlapping spans of one text, the one that covers most stays.
        """
        found, by_text = [], {}
        for n, start, stop, ends in matches:
            by_text.setdefault(n, []).extend((start, stop, end) for end in ends)
        for n, parts in by_text.items():
            kept = []
            for covered, start, stop in sorted(_chains(parts), key=lambda c: (-c[0], c[1], c[2])):
                if covered < COVERED * self.sizes[n]:
                    break
                i = bisect_left(kept, (start, stop))
                if (i == 0 or kept[i - 1][1] <= start) and (i == len(kept) or kept[i][0] >= stop):
                    kept.insert(i, (start, stop))
                    found.append((start, stop, self.labels[n], covered / self.sizes[n]))
        return sorted(found)


def _chains(parts: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """For each match (start, stop, end in the known text): words covered by the best chain that ends
    with it, and the chain's start and stop.

    A chain ascends in the document and in the known text, with at most `_GAP` other words between
    two matches. Matches ascend by start and by stop.
    """
    best = []
    for i, (start, stop, end) in enumerate(parts):
        covered, root = stop - start, start
        for j in range(i - 1, -1, -1):
            first, last, earlier = parts[j]
            if last < start - _GAP:
                break
            shift = end - stop  # from the document to the known text
            if first < start and earlier < end and earlier - last + first < start + shift:
                more = stop - start - max(0, last - start, earlier - start - shift)
                covered, root = max((covered, root), (best[j][0] + more, best[j][1]))
        best.append((covered, root, stop))
    return best


def _scan(texts, phrases):
    def run(batches):
        known = Licences(texts, phrases)
        for batch in textscan.pieces(batches, "text"):
            data, offsets = textscan.flat(batch.column("text"))
            starts, ends, offsets = textscan.word_spans(textscan.lower(data), offsets, textscan.PLAIN_WORD)
            number = known.numbers(textscan.span_hashes(textscan.lower(data), starts, ends))
            begins, stops = known.runs(number, offsets)
            hits = [([], []) for _ in range(batch.num_rows)]
            text = np.searchsorted(offsets, begins, side="right") - 1
            for t, a, b in zip(text.tolist(), begins.tolist(), stops.tolist(), strict=True):
                known.scan(number[a:b].tolist(), a - int(offsets[t]), *hits[t])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(offsets)),
                    pa.array([[{"word": w, "label": p} for w, p in found] for found, _ in hits], PHRASE_TYPE),
                    pa.array([[dict(zip(("start", "stop", "label", "covered"), s, strict=True)) for s in known.spans(m)] for _, m in hits], SPAN_TYPE),
                ],
                names=["doc_id", "n_words", "phrases", "spans"],
            )

    return run


PHRASE_TYPE = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))
SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("label", pa.string()), ("covered", pa.float64())]))


def scan_licenses(documents: DataFrame, texts=TEXTS, phrases=PHRASES) -> DataFrame:
    """One row per document: its word count, every place of a phrase, and spans of licence texts.

    documents needs doc_id and text; a null text has no words. Returns doc_id, n_words, phrases
    (word, label) and spans (start, stop, label, covered: the share of the text found).
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _scan(texts, phrases),
        f"doc_id {id_type}, n_words bigint, phrases array<struct<word: bigint, label: string>>, "
        "spans array<struct<start: bigint, stop: bigint, label: string, covered: double>>",
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which licences every document names or quotes."""
    by_name, by_text = F.col("phrases.label"), F.col("spans.label")
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        F.concat_ws(",", F.array_sort(F.array_distinct(by_name))).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_distinct(F.concat(by_name, by_text)))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.covered"), F.lit(0.0))).alias("score"),
    )
