"""License scans: texts matched against license templates with markup.

A template is the wording of a license or notice. ``[[...]]`` encloses words that
may be missing, and ``{{n}}`` stands for up to n words of any kind, such as the
name of a copyright holder. Templates are compiled into token automata that run
over a text's words (ASCII letters in lower case, punctuation dropped) and accept
where all mandatory wording stands exactly and in order.

Beside the templates, short phrases give a first label wherever they stand. NULL
and empty texts have no words, places or labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlens.llm.words import count_words, plain_words

# Phrases and the label each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# License notices and texts, by the label they give.
TEMPLATES = {
    "mit-notice": "[[This {{3}} is]] {{1}} under the [[terms of the]] MIT License",
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "gpl-3.0": "licensed under the [[terms of the]] GNU General Public License, [[either]] version 3",
    "gpl-2.0": "licensed under the [[terms of the]] GNU General Public License, [[either]] version 2",
    "cc-by-4.0": "licensed under [[a]] [[Creative Commons]] [[Attribution]] CC BY 4.0",
    "cc-by-nc-4.0": "licensed under [[a]] [[Creative Commons]] CC BY-NC 4.0",
    "cc-by-sa-4.0": "licensed under [[a]] [[Creative Commons]] CC BY-SA 4.0",
    "mit-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions: The above copyright notice and this permission notice [[(including the next paragraph)]] shall be"
        " included in all copies or substantial portions of the Software."
    ),
    "isc-text": (
        "Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "bsd-text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met: [[1.]] Redistributions of source code must retain the above copyright"
        " notice, this list of conditions and the following disclaimer. [[2.]] Redistributions in binary form must"
        " reproduce the above copyright notice, this list of conditions and the following disclaimer in the"
        " documentation and/or other materials provided with the distribution."
    ),
}


class TokenAutomaton:
    """A template as states that a run of words passes through.

    State i waits for the i-th word of the template; ``skips`` leads past
    optional regions, and a state for any word may be passed without one.
    """

    def __init__(self, template: str):
        self.words: list[str | None] = []  # None: any word
        self.skips: dict[int, list[int]] = {}
        opened = []
        for part in re.split(r"(\[\[|\]\]|\{\{\d+\}\})", template):
            if part == "[[":
                opened.append(len(self.words))
            elif part == "]]":
                self.skips.setdefault(opened.pop(), []).append(len(self.words))
            elif part.startswith("{{"):
                for _ in range(int(part[2:-2])):
                    self.skips.setdefault(len(self.words), []).append(len(self.words) + 1)
                    self.words.append(None)
            else:
                self.words += plain_words(part).split()
        self.first = self._reach({0})
        # The longest word that every accepted text holds.
        optional = {i for start, ends in self.skips.items() for end in ends for i in range(start, end)}
        self.key = max((w for i, w in enumerate(self.words) if i not in optional), key=len)

    def _reach(self, states: set[int]) -> set[int]:
        waiting, found = list(states), set()
        while waiting:
            state = waiting.pop()
            if state not in found:
                found.add(state)
                waiting += self.skips.get(state, [])
        return found

    def accepts(self, words: list[str]) -> bool:
        """Whether the template matches anywhere among the words; reads them once."""
        states: set[int] = set()
        end = len(self.words)
        for word in words:
            states = {s + 1 for s in states | self.first if s < end and self.words[s] in (None, word)}
            if states:
                states = self._reach(states)
                if end in states:
                    return True
        return False


def phrase_places(plain: str, phrase: str) -> list[int]:
    """The number of the first word of each place where the phrase stands."""
    found, words, counted = [], 0, 0
    at = plain.find(f" {phrase} ")
    while at >= 0:
        words += plain.count(" ", counted, at)  # on from the last place, so that a text is read once
        counted = at
        found.append(words)
        at = plain.find(f" {phrase} ", at + 1)
    return found


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, text_column: str = "text") -> DataFrame:
    """``docs`` with the license wording that each text holds.

    Adds n_words, places (the word numbers where a phrase begins, ascending),
    phrase_labels and template_labels (both distinct and ascending) and
    score: 1 where a whole template matches, 0.5 where only a phrase stands,
    else 0. Columns of these names are replaced.
    """
    added = StructType.fromDDL(
        "n_words long, places array<long>, phrase_labels array<string>, template_labels array<string>, score double"
    )
    kept = [c for c in docs.columns if c not in added.names]
    automata = {label: TokenAutomaton(text) for label, text in (TEMPLATES if templates is None else templates).items()}
    types = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string()), pa.float64())

    def scan(text: str | None) -> tuple:
        plain = plain_words(text)
        places = {label: phrase_places(plain, phrase) for phrase, label in PHRASES.items()}
        own = sorted(
            label for label, automaton in automata.items() if automaton.key in plain and automaton.accepts(plain.split(" ")[1:-1])
        )
        phrases = sorted({label for label, found in places.items() if found})
        score = 1.0 if own else 0.5 if phrases else 0.0
        return max(0, count_words(plain)), sorted(p for found in places.values() for p in found), phrases, own, score

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scan(text.as_py()) for text in batch.column(kept.index(text_column))]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*kept, *added.names])

    return docs.select(*kept).mapInArrow(add, StructType([docs.schema[c] for c in kept] + added.fields))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrase_labels", "template_labels")), ",").alias("labels"),
        "score",
    )
