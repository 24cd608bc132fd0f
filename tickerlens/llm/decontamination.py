"""Benchmark decontamination: passages of test questions and answers inside documents.

Texts are compared by their words (ASCII letters in lower case, punctuation
dropped). Every run of ten words of a benchmark item is a pattern, as is a shorter
item as a whole. One Aho-Corasick automaton of all patterns reads each document
once, and its matches are mapped back to places in the original text.

NULL and empty texts have no words: such an item has no pattern and such a
document no match. Items with equal texts or equal ids are all reported; an item
with a NULL id marks words but isn't listed. Benchmarks of more than
AUTOMATON_WORDS words are searched with several automata, one after another, and those
of more than BENCHMARK_BYTES in parts, one pass over the documents for each.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlens.llm.words import count_words, plain_words, stored

WINDOW_WORDS = 10
AUTOMATON_WORDS = 50_000
BENCHMARK_BYTES = 200 << 20  # of text that a pass holds in memory
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def windows(text: str | None, size: int = WINDOW_WORDS) -> set[str]:
    """The patterns of an item: all its runs of ``size`` words, or all its words if it has fewer."""
    words = plain_words(text).split(" ")[1:-1]  # at spaces only, as some bytes of letters show as other white space
    runs = (words[i : i + size] for i in range(max(1, len(words) - size + 1))) if words else ()
    return {" " + " ".join(run) + " " for run in runs}


def build_automata(items: list[tuple[int | None, str | None]], size: int = WINDOW_WORDS, limit: int = AUTOMATON_WORDS):
    """Yield automata over the items' patterns, each for about ``limit`` words of items."""
    patterns: dict[str, list] = {}
    words = 0
    for item, text in items:
        for pattern in windows(text, size):
            patterns.setdefault(pattern, []).append(item)
        words += count_words(plain_words(text))
        if words >= limit:
            yield _automaton(patterns)
            patterns, words = {}, 0
    if patterns:
        yield _automaton(patterns)


def _automaton(patterns: dict[str, list]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pattern, owners in patterns.items():
        automaton.add_word(pattern, (count_words(pattern), owners))
    automaton.make_automaton()
    return automaton


def mark_words(plain: str, automaton: ahocorasick.Automaton, hit: np.ndarray, items: set) -> None:
    """Set ``hit`` for each word inside a match and add the matching items."""
    found = list(automaton.iter(plain))
    if found:
        gaps = np.flatnonzero(np.frombuffer(plain.encode("latin-1"), np.uint8) == 0x20)
        ends = np.searchsorted(gaps, [end for end, _ in found])
        for end, (_, (size, owners)) in zip(ends.tolist(), found, strict=True):
            hit[end - size : end] = True
            items.update(owners)


def original_spans(text: str, hit: np.ndarray) -> list[dict]:
    """Where the runs of hit words stand in the text: code points, end exclusive."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    if not len(edges):
        return []
    places = [match.span() for match in WORD.finditer(text)]
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in edges.reshape(-1, 2).tolist()]


def mark_passages(text: str, passages: list[dict], hit: np.ndarray) -> None:
    """Set ``hit`` for each word inside passages that ``original_spans`` gave."""
    places = [match.start() for match in WORD.finditer(text)] if passages else []
    for passage in passages:
        hit[bisect_left(places, passage["start"]) : bisect_left(places, passage["end"])] = True


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", part_bytes: int = BENCHMARK_BYTES
) -> DataFrame:
    """``docs`` with the benchmark passages that each text holds.

    ``benchmark`` has item_id and text. Adds n_words, n_hit (words inside a
    passage), item_ids (ascending as strings) and passages (start and end in
    the original text), replacing columns of these names. Benchmarks of more
    than about ``part_bytes`` of text are searched in parts.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(size / part_bytes)
    if parts <= 1:
        return _search(docs, benchmark, text_column)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    for number in range(parts):
        docs = stored(_search(docs, benchmark.where(part == number), text_column, go_on=number > 0), "benchmark-passages")
    return docs


def _search(docs: DataFrame, benchmark: DataFrame, text_column: str, go_on: bool = False) -> DataFrame:
    """One pass of ``find_contamination``; with ``go_on``, what earlier passes found is added to."""
    items = [tuple(row) for row in benchmark.select("item_id", "text").collect()]
    added = "n_words long, n_hit long, item_ids array<string>, passages array<struct<start: long, end: long>>"
    new = StructType.fromDDL(added)
    kept = [c for c in docs.columns if c not in new.names]
    arrow = pa.schema(
        [
            ("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string())),
            ("passages", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ]
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = None
        for batch in batches:
            earlier = batch.select(["item_ids", "passages"]).to_pylist() if go_on else []
            batch = batch.select(kept)
            texts = batch.column(kept.index(text_column)).to_pylist()
            plain = [plain_words(text) for text in texts]
            hits = [(np.zeros(max(0, count_words(p)), bool), set()) for p in plain]
            for text, before, (hit, found) in zip(texts, earlier, hits, strict=False):
                mark_passages(text, before["passages"], hit)
                found.update(before["item_ids"])
            automata = one or build_automata(items)
            made = 0
            for automaton in automata:
                made += 1
                for words, (hit, found) in zip(plain, hits, strict=True):
                    mark_words(words, automaton, hit, found)
            if one is None and made == 1:
                one = [automaton]
            rows = [
                {
                    "n_words": len(hit),
                    "n_hit": int(hit.sum()),
                    "item_ids": sorted({str(item) for item in found if item is not None}),
                    "passages": original_spans(text, hit) if hit.any() else [],
                }
                for text, (hit, found) in zip(texts, hits, strict=True)
            ]
            columns = pa.RecordBatch.from_pylist(rows, schema=arrow).columns
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*kept, *new.names])

    schema = StructType([docs.schema[c] for c in kept] + new.fields)
    return docs.select(*kept, *(["item_ids", "passages"] if go_on else [])).mapInArrow(search, schema)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document how many of its words stand in benchmark passages, and of which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
