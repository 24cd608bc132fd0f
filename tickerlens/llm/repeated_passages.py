"""Passages that stand earlier in the corpus already, found by suffix trees over its words.

Every run of 20 words (a window) begins a suffix of its text. Suffixes are split by
variable-length prefixes: a suffix belongs with all others whose words are the same up
to its anchor, the run of ten words in its window with the smallest hash. Neighbouring
suffixes mostly share their anchor, so their words travel as one piece. Anchors that
occur once can't be part of a repeat and are left out first.

A group of suffixes fits into memory. Sorted, with the words that neighbours have in
common, they form the group's subtree: its nodes at a depth of 20 words or more are the
repeats, and their earliest leaf is kept. Equal pieces are reduced to the earliest
before that. If a prefix is so common that its group would not fit, the prefix of its
suffixes grows to the whole window, which leaves a single node a group.

Earlier means a smaller id, or an earlier word of the same text. Ids should be unique;
rows that share one count as one text. NULL and empty texts have no words, texts of
fewer than 20 words no windows, and texts with a NULL id neither lose words nor count as
earlier. Words are compared by 32-bit hashes in order: two different windows that differ in one
word are taken for equal once in four thousand million cases.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlens.llm.graphs import whole_groups
from tickerlens.llm.words import VISIBLE, Alphabet, Words, find_words, mix, stored, text_slices
from tickerlens.operators.joins import hot_key_join, keyed_join

WINDOW_WORDS = 20
GROUP_PIECES = 20_000
BROADCAST_IDS = 5_000_000
BROADCAST_TEXTS = 500_000  # with a few spans each

EXACT = Alphabet(VISIBLE.is_word)  # a word's letters count with their case
EXACT.values = np.random.default_rng(8).integers(1, 1 << 63, 256, dtype=np.uint64)


class Pieces(NamedTuple):
    """Runs of neighbouring windows with the same anchor: text, first word in it, place among all words, length, anchor."""

    text: np.ndarray
    at: np.ndarray
    place: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def find_pieces(words: Words, window: int = WINDOW_WORDS) -> Pieces:
    """Split the windows of texts by their anchors."""
    size = window // 2
    count = len(words.hashes) - window + 1
    if count <= 0:
        return Pieces(*(np.zeros(0, np.int64),) * 4, np.zeros(0, np.uint64))
    runs = np.zeros(len(words.hashes) - size + 1, np.uint64)
    for step in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words.hashes[step : step + len(runs)]
    runs = mix(runs)
    anchors = np.arange(count) + np.lib.stride_tricks.sliding_window_view(runs, window - size + 1).argmin(axis=1)
    ends = np.repeat(words.first[1:], np.diff(words.first))[:count]
    places = np.flatnonzero(np.arange(count) + window <= ends)
    anchors = anchors[places]
    begins = np.flatnonzero(np.diff(anchors, prepend=-1))
    text = np.searchsorted(words.first, places[begins], "right") - 1
    lengths = np.diff(np.append(begins, len(places)))
    return Pieces(text, places[begins] - words.first[text], places[begins], lengths, runs[anchors[begins]])


def _anchors(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (id, text) to one row for each piece."""
        for batch in batches:
            for start, end, data, offsets in text_slices(batch.column(1)):
                found = find_pieces(find_words(data, offsets, EXACT), window)
                ids = batch.column(0).slice(start, end - start).take(pa.array(found.text))
                columns = [pa.array(found.anchor.view(np.int64)), ids]
                columns += [pa.array(values.astype(np.int32)) for values in (found.at, found.windows)]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "id", "at", "windows"])

    return find


def _wanted_pieces(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (id, text, ats) to the words of the pieces that begin at one of ``ats``."""
        for batch in batches:
            for start, end, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets, EXACT)
                found = find_pieces(words, window)
                wanted = batch.column(2).slice(start, end - start)
                rows = np.repeat(np.arange(end - start), pa.compute.list_value_length(wanted).to_numpy(zero_copy_only=False))
                ats = wanted.flatten().to_numpy().astype(np.int64)
                keep = np.isin(found.text << 32 | found.at, rows << 32 | ats)
                found = Pieces(*(values[keep] for values in found))
                codes = (words.hashes >> np.uint64(32)).astype(np.uint32)
                stops = found.place + found.windows + window - 1
                packed = [codes[a:b].tobytes() for a, b in zip(found.place.tolist(), stops.tolist(), strict=True)]
                ids = batch.column(0).slice(start, end - start).take(pa.array(found.text))
                columns = [pa.array(found.anchor.view(np.int64)), pa.array(packed, pa.binary()), ids, pa.array(found.at.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "words", "id", "at"])

    return cut


def earliest_leaves(codes: np.ndarray, ids: np.ndarray, ats: np.ndarray) -> np.ndarray:
    """Which suffixes are the earliest leaf below their node at the depth of a whole window.

    ``codes`` holds the words of each suffix's window in a row. Sorted suffixes
    with the number of words that neighbours have in common are the tree: a
    node of some depth is a run of suffixes that share as many words.
    """
    window = codes.shape[1]
    order = np.lexsort([ats, ids])
    labels = np.ascontiguousarray(codes[order]).view(f"S{4 * window}").ravel()
    order = order[np.argsort(labels, kind="stable")]
    differ = codes[order[1:]] != codes[order[:-1]]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), window)
    earliest = np.ones(len(order), bool)
    earliest[order[1:]] = shared < window
    return earliest


def _subtrees(window: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (anchor, words, id, at), sorted by anchor, to the places (id, at) of the windows to keep."""
        for batch, _ in whole_groups(batches):
            pieces = [np.frombuffer(words, np.uint32) for words in batch.column(1).to_pylist()]
            windows = np.array([len(words) - window + 1 for words in pieces])
            codes = np.concatenate([np.lib.stride_tricks.sliding_window_view(words, window) for words in pieces])
            first = np.repeat(np.cumsum(windows) - windows, windows)
            ids = np.repeat(batch.column(2).to_numpy(), windows)
            ats = np.repeat(batch.column(3).to_numpy(), windows) + np.arange(len(codes)) - first
            keep = earliest_leaves(codes, ids, ats)
            yield pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(ats[keep].astype(np.int32))], ["id", "at"])

    return build


def _spans(window: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (id, pieces, kept) to the runs of words that windows other than the kept ones cover."""
        for batch in batches:
            rows = []
            for pieces, kept in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                repeated = np.zeros(max(piece["at"] + piece["windows"] for piece in pieces), bool)
                for piece in pieces:
                    repeated[piece["at"] : piece["at"] + piece["windows"]] = True
                repeated[kept or []] = False
                starts = np.flatnonzero(repeated)
                cuts = np.flatnonzero(np.diff(starts, prepend=-window - 1) > window)
                lasts = starts[np.append(cuts[1:], len(starts)) - 1] if len(starts) else starts
                rows.append([{"start": a, "end": b + window} for a, b in zip(starts[cuts].tolist(), lasts.tolist(), strict=True)])
            spans = pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), spans], ["id", "passages"])

    return merge


def repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW_WORDS,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """The passages of each text that stand earlier already, as (id, passages).

    Passages are spans of words (start, end exclusive), in order and not
    touching. Texts without any are left out.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    anchors = texts.mapInArrow(_anchors(window), "anchor long, id long, at int, windows int")
    common = anchors.groupBy("anchor").agg(F.count("*").alias("rows")).where("rows > 1")
    wanted = stored(
        hot_key_join(anchors, common, ["anchor"], "rows").groupBy("id").agg(F.collect_list(F.struct("at", "windows")).alias("pieces")),
        "texts-with-common-anchors",
    )
    if wanted.count() <= BROADCAST_IDS:  # so that other texts aren't shuffled
        texts = texts.join(F.broadcast(wanted.select("id")), "id", "left_semi")
    pieces = (
        texts.join(wanted, "id")
        .select("id", "text", F.col("pieces.at").alias("ats"))
        .mapInArrow(_wanted_pieces(window), "anchor long, words binary, id long, at int")
    )
    distinct = stored(
        pieces.groupBy("anchor", "words").agg(F.min(F.struct("id", "at")).alias("place")).select("anchor", "words", "place.*"),
        "distinct-pieces",
    )
    crowded = stored(distinct.groupBy("anchor").count().where(F.col("count") > group_pieces).select("anchor"), "crowded-anchors")
    in_trees = (
        keyed_join(distinct, crowded, ["anchor"], "left_anti")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_subtrees(window), "id long, at int")
    )
    step = F.explode(F.sequence(F.lit(0), (F.length("words") / 4 - window).cast("int"))).alias("step")
    alone = (
        keyed_join(distinct, crowded, ["anchor"], "left_semi")
        .select("words", "id", "at", step)
        .select(F.expr(f"substring(words, 4 * step + 1, {4 * window})").alias("words"), "id", (F.col("at") + F.col("step")).alias("at"))
        .groupBy("words")
        .agg(F.min(F.struct("id", "at")).alias("place"))
        .select("place.*")
    )
    kept = in_trees.union(alone).groupBy("id").agg(F.collect_list("at").alias("kept"))
    spans = wanted.join(kept, "id", "left").mapInArrow(_spans(window), "id long, passages array<struct<start: int, end: int>>")
    return spans.where(F.size("passages") > 0).withColumnRenamed("id", id_column)


def _without_passages(names: list[str]):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (text, passages, more) to the further columns with n_words, n_removed and kept_text."""
        for batch in batches:
            for start, end, _, _ in text_slices(batch.column(0)):
                part = batch.slice(start, end - start)
                counts, removed, kept = [], [], []
                for text, passages in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    words = (text or "").encode().split()  # bytes split at ASCII white space only
                    counts.append(len(words))
                    for passage in reversed(passages or []):
                        del words[passage["start"] : passage["end"]]
                    removed.append(counts[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                columns = [*part.columns[2:], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names)

    return remove


def drop_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """``docs`` with each text's words less the passages that stand earlier already.

    Adds n_words, n_removed and kept_text (the words left, joined by single
    spaces), replacing columns of these names.
    """
    passages = stored(
        repeated_passages(docs, id_column, text_column, window).select(F.col(id_column).alias("_id"), F.col("passages").alias("_passages")),
        "repeated-passages",
    )
    new = StructType.fromDDL("n_words long, n_removed long, kept_text string")
    kept = [c for c in docs.columns if c not in new.names]
    if passages.count() <= BROADCAST_TEXTS:
        passages = F.broadcast(passages)
    joined = docs.join(passages, F.col(id_column).cast("long") == F.col("_id"), "left")
    schema = StructType([docs.schema[c] for c in kept] + new.fields)
    return joined.select(F.col(text_column).alias("_text"), "_passages", *kept).mapInArrow(_without_passages([*kept, *new.names]), schema)


def kept_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document stand earlier already, and a digest of the others."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
