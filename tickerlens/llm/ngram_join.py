"""Similarity join of texts on their runs of five words, by chosen paths.

Texts are linked when the Jaccard similarity of their sets of word 5-grams is at
least 0.8. Every set is embedded as 128 min-hashed tokens. A run splits all texts
by a few sampled tokens: texts that share a sampled token meet in a bucket, and
buckets that are still large are split again by further tokens sampled for that
path. Small buckets are compared by brute force. Runs are repeated until a pair at
the threshold is found with the target recall. An exact comparison of the word
5-grams follows inside each group of candidates.

Texts that are equal are compared once and counted as often as they occur. Large
groups of near copies stay large however they are split; they are compared block
against block in separate tasks, and only counts and spanning links leave a task,
never the pairs.

NULL and empty texts, and texts without a letter or digit, have no 5-grams and no
links. A text of one to four words has one shingle of all its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.graphs import connected_groups, smallest_linked, whole_groups
from tickerlens.llm.words import find_words, mix, shingles, stored, text_slices
from tickerlens.operators.joins import keyed_join

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
TOKENS = 128
DEPTH = 3
BUCKET_ROWS = 128
TOKEN_BLOCK_ROWS = 1024  # compared with as many others at once, by tokens
BLOCK_ROWS = 256  # and by whole sets

_MULTIPLIERS = np.random.default_rng(11).integers(1 << 20, 1 << 31, TOKENS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def runs_needed(similarity: float = SIMILARITY, recall: float = RECALL, depth: int = DEPTH) -> int:
    """How many runs find a pair at the threshold with probability ``recall``.

    A path samples each token with probability 1 / (similarity * TOKENS), so
    a pair at the threshold shares one sampled token on average at each level.
    """
    lost = 0.0
    for _ in range(depth):
        lost = math.exp(lost - 1)
    return math.ceil(math.log(1 - recall) / math.log(lost))


def sampled_tokens(path: np.ndarray, similarity: float) -> np.ndarray:
    """Which of the tokens each path samples, as a matrix of truth values."""
    drawn = mix(path[:, None] + np.arange(1, TOKENS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return drawn < np.uint64(int(2**64 / (similarity * TOKENS)))


def token_matrix(column: pa.Array) -> np.ndarray:
    """The min-hashed tokens of each row of a binary column."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, TOKENS)


def hash_tokens(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The min-hashed tokens of texts that each have a shingle at least."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    tokens = np.empty((len(first), TOKENS), np.uint32)
    if len(first):
        for i, multiplier in enumerate(_MULTIPLIERS):
            tokens[:, i] = np.minimum.reduceat(short * multiplier, first)
    return tokens


def _embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in text_slices(batch.column(2)):
            hashes, first = shingles(find_words(data, offsets), SHINGLE_WORDS)
            full = np.flatnonzero(np.diff(first))
            tokens = hash_tokens(hashes, first[full])
            rows = batch.slice(start, end - start).take(pa.array(full))
            packed = pa.array([row.tobytes() for row in tokens], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), packed], ["id", "copy_key", "tokens"])


def _split(similarity: float):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (path, id, tokens) to one row (path, id) for every token that the path samples."""
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                path = part.column(0).to_numpy().view(np.uint64)
                row, token = np.nonzero(sampled_tokens(path, similarity))
                value = token_matrix(part.column(2))[row, token].astype(np.uint64)
                further = mix(mix(path[row] ^ mix(token.astype(np.uint64) + np.uint64(1))) + value)
                ids = part.column(1).to_numpy()[row]
                yield pa.RecordBatch.from_arrays([pa.array(further.view(np.int64)), pa.array(ids)], ["path", "id"])

    return split


def _in_blocks(rows: DataFrame, key: str, size: str, block: int) -> DataFrame:
    """Deal the rows of each group to pairs of blocks, so that any two meet in one task.

    Adds ``task`` (one for each pair of blocks) and ``side`` (0 or 1: the
    first or second block of a pair; 2: a block that meets itself).
    """
    blocks = F.ceil(F.col(size) / block)
    own = F.pmod(F.xxhash64("id"), blocks)
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    return (
        rows.withColumn("own", own)
        .withColumn("other", other)
        .withColumn("task", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
        .withColumn("side", F.expr("CASE WHEN own = other THEN 2 WHEN own < other THEN 0 ELSE 1 END"))
        .drop("own", "other")
    )


def _meeting(sides: np.ndarray) -> np.ndarray:
    """Which rows of a task are to be compared: those of different blocks, or all if a block meets itself."""
    meet = (sides[:, None] != sides[None, :]) | (sides[:, None] == 2)
    np.fill_diagonal(meet, False)
    return meet


def _last_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, tokens) with only the last byte of each token.

    Equal tokens stay equal, so no similar texts are missed; of different
    ones, one in 256 looks equal.
    """
    for batch in batches:
        short = token_matrix(batch.column(1)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([row.tobytes() for row in short], pa.binary())], ["id", "tokens"])


def smallest_alike(tokens: np.ndarray, sides: np.ndarray, ids: np.ndarray, least: float) -> np.ndarray:
    """For each row, the smallest id that steps between rows with ``least`` equal tokens lead to.

    A row is compared only with those that no step has reached yet: where all are
    near copies, that is about one comparison a row, and never more than one for
    every two rows.
    """
    lowest, left = ids.copy(), np.argsort(ids)
    own = tokens[left]
    while len(left) > 1:
        start = ids[left[0]]
        reached, left, own = [left[0]], left[1:], own[1:]
        while reached and len(left):
            row = reached.pop()
            alike = (own == tokens[row]).sum(axis=1) >= least
            if sides[row] != 2:
                alike &= sides[left] != sides[row]
            if alike.any():
                lowest[left[alike]] = start
                reached.extend(left[alike])
                left, own = left[~alike], own[~alike]
    return lowest


def _likely_links(limit: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (task, id, side, last bytes of tokens) to links (a, b) that connect what looks similar in each task."""
        for batch, bounds in whole_groups(batches):
            ids, sides = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            tokens, found = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(-1, TOKENS), []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                lowest = smallest_alike(tokens[a:b], sides[a:b], ids[a:b], limit * TOKENS)
                keep = lowest != ids[a:b]
                found.append(np.stack([ids[a:b][keep], lowest[keep]]))
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return find


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, a text, by its set of shingle hashes."""
    for batch in batches:
        for start, end, data, offsets in text_slices(batch.column(batch.num_columns - 1)):
            hashes, first = shingles(find_words(data, offsets), SHINGLE_WORDS)
            sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            kept = batch.slice(start, end - start).columns[:-1]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sets, pa.binary())], [*batch.schema.names[:-1], "shingles"])


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    number = np.concatenate([[0], np.cumsum(values[1:] != values[:-1])])
    shared = np.bincount(number)[number] > 1  # an element of a single set is in no intersection
    owner, number = owner[shared], np.unique(number[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        a, b = np.searchsorted(number, [start, start + width])
        part = np.zeros((len(sets), min(width, int(number[-1]) + 1 - start)), np.float32)
        part[owner[a:b], number[a:b] - start] = 1
        common += part @ part.T
    return common


def _exact_links(similarity: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (task, id, side, copies, shingles) to (a, b, links): the texts that a is linked to here, b the smallest id they lead to."""
        for batch, bounds in whole_groups(batches):
            ids, sides, copies = (batch.column(i).to_numpy() for i in (1, 2, 3))
            found = []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                sets = [np.frombuffer(s.as_py(), np.uint64) for s in batch.column(4)[a:b]]
                sizes, common = np.array([len(s) for s in sets], np.float64), common_counts(sets)
                # Compared without a division, so that a similarity of exactly the threshold counts.
                linked = common * (1 + similarity) >= similarity * (sizes[:, None] + sizes[None, :]) - 1e-6
                linked &= _meeting(sides[a:b])
                lowest = smallest_linked(linked, ids[a:b])
                keep = linked.any(axis=1)
                found.append(np.stack([ids[a:b], lowest, linked @ copies[a:b]])[:, keep])
            columns = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "links"])

    return find


def similar_texts(docs: DataFrame, id_column: str, text_column: str, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """The group and number of links of every text, as (id_column, class_id, n_links).

    ``id_column`` holds unique integers. ``n_links`` counts the other rows
    whose text is at least ``similarity`` like the row's own, equal texts
    included; ``class_id`` is the smallest id that links lead to. Rows with a
    NULL id are left out. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    embedded = stored(
        texts.select("id", F.unhex(F.md5(F.encode("text", "UTF-8"))).alias("copy_key"), "text").mapInArrow(
            _embed, "id long, copy_key binary, tokens binary"
        ),
        "text-tokens",
    )
    distinct = embedded.groupBy("copy_key").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    tokens = stored(
        distinct.select("id", "copies").join(embedded.select("id", "tokens"), "id"), "distinct-text-tokens"
    )

    runs = F.sequence(F.lit(1).cast("long"), F.lit(runs_needed(similarity, recall)).cast("long"))
    level = tokens.select(F.explode(runs).alias("path"), "id", "tokens")
    buckets = None
    for depth in range(1, DEPTH + 1):
        split = stored(level.mapInArrow(_split(similarity), "path long, id long"), "paths")
        sizes = split.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        sized = stored(split.join(sizes, "path"), "buckets")
        done = sized if depth == DEPTH else sized.where(F.col("size") <= BUCKET_ROWS)
        buckets = done if buckets is None else buckets.union(done)
        level = sized.where(F.col("size") > BUCKET_ROWS).join(tokens, "id").select("path", "id", "tokens")

    # Three standard deviations below the threshold, as tokens only estimate the similarity.
    limit = similarity - 3 * math.sqrt(similarity * (1 - similarity) / TOKENS)
    likely = (
        _in_blocks(buckets, "path", "size", TOKEN_BLOCK_ROWS)
        .join(tokens.select("id", "tokens").mapInArrow(_last_bytes, "id long, tokens binary"), "id")
        .select("task", "id", "side", "tokens")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(_likely_links(limit), "a long, b long")
    )
    groups = connected_groups(likely)

    sized = groups.join(groups.groupBy("group_id").agg(F.count("*").alias("size")), "group_id")
    members = stored(sized.join(tokens.select("id", "copies"), "id"), "candidates")
    members = keyed_join(texts, members, ["id"])  # where candidates are few, texts aren't shuffled
    sets = members.select("id", "group_id", "size", "copies", "text").mapInArrow(
        _shingle_sets, "id long, group_id long, size long, copies long, shingles binary"
    )
    links = stored(
        _in_blocks(sets, "group_id", "size", BLOCK_ROWS)
        .select("task", "id", "side", "copies", "shingles")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(_exact_links(similarity), "a long, b long, links long"),
        "links",
    )
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    classes = (
        distinct.join(counts, "id", "left")
        .join(connected_groups(links), "id", "left")
        .select("copy_key", F.coalesce("group_id", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    found = embedded.select("id", "copy_key").join(classes, "copy_key")
    return (
        texts.select("id")
        .join(found, "id", "left")
        .select(F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of similar documents that each document is in, and how many it is similar to."""
    return similar_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text")
