"""Language-model scores by deleted interpolation of word n-grams.

A word's probability is a mix of maximum-likelihood estimates: of the word after the
word before it, of the word alone, and of any word at all. How much each counts
depends on how often the context, the word before, was seen: contexts are put into
buckets by frequency, and every bucket has its own weights; after a context that was
never seen, only the last two estimates count. The weights are learned by
expectation-maximisation on held-out counts: each training token is judged by the
counts that remain when the token itself is deleted.

Counts cover the whole corpus and are never held in one place. Texts are packed into
blocks of a few megabytes. Each block asks for the counts of its distinct n-grams
once, sorted and cut into shards by hash; one task adds up each shard over all blocks
and answers every block in the order in which it asked. A frequent n-gram so costs one
entry a block, and no task grows with the corpus.

A NULL or empty text has a single token, its end. Words are what stands between ASCII
white space, with A-Z in lower case.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.graphs import whole_groups
from tickerlens.llm.labelled import fold
from tickerlens.llm.words import VISIBLE, find_words, mix, stored, text_slices

FOLDS, HELD_OUT_FOLD = 7, 2
BLOCK_BYTES = 8 << 20
BUCKETS = 13  # of contexts: those never seen, then by the power of 4 of their frequency
UNSEEN = 0
STEPS = 8  # of a probability, for each factor of e, in the held-out counts
END = np.uint64(0x5EED0F7E87)  # stands for the end of a text
BEGIN = np.uint64(0x5EED0F7E88)
PAIR_BITS = 48  # kept of a word pair's hash


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed planes of bytes, so that small ones take little room."""
    return zlib.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """The numbers given to ``pack``."""
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(packed), np.uint8).reshape(8, -1).T).view("<u8").ravel()


class Block:
    """The tokens of a block's texts, with its distinct words and word pairs in ascending order."""

    def __init__(self, texts: pa.Array, training: np.ndarray):
        words, sizes = [], []
        for _, _, data, offsets in text_slices(texts):
            found = find_words(data, offsets, VISIBLE)
            counts = np.diff(found.first)
            words.append(np.insert(found.hashes, found.first[1:], END))
            sizes.append(counts + 1)
        tokens, sizes = np.concatenate(words), np.concatenate(sizes)
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        before = np.concatenate([[BEGIN], tokens[:-1]])
        before[self.first[:-1]] = BEGIN
        pairs = mix(before * np.uint64(3) + tokens) >> np.uint64(64 - PAIR_BITS)
        self.training = np.repeat(training, sizes)
        # The beginning of texts is asked for as a context, though it is no token.
        self.words, index = np.unique(np.append(tokens, BEGIN), return_inverse=True)
        self.word, begin = index[:-1], index[-1]
        self.context = np.concatenate([[begin], self.word[:-1]])
        self.context[self.first[:-1]] = begin
        self.pairs, self.pair = np.unique(pairs, return_inverse=True)

    def requests(self, shards: int) -> Iterator[tuple[int, int, bytes, bytes]]:
        """For words (0) and pairs (1) and each shard with keys: the keys' differences and their counts in training texts."""
        for kind, keys, index, bits in ((0, self.words, self.word, 64), (1, self.pairs, self.pair, PAIR_BITS)):
            counts = np.bincount(index[self.training], minlength=len(keys))
            places = shard_of(keys, shards, bits)
            bounds = np.concatenate([[0], np.flatnonzero(np.diff(places)) + 1, [len(keys)]])
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                yield kind, int(places[a]), pack(np.diff(keys[a:b], prepend=np.uint64(0))), pack(counts[a:b])


def shard_of(keys: np.ndarray, shards: int, bits: int) -> np.ndarray:
    """The shard of each key of ``bits`` bits; ascending keys have ascending shards."""
    return ((keys >> np.uint64(bits - 32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (part, id, training, text) to rows (block, data): compressed Arrow tables of about BLOCK_BYTES."""
    held, size, made = [], 0, 0
    codec = pa.ipc.IpcWriteOptions(compression="zstd")

    def block() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        table = pa.Table.from_batches(held).select([1, 2, 3]).combine_chunks()
        with pa.ipc.new_stream(sink, table.schema, options=codec) as writer:
            writer.write_table(table)
        number = (held[0].column(0)[0].as_py() << 32) + made
        return pa.RecordBatch.from_pydict({"block": pa.array([number]), "data": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    for batch in batches:
        for start, end, data, _ in text_slices(batch.column(3)):
            held.append(batch.slice(start, end - start))
            size += len(data)
            if size >= BLOCK_BYTES:
                yield block()
                held, size, made = [], 0, made + 1
    if held:
        yield block()


def _open(data: bytes) -> tuple[pa.Table, Block]:
    table = pa.ipc.open_stream(data).read_all().combine_chunks()
    text = table.column(2).combine_chunks()
    return table, Block(text, table.column(1).to_numpy())


def _ask(shards: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (block, data) to rows (task, block, kind, shard, keys, counts)."""
        for batch in batches:
            for number, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = list(_open(data.as_py())[1].requests(shards))
                kinds, places, keys, counts = zip(*rows, strict=True)
                yield pa.RecordBatch.from_pydict(
                    {
                        "task": pa.array([2 * shard + kind for kind, shard in zip(kinds, places, strict=True)], pa.int64()),
                        "block": pa.array([number] * len(rows), pa.int64()),
                        "keys": pa.array(keys, pa.binary()),
                        "counts": pa.array(counts, pa.binary()),
                    }
                )

    return ask


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (task, block, keys, counts) to (task, block, counts over all blocks, total, distinct).

    The first row of each task also has the tokens and distinct keys of its shard.
    """
    for batch, bounds in whole_groups(batches):
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            rows = batch.slice(a, b - a)
            keys = [np.cumsum(unpack(k.as_py()), dtype=np.uint64) for k in rows.column(2)]
            counts = np.concatenate([unpack(c.as_py()) for c in rows.column(3)]).astype(np.float64)
            distinct, index = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.bincount(index, counts, len(distinct)).astype(np.int64)
            ends = np.cumsum([len(k) for k in keys])
            answers = [pack(total[index[end - len(k) : end]]) for k, end in zip(keys, ends, strict=True)]
            first = np.arange(b - a) == 0
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    rows.column(1),
                    pa.array(answers, pa.binary()),
                    pa.array(np.where(first, total.sum(), 0)),
                    pa.array(np.where(first, (total > 0).sum(), 0)),
                ],
                ["task", "block", "counts", "total", "distinct"],
            )


def estimates(block: Block, words: np.ndarray, pairs: np.ndarray, starts: int, tokens: int, distinct: int, deleted: bool):
    """Each token's context bucket and its probability after its context, alone, and as any word.

    ``words`` and ``pairs`` are the counts that the block asked for,
    ``starts`` the number of training texts. With ``deleted``, a training
    token is taken out of the counts first. Pairs whose hashes are equal have
    one count together, so a pair counts at most as often as its context and
    its word; without that, its estimate could exceed 1.
    """
    own = (block.training & deleted).astype(np.int64)
    begin = block.words == BEGIN
    context, word = np.where(begin, starts, words)[block.context], words[block.word]
    pair = np.minimum(pairs[block.pair], np.minimum(context, word))
    seen = context - own
    bucket = np.where(seen > 0, np.minimum(np.log2(np.maximum(seen, 0) + 1).astype(np.int64) // 2 + 1, BUCKETS - 1), UNSEEN)
    after = (pair - own) / np.maximum(seen, 1)
    alone = (word - own) / max(tokens - deleted, 1)
    return bucket, np.stack([after, alone, np.full(len(after), 1 / (distinct + 1))])


def learn_weights(histogram: dict[tuple[int, int, int], int], uniform: float, rounds: int = 100) -> np.ndarray:
    """The weights of the three estimates in each bucket, by expectation-maximisation.

    ``histogram`` counts held-out tokens by bucket and the steps of their
    first two probabilities (-1: zero). Buckets without tokens share the
    weights of all. After a context never seen, no word is likelier than by
    itself, so the first estimate has no weight there.
    """
    weights = without_context(np.full((BUCKETS, 3), 1 / 3))
    if not histogram:
        return weights
    keys, counts = np.array(list(histogram)), np.array(list(histogram.values()), np.float64)
    chance = np.where(keys[:, 1:] < 0, 0, np.exp(-keys[:, 1:] / STEPS))
    chance = np.column_stack([chance, np.full(len(keys), uniform)])
    for _ in range(rounds):
        share = weights[keys[:, 0]] * chance
        share *= (counts / share.sum(axis=1))[:, None]
        by_bucket = np.stack([np.bincount(keys[:, 0], s, BUCKETS) for s in share.T], axis=1)
        prior = by_bucket.sum(axis=0) / by_bucket.sum()  # one token's worth, which also keeps every weight above 0
        weights = without_context((by_bucket + prior) / (by_bucket.sum(axis=1, keepdims=True) + 1))
    return weights


def without_context(weights: np.ndarray) -> np.ndarray:
    """The weights with those of unseen contexts shared among the estimates that need no context."""
    weights[UNSEEN, 0] = 0
    return weights / weights.sum(axis=1, keepdims=True)


def _judge(batches: Iterator[pa.RecordBatch], make) -> Iterator[pa.RecordBatch]:
    """Call ``make(table, block, word counts, pair counts)`` for rows (block, data, answers)."""
    for batch in batches:
        for row in range(batch.num_rows):
            table, block = _open(batch.column(1)[row].as_py())
            answers = sorted(batch.column(2)[row].as_py(), key=lambda a: a["task"])
            words, pairs = (
                np.concatenate([unpack(a["counts"]) for a in answers if a["task"] % 2 == kind]).astype(np.int64) for kind in (0, 1)
            )
            yield make(table, block, words, pairs)


def interpolated_scores(docs: DataFrame, training: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text with a model of the rows for which the SQL condition ``training`` holds.

    Returns the id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability under add-one smoothed single words) and
    score (log10 probability under the interpolated model). Rows with equal
    ids or texts are scored each.
    """
    rows = docs.select(
        F.spark_partition_id().cast("long").alias("part"),
        F.col(id_column).alias("id"),
        F.coalesce(F.expr(training), F.lit(False)).alias("training"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    blocks = stored(rows.mapInArrow(_pack_blocks, "block long, data binary"), "text-blocks")
    starts = docs.where(training).count()
    shards = max(1, blocks.count())
    answers = stored(
        blocks.mapInArrow(_ask(shards), "task long, block long, keys binary, counts binary")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(_answer, "task long, block long, counts binary, total long, distinct long"),
        "n-gram-counts",
    )
    tokens, distinct = (
        answers.where("task % 2 = 0").agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    )
    joined = blocks.join(
        answers.groupBy("block").agg(F.collect_list(F.struct("task", "counts")).alias("answers")), "block"
    ).select("block", "data", "answers")

    def held_out_counts(table: pa.Table, block: Block, words: np.ndarray, pairs: np.ndarray) -> pa.RecordBatch:
        bucket, chance = estimates(block, words, pairs, starts, tokens, distinct, deleted=True)
        with np.errstate(divide="ignore"):
            steps = np.where(chance[:2] > 0, np.round(-np.log(chance[:2]) * STEPS), -1).astype(np.int64)
        keys, counts = np.unique(((bucket << 24) + ((steps[0] + 1) << 12) + steps[1] + 1)[block.training], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "count"])

    histogram = joined.mapInArrow(lambda b: _judge(b, held_out_counts), "key long, count long").groupBy("key").agg(F.sum("count"))
    # At most one row for each bucket and pair of steps, however large the corpus.
    weights = learn_weights(
        {(key >> 24, (key >> 12 & 4095) - 1, (key & 4095) - 1): count for key, count in histogram.collect()}, 1 / (distinct + 1)
    )

    def scores(table: pa.Table, block: Block, words: np.ndarray, pairs: np.ndarray) -> pa.RecordBatch:
        bucket, chance = estimates(block, words, pairs, starts, tokens, distinct, deleted=False)
        first = block.first[:-1]
        known = words[block.word]
        mixed = np.log10((weights[bucket].T * chance).sum(axis=0))
        base = np.log10(known + 1) - math.log10(tokens + distinct + 1)
        columns = [
            table.column(0).combine_chunks(),
            pa.array(np.diff(block.first)),
            pa.array(np.add.reduceat((known > 0).astype(np.int64), first)),
            pa.array(np.full(len(first), tokens)),
            pa.array(np.add.reduceat(base, first)),
            pa.array(np.add.reduceat(mixed, first)),
        ]
        return pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return joined.mapInArrow(
        lambda b: _judge(b, scores),
        f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    ).withColumnRenamed("id", id_column)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from all outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = fold("doc_id", FOLDS) == HELD_OUT_FOLD
    found = interpolated_scores(docs, f"pmod(crc32(cast(cast(doc_id AS string) AS binary)), {FOLDS}) <> {HELD_OUT_FOLD}")
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
