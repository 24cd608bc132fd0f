"""Document fingerprints: bottom-k sketches of word shingle hashes.

A fingerprint holds the ``k`` smallest distinct hashes of a text's runs of five
words, as hexadecimal text in ascending order. Equal texts have equal
fingerprints, the fingerprint of a text in several parts is the merge of the
parts' fingerprints, and two fingerprints estimate resemblance, containment and
the number of distinct shingles without the texts.

NULL and empty texts, and texts without a letter or digit, have the empty
fingerprint, which resembles only itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickerlens.llm.words import find_words, shingles, text_slices

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
HASH_BYTES = 6  # 48 of a hash's 64 bits are kept: enough for 10^7 shingles a text


def encode_sketch(hashes: np.ndarray, k: int = SKETCH_SIZE) -> str:
    """The fingerprint of a set of 64-bit hashes."""
    top = np.unique(hashes >> np.uint64(64 - 8 * HASH_BYTES))[:k]
    return top.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - HASH_BYTES :].tobytes().hex()


def decode_sketch(fingerprint: str) -> np.ndarray:
    """The hashes in a fingerprint, ascending."""
    packed = np.frombuffer(bytes.fromhex(fingerprint), np.uint8).reshape(-1, HASH_BYTES)
    wide = np.zeros((len(packed), 8), np.uint8)
    wide[:, 8 - HASH_BYTES :] = packed
    return wide.view(">u8").ravel().astype(np.uint64)


def merge_sketches(fingerprints: list[str], k: int = SKETCH_SIZE) -> str:
    """The fingerprint of all shingles that any of the fingerprints stands for."""
    hashes = np.concatenate([decode_sketch(f) for f in fingerprints] or [np.zeros(0, np.uint64)])
    return encode_sketch(hashes << np.uint64(64 - 8 * HASH_BYTES), k)


def distinct_shingles(fingerprint: str, k: int = SKETCH_SIZE) -> float:
    """The estimated number of distinct shingles; exact below ``k``."""
    hashes = decode_sketch(fingerprint)
    if len(hashes) < k:
        return float(len(hashes))
    return (k - 1) * 2.0 ** (8 * HASH_BYTES) / (float(hashes[-1]) + 1)


def resemblance(left: str, right: str, k: int = SKETCH_SIZE) -> float:
    """The estimated share of shingles that two texts have in common (Jaccard)."""
    if left == right:
        return 1.0
    a, b = decode_sketch(left), decode_sketch(right)
    both = np.union1d(a, b)[:k]
    return float(np.isin(both, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean())


def containment(part: str, whole: str, k: int = SKETCH_SIZE) -> float:
    """The estimated share of ``part``'s shingles that stand in ``whole`` too."""
    size = distinct_shingles(part, k)
    if not size:
        return 1.0
    common = resemblance(part, whole, k) * distinct_shingles(merge_sketches([part, whole], k), k)
    return min(1.0, common / size)


def sketch_texts(texts: pa.Array, k: int = SKETCH_SIZE) -> list[str]:
    """The fingerprint of every text of an Arrow column."""
    found = []
    for _, _, data, offsets in text_slices(texts):
        hashes, first = shingles(find_words(data, offsets), SHINGLE_WORDS)
        found += [encode_sketch(hashes[a:b], k) for a, b in zip(first[:-1], first[1:], strict=True)]
    return found


def with_fingerprints(docs: DataFrame, columns: dict[str, str], k: int = SKETCH_SIZE) -> DataFrame:
    """``docs`` with the fingerprint of each text column in ``columns`` instead of the text.

    ``columns`` maps a text column to its fingerprint's name. Other columns
    are kept as they are; one that already has such a name is replaced.
    """
    kept = [c for c in docs.columns if c not in columns and c not in columns.values()]
    schema = StructType(
        [docs.schema[c] for c in kept] + [StructField(name, StringType()) for name in columns.values()]
    )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [pa.array(sketch_texts(batch.column(c), k), pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + new, [*kept, *columns.values()])

    return docs.select(*kept, *columns).mapInArrow(add, schema)


def with_resemblance(pairs: DataFrame, columns: dict[str, tuple[str, str]], k: int = SKETCH_SIZE) -> DataFrame:
    """``pairs`` with the resemblance of two fingerprint columns under each name in ``columns``."""

    @F.pandas_udf("double")
    def likeness(left, right):
        return left.combine(right, lambda a, b: resemblance(a or "", b or "", k))

    return pairs.withColumns({name: likeness(a, b) for name, (a, b) in columns.items()})


def merged_fingerprints(sketches: DataFrame, key: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One fingerprint per value of ``key``, for all rows that carry it.

    Every task merges what it holds first, so a key with most of the rows
    sends one row per task. NULL keys form one group.
    """
    schema = StructType([sketches.schema[key], StructField("fingerprint", StringType()), StructField("texts", LongType())])

    def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict = {}
        for batch in batches:
            groups: dict = {}
            for value, sketch in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                groups.setdefault(value, []).append(sketch or "")
            for value, found in groups.items():
                before, texts = merged.get(value, ("", 0))
                merged[value] = merge_sketches([before, *found], k), texts + len(found)
        yield pa.RecordBatch.from_pydict(
            {key: list(merged), "fingerprint": [m[0] for m in merged.values()], "texts": [m[1] for m in merged.values()]},
            schema=pa.schema([(key, arrow_type), ("fingerprint", pa.string()), ("texts", pa.int64())]),
        )

    def final(table: pa.Table) -> pa.Table:
        merged = merge_sketches(table.column("fingerprint").to_pylist(), k)
        return pa.table(
            {key: table.column(key)[:1], "fingerprint": [merged], "texts": [sum(table.column("texts").to_pylist())]},
        )

    from pyspark.sql.pandas.types import to_arrow_type

    arrow_type = to_arrow_type(sketches.schema[key].dataType)
    partial = sketches.select(key, "fingerprint").mapInArrow(by_task, schema)
    return partial.groupBy(key).applyInArrow(final, schema)
