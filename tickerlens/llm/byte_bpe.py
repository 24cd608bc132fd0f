"""Byte-level BPE encoding and decoding of whole texts with a given vocabulary.

Texts are cut into pre-tokens, which are encoded separately. A minimal perfect
hash over the vocabulary resolves every pre-token that is itself a vocabulary
entry, which its bytes confirm; the others are merged pair by pair, lowest rank first, with a heap over
their linked bytes. Decoding gives back the exact bytes.

NULL and empty texts have no tokens. Special tokens are never produced: their
strings are ordinary text.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tickerlens.llm.words import hash_spans, mix, text_slices

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
MERGED_KEPT = 300_000
NO_RANK = 1 << 40
OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")  # after an apostrophe


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary entries in rank order, from lines of a base64 entry and its rank."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(entry) for entry, rank in map(bytes.split, lines)}
    return [ranked[rank] for rank in range(len(ranked))]


def joined_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all spans, one span after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def same_bytes(data: np.ndarray, starts: np.ndarray, others: np.ndarray, other_starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether each span of ``data`` has the same bytes as its span of ``others``; no span is empty."""
    if not len(lengths):
        return np.zeros(0, bool)
    equal = data[joined_spans(starts, lengths)] == others[joined_spans(other_starts, lengths)]
    return np.logical_and.reduceat(equal, np.cumsum(lengths) - lengths)


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys: n keys, n slots, one probe."""

    def __init__(self, keys: np.ndarray):
        size = len(keys)
        self.shifts = np.zeros(size // 4 + 1, np.int64)
        home = (keys % np.uint64(len(self.shifts))).astype(np.int64)
        order = np.argsort(home, kind="stable")
        bounds = np.searchsorted(home[order], np.arange(len(self.shifts) + 1))
        taken = np.zeros(size, bool)
        self.rows = np.zeros(size, np.int64)  # slot -> position of its key
        sizes = np.diff(bounds)
        for bucket in np.argsort(-sizes, kind="stable"):
            rows = order[bounds[bucket] : bounds[bucket + 1]]
            if len(rows) < 2:
                break
            shifts = np.arange(1, 129)
            while True:
                slots = np.sort(self._shifted(keys[rows], shifts[:, None], size), axis=1)
                fits = ~taken[slots].any(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
                if fits.any():
                    break
                shifts += len(shifts)
            shift = shifts[np.argmax(fits)]
            slots = self._shifted(keys[rows], shift, size)
            self.shifts[bucket], taken[slots], self.rows[slots] = shift, True, rows
        # A bucket with a single key names its slot itself, as a negative number.
        single = np.flatnonzero(sizes == 1)
        free = np.flatnonzero(~taken)
        self.shifts[single] = -free - 1
        self.rows[free] = order[bounds[single]]
        self.keys = keys[self.rows]

    @staticmethod
    def _shifted(keys: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
        return (mix(keys + np.asarray(shifts).astype(np.uint64)) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1 where it isn't one of the hashed keys."""
        shifts = self.shifts[(keys % np.uint64(len(self.shifts))).astype(np.int64)]
        slots = np.where(shifts < 0, -shifts - 1, self._shifted(keys, np.maximum(shifts, 0), len(self.keys)))
        return np.where(self.keys[slots] == keys, self.rows[slots], -1)


def character_classes() -> np.ndarray:
    """For every code point whether it is a letter, a number, white space or something else."""
    points = np.arange(0x110000, dtype=np.uint32)
    points[0xD800:0xE000] = 0
    text = points.tobytes().decode("utf-32-le")
    classes = np.full(len(points), OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for found in regex.finditer(pattern, text):
            classes[found.start() : found.end()] = kind
    return classes


class ByteBPE:
    """Encoder and decoder for a vocabulary given as its entries in rank order."""

    def __init__(self, entries: list[bytes]):
        self.ranks = {entry: rank for rank, entry in enumerate(entries)}
        self.lengths = np.array([len(e) for e in entries], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.pool = np.frombuffer(b"".join(entries), np.uint8)
        self.known = PerfectHash(hash_spans(self.pool, self.starts, self.starts + self.lengths, _VALUES))
        self.classes = character_classes()
        self.pairs = np.full(1 << 16, NO_RANK, np.int64)
        for entry, rank in self.ranks.items():
            if len(entry) == 2:
                self.pairs[entry[0] * 256 + entry[1]] = rank
        self.merged: dict[bytes, list[int]] = {}  # tokens of pre-tokens met before

    def pretokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The byte positions where pre-tokens start.

        A pre-token is a run of letters, of numbers or of other visible
        characters, with the single space before it; a contraction such as
        ``'s``; or white space, of which the last character stays apart when
        something visible follows.
        """
        places = np.flatnonzero((data & 0xC0) != 0x80)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        size = len(points)
        kinds = self.classes[points]
        text_start = np.zeros(size + 1, bool)
        text_start[np.searchsorted(places, offsets)] = True
        text_start[size] = True
        run_start = text_start[:-1].copy()
        run_start[1:] |= kinds[1:] != kinds[:-1]
        space = kinds == SPACE
        after_blank = np.zeros(size, bool)
        after_blank[1:] = (points[:-1] == 0x20) & ~text_start[1:-1]
        starts = run_start & (space | ~after_blank)
        # The last white space before something visible.
        starts[:-1] |= space[:-1] & ~space[1:] & ~text_start[1:-1]
        self._contract(points, kinds, starts, text_start)
        return places[starts]

    @staticmethod
    def _contract(points: np.ndarray, kinds: np.ndarray, starts: np.ndarray, text_start: np.ndarray) -> None:
        quotes = np.flatnonzero(starts & (points == ord("'")))
        padded = np.concatenate([points, np.zeros(3, np.uint32)])
        ends = np.concatenate([text_start, np.ones(3, bool)])
        for letters in CONTRACTIONS:
            match = np.ones(len(quotes), bool)
            for step, letter in enumerate(letters, 1):
                match &= (padded[quotes + step] == ord(letter)) & ~ends[quotes + step]
            found = quotes[match]
            starts[found + 1] = False
            after = found + len(letters) + 1
            after = after[after < len(points)]
            # What follows starts a pre-token even inside a run of letters.
            starts[after] = True

    def merge(self, piece: bytes, pairs: list[int]) -> list[int]:
        """The tokens of a pre-token: neighbours are merged, lowest rank first, then leftmost.

        ``pairs`` has the rank of every two neighbouring bytes, or NO_RANK.
        """
        get, size = self.ranks.get, len(piece)
        end = list(range(1, size + 1))  # of the part that starts here
        before = list(range(-1, size))
        heap = [rank * size + i for i, rank in enumerate(pairs) if rank < NO_RANK]
        heapq.heapify(heap)
        while heap:
            rank, left = divmod(heapq.heappop(heap), size)
            if pairs[left] != rank:  # one of the two has been merged with another since
                continue
            middle = end[left]
            stop = end[left] = end[middle]
            if middle < size - 1:
                pairs[middle] = NO_RANK
            pairs[left] = NO_RANK
            if stop < size:
                before[stop] = left
                pairs[left] = rank = get(piece[left : end[stop]], NO_RANK)
                if rank < NO_RANK:
                    heapq.heappush(heap, rank * size + left)
            if left:
                previous = before[left]
                pairs[previous] = rank = get(piece[previous:stop], NO_RANK)
                if rank < NO_RANK:
                    heapq.heappush(heap, rank * size + previous)
        found, at = [], 0
        while at < size:
            found.append(self.ranks[piece[at : end[at]]])
            at = end[at]
        return found

    def _merge_all(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[list[int]]:
        if len(self.merged) > MERGED_KEPT:
            self.merged.clear()
        text = data.tobytes()
        pieces = [text[start:end] for start, end in zip(starts.tolist(), ends.tolist(), strict=True)]
        found = [self.merged.get(piece) for piece in pieces]
        new = np.array([i for i, tokens in enumerate(found) if tokens is None], np.int64)
        lengths = ends[new] - starts[new] - 1
        at = joined_spans(starts[new], lengths)
        pairs = self.pairs[data[at].astype(np.int64) * 256 + data[at + 1]].tolist()
        begin = 0
        for i, length in zip(new.tolist(), lengths.tolist(), strict=True):
            found[i] = self.merged[pieces[i]] = self.merge(pieces[i], pairs[begin : begin + length])
            begin += length
        return found

    def _known(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The vocabulary entry that each pre-token is, or -1."""
        tokens = self.known.find(keys)
        hits = np.flatnonzero(tokens >= 0)
        hits = hits[self.lengths[tokens[hits]] == (ends - starts)[hits]]
        hits = hits[same_bytes(data, starts[hits], self.pool, self.starts[tokens[hits]], (ends - starts)[hits])]
        known = np.full(len(tokens), -1)
        known[hits] = tokens[hits]
        return known

    @staticmethod
    def _kinds(keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One of each different pre-token, and which of them every pre-token equals.

        Those with the same hash but other bytes each count as different.
        """
        _, first, kind = np.unique(keys, return_index=True, return_inverse=True)
        lengths = ends - starts
        equal = lengths == lengths[first[kind]]
        alike = np.flatnonzero(equal)
        equal[alike] = same_bytes(data, starts[alike], data, starts[first[kind[alike]]], lengths[alike])
        other = np.flatnonzero(~equal)
        kind[other] = len(first) + np.arange(len(other))
        return np.append(first, other), kind

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of texts that lie one after another, and every text's first token."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts = self.pretokens(data, offsets)
        ends = np.append(starts[1:], len(data))
        keys = hash_spans(data, starts, ends, _VALUES)
        tokens = self._known(keys, data, starts, ends)
        missed = np.flatnonzero(tokens < 0)
        first, kind = self._kinds(keys[missed], data, starts[missed], ends[missed])
        merged = self._merge_all(data, starts[missed[first]], ends[missed[first]])
        lengths = np.array([len(m) for m in merged], np.int64)
        counts = np.ones(len(starts), np.int64)
        counts[missed] = lengths[kind]
        at = np.cumsum(counts) - counts
        ids = np.empty(int(counts.sum()), np.uint32)
        ids[at[tokens >= 0]] = tokens[tokens >= 0]
        pool = np.array([t for m in merged for t in m], np.uint32)
        ids[joined_spans(at[missed], counts[missed])] = pool[joined_spans((np.cumsum(lengths) - lengths)[kind], lengths[kind])]
        return ids, np.append(at, len(ids))[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for."""
        return self.pool[joined_spans(self.starts[ids], self.lengths[ids])].tobytes()


def _with_columns(df: DataFrame, source: str, fields: list[StructField], make) -> DataFrame:
    """``df`` with columns made from ``source`` by ``make(column)``, which yields them for a run of rows at a time."""
    names = [f.name for f in fields]
    kept = [c for c in df.columns if c not in names]
    schema = StructType([df.schema[c] for c in kept] + fields)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, columns in make(batch.column(kept.index(source))):
                rows = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*rows.columns, *columns], [*kept, *names])

    return df.select(*kept).mapInArrow(add, schema)


def encode_texts(docs: DataFrame, entries: list[bytes], text_column: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, little-endian unsigned 32-bit numbers, and ``n_tokens``.

    Columns of these names are replaced.
    """
    bpe = ByteBPE(entries)

    def encode(texts: pa.Array):
        for start, end, data, offsets in text_slices(texts):
            ids, first = bpe.encode(data, offsets)
            packed = [ids[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield start, end, [pa.array(packed, pa.binary()), pa.array(np.diff(first))]

    return _with_columns(docs, text_column, [StructField("token_ids", BinaryType()), StructField("n_tokens", LongType())], encode)


def decode_tokens(encoded: DataFrame, entries: list[bytes]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``token_ids`` stand for; NULL counts as no tokens."""
    bpe = ByteBPE(entries)

    def decode(column: pa.Array):
        for start in range(0, len(column), 500):
            part = column[start : start + 500]
            texts = [bpe.decode(np.frombuffer(ids.as_py() or b"", np.uint32)) for ids in part]
            yield start, start + len(part), [pa.array(texts, pa.binary())]

    return _with_columns(encoded, "token_ids", [StructField("decoded", BinaryType())], decode)


def token_digests(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of all documents' tokens and of the texts decoded from them."""
    entries = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    tokens = encode_texts(docs, entries).drop("text")
    return decode_tokens(tokens, entries).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
