"""Words and word shingles of whole Arrow text columns, hashed with numpy.

Texts are handled as UTF-8 bytes in slices of a few megabytes, so memory stays
flat however long a text or a batch is. Bytes outside ASCII always belong to
words, which makes the byte view agree with the code point view.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 2 << 20
_STEP = 0x9E3779B97F4A7C15 | 1
_STEP_BACK = pow(_STEP, -1, 1 << 64)
_powers = {_STEP: np.ones(1, np.uint64), _STEP_BACK: np.ones(1, np.uint64)}


class Alphabet:
    """Which bytes belong to words, and the random number each contributes to a hash.

    A-Z count as a-z.
    """

    def __init__(self, word_bytes: np.ndarray):
        self.is_word = word_bytes
        self.values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.values[ord("A") : ord("Z") + 1] = self.values[ord("a") : ord("z") + 1]


def _bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    chosen = np.zeros(256, bool)
    for low, high in ranges:
        chosen[low : high + 1] = True
    return chosen


# Letters, digits and everything outside ASCII.
LETTERS = Alphabet(_bytes_in((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)))
# Everything but ASCII white space.
VISIBLE = Alphabet(~_bytes_in((0x09, 0x0D), (0x20, 0x20)))


class Words(NamedTuple):
    """Words of some texts: a 64-bit hash and byte span each, and every text's first word.

    ``first`` has one entry more than there are texts, so text i owns the
    words ``first[i]`` to ``first[i + 1]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, so that any of their bits can be used as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; NULL counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of neighbouring texts of at most ``limit`` bytes, or of one longer text.

    Yields the first and last row (exclusive), their bytes and offsets.
    """
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def _power_table(step: int, size: int) -> np.ndarray:
    table = _powers[step]
    if len(table) < size:
        factors = np.full(max(size, SLICE_BYTES + 1), step, np.uint64)
        factors[0] = 1
        table = _powers[step] = np.multiply.accumulate(factors)
    return table[:size]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, equal wherever the same bytes stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power_table(_STEP, len(data)), out=sums[1:])
    spans = (sums[ends] - sums[starts]) * _power_table(_STEP_BACK, len(data) + 1)[starts]
    return mix(spans + (ends - starts).astype(np.uint64))


def find_words(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet = LETTERS) -> Words:
    """The words of texts that lie one after another in ``data``."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = alphabet.is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1]
    begins[cuts] |= inside[cuts]
    stops = np.zeros(len(data) + 1, bool)
    stops[1:] = inside[:-1] & ~inside[1:]
    cuts = offsets[1:][offsets[1:] > 0]
    stops[cuts] |= inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(
        hash_spans(data, starts, ends, alphabet.values), starts, ends, np.searchsorted(starts, offsets)
    )


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, with every text's first entry.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    counts = np.diff(words.first)
    last = np.repeat(words.first[1:], counts)
    at = np.arange(len(words.hashes))
    keep = (at + size <= last) | (at == np.repeat(words.first[:-1], counts))
    at, last = at[keep], last[keep]
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    for step in range(size):
        total = total * np.uint64(_STEP) + np.where(at + step < last, padded[at + step], np.uint64(0))
    return mix(total), np.searchsorted(at, words.first)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back."""
    from tickerlens.session import scratch_path

    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_PLAIN = bytes(
    b if LETTERS.is_word[b] and not 65 <= b <= 90 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)


def plain_words(text: str | None) -> str:
    """The words of a text in lower case, each between single spaces; a lone space if it has none.

    Only A-Z are lower-cased. Bytes become characters one by one, so that a
    character outside ASCII shows as several; this keeps words distinct and
    searches fast. NULL has no words.
    """
    words = (text or "").encode().translate(_PLAIN).split()
    return (b" %b " % b" ".join(words) if words else b" ").decode("latin-1")


def count_words(plain: str) -> int:
    """How many words the result of ``plain_words`` has."""
    return plain.count(" ") - 1
