"""Byte-level BPE against an independent encoder, and exact round trips."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tickerlens.llm.byte_bpe import _VALUES, VOCABULARY_FILE, ByteBPE, decode_tokens, encode_texts, read_ranks
from tickerlens.llm.words import hash_spans, text_slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def entries():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def test_tokens_equal_the_other_encoder(entries):
    bpe = ByteBPE(entries)
    other = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    rng = random.Random(4)
    parts = [*" '  strevmld\n\t a1é!.中\x85²٣😀-", "'re", "'s", "<|endoftext|>", " the", "  "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(5000)] + ["", "a" * 50_000, " " * 9]
    for start, end, data, offsets in text_slices(pa.array(texts)):
        ids, first = bpe.encode(data, offsets)
        for i in range(start, end):
            own = ids[first[i - start] : first[i - start + 1]]
            assert own.tolist() == other.encode_ordinary(texts[i])
            assert bpe.decode(own) == texts[i].encode()


def test_words_with_equal_hashes_keep_their_own_tokens(entries):
    a, b = "a", "b"
    for _ in range(11):  # of such words, any polynomial hash of 64 bits is equal
        a, b = a + b, b + a
    data, offsets = np.frombuffer((a + b).encode(), np.uint8), np.array([0, len(a), len(a) + len(b)])
    keys = hash_spans(data, offsets[:-1], offsets[1:], _VALUES)
    assert keys[0] == keys[1]
    bpe = ByteBPE(entries)
    for _ in range(2):
        ids, first = bpe.encode(data, offsets)
        assert bpe.decode(ids[: first[1]]) == a.encode() and bpe.decode(ids[first[1] :]) == b.encode()


def test_columns_round_trip(spark, entries):
    docs = spark.createDataFrame([(1, "It's new.", 7), (2, None, 8), (2, "", 9)], "id int, text string, n_tokens int")
    rows = decode_tokens(encode_texts(docs, entries), entries).orderBy("id", "text").collect()
    assert [bytes(r["decoded"]).decode() for r in rows] == ["It's new.", "", ""]
    assert [r["n_tokens"] for r in rows] == [len(np.frombuffer(r["token_ids"], np.uint32)) for r in rows]
    assert encode_texts(docs.limit(0), entries).count() == 0
