"""Token ids against the reference tokenizer library, and exact round trips."""

from __future__ import annotations

import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from tagflow.llm import byte_bpe

from .test_operators import made_up_text


def made_up_ranks() -> dict[bytes, int]:
    """All single bytes, and merges of frequent neighbours of a made-up text, in order of rank."""
    ranks = {bytes([b]): b for b in range(256)}
    words = [[bytes([b]) for b in word.encode()] for word in made_up_text(3, 400).replace(" ", "| ").split("|")]
    while len(ranks) < 700:
        counts: dict[bytes, int] = {}
        for word in words:
            for pair in zip(word, word[1:]):
                counts[b"".join(pair)] = counts.get(b"".join(pair), 0) + 1
        if not counts:
            break
        merged = max(counts, key=lambda pair: (counts[pair], pair))
        ranks.setdefault(merged, len(ranks))
        for word in words:
            for i in range(len(word) - 2, -1, -1):
                if i + 1 < len(word) and word[i] + word[i + 1] == merged:
                    word[i : i + 2] = [merged]
    return ranks


@pytest.fixture(scope="module")
def ranks():
    return made_up_ranks()


def odd_texts() -> list[str | None]:
    """Made-up texts: missing, empty, long runs, many scripts, newer letters, controls and repeats."""
    rng = random.Random(5)
    ranges = ((32, 127), (0xA0, 0xD7FF), (0xE000, 0xFFFF), (0x10000, 0x3FFFF))
    mixed = "".join(chr(rng.randrange(*rng.choice(ranges))) for _ in range(5000))
    return [
        None, "", " ", "\n\n  x ", "it's WE'LL don't", "a" * 3000, "lake12 lake12", "größe größe", "\x00\x1c\x85 q",
        "՘a \U000323b0 x", "\U00011de0١ ½", mixed, made_up_text(6, 30_000), made_up_text(7, 50), made_up_text(7, 50),
    ]


def test_ids_and_round_trip(spark, ranks):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "id long, text string, token_ids string, Decoded int")
    words = byte_bpe.vocabulary(ranks)
    encoded = byte_bpe.encode(docs, words)
    assert encoded.columns == ["id", "text", "token_ids", "Decoded", "token_ids_"]
    decoded = byte_bpe.decode(encoded, words, ids_col="token_ids_")
    assert decoded.columns[-1] == "decoded_"
    library = tiktoken.Encoding("made-up", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = decoded.collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.id] or ""
        ids = [int.from_bytes(row.token_ids_[i : i + 4], "little") for i in range(0, len(row.token_ids_), 4)]
        assert ids == library.encode_ordinary(text)
        assert bytes(row.decoded_) == text.encode()


def test_missing_and_unknown_ids_decode_to_nothing(spark, ranks):
    packed = spark.createDataFrame([(1, None), (2, b""), (3, (10**6).to_bytes(4, "little") + (65).to_bytes(4, "little"))], "id int, token_ids binary")
    found = byte_bpe.decode(packed, byte_bpe.vocabulary(ranks)).select("id", F.col("decoded").cast("string")).collect()
    assert {tuple(r) for r in found} == {(1, ""), (2, ""), (3, "A")}


def test_empty_table(spark, ranks):
    words = byte_bpe.vocabulary(ranks)
    docs = spark.createDataFrame([], "id long, text string")
    assert byte_bpe.decode(byte_bpe.encode(docs, words), words).collect() == []


def test_perfect_hash_numbers_every_token_once(ranks):
    words = byte_bpe.vocabulary(ranks)
    assert sorted(words.tokens()) == sorted(ranks) and dict(zip(words.tokens(), words.ids.tolist())) == ranks
    whole = byte_bpe.whole_tokens(words, words.data, words.starts[:-1], words.starts[1:])
    assert whole.tolist() == list(range(len(ranks)))
