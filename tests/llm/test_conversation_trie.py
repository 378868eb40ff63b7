"""Tries of small made-up conversations, cut into many shards."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tagflow.llm import conversation_trie as trie


def nodes_of(conversations: dict[int, list[str]]) -> set[tuple]:
    """Every node by looking at all conversations again."""
    found, prefixes = set(), {tuple(turns[:d]) for turns in conversations.values() for d in range(len(turns) + 1)}
    starting = {p: [c for c in sorted(conversations) if tuple(conversations[c][: len(p)]) == p] for p in prefixes}
    for p in prefixes:
        below = [q for q in prefixes if q[: len(p)] == p]
        leaves = sum(not any(len(r) == len(q) + 1 and r[: len(q)] == q for r in prefixes) for q in below)
        saved = sum((len(starting[q]) - 1) * len(q[-1].split()) for q in below if q)
        ends = ",".join(str(c) for c in starting[p] if len(conversations[c]) == len(p))
        children = sum(len(q) == len(p) + 1 for q in below)
        parent = starting[p[:-1]][0] if p else None
        found.add((starting[p][0], len(p), parent, len(starting[p]), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def made_up(seed: int, n: int) -> dict[int, list[str]]:
    """Conversations of few different turns, a third of them the same."""
    rng = random.Random(seed)
    return {i * 7 - 20: ["hello there"] * 2 if i % 3 == 0 else [rng.choice(["yes", "no no", "why is that", ""]) for _ in range(rng.randrange(5))] for i in range(n)}


def frame(spark, conversations):
    rows = [(c, i, "user", t, "x") for c, turns in conversations.items() for i, t in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")


def test_trie_matches_all_prefixes(spark):
    conversations = {c: turns for c, turns in made_up(1, 300).items() if turns}
    found = [tuple(r) for r in trie.conversation_trie(trie.turn_sequences(frame(spark, conversations))).collect()]
    assert len(found) == len(set(found)) and set(found) == nodes_of(conversations)


@pytest.mark.parametrize("shard, piece", [(1, 2), (7, 1), (50, 3), (10_000, 2_000)])
def test_shards_of_any_size_merge_to_one_trie(monkeypatch, shard, piece):
    import pyarrow as pa

    monkeypatch.setattr(trie, "SHARD", shard)
    monkeypatch.setattr(trie, "PIECE", piece)
    conversations = made_up(2, 150)  # some without turns
    turn = lambda t: {"digest": hashlib.sha256(t.encode()).digest()[:16], "words": len(t.split())}
    rows = sorted(([[turn(t) for t in turns], c] for c, turns in conversations.items()), key=lambda r: ([t["digest"] for t in r[0]], r[1]))
    kind = pa.list_(pa.struct([("digest", pa.binary()), ("words", pa.int64())]))
    batches = []
    for part, ids in enumerate(np.array_split(np.arange(len(rows)), 4)):
        columns = [pa.array([part] * len(ids)), pa.array([rows[i][1] for i in ids]), pa.array([rows[i][0] for i in ids], kind)]
        batch = pa.RecordBatch.from_arrays(columns, names=["part", "conv_id", "turns"])
        batches += trie._shards(iter([batch.slice(0, 11), batch.slice(11)]))
    nodes = [r for b in batches for r in b.to_pylist()]
    boundary = sorted((r for r in nodes if r["key"] is not None), key=lambda r: (-r["depth"], r["key"], r["part"], r["place"]))
    names = [field.split()[0] for field in trie.NODE.split(", ")]
    merged = [r for b in trie._merged(iter([trie._record_batch([tuple(r[n] for n in names) for r in boundary], trie.NODE)])) for r in b.to_pylist()]
    lowest = {r["key"]: r["conv_id"] for r in merged}
    found = [(r["conv_id"], r["depth"], lowest.get(r["parent_key"]), r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"], r["ends_sha256"]) for r in merged]
    for r in nodes:
        if r["key"] is None:
            parent = r["parent_conv_id"] if r["parent_key"] is None else lowest[r["parent_key"]]
            found.append((r["conv_id"], r["depth"], parent, r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"], r["ends"]))
    assert len(found) == len(set(found)) and set(found) == nodes_of(conversations)


def test_odd_turns(spark):
    rows = [(1, None, None, "first"), (1, 0, "", "b"), (1, 0, "", "b"), (2, 3, "", "first"), (3, 1, "user", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.depth): r for r in trie.conversation_trie(trie.turn_sequences(turns)).collect()}
    assert set(found) == {(1, 0), (1, 1), (1, 2), (1, 3), (3, 1)}
    assert found[1, 1].n_convs == 2 and found[1, 0].saved_tokens == 1 and found[1, 0].n_leaves == 2
    assert trie.conversation_trie(trie.turn_sequences(turns.limit(0))).collect() == []
