"""The prefix trie against a plain version that writes every rebuilt conversation out."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from lifebook.llm import prefix_trie as P

BASE, HEAD = "conv_id - conv_id % 5", "crc32(string(conv_id)) % 9"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def plain(rows: list[tuple]) -> list[tuple]:
    """The same columns from (conv_id, turn, role, text)."""
    own: dict[int, list] = {}
    for c, turn, role, text in rows:
        if c is not None:
            own.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in own.items()}
    members: dict[tuple, list[int]] = {}
    whole = {}
    for c, turns in own.items():
        h = crc32(str(c).encode()) % 9
        whole[c] = tuple(own.get(c - c % 5, [])[:h] + turns[h:])
        for d in range(len(whole[c]) + 1):
            members.setdefault(whole[c][:d], []).append(c)
    out = []
    for node, convs in members.items():
        below = {n: cs for n, cs in members.items() if n[:len(node)] == node}
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(cs) - 1) * len(n[-1][1].encode()) for n, cs in below.items() if n)
        ends = ",".join(map(str, sorted(c for c in convs if whole[c] == node)))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
                    saved, sha256(ends.encode()).hexdigest()))
    return sorted(out)


def found(turns) -> list[tuple]:
    return sorted(tuple(r[c] for c in COLUMNS) for r in P.build(turns, BASE, HEAD).collect())


def test_equals_writing_all_out(spark, odd_dir):
    turns = spark.read.parquet(f"{odd_dir}/conversations.parquet")
    want = plain([tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()])
    assert found(turns.withColumn("depth", F.lit(1))) == want


def test_long_and_equal_conversations(spark, monkeypatch):
    # Invented chats: one far longer than the rest, copies of it, gaps in the ids, odd rows.
    rows = [(c, i, "user" if i % 2 else "bot", f"é{i * i % 7}") for c, n in [(5, 400), (6, 400), (7, 398), (11, 3), (12, 12), (20, 1)] for i in range(n)]
    rows += [(5, 0, "user", None), (8, None, None, None), (8, None, None, None), (None, 1, "user", "x"), (9, 1, "user", "long " * 20_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7)
    assert found(turns) == plain(rows)
    # The same if numbers clash at first and other constants are needed.
    real, tries = P._clashes, []
    monkeypatch.setattr(P, "_clashes", lambda *a: real(*a) or not tries.append(a[2]) and len(tries) < 2)
    assert found(turns) == plain(rows) and tries == [0, 1]


def test_one_number_for_two_turns_is_noticed(spark, monkeypatch):
    monkeypatch.setattr(P, "turn_numbers", lambda attempt: [(F.length("text") % 3 + 1).cast("long").alias(f"t{k}") for k in range(3)])
    turns = spark.createDataFrame([(1, 1, "user", "ab"), (2, 1, "user", "cd")], "conv_id long, turn long, role string, text string")
    nodes = spark.createDataFrame([(1, 1, 1, 1, 1, 1)], ", ".join(f"{w} int, _{w} int" for w in P.TERMS))
    assert P._clashes(turns, nodes, 0)
    assert not P._clashes(turns.limit(1), nodes, 0)


@pytest.mark.parametrize("rows", [[], [(3, 1, None, None)]])
def test_few_turns(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert found(turns) == plain(rows)
