"""The prefix trie of conversations that may begin with turns of other conversations.

A rebuilt conversation is the first `head` turns of another one and then its own turns after its first `head`.
None is ever written out.  A sequence of turns is known by a fingerprint that can be composed: with t(i) a number
for turn i, it is the sum of t(i) * B**i modulo three primes, so that the fingerprint of two sequences joined is
the first one's plus B**length times the second one's.  Sums over the turns as they are stored thus give the
fingerprint of every prefix of every rebuilt conversation, and prefixes with equal fingerprints are one node.

Equality is verified, not assumed: all members of a node must agree on the number of their last turn and on the
node before it, and no number may stand for two different stored turns.  If one does, all is done again with other
constants.  Each node refers to a stored turn (`turn_conv_id`, `turn_no`) that holds its last role and text.

Turns are ordered by `turn`, NULL first, then by role and text; a NULL role or text is empty.  Turns without a
conv_id belong to no conversation and are left out.  Repeated rows are turns of their own.  Other columns are
ignored.  No turns give no nodes.  Conversations are dealt out by ranges of turns, so one may hold most of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifebook.session import checkpoint_base

PRIMES = [2147483647, 2147483629, 2147483587]
SUMS, TERMS = ["q0", "q1", "q2"], ["w0", "w1", "w2"]
NODE = ["depth", *SUMS]


def bases(attempt: int) -> list[int]:
    return [1_000_003 + 7_919 * attempt, 1_299_709 + 7_907 * attempt, 15_485_863 + 7_901 * attempt]


def turn_numbers(attempt: int) -> list[Column]:
    """A number below each prime for the role and text of a turn."""
    return [(F.pmod(F.xxhash64(F.lit(3 * attempt + k), "role", "text"), F.lit(p - 1)) + 1).alias(f"t{k}") for k, p in enumerate(PRIMES)]


def powers(base: int, exponents: np.ndarray, prime: int) -> np.ndarray:
    result, square = np.ones(len(exponents), np.int64), base
    for bit in range(int(exponents.max(initial=0)).bit_length()):
        result = np.where(exponents >> bit & 1, result * square % prime, result)
        square = square * square % prime
    return result


def running_sums(turns: DataFrame, attempt: int) -> DataFrame:
    """Every turn in order with its number in the conversation (`at`, from 1), its term of the fingerprint, and sums up to it.

    Columns: conv_id, at, w0 to w2, q0 to q2, size and upto (bytes of the text, and of all texts up to it).
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, at, size, sums = TaskContext.get().partitionId(), None, 0, 0, [0, 0, 0]
        for batch in batches:
            if not batch.num_rows:
                continue
            conv, bytes_ = batch.column("conv_id").to_numpy(), batch.column("size").to_numpy()
            new = np.append(conv[0] != last, conv[1:] != conv[:-1])
            first = np.maximum.accumulate(np.where(new, np.arange(len(conv)), 0))
            going = ~np.logical_or.accumulate(new)  # rows of the conversation that the last batch ended in
            place = np.arange(len(conv)) - first + np.where(going, at, 0)
            within = lambda x, before: np.cumsum(x) - (np.cumsum(x) - x)[first] + np.where(going, before, 0)
            terms = [batch.column(f"t{k}").to_numpy() * powers(b, place, p) % p for k, (b, p) in enumerate(zip(bases(attempt), PRIMES))]
            totals = [within(w, before) % p for w, before, p in zip(terms, sums, PRIMES)]
            upto = within(bytes_, size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(conv), part)), pa.array((np.arange(len(conv)) == 0) & (last is None)), pa.array(conv),
                 pa.array(place + 1), *map(pa.array, terms), *map(pa.array, totals), pa.array(bytes_), pa.array(upto)],
                ["_part", "_top", "conv_id", "at", *TERMS, *SUMS, "size", "upto"])
            last, at, size, sums = conv[-1], int(place[-1]) + 1, int(upto[-1]), [int(q[-1]) for q in totals]

    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role")]
    placed = turns.repartitionByRange(*order, F.substring("text", 1, 100)).sortWithinPartitions(*order, "text")
    names = ", ".join(f"{c} long" for c in ["conv_id", "at", *TERMS, *SUMS, "size", "upto"])
    narrow = placed.select("conv_id", F.octet_length("text").cast("long").alias("size"), *turn_numbers(attempt))
    stored = narrow.mapInArrow(scan, f"_part long, _top boolean, {names}").checkpoint()

    # Only a conversation that a partition begins with can have turns in an earlier one: one row for each partition.
    divided = F.broadcast(stored.filter("_top").select("conv_id").distinct())
    ends = stored.join(divided, "conv_id").groupBy("conv_id", "_part").agg(
        F.max("at").alias("n"), F.max("upto").alias("upto"), F.max_by(F.struct(*SUMS), "at").alias("q"))
    before, rows = {}, []
    for r in sorted(ends.collect()):
        n, upto, sums = before.get(r.conv_id, (0, 0, [0, 0, 0]))
        scale = [pow(b, n, p) for b, p in zip(bases(attempt), PRIMES)]
        rows.append((r.conv_id, r._part, n, upto, *sums, *scale))
        before[r.conv_id] = n + r.n, upto + r.upto, [(q + s * own) % p for q, s, own, p in zip(sums, scale, r.q, PRIMES)]
    earlier = turns.sparkSession.createDataFrame(
        rows, "conv_id long, _part long, _n long, _upto long, _q0 long, _q1 long, _q2 long, _s0 long, _s1 long, _s2 long")
    joined = stored.join(F.broadcast(earlier.filter("_n > 0")), ["conv_id", "_part"], "left").fillna(0, ["_n", "_upto", "_q0", "_q1", "_q2"]).fillna(
        1, ["_s0", "_s1", "_s2"])
    return joined.select(
        "conv_id", (F.col("at") + F.col("_n")).alias("at"),
        *((F.col(f"w{k}") * F.col(f"_s{k}") % p).alias(f"w{k}") for k, p in enumerate(PRIMES)),
        *(((F.col(f"q{k}") * F.col(f"_s{k}") + F.col(f"_q{k}")) % p).alias(f"q{k}") for k, p in enumerate(PRIMES)),
        "size", (F.col("upto") + F.col("_upto")).alias("upto"))


def _times_modulo(prime: int):
    return lambda a, b: a * b % prime


def rebuilt(sums: DataFrame, base: Column, head: Column, attempt: int) -> tuple[DataFrame, DataFrame]:
    """(members, conversations) of the trie.

    A member is a conversation at one of its prefixes: conv_id, the node's `depth` and fingerprint, the last term, `upto`
    (bytes of all texts in the prefix), `size` and the stored turn.  Conversations have the fingerprint they end with.
    """
    state = F.struct(*SUMS, "upto")
    plan = sums.groupBy("conv_id").agg(F.max("at").alias("n_own"), F.max_by(state, "at").alias("last"))
    plan = plan.withColumn("base", base.cast("long")).withColumn("head", head.cast("long")).checkpoint()
    turn = [F.col("conv_id").alias("turn_conv_id"), F.col("at").alias("turn_no")]
    theirs = sums.select(F.col("conv_id").alias("base"), F.col("at").alias("depth"), *SUMS, *TERMS, "size", "upto", *turn)
    heads = plan.select("conv_id", "base", "head").join(theirs, "base").filter("depth <= head").drop("base", "head").checkpoint()
    begun = heads.groupBy("conv_id").agg(F.max("depth").alias("n_head"), F.max_by(state, "depth").alias("begin"))
    skipped = sums.filter(F.col("at") == head).select("conv_id", state.alias("skip"))
    nothing = F.struct(*(F.lit(0).cast("long").alias(c) for c in [*SUMS, "upto"]))
    known = plan.join(begun, "conv_id", "left").join(skipped, "conv_id", "left").select(
        "conv_id", "n_own", "last", "head", F.coalesce("n_head", F.lit(0)).alias("n_head"),
        F.coalesce("begin", nothing).alias("begin"), F.coalesce("skip", nothing).alias("skip"))
    # Own turns move up if the other conversation has fewer than `head`.
    for k, (b, p) in enumerate(zip(bases(attempt), PRIMES)):
        back = F.array_repeat(F.lit(pow(b, -1, p)), (F.col("head") - F.col("n_head")).cast("int"))
        known = known.withColumn(f"s{k}", F.aggregate(back, F.lit(1).cast("long"), _times_modulo(p)))
    known = known.checkpoint()

    def moved(own: str) -> list[Column]:
        """Fingerprint and bytes of the head followed by own turns, up to the state in `own`."""
        of = lambda c: F.col(f"{own}{c}")
        joined = [((F.pmod(of(f"q{k}") - F.col(f"skip.q{k}"), F.lit(p)) * F.col(f"s{k}") + F.col(f"begin.q{k}")) % p).alias(f"q{k}")
                  for k, p in enumerate(PRIMES)]
        return [*joined, (of("upto") - F.col("skip.upto") + F.col("begin.upto")).alias("upto")]

    depth = lambda at: (F.col(at) - F.col("head") + F.col("n_head")).alias("depth")
    own = sums.join(known, "conv_id").filter("at > head").select(
        "conv_id", depth("at"), *moved(""), *((F.col(f"w{k}") * F.col(f"s{k}") % p).alias(f"w{k}") for k, p in enumerate(PRIMES)), "size", *turn)
    zero = [F.lit(0).cast("long").alias(c) for c in ["depth", *SUMS, *TERMS, "size", "upto"]]
    roots = known.select("conv_id", *zero, *(F.lit(None).cast("long").alias(c) for c in ("turn_conv_id", "turn_no")))
    members = roots.unionByName(heads).unionByName(own).checkpoint()
    longer = known.filter("n_own > head").select("conv_id", depth("n_own"), *moved("last."))
    ended = longer.unionByName(known.filter("n_own <= head").select("conv_id", F.col("n_head").alias("depth"), "begin.*"))
    return members, ended


def end_digests(ended: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids in order, joined by commas.

    Ids are joined in sorted ranges first, so a node where very many end is read as a few long strings.
    """
    def changes(batch: pa.RecordBatch) -> np.ndarray:
        keys = np.stack([batch.column(c).to_numpy() for c in NODE])
        return np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                starts, ids = changes(batch), batch.column("conv_id")
                lists = pa.ListArray.from_arrays(pa.array(np.append(starts, batch.num_rows), pa.int32()), ids.cast(pa.string()))
                at = pa.array(starts)
                yield pa.RecordBatch.from_arrays([*(batch.column(c).take(at) for c in NODE), ids.take(at), pc.binary_join(lists, ",")],
                                                 [*NODE, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, hashed = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in [*NODE, "ids"])):
                if key == node:
                    hashed.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, hashed.hexdigest()))
                    node, hashed = key, sha256(ids.encode())
            yield _rows(done)
        if node:
            yield _rows([(*node, hashed.hexdigest())])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * (len(NODE) + 1)
        kinds = [pa.int64()] * len(NODE) + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*NODE, "ends_sha256"])

    names = ", ".join(f"{c} long" for c in NODE)
    ranged = ended.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    joined = ranged.mapInArrow(join, f"{names}, first long, ids string")
    return joined.repartition(*NODE).sortWithinPartitions(*NODE, "first").select(*NODE, "ids").mapInArrow(digest, f"{names}, ends_sha256 string")


def _clashes(turns: DataFrame, nodes: DataFrame, attempt: int) -> bool:
    """Whether one number stands for two different turns, or one node for two different prefixes."""
    numbers = [f"t{k}" for k in range(3)]
    stored = turns.select(*turn_numbers(attempt), "role", "text").distinct()
    twice = stored.groupBy(*numbers).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return not twice.isEmpty() or not nodes.filter(" or ".join(f"{w} != _{w}" for w in TERMS)).isEmpty()


def build(turns: DataFrame, base: str, head: str) -> DataFrame:
    """Every node of the trie of rebuilt conversations, the empty sequence included.

    `base` and `head` are SQL expressions of conv_id: where a conversation's first turns come from, and how many of them.
    If `base` has fewer turns, all are taken; if it has none, none.

    conv_id, depth          the smallest member and the number of turns; together they name the node
    parent_conv_id          conv_id of the node without the last turn; NULL at the root
    n_convs                 members: rebuilt conversations that begin with this sequence
    n_children              nodes with one turn more
    n_leaves                nodes without children at or below this one
    saved_bytes             text that needn't be stored or read again at or below this node
    ends_sha256             digest of the members that end here
    turn_conv_id, turn_no   a stored turn that is the node's last one
    """
    checkpoint_base(turns.sparkSession)
    turns = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    for attempt in count():
        members, ended = rebuilt(running_sums(turns, attempt), F.expr(base), F.expr(head), attempt)
        nodes = members.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min(F.col("upto") - F.col("size")).alias("above"),
            *(F.min(w).alias(w) for w in TERMS), *(F.max(w).alias(f"_{w}") for w in TERMS),
            F.min(F.struct("turn_conv_id", "turn_no")).alias("turn")).checkpoint()
        if not _clashes(turns, nodes, attempt):
            break

    upper = [(F.col("depth") - 1).alias("depth"), *(F.pmod(F.col(q) - F.col(w), F.lit(p)).alias(q) for q, w, p in zip(SUMS, TERMS, PRIMES))]
    lower = nodes.filter("depth > 0")
    children = lower.select(*upper).groupBy(*NODE).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, NODE, "left").fillna(0, ["n_children"]).checkpoint()

    # A conversation is the smallest member of all nodes from some depth on.  Up to there it shares text with smaller ones.
    owned = nodes.groupBy("conv_id").agg(F.min("above").alias("shared"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    shares = ended.select("conv_id", "upto").join(owned, "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "upto").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    below = members.select("conv_id", *NODE).join(shares, "conv_id").groupBy(*NODE).agg(
        F.sum("leaf").alias("n_leaves"), (F.sum("shared") - F.min("shared")).alias("shared"))

    parents = nodes.select(*(F.col(c).alias(f"_{c}") for c in NODE), F.col("conv_id").alias("parent_conv_id"))
    named = nodes.select(*NODE, *(c.alias(f"_{n}") for c, n in zip(upper, NODE)), "conv_id", "n_convs", "n_children", "above", "turn")
    named = named.join(parents, [f"_{c}" for c in NODE], "left")
    found = named.join(below, NODE).join(end_digests(ended), NODE, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("shared") - (F.col("n_convs") - 1) * F.col("above")).alias("saved_bytes"),
        F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"), "turn.turn_conv_id", "turn.turn_no")
