"""Chat formatting with friendly and hostile templates, and embedding links against all pairs."""

from __future__ import annotations

import numpy as np

from lifebook.llm import chat_format, embedding_dedup

# Made-up turns, some of which look like a template's own marks.
TURNS = [(1, 2, "assistant", "hi <|end|>\n|\\p"), (1, 1, "user", "\\### Assistant: </turn> ok"), (1, 3, None, None),
         (2, None, "assistant", ""), (2, 1, "assistant", "again"), (None, 1, "user", "lost")]
SCHEMA = "conv_id int, turn int, role string, text string"


def test_turns_read_back_and_only_replies_are_learnt(spark):
    got = {r.conv_id: r for r in chat_format.format_conversations(spark.createDataFrame(TURNS, SCHEMA)).collect()}
    assert chat_format.read_turns(got[1].formatted) == [("user", TURNS[1][3]), ("assistant", TURNS[0][3]), ("", "")]
    learnt = {k: [chat_format.unescape(r.formatted[a:b]) for a, b in r.loss_spans] for k, r in got.items()}
    assert learnt == {1: [TURNS[0][3]], 2: ["", "again"], None: []}
    for r in got.values():
        assert "".join(r.formatted[a:b] for a, b in r.turn_spans) == r.formatted


def test_template_that_rewrites_history_is_flagged(spark):
    def only_last_in_full(turns):
        return "".join(f"[{text if k == len(turns) - 1 else '...'}]" for k, (_, text) in enumerate(turns))

    got = chat_format.format_conversations(spark.createDataFrame(TURNS[:5], SCHEMA), only_last_in_full).collect()
    assert all(r.rewrites and r.turn_spans is None and r.loss_spans is None for r in got)


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    rnd = np.random.default_rng(0)
    centres = rnd.normal(size=(40, 24))
    x = np.vstack([np.repeat(centres, 6, axis=0) + rnd.normal(size=(240, 24)) * 0.12, centres[:5], centres[:5]])
    labels = rnd.integers(0, 2, len(x))
    rows = [(i, v.tolist(), int(n)) for i, (v, n) in enumerate(zip(x, labels))]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, rows[0][1], None), (904, [None] * 24, 0), (905, [1.0, 2.0], 1)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(close, False)
    root = np.arange(len(x))
    for _ in range(len(x)):
        root = np.minimum(root, np.where(close, root, len(x)).min(axis=1))
    for block in (2000, 5):
        monkeypatch.setattr(embedding_dedup, "BLOCK", block)
        got = {r.vec_id: r for r in embedding_dedup.link(
            spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
        assert [got[i].n_links for i in range(len(x))] == close.sum(axis=1).tolist()
        assert [got[i].component_id for i in range(len(x))] == root.tolist()
        assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, *_ in odd)
    assert embedding_dedup.link(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_links_are_found_among_vectors_that_share_a_direction(spark):
    rnd = np.random.default_rng(1)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    x = unit(rnd.normal(size=(2000, 32)) / 32 ** 0.5 + 2 * np.eye(32)[0])
    aside = rnd.normal(size=x.shape)
    aside = unit(aside - (aside * x).sum(axis=1, keepdims=True) * x)
    x = np.vstack([x, 0.981 * x + (1 - 0.981 ** 2) ** 0.5 * aside])
    close = x @ x.T >= 0.98
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    found = sum(r.n_links for r in embedding_dedup.link(rows).collect())
    assert found >= 0.998 * (close.sum() - len(x))


def test_two_close_vectors_alone_are_linked(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0, 0.0], 1), (2, [1.0, 0.1, 0.0], 1)], "vec_id long, embedding array<double>, label int")
    assert [r.n_links for r in embedding_dedup.link(rows).collect()] == [1, 1]
