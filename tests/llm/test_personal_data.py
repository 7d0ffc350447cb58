"""Personal data: fixed patterns against plain regular expressions, decoding against a plain Viterbi."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lifebook.llm import personal_data as P
from lifebook.llm.personal_examples import MARKED


@pytest.fixture(scope="module")
def tagger():
    return P.learn()


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    found = [(*m.span(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(*m.span(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if max(map(int, m[0].split("."))) <= 255]
    for kind, pattern, sizes in ((2, r"[0-9]([\x20-]?[0-9])+", range(14, 20)), (3, r"\+[0-9][\x20().0-9-]+[0-9]", range(10, 16))):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            doubled = [d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
            if len(digits) in sizes and (kind == 3 or sum(doubled) % 10 == 0):
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_usual_spellings_equal_plain_patterns():
    # Invented strings of the signs that matter, so that matches touch, overlap and fail in odd places.
    rnd = random.Random(5)
    parts = ["a", "b.c", "@", "@", ".", "-", "_", " ", "+", "(", ")", "1", "23", "255", "256", "000", "4000 0000 0000 0002", "+1 (555) 010-9999",
             "é", "x@y.zz", "10.0.0.7", "4000-0000-0000-0002"]
    for _ in range(4000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(1, 14)))
        assert P.usual_spans(text) == plain_spans(text), text


def test_long_runs_take_no_longer():
    for text in ("a" * 300_000, "1" * 300_000, "a@" * 100_000, "1.1." * 100_000 + "x", "+1" + " " * 300_000):
        assert len(P.usual_spans(text)) in (0, 50_000)


def test_decoding_equals_plain_viterbi(tagger):
    words = [w for line in P.read_marks(MARKED)[0] for w in line]
    random.Random(3).shuffle(words)
    # Stretches of plain text between the sentences' words.
    words = [w for lo in range(0, len(words), 20) for w in [*words[lo:lo + 20], *["and", "so", "it", "went", "on."] * 20]]
    bounds = [0, 1, 40, 300, len(words)]
    first = np.zeros(len(words), bool)
    first[bounds[:-1]] = True
    flat, moves = pa.array(words, pa.string()), tagger.moves
    scores, found = tagger.scores(flat, first), tagger.decode(flat, first)
    assert tagger.undecided(scores).mean() < 0.9 and (found > 0).any()
    for lo, hi in zip(bounds, bounds[1:]):
        best = moves[0] + scores[lo]
        for score in scores[lo + 1:hi]:
            best = (best[:, None] + moves).max(axis=0) + score
        labels = found[lo:hi]
        value = scores[np.arange(lo, hi), labels].sum() + moves[[0, *labels], [*labels, 0]].sum()
        assert value == pytest.approx((best + moves[:, 0]).max())


# Sentences that the tagger isn't trained on; people, addresses and numbers are made up.
UNSEEN = """
Please call Eva on [phone 020 7946 0777] today.
mail [email eva (at) office (dot) example], thanks
card [card 4111.2222.3333.4445] ok
my phone is [phone 020 7946 0777] today
phone [phone 0151 555 0777]
You may dial [phone 555-010-2233] at night
I lost [card 4111-2222-3333-4446] in town
Her mobile number: [phone (555) 010 2234]
packets from [ip 2001:db8:7::9] arrived
drop a line to [email max.power [at] club.example] please
Ask [email nina at home dot example] about it
Bitte [phone 0171 5550177] anrufen
In 2017 we counted 120 birds and 98 in 2018.
order 77120934 of 12 May, 3 boxes, 1200 g
version 4.11.2 of 2020-11-05
pages 100-120 and 130-140
score 11 9 7 12
""".strip().splitlines()


def test_finds_most_spellings_it_was_not_shown(tagger):
    right = 0
    for words, labels in zip(*P.read_marks(UNSEEN)):
        found = tagger.decode(pa.array(words, pa.string()), np.arange(len(words)) == 0).tolist()
        right += found == labels
        assert any(labels) or not any(found)
    assert right >= 14


def test_spans_of_documents(spark, tagger):
    # Made-up people and numbers.
    texts = ["Please call Eva on 020 7946 0777 today.", "No data 12", None, "", "  eva@office.example and +44 20 7946 0777",
             "word " * 50_000 + "10.1.2.3"]
    docs = spark.createDataFrame([(i // 2 or None, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = P.find(docs, tagger).collect()
    said = [[(s.kind, t[s.start:s.end]) for s in r.spans] for r, t in zip(rows, texts)]
    assert said == [[("phone", "020 7946 0777")], [], [], [], [("email", "eva@office.example"), ("phone", "+44 20 7946 0777")], [("ip", "10.1.2.3")]]
    assert [len(r.base) for r in rows] == [0, 0, 0, 0, 2, 1]
    assert P.find(docs.limit(0), tagger).collect() == []
