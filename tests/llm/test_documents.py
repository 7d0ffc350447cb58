"""Operators on documents against plain versions, on small invented texts with odd rows among them."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lifebook.llm import decontaminate, language_id, line_dedup, ngram_join, quality, toxicity
from lifebook.functions.graph import connected_components

DOCS = "doc_id long, text string, line string, score string"
ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS)


def sentence(rnd: random.Random, words: int) -> list[str]:
    return ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 6))) for _ in range(words)]


@pytest.mark.parametrize("broadcast_lines", [0, 100])
def test_lines_of_three_documents_go(spark, broadcast_lines):
    texts = [None, "", "Menu\nfirst\n", " menu \t\nsecond\nÉ", "MENU\nthird\nmenu\né", "\n\n", "menu\x0b", "last\nÉ", "é\n É", "É"]
    got = line_dedup.drop_shared_lines(table(spark, texts), 3, broadcast_lines).orderBy("doc_id").collect()
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)
    lines = [(t or "").split("\n") for t in texts]
    shared = {k for own in lines for k in map(key, own) if k and sum(k in map(key, o) for o in lines) >= 3}
    for row, text, own in zip(got, texts, lines, strict=True):
        kept = [x for x in own if key(x) not in shared]
        assert (row.text, row.n_lines, row.n_dropped) == (None if text is None else "\n".join(kept), len(own), len(own) - len(kept))
        assert row.line == "x"


def test_similar_documents_equal_all_pairs(spark, monkeypatch):
    rnd = random.Random(1)
    texts: list[str | None] = [None, "", " \n", "one two", "One\ttwo ", "one two three"]
    for _ in range(12):
        base = sentence(rnd, rnd.choice([7, 40, 90]))
        for _ in range(rnd.randint(1, 9)):
            copy = list(base)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))

    def runs(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, root = [runs(t) for t in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0:
            root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    for size in (1000, 3):  # in one group and dealt out in many
        monkeypatch.setattr(ngram_join, "GROUP", size)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.group(table(spark, texts)).collect()}
        assert got == {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}
    kept = {r.doc_id for r in ngram_join.keep_first(table(spark, texts)).collect()}
    assert kept == set(root)


def test_texts_of_a_repeated_id_are_compared_each_by_itself(spark):
    rnd = random.Random(6)
    a, b = (" ".join(sentence(rnd, 60)) for _ in range(2))
    rows = [(2, b), (1, a), (2, a), (3, b + " more"), (4, None), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, ngram_join.keep_first(docs).collect()), key=str) == sorted([(1, a), (2, b), (4, None), (None, a)], key=str)
    assert {(r.doc_id, r.component_id) for r in ngram_join.group(docs).collect()} == {(1, 1), (2, 1), (3, 1), (4, 4), (None, None)}


def test_quotes_are_found_with_small_changes_only(spark):
    rnd = random.Random(2)
    item = " ".join(sentence(rnd, 45))
    around = [" ".join(sentence(rnd, 60)) for _ in range(2)]
    changed = item.replace(item[50:53], "Z", 1).replace(item[120:122], "", 1)
    texts = [f"{around[0]} {item} {around[1]}", f"{around[0]}\n{changed.upper()}! {around[1]}", item[:60] + around[0],
             around[0] + around[1], None, "", item]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short"), (None, " ".join(sentence(rnd, 30)))], "item_id int, text string")
    got = decontaminate.find_quotes(table(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(0, 7), (1, 7), (6, 7)]
    assert {r.doc_id for r in decontaminate.remove_quoting(table(spark, texts), benchmark).collect()} == {2, 3, 4, 5}
    assert decontaminate.find_quotes(table(spark, texts), benchmark.limit(0)).count() == 0


def test_excerpts_are_found_wherever_they_begin(spark):
    rnd = random.Random(5)
    item = " ".join(sentence(rnd, 100))[:394]
    texts = [f"{' '.join(sentence(rnd, 20))} {item[lo:lo + 96]} {' '.join(sentence(rnd, 20))}" for lo in range(394 - 96 + 1)]
    benchmark = spark.createDataFrame([(1, item)], "item_id int, text string")
    assert {r.doc_id for r in decontaminate.find_quotes(table(spark, texts), benchmark).collect()} == set(range(len(texts)))


def test_short_items_count_as_whole_lines_or_sentences_only(spark):
    texts = ["We flew to New York in May.", "Where?\n - New York\nWhen?", "Where is it? New York. Yes!", "New York", "New Yorks", "in New York",
             "He asked. What is the capitol of Peru? Lima.", "So what is the capital of Peru?", "It is old. Who? Dr. Ann Lee! Yes", "", None]
    items = [(1, "New York"), (2, "What is the capital of Peru?"), (3, "Who? Dr. Ann Lee")]
    got = decontaminate.find_quotes(table(spark, texts), spark.createDataFrame(items, "item_id int, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in got) == [(1, 1, 0), (2, 1, 0), (3, 1, 0), (6, 2, 1), (8, 3, 0)]


def test_languages_are_told_apart(spark):
    rnd = random.Random(3)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "eng", "ung", "ach"], "cc": ["éau", "oux", "ière", "çon"]}
    say = lambda lang, n: " ".join("".join(rnd.choices(syllables[lang], k=3)) for _ in range(n))
    known = spark.createDataFrame([(i, say(lang, 80), lang) for i, lang in enumerate([*syllables] * 9)], "doc_id int, text string, lang string")
    texts = [*((lang, say(lang, n)) for lang in syllables for n in (8, 3000)), ("und", None), ("und", "12 ?! 3"), ("und", "")]
    got = language_id.identify(table(spark, [t for _, t in texts]), language_id.learn_dictionaries(known)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == [lang for lang, _ in texts]
    assert [r.accepted for r in got] == [lang != "und" for lang, _ in texts]
    assert all(0 <= r.score <= 1 for r in got)


@pytest.mark.parametrize("scorer", [toxicity, quality])
def test_scores_separate_unseen_texts(spark, scorer):
    # Invented labels: texts with "vile" or "grim" among their words are toxic; texts without signs are good.
    rnd = random.Random(4)
    vocabulary = sentence(rnd, 200)

    def text(label: int) -> str:
        words = rnd.choices(vocabulary, k=40)
        if scorer is toxicity and label:
            words[5] = rnd.choice(["vile", "grim"])
        if scorer is quality and not label:
            words = [w.upper() + "!!" for w in words]
        return " ".join(words)

    rows = [(i, text(i % 2), i % 2) for i in range(400)]
    train = spark.createDataFrame(rows[:300], "doc_id int, text string, label int")
    model = scorer.learn(train.select("doc_id", "text"), train.select("doc_id", "label"), "label")
    got = scorer.score(table(spark, [t for _, t, _ in rows[300:]] + [None, ""]), model).orderBy("doc_id").collect()
    right = [(r.score >= 0.5) == bool(label) for r, (_, _, label) in zip(got, rows[300:])]
    assert sum(right) >= 95
    assert all(0 <= r.score <= 1 for r in got)
    assert scorer.score(table(spark, []), model).count() == 0


def test_toxic_only_where_two_words_meet():
    # Invented words: a text is toxic if one of 40 "s" words and one of 60 "g" words meet; either alone is clean.
    def made(count: int, seed: int):
        rnd = random.Random(seed)
        texts, labels = [], []
        for _ in range(count):
            kinds = rnd.choice(["sg", "sg", "sg", "s", "g", ""])
            marked = [f"{k}{'abcdefgh'[n % 8]}{'abcdefgh'[n // 8]}q" for k in kinds for n in [rnd.randrange(40 if k == "s" else 60)]]
            words = marked + ["w" + "".join(rnd.choices("abcdef", k=4)) for _ in range(30)]
            rnd.shuffle(words)
            texts.append(" ".join(words))
            labels.append(kinds == "sg")
        return pa.array(texts), np.array(labels)

    texts, labels = made(2000, 2)
    terms = toxicity.hashed_terms().encode(toxicity.split_words(toxicity.letters_only(texts)))
    found = toxicity.fit(*made(8000, 1)).score(*terms) >= 0.7
    assert found[labels].mean() > 0.85 and found[~labels].mean() < 0.05


def test_signs_and_emoji_have_no_language(spark):
    known = table(spark, ["the cat sat on the mat", "le chat est sur le tapis"]).withColumn("lang", F.element_at(F.array(F.lit("en"), F.lit("fr")), F.col("doc_id").cast("int") + 1))
    dictionaries = language_id.learn_dictionaries(known.withColumn("text", F.repeat("text", 900)))
    assert set(dictionaries) == {"en", "fr"}  # although all their texts are long
    got = language_id.identify(table(spark, ["\u2764\ufe0f 123", "\u0301", None, "", "the mat", "the mat"]), dictionaries).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["und"] * 4 + ["en"] * 2 and not any(r.accepted for r in got[:4])


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(129, 5), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(10, 41), 10), **dict.fromkeys(range(100, 130), 5), 5: 5}


def test_empty_tables(spark):
    none = table(spark, [])
    assert line_dedup.drop_shared_lines(none).count() == 0
    assert ngram_join.group(none).count() == 0
    assert language_id.identify(none, language_id.learn_dictionaries(none.withColumn("lang", F.lit("aa")))).count() == 0
