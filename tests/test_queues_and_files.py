"""Queue numbering over many ranges, exports, notes and model replies, on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from lifebook.functions.columns import global_row_number, row_number_within
from lifebook.operators import reports as A
from lifebook.operators import retrieval as V
from lifebook.operators import synopsis as N
from lifebook.session import work_dir
from lifebook.sources import landing


def test_half_a_million_rows_are_numbered_without_gaps(spark):
    n = 500_000
    df = spark.range(n).select(F.xxhash64("id").alias("score"), "id", (F.col("id") % 3).alias("k"), F.lit("more").alias("other"))
    numbered = global_row_number(df, [F.col("score"), F.col("id")], "pos", total="n")
    got = numbered.agg(F.min("pos"), F.max("pos"), F.count_distinct("pos"), F.min("n"), F.max("n")).first()
    assert tuple(got) == (1, n, n, n, n)
    ahead = numbered.select("pos", "score").join(numbered.select((F.col("pos") - 1).alias("pos"), F.col("score").alias("next")), "pos")
    assert ahead.filter("next < score").isEmpty()
    within = row_number_within(df, "k", [F.col("score"), F.col("id")], "pos")
    assert {(r["k"], r["top"], r["many"]) for r in within.groupBy("k").agg(F.max("pos").alias("top"), F.count_distinct("pos").alias("many"))
            .collect()} == {(0, 166_667, 166_667), (1, 166_667, 166_667), (2, 166_666, 166_666)}


def test_pages_of_the_queue(spark):
    inbox = spark.range(60_010).select(
        F.format_string("C%05d", "id").alias("claim_no"), F.lit("death").alias("claim_type"), F.lit("lodged").alias("state"),
        F.lit(0.5).alias("risk_score"), F.lit(False).alias("occupation_mismatch"), F.lit(1).alias("days_in_stage"),
        F.current_date().alias("event_date"), F.lit(True).alias("high_risk"))
    for page, first, rows in [(0, 0, 25), (1200, 30_000, 25), (2400, 60_000, 10), (9999, 60_000, 10)]:
        got = A.inbox_page(inbox, page=page, size=25).collect()
        assert [(r.page_pos, r.claim_no) for r in got] == [(k + 1, f"C{first + k:05d}") for k in range(rows)]


def test_export_replaces_the_previous_one(spark):
    root = work_dir(spark, "export-test")
    for top in (5, 3):
        landing.export_partitioned(spark.range(top).withColumn("part", F.col("id") % 2), root, "pack", "part")
    assert spark.read.parquet(f"{root}/pack").count() == 3


def test_late_words_decide_similar_cases_and_prompts_hold_all_notes(spark):
    # Invented notes that start alike and differ only after 2,000 characters.
    start = "same words " * 200
    notes = spark.createDataFrame(
        [("P1", None, None, start + "heart valve " * 300), ("P2", None, None, start + "broken knee " * 300),
         ("P3", None, None, start + "heart valve " * 290), ("P3", None, "b", "heart valve")],
        "policy_no string, note_ts date, author string, note_text string")
    best = V.similar_uw_cases(V.embed_chunks(V.note_chunks(notes))).filter("rank = 1").collect()
    assert {r.policy_no: r.similar_policy_no for r in best}["P1"] == "P3"
    prompt = N.build_prompts(notes.limit(1).select("policy_no", F.col("note_text").alias("notes_text")), "uw", "x", key="policy_no")
    assert prompt.first().prompt.endswith("heart valve ")
