"""Ready-made jobs of (spark, path) on how claims move over time, which are linked, and which applications drop off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifebook.operators import cases as C
from lifebook.operators import drop_off_model as D
from lifebook.operators import history as H
from lifebook.plans.books import ClaimsBook, UnderwritingBook
from lifebook.plans.case_files import conform_verification
from lifebook.session import checkpoint_base, work_dir
from lifebook.sources import tables

# The last full month of the given feeds: later events are still too fresh to project from.
LAST_FULL_MONTH = "2026-06-30"


def claim_backlog(spark: SparkSession, path: str) -> DataFrame:
    """Claims awaiting a decision on every day, per claim type."""
    b = ClaimsBook(spark, path)
    return H.claim_backlog(b.sla, b.as_of)


def decision_time_curve(spark: SparkSession, path: str) -> DataFrame:
    """Share of claims still undecided by days since lodging, per claim type."""
    b = ClaimsBook(spark, path)
    return H.decision_time_curve(b.sla, b.as_of)


def requirement_stage(spark: SparkSession, path: str) -> DataFrame:
    """The state each claim was in when a piece of evidence arrived."""
    b = ClaimsBook(spark, path)
    return H.requirement_stage(b.requirement, b.claim_event)


def claim_timeline(spark: SparkSession, path: str) -> DataFrame:
    """States, requirements and checks of each claim in one history."""
    b = ClaimsBook(spark, path)
    return H.claim_timeline(b.claim, b.claim_event, b.requirement, conform_verification(spark, path))


def claim_paths(spark: SparkSession, path: str) -> DataFrame:
    """Sequences of states that at least one in a hundred claims pass through."""
    return H.claim_paths(ClaimsBook(spark, path).claim_event)


def cycle_time_sketches(spark: SparkSession, path: str) -> DataFrame:
    """Percentiles of decision times for every range of months, read from stored monthly summaries."""
    root = work_dir(spark, "cycle-times")
    tables.publish(H.cycle_time_summaries(ClaimsBook(spark, path).sla), root, "cycle_time_summary")
    return H.cycle_time_ranges(tables.read_table(spark, root, "cycle_time_summary"))


def late_claims_projection(spark: SparkSession, path: str) -> DataFrame:
    """Claims still to be expected per claim type and month of the event."""
    return H.late_claims_projection(ClaimsBook(spark, path).claim, LAST_FULL_MONTH)


def linked_claims(spark: SparkSession, path: str) -> DataFrame:
    """Groups of claims tied together by shared bank accounts or addresses."""
    return H.linked_claims(conform_verification(spark, path))


def shareable_claims(spark: SparkSession, path: str) -> DataFrame:
    """Claims whose released traits are each shared by at least ten of them."""
    b = ClaimsBook(spark, path)
    return H.shareable_claims(b.claim, C.primary_life(b.life))


def train_ntu_model(spark: SparkSession, path: str) -> DataFrame:
    """Every application with its probability of not being taken up, by a model learnt from part of them."""
    checkpoint_base(spark)
    u = UnderwritingBook(spark, path)
    features = D.application_features(u.application, u.uw_life, u.uw_requirement, u.bpm_task, u.as_of)
    return D.train_ntu_model(features, u.ntu, f"{work_dir(spark, 'ntu-model')}/model")
