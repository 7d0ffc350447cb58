"""A book of business: the conformed tables and case views over one folder of raw tables.

Each property builds a lazy DataFrame; nothing runs until an action.  Properties are
memoised per book so one job's plan shares the same sub-plans, which Spark then reuses
(reused exchanges) instead of recomputing.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lifebook.operators import cases as C
from lifebook.operators import conform as K
from lifebook.operators import rules as R
from lifebook.sources import tables
from lifebook.sources.raw import RawTables

DEFAULT_AS_OF = "2026-07-20"
# Session setting that overrides the report date of the ready-made jobs.
AS_OF_SETTING = "lifebook.as_of"


def report_date(spark: SparkSession) -> str:
    """The report date: the session's `lifebook.as_of` if set, else the default."""
    return spark.conf.get(AS_OF_SETTING, None) or DEFAULT_AS_OF


class _Book:
    """Conformed tables either computed from raw tables or read from a stored silver layer."""

    def __init__(self, spark: SparkSession, base: str, as_of=None, silver: str | None = None):
        self.spark = spark
        self.raw = RawTables(spark, base)
        self.as_of = as_of or report_date(spark)
        self.silver = silver

    def _conformed(self, name: str, conform) -> DataFrame:
        if self.silver is not None:
            return tables.read_table(self.spark, self.silver, name)
        return conform(self.raw.get(name))


class ClaimsBook(_Book):
    """Conformed claims tables and claims case views.

    By default each job conforms the raw tables under `base`.  Given `silver`, the folder
    where `publish_claim_layers` stored the conformed tables, jobs read those instead, so a
    book is conformed once and every report scans only the columns it needs.
    """

    @cached_property
    def policy(self) -> DataFrame:
        return self._conformed("policy", K.conform_policy)

    @cached_property
    def life(self) -> DataFrame:
        return self._conformed("life", K.conform_life)

    @cached_property
    def benefit(self) -> DataFrame:
        return self._conformed("benefit", K.conform_benefit)

    @cached_property
    def claim(self) -> DataFrame:
        return self._conformed("claim", K.conform_claim)

    @cached_property
    def claim_event(self) -> DataFrame:
        return self._conformed("claim_event", K.conform_claim_event)

    @cached_property
    def requirement(self) -> DataFrame:
        return self._conformed("requirement", K.conform_requirement)

    @cached_property
    def document(self) -> DataFrame:
        return self._conformed("document", K.conform_document)

    @cached_property
    def claim_documents(self) -> DataFrame:
        """The documents of `document`, for jobs that gather them per claim; those without a claim may be missing."""
        return self._conformed("document", lambda d: K.conform_document(d, by_claim=True))

    @cached_property
    def cases(self) -> DataFrame:
        return C.claim_cases(self.claim, self.policy, self.life, self.benefit, self.requirement,
                             self._conformed("document", K.document_owners))

    @cached_property
    def sla(self) -> DataFrame:
        return C.claim_sla(self.claim, self.claim_event)

    @cached_property
    def at_risk(self) -> DataFrame:
        return R.claims_at_risk(self.claim, self.requirement, self.as_of)

    @cached_property
    def rule_results(self) -> DataFrame:
        return R.rule_results(self.cases, R.rulebook(self.spark), self.requirement)

    @cached_property
    def claimability(self) -> DataFrame:
        return R.claimability_of(self.cases, R.rulebook(self.spark), self.requirement)

    @cached_property
    def triage(self) -> DataFrame:
        return R.claim_triage(self.cases)

    @cached_property
    def queue_tiers(self) -> DataFrame:
        return R.claim_queue_tiers(self.cases, self.at_risk, self.as_of)


class UnderwritingBook(_Book):
    """Conformed underwriting tables and case views (from raw tables, or from stored silver)."""

    @cached_property
    def application(self) -> DataFrame:
        return self._conformed("application", K.conform_application)

    @cached_property
    def uw_life(self) -> DataFrame:
        return self._conformed("uw_life", K.conform_uw_life)

    @cached_property
    def uw_requirement(self) -> DataFrame:
        return self._conformed("uw_requirement", lambda d: K.conform_uw_passthrough(d, "uw_requirement"))

    @cached_property
    def bpm_task(self) -> DataFrame:
        return self._conformed("bpm_task", lambda d: K.conform_uw_passthrough(d, "bpm_task"))

    @cached_property
    def ntu(self) -> DataFrame:
        return self._conformed("ntu", lambda d: K.conform_uw_passthrough(d, "ntu"))

    @cached_property
    def cases(self) -> DataFrame:
        return C.uw_cases(self.application, self.uw_life, self.uw_requirement, self.bpm_task, self.ntu, self.as_of)

    @cached_property
    def triage(self) -> DataFrame:
        return R.uw_triage(self.cases)

    @cached_property
    def interventions(self) -> DataFrame:
        return R.uw_interventions(self.cases)
