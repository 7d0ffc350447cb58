"""Jobs that span both domains: smoke counts after publishing and the executive KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifebook.operators import reports as A
from lifebook.plans import claims as PC
from lifebook.plans import underwriting as PU


def object_counts(spark: SparkSession, path: str) -> DataFrame:
    """Row count of each conformed table and main serving view of both domains."""
    return A.object_counts({**PC.claim_objects(spark, path), **PU.uw_objects(spark, path)})


def executive_kpis(spark: SparkSession, path: str) -> DataFrame:
    """Headline figures of both domains as (domain, kpi, value) rows."""
    return A.executive_kpis(spark, PC.claims_kpis(spark, path) + PU.uw_kpis(spark, path))
