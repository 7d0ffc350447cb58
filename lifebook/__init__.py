"""Claims and underwriting analytics for a life insurer, as Spark DataFrame jobs.

Raw policy, claim and application tables go in; typed, deduplicated tables,
one-row-per-case views, rules, scores, metrics, work queues, retrieval and
advisory summaries come out.  Every operator takes and returns DataFrames and
works over a whole book of business at once; a single-case lookup is a filter.

Layout:
    schemas      declared schemas of the raw and conformed tables
    functions/   column helpers (keep-one, exact rounding, UTC dates, text hashing)
    sources/     reading raw tables, landing, publishing, audit log, exports
    operators/   conform, case views, rules, reports, metrics, documents,
                 retrieval, synopses and evaluation
    streaming/   structured-streaming versions of the incremental jobs
    plans/       ready-made jobs of (spark, path) over a folder of raw tables
"""

__all__ = ["schemas"]
