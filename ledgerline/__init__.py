"""Subscription and usage-credit analytics on Spark.

The library turns raw billing tables (charges, subscriptions, plans, customers, invoices) and application tables
(the credit ledger, videos and the three service tables) into typed staging tables, then into reporting tables on
recurring revenue, subscribers, churn, customer lifecycle, segmentation and credit usage. Every report is a
function from DataFrames to a DataFrame built from Spark's own expressions, with an explicit reporting date.

Layout:

- ``sources``: raw table schemas and readers, staging projections, table and view sinks.
- ``functions``: column expressions (rounding, money formatting, month arithmetic, labels and bands).
- ``operators``: reusable steps shared by several reports (plan attribution, coverage, rankings, churn events,
  upserts, declared checks).
- ``plans``: the reports themselves and their job entry points ``(spark, source_dir)``.
- ``streaming``: Structured Streaming versions of the running ledger, revenue and video counters.
- ``models``: Spark ML jobs (behaviour clusters, churn risk, spend forecast) built on the reports.
"""

__all__ = ["config", "session"]
