"""mise: Spark batch analytics for the report exports of a multi-branch cooking school.

The raw reports (payments ledger and detail, debts, receivables, enrolments and
attendance) arrive as text cells bound by position. The package types them,
tags every row with its branch label, and builds the published datasets and
the summaries that dashboards read. Everything is expressed with DataFrame
operations so Catalyst plans the work and it scales with the cluster.

Subpackages:
  functions  Column-level parsing helpers (dates, amounts, lesson shift).
  operators  Reusable DataFrame operators with the null and order rules the
             reports need (null-safe filters, first row in source order, ...).
  sources    Reading the report tables and landed report pages, and
             publishing named datasets and CSV exports.
  plans      The datasets, summaries and analytic reports.
  streaming  Incremental jobs that apply landed report pages as they arrive.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
