"""The published datasets, their summaries and the analytic reports."""
