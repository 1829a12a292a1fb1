"""Load-test analytics on Apache Spark: dashboards, build summaries, quality gates, error triage and reports."""

__version__ = "0.1.0"
