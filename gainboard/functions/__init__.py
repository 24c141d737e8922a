"""Column expressions shared by the operators."""

from gainboard.functions.labels import contains_any, matches_any_ci, metric_label
from gainboard.functions.timefmt import ingest_stamp, utc_day, utc_text

__all__ = ["contains_any", "matches_any_ci", "metric_label", "ingest_stamp",
           "utc_day", "utc_text"]
