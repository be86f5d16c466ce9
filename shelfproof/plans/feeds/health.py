"""Health metrics for the monitored feed sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, when

from shelfproof.sources.feeds import READABLE, UNREACHABLE, UNREADABLE


def compute_source_health(pages: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each source's page counts by status, entry count and last readable run."""
    status = col("status")
    entry_count = array_size("entries")
    counts = pages.groupBy("source_id").agg(
        count("*").alias("documents"),
        count_if(status == UNREACHABLE).alias("unreachable"),
        count_if(status == UNREADABLE).alias("unreadable"),
        count_if(entry_count == 0).alias("without_entries"),
        F.sum(entry_count).alias("entries"),
        F.max(when(status == READABLE, col("run_at"))).alias("last_readable_run"),
    )
    return (
        sources.select("source_id", "source_name")
        .join(counts, "source_id", "left")
        .fillna(0)
    )
