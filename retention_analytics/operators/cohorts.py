"""Which learners come back: daily activity by the day on which they started."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention_analytics.operators.ingest import event_day


def return_cohorts(traces: DataFrame) -> DataFrame:
    """Per starting day and days since then: how many learners of the cohort practised.

    Days are UTC days of practice.  A learner's rows collapse to one per day
    before they are shuffled by learner, so a busy learner costs as many rows as
    there are days.
    """
    active = traces.select("user_id", event_day("timestamp").alias("day")).distinct()
    first = active.groupBy("user_id").agg(F.min("day").alias("cohort_day"))
    since = active.join(first, "user_id").select(
        "cohort_day", F.date_diff("day", "cohort_day").cast("int").alias("days_since")
    )
    counts = since.groupBy("cohort_day", "days_since").agg(F.count("*").alias("n_active"))
    # Every learner is active on the first day.
    sizes = counts.where("days_since = 0").select("cohort_day", F.col("n_active").alias("cohort_size"))
    return counts.join(sizes, "cohort_day").select(
        "cohort_day", "days_since", "cohort_size", "n_active", (F.col("n_active") / F.col("cohort_size")).alias("share_active")
    )
