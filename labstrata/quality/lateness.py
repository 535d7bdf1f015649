"""Count late-arriving rows missed by watermark-based loads."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from labstrata.functions.times import seconds_between

DAILY_LOAD_AT = timedelta(hours=13, minutes=40)


def count_missed_rows(
    df: DataFrame,
    time_col: str,
    arrival_col: str = "landed_at",
    load_at: timedelta = DAILY_LOAD_AT,
) -> DataFrame:
    """Count the rows missed by daily loads at ``load_at`` UTC, grouped by event date.

    A row is missed if ``time_col`` is null, or if the watermark advanced past it before it arrived.
    """
    event_time = col(time_col)
    same_day_load = event_time.cast("date").cast("timestamp_ntz") + load_at
    next_load = when(event_time <= same_day_load, same_day_load).otherwise(
        same_day_load + timedelta(days=1)
    )
    return df.groupBy(event_time.cast("date").alias("source_date")).agg(
        expr("count(*) AS row_count"),
        count_if(event_time.isNull() | (next_load < col(arrival_col))).alias(
            "missed_rows"
        ),
        F.max(seconds_between(time_col, arrival_col)).alias("longest_delay_seconds"),
    )
