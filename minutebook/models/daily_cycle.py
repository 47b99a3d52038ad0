"""Daily seasonality shared by the traffic models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.times import HOURS_PER_DAY


def hour_of_day_median(observations: DataFrame, value_col: str) -> Column:
    """Return the median of `value_col` at each row's hour of day, pooled with the two adjacent hours.

    Rows need an epoch `hour` column. The median is robust to past spikes and outages. It is null where there are
    no observations.
    """
    hour = F.col("hour")
    with_neighbours = observations.withColumn(
        "hour", F.explode(F.sequence(hour - 1, hour + 1))
    )
    hour_of_day = F.pmod(hour, F.lit(HOURS_PER_DAY))
    medians = with_neighbours.groupBy(hour_of_day.alias("hour_of_day")).agg(
        F.median(value_col).alias("usual")
    )
    median_by_hour = medians.agg(
        F.map_from_entries(F.collect_list(F.struct("hour_of_day", "usual")))
    )
    return F.try_element_at(median_by_hour.scalar(), hour_of_day)
