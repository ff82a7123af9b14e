"""Totals by site and period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import grouping_id, lit


def site_period_rollup(df: DataFrame, period: str, *aggregates: Column) -> DataFrame:
    """Aggregate per site and period, per site, per period and overall. ``level`` gives each row's aggregation level."""
    levels = lit([f"site_{period}", "site", period, "all"])
    totals = df.cube("site_id", period).agg(
        levels[grouping_id().cast("int")].alias("level"), *aggregates
    )
    return totals.select("level", *(name for name in totals.columns if name != "level"))
