"""DataFrame operators shared by the warehouse jobs.

Each one is a composition of built-in operators chosen so that it keeps
working when one key holds a large share of the rows: aggregations combine
map-side before the shuffle, top-1 per key is planned as a WindowGroupLimit on
both sides of the shuffle, and percentiles are taken over value counts rather
than over the sorted rows of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def best_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the whole row that sorts first by ``order``.

    ``row_number() == 1`` is planned by Spark as a WindowGroupLimit before and
    after the shuffle, so a hot key is cut down map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct ``key`` value (NULL being one value) with its row
    count; combined map-side, so a hot key costs one row per task."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))


def count_distinct_keys(df: DataFrame, key: str) -> int:
    """Exact number of distinct ``key`` values, counting NULL as a value
    (``count_distinct`` would skip it)."""
    return key_counts(df, key).count()


def measure_columns(delayed: Column | None = None, cancelled: Column | None = None,
                    delay: Column | None = None) -> list[Column]:
    """The performance measures over a group of flights.

    flights, delayed and cancelled counts, their rates over all flights, and
    the mean of non-NULL departure delay minutes.
    """
    delayed = F.col("is_delayed") if delayed is None else delayed
    cancelled = F.col("is_cancelled") if cancelled is None else cancelled
    delay = F.col("delay_time") if delay is None else delay
    return [
        F.count(F.lit(1)).alias("flights"),
        F.count_if(delayed).alias("delayed"),
        F.count_if(cancelled).alias("cancelled"),
        F.avg(delay).alias("mean_delay"),
    ]


def with_rates(df: DataFrame) -> DataFrame:
    """Add delay_rate and cancel_rate to grouped measures."""
    return df.withColumns({
        "delay_rate": F.col("delayed") / F.col("flights"),
        "cancel_rate": F.col("cancelled") / F.col("flights"),
    })


MEASURE_ORDER = ("flights", "delayed", "cancelled", "delay_rate", "cancel_rate", "mean_delay")


def performance_measures(df: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Group flights by ``by`` (NULL being a group) with the performance measures."""
    out = with_rates(df.groupBy(*by).agg(*measure_columns()))
    names = [c if isinstance(c, str) else None for c in by]
    keys = [n for n in names if n] if all(names) else out.columns[: len(by)]
    return out.select(*keys, *MEASURE_ORDER)


def share_within(df: DataFrame, count_col: str, within: Sequence[str], name: str = "share") -> DataFrame:
    """Add ``count_col`` divided by its total over the rows sharing ``within``.

    Meant for already grouped rows, so each window partition holds one row per
    sub-group (for example one per airline at an airport), never raw rows.
    """
    total = F.sum(count_col).over(Window.partitionBy(*within))
    return df.withColumn(name, F.col(count_col) / total)


def join_dimension(fact: DataFrame, dim: DataFrame, on: Column | str | list, how: str = "left") -> DataFrame:
    """Join a dimension.  Spark broadcasts it when its size in bytes allows and
    splits skewed partitions otherwise."""
    return fact.join(dim, on, how)


def nearest_rank_percentiles(df: DataFrame, by: Sequence[str], value: str,
                             qs: dict[str, float]) -> DataFrame:
    """Exact nearest-rank percentiles of an integer column per group.

    The value of ``name`` is x_t with t = ceil(q * n) over the group's sorted
    values.  Rows are first counted per (group, value), combining map-side, so
    the sort runs over distinct values only and a hot group never has to fit
    in one task.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    w_run = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumns({
        "_upto": F.sum("_c").over(w_run),
        "_n": F.sum("_c").over(Window.partitionBy(*by)),
    })
    aggs = [F.max("_n").alias("n")]
    for name, q in qs.items():
        target = F.ceil(F.lit(q) * F.col("_n"))
        aggs.append(F.min(F.when(F.col("_upto") >= target, F.col(value))).alias(name))
    return ranked.groupBy(*by).agg(*aggs)


def longest_streaks(days: DataFrame, by: str, day: str, good: str) -> DataFrame:
    """Longest run of consecutive calendar days flagged good, per ``by``.

    ``days`` holds one row per (by, day).  Runs are found with the
    gaps-and-islands rule (day minus its position among good days is constant
    within a run), so each window partition holds one row per day of one key.
    Returns (by, streak_days, streak_start); 0 and NULL when no day is good.
    """
    good_days = days.where(F.col(good))
    w = Window.partitionBy(by).orderBy(day)
    runs = (good_days.withColumn("_grp", F.date_sub(F.col(day), F.row_number().over(w).cast("int")))
            .groupBy(by, "_grp").agg(F.count(F.lit(1)).cast("int").alias("streak_days"),
                                     F.min(day).alias("streak_start")))
    best = best_per_key(runs, [by], [F.col("streak_days").desc(), F.col("streak_start").asc()])
    keys = days.select(by).distinct()
    return (keys.join(best.drop("_grp"), by, "left")
            .select(by, F.coalesce("streak_days", F.lit(0)).alias("streak_days"), "streak_start"))
