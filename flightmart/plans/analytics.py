"""Reports on delays and cancellations over the current flights.

Every report is a function of DataFrames: the current flights (see
``plans.facts.current_flights``) and, where attributes are needed, the
dimensions.  Dimensions are joined through ``join_dimension`` so they are
broadcast only after their size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions import clock_minutes, semester
from flightmart.operators import (
    MEASURE_ORDER,
    best_per_key,
    join_dimension,
    measure_columns,
    nearest_rank_percentiles,
    performance_measures,
    share_within,
    with_rates,
)


def star_flights(current: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Current flights with calendar, airline and airport attributes.

    Left joins on exact codes: a flight without a dimension match keeps NULL
    attributes and is never dropped or repeated (dimension keys are unique).
    """
    d = F.col("dt")
    al = airlines.select(F.col("iata_code").alias("airline_iata_code"), F.col("name").alias("airline_name"),
                         F.col("country").alias("airline_country"), F.col("active").alias("airline_active"))
    org = airports.select(F.col("iata_code").alias("origin_airport"), F.col("name").alias("origin_name"),
                          F.col("iso_country").alias("origin_country"))
    dst = airports.select(F.col("iata_code").alias("destination_airport"), F.col("name").alias("dest_name"),
                          F.col("iso_country").alias("dest_country"))
    out = current.withColumns({
        "year": F.year(d), "quarter": F.quarter(d), "month": F.month(d), "semester": semester(F.quarter(d)),
    })
    out = join_dimension(out, al, "airline_iata_code")
    out = join_dimension(out, org, "origin_airport")
    out = join_dimension(out, dst, "destination_airport")
    return out.select(
        "pk", "dt", "year", "quarter", "month", "semester", "airline_iata_code", "airline_name",
        "airline_country", "airline_active", "origin_airport", "origin_name", "origin_country",
        "destination_airport", "dest_name", "dest_country", "delay_time", "is_delayed", "is_cancelled",
    )


def yearly_departure_performance(fact: DataFrame, dates: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Delays per year, airline and departure airport over the star tables.

    The year is that of the date dimension.  Flights are grouped before names
    are attached, so those joins run over one row per group.
    """
    years = dates.select(F.col("dt").alias("_day"), "year")
    by = ["year", "airline_iata_code", "origin_airport"]
    grouped = join_dimension(fact, years, fact["dt"] == years["_day"]).groupBy(*by).agg(*measure_columns())
    al = airlines.select(F.col("iata_code").alias("airline_iata_code"), F.col("name").alias("airline_name"))
    ap = airports.select(F.col("iata_code").alias("origin_airport"), F.col("name").alias("origin_name"),
                         F.col("iso_country").alias("origin_country"))
    return join_dimension(join_dimension(grouped, al, "airline_iata_code"), ap, "origin_airport").select(
        *by, "airline_name", "origin_name", "origin_country", "flights", "delayed", "cancelled", "mean_delay")


def airline_performance(current: DataFrame, airlines: DataFrame) -> DataFrame:
    """Performance measures per airline code, with the airline's name."""
    m = performance_measures(current, ["airline_iata_code"])
    names = airlines.select(F.col("iata_code").alias("airline_iata_code"), F.col("name").alias("airline_name"))
    return join_dimension(m, names, "airline_iata_code").select(
        "airline_iata_code", "airline_name", *MEASURE_ORDER)


def airline_year_delay_rates(current: DataFrame, airlines: DataFrame) -> DataFrame:
    """Flights, delay rate and cancellation rate per airline per year."""
    m = performance_measures(current.withColumn("year", F.year("dt")), ["airline_iata_code", "year"])
    names = airlines.select(F.col("iata_code").alias("airline_iata_code"), F.col("name").alias("airline_name"))
    return join_dimension(m, names, "airline_iata_code").select(
        "airline_iata_code", "year", "airline_name", "flights", "delay_rate", "cancel_rate")


def _airport_performance(current: DataFrame, airports: DataFrame, role: str) -> DataFrame:
    m = performance_measures(current, [role])
    attrs = airports.select(F.col("iata_code").alias(role), F.col("name").alias("airport_name"), "iso_country")
    return join_dimension(m, attrs, role).select(role, "airport_name", "iso_country", *MEASURE_ORDER)


def origin_airport_performance(current: DataFrame, airports: DataFrame) -> DataFrame:
    """Performance measures per departure airport, with its name and country."""
    return _airport_performance(current, airports, "origin_airport")


def destination_airport_performance(current: DataFrame, airports: DataFrame) -> DataFrame:
    """Performance measures per arrival airport, with its name and country."""
    return _airport_performance(current, airports, "destination_airport")


def route_performance(current: DataFrame) -> DataFrame:
    """Performance measures per directed route."""
    return performance_measures(current, ["origin_airport", "destination_airport"])


def airline_month_performance(current: DataFrame) -> DataFrame:
    """Performance measures per airline per calendar month."""
    df = current.withColumns({"year": F.year("dt"), "month": F.month("dt")})
    return performance_measures(df, ["airline_iata_code", "year", "month"])


def country_performance(current: DataFrame, airports: DataFrame) -> DataFrame:
    """Performance measures per departure country (from the airport dimension),
    with the number of distinct departure airports in each."""
    attrs = airports.select(F.col("iata_code").alias("origin_airport"), "iso_country")
    df = join_dimension(current, attrs, "origin_airport")
    out = with_rates(df.groupBy("iso_country").agg(
        F.count_distinct("origin_airport").alias("airports"), *measure_columns()))
    return out.select("iso_country", "airports", *MEASURE_ORDER)


def country_pair_performance(current: DataFrame, airports: DataFrame) -> DataFrame:
    """Performance measures per (departure country, arrival country)."""
    org = airports.select(F.col("iata_code").alias("origin_airport"), F.col("iso_country").alias("origin_country"))
    dst = airports.select(F.col("iata_code").alias("destination_airport"),
                          F.col("iso_country").alias("dest_country"))
    df = join_dimension(join_dimension(current, org, "origin_airport"), dst, "destination_airport")
    m = performance_measures(df, ["origin_country", "dest_country"])
    return m.select("origin_country", "dest_country",
                    (F.col("origin_country") == F.col("dest_country")).alias("domestic"), *MEASURE_ORDER)


CALENDAR_LEVELS = ("total", "year", "semester", "quarter", "month", "day")


def calendar_rollup(current: DataFrame) -> DataFrame:
    """Performance measures at every calendar level, grand total to days.

    A rollup over (year, semester, quarter, month, day); grouping_id tells a
    subtotal row from a group whose date is NULL.
    """
    d = F.col("dt")
    df = current.select(F.year(d).alias("year"), semester(F.quarter(d)).alias("semester"),
                        F.quarter(d).alias("quarter"), F.month(d).alias("month"),
                        F.dayofmonth(d).alias("day"), "is_delayed", "is_cancelled", "delay_time")
    parts = ["year", "semester", "quarter", "month", "day"]
    g = df.rollup(*parts).agg(F.grouping_id().alias("_gid"), *measure_columns())
    # grouping_id has one bit per rolled-up column, the last column lowest;
    # the number of set bits counts the levels below this row's level.
    rolled = F.bit_count(F.col("_gid"))
    level = F.element_at(F.array(*[F.lit(x) for x in reversed(CALENDAR_LEVELS)]), rolled + 1)
    return with_rates(g).select(level.alias("level"), *parts, *MEASURE_ORDER)


def performance_by(flights: DataFrame, by: list[str], where=None) -> DataFrame:
    """Performance measures of (optionally filtered) flights grouped by any
    attributes, for example airline, airport, route or calendar parts of
    ``star_flights``."""
    df = flights if where is None else flights.where(where)
    return performance_measures(df, by)


def cause_breakdown(flights: DataFrame, cause: str, by: list[str] | str) -> DataFrame:
    """Count and share of each value of ``cause`` (such as main_delay_reason
    or cancellation_code) within each ``by`` group, among rows that have one;
    shares of a group sum to 1."""
    by = [by] if isinstance(by, str) else list(by)
    counts = flights.where(F.col(cause).isNotNull()).groupBy(*by, cause).agg(F.count(F.lit(1)).alias("flights"))
    return share_within(counts, "flights", by).select(*by, cause, "flights", "share")


def delay_cause_breakdown(current: DataFrame) -> DataFrame:
    """Count and share of each main delay cause per airline."""
    return cause_breakdown(current, "main_delay_reason", "airline_iata_code")


def cancellation_code_breakdown(current: DataFrame) -> DataFrame:
    """Count and share of each cancellation code per departure airport."""
    return cause_breakdown(current, "cancellation_code", "origin_airport")


def worst_routes(current: DataFrame, min_flights: int = 10, top: int = 10) -> DataFrame:
    """The ``top`` routes by delay rate among routes with enough flights."""
    routes = (current.where(F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull())
              .groupBy("origin_airport", "destination_airport")
              .agg(F.count(F.lit(1)).alias("flights"), F.count_if("is_delayed").alias("delayed"))
              .where(F.col("flights") >= min_flights)
              .withColumn("delay_rate", F.col("delayed") / F.col("flights")))
    order = [F.col("delay_rate").desc(), F.col("flights").desc(), F.col("origin_airport").asc(),
             F.col("destination_airport").asc()]
    ranked = routes.orderBy(*order).limit(top)
    w = Window.orderBy(*order)
    return ranked.select(F.row_number().over(w).alias("rank"), "origin_airport", "destination_airport",
                         "flights", "delay_rate")


def busiest_airports_by_year(current: DataFrame, top: int = 10) -> DataFrame:
    """Per year, the ``top`` airports by scheduled departures."""
    counts = (current.where(F.col("dt").isNotNull() & F.col("origin_airport").isNotNull())
              .groupBy(F.year("dt").alias("year"), "origin_airport")
              .agg(F.count(F.lit(1)).alias("departures"), F.count_if("is_cancelled").alias("cancelled")))
    w = Window.partitionBy("year").orderBy(F.col("departures").desc(), F.col("origin_airport").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("year", "rank", "origin_airport", "departures", "cancelled"))


def hourly_delay_profile(current: DataFrame) -> DataFrame:
    """Performance measures by scheduled departure hour (0 to 24)."""
    hour = F.get(F.split("crs_departure_time", ":"), 0).try_cast("int")
    return performance_measures(current.withColumn("hour", hour), ["hour"])


def weekday_delay_profile(current: DataFrame) -> DataFrame:
    """Performance measures per airline by ISO weekday (1 Monday to 7 Sunday)."""
    weekday = (F.dayofweek("dt") + 5) % 7 + 1
    return performance_measures(current.withColumn("weekday", weekday), ["airline_iata_code", "weekday"])


# Departure delay bands: label and lower bound in minutes (upper bound is the
# next band's lower bound).
DELAY_BANDS = (("early_or_on_time", None), ("1_14", 1), ("15_29", 15), ("30_59", 30),
               ("60_119", 60), ("120_239", 120), ("240_plus", 240))


def delay_band(minutes) -> F.Column:
    c = F.col(minutes) if isinstance(minutes, str) else minutes
    out = F.when(c <= 0, F.lit(DELAY_BANDS[0][0]))
    for label, low in DELAY_BANDS[:0:-1]:
        out = out.when(c >= low, F.lit(label))
    return out


def delay_minutes_histogram(current: DataFrame) -> DataFrame:
    """Departure delay minutes per airline in fixed bands, with shares."""
    df = current.where(F.col("delay_time").isNotNull()).withColumn("band", delay_band("delay_time"))
    counts = df.groupBy("airline_iata_code", "band").agg(F.count(F.lit(1)).alias("flights"))
    return share_within(counts, "flights", ["airline_iata_code"]).select(
        "airline_iata_code", "band", "flights", "share")


def airline_rank_by_year(current: DataFrame) -> DataFrame:
    """Airlines ranked by delay rate within each year, with the move since the
    previous year (positive when the rank improved)."""
    per = (current.where(F.col("dt").isNotNull() & F.col("airline_iata_code").isNotNull())
           .groupBy(F.year("dt").alias("year"), "airline_iata_code")
           .agg(F.count(F.lit(1)).alias("flights"), F.count_if("is_delayed").alias("delayed"))
           .withColumn("delay_rate", F.col("delayed") / F.col("flights")))
    ranked = per.withColumn("rank", F.rank().over(Window.partitionBy("year").orderBy("delay_rate")).cast("int"))
    w = Window.partitionBy("airline_iata_code").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("rank").over(w))
    out = ranked.withColumn("prev_rank", prev.cast("int"))
    return out.select("year", "airline_iata_code", "flights", "delay_rate", "rank", "prev_rank",
                      (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change"))


def airport_moving_average_delay(current: DataFrame, days: int = 7) -> DataFrame:
    """Per departure airport and day, the day's delay rate and the pooled rate
    over the trailing ``days`` calendar days."""
    daily = (current.where(F.col("dt").isNotNull() & F.col("origin_airport").isNotNull())
             .groupBy("origin_airport", "dt")
             .agg(F.count(F.lit(1)).alias("flights"), F.count_if("is_delayed").alias("delayed")))
    w = (Window.partitionBy("origin_airport").orderBy(F.unix_date("dt"))
         .rangeBetween(-(days - 1), Window.currentRow))
    out = daily.withColumns({"flights_7d": F.sum("flights").over(w), "_d7": F.sum("delayed").over(w)})
    return out.select("origin_airport", "dt", "flights", (F.col("delayed") / F.col("flights")).alias("delay_rate"),
                      "flights_7d", (F.col("_d7") / F.col("flights_7d")).alias("delay_rate_7d"))


def airline_cumulative_flights(current: DataFrame) -> DataFrame:
    """Monthly flights per airline with running totals in calendar order."""
    monthly = (current.where(F.col("dt").isNotNull())
               .groupBy("airline_iata_code", F.year("dt").alias("year"), F.month("dt").alias("month"))
               .agg(F.count(F.lit(1)).alias("flights"), F.count_if("is_cancelled").alias("_c")))
    w = (Window.partitionBy("airline_iata_code").orderBy("year", "month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select("airline_iata_code", "year", "month", "flights",
                          F.sum("flights").over(w).alias("cumulative_flights"),
                          F.sum("_c").over(w).alias("cancelled_cumulative"))


def monthly_cancellation_pivot(current: DataFrame) -> DataFrame:
    """Cancellation rate per airline with one column per calendar month."""
    df = current.where(F.col("dt").isNotNull()).withColumn("_m", F.month("dt"))
    aggs = [F.count(F.lit(1)).alias("flights")]
    for m in range(1, 13):
        in_m = F.col("_m") == m
        aggs.append((F.count_if(in_m & F.col("is_cancelled")) / F.nullif(F.count_if(in_m), F.lit(0)))
                    .alias(f"m{m:02d}"))
    return df.groupBy("airline_iata_code").agg(*aggs)


def airline_share_by_airport(current: DataFrame) -> DataFrame:
    """Each airline's share of departures per airport, leader marked."""
    counts = current.groupBy("origin_airport", "airline_iata_code").agg(F.count(F.lit(1)).alias("flights"))
    shares = share_within(counts, "flights", ["origin_airport"])
    w = Window.partitionBy("origin_airport").orderBy(F.col("flights").desc(),
                                                     F.col("airline_iata_code").asc_nulls_last())
    return shares.select("origin_airport", "airline_iata_code", "flights", "share",
                         (F.row_number().over(w) == 1).alias("is_leader"))


PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def exact_delay_percentiles(current: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of departure delay
    minutes per airline."""
    out = nearest_rank_percentiles(current, ["airline_iata_code"], "delay_time", PERCENTILES)
    return out.select("airline_iata_code", F.col("n").cast("bigint").alias("n"),
                      *[F.col(k).cast("int").alias(k) for k in PERCENTILES])


def hub_concentration(current: DataFrame) -> DataFrame:
    """Airlines per departure airport and the sum of squared airline shares."""
    counts = (current.where(F.col("origin_airport").isNotNull())
              .groupBy("origin_airport", "airline_iata_code").agg(F.count(F.lit(1)).alias("c")))
    g = counts.groupBy("origin_airport").agg(
        F.sum("c").alias("departures"), F.count(F.lit(1)).alias("airlines"),
        F.sum(F.col("c").cast("double") * F.col("c")).alias("_sq"), F.max("c").alias("_top"))
    return g.select("origin_airport", "departures", "airlines",
                    (F.col("_sq") / F.col("departures") / F.col("departures")).alias("hhi"),
                    (F.col("_top") / F.col("departures")).alias("top_share"))


def storm_days(current: DataFrame, min_flights: int = 4, min_share: float = 0.25) -> DataFrame:
    """Airport days on which weather cancelled or mainly delayed a large part
    of departures."""
    g = (current.where(F.col("dt").isNotNull() & F.col("origin_airport").isNotNull())
         .groupBy("origin_airport", "dt")
         .agg(F.count(F.lit(1)).alias("flights"),
              F.count_if(F.col("is_cancelled") & (F.col("cancellation_code") == "B")).alias("weather_cancelled"),
              F.count_if(F.col("main_delay_reason") == "weather").alias("weather_delayed")))
    g = g.withColumn("weather_share", (F.col("weather_cancelled") + F.col("weather_delayed")) / F.col("flights"))
    return g.where((F.col("flights") >= min_flights) & (F.col("weather_share") >= min_share))


def airport_delay_anomalies(current: DataFrame, min_flights: int = 3, min_days: int = 20,
                            min_z: float = 2.5) -> DataFrame:
    """Airport days whose delay rate lies ``min_z`` standard deviations above
    the airport's mean daily rate."""
    daily = (current.where(F.col("dt").isNotNull() & F.col("origin_airport").isNotNull())
             .groupBy("origin_airport", "dt")
             .agg(F.count(F.lit(1)).alias("flights"), F.count_if("is_delayed").alias("delayed"))
             .where(F.col("flights") >= min_flights)
             .withColumn("delay_rate", F.col("delayed") / F.col("flights")))
    w = Window.partitionBy("origin_airport")
    stats = daily.withColumns({"mean_rate": F.avg("delay_rate").over(w),
                               "sd_rate": F.stddev_pop("delay_rate").over(w),
                               "_days": F.count(F.lit(1)).over(w)})
    stats = stats.where((F.col("_days") >= min_days) & (F.col("sd_rate") > 0))
    z = (F.col("delay_rate") - F.col("mean_rate")) / F.col("sd_rate")
    return stats.withColumn("z", z).where(F.col("z") >= min_z).select(
        "origin_airport", "dt", "flights", "delay_rate", "mean_rate", "sd_rate", "z")


def on_time_streaks(current: DataFrame, max_rate: float = 0.2) -> DataFrame:
    """Per airline, the longest run of consecutive days with a delay rate
    under ``max_rate``."""
    from flightmart.operators import longest_streaks

    days = (current.where(F.col("dt").isNotNull() & F.col("airline_iata_code").isNotNull())
            .groupBy("airline_iata_code", "dt")
            .agg((F.count_if("is_delayed") / F.count(F.lit(1)) < max_rate).alias("good")))
    return longest_streaks(days, "airline_iata_code", "dt", "good")


def sampled_delay_rate(current: DataFrame, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Delay rate per airline estimated from a Bernoulli sample of flights."""
    s = current.sample(withReplacement=False, fraction=fraction, seed=seed)
    return s.groupBy("airline_iata_code").agg(
        F.count(F.lit(1)).alias("sampled"),
        (F.count_if("is_delayed") / F.count(F.lit(1))).alias("est_delay_rate"))


def schedule_padding_by_route(current: DataFrame) -> DataFrame:
    """Scheduled against actual gate-to-gate minutes per directed route."""
    df = current.where(F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull()
                       & F.col("crs_elapsed_time").isNotNull() & F.col("actual_elapsed_time").isNotNull())
    g = df.groupBy("origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("crs_elapsed_time").alias("avg_scheduled"),
        F.avg("actual_elapsed_time").alias("avg_actual"),
        F.avg((F.col("actual_elapsed_time") < F.col("crs_elapsed_time")).cast("int")).alias("early_share"))
    return g.select("origin_airport", "destination_airport", "flights", "avg_scheduled", "avg_actual",
                    (F.col("avg_scheduled") - F.col("avg_actual")).alias("avg_padding"), "early_share")


def airline_on_time_trend(current: DataFrame) -> DataFrame:
    """Monthly delay rate per airline with the change against the same month
    one year earlier (NULL when the airline had no flights then)."""
    monthly = (current.where(F.col("dt").isNotNull())
               .groupBy("airline_iata_code", F.year("dt").alias("year"), F.month("dt").alias("month"))
               .agg(F.count(F.lit(1)).alias("flights"), F.count_if("is_delayed").alias("_d"))
               .withColumn("delay_rate", F.col("_d") / F.col("flights")))
    w = Window.partitionBy("airline_iata_code", "month").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("delay_rate").over(w))
    out = monthly.withColumn("prev_year_delay_rate", prev)
    return out.select("airline_iata_code", "year", "month", "flights", "delay_rate", "prev_year_delay_rate",
                      (F.col("delay_rate") - F.col("prev_year_delay_rate")).alias("change"))
