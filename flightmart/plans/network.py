"""The route network: lifespans, degrees, connections, components,
PageRank and reachability from the busiest airport."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions import clock_minutes
from flightmart.operators import connected_components, hops_from, pagerank, undirected_nodes
from flightmart.sources.writers import materialize, stored


def _with_codes(current: DataFrame) -> DataFrame:
    return current.where(F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull())


def _operated(current: DataFrame) -> F.Column:
    return ~F.coalesce(F.col("is_cancelled"), F.lit(False))


def route_counts(current: DataFrame) -> DataFrame:
    """(src, dst, flights, operated) per directed route, stored: the flights are
    read once, however often a report goes over the network."""
    coded = _with_codes(current)
    return stored(coded.groupBy(F.col("origin_airport").alias("src"), F.col("destination_airport").alias("dst"))
                  .agg(F.count(F.lit(1)).alias("flights"), F.count_if(_operated(coded)).alias("operated")), "routes")


def route_lifespan(current: DataFrame) -> DataFrame:
    """First and last flight date, active days and flights per directed route."""
    df = _with_codes(current).where(F.col("dt").isNotNull())
    return df.groupBy("origin_airport", "destination_airport").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
        F.count_distinct("dt").alias("active_days"), F.count(F.lit(1)).alias("flights"))


def new_routes_by_year(current: DataFrame) -> DataFrame:
    """Per year: routes flown, routes flown for the first time, and for the last."""
    df = _with_codes(current).where(F.col("dt").isNotNull())
    per_year = df.groupBy("origin_airport", "destination_airport", F.year("dt").alias("year")).agg(
        F.min("dt").alias("_first"), F.max("dt").alias("_last"))
    w = Window.partitionBy("origin_airport", "destination_airport")
    marked = per_year.withColumns({
        "_is_first": F.col("year") == F.min("year").over(w),
        "_is_last": F.col("year") == F.max("year").over(w),
    })
    return marked.groupBy("year").agg(
        F.count(F.lit(1)).alias("active_routes"), F.count_if("_is_first").alias("new_routes"),
        F.count_if("_is_last").alias("last_routes"))


def airport_degree(current: DataFrame) -> DataFrame:
    """Distinct destinations, origins and partners of each airport."""
    edges = (_with_codes(current).where(F.col("origin_airport") != F.col("destination_airport"))
             .select(F.col("origin_airport").alias("u"), F.col("destination_airport").alias("v")).distinct())
    out_deg = edges.select(F.col("u").alias("airport"), F.lit(1).alias("o"), F.lit(0).alias("i"))
    in_deg = edges.select(F.col("v").alias("airport"), F.lit(0).alias("o"), F.lit(1).alias("i"))
    degrees = out_deg.union(in_deg).groupBy("airport").agg(
        F.sum("o").cast("bigint").alias("out_degree"), F.sum("i").cast("bigint").alias("in_degree"))
    pairs = edges.union(edges.select("v", "u")).distinct()
    partners = pairs.groupBy(F.col("u").alias("airport")).agg(F.count(F.lit(1)).alias("partners"))
    return degrees.join(partners, "airport").select("airport", "out_degree", "in_degree", "partners")


def same_day_connections(current: DataFrame, min_gap: int = 45, max_gap: int = 180) -> DataFrame:
    """Scheduled same-day connections per airport.

    A connection is an arrival at h followed, on the same date, by a departure
    from h to a place other than the arrival's origin, ``min_gap`` to
    ``max_gap`` minutes later.  Pairs are never materialised: for each arrival
    a range window counts the departures in its time window at the airport,
    minus those heading back to the arrival's origin; for each departure the
    mirror window tells whether any arrival feeds it, which gives the onward
    destinations.  Window partitions are one airport-day.
    """
    ok = (_with_codes(current).where(_operated(current) & F.col("dt").isNotNull()
                                     & F.col("crs_departure_time").isNotNull()
                                     & F.col("crs_arrival_time").isNotNull())
          .withColumns({"_dep": clock_minutes("crs_departure_time"), "_arr": clock_minutes("crs_arrival_time")}))
    arrivals = ok.where(F.col("_arr") >= F.col("_dep")).select(
        F.col("destination_airport").alias("h"), "dt", F.col("_arr").alias("t"),
        F.col("origin_airport").alias("other"), F.lit(0).alias("is_dep"))
    departures = ok.select(F.col("origin_airport").alias("h"), "dt", F.col("_dep").alias("t"),
                           F.col("destination_airport").alias("other"), F.lit(1).alias("is_dep"))
    ev = arrivals.union(departures)
    day = Window.partitionBy("h", "dt").orderBy("t")
    same = Window.partitionBy("h", "dt", "other").orderBy("t")
    def count_in(flag, w):
        # A frame holding no rows sums to NULL; it counts none.
        return F.coalesce(F.sum(flag).over(w), F.lit(0))

    fwd_all = count_in(F.col("is_dep"), day.rangeBetween(min_gap, max_gap))
    fwd_same = count_in(F.col("is_dep"), same.rangeBetween(min_gap, max_gap))
    back_all = count_in(1 - F.col("is_dep"), day.rangeBetween(-max_gap, -min_gap))
    back_same = count_in(1 - F.col("is_dep"), same.rangeBetween(-max_gap, -min_gap))
    counted = ev.withColumns({"_fa": fwd_all, "_fs": fwd_same, "_ba": back_all, "_bs": back_same})
    per = counted.groupBy("h").agg(
        F.sum(F.when(F.col("is_dep") == 0, F.col("_fa") - F.col("_fs"))).alias("connections"),
        F.count_distinct(F.when((F.col("is_dep") == 1) & (F.col("_ba") - F.col("_bs") > 0),
                                F.col("other"))).alias("onward_destinations"))
    return per.where(F.col("connections") > 0).select(
        F.col("h").alias("airport"), F.col("connections").cast("bigint"), "onward_destinations")


def route_components(current: DataFrame) -> DataFrame:
    """Connected groups of airports (direction ignored), named by their
    smallest code, with their size."""
    labels = connected_components(route_counts(current))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("airport"), "component", "size")


def airport_pagerank(current: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of airports over operated departures weighted by flight counts."""
    routes = route_counts(current)
    weights = routes.where("operated > 0 and src != dst").select("src", "dst", F.col("operated").cast("double").alias("w"))
    ranks = pagerank(weights, undirected_nodes(routes), damping=damping)
    return ranks.select(F.col("node").alias("airport"), "rank")


def busiest_origin(routes: DataFrame) -> str | None:
    """The departure airport with the most flights (ties: smallest code)."""
    top = (routes.groupBy("src").agg(F.sum("flights").alias("n"))
           .orderBy(F.col("n").desc(), F.col("src").asc()).limit(1).collect())
    return top[0]["src"] if top else None


def hops_from_hub(current: DataFrame) -> DataFrame:
    """Fewest operated legs from the busiest departure airport to each airport."""
    routes = route_counts(current)
    hub = busiest_origin(routes)
    if hub is None:
        return routes.sparkSession.createDataFrame([], "airport string, hops int, hub string")
    reached = hops_from(routes.where("operated > 0"), hub)
    return reached.select(F.col("node").alias("airport"), F.col("hops").cast("int"), F.lit(hub).alias("hub"))


def flight_number_route_reuse(current: DataFrame) -> DataFrame:
    """Flight numbers an airline flies on two or more directed routes."""
    df = _with_codes(current).where(F.col("airline_iata_code").isNotNull() & F.col("flight_number").isNotNull())
    per_route = df.groupBy("airline_iata_code", "flight_number", "origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("c"))
    g = per_route.groupBy("airline_iata_code", "flight_number").agg(
        F.count(F.lit(1)).alias("routes"), F.sum("c").alias("flights"), F.max("c").alias("_top"))
    return g.where(F.col("routes") >= 2).select(
        "airline_iata_code", "flight_number", "routes", "flights",
        (F.col("_top") / F.col("flights")).alias("top_route_share"))


def route_reliability(current: DataFrame, prior_flights: int = 20) -> DataFrame:
    """(origin_airport, destination_airport, reliability): the share of good
    flights per directed route, drawn towards the overall share by
    ``prior_flights``, so that a few flights prove little.

    A good flight is neither delayed nor cancelled.
    """
    good = ~F.col("is_delayed") & ~F.coalesce("is_cancelled", F.lit(False))
    routes = materialize(current.where("origin_airport != destination_airport")
                         .groupBy("origin_airport", "destination_airport")
                         .agg(F.count("*").alias("flights"), F.count_if(good).alias("good")))
    share = routes.agg(F.sum("good") / F.sum("flights")).first()[0] or 0.0
    return routes.select("origin_airport", "destination_airport", (
        (F.col("good") + prior_flights * share) / (F.col("flights") + prior_flights)).alias("reliability"))


def most_reliable_trips(routes: DataFrame) -> DataFrame:
    """The most reliable chain of routes between every two airports that some
    chain joins; a trip's reliability is the product of its routes'.

    Every round extends the trips that the last one improved by one route and
    keeps what beats the best trip known, so there are as many rounds as the
    longest best trip has routes.  Candidates are numbers only and are reduced
    before the shuffle; paths are attached to the few that improve.  No route is
    above 1, so a trip through the same airport twice never beats the shorter
    one found before it.
    """
    spark = routes.sparkSession
    codes = undirected_nodes(routes, "origin_airport", "destination_airport")
    codes = materialize(codes.withColumn("id", F.monotonically_increasing_id()))
    number = lambda column, name: codes.select(F.col("node").alias(column), F.col("id").alias(name))
    legs = materialize(routes.join(number("origin_airport", "start"), "origin_airport")
                       .join(number("destination_airport", "stop"), "destination_airport"))
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    best = improved = legs.select("start", "stop", "reliability", F.array("origin_airport", "destination_airport").alias("path"))
    legs = legs.select(F.col("start").alias("via"), F.col("stop").alias("next"), F.col("reliability").alias("leg"),
                       "destination_airport")
    while not improved.isEmpty():
        trips = improved.select("start", F.col("stop").alias("via"), "reliability").repartition(width, "start")
        product = F.col("reliability") * F.col("leg")
        longer = (trips.join(legs, "via").where("start != next").groupBy("start", F.col("next").alias("stop"))
                  .agg(F.max(product).alias("longer"), F.max_by("via", product).alias("via")))
        better = (longer.join(best.select("start", "stop", "reliability"), ["start", "stop"], "left")
                  .where("reliability is null or longer > reliability"))
        improved = materialize(
            better.join(improved.select("start", F.col("stop").alias("via"), "path"), ["start", "via"])
            .join(codes.select(F.col("id").alias("stop"), "node"), "stop")
            .select("start", "stop", F.col("longer").alias("reliability"), F.array_append("path", F.col("node")).alias("path")))
        best = materialize(best.join(improved, ["start", "stop"], "left_anti").union(improved))
    return best.select(F.element_at("path", 1).alias("origin_airport"), F.element_at("path", -1).alias("destination_airport"),
                       "reliability", "path")
