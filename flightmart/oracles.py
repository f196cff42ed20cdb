"""Reference SQL, per query, stating its result over the raw tables.

Each statement runs in DuckDB with the raw tables registered as views under
their names (``flight_records``, ``airline_registry``, ``airport_codes``).
The statements are written from the definitions of the reports, directly
in SQL (pairs joined, ranks numbered), as an independent statement of what
each Spark job must return; tests compare the two.
"""

from __future__ import annotations

from flightmart.sources.schemas import AIRLINE_COLUMNS, AIRPORT_COLUMNS, FLIGHT_TEXT_COLUMNS

NUMERIC = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
WHOLE = r"\s*[+-]?[0-9]+\s*"


def _int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{NUMERIC}') THEN TRY_CAST(trunc(TRY_CAST(trim({x}) AS DOUBLE)) AS INTEGER) END)"


def _float(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{NUMERIC}') THEN TRY_CAST(trim({x}) AS FLOAT) END)"


def _date(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({x} AS DATE) END)"


def _clock(x: str) -> str:
    i = _int(x)
    return f"(CASE WHEN {i} IS NOT NULL THEN substr(printf('%04d', {i}), 1, 2) || ':' || substr(printf('%04d', {i}), 3) END)"


def _nullif_all(cols, table: str, extra: str = "") -> str:
    body = ", ".join(f"nullif({c}, '') AS {c}" for c in cols)
    return f"SELECT {body}{extra} FROM {table}"


RAW = _nullif_all(FLIGHT_TEXT_COLUMNS, "flight_records", ", received_at")
RAW_EXTRA_COLS = ("dep_delay", "arr_delay", "taxi_out", "taxi_in", "distance", "diverted", "carrier_delay",
                  "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay")

_M = f"greatest({_int('carrier_delay')}, {_int('weather_delay')}, {_int('nas_delay')}, {_int('security_delay')})"
DERIVED = f"""
SELECT {_date('fl_date')} AS dt, op_carrier AS airline_iata_code, {_int('op_carrier_fl_num')} AS flight_number,
  origin AS origin_airport, dest AS destination_airport,
  {_clock('crs_dep_time')} AS crs_departure_time, {_clock('dep_time')} AS departure_time,
  {_clock('crs_arr_time')} AS crs_arrival_time, {_clock('arr_time')} AS arrival_time,
  {_clock('wheels_off')} AS wheels_off_time, {_clock('wheels_on')} AS wheels_on_time,
  {_int('air_time')} AS air_time, {_int('crs_elapsed_time')} AS crs_elapsed_time,
  {_int('actual_elapsed_time')} AS actual_elapsed_time, {_int('dep_delay')} AS delay_time,
  coalesce({_int('dep_delay')} > 0, false) AS is_delayed,
  coalesce({_int('carrier_delay')} > 0, false) AS delay_is_carrier,
  {_int('cancelled')} = 1 AS is_cancelled, cancellation_code,
  CASE WHEN {_M} IS NULL OR {_M} = 0 THEN NULL
       WHEN {_int('carrier_delay')} = {_M} THEN 'carrier' WHEN {_int('weather_delay')} = {_M} THEN 'weather'
       WHEN {_int('nas_delay')} = {_M} THEN 'nas' WHEN {_int('security_delay')} = {_M} THEN 'security' END
    AS main_delay_reason,
  received_at, source_file, fl_date, op_carrier, op_carrier_fl_num, {", ".join("raw." + c for c in RAW_EXTRA_COLS)}
FROM raw"""

FACT_COLS = ("dt, airline_iata_code, flight_number, origin_airport, destination_airport, crs_departure_time, "
             "departure_time, crs_arrival_time, arrival_time, wheels_off_time, wheels_on_time, air_time, "
             "crs_elapsed_time, actual_elapsed_time, delay_time, is_delayed, delay_is_carrier, is_cancelled, "
             "cancellation_code, main_delay_reason, pk")

_ORDER_CURRENT = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "received_at", "dt", "airline_iata_code", "flight_number", "origin_airport", "destination_airport",
    "crs_departure_time", "departure_time", "crs_arrival_time", "arrival_time", "air_time", "crs_elapsed_time",
    "actual_elapsed_time", "delay_time", "is_delayed", "delay_is_carrier", "is_cancelled", "cancellation_code",
    "main_delay_reason", "wheels_off_time", "wheels_on_time") + RAW_EXTRA_COLS)

BASE = f"""WITH raw AS ({RAW}),
d0 AS ({DERIVED}),
fact AS (SELECT *, concat(coalesce(CAST(dt AS VARCHAR), '-'), coalesce(crs_departure_time, '-'),
  coalesce(airline_iata_code, '-'), coalesce(CAST(flight_number AS VARCHAR), '-')) AS pk FROM d0),
cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY pk ORDER BY {_ORDER_CURRENT}) AS rn
  FROM fact) WHERE rn = 1),
reg AS ({_nullif_all(AIRLINE_COLUMNS, "airline_registry")}),
dim_airlines AS (SELECT iata AS iata_code, icao AS icao_code, name, callsign, country, active = 'Y' AS active
  FROM (SELECT *, row_number() OVER (PARTITION BY iata ORDER BY (active = 'Y') DESC NULLS LAST, airline_id ASC) AS rn
        FROM reg WHERE iata IS NOT NULL AND iata NOT IN ('&T', '++', '-+', '--', '..', '-')) WHERE rn = 1),
apt AS (SELECT * FROM airport_codes),
cand AS (SELECT iata_code, name, {_int('elevation_ft')} AS elevation, gps_code, iso_country, iso_region,
  municipality, type,
  {_float("CASE WHEN strpos(coordinates, ',') > 0 THEN substr(coordinates, 1, strpos(coordinates, ',') - 1) ELSE coordinates END")} AS longitude,
  {_float("CASE WHEN strpos(coordinates, ',') > 0 THEN substr(coordinates, strpos(coordinates, ',') + 1) END")} AS latitude,
  ident,
  coalesce(CASE type WHEN 'large_airport' THEN 1 WHEN 'medium_airport' THEN 2 WHEN 'small_airport' THEN 3
    WHEN 'heliport' THEN 4 WHEN 'seaplane_base' THEN 5 WHEN 'closed' THEN 6 END,
    CASE WHEN regexp_full_match(type, '{WHOLE}') THEN TRY_CAST(trim(type) AS BIGINT) END) AS type_rank
  FROM apt WHERE iata_code IS NOT NULL AND iata_code NOT IN ('-', '0')),
ranked_airports AS (SELECT *, row_number() OVER (PARTITION BY iata_code ORDER BY type_rank ASC NULLS FIRST,
  name ASC NULLS FIRST, elevation ASC NULLS FIRST, gps_code ASC NULLS FIRST, iso_country ASC NULLS FIRST,
  iso_region ASC NULLS FIRST, municipality ASC NULLS FIRST, type ASC NULLS FIRST, longitude ASC NULLS FIRST,
  latitude ASC NULLS FIRST, ident ASC NULLS FIRST) AS rn FROM cand),
dim_airports AS (SELECT iata_code, name, elevation, gps_code, iso_country, iso_region, municipality, type,
  longitude, latitude FROM ranked_airports WHERE rn = 1)
"""

MEASURES = ("count(*) AS flights, count_if(is_delayed) AS delayed, count_if(is_cancelled) AS cancelled, "
            "count_if(is_delayed) / count(*) AS delay_rate, count_if(is_cancelled) / count(*) AS cancel_rate, "
            "avg(delay_time) AS mean_delay")


def _q(body: str) -> str:
    text = body.lstrip()
    if text.startswith("WITH "):
        return BASE.rstrip() + ",\n" + text[5:]
    return BASE + body


BUILD_DIM_AIRLINES = _q("SELECT * FROM dim_airlines")
BUILD_DIM_AIRLINES_NUMERIC_IDS = _q(f"""SELECT iata AS iata_code, icao AS icao_code, name, callsign, country,
  active = 'Y' AS active FROM (SELECT *, row_number() OVER (PARTITION BY iata ORDER BY (active = 'Y') DESC NULLS LAST,
  CASE WHEN regexp_full_match(airline_id, '{WHOLE}') THEN TRY_CAST(trim(airline_id) AS BIGINT) END ASC NULLS LAST,
  airline_id ASC) AS rn FROM reg WHERE iata IS NOT NULL AND iata NOT IN ('&T', '++', '-+', '--', '..', '-'))
  WHERE rn = 1""")
BUILD_DIM_AIRPORTS = _q("SELECT * FROM dim_airports")
BUILD_DIM_AIRPORTS_UNKNOWN_LAST = _q("""SELECT iata_code, name, elevation, gps_code, iso_country, iso_region,
  municipality, type, longitude, latitude FROM (SELECT *, row_number() OVER (PARTITION BY iata_code ORDER BY
  type_rank ASC NULLS LAST, name ASC NULLS FIRST, elevation ASC NULLS FIRST, gps_code ASC NULLS FIRST,
  iso_country ASC NULLS FIRST, iso_region ASC NULLS FIRST, municipality ASC NULLS FIRST, type ASC NULLS FIRST,
  longitude ASC NULLS FIRST, latitude ASC NULLS FIRST, ident ASC NULLS FIRST) AS rn2 FROM cand) WHERE rn2 = 1""")
AIRPORT_CODE_CONFLICTS = _q("""SELECT c.iata_code, c.records, c.types, r.ident AS kept_ident, r.type AS kept_type
  FROM (SELECT iata_code, count(*) AS records, count(DISTINCT type) AS types FROM cand GROUP BY iata_code
        HAVING count(*) >= 2) c JOIN ranked_airports r ON r.iata_code = c.iata_code AND r.rn = 1""")
BUILD_DIM_DATE = _q("""SELECT dt, CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month,
  CAST(day(dt) AS INTEGER) AS day, CAST(quarter(dt) AS INTEGER) AS quarter,
  CASE WHEN quarter(dt) <= 2 THEN 1 ELSE 2 END AS semester FROM (SELECT DISTINCT dt FROM fact)""")
BUILD_FCT_FLIGHTS = _q(f"SELECT {FACT_COLS} FROM fact")
FACT_KEY_REPORT = _q("""SELECT count(*) AS n_rows, count(DISTINCT pk) + max(CASE WHEN pk IS NULL THEN 1 ELSE 0 END)
  AS n_keys, count_if(pk IS NULL) AS n_null,
  count(*) = count(DISTINCT pk) + max(CASE WHEN pk IS NULL THEN 1 ELSE 0 END) AND count_if(pk IS NULL) = 0 AS passed
  FROM fact""")
FACT_PREVIEW = _q("""SELECT pk, dt, crs_departure_time FROM fact
  ORDER BY pk ASC NULLS FIRST, dt ASC NULLS FIRST, crs_departure_time ASC NULLS FIRST LIMIT 20""")
CURRENT_COLS = ("pk, dt, airline_iata_code, flight_number, origin_airport, destination_airport, crs_departure_time, "
                "departure_time, crs_arrival_time, arrival_time, air_time, crs_elapsed_time, actual_elapsed_time, "
                "delay_time, is_delayed, delay_is_carrier, is_cancelled, cancellation_code, main_delay_reason, "
                "received_at")
UPSERT_FLIGHT_CORRECTIONS = _q(f"SELECT {CURRENT_COLS} FROM cur")
STAR_FLIGHTS = _q("""SELECT c.pk, c.dt, CAST(year(c.dt) AS INTEGER) AS year, CAST(quarter(c.dt) AS INTEGER) AS quarter,
  CAST(month(c.dt) AS INTEGER) AS month, CASE WHEN quarter(c.dt) <= 2 THEN 1 ELSE 2 END AS semester,
  c.airline_iata_code, a.name AS airline_name, a.country AS airline_country, a.active AS airline_active,
  c.origin_airport, o.name AS origin_name, o.iso_country AS origin_country,
  c.destination_airport, d.name AS dest_name, d.iso_country AS dest_country,
  c.delay_time, c.is_delayed, c.is_cancelled
  FROM cur c LEFT JOIN dim_airlines a ON a.iata_code = c.airline_iata_code
  LEFT JOIN dim_airports o ON o.iata_code = c.origin_airport
  LEFT JOIN dim_airports d ON d.iata_code = c.destination_airport""")
LOAD_COLS = ("dt, airline_iata_code, flight_number, origin_airport, destination_airport, crs_departure_time, "
             "departure_time, delay_time, is_delayed, is_cancelled, main_delay_reason, pk")
APPEND_FACT_DELIVERIES = _q(f"SELECT {LOAD_COLS} FROM fact")
LOAD_DAILY = _q(f"""SELECT {LOAD_COLS} FROM (SELECT *, CAST(received_at AS DATE) AS day,
  max(CAST(received_at AS DATE)) OVER (PARTITION BY dt) AS last_day FROM fact) WHERE day = last_day""")
RESUME_FACT_APPENDS = _q("""SELECT source_file, dt, airline_iata_code, flight_number, crs_departure_time, delay_time,
  is_cancelled, pk FROM fact""")
AIRLINE_PERFORMANCE = _q(f"""SELECT m.airline_iata_code, a.name AS airline_name, m.* EXCLUDE (airline_iata_code)
  FROM (SELECT airline_iata_code, {MEASURES} FROM cur GROUP BY airline_iata_code) m
  LEFT JOIN dim_airlines a ON a.iata_code = m.airline_iata_code""")
AIRLINE_YEAR_DELAY_RATES = _q("""SELECT m.airline_iata_code, m.year, a.name AS airline_name, m.flights, m.delay_rate,
  m.cancel_rate FROM (SELECT airline_iata_code, CAST(year(dt) AS INTEGER) AS year, count(*) AS flights,
  count_if(is_delayed) / count(*) AS delay_rate, count_if(is_cancelled) / count(*) AS cancel_rate
  FROM cur GROUP BY ALL) m LEFT JOIN dim_airlines a ON a.iata_code = m.airline_iata_code""")


def _airport_perf(role: str) -> str:
    return _q(f"""SELECT m.{role}, a.name AS airport_name, a.iso_country, m.* EXCLUDE ({role})
  FROM (SELECT {role}, {MEASURES} FROM cur GROUP BY {role}) m LEFT JOIN dim_airports a ON a.iata_code = m.{role}""")


ORIGIN_AIRPORT_PERFORMANCE = _airport_perf("origin_airport")
DESTINATION_AIRPORT_PERFORMANCE = _airport_perf("destination_airport")
ROUTE_PERFORMANCE = _q(f"SELECT origin_airport, destination_airport, {MEASURES} FROM cur GROUP BY ALL")
AIRLINE_MONTH_PERFORMANCE = _q(f"""SELECT airline_iata_code, CAST(year(dt) AS INTEGER) AS year,
  CAST(month(dt) AS INTEGER) AS month, {MEASURES} FROM cur GROUP BY ALL""")
COUNTRY_PERFORMANCE = _q(f"""SELECT a.iso_country, count(DISTINCT c.origin_airport) AS airports, {MEASURES}
  FROM cur c LEFT JOIN dim_airports a ON a.iata_code = c.origin_airport GROUP BY a.iso_country""")
COUNTRY_PAIR_PERFORMANCE = _q(f"""SELECT o.iso_country AS origin_country, d.iso_country AS dest_country,
  o.iso_country = d.iso_country AS domestic, {MEASURES}
  FROM cur c LEFT JOIN dim_airports o ON o.iata_code = c.origin_airport
  LEFT JOIN dim_airports d ON d.iata_code = c.destination_airport GROUP BY ALL""")
_CAL = """(SELECT CAST(year(dt) AS INTEGER) AS year, CASE WHEN quarter(dt) <= 2 THEN 1 ELSE 2 END AS semester,
  CAST(quarter(dt) AS INTEGER) AS quarter, CAST(month(dt) AS INTEGER) AS month, CAST(day(dt) AS INTEGER) AS day,
  is_delayed, is_cancelled, delay_time FROM cur)"""
CALENDAR_ROLLUP = _q(f"""SELECT CASE grouping(year, semester, quarter, month, day) WHEN 31 THEN 'total'
  WHEN 15 THEN 'year' WHEN 7 THEN 'semester' WHEN 3 THEN 'quarter' WHEN 1 THEN 'month' ELSE 'day' END AS level,
  year, semester, quarter, month, day, {MEASURES} FROM {_CAL} t
  GROUP BY ROLLUP (year, semester, quarter, month, day)""")
DELAY_CAUSE_BREAKDOWN = _q("""SELECT airline_iata_code, main_delay_reason, count(*) AS flights,
  count(*) / sum(count(*)) OVER (PARTITION BY airline_iata_code) AS share FROM cur
  WHERE main_delay_reason IS NOT NULL GROUP BY airline_iata_code, main_delay_reason""")
CANCELLATION_CODE_BREAKDOWN = _q("""SELECT origin_airport, cancellation_code, count(*) AS flights,
  count(*) / sum(count(*)) OVER (PARTITION BY origin_airport) AS share FROM cur
  WHERE cancellation_code IS NOT NULL GROUP BY origin_airport, cancellation_code""")
WORST_ROUTES_TOP10 = _q("""SELECT CAST(row_number() OVER (ORDER BY delay_rate DESC, flights DESC, origin_airport,
  destination_airport) AS INTEGER) AS rank, origin_airport, destination_airport, flights, delay_rate
  FROM (SELECT origin_airport, destination_airport, count(*) AS flights, count_if(is_delayed) / count(*) AS delay_rate
        FROM cur WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL GROUP BY ALL
        HAVING count(*) >= 10) QUALIFY rank <= 10""")
BUSIEST_AIRPORTS_BY_YEAR = _q("""SELECT year, CAST(rank AS INTEGER) AS rank, origin_airport, departures, cancelled FROM (
  SELECT CAST(year(dt) AS INTEGER) AS year, origin_airport, count(*) AS departures,
  count_if(is_cancelled) AS cancelled, row_number() OVER (PARTITION BY year(dt) ORDER BY count(*) DESC,
  origin_airport) AS rank FROM cur WHERE dt IS NOT NULL AND origin_airport IS NOT NULL
  GROUP BY year(dt), origin_airport)
  WHERE rank <= 10""")
HOURLY_DELAY_PROFILE = _q(f"""SELECT TRY_CAST(split_part(crs_departure_time, ':', 1) AS INTEGER) AS hour, {MEASURES}
  FROM cur GROUP BY ALL""")
WEEKDAY_DELAY_PROFILE = _q(f"""SELECT airline_iata_code, CAST(isodow(dt) AS INTEGER) AS weekday, {MEASURES}
  FROM cur GROUP BY ALL""")
DELAY_MINUTES_HISTOGRAM = _q("""SELECT airline_iata_code, band, count(*) AS flights,
  count(*) / sum(count(*)) OVER (PARTITION BY airline_iata_code) AS share FROM (
  SELECT airline_iata_code, CASE WHEN delay_time <= 0 THEN 'early_or_on_time' WHEN delay_time < 15 THEN '1_14'
    WHEN delay_time < 30 THEN '15_29' WHEN delay_time < 60 THEN '30_59' WHEN delay_time < 120 THEN '60_119'
    WHEN delay_time < 240 THEN '120_239' ELSE '240_plus' END AS band
  FROM cur WHERE delay_time IS NOT NULL) GROUP BY airline_iata_code, band""")
AIRLINE_RANK_BY_YEAR = _q("""WITH per AS (SELECT CAST(year(dt) AS INTEGER) AS year, airline_iata_code,
  count(*) AS flights, count_if(is_delayed) / count(*) AS delay_rate FROM cur
  WHERE dt IS NOT NULL AND airline_iata_code IS NOT NULL GROUP BY ALL),
  r AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY delay_rate) AS INTEGER) AS rank FROM per)
  SELECT r.year, r.airline_iata_code, r.flights, r.delay_rate, r.rank, p.rank AS prev_rank,
  p.rank - r.rank AS rank_change FROM r LEFT JOIN r p ON p.airline_iata_code = r.airline_iata_code
  AND p.year = r.year - 1""")
AIRPORT_MOVING_AVERAGE_DELAY = _q("""WITH daily AS (SELECT origin_airport, dt, count(*) AS flights,
  count_if(is_delayed) AS delayed FROM cur WHERE dt IS NOT NULL AND origin_airport IS NOT NULL GROUP BY ALL)
  SELECT a.origin_airport, a.dt, a.flights, a.delayed / a.flights AS delay_rate, sum(b.flights) AS flights_7d,
  sum(b.delayed) / sum(b.flights) AS delay_rate_7d FROM daily a JOIN daily b ON b.origin_airport = a.origin_airport
  AND b.dt BETWEEN a.dt - INTERVAL 6 DAY AND a.dt GROUP BY a.origin_airport, a.dt, a.flights, a.delayed""")
AIRLINE_CUMULATIVE_FLIGHTS = _q("""WITH m AS (SELECT airline_iata_code, CAST(year(dt) AS INTEGER) AS year,
  CAST(month(dt) AS INTEGER) AS month, count(*) AS flights, count_if(is_cancelled) AS c FROM cur
  WHERE dt IS NOT NULL GROUP BY ALL)
  SELECT a.airline_iata_code, a.year, a.month, a.flights, sum(b.flights) AS cumulative_flights,
  sum(b.c) AS cancelled_cumulative FROM m a JOIN m b ON b.airline_iata_code IS NOT DISTINCT FROM a.airline_iata_code
  AND (b.year < a.year OR (b.year = a.year AND b.month <= a.month)) GROUP BY a.airline_iata_code, a.year, a.month,
  a.flights""")
MONTHLY_CANCELLATION_PIVOT = _q("SELECT airline_iata_code, count(*) AS flights, " + ", ".join(
    f"count_if(month(dt) = {m} AND is_cancelled) / nullif(count_if(month(dt) = {m}), 0) AS m{m:02d}"
    for m in range(1, 13)) + " FROM cur WHERE dt IS NOT NULL GROUP BY airline_iata_code")
AIRLINE_SHARE_BY_AIRPORT = _q("""SELECT origin_airport, airline_iata_code, count(*) AS flights,
  count(*) / sum(count(*)) OVER (PARTITION BY origin_airport) AS share,
  row_number() OVER (PARTITION BY origin_airport ORDER BY count(*) DESC, airline_iata_code ASC NULLS LAST) = 1
  AS is_leader FROM cur GROUP BY origin_airport, airline_iata_code""")
EXACT_DELAY_PERCENTILES = _q("""WITH s AS (SELECT airline_iata_code, delay_time,
  row_number() OVER (PARTITION BY airline_iata_code ORDER BY delay_time) AS i,
  count(*) OVER (PARTITION BY airline_iata_code) AS n FROM cur WHERE delay_time IS NOT NULL)
  SELECT airline_iata_code, max(n) AS n, max(CASE WHEN i = ceil(0.5 * n) THEN delay_time END) AS p50,
  max(CASE WHEN i = ceil(0.9 * n) THEN delay_time END) AS p90,
  max(CASE WHEN i = ceil(0.99 * n) THEN delay_time END) AS p99 FROM s GROUP BY airline_iata_code""")
HUB_CONCENTRATION = _q("""WITH c AS (SELECT origin_airport, airline_iata_code, count(*) AS c FROM cur
  WHERE origin_airport IS NOT NULL GROUP BY ALL)
  SELECT origin_airport, sum(c) AS departures, count(*) AS airlines,
  sum((c / t) * (c / t)) AS hhi, max(c / t) AS top_share
  FROM (SELECT *, sum(c) OVER (PARTITION BY origin_airport) AS t FROM c) GROUP BY origin_airport""")
STORM_DAYS = _q("""SELECT * FROM (SELECT origin_airport, dt, count(*) AS flights,
  count_if(is_cancelled AND cancellation_code = 'B') AS weather_cancelled,
  count_if(main_delay_reason = 'weather') AS weather_delayed,
  (count_if(is_cancelled AND cancellation_code = 'B') + count_if(main_delay_reason = 'weather')) / count(*)
  AS weather_share FROM cur WHERE dt IS NOT NULL AND origin_airport IS NOT NULL GROUP BY ALL)
  WHERE flights >= 4 AND weather_share >= 0.25""")
AIRPORT_DELAY_ANOMALIES = _q("""WITH d AS (SELECT origin_airport, dt, count(*) AS flights,
  count_if(is_delayed) / count(*) AS delay_rate FROM cur WHERE dt IS NOT NULL AND origin_airport IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 3),
  s AS (SELECT *, avg(delay_rate) OVER w AS mean_rate, stddev_pop(delay_rate) OVER w AS sd_rate,
  count(*) OVER w AS days FROM d WINDOW w AS (PARTITION BY origin_airport))
  SELECT origin_airport, dt, flights, delay_rate, mean_rate, sd_rate, (delay_rate - mean_rate) / sd_rate AS z
  FROM s WHERE days >= 20 AND sd_rate > 0 AND (delay_rate - mean_rate) / sd_rate >= 2.5""")
ON_TIME_STREAKS = _q("""WITH d AS (SELECT airline_iata_code, dt, count_if(is_delayed) / count(*) < 0.2 AS good
  FROM cur WHERE dt IS NOT NULL AND airline_iata_code IS NOT NULL GROUP BY ALL),
  g AS (SELECT airline_iata_code, dt, dt - CAST(row_number() OVER (PARTITION BY airline_iata_code ORDER BY dt)
  AS INTEGER) AS grp FROM d WHERE good),
  runs AS (SELECT airline_iata_code, CAST(count(*) AS INTEGER) AS streak_days, min(dt) AS streak_start
  FROM g GROUP BY airline_iata_code, grp),
  best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY airline_iata_code ORDER BY streak_days DESC,
  streak_start) AS rn FROM runs) WHERE rn = 1)
  SELECT a.airline_iata_code, coalesce(b.streak_days, 0) AS streak_days, b.streak_start
  FROM (SELECT DISTINCT airline_iata_code FROM d) a LEFT JOIN best b ON b.airline_iata_code = a.airline_iata_code""")
AIRLINE_ON_TIME_TREND = _q("""WITH m AS (SELECT airline_iata_code, CAST(year(dt) AS INTEGER) AS year,
  CAST(month(dt) AS INTEGER) AS month, count(*) AS flights, count_if(is_delayed) / count(*) AS delay_rate
  FROM cur WHERE dt IS NOT NULL GROUP BY ALL)
  SELECT a.*, p.delay_rate AS prev_year_delay_rate, a.delay_rate - p.delay_rate AS change FROM m a
  LEFT JOIN m p ON p.airline_iata_code IS NOT DISTINCT FROM a.airline_iata_code AND p.month = a.month
  AND p.year = a.year - 1""")
SCHEDULE_PADDING_BY_ROUTE = _q("""SELECT origin_airport, destination_airport, count(*) AS flights,
  avg(crs_elapsed_time) AS avg_scheduled, avg(actual_elapsed_time) AS avg_actual,
  avg(crs_elapsed_time) - avg(actual_elapsed_time) AS avg_padding,
  avg(CASE WHEN actual_elapsed_time < crs_elapsed_time THEN 1 ELSE 0 END) AS early_share FROM cur
  WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL AND crs_elapsed_time IS NOT NULL
  AND actual_elapsed_time IS NOT NULL GROUP BY ALL""")
ROUTE_DISTANCE_BANDS = _q(f"""SELECT CASE WHEN {_int('distance')} IS NULL THEN NULL WHEN {_int('distance')} < 250
  THEN 'under_250' WHEN {_int('distance')} < 500 THEN '250_499' WHEN {_int('distance')} < 1000 THEN '500_999'
  WHEN {_int('distance')} < 2000 THEN '1000_1999' ELSE '2000_plus' END AS band, {MEASURES} FROM cur GROUP BY ALL""")
ROUTE_DISTANCE_CHECK = _q(f"""WITH r AS (SELECT origin_airport, destination_airport, min({_int('distance')}) AS
  min_reported, max({_int('distance')}) AS max_reported FROM cur WHERE origin_airport IS NOT NULL
  AND destination_airport IS NOT NULL GROUP BY ALL),
  g AS (SELECT r.*, 2 * 3958.8 * asin(least(1.0, sqrt(
    pow(sin(radians(CAST(d.latitude AS DOUBLE) - CAST(o.latitude AS DOUBLE)) / 2), 2)
    + cos(radians(CAST(o.latitude AS DOUBLE))) * cos(radians(CAST(d.latitude AS DOUBLE)))
    * pow(sin(radians(CAST(d.longitude AS DOUBLE) - CAST(o.longitude AS DOUBLE)) / 2), 2)))) AS great_circle_miles
  FROM r LEFT JOIN dim_airports o ON o.iata_code = r.origin_airport
  LEFT JOIN dim_airports d ON d.iata_code = r.destination_airport)
  SELECT *, CASE WHEN great_circle_miles <> 0 THEN max_reported / great_circle_miles END AS ratio FROM g""")
TAXI_TIME_BY_AIRPORT = _q(f"""SELECT airport, count(t_out) AS departures_timed, avg(t_out) AS avg_taxi_out,
  count(t_in) AS arrivals_timed, avg(t_in) AS avg_taxi_in FROM (
  SELECT origin_airport AS airport, {_int('taxi_out')} AS t_out, NULL AS t_in FROM cur
  UNION ALL SELECT destination_airport, NULL, {_int('taxi_in')} FROM cur) WHERE airport IS NOT NULL GROUP BY airport""")
DELAY_RECOVERY_BY_AIRLINE = _q(f"""SELECT airline_iata_code, count(*) AS flights, avg(dep - arr) AS mean_gain,
  count_if(dep > 0) AS late_departures, count_if(dep > 0 AND arr < dep) AS recovered,
  CASE WHEN count_if(dep > 0) > 0 THEN count_if(dep > 0 AND arr < dep) / count_if(dep > 0) END AS recovered_share
  FROM (SELECT airline_iata_code, {_int('dep_delay')} AS dep, {_int('arr_delay')} AS arr FROM cur)
  WHERE dep IS NOT NULL AND arr IS NOT NULL GROUP BY airline_iata_code""")
DIVERTED_FLIGHTS_BY_ROUTE = _q(f"""SELECT origin_airport, destination_airport, count(*) AS flights,
  count_if({_int('diverted')} = 1) AS diverted, count_if({_int('diverted')} = 1) / count(*) AS diverted_rate
  FROM cur GROUP BY ALL HAVING count_if({_int('diverted')} = 1) >= 1""")
_CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")
DELAY_CAUSE_MINUTES = _q("SELECT airline_iata_code, " + ", ".join(
    f"CAST(coalesce(sum({_int(c + '_delay')}), 0) AS BIGINT) AS {c}_minutes" for c in _CAUSES)
    + ", CAST(" + " + ".join(f"coalesce(sum({_int(c + '_delay')}), 0)" for c in _CAUSES) + " AS BIGINT) AS total_minutes"
    + ", CASE WHEN (" + " + ".join(f"coalesce(sum({_int(c + '_delay')}), 0)" for c in _CAUSES)
    + f") <> 0 THEN coalesce(sum({_int('late_aircraft_delay')}), 0) / (" + " + ".join(
        f"coalesce(sum({_int(c + '_delay')}), 0)" for c in _CAUSES) + ") END AS late_aircraft_share"
    + " FROM cur GROUP BY airline_iata_code HAVING count_if(" + " OR ".join(
        f"{_int(c + '_delay')} IS NOT NULL" for c in _CAUSES) + ") > 0")
ROUTE_LIFESPAN = _q("""SELECT origin_airport, destination_airport, min(dt) AS first_dt, max(dt) AS last_dt,
  count(DISTINCT dt) AS active_days, count(*) AS flights FROM cur WHERE dt IS NOT NULL
  AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL GROUP BY ALL""")
NEW_ROUTES_BY_YEAR = _q("""WITH r AS (SELECT origin_airport, destination_airport, min(dt) AS f, max(dt) AS l
  FROM cur WHERE dt IS NOT NULL AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL GROUP BY ALL),
  y AS (SELECT DISTINCT CAST(year(dt) AS INTEGER) AS year, origin_airport, destination_airport FROM cur
  WHERE dt IS NOT NULL AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL)
  SELECT y.year, count(*) AS active_routes, count_if(year(r.f) = y.year) AS new_routes,
  count_if(year(r.l) = y.year) AS last_routes FROM y JOIN r USING (origin_airport, destination_airport)
  GROUP BY y.year""")
AIRPORT_DEGREE = _q("""WITH e AS (SELECT DISTINCT origin_airport AS u, destination_airport AS v FROM cur
  WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL AND origin_airport <> destination_airport),
  n AS (SELECT u AS a FROM e UNION SELECT v FROM e)
  SELECT n.a AS airport, (SELECT count(*) FROM e WHERE e.u = n.a) AS out_degree,
  (SELECT count(*) FROM e WHERE e.v = n.a) AS in_degree,
  (SELECT count(*) FROM (SELECT v AS p FROM e WHERE u = n.a UNION SELECT u FROM e WHERE v = n.a)) AS partners
  FROM n""")
SAME_DAY_CONNECTIONS = _q("""WITH f AS (SELECT *, 60 * TRY_CAST(split_part(crs_departure_time, ':', 1) AS INTEGER)
  + TRY_CAST(split_part(crs_departure_time, ':', 2) AS INTEGER) AS dm,
  60 * TRY_CAST(split_part(crs_arrival_time, ':', 1) AS INTEGER)
  + TRY_CAST(split_part(crs_arrival_time, ':', 2) AS INTEGER) AS am, row_number() OVER () AS rid
  FROM cur WHERE is_cancelled IS NOT TRUE AND dt IS NOT NULL AND origin_airport IS NOT NULL
  AND destination_airport IS NOT NULL AND crs_departure_time IS NOT NULL AND crs_arrival_time IS NOT NULL)
  SELECT a.destination_airport AS airport, count(*) AS connections,
  count(DISTINCT d.destination_airport) AS onward_destinations
  FROM f a JOIN f d ON d.origin_airport = a.destination_airport AND d.dt = a.dt AND a.rid <> d.rid
  AND d.destination_airport <> a.origin_airport AND d.dm - a.am BETWEEN 45 AND 180
  WHERE a.am >= a.dm GROUP BY a.destination_airport""")
FLIGHT_NUMBER_ROUTE_REUSE = _q("""WITH r AS (SELECT airline_iata_code, flight_number, origin_airport,
  destination_airport, count(*) AS c FROM cur WHERE airline_iata_code IS NOT NULL AND flight_number IS NOT NULL
  AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL GROUP BY ALL)
  SELECT airline_iata_code, flight_number, count(*) AS routes, sum(c) AS flights, max(c) / sum(c) AS top_route_share
  FROM r GROUP BY ALL HAVING count(*) >= 2""")
VALIDATE_FLIGHT_ROWS = _q("""SELECT source_file, fl_date, op_carrier, op_carrier_fl_num, reasons FROM (
  SELECT source_file, fl_date, op_carrier, op_carrier_fl_num, list_filter([CASE WHEN dt IS NULL THEN 'bad_date' END,
  CASE WHEN flight_number IS NULL THEN 'bad_flight_number' END,
  CASE WHEN op_carrier IS NULL THEN 'missing_carrier' END], lambda x: x IS NOT NULL) AS reasons FROM fact)
  WHERE len(reasons) > 0""")
_LINE = ", ".join(c for c in FLIGHT_TEXT_COLUMNS if c != "source_file")
DUPLICATE_FLIGHT_ROWS = f"""SELECT fl_date, op_carrier, op_carrier_fl_num, crs_dep_time, count(*) AS copies,
  count(DISTINCT source_file) AS files, min(received_at) AS first_received_at, max(received_at) AS last_received_at
  FROM flight_records GROUP BY {_LINE} HAVING count(*) >= 2"""
CONFLICTING_FLIGHT_KEYS = _q(f"""SELECT pk, count(DISTINCT ({FACT_COLS})) AS versions, count(*) AS rows,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at FROM fact GROUP BY pk
  HAVING count(DISTINCT ({FACT_COLS})) >= 2""")
UNKNOWN_DIMENSION_CODES = _q("""SELECT 'carrier' AS role, airline_iata_code AS code, count(*) AS flights FROM fact
  WHERE airline_iata_code IS NULL OR airline_iata_code NOT IN (SELECT iata_code FROM dim_airlines) GROUP BY ALL
  UNION ALL SELECT 'origin', origin_airport, count(*) FROM fact WHERE origin_airport IS NULL
  OR origin_airport NOT IN (SELECT iata_code FROM dim_airports) GROUP BY ALL
  UNION ALL SELECT 'destination', destination_airport, count(*) FROM fact WHERE destination_airport IS NULL
  OR destination_airport NOT IN (SELECT iata_code FROM dim_airports) GROUP BY ALL""")
RAW_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS null_rows,
  {"count_if(" + c + " = '')" if c != "received_at" else "0"} AS empty_rows, count(DISTINCT {c}) AS distinct_values,
  {"CAST(max(length(" + c + ")) AS INTEGER)" if c != "received_at" else "CAST(NULL AS INTEGER)"} AS max_length
  FROM flight_records""" for c in FLIGHT_TEXT_COLUMNS + ("received_at",))
LATE_DELIVERY_REPORT = _q("""SELECT CAST(received_at AS DATE) AS delivery_date, count(*) AS rows,
  count_if(CAST(received_at AS DATE) - dt > 1) AS late_rows, count_if(dt IS NULL) AS bad_date_rows,
  CAST(max(CAST(received_at AS DATE) - dt) AS INTEGER) AS max_lag_days FROM fact GROUP BY ALL""")
STREAM_FACT_INGEST = _q("""SELECT pk, dt, airline_iata_code, flight_number, origin_airport, destination_airport,
  departure_time, delay_time, is_delayed, is_cancelled, main_delay_reason, received_at FROM fact""")
STREAM_CURRENT_FLIGHTS = _q("""SELECT pk, dt, airline_iata_code, flight_number, origin_airport, destination_airport,
  departure_time, delay_time, is_delayed, is_cancelled, main_delay_reason, received_at FROM cur""")
STREAM_LATE_ROW_QUARANTINE = _q("""SELECT source_file, fl_date, op_carrier, op_carrier_fl_num, received_at,
  CAST(CAST(received_at AS DATE) - dt AS INTEGER) AS lag_days FROM fact
  WHERE dt IS NOT NULL AND received_at > CAST(dt + INTERVAL 3 DAY AS TIMESTAMP)""")
STREAM_ENRICH_AIRLINES = _q("""SELECT f.pk, f.airline_iata_code, f.received_at, a.name AS airline_name,
  a.active AS airline_active FROM fact f LEFT JOIN dim_airlines a ON a.iata_code = f.airline_iata_code""")
STREAM_DAILY_AIRLINE_COUNTS = _q("""SELECT airline_iata_code, dt, count(*) AS rows, count_if(is_cancelled) AS cancelled,
  max(received_at) AS last_received_at FROM fact GROUP BY ALL""")
STREAM_AIRPORT_HOURLY_DELAYS = _q("""WITH e AS (SELECT origin_airport, is_delayed, received_at,
  CAST(dt AS TIMESTAMP) + INTERVAL (60 * TRY_CAST(split_part(crs_departure_time, ':', 1) AS INTEGER)
  + TRY_CAST(split_part(crs_departure_time, ':', 2) AS INTEGER)) MINUTE AS t FROM fact
  WHERE dt IS NOT NULL AND origin_airport IS NOT NULL AND crs_departure_time IS NOT NULL)
  SELECT origin_airport, date_trunc('hour', t) AS window_start, count(*) AS flights, count_if(is_delayed) AS delayed,
  count_if(is_delayed) / count(*) AS delay_rate FROM e
  WHERE received_at <= date_trunc('hour', t) + INTERVAL 1 HOUR + INTERVAL 3 DAY GROUP BY ALL""")

def _filtered_counts(sql: str) -> str:
    """Spell count_if(cond) as count(*) FILTER (WHERE cond): DuckDB's count_if
    gives NULL, not 0, when cond is NULL on every row of a group."""
    out, i = [], 0
    while True:
        j = sql.find("count_if(", i)
        if j < 0:
            out.append(sql[i:])
            return "".join(out)
        out.append(sql[i:j])
        depth, k = 1, j + len("count_if(")
        while depth:
            depth += {"(": 1, ")": -1}.get(sql[k], 0)
            k += 1
        out.append(f"count(*) FILTER (WHERE {sql[j + len('count_if('):k - 1]})")
        i = k


ORACLE_SQL: dict[str, str] = {
    "build_dim_airlines": BUILD_DIM_AIRLINES,
    "build_dim_airlines_numeric_ids": BUILD_DIM_AIRLINES_NUMERIC_IDS,
    "build_dim_airports": BUILD_DIM_AIRPORTS,
    "build_dim_airports_unknown_last": BUILD_DIM_AIRPORTS_UNKNOWN_LAST,
    "airport_code_conflicts": AIRPORT_CODE_CONFLICTS,
    "build_dim_date": BUILD_DIM_DATE,
    "build_fct_flights": BUILD_FCT_FLIGHTS,
    "fact_key_report": FACT_KEY_REPORT,
    "fact_preview": FACT_PREVIEW,
    "upsert_flight_corrections": UPSERT_FLIGHT_CORRECTIONS,
    "star_flights": STAR_FLIGHTS,
    "append_fact_deliveries": APPEND_FACT_DELIVERIES,
    "load_daily": LOAD_DAILY,
    "resume_fact_appends": RESUME_FACT_APPENDS,
    "airline_performance": AIRLINE_PERFORMANCE,
    "airline_year_delay_rates": AIRLINE_YEAR_DELAY_RATES,
    "origin_airport_performance": ORIGIN_AIRPORT_PERFORMANCE,
    "destination_airport_performance": DESTINATION_AIRPORT_PERFORMANCE,
    "route_performance": ROUTE_PERFORMANCE,
    "airline_month_performance": AIRLINE_MONTH_PERFORMANCE,
    "country_performance": COUNTRY_PERFORMANCE,
    "country_pair_performance": COUNTRY_PAIR_PERFORMANCE,
    "calendar_rollup": CALENDAR_ROLLUP,
    "delay_cause_breakdown": DELAY_CAUSE_BREAKDOWN,
    "cancellation_code_breakdown": CANCELLATION_CODE_BREAKDOWN,
    "worst_routes_top10": WORST_ROUTES_TOP10,
    "busiest_airports_by_year": BUSIEST_AIRPORTS_BY_YEAR,
    "hourly_delay_profile": HOURLY_DELAY_PROFILE,
    "weekday_delay_profile": WEEKDAY_DELAY_PROFILE,
    "delay_minutes_histogram": DELAY_MINUTES_HISTOGRAM,
    "airline_rank_by_year": AIRLINE_RANK_BY_YEAR,
    "airport_moving_average_delay": AIRPORT_MOVING_AVERAGE_DELAY,
    "airline_cumulative_flights": AIRLINE_CUMULATIVE_FLIGHTS,
    "monthly_cancellation_pivot": MONTHLY_CANCELLATION_PIVOT,
    "airline_share_by_airport": AIRLINE_SHARE_BY_AIRPORT,
    "exact_delay_percentiles": EXACT_DELAY_PERCENTILES,
    "hub_concentration": HUB_CONCENTRATION,
    "storm_days": STORM_DAYS,
    "airport_delay_anomalies": AIRPORT_DELAY_ANOMALIES,
    "on_time_streaks": ON_TIME_STREAKS,
    "airline_on_time_trend": AIRLINE_ON_TIME_TREND,
    "schedule_padding_by_route": SCHEDULE_PADDING_BY_ROUTE,
    "route_distance_bands": ROUTE_DISTANCE_BANDS,
    "route_distance_check": ROUTE_DISTANCE_CHECK,
    "taxi_time_by_airport": TAXI_TIME_BY_AIRPORT,
    "delay_recovery_by_airline": DELAY_RECOVERY_BY_AIRLINE,
    "diverted_flights_by_route": DIVERTED_FLIGHTS_BY_ROUTE,
    "delay_cause_minutes": DELAY_CAUSE_MINUTES,
    "route_lifespan": ROUTE_LIFESPAN,
    "new_routes_by_year": NEW_ROUTES_BY_YEAR,
    "airport_degree": AIRPORT_DEGREE,
    "same_day_connections": SAME_DAY_CONNECTIONS,
    "flight_number_route_reuse": FLIGHT_NUMBER_ROUTE_REUSE,
    "validate_flight_rows": VALIDATE_FLIGHT_ROWS,
    "duplicate_flight_rows": DUPLICATE_FLIGHT_ROWS,
    "conflicting_flight_keys": CONFLICTING_FLIGHT_KEYS,
    "unknown_dimension_codes": UNKNOWN_DIMENSION_CODES,
    "raw_column_profile": RAW_COLUMN_PROFILE,
    "late_delivery_report": LATE_DELIVERY_REPORT,
    "stream_fact_ingest": STREAM_FACT_INGEST,
    "stream_current_flights": STREAM_CURRENT_FLIGHTS,
    "stream_late_row_quarantine": STREAM_LATE_ROW_QUARANTINE,
    "stream_enrich_airlines": STREAM_ENRICH_AIRLINES,
    "stream_daily_airline_counts": STREAM_DAILY_AIRLINE_COUNTS,
    "stream_airport_hourly_delays": STREAM_AIRPORT_HOURLY_DELAYS,
}
ORACLE_SQL = {name: _filtered_counts(sql) for name, sql in ORACLE_SQL.items()}
