"""DuckDB statements that state what the reports beyond the marts return, used to test them.

They are written row by row, without the shortcuts of the DataFrame code: medians come from the whole list of
values, and trips under way are counted for each instant at which one begins.
"""

from __future__ import annotations

from tripledger.operators.reference_sql import BRONZE_TRIPS_SQL, PERIOD, TOKEN_LIST, VALID, WITH_CLEAN

WITH_BRONZE = f"WITH bronze AS ({BRONZE_TRIPS_SQL}), judged AS (SELECT *, coalesce({VALID}, false) AS valid FROM bronze)\n"

CHARGES = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
           "congestion_surcharge", "airport_fee", "cbd_congestion_fee")
_PARTS = {c: f"coalesce({c}, 0)" for c in CHARGES}
_PARTS["unexplained"] = f"total_amount - ({' + '.join(_PARTS.values())})"

REVENUE_BY_CHARGE_SQL = WITH_BRONZE + "\nUNION ALL ".join(
    f"SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, '{name}' AS charge, count(*) FILTER ({part} <> 0) AS trips, "
    f"CAST(sum({part}) AS DECIMAL(20,2)) AS amount FROM judged WHERE valid GROUP BY 1" for name, part in _PARTS.items())

DISTANCE_OUTLIERS_SQL = WITH_CLEAN + """, routes AS (
  SELECT pulocation_id, dolocation_id, count(*) AS route_trips, list(trip_distance ORDER BY trip_distance) AS distances
  FROM clean GROUP BY ALL HAVING count(*) >= 10),
medians AS (
  SELECT *, CAST((distances[(route_trips + 1) // 2] + distances[route_trips // 2 + 1]) * 0.5 AS DECIMAL(12,3))
    AS route_median_distance FROM routes)
SELECT pickup_datetime, dropoff_datetime, pulocation_id, dolocation_id, trip_distance, total_amount, route_trips,
  route_median_distance
FROM clean JOIN medians USING (pulocation_id, dolocation_id) WHERE trip_distance > 10 * route_median_distance"""

ZONE_QUALITY_DRIFT_SQL = WITH_BRONZE + f""", daily AS (
  SELECT pu_location_id AS location_id, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS bronze_rows,
    count(*) FILTER (NOT valid) AS not_clean_rows FROM judged WHERE {PERIOD} AND pu_location_id IS NOT NULL GROUP BY 1, 2),
shares AS (
  SELECT *, CAST((20000 * not_clean_rows + bronze_rows) // (2 * bronze_rows) * 0.0001 AS DECIMAL(5,4)) AS share FROM daily),
medians AS (
  SELECT location_id, list(share ORDER BY share) AS s, len(s) AS n,
    CAST((s[(n + 1) // 2] + s[n // 2 + 1]) * 0.5 AS DECIMAL(6,5)) AS m FROM shares GROUP BY 1)
SELECT location_id, pickup_date, bronze_rows, not_clean_rows, share AS not_clean_share, m AS zone_median_share,
  CAST(share - m AS DECIMAL(6,5)) AS rise, share - m > 0.10 AND bronze_rows >= 10 AS degraded
FROM shares JOIN medians USING (location_id)"""

TRIPS_UNDER_WAY_SQL = WITH_CLEAN + """, hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-01-31 23:00:00', INTERVAL 1 HOUR)) AS hour_start),
touching AS (
  SELECT hour_start, greatest(pickup_datetime, hour_start) AS a, least(dropoff_datetime, hour_start + INTERVAL 1 HOUR) AS b
  FROM hours LEFT JOIN clean ON pickup_datetime < hour_start + INTERVAL 1 HOUR AND dropoff_datetime > hour_start),
instants AS (SELECT DISTINCT hour_start, a AS moment FROM touching UNION SELECT hour_start, hour_start FROM hours),
levels AS (
  SELECT i.hour_start, moment, count(t.a) AS level FROM instants i LEFT JOIN touching t
    ON t.hour_start = i.hour_start AND t.a <= moment AND t.b > moment WHERE moment IS NOT NULL GROUP BY 1, 2),
times AS (SELECT hour_start, coalesce(sum(date_diff('microsecond', a, b)), 0) AS us FROM touching GROUP BY 1)
SELECT hour_start, max(level) AS peak_trips, arg_max(moment, (level, -epoch_us(moment))) AS peak_at,
  CAST((CAST(any_value(us) AS HUGEINT) * 200 + 3600000000) // 7200000000 * 0.01 AS DECIMAL(12,2)) AS average_trips
FROM levels JOIN times USING (hour_start) GROUP BY 1"""

# Without trip_id and updated_at, which no statement can foresee.
TRIPS_WITH_ZONES_SQL = WITH_CLEAN + """, zones AS (
  SELECT LocationID AS id, """ + ", ".join(
    f"CASE WHEN {c} IS NULL OR {c} IN ({TOKEN_LIST}) THEN 'Unknown' ELSE {c} END AS {n}"
    for c, n in (("Borough", "b"), ("Zone", "z"), ("service_zone", "s"))) + """ FROM taxi_zones)
SELECT clean.*, p.b AS pickup_borough, p.z AS pickup_zone, p.s AS pickup_service_zone,
  d.b AS dropoff_borough, d.z AS dropoff_zone, d.s AS dropoff_service_zone
FROM clean LEFT JOIN zones p ON p.id = pulocation_id LEFT JOIN zones d ON d.id = dolocation_id"""

REPORT_SQL: dict[str, str] = {
    "revenue_by_charge": REVENUE_BY_CHARGE_SQL,
    "distance_outliers": DISTANCE_OUTLIERS_SQL,
    "zone_quality_drift": ZONE_QUALITY_DRIFT_SQL,
    "trips_under_way": TRIPS_UNDER_WAY_SQL,
    "trips_with_zones": TRIPS_WITH_ZONES_SQL,
}
