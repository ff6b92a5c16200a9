"""DuckDB statements that state what several queries return, used to test them.

They read the delivered tables registered as views under their own names
(``taxi_trips``, ``taxi_zones``, ``zone_updates``, ``audit_events``) and are
written independently of the DataFrame code: exact rounding is done in
integer arithmetic, and the validity rules are spelled out in SQL.
"""

from __future__ import annotations

PERIOD_START = "TIMESTAMP '2026-01-01 00:00:00'"
PERIOD_END_EXCLUSIVE = "TIMESTAMP '2026-02-01 00:00:00'"
TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
          "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
TOKEN_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in TOKENS)

RAW_MONEY = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
             "total_amount", "congestion_surcharge", "Airport_fee", "cbd_congestion_fee")
RAW_COLUMNS = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
               "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
               "payment_type", *RAW_MONEY)


def _decimal(col: str, precision: int, scale: int) -> str:
    # Shortest decimal text of the float, rounded half away from zero by the cast.
    return (f"CASE WHEN isnan({col}) THEN NULL "
            f"ELSE CAST(CAST({col} AS VARCHAR) AS DECIMAL({precision},{scale})) END")


def _integer(col: str) -> str:
    return f"CAST(CASE WHEN isnan({col}) THEN NULL ELSE {col} END AS INTEGER)"


def _money_columns() -> str:
    return ",\n  ".join(f"{_decimal(c, 12, 2)} AS {c.lower()}" for c in RAW_MONEY)


BRONZE_TRIPS_SQL = f"""SELECT
  CAST(VendorID AS INTEGER) AS vendor_id,
  tpep_pickup_datetime,
  tpep_dropoff_datetime,
  {_integer('passenger_count')} AS passenger_count,
  {_decimal('trip_distance', 12, 3)} AS trip_distance,
  {_integer('RatecodeID')} AS ratecode_id,
  CASE WHEN store_and_fwd_flag IS NULL THEN NULL
       ELSE COALESCE(TRY(decode(store_and_fwd_flag)), '�') END AS store_and_fwd_flag,
  CAST(PULocationID AS INTEGER) AS pu_location_id,
  CAST(DOLocationID AS INTEGER) AS do_location_id,
  CAST(payment_type AS INTEGER) AS payment_type,
  {_money_columns()}
FROM taxi_trips"""

PERIOD = f"(tpep_pickup_datetime >= {PERIOD_START} AND tpep_pickup_datetime < {PERIOD_END_EXCLUSIVE})"

VALID = f"""(passenger_count > 0 AND trip_distance >= 0 AND fare_amount >= 0 AND total_amount >= 0
  AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
  AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND tpep_dropoff_datetime > tpep_pickup_datetime AND {PERIOD})"""

ISSUE_TYPE = f"""CASE
  WHEN passenger_count <= 0 THEN 'Invalid Passenger Count'
  WHEN trip_distance < 0 THEN 'Negative Trip Distance'
  WHEN fare_amount < 0 THEN 'Negative Fare'
  WHEN total_amount < 0 THEN 'Negative Total Amount'
  WHEN pu_location_id IS NULL OR do_location_id IS NULL THEN 'Missing Location'
  WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'Invalid Time'
  WHEN NOT {PERIOD} THEN 'Outside Date Range'
  ELSE 'Other' END"""

SEVERITY = """CASE
  WHEN passenger_count <= 0 OR total_amount < 0 THEN 'HIGH'
  WHEN trip_distance < 0 OR fare_amount < 0 THEN 'MEDIUM'
  ELSE 'LOW' END"""

PAYMENT_LABEL = """CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
  WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip' ELSE 'Other' END"""


def _time_period(hour: str) -> str:
    return (f"CASE WHEN {hour} BETWEEN 5 AND 11 THEN 'Morning' WHEN {hour} BETWEEN 12 AND 16 THEN 'Afternoon' "
            f"WHEN {hour} BETWEEN 17 AND 21 THEN 'Evening' ELSE 'Night' END")


def _duration(start: str, end: str) -> str:
    # Hundredths of a minute, rounded half away from zero in integer arithmetic.
    m = f"date_diff('microsecond', {start}, {end})"
    return (f"CAST(CAST(CASE WHEN {m} >= 0 THEN (2 * {m} + 600000) // 1200000 "
            f"ELSE -((2 * (-{m}) + 600000) // 1200000) END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2))")


def _mean(col: str) -> str:
    """Exact mean of a two-decimal column rounded half away from zero, via cents."""
    cents = f"CAST(sum({col}) * 100 AS HUGEINT)"
    n = f"count({col})"
    return (f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST(CASE WHEN {cents} >= 0 "
            f"THEN (2 * {cents} + {n}) // (2 * {n}) ELSE -((2 * (-{cents}) + {n}) // (2 * {n})) END "
            f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END")


def _share(part: str, whole: str) -> str:
    return f"CAST(CAST((20000 * ({part}) + ({whole})) // (2 * ({whole})) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2))"


CLEAN_TRIPS_SQL = f"""SELECT
  vendor_id,
  tpep_pickup_datetime AS pickup_datetime,
  tpep_dropoff_datetime AS dropoff_datetime,
  passenger_count,
  CAST(trip_distance AS DECIMAL(10,2)) AS trip_distance,
  ratecode_id,
  store_and_fwd_flag,
  pu_location_id AS pulocation_id,
  do_location_id AS dolocation_id,
  payment_type,
  {PAYMENT_LABEL} AS payment_type_label,
  CAST(fare_amount AS DECIMAL(10,2)) AS fare_amount,
  CAST(extra AS DECIMAL(10,2)) AS extra,
  CAST(mta_tax AS DECIMAL(10,2)) AS mta_tax,
  CAST(tip_amount AS DECIMAL(10,2)) AS tip_amount,
  CAST(tolls_amount AS DECIMAL(10,2)) AS tolls_amount,
  CAST(improvement_surcharge AS DECIMAL(10,2)) AS improvement_surcharge,
  CAST(total_amount AS DECIMAL(10,2)) AS total_amount,
  CAST(congestion_surcharge AS DECIMAL(10,2)) AS congestion_surcharge,
  CAST(airport_fee AS DECIMAL(10,2)) AS airport_fee,
  CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
  CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
  rpad(dayname(tpep_pickup_datetime), 9, ' ') AS pickup_day_name,
  dayofweek(tpep_pickup_datetime) IN (0, 6) AS is_weekend,
  {_time_period('hour(tpep_pickup_datetime)')} AS time_period,
  {_duration('tpep_pickup_datetime', 'tpep_dropoff_datetime')} AS trip_duration_minutes
FROM bronze
WHERE {VALID}"""

WITH_BRONZE = f"WITH bronze AS (\n{BRONZE_TRIPS_SQL}\n)\n"
WITH_CLEAN = f"WITH bronze AS (\n{BRONZE_TRIPS_SQL}\n), clean AS (\n{CLEAN_TRIPS_SQL}\n)\n"

AUDIT_CURRENT_STATE_SQL = """WITH e AS (SELECT DISTINCT * FROM audit_events),
a AS (
  SELECT audit_id, max(run_id) AS run_id, max(stage) AS stage, max(object_name) AS object_name,
         min(CASE WHEN status = 'STARTED' THEN event_at END) AS started_at
  FROM e GROUP BY audit_id),
f AS (
  SELECT audit_id, status, rows_affected, message, event_at FROM (
    SELECT *, row_number() OVER (PARTITION BY audit_id ORDER BY event_at DESC, event_id DESC) AS rn
    FROM e WHERE status <> 'STARTED') WHERE rn = 1)
SELECT a.audit_id, a.run_id, a.stage, a.object_name,
  CAST(CASE WHEN f.status = 'SUCCESS' THEN COALESCE(f.rows_affected, 0) ELSE 0 END AS BIGINT) AS rows_affected,
  COALESCE(f.status, 'STARTED') AS status,
  CASE WHEN f.status = 'SUCCESS' THEN
         CASE WHEN COALESCE(f.message, '') = '' THEN 'Stage execution completed successfully' ELSE f.message END
       WHEN f.status = 'FAILED' THEN substring(f.message, 1, 1000) END AS message,
  a.started_at,
  f.event_at AS finished_at
FROM a LEFT JOIN f USING (audit_id)"""

WITH_AUDIT = f"WITH cur AS (\n{AUDIT_CURRENT_STATE_SQL}\n)\n"

VALID_TRIPS_SQL = WITH_BRONZE + f"SELECT * FROM bronze WHERE {VALID}"
REJECTED_TRIPS_SQL = WITH_BRONZE + f"SELECT * FROM bronze WHERE NOT {VALID}"
UNDECIDED_TRIPS_SQL = WITH_BRONZE + f"SELECT * FROM bronze WHERE {VALID} IS NULL"
PERIOD_FILTER_SQL = WITH_BRONZE + f"SELECT * FROM bronze WHERE {PERIOD}"

ISSUE_TYPE_COUNTS_SQL = WITH_BRONZE + f"""SELECT {ISSUE_TYPE} AS issue_type, count(*) AS rows
FROM bronze WHERE NOT {VALID} GROUP BY 1"""

ISSUE_SEVERITY_COUNTS_SQL = WITH_BRONZE + f"""SELECT {SEVERITY} AS severity, count(*) AS rows
FROM bronze WHERE NOT {VALID} GROUP BY 1"""

QUARANTINE_SUMMARY_SQL = WITH_BRONZE + f"""SELECT {ISSUE_TYPE} AS issue_type, {SEVERITY} AS severity,
  count(*) AS rows
FROM bronze WHERE NOT {VALID} GROUP BY 1, 2"""

BRONZE_RECONCILIATION_SQL = WITH_BRONZE + f""", o AS (
  SELECT CASE WHEN {VALID} THEN 'clean' WHEN NOT {VALID} THEN 'quarantined' ELSE 'undecided' END AS outcome,
         total_amount
  FROM bronze),
k AS (SELECT * FROM (VALUES ('clean'), ('quarantined'), ('undecided')) t(outcome))
SELECT k.outcome, count(o.outcome) AS rows,
  CAST(COALESCE(sum(o.total_amount), 0) AS DECIMAL(20,2)) AS total_amount
FROM k LEFT JOIN o USING (outcome) GROUP BY k.outcome"""

DAILY_OUTCOME_COUNTS_SQL = WITH_BRONZE + f"""SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
  count(*) AS bronze_rows,
  count(*) FILTER (WHERE {VALID}) AS clean_rows,
  count(*) FILTER (WHERE NOT {VALID}) AS quarantined_rows,
  count(*) FILTER (WHERE {VALID} IS NULL) AS undecided_rows
FROM bronze WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1"""

DUPLICATE_TRIP_ROWS_SQL = f"""WITH g AS (SELECT count(*) AS n FROM taxi_trips GROUP BY {', '.join(RAW_COLUMNS)})
SELECT CAST(COALESCE(sum(n), 0) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
  count(*) FILTER (WHERE n >= 2) AS repeated_groups,
  CAST(COALESCE(sum(n), 0) - count(*) AS BIGINT) AS surplus_rows
FROM g"""

TRIP_DURATION_COUNTS_SQL = WITH_BRONZE + f"""SELECT
  {_duration('tpep_pickup_datetime', 'tpep_dropoff_datetime')} AS trip_duration_minutes, count(*) AS rows
FROM bronze WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL GROUP BY 1"""

PAYMENT_TYPE_COUNTS_SQL = WITH_BRONZE + f"""SELECT payment_type, {PAYMENT_LABEL} AS payment_type_label,
  count(*) AS rows
FROM bronze GROUP BY 1"""

PICKUP_CALENDAR_SQL = WITH_BRONZE + """SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
  CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS rows
FROM bronze WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2"""

PICKUP_DAY_NAME_SQL = WITH_BRONZE + """SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
  rpad(dayname(tpep_pickup_datetime), 9, ' ') AS pickup_day_name
FROM bronze WHERE tpep_pickup_datetime IS NOT NULL"""

IS_WEEKEND_SQL = WITH_BRONZE + """SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
  dayofweek(tpep_pickup_datetime) IN (0, 6) AS is_weekend
FROM bronze WHERE tpep_pickup_datetime IS NOT NULL"""

TIME_PERIOD_COUNTS_SQL = WITH_BRONZE + f"""SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
  {_time_period('hour(tpep_pickup_datetime)')} AS time_period, count(*) AS rows
FROM bronze WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2"""

DISTINCT_ZONE_COUNTS_SQL = WITH_CLEAN + """SELECT pickup_date, count(DISTINCT pulocation_id) AS pickup_zones,
  count(DISTINCT dolocation_id) AS dropoff_zones
FROM clean GROUP BY 1"""

SHARE_OF_TOTAL_SQL = WITH_CLEAN + f"""SELECT payment_type_label, count(*) AS trips,
  {_share('count(*)', '(SELECT count(*) FROM clean)')} AS share_pct
FROM clean GROUP BY 1"""

ZONE_PICKUP_REVENUE_SQL = WITH_CLEAN + """SELECT z.LocationID AS location_id,
  CAST(COALESCE(sum(c.total_amount), 0) AS DECIMAL(20,2)) AS pickup_revenue
FROM taxi_zones z LEFT JOIN clean c ON c.pulocation_id = z.LocationID GROUP BY 1"""

# Trips summed by the zone where they start, and counted by the zone where they end.
WITH_ENDS = WITH_CLEAN + f""", starts AS (
  SELECT pulocation_id AS id, count(*) AS trips, sum(total_amount) AS revenue, sum(fare_amount) AS fares,
    count(tip_amount) AS tips, {_mean('fare_amount')} AS mean_fare, {_mean('tip_amount')} AS mean_tip
  FROM clean GROUP BY pulocation_id), finishes AS (
  SELECT dolocation_id AS id, count(*) AS trips FROM clean GROUP BY dolocation_id)
"""

CONDITIONAL_AGGREGATES_SQL = WITH_ENDS + """SELECT LocationID AS location_id,
  COALESCE(starts.trips, 0) AS pickups, COALESCE(finishes.trips, 0) AS dropoffs,
  CAST(revenue AS DECIMAL(20,2)) AS pickup_revenue, CAST(fares AS DECIMAL(20,2)) AS pickup_fare_sum,
  COALESCE(tips, 0) AS pickup_tips
FROM taxi_zones LEFT JOIN starts ON starts.id = LocationID LEFT JOIN finishes ON finishes.id = LocationID"""

DAILY_TRIP_SUMMARY_SQL = WITH_CLEAN + f"""SELECT pickup_date AS summary_date, count(*) AS total_trips,
  CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
  {_mean('fare_amount')} AS avg_fare,
  {_mean('trip_distance')} AS avg_trip_distance,
  {_mean('trip_duration_minutes')} AS avg_duration_min,
  count(DISTINCT pulocation_id) AS unique_pickup_zones,
  count(DISTINCT dolocation_id) AS unique_dropoff_zones
FROM clean GROUP BY 1"""

HOURLY_DEMAND_SUMMARY_SQL = WITH_CLEAN + """, per_date AS (
  SELECT pickup_hour, pickup_date, count(*) AS n, sum(total_amount) AS revenue FROM clean GROUP BY 1, 2)
SELECT pickup_hour AS hour_slot,
  CAST(CAST((200 * sum(n) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS avg_trips,
  max(n) AS max_trips,
  CAST(sum(revenue) AS DECIMAL(20,2)) AS total_revenue
FROM per_date GROUP BY 1"""

ZONE_PERFORMANCE_SUMMARY_SQL = WITH_ENDS + f"""SELECT LocationID AS location_id,
  CASE WHEN Borough IN ({TOKEN_LIST}) THEN 'Unknown' ELSE COALESCE(Borough, 'Unknown') END AS borough,
  CASE WHEN Zone IN ({TOKEN_LIST}) THEN 'Unknown' ELSE COALESCE(Zone, 'Unknown') END AS zone,
  COALESCE(starts.trips, 0) AS total_pickups, COALESCE(finishes.trips, 0) AS total_dropoffs,
  CAST(COALESCE(revenue, 0) AS DECIMAL(20,2)) AS total_revenue,
  COALESCE(mean_fare, 0) AS avg_fare, COALESCE(mean_tip, 0) AS avg_tip
FROM taxi_zones LEFT JOIN starts ON starts.id = LocationID LEFT JOIN finishes ON finishes.id = LocationID"""

PAYMENT_BEHAVIOR_SUMMARY_SQL = WITH_CLEAN + f"""SELECT payment_type_label, count(*) AS total_trips,
  CAST(COALESCE(sum(total_amount), 0) AS DECIMAL(20,2)) AS total_revenue,
  COALESCE({_mean('tip_amount')}, 0) AS avg_tip,
  {_share('count(*)', '(SELECT count(*) FROM clean)')} AS percentage_of_total
FROM clean GROUP BY 1"""

ROUTE_PERFORMANCE_SUMMARY_SQL = WITH_CLEAN + f"""SELECT pulocation_id AS pickup_zone_id,
  dolocation_id AS dropoff_zone_id, count(*) AS trip_count,
  {_mean('fare_amount')} AS avg_fare,
  {_mean('trip_duration_minutes')} AS avg_duration
FROM clean GROUP BY 1, 2 HAVING count(*) >= 10"""

CHECK_NULL_TIMESTAMPS_SQL = """SELECT 'bronze.raw_taxi_trips' AS table_name,
  count(*) FILTER (WHERE tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL) AS violations,
  count(*) FILTER (WHERE tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL) = 0 AS passed
FROM taxi_trips"""

CHECK_NON_NEGATIVE_SQL = WITH_BRONZE + """, c AS (
  SELECT count(*) FILTER (WHERE total_amount < 0) AS negative_total,
         count(*) FILTER (WHERE trip_distance < 0) AS negative_distance,
         count(*) FILTER (WHERE total_amount < 0 OR trip_distance < 0) AS either_negative
  FROM bronze)
SELECT 'bronze.raw_taxi_trips' AS table_name, negative_total, negative_distance, either_negative,
  negative_total = 0 AND negative_distance = 0 AND either_negative = 0 AS passed
FROM c"""

CHECK_ROUTE_SUPPORT_SQL = WITH_CLEAN + """, r AS (SELECT count(*) AS n FROM clean GROUP BY pulocation_id, dolocation_id)
SELECT 'gold.route_performance_summary' AS table_name, CAST(10 AS INTEGER) AS min_trips,
  count(*) FILTER (WHERE n < 10) AS violations, count(*) FILTER (WHERE n < 10) = 0 AS passed
FROM r"""

_MART_COUNTS = """
  SELECT 'gold.daily_trip_summary' AS table_name, count(DISTINCT pickup_date) AS n FROM clean
  UNION ALL SELECT 'gold.hourly_demand_summary', count(DISTINCT pickup_hour) FROM clean
  UNION ALL SELECT 'gold.zone_performance_summary', count(*) FROM taxi_zones
  UNION ALL SELECT 'gold.payment_behavior_summary', count(DISTINCT payment_type_label) FROM clean
  UNION ALL SELECT 'gold.route_performance_summary', count(*) FROM (
    SELECT 1 FROM clean GROUP BY pulocation_id, dolocation_id HAVING count(*) >= 10)"""

TABLE_ROW_COUNTS_SQL = WITH_CLEAN + f"""SELECT 'bronze.raw_taxi_zones' AS table_name, count(*) AS total_rows FROM taxi_zones
UNION ALL SELECT 'bronze.raw_taxi_trips', count(*) FROM taxi_trips
UNION ALL SELECT 'silver.taxi_zones', count(*) FROM taxi_zones
UNION ALL SELECT 'silver.taxi_trips_cleaned', count(*) FROM clean
UNION ALL SELECT 'silver.data_quality_issues', count(*) FROM bronze WHERE NOT {VALID}
UNION ALL SELECT table_name, n FROM ({_MART_COUNTS})"""

CHECK_NOT_EMPTY_SQL = WITH_CLEAN + f""", t AS (
  SELECT 'bronze.raw_taxi_zones' AS table_name, count(*) AS n FROM taxi_zones
  UNION ALL SELECT 'bronze.raw_taxi_trips', count(*) FROM taxi_trips
  UNION ALL SELECT 'silver.taxi_zones', count(*) FROM taxi_zones
  UNION ALL SELECT 'silver.taxi_trips_cleaned', count(*) FROM clean
  UNION ALL SELECT table_name, n FROM ({_MART_COUNTS}))
SELECT table_name, n AS rows, n > 0 AS passed FROM t"""

LAYER_ROW_TOTAL_SQL = WITH_CLEAN + f"""SELECT 'bronze' AS layer, count(*) AS rows FROM taxi_trips
UNION ALL SELECT 'silver', count(*) FROM clean
UNION ALL SELECT 'gold', CAST(sum(n) AS BIGINT) FROM ({_MART_COUNTS})"""

CONSTRAINT_CHECK_SQL = WITH_BRONZE + ", " + f"""cur AS (
{AUDIT_CURRENT_STATE_SQL.replace('WITH e AS', 'SELECT * FROM (WITH e AS', 1)}))
SELECT check_name, table_name, violations, violations = 0 AS passed FROM (
SELECT 'passenger_count > 0' AS check_name, 'silver.taxi_trips_cleaned' AS table_name,
  count(*) FILTER (WHERE NOT (passenger_count > 0)) AS violations FROM bronze
UNION ALL SELECT 'trip_distance >= 0', 'silver.taxi_trips_cleaned', count(*) FILTER (WHERE NOT (trip_distance >= 0)) FROM bronze
UNION ALL SELECT 'fare_amount >= 0', 'silver.taxi_trips_cleaned', count(*) FILTER (WHERE NOT (fare_amount >= 0)) FROM bronze
UNION ALL SELECT 'total_amount >= 0', 'silver.taxi_trips_cleaned', count(*) FILTER (WHERE NOT (total_amount >= 0)) FROM bronze
UNION ALL SELECT 'pickup_hour 0-23', 'silver.taxi_trips_cleaned',
  count(*) FILTER (WHERE NOT (hour(tpep_pickup_datetime) BETWEEN 0 AND 23)) FROM bronze
UNION ALL SELECT 'rows_affected >= 0', 'audit.load_audit', count(*) FILTER (WHERE NOT (rows_affected >= 0)) FROM cur
UNION ALL SELECT 'status in STARTED, SUCCESS, FAILED', 'audit.load_audit',
  count(*) FILTER (WHERE NOT (status IN ('STARTED', 'SUCCESS', 'FAILED'))) FROM cur)"""

FILL_UNKNOWN_SQL = f"""SELECT LocationID,
  CASE WHEN Borough IS NULL OR Borough IN ({TOKEN_LIST}) THEN 'Unknown' ELSE Borough END AS Borough,
  CASE WHEN Zone IS NULL OR Zone IN ({TOKEN_LIST}) THEN 'Unknown' ELSE Zone END AS Zone,
  CASE WHEN service_zone IS NULL OR service_zone IN ({TOKEN_LIST}) THEN 'Unknown' ELSE service_zone END
    AS service_zone
FROM taxi_zones"""

RECENT_AUDIT_SQL = WITH_AUDIT + """SELECT audit_id, run_id, stage, status, rows_affected, started_at, finished_at
FROM cur ORDER BY started_at DESC, audit_id DESC LIMIT 10"""

RUN_REPORT_SQL = WITH_AUDIT + """, ps AS (
  SELECT run_id, stage, min(started_at) AS fs, max(started_at) AS ls, max(finished_at) AS lf
  FROM cur GROUP BY 1, 2),
lst AS (
  SELECT run_id, stage, status FROM (
    SELECT run_id, stage, status,
           row_number() OVER (PARTITION BY run_id, stage ORDER BY started_at DESC, audit_id DESC) AS rn
    FROM cur) WHERE rn = 1),
r AS (
  SELECT ps.run_id, min(fs) AS s, COALESCE(max(lf), max(ls)) AS e, count(*) AS stages,
         bool_and(lst.status = 'SUCCESS') AS ok
  FROM ps JOIN lst USING (run_id, stage) GROUP BY 1)
SELECT run_id,
  CAST(timezone('Asia/Jakarta', s AT TIME ZONE 'UTC') AS DATE) AS run_date,
  timezone('Asia/Jakarta', s AT TIME ZONE 'UTC') AS run_start,
  timezone('Asia/Jakarta', e AT TIME ZONE 'UTC') AS run_end,
  (epoch_us(e) - epoch_us(s)) // 1000000 AS duration_seconds,
  stages,
  CASE WHEN ok THEN 'SUCCESS' ELSE 'FAILED' END AS status
FROM r"""

STAGE_RETRY_SUMMARY_SQL = WITH_AUDIT + """, per_run AS (
  SELECT stage, run_id, count(*) AS attempts,
         count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
         count(*) FILTER (WHERE status = 'FAILED') AS failed,
         count(*) FILTER (WHERE status = 'STARTED') AS unfinished
  FROM cur GROUP BY 1, 2)
SELECT stage, CAST(sum(attempts) AS BIGINT) AS attempts, count(*) AS runs,
  CAST(sum(succeeded) AS BIGINT) AS succeeded, CAST(sum(failed) AS BIGINT) AS failed,
  CAST(sum(unfinished) AS BIGINT) AS unfinished, count(*) FILTER (WHERE attempts > 1) AS retried_runs
FROM per_run GROUP BY 1"""

ZONE_OUTCOME_RATES_SQL = WITH_BRONZE + f""", o AS (
  SELECT pu_location_id AS location_id,
    CASE WHEN {VALID} THEN 'clean' WHEN NOT {VALID} THEN 'quarantined' ELSE 'undecided' END AS outcome
  FROM bronze),
per_zone AS (
  SELECT location_id, count(*) AS bronze_rows,
    count(*) FILTER (WHERE outcome = 'clean') AS clean_rows,
    count(*) FILTER (WHERE outcome = 'quarantined') AS quarantined_rows,
    count(*) FILTER (WHERE outcome = 'undecided') AS undecided_rows
  FROM o GROUP BY location_id)
SELECT p.location_id,
  CASE WHEN z.LocationID IS NULL THEN NULL
       WHEN z.Borough IS NULL OR z.Borough IN ({TOKEN_LIST}) THEN 'Unknown' ELSE z.Borough END AS borough,
  CASE WHEN z.LocationID IS NULL THEN NULL
       WHEN z.Zone IS NULL OR z.Zone IN ({TOKEN_LIST}) THEN 'Unknown' ELSE z.Zone END AS zone,
  bronze_rows, clean_rows, quarantined_rows, undecided_rows,
  {_share('quarantined_rows + undecided_rows', 'bronze_rows')} AS not_clean_pct
FROM per_zone p LEFT JOIN taxi_zones z ON z.LocationID = p.location_id"""

STAGE_DURATIONS_SQL = WITH_AUDIT + """, d AS (
  SELECT stage, (epoch_us(finished_at) - epoch_us(started_at)) // 1000000 AS s
  FROM cur WHERE status = 'SUCCESS' AND finished_at IS NOT NULL)
SELECT stage, count(*) AS successes, min(s) AS min_seconds,
  CAST(CAST((2 * sum(s) * 100 + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS avg_seconds,
  max(s) AS max_seconds
FROM d GROUP BY stage"""

STAGED_TRIPS_SQL = """SELECT VendorID AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
  trip_distance, RatecodeID AS ratecode_id, store_and_fwd_flag, PULocationID AS pulocation_id,
  DOLocationID AS dolocation_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
  improvement_surcharge, total_amount, congestion_surcharge, Airport_fee AS airport_fee, cbd_congestion_fee
FROM taxi_trips"""

STAGED_ZONES_SQL = f"""SELECT LocationID AS location_id,
  CASE WHEN Borough IS NULL OR Borough IN ({TOKEN_LIST}) THEN 'Unknown' ELSE Borough END AS borough,
  CASE WHEN Zone IS NULL OR Zone IN ({TOKEN_LIST}) THEN 'Unknown' ELSE Zone END AS zone,
  CASE WHEN service_zone IS NULL OR service_zone IN ({TOKEN_LIST}) THEN 'Unknown' ELSE service_zone END
    AS service_zone
FROM taxi_zones"""

DECODED_TRIPS_SQL = """SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
  RatecodeID,
  CASE WHEN store_and_fwd_flag IS NULL THEN NULL
       ELSE COALESCE(TRY(decode(store_and_fwd_flag)), '�') END AS store_and_fwd_flag,
  PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
  improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee
FROM taxi_trips"""

NULLABLE_INTEGER_TRIPS_SQL = f"""SELECT CAST(VendorID AS INTEGER) AS vendor_id, tpep_pickup_datetime,
  tpep_dropoff_datetime, {_integer('passenger_count')} AS passenger_count, trip_distance,
  {_integer('RatecodeID')} AS ratecode_id, store_and_fwd_flag, CAST(PULocationID AS INTEGER) AS pulocation_id,
  CAST(DOLocationID AS INTEGER) AS dolocation_id, CAST(payment_type AS INTEGER) AS payment_type, fare_amount,
  extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
  Airport_fee AS airport_fee, cbd_congestion_fee
FROM taxi_trips"""

SOURCE_ROW_COUNT_SQL = """SELECT 'bronze.raw_taxi_trips' AS table_name, count(*) AS source_rows, count(*) AS rows_loaded
FROM taxi_trips"""

STAGE_SOURCES_SQL = """SELECT 'taxi_zones' AS table_name, count(*) AS rows_written,
  'location_id,borough,zone,service_zone' AS column_names FROM taxi_zones
UNION ALL SELECT 'taxi_trips', count(*), 'vendor_id,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,'
  || 'trip_distance,ratecode_id,store_and_fwd_flag,pulocation_id,dolocation_id,payment_type,fare_amount,extra,'
  || 'mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,congestion_surcharge,airport_fee,'
  || 'cbd_congestion_fee' FROM taxi_trips"""

BRONZE_LOAD_SQL = """SELECT 'bronze.raw_taxi_zones' AS table_name, count(*) AS rows_written FROM taxi_zones
UNION ALL SELECT 'bronze.raw_taxi_trips', count(*) FROM taxi_trips"""

SILVER_TRANSFORM_SQL = WITH_CLEAN + f"""SELECT 'silver.taxi_zones' AS table_name, count(*) AS rows_written FROM taxi_zones
UNION ALL SELECT 'silver.taxi_trips_cleaned', count(*) FROM clean
UNION ALL SELECT 'silver.data_quality_issues', count(*) FROM bronze WHERE NOT {VALID}"""

GOLD_BUILD_SQL = WITH_CLEAN + f"""SELECT table_name, n AS rows_written FROM ({_MART_COUNTS})"""

BRONZE_GATE_SQL = """SELECT 'not_empty' AS check_name, 'bronze.raw_taxi_zones' AS table_name,
  CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations, count(*) > 0 AS passed FROM taxi_zones
UNION ALL SELECT 'not_empty', 'bronze.raw_taxi_trips', CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT),
  count(*) > 0 FROM taxi_trips
UNION ALL SELECT 'null_timestamps', 'bronze.raw_taxi_trips',
  count(*) FILTER (WHERE tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL),
  count(*) FILTER (WHERE tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL) = 0 FROM taxi_trips"""

SILVER_GATE_SQL = WITH_CLEAN + """SELECT 'not_empty' AS check_name, 'silver.taxi_trips_cleaned' AS table_name,
  CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations, count(*) > 0 AS passed FROM clean
UNION ALL SELECT 'negative_total_amount', 'silver.taxi_trips_cleaned', count(*) FILTER (WHERE total_amount < 0),
  count(*) FILTER (WHERE total_amount < 0) = 0 FROM clean
UNION ALL SELECT 'negative_trip_distance', 'silver.taxi_trips_cleaned', count(*) FILTER (WHERE trip_distance < 0),
  count(*) FILTER (WHERE trip_distance < 0) = 0 FROM clean
UNION ALL SELECT 'not_empty', 'silver.taxi_zones', CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT),
  count(*) > 0 FROM taxi_zones
UNION ALL SELECT 'duplicate_keys', 'silver.taxi_zones', count(*), count(*) = 0 FROM (
  SELECT LocationID FROM taxi_zones GROUP BY 1 HAVING count(*) > 1)"""

GOLD_GATE_SQL = WITH_CLEAN + f""", m AS ({_MART_COUNTS}),
pay AS (SELECT {_share('count(*)', '(SELECT count(*) FROM clean)')} AS pct FROM clean GROUP BY payment_type_label)
SELECT 'not_empty' AS check_name, table_name, CAST(CASE WHEN n = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations,
  n > 0 AS passed FROM m
UNION ALL SELECT 'percentage_range', 'gold.payment_behavior_summary', count(*) FILTER (WHERE pct < 0 OR pct > 100),
  count(*) FILTER (WHERE pct < 0 OR pct > 100) = 0 FROM pay
UNION ALL SELECT 'route_support', 'gold.route_performance_summary', count(*) FILTER (WHERE n < 10),
  count(*) FILTER (WHERE n < 10) = 0 FROM (
  SELECT count(*) AS n FROM clean GROUP BY pulocation_id, dolocation_id HAVING count(*) >= 10)
UNION ALL SELECT 'duplicate_keys', 'gold.daily_trip_summary', count(*), count(*) = 0 FROM (
  SELECT d FROM (SELECT pickup_date AS d FROM clean GROUP BY 1) GROUP BY d HAVING count(*) > 1)
UNION ALL SELECT 'duplicate_keys', 'gold.hourly_demand_summary', count(*), count(*) = 0 FROM (
  SELECT h FROM (SELECT pickup_hour AS h FROM clean GROUP BY 1) GROUP BY h HAVING count(*) > 1)"""

MEDALLION_RUN_SQL = WITH_CLEAN + f"""SELECT 'bronze_load' AS stage, 'SUCCESS' AS status, count(*) AS rows_affected
FROM taxi_trips
UNION ALL SELECT 'bronze_validation', 'SUCCESS', count(*) FROM taxi_trips
UNION ALL SELECT 'silver_transform', 'SUCCESS', count(*) FROM clean
UNION ALL SELECT 'silver_validation', 'SUCCESS', count(*) FROM clean
UNION ALL SELECT 'gold_build', 'SUCCESS', CAST(sum(n) AS BIGINT) FROM ({_MART_COUNTS})
UNION ALL SELECT 'gold_validation', 'SUCCESS', CAST(sum(n) AS BIGINT) FROM ({_MART_COUNTS})"""

TRIP_SURROGATE_KEYS_SQL = WITH_CLEAN + f"""SELECT 'silver.taxi_trips_cleaned' AS table_name, count(*) AS rows,
  count(*) AS distinct_ids, CAST(0 AS BIGINT) AS null_ids FROM clean
UNION ALL SELECT 'silver.data_quality_issues', count(*), count(*), CAST(0 AS BIGINT) FROM bronze WHERE NOT {VALID}"""

COLUMN_DEFAULTS_SQL = WITH_CLEAN + f"""SELECT 'silver.taxi_zones' AS table_name, count(*) AS rows,
  CAST(1 AS BIGINT) AS distinct_stamps, CAST(0 AS BIGINT) AS null_stamps FROM taxi_zones
UNION ALL SELECT 'silver.taxi_trips_cleaned', count(*), 1, 0 FROM clean
UNION ALL SELECT 'silver.data_quality_issues', count(*), 1, 0 FROM bronze WHERE NOT {VALID}
UNION ALL SELECT table_name, n, 1, 0 FROM ({_MART_COUNTS})"""

CHECK_PERCENTAGE_RANGE_SQL = WITH_CLEAN + f""", pay AS (
  SELECT {_share('count(*)', '(SELECT count(*) FROM clean)')} AS pct FROM clean GROUP BY payment_type_label)
SELECT 'gold.payment_behavior_summary' AS table_name, count(*) FILTER (WHERE pct < 0 OR pct > 100) AS violations,
  count(*) FILTER (WHERE pct < 0 OR pct > 100) = 0 AS passed FROM pay"""

CONSTRAINT_FOREIGN_KEY_SQL = WITH_CLEAN + """, routes AS (
  SELECT pulocation_id, dolocation_id FROM clean GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT 'silver.taxi_trips_cleaned' AS table_name, 'pulocation_id' AS column_name,
  count(*) FILTER (WHERE pulocation_id NOT IN (SELECT LocationID FROM taxi_zones)) AS violations FROM clean
UNION ALL SELECT 'silver.taxi_trips_cleaned', 'dolocation_id',
  count(*) FILTER (WHERE dolocation_id NOT IN (SELECT LocationID FROM taxi_zones)) FROM clean
UNION ALL SELECT 'gold.zone_performance_summary', 'location_id',
  count(*) FILTER (WHERE LocationID NOT IN (SELECT LocationID FROM taxi_zones)) FROM taxi_zones
UNION ALL SELECT 'gold.route_performance_summary', 'pickup_zone_id',
  count(*) FILTER (WHERE pulocation_id NOT IN (SELECT LocationID FROM taxi_zones)) FROM routes
UNION ALL SELECT 'gold.route_performance_summary', 'dropoff_zone_id',
  count(*) FILTER (WHERE dolocation_id NOT IN (SELECT LocationID FROM taxi_zones)) FROM routes"""
CONSTRAINT_FOREIGN_KEY_SQL = ("SELECT table_name, column_name, violations, violations = 0 AS passed FROM (\n"
                              + CONSTRAINT_FOREIGN_KEY_SQL + "\n)")

MART_CONSISTENCY_SQL = WITH_CLEAN + """, t AS (SELECT CAST(count(*) AS DECIMAL(20,2)) AS n,
  CAST(sum(total_amount) AS DECIMAL(20,2)) AS r FROM clean),
z AS (SELECT CAST(count(*) FILTER (WHERE pulocation_id IN (SELECT LocationID FROM taxi_zones)) AS DECIMAL(20,2)) AS p,
  CAST(count(*) FILTER (WHERE dolocation_id IN (SELECT LocationID FROM taxi_zones)) AS DECIMAL(20,2)) AS d,
  CAST(COALESCE(sum(total_amount) FILTER (WHERE pulocation_id IN (SELECT LocationID FROM taxi_zones)), 0)
    AS DECIMAL(20,2)) AS r FROM clean)
SELECT 'trips' AS measure, 'clean_trips' AS source, n AS value, true AS agrees FROM t
UNION ALL SELECT 'trips', 'daily', n, true FROM t
UNION ALL SELECT 'trips', 'zone_pickups', p, p = (SELECT n FROM t) FROM z
UNION ALL SELECT 'trips', 'zone_dropoffs', d, d = (SELECT n FROM t) FROM z
UNION ALL SELECT 'trips', 'payment', n, true FROM t
UNION ALL SELECT 'revenue', 'clean_trips', r, true FROM t
UNION ALL SELECT 'revenue', 'daily', r, true FROM t
UNION ALL SELECT 'revenue', 'hourly', r, true FROM t
UNION ALL SELECT 'revenue', 'zone', z.r, z.r = (SELECT r FROM t) FROM z
UNION ALL SELECT 'revenue', 'payment', r, true FROM t"""

# Statements by the query they state; marts carry run timestamps and are compared without them.
REFERENCE_SQL: dict[str, str] = {
    "valid_trips": VALID_TRIPS_SQL,
    "rejected_trips": REJECTED_TRIPS_SQL,
    "undecided_trips": UNDECIDED_TRIPS_SQL,
    "period_filter": PERIOD_FILTER_SQL,
    "issue_type": ISSUE_TYPE_COUNTS_SQL,
    "issue_severity": ISSUE_SEVERITY_COUNTS_SQL,
    "quarantine_summary": QUARANTINE_SUMMARY_SQL,
    "bronze_reconciliation": BRONZE_RECONCILIATION_SQL,
    "daily_outcome_counts": DAILY_OUTCOME_COUNTS_SQL,
    "duplicate_trip_rows": DUPLICATE_TRIP_ROWS_SQL,
    "trip_duration_minutes": TRIP_DURATION_COUNTS_SQL,
    "payment_type_label": PAYMENT_TYPE_COUNTS_SQL,
    "pickup_calendar": PICKUP_CALENDAR_SQL,
    "pickup_day_name": PICKUP_DAY_NAME_SQL,
    "is_weekend": IS_WEEKEND_SQL,
    "time_period": TIME_PERIOD_COUNTS_SQL,
    "distinct_zone_counts": DISTINCT_ZONE_COUNTS_SQL,
    "share_of_total": SHARE_OF_TOTAL_SQL,
    "zero_if_null": ZONE_PICKUP_REVENUE_SQL,
    "conditional_aggregates": CONDITIONAL_AGGREGATES_SQL,
    "check_null_timestamps": CHECK_NULL_TIMESTAMPS_SQL,
    "check_non_negative": CHECK_NON_NEGATIVE_SQL,
    "check_route_support": CHECK_ROUTE_SUPPORT_SQL,
    "check_not_empty": CHECK_NOT_EMPTY_SQL,
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "layer_row_total": LAYER_ROW_TOTAL_SQL,
    "constraint_check": CONSTRAINT_CHECK_SQL,
    "fill_unknown": FILL_UNKNOWN_SQL,
    "audit_current_state": AUDIT_CURRENT_STATE_SQL,
    "recent_audit": RECENT_AUDIT_SQL,
    "run_report": RUN_REPORT_SQL,
    "stage_retry_summary": STAGE_RETRY_SUMMARY_SQL,
    "stage_durations": STAGE_DURATIONS_SQL,
    "zone_outcome_rates": ZONE_OUTCOME_RATES_SQL,
    "trip_parquet_scan": "SELECT * FROM taxi_trips",
    "conform_schema": BRONZE_TRIPS_SQL,
    "load_trips_parquet": BRONZE_TRIPS_SQL,
    "delimited_export": BRONZE_TRIPS_SQL,
    "decode_binary": DECODED_TRIPS_SQL,
    "nullable_integers": NULLABLE_INTEGER_TRIPS_SQL,
    "parquet_sink": STAGED_TRIPS_SQL,
    "csv_sink": STAGED_ZONES_SQL,
    "source_row_count": SOURCE_ROW_COUNT_SQL,
    "stage_sources": STAGE_SOURCES_SQL,
    "bronze_load": BRONZE_LOAD_SQL,
    "silver_transform": SILVER_TRANSFORM_SQL,
    "gold_build": GOLD_BUILD_SQL,
    "bronze_gate": BRONZE_GATE_SQL,
    "silver_gate": SILVER_GATE_SQL,
    "gold_gate": GOLD_GATE_SQL,
    "medallion_run": MEDALLION_RUN_SQL,
    "trip_surrogate_keys": TRIP_SURROGATE_KEYS_SQL,
    "column_defaults": COLUMN_DEFAULTS_SQL,
    "check_percentage_range": CHECK_PERCENTAGE_RANGE_SQL,
    "constraint_foreign_key": CONSTRAINT_FOREIGN_KEY_SQL,
    "mart_consistency": MART_CONSISTENCY_SQL,
}

# Statements of the gold marts without their run timestamp column.
MART_SQL: dict[str, str] = {
    "daily_trip_summary": DAILY_TRIP_SUMMARY_SQL,
    "hourly_demand_summary": HOURLY_DEMAND_SUMMARY_SQL,
    "zone_performance_summary": ZONE_PERFORMANCE_SUMMARY_SQL,
    "payment_behavior_summary": PAYMENT_BEHAVIOR_SUMMARY_SQL,
    "route_performance_summary": ROUTE_PERFORMANCE_SUMMARY_SQL,
}
