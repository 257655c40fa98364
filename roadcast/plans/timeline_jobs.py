"""Jobs that follow incidents through time and place: their history, how long they stay open, what was
going on when a request came in, which ones follow another, and where they cluster.

Except for the last, they work on the incident log with the later export merged in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadcast.operators import areas, features as feat, nearby, situation, survival
from roadcast.plans.inputs import incidents
from roadcast.plans.response_jobs import normalized_requests
from roadcast.plans.sql_parts import PARSED_REQUESTS_CTE, clean_sql, double_sql, time_us_sql
from roadcast.session import fresh_dir, read_table
from roadcast.sources.history import COMPARED, add_export, version_changes
from roadcast.sources.incidents import RAW_COLUMNS, TEXT_COLUMNS, TIME_COLUMNS, newest_versions, typed_incidents, write_table
from roadcast.streaming.jobs import MERGE_INCIDENT_UPDATES_SQL


def merged_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every incident, typed, with its clearance time."""
    merged = newest_versions(read_table(spark, data_dir, "incidents"), read_table(spark, data_dir, "incident_updates"))
    return feat.with_durations(typed_incidents(merged))


def incident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every incident from both exports: when it held, and what it changed.

    Writes the collected versions, to which later exports can be added, and the history made from
    them, in a new folder per run.
    """
    run = fresh_dir(spark, "incident_history")
    versions = None
    for number, table in enumerate(("incidents", "incident_updates"), 1):
        versions = add_export(versions, read_table(spark, data_dir, table), number)
    write_table(versions, f"{run}/versions")
    write_table(version_changes(spark.read.parquet(f"{run}/versions")), f"{run}/history")
    return spark.read.parquet(f"{run}/history")


def clearance_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of incidents still open after any number of minutes, per cause."""
    return survival.clearance_curves(merged_incidents(spark, data_dir))


def request_situation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open incidents, recent starts and the last clearance on each request's corridor at its arrival."""
    return situation.situation_at(normalized_requests(spark, data_dir), merged_incidents(spark, data_dir))


def follow_on_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents that start near another one within the next hour."""
    return nearby.follow_on_incidents(merged_incidents(spark, data_dir))


def hotspot_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas in which incidents cluster, whatever corridor they are booked on."""
    return areas.hotspot_areas(incidents(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements
_MERGED_CTE = f"""
merged AS ({MERGE_INCIDENT_UPDATES_SQL}),
times AS (
  SELECT id, status, priority, {clean_sql('event_cause')} AS event_cause, {clean_sql('corridor')} AS corridor,
    {double_sql('latitude')} AS latitude, {double_sql('longitude')} AS longitude,
    {time_us_sql('start_datetime')} AS start_us, {time_us_sql('closed_datetime')} AS closed_us, {time_us_sql('modified_datetime')} AS modified_us
  FROM merged
),
log AS (
  SELECT *, CASE WHEN closed_us > start_us AND closed_us - start_us < 4320 * 60000000::BIGINT
    THEN round_even((closed_us - start_us) / 1000000.0 / 60.0 * 10, 0) / 10 END AS cleared_after
  FROM times
)"""

_HISTORY_TYPED = ", ".join(
    f"{time_us_sql(n)} AS {n}" if n in TIME_COLUMNS else f"{clean_sql(n)} AS {n}" if n in TEXT_COLUMNS else f"{double_sql(n)} AS {n}" if str(t) == "DoubleType()" else n
    for n, t in RAW_COLUMNS
)
_HISTORY_DIFFERS = ", ".join(f"CASE WHEN {n} IS DISTINCT FROM lag({n}) OVER line THEN '{n}' END" for n in COMPARED)

# Versions of each incident with their times and changed columns.
INCIDENT_HISTORY_SQL = f"""
WITH u AS (SELECT *, 1 AS src FROM incidents UNION ALL BY NAME SELECT *, 2 AS src FROM incident_updates),
k AS (
  SELECT *, {time_us_sql('modified_datetime')} AS m_us,
    [{", ".join(f"{{'p': {n} IS NOT NULL, 'v': coalesce(CAST({n} AS VARCHAR), '')}}" for n, _ in RAW_COLUMNS)}] AS text_key
  FROM u
),
r AS (SELECT *, row_number() OVER (PARTITION BY id, m_us ORDER BY src DESC, text_key DESC) AS rn FROM k),
typed AS (SELECT {_HISTORY_TYPED} FROM r WHERE rn = 1)
SELECT id, CAST(row_number() OVER line AS INTEGER) AS version, make_timestamptz(modified_datetime) AS valid_from,
  make_timestamptz(lead(modified_datetime) OVER line) AS valid_to, status, priority, make_timestamptz(closed_datetime) AS closed_datetime, last_modified_by_id,
  CASE WHEN row_number() OVER line = 1 THEN [] ELSE list_filter([{_HISTORY_DIFFERS}], lambda x: x IS NOT NULL) END AS changed
FROM typed WINDOW line AS (PARTITION BY id ORDER BY modified_datetime NULLS FIRST)
"""

# Kaplan-Meier steps per cause.
CLEARANCE_CURVES_SQL = f"""
WITH {_MERGED_CTE},
timed AS (
  SELECT event_cause, cleared_after IS NOT NULL AS closes, CASE WHEN cleared_after IS NOT NULL THEN cleared_after
    WHEN status = 'active' AND closed_us IS NULL AND modified_us > start_us THEN round_even((modified_us - start_us) / 1000000.0 / 60.0 * 10, 0) / 10 END AS minutes
  FROM log
),
steps AS (SELECT event_cause, minutes, count(*) AS closed FROM timed WHERE closes AND event_cause IS NOT NULL GROUP BY ALL),
risk AS (
  SELECT s.event_cause, s.minutes, count(*) AS at_risk, any_value(s.closed) AS closed
  FROM steps s JOIN timed t ON t.event_cause = s.event_cause AND t.minutes >= s.minutes GROUP BY ALL
)
SELECT event_cause, minutes, at_risk, closed,
  product(1 - closed / at_risk) OVER (PARTITION BY event_cause ORDER BY minutes) AS share_open
FROM risk
"""

# Each request beside all incidents of its corridor.
REQUEST_SITUATION_SQL = f"""
WITH {_MERGED_CTE},
{PARSED_REQUESTS_CTE},
asked AS (SELECT request_id, received_at, epoch_us(received_at) AS at_us, corridor FROM normalized)
SELECT a.request_id, any_value(a.received_at) AS received_at, any_value(a.corridor) AS corridor,
  count(*) FILTER (is_open) AS open_incidents, count(*) FILTER (is_open AND priority = 'High') AS open_high_priority,
  count(*) FILTER (start_us <= at_us AND at_us - start_us <= 3600000000) AS started_last_hour,
  make_timestamptz(max(closed_us) FILTER (cleared_after IS NOT NULL AND closed_us <= at_us)) AS last_cleared_at
FROM (
  SELECT a.*, i.*, i.start_us <= a.at_us AND a.at_us - i.start_us < 4320 * 60000000::BIGINT AND coalesce(i.closed_us > a.at_us, i.status = 'active') AS is_open
  FROM asked a LEFT JOIN (SELECT * EXCLUDE (id, corridor), corridor AS place FROM log WHERE start_us IS NOT NULL) i ON i.place = a.corridor
) a GROUP BY a.request_id
"""

# Every incident beside all that started in the hour before.
FOLLOW_ON_INCIDENTS_SQL = f"""
WITH {_MERGED_CTE},
placed AS (SELECT * FROM log WHERE start_us IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (
  SELECT b.id, b.event_cause, a.id AS lead_id, a.event_cause AS lead_cause, (b.start_us - a.start_us) / 1000000.0 / 60.0 AS minutes_after,
    2 * 6371000 * asin(sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2)) AS distance_m
  FROM placed a JOIN placed b ON b.start_us > a.start_us AND b.start_us <= a.start_us + 3600000000
)
SELECT id, event_cause, count(*) OVER (PARTITION BY id) AS earlier_incidents, lead_id, lead_cause, minutes_after, distance_m
FROM pairs WHERE distance_m <= 1000
QUALIFY row_number() OVER (PARTITION BY id ORDER BY minutes_after, distance_m, lead_id) = 1
"""

# Hot cells joined to areas by following their neighbours.
HOTSPOT_AREAS_SQL = f"""
WITH RECURSIVE located AS (
  SELECT {double_sql('latitude')} AS lat, {double_sql('longitude')} AS lng, {clean_sql('event_cause')} AS cause,
    CAST(floor({double_sql('latitude')} / 0.01) AS BIGINT) AS y, CAST(floor({double_sql('longitude')} / 0.01) AS BIGINT) AS x
  FROM incidents WHERE {double_sql('latitude')} IS NOT NULL AND {double_sql('longitude')} IS NOT NULL
),
cells AS (SELECT y, x, count(*) AS n FROM located GROUP BY ALL),
hot AS (SELECT * FROM cells WHERE n >= (SELECT quantile_cont(n, 0.8) FROM cells)),
reach AS (
  SELECT y AS y0, x AS x0, y, x FROM hot
  UNION SELECT r.y0, r.x0, h.y, h.x FROM reach r JOIN hot h ON abs(h.y - r.y) <= 1 AND abs(h.x - r.x) <= 1
),
member AS (SELECT y0 AS y, x0 AS x, min((y, x)) AS area FROM reach GROUP BY ALL),
peak AS (SELECT area, count(*) AS cells, min((-n, y, x)) AS p FROM member JOIN hot USING (y, x) GROUP BY area),
means AS (SELECT area, count(*) AS incidents, avg(lat) AS latitude, avg(lng) AS longitude FROM member JOIN located USING (y, x) GROUP BY area),
causes AS (SELECT area, cause, count(*) AS n FROM member JOIN located USING (y, x) WHERE cause IS NOT NULL GROUP BY ALL),
top AS (SELECT area, cause FROM causes QUALIFY row_number() OVER (PARTITION BY area ORDER BY n DESC, cause) = 1)
SELECT p[2] AS peak_lat_cell, p[3] AS peak_lng_cell, cells, incidents, latitude, longitude, cause AS top_cause
FROM peak JOIN means USING (area) LEFT JOIN top USING (area)
"""
