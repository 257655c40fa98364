"""DuckDB SQL fragments for statements that say what the Spark jobs return, used by the tests.

The fragments restate the data rules in plain SQL over the raw tables: missing
tokens become NULL, exported time text becomes epoch microseconds (NULL when it
does not parse), durations are bounded and rounded half to even.
"""

from __future__ import annotations

MISSING_TOKENS_SQL = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None')"


def clean_sql(col: str) -> str:
    return f"CASE WHEN {col} IN {MISSING_TOKENS_SQL} THEN NULL ELSE {col} END"


def time_us_sql(col: str) -> str:
    """Epoch microseconds of an exported time text; NULL when it does not parse."""
    pattern = r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?"
    with_offset = (
        f"CASE WHEN regexp_matches({col}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {col} ELSE {col} || '+00:00' END"
    )
    return (
        f"CASE WHEN regexp_full_match({col}, '{pattern}') "
        f"THEN epoch_us(try_cast({with_offset} AS TIMESTAMPTZ)) END"
    )


def minutes_sql(start_us: str, end_us: str) -> str:
    return f"(({end_us} - {start_us}) / 1000000.0 / 60.0)"


def bounded_rounded_sql(minutes: str) -> str:
    return f"CASE WHEN {minutes} > 0 AND {minutes} < 4320 THEN round_even({minutes} * 10, 0) / 10 END"


def bounded_sql(minutes: str) -> str:
    return f"CASE WHEN {minutes} > 0 AND {minutes} < 4320 THEN {minutes} END"


def double_sql(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


# Typed incidents with the derived columns most queries share.
TYPED_INCIDENTS_CTE = f"""
typed AS (
  SELECT
    id,
    {clean_sql('event_type')} AS event_type,
    {double_sql('latitude')} AS latitude,
    {double_sql('longitude')} AS longitude,
    {clean_sql('event_cause')} AS event_cause,
    requires_road_closure,
    {clean_sql('authenticated')} AS authenticated,
    {clean_sql('corridor')} AS corridor,
    {clean_sql('priority')} AS priority,
    {clean_sql('police_station')} AS police_station,
    {clean_sql('junction')} AS junction,
    {clean_sql('veh_type')} AS veh_type,
    {time_us_sql('start_datetime')} AS start_us,
    {time_us_sql('closed_datetime')} AS closed_us,
    {time_us_sql('end_datetime')} AS end_us
  FROM incidents
),
derived AS (
  SELECT *,
    {bounded_rounded_sql(minutes_sql('start_us', 'closed_us'))} AS resolution_time_minutes,
    {bounded_sql(minutes_sql('start_us', 'closed_us'))} AS resolution_raw_minutes,
    {bounded_rounded_sql(minutes_sql('start_us', 'end_us'))} AS event_duration_minutes,
    {bounded_sql(minutes_sql('start_us', 'end_us'))} AS event_raw_minutes,
    CAST(((CAST(floor(start_us / 3600000000.0) AS BIGINT) % 24) + 24) % 24 AS INTEGER) AS hour,
    CAST(((CAST(floor(start_us / 86400000000.0) AS BIGINT) + 3) % 7 + 7) % 7 AS INTEGER) AS day_of_week,
    CAST(month(DATE '1970-01-01' + CAST(floor(start_us / 86400000000.0) AS INTEGER)) AS INTEGER) AS month,
    CAST(coalesce(priority = 'High', false) AS INTEGER) AS high_flag,
    CAST(coalesce(requires_road_closure, false) AS INTEGER) AS closure_flag
  FROM typed
),
labelled AS (
  SELECT *,
    CASE WHEN resolution_time_minutes > 0 AND resolution_time_minutes <= 60 THEN 'Quick'
         WHEN resolution_time_minutes > 60 AND resolution_time_minutes <= 240 THEN 'Moderate'
         WHEN resolution_time_minutes > 240 THEN 'Prolonged' END AS resolution_class
  FROM derived
)"""


def with_typed(body: str) -> str:
    """A statement over the typed incidents CTEs (typed, derived, labelled).
    A body that starts with a comma adds its own CTEs after them."""
    return f"WITH {TYPED_INCIDENTS_CTE}{body}" if body.lstrip().startswith(",") else f"WITH {TYPED_INCIDENTS_CTE}\n{body}"


def risk_index_sql(level: str, excluded_sql: str) -> str:
    """Location risk index over ``level``; ``excluded_sql`` is a SQL list of names."""
    exclusion = f"AND {level} NOT IN {excluded_sql}" if excluded_sql else ""
    return f"""
WITH {TYPED_INCIDENTS_CTE},
comp AS (
  SELECT {level},
    count(*) AS frequency,
    coalesce(sum(CAST(round_even(resolution_time_minutes * 10, 0) AS BIGINT))::DOUBLE / (count(resolution_time_minutes) * 10.0::DOUBLE), 0.0) AS avg_resolution,
    count(*) FILTER (WHERE priority = 'High') / count(*)::DOUBLE AS pct_high_priority,
    count(*) FILTER (WHERE requires_road_closure) / count(*)::DOUBLE AS pct_road_closure
  FROM labelled
  WHERE {level} IS NOT NULL {exclusion}
  GROUP BY {level}
  HAVING count(*) >= 10
),
mm AS (
  SELECT min(frequency) AS f0, max(frequency) AS f1, min(avg_resolution) AS d0, max(avg_resolution) AS d1,
         min(pct_high_priority) AS p0, max(pct_high_priority) AS p1, min(pct_road_closure) AS c0, max(pct_road_closure) AS c1
  FROM comp
),
scored AS (
  SELECT comp.*,
    round_even(100 * (
        0.40 * CASE WHEN f1 > f0 THEN (frequency - f0) / (f1 - f0)::DOUBLE ELSE 0 END
      + 0.25 * CASE WHEN d1 > d0 THEN (avg_resolution - d0) / (d1 - d0) ELSE 0 END
      + 0.20 * CASE WHEN p1 > p0 THEN (pct_high_priority - p0) / (p1 - p0) ELSE 0 END
      + 0.15 * CASE WHEN c1 > c0 THEN (pct_road_closure - c0) / (c1 - c0) ELSE 0 END) * 10, 0) / 10 AS location_risk_score
  FROM comp, mm
),
q AS (SELECT quantile_cont(location_risk_score, [0.25, 0.5, 0.75]) AS qs FROM scored)
SELECT {level}, frequency, avg_resolution, pct_high_priority, pct_road_closure, location_risk_score,
  CASE WHEN location_risk_score <= qs[1] THEN 'Low' WHEN location_risk_score <= qs[2] THEN 'Medium'
       WHEN location_risk_score <= qs[3] THEN 'High' ELSE 'Critical' END AS location_risk_band
FROM scored, q
"""


# Requests deduplicated to their first arrival and validated.
PARSED_REQUESTS_CTE = r"""
first AS (
  SELECT request_id, received_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, body) AS rn FROM requests) WHERE rn = 1
),
j AS (
  SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS obj FROM first
),
t AS (
  SELECT *,
    CASE WHEN obj THEN json_type(body, '$.cause') END AS t_cause,
    CASE WHEN obj THEN json_type(body, '$.corridor') END AS t_corridor,
    CASE WHEN obj THEN json_type(body, '$.vehicle_type') END AS t_vehicle_type,
    CASE WHEN obj THEN json_type(body, '$.hour') END AS t_hour,
    CASE WHEN obj THEN json_type(body, '$.day_of_week') END AS t_day,
    CASE WHEN obj THEN json_type(body, '$.latitude') END AS t_lat,
    CASE WHEN obj THEN json_type(body, '$.longitude') END AS t_lng
  FROM j
),
h AS (
  SELECT *,
    CASE WHEN obj THEN CASE
         WHEN t_hour IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(body, '$.hour') AS INTEGER)
         WHEN t_hour = 'DOUBLE' THEN CASE WHEN CAST(json_extract(body, '$.hour') AS DOUBLE) = floor(CAST(json_extract(body, '$.hour') AS DOUBLE))
           THEN try_cast(CAST(json_extract(body, '$.hour') AS DOUBLE) AS INTEGER) END
         WHEN t_hour = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(body, '$.hour'), '[+-]?\d+')
           THEN try_cast(json_extract_string(body, '$.hour') AS INTEGER) END END END AS hour_value
  FROM t
),
v AS (
  SELECT *,
    CASE WHEN NOT obj THEN 'malformed_json'
      WHEN t_cause IS NULL OR t_cause = 'NULL' THEN 'missing_cause' WHEN t_cause <> 'VARCHAR' THEN 'bad_cause'
      WHEN t_corridor IS NULL OR t_corridor = 'NULL' THEN 'missing_corridor' WHEN t_corridor <> 'VARCHAR' THEN 'bad_corridor'
      WHEN t_vehicle_type IS NULL OR t_vehicle_type = 'NULL' THEN 'missing_vehicle_type' WHEN t_vehicle_type <> 'VARCHAR' THEN 'bad_vehicle_type'
      WHEN t_hour IS NULL OR t_hour = 'NULL' THEN 'missing_hour' WHEN hour_value IS NULL THEN 'bad_hour'
      WHEN t_day IS NULL OR t_day = 'NULL' THEN 'missing_day_of_week' WHEN t_day <> 'VARCHAR' THEN 'bad_day_of_week'
    END AS reason
  FROM h
),
parsed AS (
  SELECT request_id, received_at, reason IS NULL AS valid, reason,
    CASE WHEN reason IS NULL THEN json_extract_string(body, '$.cause') END AS cause,
    CASE WHEN reason IS NULL THEN json_extract_string(body, '$.corridor') END AS corridor,
    CASE WHEN reason IS NULL THEN json_extract_string(body, '$.vehicle_type') END AS vehicle_type,
    CASE WHEN reason IS NULL THEN hour_value END AS hour,
    CASE WHEN reason IS NULL THEN json_extract_string(body, '$.day_of_week') END AS day_of_week,
    CASE WHEN reason IS NULL THEN CAST(greatest(coalesce(list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], json_extract_string(body, '$.day_of_week')), 0) - 1, 0) AS INTEGER) END AS day_index,
    CASE WHEN reason IS NULL AND t_lat IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.latitude') AS DOUBLE) END AS latitude,
    CASE WHEN reason IS NULL AND t_lng IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.longitude') AS DOUBLE) END AS longitude
  FROM v
),
aliases AS (SELECT field, label, min(code) AS code FROM label_aliases GROUP BY field, label),
normalized AS (
  SELECT p.request_id, p.received_at, p.hour, p.day_of_week,
    coalesce(a1.code, p.cause) AS cause, coalesce(a2.code, p.vehicle_type) AS vehicle_type, coalesce(a3.code, p.corridor) AS corridor
  FROM parsed p
  LEFT JOIN aliases a1 ON a1.field = 'cause' AND a1.label = p.cause
  LEFT JOIN aliases a2 ON a2.field = 'vehicle_type' AND a2.label = p.vehicle_type
  LEFT JOIN aliases a3 ON a3.field = 'corridor' AND a3.label = p.corridor
  WHERE p.valid
)"""
