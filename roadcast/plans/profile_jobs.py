"""Profiling jobs over the raw incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast import config
from roadcast.functions import round_half_even, share, start_month
from roadcast.operators import features as feat
from roadcast.operators import labels, profiling
from roadcast.operators.drift import monthly_drift
from roadcast.operators.quantiles import exact_quantiles
from roadcast.plans.inputs import incidents, raw_incidents
from roadcast.session import read_table
from roadcast.plans.sql_parts import MISSING_TOKENS_SQL, clean_sql, double_sql, time_us_sql, with_typed
from roadcast.sources.incidents import RAW_COLUMNS


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and stored type of each column of the incident table."""
    return profiling.dataset_overview(read_table(spark, data_dir, "incidents"))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column with a drop / impute / keep recommendation."""
    return profiling.missing_profile(read_table(spark, data_dir, "incidents"))


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counts and the eight most frequent values of 13 categorical columns."""
    return profiling.categorical_profile(raw_incidents(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, interpolated quartiles and max per numeric column."""
    return profiling.numeric_profile(raw_incidents(spark, data_dir), exact=True)


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric profile with bounded-memory approximate quartiles, for large tables."""
    columns = tuple(c for c in profiling.NUMERIC_COLUMNS if c not in ("map_file", "comment", "meta_data"))
    return profiling.numeric_profile(raw_incidents(spark, data_dir), columns, exact=False)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside 1.5 interquartile ranges per numeric column."""
    return profiling.iqr_outliers(raw_incidents(spark, data_dir))


def timestamp_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parseable count, missing share and range of each time column."""
    return profiling.timestamp_profile(incidents(spark, data_dir), config.TIME_COLUMNS)


def duration_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable clearance and planned-event durations and their medians (unrounded)."""
    typed = incidents(spark, data_dir)
    res = feat.bounded_minutes(F.col("start_datetime"), F.col("closed_datetime"), rounded=False)
    ev = feat.bounded_minutes(F.col("start_datetime"), F.col("end_datetime"), rounded=False)
    stacked = typed.select(
        F.explode(F.array(
            F.struct(F.lit("resolution").alias("key"), res.alias("value")),
            F.struct(F.lit("event_duration").alias("key"), ev.alias("value")),
        )).alias("s")
    ).select("s.*")
    counts = stacked.groupBy("key").agg(F.count("value").alias("valid"))
    medians = exact_quantiles(stacked, [0.5]).select("key", F.col("q").alias("median_minutes"))
    measures = typed.sparkSession.createDataFrame([("resolution",), ("event_duration",)], "key string")
    return measures.join(counts, "key", "left").join(medians, "key", "left").select(
        F.col("key").alias("measure"), F.coalesce(F.col("valid"), F.lit(0)).cast("long").alias("valid"), "median_minutes"
    )


def approx_duration_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cause: exact count of valid clearance minutes and their approximate median."""
    typed = incidents(spark, data_dir).where(F.col("event_cause").isNotNull())
    res = feat.bounded_minutes(F.col("start_datetime"), F.col("closed_datetime"), rounded=False)
    return typed.groupBy("event_cause").agg(
        F.count(res).alias("valid"), F.percentile_approx(res, 0.5, 10000).alias("median_minutes")
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct non-missing values per categorical column (HyperLogLog)."""
    raw = raw_incidents(spark, data_dir)
    wide = raw.agg(*[
        F.approx_count_distinct(profiling._category_text(raw, c), 0.02).alias(f"{c}__approx_distinct")
        for c in profiling.CATEGORICAL_COLUMNS
    ])
    return profiling._stack_wide(wide, profiling.CATEGORICAL_COLUMNS, {"approx_distinct": "long"})


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent of all rows per event type, missing as its own row."""
    typed = incidents(spark, data_dir)
    counts = typed.groupBy("event_type").agg(F.count(F.lit(1)).alias("incidents"))
    total = counts.agg(F.sum("incidents").alias("_total"))
    return counts.join(F.broadcast(total), how="inner").select(
        "event_type", "incidents", share(F.col("incidents"), F.col("_total"), 1, percent=True).alias("pct")
    )


def cause_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cause: count, mean clearance (0 dp), high-priority and closure percent (1 dp)."""
    typed = incidents(spark, data_dir).where(F.col("event_cause").isNotNull())
    res = feat.bounded_minutes(F.col("start_datetime"), F.col("closed_datetime"), rounded=False)
    agg = typed.groupBy("event_cause").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.avg(res).alias("_avg"),
        F.count_if(F.col("priority").eqNullSafe("High")).alias("_high"),
        F.count_if(F.col("requires_road_closure").eqNullSafe(True)).alias("_closed"),
    )
    return agg.select(
        "event_cause", "incidents",
        round_half_even(F.col("_avg"), 0).alias("avg_resolution_min"),
        share(F.col("_high"), F.col("incidents"), 1, percent=True).alias("pct_high_priority"),
        share(F.col("_closed"), F.col("incidents"), 1, percent=True).alias("pct_road_closure"),
    ).orderBy(F.col("incidents").desc(), F.col("event_cause"))


def correlation_variables() -> dict:
    parts = feat.time_feature_columns(F.col("start_datetime"))
    return {
        "resolution_min": feat.bounded_minutes(F.col("start_datetime"), F.col("closed_datetime"), rounded=False),
        "high_priority": F.col("priority").eqNullSafe("High").cast("int"),
        "road_closure": F.col("requires_road_closure").eqNullSafe(True).cast("int"),
        "authenticated": F.col("authenticated").eqNullSafe("yes").cast("int"),
        "is_planned": F.col("event_type").eqNullSafe("planned").cast("int"),
        "hour": parts["hour"],
        "dow": parts["day_of_week"],
    }


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of seven incident variables."""
    return profiling.correlation_matrix(incidents(spark, data_dir), correlation_variables())


def top_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 corridors, junctions and stations and top 12 causes by incidents."""
    levels = {"corridor": 10, "junction": 10, "police_station": 10, "event_cause": 12}
    return profiling.top_values(incidents(spark, data_dir), levels)


def geo_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per 0.01-degree grid cell."""
    return profiling.geo_density(raw_incidents(spark, data_dir))


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All profiles in one long table of (section, subject, metric, value) text rows."""

    def section(name: str, df: DataFrame, subject: str) -> DataFrame:
        metrics = [c for c in df.columns if c != subject]
        stacked = df.select(
            F.col(subject).cast("string").alias("subject"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")) for m in metrics])).alias("s"),
        )
        return stacked.select(F.lit(name).alias("section"), "subject", "s.metric", "s.value")

    # The outlier fences reuse the quartiles of the numeric profile.
    numbers = numeric_profile(spark, data_dir).persist()
    quartiles = numbers.select("column", F.col("p25").alias("q1"), F.col("p75").alias("q3"))
    outliers = profiling.iqr_outliers(raw_incidents(spark, data_dir), quartiles=quartiles)
    hot = top_hotspots(spark, data_dir).select(
        F.concat_ws(":", "level", F.col("rank").cast("string")).alias("key"), "location", "incidents"
    )
    parts = [
        section("overview", dataset_overview(spark, data_dir), "column"),
        section("missing", missing_profile(spark, data_dir), "column"),
        section("categories", categorical_profile(spark, data_dir).withColumn(
            "key", F.concat_ws(":", "column", F.col("rank").cast("string"))).drop("column", "rank"), "key"),
        section("numbers", numbers, "column"),
        section("outliers", outliers, "column"),
        section("times", timestamp_profile(spark, data_dir), "column"),
        section("durations", duration_feasibility(spark, data_dir), "measure"),
        section("event_types", category_share(spark, data_dir), "event_type"),
        section("causes", cause_patterns(spark, data_dir), "event_cause"),
        section("correlations", correlation_matrix(spark, data_dir).withColumn(
            "key", F.concat_ws(":", "var_a", "var_b")).drop("var_a", "var_b"), "key"),
        section("hotspots", hot, "key"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DRIFT_COLUMNS = ("event_cause", "corridor", "junction", "police_station", "veh_type", "event_type", "priority", "start_hour", "resolution_class")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's mix of causes, places, vehicles, hours and clearance classes has moved
    from all earlier months; tells when a trained model should be renewed."""
    started = feat.with_time_features(feat.with_durations(incidents(spark, data_dir))).where("start_datetime is not null")
    return monthly_drift(
        started.withColumns({
            "start_hour": F.col("hour").cast("string"),
            "resolution_class": labels.duration_class(F.col("resolution_time_minutes")),
            "month": start_month(F.col("start_datetime")),
        }),
        DRIFT_COLUMNS,
    )


# ---------------------------------------------------------------- DuckDB statements
_NUMERIC = ", ".join(f"'{c}'" for c in profiling.NUMERIC_COLUMNS)


def _numeric_union(select: str) -> str:
    """UNION ALL of ``select`` over every numeric column (``{c}`` is the column)."""
    return "\nUNION ALL ".join(select.format(c=c, v=double_sql(c)) for c in profiling.NUMERIC_COLUMNS)


def _missing_union() -> str:
    parts = []
    for name, dtype in RAW_COLUMNS:
        if dtype.simpleString() == "string":
            cond = f"{name} IS NULL OR {name} IN {MISSING_TOKENS_SQL}"
        elif dtype.simpleString() == "double":
            cond = f"{name} IS NULL OR isnan({name})"
        else:
            cond = f"{name} IS NULL"
        parts.append(f"SELECT '{name}' AS \"column\", count(*) FILTER (WHERE {cond}) AS missing_count, count(*) AS n FROM incidents")
    return "\nUNION ALL ".join(parts)


# Missing values per column with a recommendation.
MISSING_PROFILE_SQL = f"""
WITH m AS ({_missing_union()}),
p AS (SELECT "column", missing_count, round_even(missing_count * 10000 / n, 0) / 100 AS missing_pct FROM m)
SELECT "column", missing_count, missing_pct,
  CASE WHEN missing_pct > 90 THEN 'DROP (>90% missing)' WHEN missing_pct >= 30 THEN 'IMPUTE / use with care' ELSE 'KEEP' END AS recommendation
FROM p
"""

# Numeric profile with interpolated quartiles.
NUMERIC_PROFILE_SQL = "SELECT * FROM (" + _numeric_union(
    "SELECT '{c}' AS \"column\", count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, min({v}) AS min, "
    "quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM incidents"
) + ") WHERE count > 0"

# Quartile fences and outlier counts.
IQR_OUTLIERS_SQL = "SELECT \"column\", q1, q3, lower_fence, upper_fence, outliers FROM (" + _numeric_union(
    "SELECT '{c}' AS \"column\", q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence, "
    "(SELECT count(*) FROM incidents WHERE {v} < q1 - 1.5 * (q3 - q1) OR {v} > q3 + 1.5 * (q3 - q1)) AS outliers, n "
    "FROM (SELECT quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.75) AS q3, count({v}) AS n FROM incidents)"
) + ") WHERE n > 0"

# Parseable share and range of the six time columns.
TIMESTAMP_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(t) AS parsed, round_even((count(*) - count(t)) * 1000 / count(*), 0) / 10 AS missing_pct, "
    f"make_timestamp(min(t)) AS earliest, make_timestamp(max(t)) AS latest FROM (SELECT {time_us_sql(c)} AS t FROM incidents)"
    for c in config.TIME_COLUMNS
)

# Usable durations and their unrounded medians.
DURATION_FEASIBILITY_SQL = with_typed("""
SELECT 'resolution' AS measure, count(resolution_raw_minutes) AS valid, median(resolution_raw_minutes) AS median_minutes FROM derived
UNION ALL SELECT 'event_duration', count(event_raw_minutes), median(event_raw_minutes) FROM derived
""")

# Event type shares.
CATEGORY_SHARE_SQL = with_typed("""
SELECT event_type, count(*) AS incidents, round_even(count(*) * 1000 / sum(count(*)) OVER (), 0) / 10 AS pct FROM derived GROUP BY event_type
""")

# Per cause counts, mean clearance and shares.
CAUSE_PATTERNS_SQL = with_typed("""
SELECT event_cause, count(*) AS incidents, round_even(avg(resolution_raw_minutes), 0) AS avg_resolution_min,
  round_even(sum(high_flag) * 1000 / count(*), 0) / 10 AS pct_high_priority,
  round_even(sum(closure_flag) * 1000 / count(*), 0) / 10 AS pct_road_closure
FROM derived WHERE event_cause IS NOT NULL GROUP BY event_cause
""")

_CORR_VARS = {
    "resolution_min": "resolution_raw_minutes",
    "high_priority": "CAST(high_flag AS DOUBLE)",
    "road_closure": "CAST(closure_flag AS DOUBLE)",
    "authenticated": "CAST(coalesce(authenticated = 'yes', false) AS DOUBLE)",
    "is_planned": "CAST(coalesce(event_type = 'planned', false) AS DOUBLE)",
    "hour": "CAST(hour AS DOUBLE)",
    "dow": "CAST(day_of_week AS DOUBLE)",
}
# Pairwise-complete Pearson correlations.
CORRELATION_MATRIX_SQL = with_typed(
    ", v AS (SELECT " + ", ".join(f"{e} AS {k}" for k, e in _CORR_VARS.items()) + " FROM derived)\n"
    + "\nUNION ALL ".join(
        f"SELECT '{a}' AS var_a, '{b}' AS var_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS pairs, "
        f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 AND var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 "
        f"AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 THEN corr({a}, {b}) END AS r FROM v"
        for a in _CORR_VARS for b in _CORR_VARS
    )
)

# Top locations and causes.
TOP_HOTSPOTS_SQL = with_typed("""
, c AS (
  SELECT 'corridor' AS level, corridor AS location, count(*) AS incidents FROM derived WHERE corridor IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'junction', junction, count(*) FROM derived WHERE junction IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'police_station', police_station, count(*) FROM derived WHERE police_station IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'event_cause', event_cause, count(*) FROM derived WHERE event_cause IS NOT NULL GROUP BY 2
), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY level ORDER BY incidents DESC, location) AS INTEGER) AS rank FROM c)
SELECT level, rank, location, incidents FROM r WHERE rank <= CASE WHEN level = 'event_cause' THEN 12 ELSE 10 END
""")

# Incidents per 0.01-degree cell.
GEO_DENSITY_SQL = with_typed("""
SELECT CAST(floor(latitude / 0.01) AS BIGINT) AS lat_cell, CAST(floor(longitude / 0.01) AS BIGINT) AS lng_cell, count(*) AS incidents
FROM derived WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
""")

# Distinct counts and top eight values of the categorical columns.
CATEGORICAL_PROFILE_SQL = "WITH s AS (" + "\nUNION ALL ".join(
    (f"SELECT '{c}' AS \"column\", CASE WHEN {c} THEN 'True' WHEN NOT {c} THEN 'False' END AS value FROM incidents"
     if c == "requires_road_closure" else f"SELECT '{c}' AS \"column\", {clean_sql(c)} AS value FROM incidents")
    for c in profiling.CATEGORICAL_COLUMNS
) + """),
c AS (SELECT "column", value, count(*) AS count FROM s GROUP BY "column", value),
d AS (SELECT "column", count(value) AS distinct_values FROM c GROUP BY "column"),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value ASC NULLS LAST) AS INTEGER) AS rank FROM c)
SELECT "column", distinct_values, rank, value, count FROM r JOIN d USING ("column") WHERE rank <= 8
"""

# Columns of the incident table with position, stored type and sizes.
DATASET_OVERVIEW_SQL = """
SELECT c.column_name AS "column", CAST(c.ordinal_position AS INTEGER) AS position,
  CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' ELSE lower(c.data_type) END AS data_type,
  (SELECT count(*) FROM incidents) AS row_count,
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'incidents') AS INTEGER) AS column_count
FROM information_schema.columns c WHERE c.table_name = 'incidents'
"""

# Distance between each month's mix of values and that of all earlier months.
FEATURE_DRIFT_SQL = with_typed("""
, r AS (
  SELECT *, CAST(hour AS VARCHAR) AS start_hour,
    CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(start_us / 86400000000.0) AS INTEGER)) AS DATE) AS m
  FROM labelled WHERE start_us IS NOT NULL
),
v AS (""" + " UNION ALL ".join(f"SELECT m, '{c}' AS feature, {c} AS value FROM r" for c in DRIFT_COLUMNS) + """),
c AS (SELECT m, count(*) AS rows FROM r GROUP BY m),
s AS (SELECT m, rows, CAST(sum(rows) OVER (ORDER BY m) - rows AS BIGINT) AS earlier_rows FROM c),
n AS (
  SELECT s.m, feature, value, rows, earlier_rows,
    count(*) FILTER (v.m = s.m) * earlier_rows::HUGEINT - count(*) FILTER (v.m < s.m) * rows::HUGEINT AS rise
  FROM s JOIN v ON v.m <= s.m WHERE earlier_rows > 0 GROUP BY s.m, feature, value, rows, earlier_rows
)
SELECT m AS month, feature, rows, earlier_rows,
  sum(abs(rise)) / (2.0::DOUBLE * rows * earlier_rows) AS drift,
  first(value ORDER BY rise DESC, value IS NULL, value) AS top_value,
  max(rise) / (rows::DOUBLE * earlier_rows) AS top_rise
FROM n GROUP BY m, feature, rows, earlier_rows
""")
