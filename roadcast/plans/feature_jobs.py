"""Feature jobs: per-incident derived columns, fitted lookups, the feature table
and the modelling table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast import config
from roadcast.operators import features as feat
from roadcast.functions import share
from roadcast.operators import labels, risk
from roadcast.operators.encoders import encode, fit_label_codes
from roadcast.operators.quantiles import exact_quantiles
from roadcast.operators.training import model_feature_names
from roadcast.plans.inputs import incidents
from roadcast.session import fresh_dir
from roadcast.plans.sql_parts import TYPED_INCIDENTS_CTE, risk_index_sql, with_typed


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hour, weekday, month, weekend and peak-hour flags of each incident's start."""
    rows = incidents(spark, data_dir).withColumnRenamed("start_datetime", "start_at")
    return feat.with_time_features(rows, "start_at").select(
        "id", "start_at", "hour", "day_of_week", "month", "weekend_flag", "peak_hour_flag"
    )


def incident_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clearance and planned-event durations in minutes, bounded to (0, 3 days)."""
    return feat.with_durations(incidents(spark, data_dir)).select(
        "id", "resolution_time_minutes", "event_duration_minutes"
    )


def incident_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned, authenticated, high-priority and road-closure indicators as 0/1."""
    return feat.with_flags(incidents(spark, data_dir)).select(
        "id", "is_planned", "is_authenticated", "target_high_priority", "target_road_closure"
    )


def duration_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary and three-class clearance labels and the priority-based severity label."""
    rows = feat.with_durations(incidents(spark, data_dir))
    return labels.with_duration_labels(rows).select(
        "id", "resolution_time_minutes", "res_time_binary", "res_time_band", "res_time_band_code",
        "severity", "severity_label",
    )


def location_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incident, the number of incidents sharing its corridor, junction,
    station and cause (0 when missing)."""
    rows = incidents(spark, data_dir)
    lookup = feat.fit_location_lookup(rows)
    out = feat.apply_location_lookup(rows, lookup, hotspot_levels=())
    return out.select("id", *[f"{lvl}_frequency" for lvl in feat.FREQUENCY_LEVELS])


def hotspot_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location level, each location's count, the level's 80th-percentile
    threshold and whether the location reaches it."""
    counts = feat.fit_key_counts(incidents(spark, data_dir), config.LOCATION_LEVELS)
    return feat.hotspot_table(counts).select(
        "level", F.col("key").alias("location"), "incidents", "threshold", "is_hotspot"
    )


def historical_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incident, the mean clearance minutes of its cause and of its corridor."""
    rows = feat.with_durations(incidents(spark, data_dir))
    lookup = feat.fit_mean_duration(rows)
    return feat.apply_mean_duration(rows, lookup).select("id", "historical_event_risk", "historical_location_risk")


def hour_incident_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of incidents starting in each UTC hour."""
    rows = feat.with_time_features(incidents(spark, data_dir))
    return feat.hour_rates(rows).select("hour", "incidents", "rate")


def vehicle_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 column per observed vehicle type plus ``veh_unknown``, fitted on the
    incidents and applied to them (an unseen type would set ``veh_unknown``)."""
    rows = incidents(spark, data_dir)
    vocab = feat.fit_vehicle_vocabulary(rows)
    return feat.apply_vehicle_one_hot(rows, vocab).select("id", "veh_type", *vocab.all_columns)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pruned feature table keyed by ``id``."""
    table, _, _ = feat.feature_table(incidents(spark, data_dir))
    return table


def feature_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature-table column with its type, missing percentage (1 dp) and
    distinct count.

    Values are stacked as (feature, value text) pairs and reduced to distinct
    pairs with map-side partial aggregation, one shuffle for all columns, instead
    of one distinct aggregate per column.
    """
    table = feature_table(spark, data_dir)
    columns = [c for c in table.columns if c != "id"]
    types = dict(table.dtypes)
    stacked = table.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns])).alias("s")
    ).select("s.*")
    pairs = stacked.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    per_feature = pairs.groupBy("feature").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
    )
    meta = spark.createDataFrame(
        [(c, i, types[c]) for i, c in enumerate(columns, start=1)], "feature string, position int, data_type string"
    )
    return meta.join(per_feature, "feature").select(
        "feature", "position", "data_type",
        share(F.col("nulls"), F.col("rows"), 1, percent=True).alias("missing_pct"),
        "distinct_values",
    )


def modeling_frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The modelling table (features, labels, corridor risk) and the risk lookup."""
    modelling, index, _ = modeling_parts(spark, data_dir)
    return modelling, index


def modeling_parts(spark: SparkSession, data_dir: str):
    """The modelling table, the risk lookup and the fitted feature lookups."""
    typed = incidents(spark, data_dir)
    table, fitted, _ = feat.feature_table(typed)
    extra = feat.with_durations(typed).select("id", "priority", "requires_road_closure", "resolution_time_minutes", "corridor")
    index = risk.location_risk_index(extra, "corridor")
    severity_source = F.when(F.col("target_high_priority") == 1, F.lit("High"))
    modelling = table.withColumns(labels.label_columns(F.col("resolution_time_minutes"), severity_source))
    modelling = risk.attach_location_risk(modelling, index, "corridor")
    return modelling, index, fitted


def modeling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the modelling table (feature rows with duration labels, severity labels and
    corridor risk) and the corridor risk lookup; returns the table read back."""
    target = fresh_dir(spark, "modelling")
    write_modeling_tables(spark, data_dir, target)
    return spark.read.parquet(f"{target}/table")


def write_modeling_tables(spark: SparkSession, data_dir: str, target: str) -> None:
    """Write ``target/table`` and ``target/location_risk``."""
    modelling, index = modeling_frame(spark, data_dir)
    index.write.parquet(f"{target}/location_risk")
    modelling.write.parquet(f"{target}/table")


def target_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows and positives for the three candidate targets, one pass."""
    rows = feat.with_durations(incidents(spark, data_dir))
    wide = rows.agg(
        F.count(F.col("resolution_time_minutes")).alias("res_usable"),
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(F.col("priority").eqNullSafe("High")).alias("high"),
        F.count(F.col("requires_road_closure")).alias("closure_usable"),
        F.count_if(F.col("requires_road_closure").eqNullSafe(True)).alias("closed"),
    )
    return wide.select(
        F.expr(
            "stack(3, 'resolution_time_minutes', res_usable, CAST(NULL AS BIGINT), "
            "'target_high_priority', all_rows, high, 'target_road_closure', closure_usable, closed) "
            "as (target, usable_rows, positives)"
        )
    )


def target_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of the binary, band and severity labels (null included) and
    the number of scored corridors per risk band."""
    rows = labels.with_duration_labels(feat.with_durations(incidents(spark, data_dir)))
    stacked = rows.select(
        F.explode(
            F.array(
                F.struct(F.lit("res_time_binary").alias("target"), F.col("res_time_binary").cast("string").alias("value")),
                F.struct(F.lit("res_time_band").alias("target"), F.col("res_time_band").alias("value")),
                F.struct(F.lit("severity").alias("target"), F.col("severity").cast("string").alias("value")),
            )
        ).alias("s")
    ).select("s.*")
    counts = stacked.groupBy("target", "value").agg(F.count(F.lit(1)).alias("count"))
    index = risk.location_risk_index(feat.with_durations(incidents(spark, data_dir)), "corridor")
    bands = index.groupBy(F.col("location_risk_band").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    bands = bands.select(F.lit("location_risk_band").alias("target"), "value", "count")
    return counts.unionByName(bands)


def cause_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes the model uses for causes and duration classes (rank in code-point order)."""
    rows = feat.with_durations(incidents(spark, data_dir))
    codes = fit_label_codes(
        rows,
        {
            "event_cause": F.col("event_cause"),
            "res_time_band": labels.duration_class(F.col("resolution_time_minutes")),
        },
    )
    return codes.df.select("field", "label", "code")


def serving_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookups the forecast service reads: counts and hotspot flags per location,
    counts per cause, and start-hour shares, as (lookup, key, value), all fitted
    in one aggregate pass over the incidents."""
    fitted = feat.fit_features(feat.base_features(incidents(spark, data_dir)))
    table = fitted.locations.df
    freq = table.select(
        F.concat(F.col("level"), F.lit("_frequency")).alias("lookup"), "key", F.col("incidents").cast("double").alias("value")
    )
    hot = table.where(F.col("level").isin(list(config.LOCATION_LEVELS))).select(
        F.concat(F.col("level"), F.lit("_is_hotspot")).alias("lookup"), "key", F.col("is_hotspot").cast("double").alias("value")
    )
    hours = fitted.hour_rates.select(
        F.lit("hour_incident_rate").alias("lookup"), F.col("hour").cast("string").alias("key"), F.col("rate").alias("value")
    )
    return freq.unionByName(hot).unionByName(hours)


def location_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latitude and longitude per corridor and over all incidents."""
    rows = incidents(spark, data_dir)
    rolled = rows.rollup("corridor").agg(
        F.grouping("corridor").alias("_g"), F.avg("latitude").alias("lat"), F.avg("longitude").alias("lng")
    )
    kept = rolled.where((F.col("_g") == 1) | F.col("corridor").isNotNull())
    return kept.select("corridor", (F.col("_g") == 1).alias("is_total"), "lat", "lng")


def option_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choices for a forecasting form: sorted distinct trimmed causes, corridors and
    vehicle types (plus ``unknown``), with 1-based positions."""
    rows = incidents(spark, data_dir)
    trimmed = lambda c: F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")
    stacked = rows.select(
        F.explode(
            F.array(
                F.struct(F.lit("cause").alias("field"), trimmed("event_cause").alias("value")),
                F.struct(F.lit("corridor").alias("field"), trimmed("corridor").alias("value")),
                F.struct(F.lit("vehicle_type").alias("field"), trimmed("veh_type").alias("value")),
            )
        ).alias("s")
    ).select("s.*")
    values = stacked.where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    unknown = spark.range(1).select(F.lit("vehicle_type").alias("field"), F.lit("unknown").alias("value"))
    values = values.unionByName(unknown).distinct()
    from pyspark.sql import Window

    position = F.row_number().over(Window.partitionBy("field").orderBy("value")).cast("int")
    return values.withColumn("position", position)


def column_medians(table: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """``feature``, ``position`` and exact ``median`` of each named column: the mean of the two middle
    values where their number is even, and 0.0 for a column that is absent or empty."""
    present = [F.struct(F.lit(n).alias("key"), F.col(n).cast("double").alias("value")) for n in names if n in table.columns]
    values = table.select(F.explode(F.array(*present)).alias("v")).select("v.*")
    medians = exact_quantiles(values, [0.5]).select(F.col("key").alias("feature"), F.col("q").alias("median"))
    order = table.sparkSession.createDataFrame([(n, i) for i, n in enumerate(names, 1)], "feature string, position int")
    return order.join(medians, "feature", "left").select("feature", "position", F.coalesce("median", F.lit(0.0)).alias("median"))


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of each of the 31 model features over the feature table (0.0 for a feature the table lacks)."""
    typed = incidents(spark, data_dir)
    base = feat.base_features(typed)
    fitted = feat.fit_features(base)
    codes = fit_label_codes(base, {"event_cause": F.col("event_cause")})
    table = encode(feat.apply_features(base, fitted), codes, "event_cause", "event_cause", "event_cause_encoded")
    return column_medians(table, model_feature_names(fitted.vocabulary))


# ---------------------------------------------------------------- DuckDB statements
# Usable rows and positives of the three candidate targets.
TARGET_FEASIBILITY_SQL = with_typed("""
SELECT 'resolution_time_minutes' AS target, count(resolution_time_minutes) AS usable_rows, CAST(NULL AS BIGINT) AS positives FROM derived
UNION ALL SELECT 'target_high_priority', count(*), count(*) FILTER (WHERE priority = 'High') FROM derived
UNION ALL SELECT 'target_road_closure', count(requires_road_closure), count(*) FILTER (WHERE requires_road_closure) FROM derived
""")

# UTC calendar parts and flags of each start.
TIME_FEATURES_SQL = with_typed("""
SELECT id, make_timestamp(start_us) AS start_at, hour, day_of_week, month,
  CASE WHEN day_of_week >= 5 THEN 1 ELSE 0 END AS weekend_flag,
  CASE WHEN (hour >= 7 AND hour < 11) OR (hour >= 16 AND hour < 21) THEN 1 ELSE 0 END AS peak_hour_flag
FROM derived
""")

# Bounded, rounded clearance and planned-event minutes.
INCIDENT_DURATIONS_SQL = with_typed("SELECT id, resolution_time_minutes, event_duration_minutes FROM derived")

# 0/1 indicators of every incident.
INCIDENT_FLAGS_SQL = with_typed("""
SELECT id, CAST(coalesce(event_type = 'planned', false) AS INTEGER) AS is_planned,
  CAST(coalesce(authenticated = 'yes', false) AS INTEGER) AS is_authenticated,
  high_flag AS target_high_priority, closure_flag AS target_road_closure
FROM derived
""")

# Duration and severity labels.
DURATION_LABELS_SQL = with_typed("""
SELECT id, resolution_time_minutes,
  CASE WHEN resolution_time_minutes IS NULL THEN NULL WHEN resolution_time_minutes > 60 THEN 1 ELSE 0 END AS res_time_binary,
  resolution_class AS res_time_band,
  CASE resolution_class WHEN 'Quick' THEN 0 WHEN 'Moderate' THEN 1 WHEN 'Prolonged' THEN 2 END AS res_time_band_code,
  high_flag AS severity, CASE WHEN high_flag = 1 THEN 'High' ELSE 'Low' END AS severity_label
FROM labelled
""")

# Number of incidents sharing each row's corridor, junction, station and cause.
LOCATION_FREQUENCIES_SQL = with_typed("""
SELECT id,
  CASE WHEN corridor IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY corridor) END AS corridor_frequency,
  CASE WHEN junction IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY junction) END AS junction_frequency,
  CASE WHEN police_station IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY police_station) END AS police_station_frequency,
  CASE WHEN event_cause IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY event_cause) END AS event_cause_frequency
FROM derived
""")

# Per level, each location's count against the level's 80th percentile of counts.
HOTSPOT_LOCATIONS_SQL = with_typed("""
, counts AS (
  SELECT 'corridor' AS level, corridor AS location, count(*) AS incidents FROM derived WHERE corridor IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'junction', junction, count(*) FROM derived WHERE junction IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'police_station', police_station, count(*) FROM derived WHERE police_station IS NOT NULL GROUP BY 2
), t AS (SELECT level, quantile_cont(incidents, 0.8) AS threshold FROM counts GROUP BY level)
SELECT level, location, incidents, threshold, incidents >= threshold AS is_hotspot FROM counts JOIN t USING (level)
""")

# Mean rounded clearance per cause and per corridor, attached to each row.
HISTORICAL_RISK_SQL = with_typed("""
, t AS (SELECT *, CAST(round_even(resolution_time_minutes * 10, 0) AS BIGINT) AS tenths FROM derived)
SELECT id,
  CASE WHEN event_cause IS NOT NULL THEN round_even(sum(tenths) OVER (PARTITION BY event_cause) / count(tenths) OVER (PARTITION BY event_cause), 0) / 10 END AS historical_event_risk,
  CASE WHEN corridor IS NOT NULL THEN round_even(sum(tenths) OVER (PARTITION BY corridor) / count(tenths) OVER (PARTITION BY corridor), 0) / 10 END AS historical_location_risk
FROM t
""")

# Share of incidents per UTC start hour.
HOUR_INCIDENT_RATE_SQL = with_typed("""
SELECT hour, count(*) AS incidents, round_even(count(*) * 10000 / sum(count(*)) OVER (), 0) / 10000 AS rate
FROM derived WHERE hour IS NOT NULL GROUP BY hour
""")

# Label values and risk bands with their counts.
TARGET_DISTRIBUTIONS_SQL = f"""
WITH {TYPED_INCIDENTS_CTE}
SELECT 'res_time_binary' AS target,
  CAST(CASE WHEN resolution_time_minutes IS NULL THEN NULL WHEN resolution_time_minutes > 60 THEN 1 ELSE 0 END AS VARCHAR) AS value,
  count(*) AS count FROM labelled GROUP BY 2
UNION ALL SELECT 'res_time_band', resolution_class, count(*) FROM labelled GROUP BY 2
UNION ALL SELECT 'severity', CAST(high_flag AS VARCHAR), count(*) FROM labelled GROUP BY 2
UNION ALL SELECT 'location_risk_band', location_risk_band, count(*) FROM ({risk_index_sql('corridor', "('Non-corridor')")}) GROUP BY 2
"""

# Fitted codes of causes and duration classes.
CAUSE_LABEL_CODES_SQL = with_typed("""
SELECT field, label, CAST(row_number() OVER (PARTITION BY field ORDER BY label) - 1 AS INTEGER) AS code FROM (
  SELECT DISTINCT 'event_cause' AS field, event_cause AS label FROM labelled WHERE event_cause IS NOT NULL
  UNION SELECT DISTINCT 'res_time_band', resolution_class FROM labelled WHERE resolution_class IS NOT NULL)
""")

# Serving lookups as (lookup, key, value).
SERVING_LOOKUPS_SQL = with_typed("""
, counts AS (
  SELECT 'corridor' AS level, corridor AS key, count(*) AS n FROM derived WHERE corridor IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'junction', junction, count(*) FROM derived WHERE junction IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'police_station', police_station, count(*) FROM derived WHERE police_station IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'event_cause', event_cause, count(*) FROM derived WHERE event_cause IS NOT NULL GROUP BY 2
), t AS (SELECT level, quantile_cont(n, 0.8) AS threshold FROM counts GROUP BY level)
SELECT level || '_frequency' AS lookup, key, CAST(n AS DOUBLE) AS value FROM counts
UNION ALL SELECT level || '_is_hotspot', key, CASE WHEN n >= threshold THEN 1.0 ELSE 0.0 END
  FROM counts JOIN t USING (level) WHERE level <> 'event_cause'
UNION ALL SELECT 'hour_incident_rate', CAST(hour AS VARCHAR), round_even(count(*) * 10000 / sum(count(*)) OVER (), 0) / 10000
  FROM derived WHERE hour IS NOT NULL GROUP BY hour
""")

# Mean coordinates per corridor and overall.
LOCATION_CENTROIDS_SQL = with_typed("""
SELECT corridor, false AS is_total, avg(latitude) AS lat, avg(longitude) AS lng FROM derived WHERE corridor IS NOT NULL GROUP BY corridor
UNION ALL SELECT NULL, true, avg(latitude), avg(longitude) FROM derived
""")

# Sorted distinct trimmed choices of the forecasting form.
OPTION_CATALOG_SQL = with_typed("""
, v AS (
  SELECT DISTINCT 'cause' AS field, regexp_replace(event_cause, '^\\s+|\\s+$', '', 'g') AS value FROM derived
  UNION SELECT DISTINCT 'corridor', regexp_replace(corridor, '^\\s+|\\s+$', '', 'g') FROM derived
  UNION SELECT DISTINCT 'vehicle_type', regexp_replace(veh_type, '^\\s+|\\s+$', '', 'g') FROM derived
  UNION SELECT 'vehicle_type', 'unknown'
)
SELECT field, value, CAST(row_number() OVER (PARTITION BY field ORDER BY value) AS INTEGER) AS position
FROM v WHERE value IS NOT NULL AND value <> ''
""")
