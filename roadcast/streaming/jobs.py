"""Streaming and table-writing jobs.

Streams read a table's Parquet files from its folder, process what is there
with an ``availableNow`` trigger and stop; run again, they resume from their
checkpoint and only pick up new files. Each job returns the final table read
back from its sink.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.operators import features as feat
from roadcast.operators import enrichment, rules
from roadcast.operators.lookups import materialize
from roadcast.session import fresh_dir, input_files, read_table, stream_dir, table_path
from roadcast.sources import requests as req
from roadcast.config import TIME_COLUMNS
from roadcast.plans.sql_parts import PARSED_REQUESTS_CTE, clean_sql, double_sql, time_us_sql, with_typed
from roadcast.sources.incidents import (
    RAW_COLUMNS,
    RAW_SCHEMA,
    conform_raw,
    newest_versions,
    read_incidents_csv,
    time_parse_failures,
    typed_incidents,
)


# ---------------------------------------------------------------- batch tables
def ingest(spark: SparkSession, source: str, target: str, mode: str = "errorifexists", kind: str = "parquet") -> DataFrame:
    """Read a raw export, Parquet or ``kind="csv"``, and write ``target/table`` (the typed incident table) and
    ``target/parse_failures`` (per time column, the present texts that failed to
    parse; their rows stay in the table with a null time). Returns the report."""
    raw = read_incidents_csv(spark, source) if kind == "csv" else spark.read.parquet(source)
    typed_incidents(raw).write.mode(mode).parquet(f"{target}/table")
    time_parse_failures(raw).write.mode(mode).parquet(f"{target}/parse_failures")
    return spark.read.parquet(f"{target}/parse_failures")


def ingest_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed incident table: 46 columns, missing tokens nulled, six times parsed."""
    source = f"{data_dir.rstrip('/')}/incidents.parquet"
    target = fresh_dir(spark, "typed_incidents")
    ingest(spark, source, target)
    return spark.read.parquet(f"{target}/table")


def merge_updates(spark: SparkSession, current: DataFrame, updates: DataFrame, target: str, mode: str = "errorifexists") -> DataFrame:
    """Upsert ``updates`` into ``current`` and write the merged table keyed by id."""
    newest_versions(current, updates).write.mode(mode).parquet(target)
    return spark.read.parquet(target)


def merge_incident_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident log with each id at its newest version after the later export."""
    target = fresh_dir(spark, "merged_incidents")
    return merge_updates(spark, read_table(spark, data_dir, "incidents"), read_table(spark, data_dir, "incident_updates"), target)


# ---------------------------------------------------------------- stream helpers
def table_stream(spark: SparkSession, data_dir: str, name: str, schema=None, bytes_per_trigger: int = 16 << 30) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``data_dir``: the files of the
    folder ``<name>.parquet``, or that one file when the table is a single file. Each micro-batch
    takes files of about ``bytes_per_trigger``."""
    table = read_table(spark, data_dir, name)
    schema = schema or table.schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger)
    if input_files(spark, table_path(data_dir, name)).where(F.col("path").endswith(f"/{name}.parquet")).limit(1).count():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def run_available(writer) -> None:
    """Process everything available now, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_writer(target: str):
    """foreachBatch sink writing each micro-batch to a new folder
    ``target/rows/batch_id=<n>/attempt=<id>``, then a note of the finished attempt. A
    replayed batch writes another attempt with the same rows; readers keep one finished
    attempt per batch, so restarts never duplicate or lose rows and nothing is ever
    overwritten."""

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.write.parquet(f"{target}/rows/batch_id={batch_id}/attempt={attempt}")
        note = batch.sparkSession.createDataFrame([(batch_id, attempt)], "batch_id int, attempt string")
        note.write.mode("append").parquet(f"{target}/finished")

    return write


def read_batches(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The rows written by ``batch_writer``, one finished attempt per batch (empty when
    none yet). What an interrupted attempt left behind is ignored."""
    from pyspark.errors import AnalysisException

    try:
        finished = spark.read.parquet(f"{target}/finished")
        rows = spark.read.schema(f"{schema}, batch_id int, attempt string").parquet(f"{target}/rows")
    except AnalysisException:
        return spark.createDataFrame([], schema + ", batch_id int")
    chosen = finished.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return rows.join(chosen, ["batch_id", "attempt"]).drop("attempt")


# ---------------------------------------------------------------- stream jobs
def stream_ingest(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Append the typed rows of a raw incident stream to a Parquet table; the file
    sink's commit log makes every row land exactly once across restarts."""
    writer = typed_incidents(stream).writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", target).outputMode("append")
    run_available(writer)
    return spark.read.parquet(target)


def stream_ingest_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed incident table built by a stream over the incident files."""
    base = stream_dir(spark, "stream_ingest", table_path(data_dir, "incidents"))
    stream = conform_raw(table_stream(spark, data_dir, "incidents", RAW_SCHEMA))
    return stream_ingest(spark, stream, f"{base}/table", f"{base}/checkpoint")


CANDIDATE_SCHEMA = "request_id bigint, received_at timestamp, body string"


def _latest_combination(spark: SparkSession, base: str):
    """(upto batch id, attempt) of the newest complete combination, or None."""
    from pyspark.errors import AnalysisException

    try:
        markers = spark.read.parquet(f"{base}/markers")
    except AnalysisException:
        return None
    row = markers.orderBy(F.col("upto").desc(), F.col("attempt")).first()
    return (row["upto"], row["attempt"]) if row else None


def stream_parse(spark: SparkSession, stream: DataFrame, base: str) -> DataFrame:
    """Validate a request stream. Each micro-batch keeps its first arrival per
    request id (batch-local dedup) in its own batch folder. After a run, the new
    batches are combined with the previous combination under the same
    earliest-arrival rule, so retries arriving in later batches, even out of
    order, never give a second row, and each run reads only the batches it has
    not combined yet."""
    candidates = f"{base}/candidates"
    dedup = lambda batch, batch_id: batch_writer(candidates)(req.first_arrivals(batch), batch_id)
    writer = stream.select("request_id", "received_at", "body").writeStream.foreachBatch(dedup).option(
        "checkpointLocation", f"{base}/checkpoint"
    )
    run_available(writer)
    latest = _latest_combination(spark, base)
    upto = latest[0] if latest else -1
    fresh = read_batches(spark, candidates, CANDIDATE_SCHEMA).where(F.col("batch_id") > upto)
    newest = fresh.agg(F.max("batch_id")).first()[0]
    previous = (
        spark.read.parquet(f"{base}/combined/{latest[1]}")
        if latest
        else spark.createDataFrame([], CANDIDATE_SCHEMA)
    )
    if newest is None:
        combined = previous
    else:
        attempt = uuid.uuid4().hex
        merged = req.first_arrivals(previous.unionByName(fresh.drop("batch_id")))
        merged.write.parquet(f"{base}/combined/{attempt}")
        # The marker is written last: a combination without one is never read.
        spark.createDataFrame([(int(newest), attempt)], "upto bigint, attempt string").write.parquet(
            f"{base}/markers/{attempt}"
        )
        combined = spark.read.parquet(f"{base}/combined/{attempt}")
    parsed = req.parse_requests(combined)
    run = f"{base}/runs/{uuid.uuid4().hex}"
    req.write_parsed(parsed, f"{run}/valid", f"{run}/rejected")
    return spark.read.parquet(f"{run}/valid").unionByName(spark.read.parquet(f"{run}/rejected"))


def stream_parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests validated as they arrive on the request stream, one row per id."""
    base = stream_dir(spark, "stream_requests", table_path(data_dir, "requests"))
    return stream_parse(spark, table_stream(spark, data_dir, "requests"), base)


COMPONENT_SCHEMA = "corridor string, frequency bigint, valid bigint, tenths bigint, high bigint, closed bigint"


def stream_components(spark: SparkSession, stream: DataFrame, base: str) -> DataFrame:
    """Running per-corridor components of an incident stream.

    A streaming aggregation keeps one state row per corridor in the checkpoint;
    each batch's updated rows go to that batch's folder, and the live table is
    the latest row per corridor.
    """
    rows = feat.with_durations(typed_incidents(stream)).where(F.col("corridor").isNotNull())
    tenths = F.rint(F.col("resolution_time_minutes") * 10).cast("long")
    agg = rows.groupBy("corridor").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.count(tenths).alias("valid"),
        F.sum(tenths).alias("tenths"),
        F.count_if(F.col("priority").eqNullSafe("High")).alias("high"),
        F.count_if(F.col("requires_road_closure").eqNullSafe(True)).alias("closed"),
    )
    updates = f"{base}/updates"
    writer = agg.writeStream.outputMode("update").foreachBatch(batch_writer(updates)).option(
        "checkpointLocation", f"{base}/checkpoint"
    )
    run_available(writer)
    versions = read_batches(spark, updates, COMPONENT_SCHEMA)
    latest = versions.groupBy("corridor").agg(F.max_by(F.struct(*[c for c in versions.columns if c not in ("corridor", "batch_id")]), "batch_id").alias("r"))
    latest = latest.select("corridor", "r.*")
    return latest.select(
        "corridor",
        "frequency",
        F.col("valid").alias("valid_durations"),
        F.when(F.col("valid") > 0, F.col("tenths") / (F.col("valid") * 10.0)).alias("avg_resolution"),
        (F.col("high") / F.col("frequency")).alias("pct_high_priority"),
        (F.col("closed") / F.col("frequency")).alias("pct_road_closure"),
    )


def stream_location_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live per-corridor counts, mean clearance and priority and closure shares."""
    base = stream_dir(spark, "stream_components", table_path(data_dir, "incidents"))
    stream = conform_raw(table_stream(spark, data_dir, "incidents", RAW_SCHEMA))
    return stream_components(spark, stream, base)


def stream_forecast(spark: SparkSession, stream: DataFrame, data_dir: str, bundle_path: str, base: str) -> DataFrame:
    """Forecast every valid request of a stream against a fixed saved bundle and
    append the response plans; stateless, so the file sink's commit log alone
    makes restarts exact."""
    from roadcast.operators.bundle import load_bundle
    from roadcast.plans.response_jobs import forecast_frame

    bundle = load_bundle(spark, bundle_path)
    rule_list = rules.collect_rules(read_table(spark, data_dir, "override_rules"))
    points = materialize(read_table(spark, data_dir, "corridor_points"))
    routes = materialize(read_table(spark, data_dir, "diversions"))
    aliases = enrichment.alias_table(read_table(spark, data_dir, "label_aliases"))
    # A file of requests may be one block, which is read by one task.
    spread = stream.select("request_id", "received_at", "body").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    parsed = req.parse_bodies(spread).where(F.col("valid"))
    plans = forecast_frame(enrichment.normalize_labels(parsed, aliases), bundle, rule_list, points, routes)
    writer = plans.writeStream.format("parquet").option("path", f"{base}/plans").option(
        "checkpointLocation", f"{base}/checkpoint"
    ).outputMode("append")
    run_available(writer)
    return spark.read.parquet(f"{base}/plans")


def stream_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response plans for requests arriving on the request stream."""
    from roadcast.plans.model_jobs import train_all

    bundle_path = train_all(spark, data_dir)
    base = stream_dir(spark, "stream_forecasts", table_path(data_dir, "requests"), bundle_path)
    return stream_forecast(spark, table_stream(spark, data_dir, "requests"), data_dir, bundle_path, base)


# ---------------------------------------------------------------- DuckDB statements
def _typed_column_sql(name: str, dtype) -> str:
    if name in TIME_COLUMNS:
        return f"make_timestamp({time_us_sql(name)}) AS {name}"
    kind = dtype.simpleString()
    if kind == "string":
        return f"{clean_sql(name)} AS {name}"
    if kind == "double":
        return f"{double_sql(name)} AS {name}"
    return name


# The typed incident table.
INGEST_INCIDENTS_SQL = "SELECT " + ",\n  ".join(_typed_column_sql(n, t) for n, t in RAW_COLUMNS) + "\nFROM incidents"
# The stream's final table equals the batch ingest.
STREAM_INGEST_INCIDENTS_SQL = INGEST_INCIDENTS_SQL

# Newest version per id over the log and the later export.
MERGE_INCIDENT_UPDATES_SQL = f"""
WITH u AS (
  SELECT *, 1 AS src FROM incidents UNION ALL BY NAME SELECT *, 2 AS src FROM incident_updates
),
k AS (
  SELECT *, {time_us_sql('modified_datetime')} AS m_us,
    [{", ".join(f"{{'p': {n} IS NOT NULL, 'v': coalesce(CAST({n} AS VARCHAR), '')}}" for n, _ in RAW_COLUMNS)}] AS text_key
  FROM u
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY m_us IS NOT NULL DESC, m_us DESC NULLS LAST, src DESC, text_key DESC) AS rn
  FROM k
)
SELECT {", ".join(n for n, _ in RAW_COLUMNS)} FROM r WHERE rn = 1
"""

# Final per-corridor components of the incident stream.
STREAM_LOCATION_COMPONENTS_SQL = with_typed("""
SELECT corridor, count(*) AS frequency, count(resolution_time_minutes) AS valid_durations,
  CASE WHEN count(resolution_time_minutes) > 0
    THEN sum(CAST(round_even(resolution_time_minutes * 10, 0) AS BIGINT))::DOUBLE / (count(resolution_time_minutes) * 10.0::DOUBLE) END AS avg_resolution,
  sum(high_flag) / count(*)::DOUBLE AS pct_high_priority, sum(closure_flag) / count(*)::DOUBLE AS pct_road_closure
FROM derived WHERE corridor IS NOT NULL GROUP BY corridor
""")

# The request stream's final table equals the batch validation.
STREAM_PARSE_REQUESTS_SQL = f"WITH {PARSED_REQUESTS_CTE}\nSELECT * FROM parsed"
