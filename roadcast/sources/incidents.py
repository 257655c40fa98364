"""The raw incident export: its fixed schema, typed ingest and upserts.

The export writes every time as text and writes tokens such as ``NA`` or
``nan`` instead of nulls. ``typed_incidents`` turns such a frame into the typed
incident table with one projection, so Catalyst prunes whatever a later step
does not read and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadcast.config import TIME_COLUMNS
from roadcast.functions import clean_text, parse_time, safe_double
from roadcast.functions.text import is_missing_text

_S, _D, _B, _L = T.StringType(), T.DoubleType(), T.BooleanType(), T.LongType()

# The 46 columns of the raw export, in export order, as written (times as text).
RAW_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("id", _S), ("event_type", _S), ("latitude", _D), ("longitude", _D),
    ("endlatitude", _D), ("endlongitude", _D), ("address", _S), ("end_address", _S),
    ("event_cause", _S), ("requires_road_closure", _B), ("start_datetime", _S),
    ("end_datetime", _S), ("status", _S), ("authenticated", _S), ("modified_datetime", _S),
    ("map_file", _D), ("direction", _S), ("description", _S), ("veh_type", _S),
    ("veh_no", _S), ("corridor", _S), ("priority", _S), ("cargo_material", _S),
    ("reason_breakdown", _S), ("age_of_truck", _D), ("created_date", _S), ("route_path", _S),
    ("client_id", _L), ("created_by_id", _S), ("last_modified_by_id", _S),
    ("assigned_to_police_id", _S), ("citizen_accident_id", _S), ("comment", _D),
    ("police_station", _S), ("meta_data", _D), ("kgid", _S), ("resolved_at_address", _S),
    ("resolved_at_latitude", _D), ("resolved_at_longitude", _D), ("closed_by_id", _S),
    ("closed_datetime", _S), ("resolved_by_id", _S), ("resolved_datetime", _S),
    ("gba_identifier", _S), ("zone", _S), ("junction", _S),
)

RAW_SCHEMA = T.StructType([T.StructField(name, dtype, True) for name, dtype in RAW_COLUMNS])
TYPED_SCHEMA = T.StructType(
    [T.StructField(name, T.TimestampType() if name in TIME_COLUMNS else dtype, True) for name, dtype in RAW_COLUMNS]
)
COLUMN_NAMES = tuple(name for name, _ in RAW_COLUMNS)
TEXT_COLUMNS = tuple(name for name, dtype in RAW_COLUMNS if dtype == _S and name not in TIME_COLUMNS)
NUMERIC_COLUMNS = tuple(name for name, dtype in RAW_COLUMNS if dtype in (_D, _L))


def conform_raw(df: DataFrame) -> DataFrame:
    """Project a frame onto the fixed 46-column raw schema, in export order.

    Columns are cast to their raw types; a column the frame lacks becomes a
    typed null, so later steps always see the same schema.
    """
    present = set(df.columns)
    cols = []
    for name, dtype in RAW_COLUMNS:
        base = F.col(name) if name in present else F.lit(None)
        cols.append(base.cast(dtype).alias(name))
    return df.select(*cols)


def typed_column(name: str, dtype: T.DataType) -> Column:
    """The typed form of one raw column."""
    raw = F.col(name)
    if name in TIME_COLUMNS:
        return parse_time(raw).alias(name)
    if dtype == _S:
        return clean_text(raw).alias(name)
    if dtype == _D:
        return safe_double(raw).alias(name)
    return raw.cast(dtype).alias(name)


def typed_incidents(raw: DataFrame) -> DataFrame:
    """Raw export -> typed incident table: missing tokens become null in every
    text column, NaN becomes null, the six time columns become UTC instants.

    One row per input row; repeated rows and ids are kept.
    """
    conformed = conform_raw(raw)
    return conformed.select(*[typed_column(name, dtype) for name, dtype in RAW_COLUMNS])


def read_incidents_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a headed CSV export with the fixed raw schema.

    Quotes inside a field are doubled; a backslash is an ordinary character. With
    ``multiline`` a record may span lines, and each file is read by one task, so large
    exports should come as many files. Turn it off only for exports without line breaks
    in their texts.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
    text = reader.schema(T.StructType([T.StructField(n, T.StringType(), True) for n in COLUMN_NAMES])).csv(path)
    cols = []
    for name, dtype in RAW_COLUMNS:
        value = clean_text(F.col(name))
        if dtype == _S:
            cols.append(F.col(name).alias(name))
        elif dtype == _B:
            lowered = F.lower(value)
            cols.append(F.when(lowered == "true", True).when(lowered == "false", False).alias(name))
        else:
            cols.append(F.expr(f"try_cast(`{name}` as {dtype.simpleString()})").alias(name))
    return text.select(*cols)


def time_parse_failures(raw: DataFrame) -> DataFrame:
    """Validation report: per time column, how many present texts failed to parse.

    A present text is one that is not null and not a missing token. Rows that
    fail are kept in the typed table with a null time; this report counts them.
    One aggregate pass over the table.
    """
    aggs = []
    for name in TIME_COLUMNS:
        present = ~is_missing_text(F.col(name))
        aggs.append(F.count_if(present).alias(f"{name}__present"))
        aggs.append(F.count_if(present & parse_time(F.col(name)).isNull()).alias(f"{name}__failed"))
    wide = conform_raw(raw).agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__present`, `{n}__failed`" for n in TIME_COLUMNS)
    return wide.select(
        F.expr(f"stack({len(TIME_COLUMNS)}, {stack}) as (column, present, unparseable)")
    )


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet") -> None:
    """Write a stage's table for the next stage: Parquet by default, or headed CSV
    that keeps text byte for byte (quoted, no whitespace trimming)."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
        writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        writer.csv(path)
    else:
        writer.parquet(path)


def read_stage_table(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a table written by ``write_table``; CSV is read with the given schema
    (records may span lines, since text keeps its newlines)."""
    if fmt == "csv":
        reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
        return reader.schema(schema).csv(path) if schema is not None else reader.option("inferSchema", True).csv(path)
    return spark.read.parquet(path)


def numbered_export(raw: DataFrame, number: int) -> DataFrame:
    """An export in the raw schema, with its place in the order of exports as ``export``."""
    return conform_raw(raw).withColumn("export", F.lit(number))


def version_order() -> Column:
    """Sorts versions of an incident: by modification time, export, then the row's columns as text."""
    modified = parse_time(F.col("modified_datetime"))
    return F.struct(
        modified.isNotNull().alias("has_time"), F.unix_micros(modified).alias("micros"), "export",
        F.array(*[F.col(name).cast("string") for name in COLUMN_NAMES]).alias("text"),
    )


def version_columns(version: Column) -> list[Column]:
    """The raw columns of a row that ``version_order`` has packed."""
    return [version["text"][i].cast(dtype).alias(name) for i, (name, dtype) in enumerate(RAW_COLUMNS)]


def newest_versions(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert a later export into the incident log: one row per id, its newest version.

    The winner per id has the latest parsed ``modified_datetime`` (an
    unparseable or missing time loses to any parsed one); ties go to the update
    export, then to the row whose columns, compared in table order as text with
    nulls first, sort last. Stale updates never replace newer versions, new ids
    are inserted, repeated rows collapse, and merging the same updates again
    changes nothing.

    The choice is a maximum over a struct that holds the row's columns as text, cast back
    afterwards, so each row is carried once and rows of a hot id are pre-aggregated
    on the map side before the shuffle by id.
    """
    both = numbered_export(current, 1).unionByName(numbered_export(updates, 2))
    merged = both.groupBy("id").agg(F.max(version_order()).alias("newest"))
    return merged.select(*version_columns(F.col("newest")))
