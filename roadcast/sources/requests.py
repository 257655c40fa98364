"""Forecast requests: deduplicate client retries and validate JSON bodies.

A body must be a JSON object carrying ``cause``, ``corridor``, ``vehicle_type``
and ``day_of_week`` as JSON strings and an integral ``hour`` (a JSON integer, a
number with zero fraction, or a string holding a signed integer). Bodies are
parsed once into Spark's VARIANT type, whose per-value type tells a JSON string
from a number, so validation stays in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.config import WEEKDAY_NAMES

STRING_FIELDS = ("cause", "corridor", "vehicle_type")
FIELD_ORDER = ("cause", "corridor", "vehicle_type", "hour", "day_of_week")
PARSED_COLUMNS = (
    "request_id", "received_at", "valid", "reason", "cause", "corridor", "vehicle_type",
    "hour", "day_of_week", "day_index", "latitude", "longitude",
)


def first_arrivals(requests: DataFrame) -> DataFrame:
    """One row per request_id: the copy with the earliest ``received_at``, then the
    smallest body. A ``min_by`` aggregate, so retries of a hot id are combined on
    the map side before the shuffle by id."""
    order = F.struct(F.col("received_at"), F.col("body"))
    row = F.struct(*[F.col(c) for c in requests.columns if c != "request_id"])
    picked = requests.groupBy("request_id").agg(F.min_by(row, order).alias("r"))
    return picked.select("request_id", "r.*")


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def _is_absent(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Validate each body and extract its fields.

    ``reason`` is null for a valid request, else the first failure:
    ``malformed_json``, then in field order ``missing_<field>`` (absent or JSON
    null) or ``bad_<field>`` (wrong JSON type). Rejected rows carry null fields.
    ``day_index`` is the 0-based position of the exact English day name, else 0.
    """
    # A key that the service ignores may come twice.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    # The parser stops at the end of the first value. In a list before a mark made from the body
    # itself, a body of anything but one value is an error or moves the mark.
    mark = F.xxhash64("body").cast("string")
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(',"'), mark, F.lit('"]')))

    def alone(values: Column) -> Column:
        return F.when(F.try_variant_get(values, "$[1]", "string") == mark, F.try_variant_get(values, "$[0]", "variant"))

    # Spark moves a filter on ``valid`` below plain columns and repeats their expressions in it, some fifty
    # parses of each body. It does not move one below an explode.
    df = requests.withColumn("_v", F.explode_outer(F.transform(F.array(listed), alone)))
    checks = []
    root = _kind(F.col("_v"))
    checks.append((F.col("_v").isNull() | ~root.startswith("OBJECT"), "malformed_json"))
    values = {}
    for name in FIELD_ORDER:
        value = _field(F.col("_v"), name)
        kind = _kind(value)
        checks.append((_is_absent(value), f"missing_{name}"))
        if name == "hour":
            hour_value = _field(F.col("_v"), "hour")
            hour_kind = _kind(hour_value)
            number = F.try_variant_get(hour_value, "$", "double")
            text = F.try_variant_get(hour_value, "$", "string")
            from_number = F.when(
                _is_number(hour_kind) & (number == F.floor(number)),
                F.try_variant_get(hour_value, "$", "decimal(38,10)"),
            ).try_cast("int")
            from_text = F.when((hour_kind == "STRING") & text.rlike(r"\A[+-]?\d+\z"), text).try_cast("int")
            parsed = F.coalesce(from_number, from_text)
            values[name] = parsed
            checks.append((parsed.isNull(), "bad_hour"))
        else:
            checks.append((kind != "STRING", f"bad_{name}"))
            values[name] = F.try_variant_get(value, "$", "string")
    reason = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    df = df.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    lat = _field(F.col("_v"), "latitude")
    lng = _field(F.col("_v"), "longitude")
    day = values["day_of_week"]
    day_index = F.greatest(F.array_position(F.array(*[F.lit(d) for d in WEEKDAY_NAMES]), day) - 1, F.lit(0)).cast("int")
    return df.select(
        "request_id",
        "received_at",
        ok.alias("valid"),
        "reason",
        *[F.when(ok, values[n]).alias(n) for n in STRING_FIELDS],
        F.when(ok, values["hour"]).cast("int").alias("hour"),
        F.when(ok, day).alias("day_of_week"),
        F.when(ok, day_index).alias("day_index"),
        F.when(ok & _is_number(_kind(lat)), F.try_variant_get(lat, "$", "double")).alias("latitude"),
        F.when(ok & _is_number(_kind(lng)), F.try_variant_get(lng, "$", "double")).alias("longitude"),
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate retries, then validate: one row per request_id."""
    return parse_bodies(first_arrivals(requests.select("request_id", "received_at", "body")))


def write_parsed(parsed: DataFrame, valid_path: str, rejected_path: str, mode: str = "errorifexists") -> None:
    """Write valid requests and quarantine rejected ones with their reason."""
    parsed.where(F.col("valid")).write.mode(mode).parquet(valid_path)
    parsed.where(~F.col("valid")).write.mode(mode).parquet(rejected_path)
