"""Feature derivation: time parts, durations, indicator flags, frequency and
hotspot encodings, historical clearance means, hour shares, vehicle one-hot,
and the assembled, pruned feature table."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast import config
from roadcast.functions import calendar_parts, minutes_between, round_half_even, share
from roadcast.operators.lookups import Lookup, join_lookup, materialize

FREQUENCY_LEVELS = ("corridor", "junction", "police_station", "event_cause")
RISK_LEVELS = {"event_cause": "historical_event_risk", "corridor": "historical_location_risk"}

# ---------------------------------------------------------------- time parts
def peak_flag(hour: Column, windows=config.PEAK_WINDOWS) -> Column:
    """1 when the hour lies in a half-open peak window; 0 otherwise or when missing."""
    inside = reduce(lambda a, b: a | b, [(hour >= lo) & (hour < hi) for lo, hi in windows])
    return F.when(inside, 1).otherwise(0).cast("int")


def time_feature_columns(ts: Column, windows=config.PEAK_WINDOWS) -> dict[str, Column]:
    parts = calendar_parts(ts)
    return {
        "hour": parts["hour"],
        "day_of_week": parts["day_of_week"],
        "month": parts["month"],
        "weekend_flag": F.when(parts["day_of_week"] >= 5, 1).otherwise(0).cast("int"),
        "peak_hour_flag": peak_flag(parts["hour"], windows),
    }


def with_time_features(df: DataFrame, ts_col: str = "start_datetime", windows=config.PEAK_WINDOWS) -> DataFrame:
    """Add UTC ``hour``, ``day_of_week`` (Monday 0), ``month``, ``weekend_flag`` and
    ``peak_hour_flag``. A missing start leaves the parts null and the flags 0."""
    return df.withColumns(time_feature_columns(F.col(ts_col), windows))


# ---------------------------------------------------------------- durations
def bounded_minutes(start: Column, end: Column, rounded: bool = True) -> Column:
    """Minutes from start to end when strictly inside (0, 4320), else null.
    The range test uses the unrounded value; rounding is to 1 dp, halves even."""
    minutes = minutes_between(start, end)
    valid = (minutes > config.MIN_DURATION_MIN) & (minutes < config.MAX_DURATION_MIN)
    return F.when(valid, round_half_even(minutes, 1) if rounded else minutes)


def resolution_minutes(rounded: bool = True) -> Column:
    return bounded_minutes(F.col("start_datetime"), F.col("closed_datetime"), rounded)


def with_durations(df: DataFrame) -> DataFrame:
    """Add ``resolution_time_minutes`` (closed - start) and ``event_duration_minutes``
    (planned end - start)."""
    return df.withColumns(
        {
            "resolution_time_minutes": resolution_minutes(),
            "event_duration_minutes": bounded_minutes(F.col("start_datetime"), F.col("end_datetime")),
        }
    )


# ---------------------------------------------------------------- flags
def flag_columns() -> dict[str, Column]:
    return {
        "is_planned": F.col("event_type").eqNullSafe("planned").cast("int"),
        "is_authenticated": F.col("authenticated").eqNullSafe("yes").cast("int"),
        "target_high_priority": F.col("priority").eqNullSafe("High").cast("int"),
        "target_road_closure": F.col("requires_road_closure").eqNullSafe(True).cast("int"),
    }


def with_flags(df: DataFrame) -> DataFrame:
    """Add 0/1 indicators; any value other than the exact positive one gives 0."""
    return df.withColumns(flag_columns())


# ---------------------------------------------------------------- key counts
def stacked_keys(df: DataFrame, levels, value: Column | None = None) -> DataFrame:
    """One row per (input row, level) with the row's key at that level, nulls dropped.

    Stacking the levels lets one aggregation and one shuffle serve them all.
    """
    fields = lambda lvl: [F.lit(lvl).alias("level"), F.col(lvl).alias("key")] + (
        [value.alias("value")] if value is not None else []
    )
    stacked = df.select(F.explode(F.array(*[F.struct(*fields(lvl)) for lvl in levels])).alias("s"))
    return stacked.select("s.*").where(F.col("key").isNotNull())


def fit_key_counts(df: DataFrame, levels=FREQUENCY_LEVELS) -> DataFrame:
    """(level, key, incidents): rows per non-missing key, keys compared exactly."""
    return stacked_keys(df, levels).groupBy("level", "key").agg(F.count(F.lit(1)).alias("incidents"))


def hotspot_table(counts: DataFrame, quantile: float = config.HOTSPOT_QUANTILE) -> DataFrame:
    """(level, key, incidents, threshold, is_hotspot): a key is a hotspot when its
    count reaches the linearly interpolated quantile of per-key counts at its level.

    The exact percentile keeps one entry per distinct count value, which grows
    far slower than the number of keys.
    """
    thresholds = counts.groupBy("level").agg(F.percentile("incidents", quantile).alias("threshold"))
    return counts.join(F.broadcast(thresholds), "level").withColumn(
        "is_hotspot", F.col("incidents") >= F.col("threshold")
    )


def fit_location_lookup(df: DataFrame, levels=FREQUENCY_LEVELS) -> Lookup:
    """Persisted (level, key, incidents, threshold, is_hotspot) for all levels."""
    return materialize(hotspot_table(fit_key_counts(df, levels)))


def apply_location_lookup(df: DataFrame, lookup: Lookup, levels=FREQUENCY_LEVELS, hotspot_levels=config.LOCATION_LEVELS) -> DataFrame:
    """Add ``<level>_frequency`` (0 for missing or unseen) and, for location levels,
    ``<level>_is_hotspot`` (0 for missing or unseen)."""
    out = df
    for lvl in levels:
        side = lookup.df.where(F.col("level") == lvl).select(
            F.col("key").alias(lvl),
            F.col("incidents").alias(f"_{lvl}_n"),
            F.col("is_hotspot").alias(f"_{lvl}_hot"),
        )
        out = join_lookup(out, Lookup(side, lookup.rows), lvl)
        out = out.withColumn(f"{lvl}_frequency", F.coalesce(F.col(f"_{lvl}_n"), F.lit(0)).cast("long"))
        if lvl in hotspot_levels:
            out = out.withColumn(f"{lvl}_is_hotspot", F.coalesce(F.col(f"_{lvl}_hot").cast("int"), F.lit(0)))
        out = out.drop(f"_{lvl}_n", f"_{lvl}_hot")
    return out


# ---------------------------------------------------------------- historical risk
def fit_mean_duration(df: DataFrame, levels=tuple(RISK_LEVELS)) -> Lookup:
    """(level, key, tenths, valid): sum of valid rounded minutes in tenths and their
    count per key. Integer tenths make the mean independent of summation order."""
    tenths = F.rint(F.col("resolution_time_minutes") * 10).cast("long")
    stacked = stacked_keys(df, levels, tenths)
    table = stacked.groupBy("level", "key").agg(
        F.sum("value").alias("tenths"), F.count("value").alias("valid")
    )
    return materialize(table)


def mean_from_tenths(tenths: Column, valid: Column) -> Column:
    """Mean of 1-dp values from their sum in tenths, rounded to 1 dp half even."""
    return F.when(valid > 0, F.rint(tenths / valid) / F.lit(10.0))


def apply_mean_duration(df: DataFrame, lookup: Lookup, names=RISK_LEVELS) -> DataFrame:
    """Add ``historical_event_risk`` and ``historical_location_risk``: mean clearance
    of the row's cause and corridor; null for a missing key or no valid minutes."""
    out = df
    for lvl, name in names.items():
        side = lookup.df.where(F.col("level") == lvl).select(
            F.col("key").alias(lvl), F.col("tenths").alias("_t"), F.col("valid").alias("_v")
        )
        out = join_lookup(out, Lookup(side, lookup.rows), lvl)
        out = out.withColumn(name, mean_from_tenths(F.col("_t"), F.col("_v"))).drop("_t", "_v")
    return out


# ---------------------------------------------------------------- hour share
def hour_rates(df: DataFrame) -> DataFrame:
    """(hour, incidents, rate): share of rows starting in each UTC hour among rows
    with a parseable start, 4 dp half even. At most 24 rows."""
    counts = df.where(F.col("hour").isNotNull()).groupBy("hour").agg(F.count(F.lit(1)).alias("incidents"))
    total = F.sum("incidents").over(Window.partitionBy())
    return counts.withColumn("rate", share(F.col("incidents"), total, 4))


def apply_hour_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``hour_incident_rate``; null for a missing hour. The rate table has at
    most 24 rows, so it is broadcast."""
    side = F.broadcast(rates.select("hour", F.col("rate").alias("hour_incident_rate")))
    return df.join(side, "hour", "left")


# ---------------------------------------------------------------- vehicle one-hot
@dataclass(frozen=True)
class Vocabulary:
    """Sorted vehicle types seen when fitting, and their column names."""

    values: tuple[str, ...]
    columns: tuple[str, ...]

    @property
    def all_columns(self) -> tuple[str, ...]:
        return self.columns + ("veh_unknown",)


def _column_name(value: str) -> str:
    return "veh_" + re.sub(r"[^0-9A-Za-z_]", "_", value)


def fit_vehicle_vocabulary(df: DataFrame, column: str = "veh_type") -> Vocabulary:
    """Fit the one-hot vocabulary: distinct non-missing types in code-point order.

    The vocabulary decides the output schema, so it is brought to the driver.
    ``unknown`` is the catch-all column and never gets a column of its own.
    """
    distinct = (
        df.select(F.col(column).alias("v")).where(F.col("v").isNotNull() & (F.col("v") != "unknown")).distinct()
    )
    return _vocabulary(r["v"] for r in distinct.collect())


def _vocabulary(found) -> Vocabulary:
    values = sorted(found, key=lambda s: s.encode("utf-8"))
    names: list[str] = []
    seen: set[str] = {"veh_unknown"}
    for value in values:
        name = _column_name(value)
        base, k = name, 2
        while name.lower() in seen:
            name, k = f"{base}_{k}", k + 1
        seen.add(name.lower())
        names.append(name)
    return Vocabulary(tuple(values), tuple(names))


def vehicle_one_hot_columns(vocab: Vocabulary, column: str = "veh_type") -> dict[str, Column]:
    """0/1 column per vocabulary value plus ``veh_unknown`` for a missing, ``unknown``
    or unseen type."""
    value = F.col(column)
    cols = {name: value.eqNullSafe(v).cast("int") for v, name in zip(vocab.values, vocab.columns)}
    known = value.isin(list(vocab.values)) if vocab.values else F.lit(False)
    cols["veh_unknown"] = F.when(known, 0).otherwise(1).cast("int")
    return cols


def apply_vehicle_one_hot(df: DataFrame, vocab: Vocabulary, column: str = "veh_type") -> DataFrame:
    return df.withColumns(vehicle_one_hot_columns(vocab, column))


# ---------------------------------------------------------------- feature table
@dataclass
class FittedFeatures:
    """Everything the feature table learns from data."""

    locations: Lookup
    risk: Lookup
    hour_rates: DataFrame
    vocabulary: Vocabulary
    statistics: Lookup | None = None


def base_features(typed: DataFrame) -> DataFrame:
    """Per-row features that need no fitting."""
    return with_flags(with_durations(with_time_features(typed)))


# Levels aggregated by the single fitting pass, and the base columns whose nulls it counts.
FIT_LEVELS = ("corridor", "junction", "police_station", "event_cause", "hour", "veh_type")
NULLABLE_BASE = (
    "latitude", "longitude", "endlatitude", "endlongitude", "event_cause", "corridor", "police_station",
    "junction", "hour", "day_of_week", "month", "resolution_time_minutes", "event_duration_minutes",
)
_NULLS, _ALL = "__null__", "__all__"


def feature_inputs(typed: DataFrame, *extra: Column) -> DataFrame:
    """The columns of ``base_features`` that all features are made of, and ``extra`` ones."""
    return base_features(typed).select("id", *NULLABLE_BASE, "veh_type", "weekend_flag", "peak_hour_flag", *flag_columns(), *extra)


def fit_statistics(base: DataFrame) -> Lookup:
    """One pass over the rows: (level, key, incidents, tenths, valid) for every key of
    the fitted levels, the null count of each nullable base column (level
    ``__null__``) and the row count (level ``__all__``). Partial aggregation
    collapses hot keys before the shuffle; the result is small and persisted."""
    tenths = F.rint(F.col("resolution_time_minutes") * 10).cast("long")
    items = [
        F.struct(F.lit(lvl).alias("level"), F.col(lvl).cast("string").alias("key"), tenths.alias("value"))
        for lvl in FIT_LEVELS
    ]
    items += [
        F.when(F.col(c).isNull(), F.struct(F.lit(_NULLS).alias("level"), F.lit(c).alias("key"), F.lit(None).cast("long").alias("value")))
        for c in NULLABLE_BASE
    ]
    items.append(F.struct(F.lit(_ALL).alias("level"), F.lit("").alias("key"), F.lit(None).cast("long").alias("value")))
    stacked = base.select(F.explode(F.array(*items)).alias("s")).where(F.col("s").isNotNull()).select("s.*")
    table = stacked.where(F.col("key").isNotNull()).groupBy("level", "key").agg(
        F.count(F.lit(1)).alias("incidents"), F.sum("value").alias("tenths"), F.count("value").alias("valid")
    )
    return materialize(table)


def fit_features(base: DataFrame) -> FittedFeatures:
    """Fit every lookup of the feature table from one aggregate pass."""
    stats = fit_statistics(base)
    counts = stats.df.where(F.col("level").isin(*FREQUENCY_LEVELS)).select("level", "key", "incidents")
    locations = materialize(hotspot_table(counts))
    risk = materialize(
        stats.df.where(F.col("level").isin(*RISK_LEVELS)).select("level", "key", "tenths", "valid")
    )
    hours = stats.df.where(F.col("level") == "hour").select(F.col("key").cast("int").alias("hour"), "incidents")
    rates = materialize(hours.withColumn("rate", share(F.col("incidents"), F.sum("incidents").over(Window.partitionBy()), 4)))
    vocab_rows = stats.df.where((F.col("level") == "veh_type") & (F.col("key") != "unknown")).select("key").collect()
    vocab = _vocabulary(r["key"] for r in vocab_rows)
    return FittedFeatures(locations=locations, risk=risk, hour_rates=rates.df, vocabulary=vocab, statistics=stats)


def feature_null_fractions(fitted: FittedFeatures) -> dict[str, float]:
    """Share of nulls of every feature-table column, from the fitted statistics
    alone: no second pass over the rows."""
    stats = fitted.statistics.df
    # One row per level and null column: keys without a valid duration are added up first.
    counted = F.when(F.col("level").isin(_NULLS, _ALL), F.col("key"))
    small = stats.where(F.col("level").isin(_NULLS, _ALL) | (F.col("level").isin(*RISK_LEVELS) & (F.coalesce("valid", F.lit(0)) == 0)))
    small = small.groupBy("level", counted.alias("key")).agg(F.sum("incidents").alias("incidents")).collect()
    total = next((r["incidents"] for r in small if r["level"] == _ALL), 0)
    nulls = {r["key"]: r["incidents"] for r in small if r["level"] == _NULLS}
    fractions = {c: (nulls.get(c, 0) / total if total else 0.0) for c in NULLABLE_BASE}
    for lvl, name in RISK_LEVELS.items():
        empty = sum(r["incidents"] for r in small if r["level"] == lvl)
        fractions[name] = ((nulls.get(lvl, 0) + empty) / total) if total else 0.0
    fractions["hour_incident_rate"] = fractions["hour"]
    return fractions


FEATURE_ORDER_HEAD = (
    "latitude", "longitude", "endlatitude", "endlongitude",
    "event_cause", "corridor", "police_station", "junction",
    "hour", "day_of_week", "month", "weekend_flag", "peak_hour_flag",
    "resolution_time_minutes", "event_duration_minutes",
    "corridor_frequency", "corridor_is_hotspot", "junction_frequency", "junction_is_hotspot",
    "police_station_frequency", "police_station_is_hotspot",
    "is_planned", "is_authenticated", "event_cause_frequency",
)
FEATURE_ORDER_TAIL = (
    "historical_event_risk", "historical_location_risk", "hour_incident_rate",
    "target_high_priority", "target_road_closure",
)


def apply_features(base: DataFrame, fitted: FittedFeatures, keep: tuple[str, ...] = ()) -> DataFrame:
    """All feature columns (before pruning), keyed by ``id``, and the ``keep`` columns of ``base``."""
    out = apply_location_lookup(base, fitted.locations)
    out = apply_mean_duration(out, fitted.risk)
    out = apply_hour_rate(out, fitted.hour_rates)
    out = apply_vehicle_one_hot(out, fitted.vocabulary)
    order = ("id",) + FEATURE_ORDER_HEAD + fitted.vocabulary.all_columns + FEATURE_ORDER_TAIL + keep
    return out.select(*order)


def null_fractions(df: DataFrame, columns) -> dict[str, float]:
    """Share of null values per column, in one aggregate pass."""
    row = df.agg(
        F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    ).first()
    n = row["__n"] or 0
    return {c: (row[c] / n if n else 0.0) for c in columns}


def prune_sparse(df: DataFrame, threshold: float = config.SPARSE_THRESHOLD, keep=("id",), fractions: dict | None = None) -> tuple[DataFrame, list[str]]:
    """Drop columns with more than ``threshold`` of values missing; returns what went.
    ``fractions`` gives known null shares; other columns are measured in one pass."""
    fractions = dict(fractions or {})
    unknown = [c for c in df.columns if c not in keep and c not in fractions and c in NULLABLE_BASE]
    if unknown:
        fractions.update(null_fractions(df, unknown))
    dropped = sorted(c for c in df.columns if c not in keep and fractions.get(c, 0.0) > threshold)
    return df.drop(*dropped), dropped


def feature_table(typed: DataFrame, fitted: FittedFeatures | None = None) -> tuple[DataFrame, FittedFeatures, list[str]]:
    """Typed incidents -> feature table: time, duration, location, encoding, risk and
    target columns, with sparse columns pruned. Identifier, free-text, raw time and
    raw category columns never enter it; ``id`` stays as the row key.

    Fitting takes one aggregate pass, which also yields the null shares that
    decide pruning, so the table itself is computed once.
    Returns the table, the fitted lookups and the pruned column names.
    """
    base = base_features(typed)
    fitted = fitted or fit_features(base)
    table = apply_features(base, fitted)
    fractions = feature_null_fractions(fitted) if fitted.statistics is not None else None
    # The clearance time feeds the labels and the corridor the risk join, so both stay.
    table, dropped = prune_sparse(table, fractions=fractions, keep=("id", "resolution_time_minutes", "corridor"))
    return table, fitted, dropped
