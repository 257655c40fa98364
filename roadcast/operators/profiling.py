"""Profiling of the raw incident table. Every profile is one or two aggregate
passes: columns are stacked into (column, value) rows or aggregated side by side
in one ``agg``, never looped over with one job per column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadcast.functions import round_half_even, share, safe_double
from roadcast.functions.text import is_missing_text
from roadcast.operators.quantiles import exact_quantiles

CATEGORICAL_COLUMNS = (
    "event_type", "event_cause", "priority", "status", "police_station", "junction", "corridor",
    "veh_type", "requires_road_closure", "authenticated", "zone", "gba_identifier", "direction",
)
NUMERIC_COLUMNS = (
    "latitude", "longitude", "endlatitude", "endlongitude", "age_of_truck", "client_id",
    "resolved_at_latitude", "resolved_at_longitude", "map_file", "comment", "meta_data",
)


def _stack(df: DataFrame, columns, value: callable, value_name: str = "value") -> DataFrame:
    """(column, value) rows for the given columns, one row per input row and column."""
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), value(c).alias(value_name)) for c in columns])).alias("s")
    ).select("s.*")


def _stack_wide(wide: DataFrame, columns, fields: dict[str, str], keep=()) -> DataFrame:
    """Turn one wide row of per-column aggregates ``<col>__<field>`` into one row per column."""
    structs = [
        F.struct(F.lit(c).alias("column"), *[F.col(f"{c}__{f}").cast(t).alias(f) for f, t in fields.items()])
        for c in columns
    ]
    return wide.select(*keep, F.explode(F.array(*structs)).alias("s")).select(*keep, "s.*")


def dataset_overview(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, stored type, rows and columns."""
    rows = df.agg(F.count(F.lit(1)).alias("row_count"))
    schema = F.array(*[
        F.struct(F.lit(name).alias("column"), F.lit(i).alias("position"), F.lit(dtype).alias("data_type"))
        for i, (name, dtype) in enumerate(df.dtypes, start=1)
    ])
    return rows.select(F.inline(schema), "row_count", F.lit(len(df.columns)).alias("column_count"))


def missing_expr(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return is_missing_text(c)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_profile(df: DataFrame) -> DataFrame:
    """Missing count and percent (2 dp) per column with a drop / impute / keep
    recommendation decided on the rounded percent; by percent descending."""
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count_if(missing_expr(f)).alias(f"{f.name}__missing_count") for f in df.schema.fields]
    )
    long = _stack_wide(wide, df.columns, {"missing_count": "long"}, keep=("__rows",))
    pct = share(F.col("missing_count"), F.col("__rows"), 2, percent=True)
    out = long.withColumn("missing_pct", pct).withColumn(
        "recommendation",
        F.when(F.col("missing_pct") > 90, "DROP (>90% missing)")
        .when(F.col("missing_pct") >= 30, "IMPUTE / use with care")
        .otherwise("KEEP"),
    )
    return out.select("column", "missing_count", "missing_pct", "recommendation").orderBy(
        F.col("missing_pct").desc(), F.col("column")
    )


def _category_text(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, T.BooleanType):
        return F.when(c, "True").when(~c, "False")
    return F.when(~is_missing_text(c), c)


def categorical_profile(df: DataFrame, columns=CATEGORICAL_COLUMNS, top: int = 8) -> DataFrame:
    """Distinct non-missing values per column and its ``top`` values by count
    (missing counted as one value, ranked last among ties)."""
    stacked = _stack(df, columns, lambda c: _category_text(df, c))
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    order = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= top)
    distinct = counts.groupBy("column").agg(F.count("value").alias("distinct_values"))
    return ranked.join(F.broadcast(distinct), "column").select("column", "distinct_values", "rank", "value", "count")


def numeric_values(df: DataFrame, columns=NUMERIC_COLUMNS) -> dict[str, Column]:
    return {c: safe_double(F.col(c)) for c in columns if c in df.columns}


def _quartile_table(df: DataFrame, values: dict[str, Column], probs: list[float], names: list[str]) -> DataFrame:
    """(column, <name per probability>) of exact interpolated quantiles."""
    stacked = _stack(df, list(values), lambda c: values[c]).withColumnRenamed("column", "key")
    q = exact_quantiles(stacked, probs)
    return q.groupBy(F.col("key").alias("column")).agg(
        *[F.max(F.when(F.col("p") == F.lit(p), F.col("q"))).alias(name) for p, name in zip(probs, names)]
    )


def numeric_profile(df: DataFrame, columns=NUMERIC_COLUMNS, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column
    (null and NaN ignored); columns with no value get no row.

    ``exact`` gives quartiles interpolated between order statistics, computed by
    bracketing (see ``roadcast.operators.quantiles``) so no column is gathered in
    one task; ``exact=False`` uses one approximate pass (rank error within
    1/accuracy of the count).
    """
    values = numeric_values(df, columns)
    aggs = []
    for c, v in values.items():
        aggs += [
            F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
        ]
        if not exact:
            q = F.percentile_approx(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
            aggs.append(q.cast("array<double>").alias(f"{c}__q"))
    fields = {"count": "long", "mean": "double", "std": "double", "min": "double", "max": "double"}
    if not exact:
        fields["q"] = "array<double>"
    long = _stack_wide(df.agg(*aggs), list(values), fields).where(F.col("count") > 0)
    if exact:
        quartiles = _quartile_table(df, values, [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
        long = long.join(quartiles, "column", "left")
    else:
        long = long.select("*", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
    return long.select("column", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def iqr_outliers(df: DataFrame, columns=NUMERIC_COLUMNS, quartiles: DataFrame | None = None) -> DataFrame:
    """Quartiles, 1.5 x IQR fences and the count of values strictly outside them.
    ``quartiles`` (column, q1, q3) may be passed in when already computed."""
    values = numeric_values(df, columns)
    if quartiles is None:
        quartiles = _quartile_table(df, values, [0.25, 0.75], ["q1", "q3"])
    fences = quartiles.withColumns({
        "lower_fence": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
        "upper_fence": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
    })
    stacked = _stack(df, list(values), lambda c: values[c]).where(F.col("value").isNotNull())
    joined = stacked.join(F.broadcast(fences), "column")
    counts = joined.groupBy("column").agg(
        F.count_if((F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))).alias("outliers")
    )
    return fences.join(counts, "column", "left").select(
        "column", "q1", "q3", "lower_fence", "upper_fence", F.coalesce(F.col("outliers"), F.lit(0)).cast("long").alias("outliers")
    )


def timestamp_profile(typed: DataFrame, columns) -> DataFrame:
    """Parsed count, percent missing after parsing (1 dp), earliest and latest per
    time column of the typed table."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__parsed"), F.min(c).alias(f"{c}__earliest"), F.max(c).alias(f"{c}__latest")]
    long = _stack_wide(typed.agg(*aggs), columns, {"parsed": "long", "earliest": "timestamp", "latest": "timestamp"}, keep=("__rows",))
    pct = share(F.col("__rows") - F.col("parsed"), F.col("__rows"), 1, percent=True)
    return long.select("column", "parsed", pct.alias("missing_pct"), "earliest", "latest")


def top_values(df: DataFrame, levels: dict[str, int]) -> DataFrame:
    """(level, rank, location, incidents): the top values of each column by count,
    ties by value; missing values excluded."""
    stacked = _stack(df, list(levels), lambda c: F.col(c)).where(F.col("value").isNotNull())
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("incidents"))
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("column").orderBy(F.col("incidents").desc(), F.col("value"))).cast("int")
    )
    limit = F.create_map(*[x for k, v in levels.items() for x in (F.lit(k), F.lit(v))])
    # The literal bound lets Spark keep only the top rows of each task before the shuffle.
    ranked = ranked.where(F.col("rank") <= F.lit(max(levels.values())))
    return ranked.where(F.col("rank") <= limit[F.col("column")]).select(
        F.col("column").alias("level"), "rank", F.col("value").alias("location"), "incidents"
    )


def correlation_matrix(df: DataFrame, variables: dict[str, Column]) -> DataFrame:
    """Pearson r for every ordered pair of variables over pairwise complete rows;
    null with fewer than two pairs or a zero variance. One aggregate pass."""
    names = list(variables)
    base = df.select(*[v.cast("double").alias(k) for k, v in variables.items()])
    aggs = []
    for a in names:
        for b in names:
            key = f"{a}__{b}"
            aggs += [
                F.count(F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), 1)).alias(f"{key}__pairs"),
                F.regr_sxy(F.col(a), F.col(b)).alias(f"{key}__sxy"),
                F.regr_sxx(F.col(a), F.col(b)).alias(f"{key}__sxx"),
                F.regr_syy(F.col(a), F.col(b)).alias(f"{key}__syy"),
            ]
    wide = base.agg(*aggs)
    structs = [
        F.struct(
            F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), F.col(f"{a}__{b}__pairs").alias("pairs"),
            F.col(f"{a}__{b}__sxy").alias("sxy"), F.col(f"{a}__{b}__sxx").alias("sxx"), F.col(f"{a}__{b}__syy").alias("syy"),
        )
        for a in names for b in names
    ]
    long = wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
    r = F.when(
        (F.col("pairs") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
        F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")),
    )
    return long.select("var_a", "var_b", F.col("pairs").cast("long"), r.alias("r"))


def geo_density(df: DataFrame, cell: float = 0.01) -> DataFrame:
    """Incidents per grid cell of ``cell`` degrees, for rows with both coordinates."""
    lat, lng = safe_double(F.col("latitude")), safe_double(F.col("longitude"))
    # Null tests on the raw columns reach the Parquet scan as pushed filters.
    present = df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    rows = present.select(lat.alias("lat"), lng.alias("lng")).where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    return rows.groupBy(
        F.floor(F.col("lat") / F.lit(cell)).cast("long").alias("lat_cell"),
        F.floor(F.col("lng") / F.lit(cell)).cast("long").alias("lng_cell"),
    ).agg(F.count(F.lit(1)).alias("incidents"))
