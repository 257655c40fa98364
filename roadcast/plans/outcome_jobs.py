"""Forecasts for incidents, and how well they hold up: clearance minutes and limits, road closures, plans for
open incidents, a month-by-month backtest, and retraining on a later export.

Every job splits first and learns afterwards: encoders, lookups and medians come only from rows
that the model may know.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast import config
from roadcast.functions import start_month
from roadcast.operators import features as feat, labels, rules, sampling, training
from roadcast.operators.bundle import Bundle, decode_classes, save_bundle
from roadcast.operators.encoders import encode, fit_label_codes
from roadcast.operators.quantiles import ranked_values
from roadcast.plans.inputs import incidents
from roadcast.plans.model_jobs import corridor_centroids, trained_bundle
from roadcast.plans.response_jobs import request_feature_frame
from roadcast.session import cut_lineage, fresh_dir
from roadcast.sources.incidents import typed_incidents
from roadcast.streaming.jobs import merge_incident_updates

log = logging.getLogger(__name__)

#: The candidate of ``training.CANDIDATES`` that these jobs train.
PRESET = "gbt_slow"
CLASSES = tuple(labels.CLASS_CODES)


# ---------------------------------------------------------------- learning and scoring
def model_inputs(typed: DataFrame, **extra: Column) -> DataFrame:
    """The columns that features are made of, and ``extra`` ones, written once for several passes."""
    return cut_lineage(feat.feature_inputs(typed, *[column.alias(name) for name, column in extra.items()]))


def learn(known: DataFrame, labelled: DataFrame, label: str, classes: int, rounds: int = training.DEFAULT_ROUNDS, seed: int = config.SEED) -> Bundle:
    """A model of ``label`` from the rows of ``labelled``, with encoders and lookups from ``known``."""
    spark = known.sparkSession
    fitted = feat.fit_features(known)
    codes = fit_label_codes(known, {"event_cause": F.col("event_cause")})
    names = training.model_feature_names(fitted.vocabulary)
    bundle = Bundle(None, names, CLASSES if classes == len(CLASSES) else (), fitted, codes, None, None, {"seed": seed, "rounds": rounds})
    rows = featured(labelled, bundle, label).withColumn("_stratum", F.lit(""))
    groups = cut_lineage(training.split_groups(training.collapse_rows(rows, list(names), label, "_stratum", seed=seed), 0.0))
    bundle.model = training.fit_model(groups, names, classes, PRESET, rounds, seed)
    medians = [(name, place, float(value)) for place, (name, value) in enumerate(zip(names, bundle.model.medians), 1)]
    bundle.medians = spark.createDataFrame(medians, "feature string, position int, median double")
    bundle.centroids = corridor_centroids(known)
    return bundle


def featured(rows: DataFrame, bundle: Bundle, *keep: str) -> DataFrame:
    """The model's features of ``model_inputs`` rows, and the ``keep`` columns."""
    table = feat.apply_features(rows.withColumns({f"_{k}": F.col(k) for k in keep}), bundle.fitted, tuple(f"_{k}" for k in keep))
    table = encode(table, bundle.codes, "event_cause", "event_cause", "event_cause_encoded")
    return table.select("id", *[F.col(f).cast("double").alias(f) for f in bundle.features], *[F.col(f"_{k}").alias(k) for k in keep])


def class_results(rows: DataFrame, bundle: Bundle, label: str = "class_code") -> tuple[int, float, float]:
    """Number of rows, accuracy and support-weighted F1 of a class model."""
    scored = training.class_scores(featured(rows, bundle, label), bundle.model)
    cells = scored.groupBy(F.col(label).cast("double"), "prediction").count().collect()
    actual, predicted, counts = np.array([tuple(cell) for cell in cells], dtype=float).reshape(-1, 3).T
    total = counts.sum()
    return int(total), float(counts[actual == predicted].sum() / max(total, 1)), training.weighted_f1(actual, predicted, counts)


def split_ids(rows: DataFrame, stratum: str, seed: int = config.SEED) -> DataFrame:
    """``id`` and ``split``: round(0.2 n) rows of each stratum are ``test``, drawn by a seeded hash of
    the id, the others ``train``. Ids must not repeat."""
    groups = sampling.with_split_counts(sampling.ordered_groups(rows, [stratum], ["id"], seed=seed))
    return groups.select("id", F.when(F.col("_test") > 0, "test").otherwise("train").alias("split"))


def save_with_report(spark: SparkSession, job: str, bundle: Bundle, report: dict) -> str:
    """Save a bundle with its test results in the metadata, and log them."""
    path = fresh_dir(spark, job)
    bundle.metadata |= report
    save_bundle(spark, path, bundle)
    log.info("%s: %s, saved in %s", job, report, path)
    return path


# ---------------------------------------------------------------- clearance minutes
def clearance_minutes_forecast(spark: SparkSession, data_dir: str, rounds: int = training.DEFAULT_ROUNDS) -> DataFrame:
    """Expected clearance minutes of every incident, from a regression on the incidents whose
    closing time is known. The saved bundle holds the mean absolute error of the logarithm on the
    test rows, beside that of always answering the median."""
    merged = merge_incident_updates(spark, data_dir)
    rows = model_inputs(typed_incidents(merged), log_minutes=F.when(F.col("resolution_time_minutes") > 0, F.ln("resolution_time_minutes")), everything=F.lit(0))
    split = cut_lineage(split_ids(rows.where("log_minutes is not null"), "everything"))
    rows = cut_lineage(rows.join(split, "id", "left"))
    train = rows.where("split = 'train'")
    bundle = learn(train, train, "log_minutes", training.NUMERIC, rounds)
    scored = training.raw_scores(featured(rows, bundle, "resolution_time_minutes", "log_minutes", "split"), bundle.model)
    scored = cut_lineage(scored.select("id", "resolution_time_minutes", "log_minutes", "split", "score"))
    # Minutes have one decimal and end at three days, so there are few distinct values.
    median = train.agg(F.percentile("log_minutes", 0.5)).first()[0]
    errors = scored.where("split = 'test'").agg(
        F.avg(F.abs(F.col("log_minutes") - F.col("score"))).alias("log_error"), F.avg(F.abs(F.col("log_minutes") - median)).alias("median_log_error")
    )
    save_with_report(spark, "clearance_model", bundle, errors.first().asDict())
    return scored.select("id", F.col("resolution_time_minutes").alias("actual_minutes"), "split", F.exp("score").alias("predicted_minutes"))


# ---------------------------------------------------------------- clearance limits
#: Of ten incidents, how many are to be cleared within their limit.
CLEARED_OF_TEN = 9
#: A cause with fewer calibration rows shares the factor of all causes.
LEAST_CALIBRATION = 100
ANY_CAUSE = "*"


def calibrated_factors(calibration: DataFrame) -> DataFrame:
    """``key`` and ``factor``: the smallest factor with which nine in ten rows have ``actual_minutes`` <=
    ``predicted_minutes`` x factor. One row per cause with enough rows (``key`` is ``=`` and the
    cause), and one for all rows together (``ANY_CAUSE``)."""
    actual, predicted = F.col("actual_minutes"), F.col("predicted_minutes")
    ratio = actual / predicted
    # Rounding may leave the product just short of the actual minutes; the next larger ratio reaches them.
    reaching = F.when(ratio * predicted < actual, ratio * (1 + np.finfo(float).eps)).otherwise(ratio)
    keys = F.explode(F.array(F.concat(F.lit("="), "event_cause"), F.lit(ANY_CAUSE)))
    values = calibration.select(keys.alias("key"), reaching.alias("value")).where("key is not null")
    ranked = ranked_values(values, [CLEARED_OF_TEN / 10], 100_000)
    enough = F.when(10 * F.col("upto") >= CLEARED_OF_TEN * F.col("n"), F.col("value"))
    return ranked.where((F.col("key") == ANY_CAUSE) | (F.col("n") >= LEAST_CALIBRATION)).groupBy("key").agg(F.min(enough).alias("factor"))


def clearance_limits(spark: SparkSession, data_dir: str, rounds: int = training.DEFAULT_ROUNDS) -> DataFrame:
    """Minutes to plan with for every incident: nine in ten such incidents are cleared within them.

    A forecast of the usual clearance time says little about slow cases. So a part of the incidents
    is kept from the model, and the forecast is stretched, for each cause, until it covers nine in
    ten of those. The saved bundle holds the factors, and for each cause the share of test rows
    that keep their limit."""
    merged = merge_incident_updates(spark, data_dir)
    minutes = F.when(F.col("resolution_time_minutes") > 0, F.ln("resolution_time_minutes"))
    rows = model_inputs(typed_incidents(merged), log_minutes=minutes, everything=F.lit(0))
    order = sampling.with_split_counts(sampling.ordered_groups(rows.where("log_minutes is not null"), ["everything"], ["id"], seed=config.SEED))
    part = F.when(F.col("_start") < F.col("_cut"), "test").when(F.col("_start") < 2 * F.col("_cut"), "calibrate").otherwise("train")
    rows = cut_lineage(rows.join(order.select("id", part.alias("split")), "id", "left"))
    train = rows.where("split = 'train'")
    bundle = learn(train, train, "log_minutes", training.NUMERIC, rounds)
    scored = training.raw_scores(featured(rows, bundle, "event_cause", "resolution_time_minutes", "split"), bundle.model)
    forecast = cut_lineage(
        scored.select("id", "event_cause", F.col("resolution_time_minutes").alias("actual_minutes"), "split", F.exp("score").alias("predicted_minutes"))
    )
    factors = cut_lineage(calibrated_factors(forecast.where("split = 'calibrate'")))
    common = factors.where(F.col("key") == ANY_CAUSE).agg(F.max("factor").alias("common"))  # one row, also without factors
    by_cause = factors.select(F.col("key"), "factor")
    limited = forecast.withColumn("key", F.concat(F.lit("="), "event_cause")).join(by_cause, "key", "left").crossJoin(F.broadcast(common))
    limit = F.col("predicted_minutes") * F.coalesce("factor", "common")
    result = cut_lineage(limited.select("id", "event_cause", "actual_minutes", "split", "predicted_minutes", limit.alias("limit_minutes")))
    kept = result.where("split = 'test'").groupBy("event_cause").agg(F.avg((F.col("actual_minutes") <= F.col("limit_minutes")).cast("int")).alias("kept"))
    report = {
        "factors": {row["key"].removeprefix("="): row["factor"] for row in factors.collect()},
        "kept_limit": {row["event_cause"] or "": row["kept"] for row in kept.collect()},
    }
    save_with_report(spark, "limit_model", bundle, report)
    return result


# ---------------------------------------------------------------- road closures
def ranking_quality(scored: DataFrame, label: str, probability: str) -> dict[str, float]:
    """Average precision, with probabilities told apart to four decimals, and recall at one half."""
    steps = scored.groupBy(F.round(probability, 4).alias("p")).agg(F.sum(label).alias("hits"), F.count("*").alias("n"))
    found = sorted(((r["p"], r["hits"], r["n"]) for r in steps.collect()), reverse=True)  # at most 10,001 rows
    p, hits, n = np.array(found, dtype=float).reshape(-1, 3).T
    total = max(hits.sum(), 1)
    return {
        "average_precision": float((hits * hits.cumsum() / np.maximum(n.cumsum(), 1)).sum() / total),
        "recall": float(hits[p >= 0.5].sum() / total),
        "closure_share": float(hits.sum() / max(n.sum(), 1)),
    }


def road_closure_forecast(spark: SparkSession, data_dir: str, rounds: int = training.DEFAULT_ROUNDS) -> DataFrame:
    """Probability that an incident needs a road closure, for every incident. Closures are rare, so
    both answers weigh the same in training. The saved bundle holds average precision and recall on
    the test rows."""
    merged = merge_incident_updates(spark, data_dir)
    rows = model_inputs(typed_incidents(merged), needs_closure=F.col("target_road_closure"))
    split = cut_lineage(split_ids(rows, "needs_closure"))
    rows = cut_lineage(rows.join(split, "id"))
    train = rows.where("split = 'train'")
    bundle = learn(train, train, "needs_closure", 2, rounds)
    scored = training.raw_scores(featured(rows, bundle, "needs_closure", "split"), bundle.model)
    scored = cut_lineage(scored.select("id", "needs_closure", "split", (1 / (1 + F.exp(-F.col("score")))).alias("closure_probability")))
    save_with_report(spark, "closure_model", bundle, ranking_quality(scored.where("split = 'test'"), "needs_closure", "closure_probability"))
    return scored


# ---------------------------------------------------------------- open incidents
def forecast_open_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clearance class and resources for every incident that is still open, from all that is known
    of it, with the saved duration-class model."""
    _, bundle = trained_bundle(spark, data_dir)
    typed = typed_incidents(merge_incident_updates(spark, data_dir)).where("status = 'active' and closed_datetime is null")
    known = feat.with_flags(feat.with_time_features(typed))
    asked = known.select(
        "id", "corridor", "junction", "police_station", "latitude", "longitude", "hour", "is_planned", "is_authenticated",
        F.col("event_cause").alias("cause"), F.col("veh_type").alias("vehicle_type"), F.col("day_of_week").alias("day_index"),
        F.coalesce("month", F.lit(config.DEFAULT_MONTH)).alias("month"),
    )
    places = ["event_cause", "corridor", "junction", "police_station"]
    inputs = request_feature_frame(asked, bundle).select("id", *places, *[F.col(f).cast("double").alias(f) for f in bundle.features])
    plans = rules.response_plan(decode_classes(training.class_scores(inputs, bundle.model), bundle.classes), "predicted_class", "event_cause")
    counts = [F.col(f"{place}_{what}").cast(kind).alias(f"{place}_{what}") for place in places[2:] for what, kind in (("frequency", "long"), ("is_hotspot", "int"))]
    return plans.select(
        "id", *places, F.col("is_planned").cast("int").alias("is_planned"), *counts, "predicted_class", "impact_score", "severity", *config.RESOURCE_NAMES
    )


# ---------------------------------------------------------------- backtest
def monthly_backtest(spark: SparkSession, data_dir: str, rounds: int = training.DEFAULT_ROUNDS, side_by_side: int = 4) -> DataFrame:
    """Accuracy and F1 of duration-class forecasts for each month, made by a model that knows only
    incidents closed before the month began, beside always answering their most common class.
    One model per calendar month, ``side_by_side`` at a time."""
    code = labels.class_code(labels.duration_class(F.col("resolution_time_minutes")))
    rows = model_inputs(
        incidents(spark, data_dir).where("start_datetime is not null"),
        class_code=code, started=start_month(F.col("start_datetime")), closed=start_month(F.col("closed_datetime")),
    )
    labelled = rows.where("class_code is not null")
    sizes = labelled.groupBy("started", "closed", "class_code").count().collect()  # pairs of adjacent months

    def run(month):
        counts = np.zeros(len(CLASSES), dtype=int)
        for row in sizes:
            counts[row["class_code"]] += row["count"] * (row["closed"] < month)
        if not counts.any():
            return None
        bundle = learn(rows.where(F.col("started") < month), labelled.where(F.col("closed") < month), "class_code", len(CLASSES), rounds)
        test_rows, accuracy, f1 = class_results(labelled.where(F.col("started") == month), bundle)
        usual = min(range(len(CLASSES)), key=lambda c: (-counts[c], CLASSES[c]))
        hits = sum(row["count"] for row in sizes if row["started"] == month and row["class_code"] == usual)
        baseline = hits / test_rows * 2 * hits / (test_rows + hits)
        return month, int(counts.sum()), test_rows, accuracy, f1, CLASSES[usual], baseline

    with ThreadPoolExecutor(side_by_side) as pool:
        results = [r for r in pool.map(run, sorted({row["started"] for row in sizes})) if r]
    return spark.createDataFrame(
        results, "month date, train_rows long, test_rows long, accuracy double, f1 double, baseline_class string, baseline_f1 double"
    )


# ---------------------------------------------------------------- retraining
def retrain_on_updates(spark: SparkSession, data_dir: str, rounds: int = training.DEFAULT_ROUNDS) -> DataFrame:
    """The duration-class model trained on the old log against one trained on the log with the later
    export merged in, both tested on the same incidents that neither knows. The better one is saved;
    the old one stays on a tie."""
    merged = merge_incident_updates(spark, data_dir)
    code = labels.class_code(labels.duration_class(F.col("resolution_time_minutes")))
    new = model_inputs(typed_incidents(merged), class_code=code)
    split = split_ids(new.where("class_code is not null"), "class_code")
    test_ids = cut_lineage(split.where("split = 'test'").select("id"))
    test = cut_lineage(new.join(test_ids, "id", "left_semi"))
    logs = {"champion": model_inputs(incidents(spark, data_dir), class_code=code), "challenger": new}

    def run(item):
        name, rows = item
        known = cut_lineage(rows.join(test_ids, "id", "left_anti"))
        labelled = known.where("class_code is not null")
        bundle = learn(known, labelled, "class_code", len(CLASSES), rounds)
        return name, labelled.count(), bundle, class_results(test, bundle)

    with ThreadPoolExecutor(len(logs)) as pool:
        champion, challenger = pool.map(run, logs.items())
    best = challenger if challenger[3][2] > champion[3][2] else champion
    save_with_report(spark, "promoted_model", best[2], {"promoted": best[0], "accuracy": best[3][1], "f1": best[3][2]})
    return spark.createDataFrame(
        [(name, n, *results, name == best[0]) for name, n, _, results in (champion, challenger)],
        "model string, train_rows long, test_rows long, accuracy double, f1 double, promoted boolean",
    )
