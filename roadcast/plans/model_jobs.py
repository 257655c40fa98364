"""Model jobs: labelled-row statistics, the seeded split, training and selection
of the duration-class model, its evaluation, importances and scoring."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
import statistics
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast import config
from roadcast.operators import evaluation, features as feat, labels, sampling, training
from roadcast.operators.bundle import Bundle, decode_classes, find_bundle, load_bundle, save_bundle, try_load_bundle
from roadcast.operators.encoders import encode, fit_label_codes
from roadcast.operators.lookups import join_lookup
from roadcast.functions import share
from roadcast.plans.inputs import dealt_incidents, incidents
from roadcast.plans.sql_parts import with_typed
from roadcast.session import cut_lineage, input_state, job_dir, table_path

# Version of the saved training outputs; part of the bundle folder's key, so a
# changed training procedure never reuses an older bundle.
BUNDLE_FORMAT = 7


def labelled_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows with a duration class in ``resolution_class`` (repeats kept)."""
    return labels.labelled_rows(feat.with_durations(incidents(spark, data_dir)))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per duration class and the ratio of the largest class to the smallest."""
    counts = labelled_incidents(spark, data_dir).groupBy("resolution_class").agg(F.count(F.lit(1)).alias("rows"))
    ratio = counts.agg((F.max("rows") / F.greatest(F.min("rows"), F.lit(1))).alias("imbalance_ratio"))
    return counts.join(F.broadcast(ratio), how="inner")


def stratified_split(spark: SparkSession, data_dir: str, seed: int = config.SEED) -> DataFrame:
    """Seeded 80/20 split of labelled rows that keeps each class's share: exactly
    round(0.2 n) test rows per class, the same for any partitioning."""
    rows = labelled_incidents(spark, data_dir).select("id", "resolution_class")
    groups = sampling.with_split_counts(sampling.ordered_groups(rows, ["resolution_class"], ["id"], seed=seed))
    parts = groups.select(
        "id", "resolution_class",
        F.explode(F.array(
            F.struct(F.lit("test").alias("split"), F.col("_test").alias("_c")),
            F.struct(F.lit("train").alias("split"), F.col("_train").alias("_c")),
        )).alias("s"),
    ).select("id", "resolution_class", "s.split", "s._c")
    return sampling.expand_counts(parts, "_c")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balancing weight n / (k x n_c) for every labelled row."""
    rows = labelled_incidents(spark, data_dir).select("id", "resolution_class")
    per_class = rows.groupBy("resolution_class").agg(F.count(F.lit(1)).alias("_nc"))
    totals = per_class.agg(F.sum("_nc").alias("_n"), F.count(F.lit(1)).alias("_k"))
    table = per_class.join(F.broadcast(totals), how="inner").select(
        "resolution_class", (F.col("_n") / (F.col("_k") * F.col("_nc"))).alias("weight")
    )
    return rows.join(F.broadcast(table), "resolution_class").select("id", "resolution_class", "weight")


def _baseline_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.baseline_confusion(labelled_incidents(spark, data_dir))


def baseline_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of always predicting the most common class."""
    return _baseline_confusion(spark, data_dir)


def baseline_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged scores of the majority-class baseline."""
    return evaluation.class_report(_baseline_confusion(spark, data_dir))


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted scores of the majority-class baseline."""
    confusion = _baseline_confusion(spark, data_dir)
    majority = confusion.where(F.col("count") > 0).agg(F.first("predicted").alias("predicted_class"))
    metrics = evaluation.weighted_metrics(confusion)
    return majority.join(metrics, how="inner")


# ---------------------------------------------------------------- training
def fit_lookups(base: DataFrame) -> Bundle:
    """All that is learned from the incidents besides the model: encoders, lookups and fallbacks."""
    fitted = feat.fit_features(base)
    codes = fit_label_codes(
        base,
        {"event_cause": F.col("event_cause"), "res_time_band": labels.duration_class(F.col("resolution_time_minutes"))},
    )
    class_rows = codes.df.where(F.col("field") == "res_time_band").orderBy("code").select("label").collect()
    centroids = cut_lineage(corridor_centroids(base))
    overall = centroids.where(F.col("is_total")).first()
    rate = feat.apply_hour_rate(base, fitted.hour_rates).agg(F.percentile("hour_incident_rate", F.lit(0.5)).alias("median")).first()
    meta = {
        "median_hour_rate": float(rate["median"]) if rate["median"] is not None else None,
        "overall_lat": overall["lat"] if overall else None,
        "overall_lng": overall["lng"] if overall else None,
    }
    names = training.model_feature_names(fitted.vocabulary)
    return Bundle(None, names, tuple(r["label"] for r in class_rows), fitted, codes, None, centroids, meta)


def training_groups(base: DataFrame, lookups: Bundle, seed: int = config.SEED) -> DataFrame:
    """Feature rows of labelled incidents, collapsed, ordered and split."""
    table = feat.apply_features(base, lookups.fitted)
    table = encode(table, lookups.codes, "event_cause", "event_cause", "event_cause_encoded")
    labelled = labels.labelled_rows(table)
    labelled = encode(labelled, lookups.codes, "res_time_band", "resolution_class", "class_code")
    groups = training.collapse_rows(labelled, list(lookups.features), "class_code", "resolution_class", seed=seed)
    return cut_lineage(training.split_groups(groups))


def _round4(x: float) -> float:
    return float(round(x, 4))


def model_root(spark: SparkSession, data_dir: str, rounds: int = training.DEFAULT_ROUNDS, seed: int = config.SEED, folds: int = config.CV_FOLDS) -> str:
    """The folder of the models that ``train_all`` saves for these incidents."""
    return job_dir(spark, "duration_model", input_state(spark, table_path(data_dir, "incidents")), rounds, seed, folds, BUNDLE_FORMAT)


def train_all(spark: SparkSession, data_dir: str, rounds: int = training.DEFAULT_ROUNDS, seed: int = config.SEED, folds: int = config.CV_FOLDS) -> str:
    """Train, cross-validate and compare the three candidates, select the winner
    and save it as a bundle with its comparison, CV and hold-out tables.

    Returns the bundle folder. Each attempt writes a new folder under the inputs'
    job folder; a complete bundle for the same inputs is reused, and nothing is
    ever overwritten."""
    root = model_root(spark, data_dir, rounds, seed, folds)
    found = find_bundle(spark, root)
    if found is not None:
        return found
    path = f"{root}/{uuid.uuid4().hex}"
    # Persisted, so that the incidents are read and their times parsed once for all passes.
    base = feat.feature_inputs(dealt_incidents(spark, data_dir)).persist()
    bundle = fit_lookups(base)
    groups = training_groups(base, bundle, seed)
    k = len(bundle.classes)
    candidates = tuple(training.CANDIDATES)
    fits, cv = training.fit_all(groups, bundle.features, k, rounds, candidates, folds, seed)
    rows, confusions = [], {}
    for name, fitted in fits.items():
        conf = cut_lineage(training.evaluate(groups, fitted, "_test"))
        m = evaluation.weighted_metrics(conf).first()
        scores = cv[name]
        rows.append(
            (name, float(m["accuracy"]), float(m["precision"]), float(m["recall"]), float(m["f1"]),
             _round4(statistics.fmean(scores)), _round4(statistics.pstdev(scores)))
        )
        confusions[name] = conf
    ranked = sorted(rows, key=lambda r: (-r[4], -r[3], r[0]))
    winner = ranked[0][0]
    comparison = spark.createDataFrame(
        [(*r, r[0] == winner) for r in rows],
        "model string, accuracy double, precision double, recall double, f1 double, cv_f1_mean double, cv_f1_std double, selected boolean",
    )
    holdout = all_class_pairs(confusions[winner], bundle.classes)
    bundle.model = fits[winner]
    bundle.medians = cut_lineage(feature_medians_table(groups, bundle.features))
    bundle.metadata |= {"winner": winner, "rounds": rounds, "seed": seed, "folds": folds}
    comparison.write.parquet(f"{path}/comparison")
    holdout.write.parquet(f"{path}/holdout")
    cv_rows = [(name, folds, _round4(statistics.fmean(s)), _round4(statistics.pstdev(s))) for name, s in cv.items()]
    spark.createDataFrame(cv_rows, "model string, folds int, cv_f1_mean double, cv_f1_std double").write.parquet(f"{path}/cv")
    save_bundle(spark, path, bundle)
    base.unpersist()
    return find_bundle(spark, root)


def all_class_pairs(confusion: DataFrame, classes: tuple[str, ...]) -> DataFrame:
    """A confusion of class codes as one row per pair of the duration classes, zero counts included."""
    counts = {(int(row["actual"]), int(row["predicted"])): row["count"] for row in confusion.collect()}
    codes = {name: code for code, name in enumerate(classes)}
    rows = [(a, p, counts.get((codes.get(a), codes.get(p)), 0)) for a in labels.CLASS_CODES for p in labels.CLASS_CODES]
    return confusion.sparkSession.createDataFrame(rows, "actual string, predicted string, count long")


def feature_medians_table(groups: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Training-split medians of the model features (the request fallbacks)."""
    train = groups.where(F.col("_train") > 0)
    wide = train.agg(*[F.percentile_approx(F.col(f), 0.5, 10000).alias(f) for f in features])
    stack = ", ".join(f"'{f}', {i}, `{f}`" for i, f in enumerate(features, 1))
    return wide.select(F.expr(f"stack({len(features)}, {stack}) as (feature, position, median)")).select(
        "feature", F.col("position").cast("int"), F.coalesce(F.col("median"), F.lit(0.0)).cast("double").alias("median")
    )


def corridor_centroids(table: DataFrame) -> DataFrame:
    """Mean coordinates per corridor plus the overall mean (corridor null, is_total)."""
    rolled = table.rollup("corridor").agg(
        F.grouping("corridor").alias("_g"), F.avg("latitude").alias("lat"), F.avg("longitude").alias("lng")
    )
    return rolled.where((F.col("_g") == 1) | F.col("corridor").isNotNull()).select(
        "corridor", (F.col("_g") == 1).alias("is_total"), "lat", "lng"
    )


def trained_bundle(spark: SparkSession, data_dir: str, rounds: int = training.DEFAULT_ROUNDS) -> tuple[str, Bundle]:
    path = train_all(spark, data_dir, rounds)
    return path, try_load_bundle(spark, path)


def request_lookups(spark: SparkSession, data_dir: str) -> Bundle:
    """The lookups that turn requests into model features: those of the saved model, or, before one is
    trained, the same ones fitted from the incidents. The features need no model."""
    found = find_bundle(spark, model_root(spark, data_dir))
    if found is not None:
        return load_bundle(spark, found)
    base = feat.feature_inputs(dealt_incidents(spark, data_dir)).persist()
    lookups = fit_lookups(base)
    base.unpersist()
    return lookups


def train_and_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate comparison: hold-out metrics, CV F1 and the selected model."""
    path = train_all(spark, data_dir)
    return spark.read.parquet(f"{path}/comparison")


def cross_validated_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold stratified CV of the three candidates on the training split."""
    path = train_all(spark, data_dir)
    return spark.read.parquet(f"{path}/cv")


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the selected model on the held-out 20%."""
    path = train_all(spark, data_dir)
    return spark.read.parquet(f"{path}/holdout")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selected model's 20 most important features."""
    _, bundle = trained_bundle(spark, data_dir)
    ranked = sorted(bundle.model.importances(), key=lambda p: (-p[1], p[0]))[:20]
    return spark.createDataFrame(
        [(i + 1, name, float(v)) for i, (name, v) in enumerate(ranked)], "rank int, feature string, importance double"
    )


def score_incidents(spark: SparkSession, typed: DataFrame, bundle: Bundle) -> DataFrame:
    """Build the model features for typed incidents with the bundle's lookups and
    predict the duration class."""
    base = feat.base_features(typed)
    table = feat.apply_features(base, bundle.fitted)
    table = encode(table, bundle.codes, "event_cause", "event_cause", "event_cause_encoded")
    cols = [F.col(f).cast("double").alias(f) for f in bundle.features]
    scored = training.class_scores(table.select("id", *cols), bundle.model)
    return decode_classes(scored, bundle.classes)


def predict_duration_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident scored with the saved model, as a class name."""
    _, bundle = trained_bundle(spark, data_dir)
    return score_incidents(spark, dealt_incidents(spark, data_dir), bundle).select("id", "predicted_class")


def feature_ablation(spark: SparkSession, data_dir: str, rounds: int = training.DEFAULT_ROUNDS, seed: int = config.SEED) -> DataFrame:
    """High-priority classifier refit with and without the location features."""
    base = feat.feature_inputs(dealt_incidents(spark, data_dir)).persist()
    fitted = feat.fit_features(base)
    table = feat.apply_features(base, fitted)
    codes = fit_label_codes(base, {"event_cause": F.col("event_cause")})
    table = encode(table, codes, "event_cause", "event_cause", "event_cause_encoded")
    names = list(training.model_feature_names(fitted.vocabulary))
    table = table.withColumn("_label_text", F.col("target_high_priority").cast("string"))
    groups = training.collapse_rows(table, names, "target_high_priority", "_label_text", seed=seed)
    groups = cut_lineage(training.split_groups(groups))
    base.unpersist()
    sets = {"all": names, "without_location": [n for n in names if n not in training.LOCATION_FEATURES]}

    def run(item):
        set_name, cols = item
        model = training.fit_model(groups, cols, 2, "gbt_deep", rounds, seed)
        return set_name, len(cols), training.f1_of(training.evaluate(groups, model, "_test"))

    with ThreadPoolExecutor(max_workers=len(sets)) as pool:
        results = list(pool.map(run, sets.items()))
    return spark.createDataFrame(
        [(n, k, _round4(f1)) for n, k, f1 in results], "feature_set string, features int, f1 double"
    )


# ---------------------------------------------------------------- audits
def excluded_columns() -> dict[str, str]:
    """Modelling-table columns that training must not see, with the reason. It follows from how
    a column is made, so a new label or aggregate is excluded as soon as it exists."""
    outcome = "states the outcome of the same incident"
    groups = {
        "resolution_time_minutes": outcome,
        **dict.fromkeys(("target_high_priority", "target_road_closure"), outcome),
        **dict.fromkeys(labels.label_columns(F.lit(1.0), F.lit("High")), outcome),
        **dict.fromkeys(feat.RISK_LEVELS.values(), "averages clearance times, its own included"),
        **dict.fromkeys(("location_risk_score", "location_risk_band"), "combines outcomes of the corridor's incidents"),
        **dict.fromkeys(feat.FREQUENCY_LEVELS, "text; its count or code is the feature"),
    }
    return groups


def check_features(features) -> None:
    """Refuse a training feature list that contains an excluded column."""
    leaked = sorted(set(features) & set(excluded_columns()))
    if leaked:
        raise ValueError(f"excluded columns requested as features: {leaked}")


def leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every modelling-table column labelled as model feature, excluded (with the
    reason) or unused, with its non-null count from one aggregate pass."""
    from roadcast.plans.feature_jobs import modeling_parts

    table, _, fitted = modeling_parts(spark, data_dir)
    allowed = training.model_feature_names(fitted.vocabulary)
    check_features(allowed)
    excluded = excluded_columns()
    columns = [c for c in table.columns if c != "id"]
    wide = table.agg(*[F.count(F.col(c)).alias(c) for c in columns])
    rows = []
    for c in columns:
        if c in allowed:
            role, reason = "feature", None
        elif c in excluded:
            role, reason = "excluded", excluded[c]
        else:
            role, reason = "unused", "not a model input"
        rows.append(F.struct(F.lit(c).alias("column"), F.lit(role).alias("role"), F.lit(reason).cast("string").alias("reason"), F.col(c).cast("long").alias("non_null")))
    return wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def out_of_fold_risk(spark: SparkSession, data_dir: str, folds: int = config.CV_FOLDS, seed: int = config.SEED) -> DataFrame:
    """Historical cause and corridor clearance means from the other folds only.

    Rows go to folds 0..folds-1 by a seeded order (sizes differ by at most one).
    Sums and counts per (key, fold) are aggregated once; each row's value is the
    key's total minus its own fold's share, so no label reaches its own feature.
    """
    rows = feat.with_durations(incidents(spark, data_dir)).select(
        "id", "event_cause", "corridor", F.rint(F.col("resolution_time_minutes") * 10).cast("long").alias("tenths")
    ).withColumn("_all", F.lit(0))
    groups = sampling.ordered_groups(rows, ["_all"], ["id", "event_cause", "corridor", "tenths"], seed=seed)
    per_fold = sampling.explode_fold_counts(groups, sampling.fold_counts(F.col("_start"), F.col("_n"), folds))
    per_fold = cut_lineage(per_fold.select("id", "event_cause", "corridor", "tenths", "fold", "_n"))
    out = per_fold
    for level, name in (("event_cause", "oof_event_risk"), ("corridor", "oof_location_risk")):
        valid = F.when(F.col("tenths").isNotNull(), F.col("_n")).otherwise(0)
        by_fold = per_fold.where(F.col(level).isNotNull()).groupBy(level, "fold").agg(
            F.sum(F.col("tenths") * F.col("_n")).alias("_t"), F.sum(valid).alias("_v")
        )
        totals = by_fold.groupBy(level).agg(F.sum("_t").alias("_tt"), F.sum("_v").alias("_tv"))
        table = by_fold.join(totals, level).select(
            level, "fold", (F.coalesce(F.col("_tt"), F.lit(0)) - F.coalesce(F.col("_t"), F.lit(0))).alias("_ot"),
            (F.col("_tv") - F.col("_v")).alias("_ov"),
        )
        out = join_lookup(out, table, [level, "fold"]).withColumn(
            name, feat.mean_from_tenths(F.col("_ot"), F.col("_ov"))
        ).drop("_ot", "_ov")
    expanded = sampling.expand_counts(out.select("id", "fold", "oof_event_risk", "oof_location_risk", "_n"), "_n")
    return expanded.select("id", "fold", "oof_event_risk", "oof_location_risk")


def label_proxy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well one column alone predicts the high-priority label, against always
    guessing the majority label. Missing values form one group."""
    columns = ("corridor", "police_station", "junction", "event_cause")
    rows = incidents(spark, data_dir).withColumn("_label", F.col("priority").eqNullSafe("High").cast("int"))
    stacked = rows.select(
        "_label", F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])).alias("s")
    ).select("s.column", "s.value", "_label")
    groups = stacked.groupBy("column", "value").agg(F.sum("_label").alias("_pos"), F.count(F.lit(1)).alias("_n"))
    per_column = groups.groupBy("column").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.greatest(F.col("_pos"), F.col("_n") - F.col("_pos"))).alias("correct"),
        F.sum("_pos").alias("_pos"),
    )
    return per_column.select(
        "column", F.col("rows").cast("long"), F.col("correct").cast("long"),
        share(F.col("correct"), F.col("rows"), 4).alias("accuracy"),
        share(F.greatest(F.col("_pos"), F.col("rows") - F.col("_pos")), F.col("rows"), 4).alias("baseline_accuracy"),
    )


# ---------------------------------------------------------------- DuckDB statements
# Rows per duration class and the imbalance ratio.
CLASS_BALANCE_SQL = with_typed("""
, c AS (SELECT resolution_class, count(*) AS rows FROM labelled WHERE resolution_class IS NOT NULL GROUP BY 1)
SELECT resolution_class, rows, (SELECT max(rows) FROM c) / greatest((SELECT min(rows) FROM c), 1) AS imbalance_ratio FROM c
""")

# Class-balancing weight of every labelled row.
BALANCED_WEIGHTS_SQL = with_typed("""
, l AS (SELECT id, resolution_class FROM labelled WHERE resolution_class IS NOT NULL),
c AS (SELECT resolution_class, count(*) AS nc FROM l GROUP BY 1)
SELECT id, resolution_class, (SELECT count(*) FROM l) / ((SELECT count(*) FROM c) * nc) AS weight FROM l JOIN c USING (resolution_class)
""")

_BASELINE_CTES = """
, l AS (SELECT resolution_class AS actual FROM labelled WHERE resolution_class IS NOT NULL),
m AS (SELECT actual AS majority FROM l GROUP BY actual ORDER BY count(*) DESC, actual LIMIT 1),
classes AS (SELECT DISTINCT actual AS c FROM l),
conf AS (
  SELECT a.c AS actual, p.c AS predicted,
    (SELECT count(*) FROM l, m WHERE l.actual = a.c AND m.majority = p.c) AS count
  FROM classes a, classes p
),
per AS (
  SELECT c AS label,
    (SELECT sum(count) FROM conf WHERE actual = c AND predicted = c) AS tp,
    (SELECT sum(count) FROM conf WHERE actual = c) AS support,
    (SELECT sum(count) FROM conf WHERE predicted = c) AS pred
  FROM classes
),
s AS (
  SELECT label, support, tp,
    CASE WHEN pred > 0 THEN tp / pred ELSE 0 END AS precision,
    CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall
  FROM per
),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM s)
"""

# Confusion matrix of the majority-class baseline.
BASELINE_CONFUSION_SQL = with_typed(_BASELINE_CTES + "SELECT actual, predicted, CAST(count AS BIGINT) AS count FROM conf")

# Per-class and averaged scores of the baseline.
BASELINE_CLASS_REPORT_SQL = with_typed(_BASELINE_CTES + """
SELECT label, round_even(precision * 10000, 0) / 10000 AS precision, round_even(recall * 10000, 0) / 10000 AS recall,
  round_even(f1 * 10000, 0) / 10000 AS f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL SELECT 'macro avg', round_even(avg(precision) * 10000, 0) / 10000, round_even(avg(recall) * 10000, 0) / 10000,
  round_even(avg(f1) * 10000, 0) / 10000, CAST(sum(support) AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', round_even(sum(precision * support) / sum(support) * 10000, 0) / 10000,
  round_even(sum(recall * support) / sum(support) * 10000, 0) / 10000,
  round_even(sum(f1 * support) / sum(support) * 10000, 0) / 10000, CAST(sum(support) AS BIGINT) FROM f
""")

# Accuracy and weighted scores of the baseline.
BASELINE_METRICS_SQL = with_typed(_BASELINE_CTES + """
SELECT (SELECT majority FROM m) AS predicted_class,
  round_even(sum(tp) / sum(support) * 10000, 0) / 10000 AS accuracy,
  round_even(sum(precision * support) / sum(support) * 10000, 0) / 10000 AS precision,
  round_even(sum(recall * support) / sum(support) * 10000, 0) / 10000 AS recall,
  round_even(sum(f1 * support) / sum(support) * 10000, 0) / 10000 AS f1 FROM f
""")

# Single-column proxies of the high-priority label.
LABEL_PROXY_AUDIT_SQL = with_typed(", g AS (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS value, sum(high_flag) AS pos, count(*) AS n FROM derived GROUP BY {c}"
    for c in ("corridor", "police_station", "junction", "event_cause")
) + """)
SELECT "column", CAST(sum(n) AS BIGINT) AS rows, CAST(sum(greatest(pos, n - pos)) AS BIGINT) AS correct,
  round_even(sum(greatest(pos, n - pos)) * 10000 / sum(n), 0) / 10000 AS accuracy,
  round_even(greatest(sum(pos), sum(n) - sum(pos)) * 10000 / sum(n), 0) / 10000 AS baseline_accuracy
FROM g GROUP BY "column"
""")
