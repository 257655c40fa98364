"""Duration-class model: training rows, one-vs-rest boosted trees, cross-validation,
hold-out evaluation and scoring.

Training rows are collapsed copies (one row per distinct labelled feature row
and id, with a count), split by the seeded stratified order of
``roadcast.operators.sampling``. A row's count multiplies its class-balancing
weight, and metrics count each row ``count`` times, so results equal training
on the copies themselves while hot copies never crowd one task.

Trees are those of ``pyspark.ml``, which spreads every fit over the cluster. As each round of
boosting costs several jobs, there are few rounds with large steps.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast import config
from roadcast.operators import evaluation, sampling
from roadcast.operators.features import Vocabulary

# Model inputs known when an incident is first reported, before the vehicle columns.
MODEL_FEATURES_HEAD = (
    "latitude", "longitude", "endlatitude", "endlongitude",
    "event_cause_encoded",
    "hour", "day_of_week", "month", "weekend_flag", "peak_hour_flag",
    "corridor_frequency", "corridor_is_hotspot",
    "junction_frequency", "junction_is_hotspot",
    "police_station_frequency", "police_station_is_hotspot",
    "is_planned", "is_authenticated", "event_cause_frequency",
    "hour_incident_rate",
)
LOCATION_FEATURES = (
    "corridor_frequency", "corridor_is_hotspot", "junction_frequency", "junction_is_hotspot",
    "police_station_frequency", "police_station_is_hotspot",
)

# Three boosted-tree presets: sampled rows and features; the same, learning slower; deeper trees.
CANDIDATES = {
    "gbt_sampled": {"maxDepth": 5, "stepSize": 0.5, "subsamplingRate": 0.9, "featureSubsetStrategy": "0.9"},
    "gbt_slow": {"maxDepth": 5, "stepSize": 0.3, "subsamplingRate": 0.9, "featureSubsetStrategy": "0.9"},
    "gbt_deep": {"maxDepth": 6, "stepSize": 0.5},
}
DEFAULT_ROUNDS = 5
# In place of the number of classes: the label is a number to estimate.
NUMERIC = 0
# A fit has one task per so many rows, so that small tables don't pay for many short ones, ...
ROWS_PER_TASK = 50_000
# ... and beyond so many tasks longer ones, as each of a fit's hundreds of jobs reports every task to Spark's driver.
SHORT_TASKS = 16
ROWS_PER_LONG_TASK = 400_000
# Sets of trees that are fitted at the same time, as each waits for short jobs most of the time; ...
SIDE_BY_SIDE = 24
# ... together they keep at most so many rows, or those of two sets.
ROWS_AT_ONCE = 24_000_000


def model_feature_names(vocab: Vocabulary) -> tuple[str, ...]:
    """The model's feature order: the fixed head, then the vehicle columns."""
    return MODEL_FEATURES_HEAD + vocab.all_columns


def collapse_rows(
    df: DataFrame,
    features: list[str],
    label_col: str,
    stratum_col: str,
    seed: int = config.SEED,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Collapse identical labelled rows into groups with a count, in seeded order.

    Returns one row per (stratum, id, feature hash) with the features, ``label``,
    ``_n`` (copies), ``_start`` and ``_total`` (positions within the stratum).
    """
    cols = {f: F.col(f).cast("double") for f in features}
    rows = df.select("id", F.col(stratum_col).alias("_stratum"), F.col(label_col).cast("double").alias("label"), *[c.alias(f) for f, c in cols.items()])
    rows = rows.withColumn("_r", F.xxhash64(*[F.col(f) for f in features], F.col("label")))
    carry = {f: F.col(f) for f in features}
    carry["label"] = F.col("label")
    return sampling.ordered_groups(rows, ["_stratum"], ["id", "_r"], seed=seed, carry=carry)


def split_groups(groups: DataFrame, fraction: float = config.TEST_FRACTION, folds: int = config.CV_FOLDS) -> DataFrame:
    """Add ``_test``/``_train`` counts and ``_folds``: per-fold counts of the group's
    training rows (training positions dealt round-robin into ``folds`` folds)."""
    split = sampling.with_split_counts(groups, fraction)
    train_start = F.greatest(F.col("_start"), F.col("_cut")) - F.col("_cut")
    return split.withColumn("_folds", sampling.fold_counts(train_start, F.col("_train"), folds))


@dataclass
class ClassModel:
    """Boosted trees that tell each class from the rest, with the medians that fill missing features.
    With two classes there is one set of trees, for class 1; a model of numbers has one set too."""

    features: tuple[str, ...]
    medians: list[float]
    heads: list[GBTClassificationModel | GBTRegressionModel]

    def importances(self) -> list[tuple[str, float]]:
        """Each feature's share of the split gain, averaged over the sets of trees."""
        shares = np.mean([head.featureImportances.toArray() for head in self.heads], axis=0)
        return [(name, float(share)) for name, share in zip(self.features, shares / max(shares.sum(), 1e-12))]


def class_weights(labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Row weights count x n / (k x n_c): every class weighs the same, and weights sum to n."""
    per_class = np.bincount(labels.astype(int), counts)
    return counts * counts.sum() / ((per_class > 0).sum() * per_class[labels.astype(int)])


def _vector(features: tuple[str, ...], medians: list[float]) -> Column:
    filled = [F.coalesce(F.nanvl(F.col(name).cast("double"), F.lit(None)), F.lit(median)) for name, median in zip(features, medians)]
    return array_to_vector(F.array(*filled))


def task_count(rows: int) -> int:
    """Number of tasks of a fit. It follows from the rows alone, so that every cluster samples the same ones."""
    return max(1, min(-(-rows // ROWS_PER_TASK), SHORT_TASKS), -(-rows // ROWS_PER_LONG_TASK))


def fitting_order(groups: DataFrame, copies: str = "_train") -> tuple[DataFrame, int]:
    """The rows that stand for any ``copies``, persisted in a fixed order, as sampling and thresholds
    depend on it; and their number."""
    rows = groups.where(F.col(copies) > 0)
    count = rows.count()
    return rows.repartition(task_count(count), "id", "_r").sortWithinPartitions("id", "_r").persist(), count


def fits_at_once(rows: int) -> int:
    return max(2, min(SIDE_BY_SIDE, ROWS_AT_ONCE // max(rows, 1)))


def fit_candidates(
    ordered: DataFrame, features, classes: int, names, rounds: int, seed: int, copies: str, pool: ThreadPoolExecutor
) -> dict[str, ClassModel]:
    """Fit candidates side by side on the same rows of ``fitting_order``, whose medians, weights and
    feature vectors are made once for all."""
    features = tuple(features)
    rows = ordered.where(F.col(copies) > 0)
    count, *middle = rows.agg(F.count("*"), *[F.percentile_approx(F.col(feature), 0.5, 10000) for feature in features]).first()
    if not count:
        raise ValueError("no labelled rows to learn from")
    medians = [float(value or 0.0) for value in middle]
    weight = F.col(copies).cast("double")
    if classes != NUMERIC:
        sizes = rows.groupBy("label").agg(F.sum(copies).alias("copies")).orderBy("label").collect()
        counts = np.array([row["copies"] for row in sizes], dtype=float)
        shares = class_weights(np.arange(len(sizes)), counts) / counts
        weight *= F.create_map(*[F.lit(v) for row, share in zip(sizes, shares.tolist()) for v in (row["label"], share)])[F.col("label")]
    table = rows.select(_vector(features, medians).alias("features"), "label", weight.alias("weight")).persist()
    table.count()

    targets = [None] if classes == NUMERIC else [1] if classes <= 2 else range(classes)

    def fit(part: tuple[str, int | None]):
        name, target = part
        settings = {"weightCol": "weight", "maxIter": rounds, "seed": seed, **CANDIDATES[name]}
        if target is None:
            return GBTRegressor(**settings).fit(table)
        return GBTClassifier(**settings).fit(table.withColumn("label", (F.col("label") == target).cast("double")))

    heads = list(pool.map(fit, [(name, target) for name in names for target in targets]))
    table.unpersist()
    return {name: ClassModel(features, medians, heads[i * len(targets):(i + 1) * len(targets)]) for i, name in enumerate(names)}


def fit_model(groups: DataFrame, features, classes: int, name: str, rounds: int = DEFAULT_ROUNDS, seed: int = config.SEED, copies: str = "_train") -> ClassModel:
    """Fit one candidate on rows that each stand for ``copies`` equal ones. ``classes`` is ``NUMERIC``
    where the labels are numbers; otherwise every class weighs the same."""
    ordered, count = fitting_order(groups, copies)
    with ThreadPoolExecutor(fits_at_once(count)) as pool:
        model = fit_candidates(ordered, features, classes, [name], rounds, seed, copies, pool)[name]
    ordered.unpersist()
    return model


def weighted_f1(actual: np.ndarray, predicted: np.ndarray, counts: np.ndarray) -> float:
    """Support-weighted mean of the classes' F1."""
    total = 0.0
    for code in np.unique(actual):
        hit = counts[(actual == code) & (predicted == code)].sum()
        support, claimed = counts[actual == code].sum(), counts[predicted == code].sum()
        total += support * 2 * hit / (support + claimed)
    return float(total / max(counts.sum(), 1))


def fit_all(
    groups: DataFrame, features, classes: int, rounds: int, candidates=tuple(CANDIDATES), folds: int = config.CV_FOLDS, seed: int = config.SEED
) -> tuple[dict[str, ClassModel], dict[str, list[float]]]:
    """Every fit of the comparison on the training rows of ``split_groups``: each candidate's model, and
    its weighted F1 on each fold by a model that was fitted without it. All rows are fitted and all
    held-out rows are scored. Class weights are those of the rows fitted. The rows are ordered once,
    and the candidates share what is made of them."""
    ordered, count = fitting_order(groups)

    def run(fold: int) -> dict:
        if fold < 0:
            return fit_candidates(ordered, features, classes, candidates, rounds, seed, "_train", pool)
        parts = ordered.withColumns({"_held": F.col("_folds")[fold], "_fitted": F.col("_train") - F.col("_folds")[fold]})
        models = fit_candidates(parts, features, classes, candidates, rounds, seed, "_fitted", pool)
        return dict(zip(models, pool.map(lambda model: f1_of(evaluate(parts, model, "_held")), models.values())))

    at_once = fits_at_once(count)
    with ThreadPoolExecutor(at_once) as pool, ThreadPoolExecutor(-(-at_once // len(candidates))) as fold_pool:
        fits, *scores = fold_pool.map(run, range(-1, folds))
    ordered.unpersist()
    return fits, {name: [score[name] for score in scores] for name in candidates}


def _scored(df: DataFrame, model: ClassModel) -> tuple[DataFrame, list[Column]]:
    """``df`` with the output of every set of trees, and the score in each."""
    df = df.withColumn("_features", _vector(model.features, model.medians))
    scores = []
    for i, head in enumerate(model.heads):
        if isinstance(head, GBTRegressionModel):
            df = head.transform(df, {head.featuresCol: "_features", head.predictionCol: f"_score{i}"})
            scores.append(F.col(f"_score{i}"))
        else:
            output = {head.rawPredictionCol: f"_score{i}", head.probabilityCol: "", head.predictionCol: ""}
            df = head.transform(df, {head.featuresCol: "_features", **output})
            scores.append(2 * vector_to_array(F.col(f"_score{i}"))[1])  # the trees add up half the log-odds
    return df, scores


def class_scores(df: DataFrame, model: ClassModel) -> DataFrame:
    """Add ``prediction``, the code of the class with the highest score, or the lower code on a tie.
    Works on streams too."""
    scored, scores = _scored(df, model)
    best = F.array_position(F.array(*scores), F.array_max(F.array(*scores))) - 1 if len(scores) > 1 else scores[0] > 0
    return scored.select(*[F.col(f"`{c}`") for c in df.columns if c != "prediction"], best.cast("double").alias("prediction"))


def raw_scores(df: DataFrame, model: ClassModel) -> DataFrame:
    """Add ``score`` of the first set of trees: log-odds of class 1, or the estimated number."""
    scored, scores = _scored(df, model)
    return scored.select(*[F.col(f"`{c}`") for c in df.columns if c != "score"], scores[0].alias("score"))


def f1_of(confusion: DataFrame) -> float:
    row = evaluation.weighted_metrics(confusion, digits=12).first()
    return float(row["f1"])


def evaluate(groups: DataFrame, model: ClassModel, count_col: str) -> DataFrame:
    """Confusion (actual code, predicted code, count) of ``model`` on the groups,
    each counted ``count_col`` times."""
    scored = class_scores(groups.where(F.col(count_col) > 0), model)
    return evaluation.confusion_matrix(
        scored.select(F.col("label").alias("actual"), F.col("prediction").alias("predicted"), F.col(count_col).alias("_c")),
        count=F.col("_c"),
    )
