"""Mixing sources into one training run along a curriculum.

Every source has a weight schedule over the run, from time 0 to time 1. The area
under a schedule is the source's overall weight and sets how many words the mix
takes from it. The same area, cut off at any time, is the demand up to that time;
inverting it turns a document's place in its source into a training position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast.llm.crowded import crowded_keys, spread_join
from roadcast.session import cut_lineage

#: One schedule of (time, weight) points per source, repeating in source order. The
#: areas are 5, 2 and 1: the first kind of source fades out, the third fades in.
SCHEDULES = (((0.0, 6.0), (1.0, 4.0)), ((0.0, 2.0), (1.0, 2.0)), ((0.0, 0.5), (1.0, 1.5)))
MAX_EPOCHS = 3
#: Tables of sources and buckets are broadcast up to this many rows, and shuffled beyond.
BROADCAST_ROWS = 200_000


def _segments(schedule: tuple) -> tuple[float, list[tuple]]:
    """Area of a schedule, and its straight pieces with the area up to their ends."""
    pieces, area = [], 0.0
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        upto = area + (t1 - t0) * (w0 + w1) / 2
        pieces.append((t0, t1 - t0, w0, w1 - w0, area, upto))
        area = upto
    return area, pieces


def source_targets(sources: DataFrame, schedules: tuple = SCHEDULES, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` (words to take) and ``kind`` (number of the schedule) to a table of
    one row per source with ``source`` and ``source_size``.

    All sizes together are shared by weight. A source gives at most ``max_epochs``
    times its size; what exceeds that is shared again among the others by weight.
    Taken in order of size per weight, the sources at their limit come first, which
    gives the final shares without repeated rounds. The two windows see one row per
    source.
    """
    areas = F.array(*[F.lit(_segments(schedule)[0]) for schedule in schedules])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    kind = (F.row_number().over(by_name) - 1) % len(schedules)
    ranked = sources.withColumn("kind", kind).withColumn("weight", areas[F.col("kind")])
    most = F.col("source_size") * max_epochs
    by_ratio = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    everything = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    share = left / F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    limited = F.when(most <= share * F.col("weight"), most.cast("double"))
    leveled = ranked.withColumn("limit", limited).withColumn("share", F.when(F.col("limit").isNull(), share))
    # The first source below its limit has the share that holds for all after it.
    final = F.first("share", ignorenulls=True).over(everything)
    target = F.coalesce("limit", final * F.col("weight"), F.lit(0.0))
    return leveled.withColumn("target", target).select("source", "source_size", "kind", "target")


def _position(done: Column, kind: Column, schedules: tuple) -> Column:
    """Time at which a source's demand reaches the fraction ``done`` of its total."""
    tables = []
    for schedule in schedules:
        area, pieces = _segments(schedule)
        names = ("start", "length", "weight", "rise", "area", "upto")
        tables.append(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, piece)], F.lit(area).alias("total")) for piece in pieces]))
    table = F.array(*tables)[kind]
    piece = F.coalesce(F.filter(table, lambda p: done * p["total"] < p["upto"])[0], F.element_at(table, -1))
    wanted = done * piece["total"] - piece["area"]
    slope = piece["rise"] / piece["length"]
    root = F.sqrt(F.greatest(piece["weight"] * piece["weight"] + 2 * slope * wanted, F.lit(0.0)))
    speed = piece["weight"] + root
    return piece["start"] + F.when(speed > 0, 2 * wanted / speed).otherwise(0.0)


def curriculum(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    schedules: tuple = SCHEDULES,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 7,
) -> DataFrame:
    """The documents with their own columns, and for each of them ``size`` in words,
    ``source_size``, ``target`` of the source, ``taken`` words, and ``positions``, one
    training time in 0..1 for each time the document is read. Columns of the documents
    with these five names are replaced.

    Documents of a source line up in a seeded order and are read from the front, again
    from the front after the last, until the target is met; the last reading may end
    inside a document. The line of a source with n documents is cut into about sqrt(n)
    buckets, whose sums are added up first, so no task orders a whole source. Texts move
    once, to their bucket, and not at all if only other columns are selected.

    A null text has size 0. Null sources form one source. Documents of size 0 are never
    read. Repeated rows count as documents of their own; equal ids keep a fixed order
    by size and text. An empty table gives an empty result.
    """
    words = F.coalesce(F.regexp_count(F.col(text_column), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    marked = documents.withColumns({"__source": F.col(source_column), "__size": words, "__text": F.xxhash64(text_column)})
    marked = marked.withColumn("__place", F.xxhash64(id_column, "__size", F.lit(seed)))
    sized = cut_lineage(marked.select("__source", "__size", "__place"))

    sums = sized.groupBy(F.col("__source").alias("source")).agg(F.sum("__size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(sums.select("source", "source_size"), schedules, max_epochs)
    sums = sums.select(F.col("source").alias("s"), F.ceil(F.sqrt("n")).alias("buckets"))
    plan = targets.join(sums, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    plan = cut_lineage(plan.select([F.col(c).alias(f"__plan_{c}") for c in plan.columns]))
    n_sources, n_buckets = plan.agg(F.count("*"), F.coalesce(F.sum("__plan_buckets"), F.lit(0))).first()
    crowded = None if n_sources <= BROADCAST_ROWS else crowded_keys(sized.select(F.col("__source").alias("key")))

    def in_buckets(rows: DataFrame) -> DataFrame:
        if crowded is None:
            planned = rows.join(F.broadcast(plan), F.col("__source").eqNullSafe(F.col("__plan_source")))
        else:
            planned = spread_join(rows, F.col("__source"), F.col("__place"), plan.withColumn("key", F.col("__plan_source")), crowded)
        return planned.withColumn("__bucket", F.pmod("__place", "__plan_buckets"))

    filled = in_buckets(sized).groupBy("__source", "__bucket").agg(F.sum("__size").alias("filled"))
    order = Window.partitionBy("__source").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, 0)
    starts = filled.select(
        F.col("__source").alias("__s"), F.col("__bucket").alias("__b"), (F.sum("filled").over(order) - F.col("filled")).alias("__start")
    )
    same = F.col("__source").eqNullSafe(F.col("__s")) & (F.col("__bucket") == F.col("__b"))
    placed = in_buckets(marked).join(F.broadcast(starts) if n_buckets <= BROADCAST_ROWS else starts, same)
    line = Window.partitionBy("__source", "__bucket").orderBy("__place", id_column, "__size", "__text")
    inside = F.sum("__size").over(line.rowsBetween(Window.unboundedPreceding, 0)) - F.col("__size")
    at = placed.withColumn("__offset", F.col("__start") + inside).withColumn("__goal", F.round("__plan_target").cast("long"))
    size, goal = F.col("__size"), F.col("__goal")
    readings = F.transform(
        F.sequence(F.lit(0), F.lit(max_epochs - 1)), lambda epoch: F.col("__offset") + epoch * F.col("__plan_source_size")
    )
    readings = F.filter(readings, lambda start: (start < goal) & (size > 0))
    taken = F.aggregate(readings, F.lit(0).cast("long"), lambda sum_, start: sum_ + F.least(size, goal - start))
    times = F.transform(readings, lambda start: _position(start / goal, F.col("__plan_kind"), schedules))
    results = {"size": size, "source_size": F.col("__plan_source_size"), "target": F.col("__plan_target"), "taken": taken, "positions": times}
    own = [F.col(f"`{c}`") for c in documents.columns if c not in results]
    return at.select(*own, *[value.alias(name) for name, value in results.items()])


def training_order(mixed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The readings of ``curriculum`` in training order: one row per reading with all columns of
    its document, range-sorted by ``position``. ``words`` is how many words of the text, from its
    front, the reading takes: all but in the last reading of a source."""
    readings = mixed.select("*", F.posexplode("positions").alias("__reading", "__position"))
    words = F.least("size", F.col("taken") - F.col("__reading") * F.col("size"))
    placed = readings.withColumns({"words": words, "position": F.col("__position")})
    return placed.drop("positions", "__reading", "__position").orderBy("position", id_column)
