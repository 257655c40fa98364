"""Search for credentials in texts, each distinct text once per rule version.

A text is addressed by its SHA-256. The ledger holds, for every text and rule
version scanned so far, the spans found, also where there were none. A scan looks at
texts and rules that the ledger lacks, adds its findings, and reports them for every
document that carries the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadcast.llm.crowded import crowded_keys, spread_join
from roadcast.session import cut_lineage


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of ``pattern``; a match counts if its ``group``
    has at least ``least`` characters. Every match contains one of ``marks``, if there are any, so
    texts without them need no search. Raise ``version`` whenever a rule changes."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1
    marks: tuple[str, ...] = ()


#: In the order in which spans with the same start are listed.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}", marks=("AKIA",)),
    Rule("hex", r"[0-9a-f]{16,}"),
    # Up to the end marker, whatever stands between, but not beyond the next key. Without an end
    # marker: header lines and runs of key text, also with line breaks written as \n. Words that
    # follow are shorter than such runs and stay.
    Rule(
        "private_key",
        r"-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
        r"|(?:(?:\s|\\[nr]){0,8}[A-Z][A-Za-z-]{0,40}: [^\r\n\\]{0,200}){0,8}"
        r"(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{24,}+)++(?:(?:\s|\\[nr])++[A-Za-z0-9+/]{1,23}+={1,2}+)?+(?:\s|\\[nr])*+"
        r"|)",
        version=3,
        marks=("PRIVATE KEY",),
    ),
    Rule(
        "service",
        r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}"
        r"|eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
        marks=("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "xox", "eyJ"),
    ),
)
BASE_KINDS = ("assign", "access", "hex")

LEDGER_SCHEMA = "blob string, kind string, version int, spans array<struct<start: long, end: long>>"
#: Texts are cut into pieces of so many characters to reach any place in them quickly.
PIECE = 2048


def content_address(text: Column) -> Column:
    """SHA-256 of a text in hexadecimal; null reads as the empty text."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _pieces(rule: Rule) -> Column:
    """The gaps before, between and after the matches of a rule, each with the match after it: its
    length, and that of the part for which the rule sets a least length."""
    gaps = F.transform(F.split("text", rule.pattern, -1), F.char_length)
    hits = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    sizes = F.transform(hits, F.char_length)
    values = F.transform(hits, lambda hit: F.char_length(F.regexp_extract(hit, rule.pattern, rule.group))) if rule.group else sizes
    found = F.arrays_zip(gaps.alias("gap"), sizes.alias("hit"), values.alias("value"))
    if not rule.marks:
        return found
    marked = F.lit(False)
    for mark in rule.marks:
        marked |= F.contains("text", F.lit(mark))
    nothing = F.lit(None).cast("int")
    return F.when(marked, found).otherwise(F.array(F.struct(F.lit(0).alias("gap"), nothing.alias("hit"), nothing.alias("value"))))


def scan(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for ``blobs`` (``blob``, ``text``, and ``seen``: the ``kind:version`` marks
    already in the ledger).

    Splitting a text at the matches gives the lengths between them, so a running sum over
    gaps and matches gives every span in characters.
    """
    scans = []
    for rule in rules:
        unseen = ~F.array_contains("seen", f"{rule.kind}:{rule.version}")
        entry = F.struct(
            F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"), F.lit(rule.least).alias("least"), _pieces(rule).alias("found")
        )
        scans.append(F.when(unseen, entry))
    entries = blobs.select("blob", F.explode(F.array(*scans)).alias("e")).where("e is not null")
    pieces = entries.select("blob", "e.kind", "e.version", "e.least", F.posexplode("e.found").alias("i", "piece"))
    line = Window.partitionBy("blob", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    ends = F.sum(F.col("piece.gap") + F.coalesce("piece.hit", F.lit(0))).over(line)
    spans = pieces.select("blob", "kind", "version", "least", "piece", ends.alias("end"))
    span = F.struct((F.col("end") - F.col("piece.hit")).alias("start"), F.col("end").cast("long").alias("end"))
    kept = F.when(F.col("piece.value") >= F.col("least"), span)
    return spans.groupBy("blob", "kind", "version").agg(F.sort_array(F.collect_list(kept)).alias("spans"))


def update_ledger(documents: DataFrame, ledger: DataFrame | None = None, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows for the texts and rule versions that ``ledger`` lacks. Append them
    to the stored ledger; an empty result means that there was nothing new to scan."""
    spark = documents.sparkSession
    ledger = spark.createDataFrame([], LEDGER_SCHEMA) if ledger is None else ledger
    text = F.coalesce(F.col(text_column), F.lit(""))
    blobs = documents.select(content_address(text).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    marks = F.collect_set(F.concat_ws(":", "kind", "version")).alias("seen")
    seen = ledger.groupBy("blob").agg(marks)
    blobs = blobs.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
    return scan(blobs, rules)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger stored at ``path``, empty before the first scan."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:  # nothing stored yet
        return spark.createDataFrame([], LEDGER_SCHEMA)


def _whole_ledger(documents: DataFrame, ledger: DataFrame | str | None, text_column: str, rules: tuple[Rule, ...]) -> DataFrame:
    """``ledger`` with the findings of all ``documents``. One given as a path is extended there."""
    if isinstance(ledger, str):
        spark = documents.sparkSession
        update_ledger(documents, read_ledger(spark, ledger), text_column, rules).write.mode("append").parquet(ledger)
        return spark.read.parquet(ledger)
    new = cut_lineage(update_ledger(documents, ledger, text_column, rules))
    return new if ledger is None else ledger.select(new.columns).union(new)


def _current_spans(ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """One row per span of the current rule versions; ``rank`` is the place of the rule. Entries that
    two scans added at the same time count once."""
    rank = F.create_map(*[F.lit(v) for i, rule in enumerate(rules) for v in (f"{rule.kind}:{rule.version}", i)])
    known = ledger.where(F.size("spans") > 0).withColumn("rank", rank[F.concat_ws(":", "kind", "version")]).where("rank is not null")
    return known.select("blob", "kind", "rank", F.explode("spans").alias("s")).select("blob", "kind", "rank", "s.start", "s.end")


def spans_by_text(ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(blob, spans)`` for texts with findings: all spans of the current rule versions by
    start, then in the order of ``rules``; ``rank`` is that order."""
    span = F.struct("start", "rank", "end", "kind")
    return _current_spans(ledger, rules).groupBy("blob").agg(F.sort_array(F.collect_set(span)).alias("spans"))


def find_secrets(
    documents: DataFrame,
    ledger: DataFrame | str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``documents``: an array of ``start``, ``rank``,
    ``end`` and ``kind``, in characters, the end exclusive; empty where nothing was found.

    ``ledger`` holds earlier findings. Given as the path of a stored one, it is created or extended
    there, so that the next call scans only texts and rules that are new.

    A null text reads as empty. Repeated rows each get their findings. An empty table gives
    an empty result.
    """
    spans = spans_by_text(_whole_ledger(documents, ledger, text_column, rules), rules)
    addressed = cut_lineage(documents.select(F.col(id_column).alias("doc_id"), content_address(F.col(text_column)).alias("key")))
    crowded = crowded_keys(addressed.select("key"))
    rows = addressed.withColumnRenamed("key", "address")
    joined = spread_join(rows, F.col("address"), F.xxhash64("doc_id"), spans.withColumnRenamed("blob", "key"), crowded)
    none = F.array().cast("array<struct<start: bigint, rank: int, end: bigint, kind: string>>")
    return joined.select("doc_id", F.coalesce("spans", none).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _clean_ranges(ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``key`` (a text's address), ``__ranges`` before and between its findings, and ``__last``, where
    the last finding ends. Touching or overlapping findings have no range between them."""
    earlier = Window.partitionBy("blob").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = _current_spans(ledger, rules).withColumn("done", F.max("end").over(earlier))
    apart = F.col("done").isNull() | (F.col("start") > F.col("done"))
    between = F.when(apart, F.struct(F.coalesce("done", F.lit(0)).alias("start"), F.col("start").alias("end")))
    ranges = F.sort_array(F.collect_list(between)).alias("__ranges")
    return reached.groupBy(F.col("blob").alias("key")).agg(ranges, F.max("end").alias("__last"))


def _without_findings(text: Column, mask: str) -> Column:
    """The text's ``__ranges`` and the rest after ``__last``, joined by ``mask``. Each range is read from
    the pieces it lies in, so the time grows with the text, not with text times findings."""
    rest = F.struct(F.col("__last").alias("start"), F.char_length(text).cast("long").alias("end"))
    pieces = F.regexp_extract_all(text, F.lit(rf"[\s\S]{{1,{PIECE}}}"), F.lit(0))
    cut = F.struct(pieces.alias("pieces"), F.concat("__ranges", F.array(rest)).alias("ranges"))

    def read(pieces: Column, span: Column) -> Column:
        first, last = F.floor(span["start"] / PIECE), F.floor((span["end"] - 1) / PIECE)
        around = F.array_join(F.transform(F.sequence(first, last), lambda i: F.get(pieces, i.cast("int"))), "")
        inside = F.substring(around, (span["start"] - first * PIECE + 1).cast("int"), (span["end"] - span["start"]).cast("int"))
        return F.when(span["end"] > span["start"], inside).otherwise("")

    # An array of one element, so that the text is cut up once and not for every range.
    return F.transform(F.array(cut), lambda c: F.array_join(F.transform(c["ranges"], lambda span: read(c["pieces"], span)), mask))[0]


def mask_secrets(
    documents: DataFrame,
    ledger: DataFrame | str | None = None,
    text_column: str = "text",
    mask: str = "[SECRET]",
    rules: tuple[Rule, ...] = RULES,
    id_column: str = "doc_id",
) -> DataFrame:
    """The documents with every span replaced by ``mask``; touching or overlapping spans share
    one. All rows and the other columns stay as they are, null texts too. ``ledger`` is that of
    ``find_secrets``. An empty table gives an empty result."""
    ranges = _clean_ranges(_whole_ledger(documents, ledger, text_column, rules), rules)
    address = content_address(F.col(text_column))
    crowded = crowded_keys(cut_lineage(documents.select(address.alias("key"))))
    joined = spread_join(documents.withColumn("__address", address), F.col("__address"), F.xxhash64(id_column), ranges, crowded)
    text = F.col(text_column)
    masked = F.when(F.col("__last").isNull(), text).otherwise(_without_findings(text, mask))
    return joined.withColumn(text_column, masked).select([F.col(f"`{c}`") for c in documents.columns])
