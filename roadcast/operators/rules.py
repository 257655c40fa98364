"""Response rules: class -> impact score and severity, severity -> resources,
ordered override rules, and the texts and map attributes of a plan. All are
column expressions, so they run inside generated code on any table or stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast import config
from roadcast.functions import title_case

OVERRIDE_RESOURCES = ("officers", "barricades", "marshals", "tow_trucks", "pumps")
STANDBY_TEXT = "Minimal / standby"
# Map colours by severity words, first match wins.
SEVERITY_COLOURS = (
    (("high", "critical"), "red"),
    (("medium", "moderate"), "yellow"),
    (("low", "minor", "quick"), "green"),
)
DEFAULT_COLOUR = "blue"


def _lookup(mapping: dict, key: Column, default) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), key), F.lit(default))


def impact_score(cls: Column) -> Column:
    """Quick 30, Moderate 60, Prolonged 90; anything else 0."""
    return _lookup(config.IMPACT_BY_CLASS, cls, 0).cast("int")


def severity(cls: Column) -> Column:
    """Quick Low, Moderate Medium, Prolonged High; anything else Unknown."""
    return _lookup(config.SEVERITY_BY_CLASS, cls, config.UNKNOWN_SEVERITY)


def resources(sev: Column, cause: Column) -> dict[str, Column]:
    """Resource counts for a severity (unknown severities use Low's); causes that
    need towing get at least one tow truck."""
    low = config.RESOURCES_BY_SEVERITY["Low"]
    out = {}
    for name in config.RESOURCE_NAMES:
        by_sev = {s: r[name] for s, r in config.RESOURCES_BY_SEVERITY.items()}
        out[name] = _lookup(by_sev, sev, low[name]).cast("int")
    needs_tow = cause.isin(list(config.TOW_CAUSES))
    out["tow_trucks"] = F.when(needs_tow, F.greatest(out["tow_trucks"], F.lit(1))).otherwise(out["tow_trucks"]).cast("int")
    return out


def response_plan(df: DataFrame, class_col: str, cause_col: str) -> DataFrame:
    """Add ``impact_score``, ``severity`` and the four resource counts."""
    sev = severity(F.col(class_col))
    res = resources(sev, F.col(cause_col))
    return df.withColumns({"impact_score": impact_score(F.col(class_col)), "severity": sev, **res})


def collect_rules(rules: DataFrame) -> list:
    """Bring the ordered override rules to the driver to compile them into one
    expression. Rules are configuration kept by people."""
    return rules.orderBy("rule_order", "rule_id").collect()


def override_match(rules: list, cause: Column, vehicle: Column, hour: Column) -> Column:
    """Struct of the first matching rule (lowest order, then id), or null.

    A rule matches when its cause and vehicle type equal the request's (a null
    rule field matches anything) and, when it has ``min_hour``, the hour reaches it.
    """
    result = F.lit(None)
    fields = ["rule_id", "resolution_class", "severity", "impact_score", *OVERRIDE_RESOURCES]
    for rule in reversed(rules):
        cond = F.lit(True)
        if rule["cause"] is not None:
            cond = cond & (cause == F.lit(rule["cause"]))
        if rule["vehicle_type"] is not None:
            cond = cond & (vehicle == F.lit(rule["vehicle_type"]))
        if rule["min_hour"] is not None:
            cond = cond & (hour >= F.lit(rule["min_hour"]))
        value = F.struct(
            F.lit(rule["rule_id"]).cast("long").alias("rule_id"),
            F.lit(rule["resolution_class"]).cast("string").alias("resolution_class"),
            F.lit(rule["severity"]).cast("string").alias("severity"),
            F.lit(rule["impact_score"]).cast("int").alias("impact_score"),
            *[F.lit(rule.asDict().get(r)).cast("int").alias(r) for r in OVERRIDE_RESOURCES],
        )
        result = F.when(F.coalesce(cond, F.lit(False)), value).otherwise(result)
    if not rules:
        result = F.lit(None).cast(
            "struct<rule_id:bigint,resolution_class:string,severity:string,impact_score:int,"
            + ",".join(f"{r}:int" for r in OVERRIDE_RESOURCES) + ">"
        )
    return result


def apply_overrides(df: DataFrame, rules: list, cause: str = "cause", vehicle: str = "vehicle_type", hour: str = "hour") -> DataFrame:
    """Add ``override`` (the first matching rule as a struct, or null)."""
    return df.withColumn("override", override_match(rules, F.col(cause), F.col(vehicle), F.col(hour)))


def summary_text(cause: Column, corridor: Column, sev: Column, cls: Column) -> Column:
    """One-paragraph response summary; the cause is title-cased with underscores
    as spaces, and a missing cause or corridor reads ``None``."""
    pretty = title_case(F.regexp_replace(F.coalesce(cause, F.lit("None")), "_", " "))
    return F.concat(
        F.lit("A "), pretty,
        F.lit(" event has been forecasted along the "), F.coalesce(corridor, F.lit("None")),
        F.lit(" corridor. The ML engine classifies this as a "), F.upper(sev),
        F.lit(" severity disruption with an expected "), cls,
        F.lit(" resolution window. Standard operating procedures dictate immediate deployment of the "
              "recommended resource matrix below."),
    )


def deployment_text(counts: dict[str, Column]) -> Column:
    """'<count> <Name>' for each non-zero resource, joined with ', ', in the order
    given; the standby text when all are zero."""
    items = [
        F.when(c > 0, F.concat(c.cast("string"), F.lit(" " + name.replace("_", " ").title())))
        for name, c in counts.items()
    ]
    joined = F.concat_ws(", ", *items)
    return F.when(joined == "", F.lit(STANDBY_TEXT)).otherwise(joined)


def impact_radius(score: Column) -> Column:
    """Impact circle radius in metres: score x 15, with 0 or null counting as 50."""
    base = F.coalesce(F.nullif(score, F.lit(0)), F.lit(50))
    return (base * 15).cast("int")


def severity_colour(sev: Column) -> Column:
    """Map colour from the lower-cased severity text, first substring match wins."""
    text = F.lower(sev)
    out = F.lit(DEFAULT_COLOUR)
    for words, colour in reversed(SEVERITY_COLOURS):
        cond = F.lit(False)
        for w in words:
            cond = cond | F.coalesce(text.contains(w), F.lit(False))
        out = F.when(cond, F.lit(colour)).otherwise(out)
    return out
