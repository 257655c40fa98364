"""Boundary cases of the per-row rules, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadcast.functions import parse_time, title_case
from roadcast.operators import features as feat
from roadcast.operators import labels, profiling, risk, rules
from roadcast.sources.incidents import newest_versions, typed_incidents


def _ts(s):
    return parse_time(F.lit(s))


def test_parse_time_forms(spark):
    cases = {
        "2024-01-05 10:00:00+00:00": dt.datetime(2024, 1, 5, 10, 0),
        "2024-01-05T10:00:00.5+05:30": dt.datetime(2024, 1, 5, 4, 30, 0, 500000),
        "2024-01-05 10:00:00Z": dt.datetime(2024, 1, 5, 10, 0),
        "2024-01-05 10:00:00": dt.datetime(2024, 1, 5, 10, 0),
        "2023-02-30 10:00:00": None,
        "05-01-2024 10:00": None,
        "NA": None,
        "2024-01-05 10:00:00+0530": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", F.date_format(parse_time(F.col("s")), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).collect()}
    for text, want in cases.items():
        expected = None if want is None else want.strftime("%Y-%m-%d %H:%M:%S.%f")
        assert got[text] == expected, text


def test_calendar_and_peak(spark):
    rows = [("2024-01-05 06:00:00",), ("2024-01-06 07:00:00",), ("2024-01-06 10:59:00",), ("2024-01-06 11:00:00",),
            ("2024-01-06 15:00:00",), ("2024-01-06 16:00:00",), ("2024-01-06 20:00:00",), ("2024-01-06 21:00:00",), ("junk",)]
    df = spark.createDataFrame(rows, "s string").withColumn("t", parse_time(F.col("s")))
    out = feat.with_time_features(df, "t").collect()
    assert [r["peak_hour_flag"] for r in out] == [0, 1, 1, 0, 0, 1, 1, 0, 0]
    assert (out[0]["day_of_week"], out[0]["weekend_flag"]) == (4, 0)
    assert (out[1]["day_of_week"], out[1]["weekend_flag"]) == (5, 1)
    assert out[-1]["hour"] is None and out[-1]["weekend_flag"] == 0 and out[-1]["peak_hour_flag"] == 0


def test_duration_bounds_and_bands(spark):
    start = "2024-01-01 00:00:00"
    ends = {
        "neg": "2023-12-31 23:59:00", "zero": start, "cap": "2024-01-04 00:00:00", "two_sec": "2024-01-01 00:00:02",
        "60m2s": "2024-01-01 01:00:02", "60m6s": "2024-01-01 01:00:06", "240": "2024-01-01 04:00:00", "240.1": "2024-01-01 04:00:06",
    }
    df = spark.createDataFrame([(k, start, v) for k, v in ends.items()], "k string, s string, e string")
    df = df.select("k", parse_time(F.col("s")).alias("start_datetime"), parse_time(F.col("e")).alias("closed_datetime"))
    df = df.withColumn("m", feat.resolution_minutes())
    out = {r["k"]: r for r in labels.with_duration_labels(df, "m", "k").collect()}
    for k in ("neg", "zero", "cap"):
        assert out[k]["m"] is None
    assert (out["two_sec"]["m"], out["two_sec"]["res_time_binary"], out["two_sec"]["res_time_band"]) == (0.0, 0, None)
    assert (out["60m2s"]["m"], out["60m2s"]["res_time_binary"], out["60m2s"]["res_time_band"]) == (60.0, 0, "Quick")
    assert (out["60m6s"]["m"], out["60m6s"]["res_time_binary"], out["60m6s"]["res_time_band"]) == (60.1, 1, "Moderate")
    assert out["240"]["res_time_band"] == "Moderate" and out["240.1"]["res_time_band"] == "Prolonged"


def test_null_priority_is_low(spark):
    df = spark.createDataFrame([(None,), ("High",), ("high",)], "priority string")
    out = labels.with_duration_labels(df.withColumn("m", F.lit(None).cast("double")), "m").collect()
    assert [r["severity_label"] for r in out] == ["Low", "High", "Low"]


def test_iqr_fences(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)], "latitude double")
    row = profiling.iqr_outliers(df, ("latitude",)).first()
    assert (row["lower_fence"], row["upper_fence"], row["outliers"]) == (-1.0, 7.0, 1)


def test_correlation_pairwise(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 2.0, 5.0), (None, 9.0, 5.0), (4.0, 3.0, 5.0)], "a double, b double, c double")
    out = {(r["var_a"], r["var_b"]): r for r in profiling.correlation_matrix(df, {n: F.col(n) for n in "abc"}).collect()}
    assert out[("a", "b")]["pairs"] == 3
    assert out[("a", "b")]["r"] == pytest.approx(0.98198, abs=1e-5)
    assert out[("a", "c")]["r"] is None and out[("c", "c")]["r"] is None


def test_hotspot_threshold(spark):
    counts = spark.createDataFrame([("corridor", str(i), n) for i, n in enumerate([1, 2, 3, 4, 10])], "level string, key string, incidents long")
    rows = feat.hotspot_table(counts).collect()
    assert rows[0]["threshold"] == pytest.approx(5.2)
    assert sum(r["is_hotspot"] for r in rows) == 1
    equal = spark.createDataFrame([("corridor", str(i), 3) for i in range(4)], "level string, key string, incidents long")
    assert all(r["is_hotspot"] for r in feat.hotspot_table(equal).collect())


def test_risk_bands_and_single_location(spark):
    comps = spark.createDataFrame(
        [(str(i), 10 * i, 0.0, 0.0, 0.0) for i in range(1, 6)],
        "corridor string, frequency long, avg_resolution double, pct_high_priority double, pct_road_closure double",
    )
    out = {r["corridor"]: r for r in risk.risk_scores(comps).collect()}
    assert [out[str(i)]["location_risk_score"] for i in range(1, 6)] == [0.0, 10.0, 20.0, 30.0, 40.0]
    assert [out[str(i)]["location_risk_band"] for i in range(1, 6)] == ["Low", "Low", "Medium", "High", "Critical"]
    one = risk.risk_scores(comps.limit(1)).first()
    assert (one["location_risk_score"], one["location_risk_band"]) == (0.0, "Low")


def test_location_components_min_rows(spark):
    rows = [("A", None, None, None)] * 9 + [("B", None, None, None)] * 10
    df = spark.createDataFrame(rows, "corridor string, resolution_time_minutes double, priority string, requires_road_closure boolean")
    out = risk.location_components(df).collect()
    assert [(r["corridor"], r["avg_resolution"]) for r in out] == [("B", 0.0)]


def test_response_rules(spark):
    df = spark.createDataFrame([("Quick", "accident"), ("Quick", "construction"), ("Prolonged", "accident"), ("Other", "x")], "c string, cause string")
    out = rules.response_plan(df, "c", "cause").collect()
    assert [r["tow_trucks"] for r in out] == [1, 0, 2, 0]
    assert (out[3]["impact_score"], out[3]["severity"], out[3]["officers"]) == (0, "Unknown", 2)


def test_overrides_hour_threshold(spark):
    rule_rows = spark.createDataFrame(
        [(101, 1, "water_logging", "heavy_vehicle", 17, "Prolonged", "High", 92, 8, 12, 6, 2, 2),
         (102, 2, "construction", "bmtc_bus", None, "Moderate", "Medium", 65, 4, 6, 3, 1, None)],
        "rule_id long, rule_order int, cause string, vehicle_type string, min_hour int, resolution_class string, severity string, "
        "impact_score int, officers int, barricades int, marshals int, tow_trucks int, pumps int",
    )
    ordered = rules.collect_rules(rule_rows)
    reqs = spark.createDataFrame(
        [(1, "water_logging", "heavy_vehicle", 16), (2, "water_logging", "heavy_vehicle", 17), (3, "construction", "bmtc_bus", 0)],
        "request_id long, cause string, vehicle_type string, hour int",
    )
    out = {r["request_id"]: r["override"] for r in rules.apply_overrides(reqs, ordered).collect()}
    assert out[1] is None
    assert (out[2]["impact_score"], out[2]["pumps"]) == (92, 2)
    assert (out[3]["rule_id"], out[3]["pumps"]) == (102, None)


def test_texts_and_map_attributes(spark):
    df = spark.createDataFrame([("vehicle_breakdown", None, "High", "Prolonged", 90), ("non-corridor", "X", "Unknown", "Quick", 0)],
                               "cause string, corridor string, sev string, cls string, score int")
    out = df.select(
        title_case(F.col("cause")).alias("t"), rules.summary_text(F.col("cause"), F.col("corridor"), F.col("sev"), F.col("cls")).alias("s"),
        rules.impact_radius(F.col("score")).alias("r"), rules.severity_colour(F.col("sev")).alias("c"),
    ).collect()
    assert out[0]["t"] == "Vehicle_Breakdown" and out[1]["t"] == "Non-Corridor"
    assert out[0]["s"].startswith("A Vehicle Breakdown event has been forecasted along the None corridor. ")
    assert "HIGH severity disruption with an expected Prolonged resolution window." in out[0]["s"]
    assert [r["r"] for r in out] == [1350, 750]
    assert [r["c"] for r in out] == ["red", "blue"]
    counts = spark.createDataFrame([(0, 0, 0, 0), (2, 2, 1, 1)], "officers int, barricades int, marshals int, tow_trucks int")
    text = [r[0] for r in counts.select(rules.deployment_text({c: F.col(c) for c in counts.columns})).collect()]
    assert text == ["Minimal / standby", "2 Officers, 2 Barricades, 1 Marshals, 1 Tow Trucks"]


def test_typed_ingest_tokens(spark):
    raw = spark.createDataFrame([("a", "NA", "nan", float("nan"), " x ")], "id string, corridor string, start_datetime string, latitude double, junction string")
    row = typed_incidents(raw).first()
    assert row["corridor"] is None and row["start_datetime"] is None and row["latitude"] is None
    assert row["junction"] == " x " and row["map_file"] is None and len(typed_incidents(raw).columns) == 46


def test_merge_keeps_newest_and_is_idempotent(spark):
    cur = spark.createDataFrame(
        [("a", "closed", "2024-01-02 00:00:00"), ("a", "closed", "2024-01-02 00:00:00"), ("b", "active", "2024-01-01 00:00:00")],
        "id string, status string, modified_datetime string",
    )
    upd = spark.createDataFrame(
        [("a", "stale", "2024-01-01 00:00:00"), ("b", "resolved", "2024-01-03 00:00:00"), ("c", "new", "junk")],
        "id string, status string, modified_datetime string",
    )
    merged = newest_versions(cur, upd)
    got = {r["id"]: r["status"] for r in merged.collect()}
    assert got == {"a": "closed", "b": "resolved", "c": "new"}
    again = {r["id"]: r["status"] for r in newest_versions(merged, upd).collect()}
    assert again == got


def _python_parse(text):
    """Brute-force statement of the time rule, for comparison."""
    import re

    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?", text or "")
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    frac = int(((m.group(7) or ".0")[1:] + "000000")[:6])
    try:
        t = dt.datetime(y, mo, d, h, mi, s, frac)
    except ValueError:
        return None
    off = m.group(8)
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return t


def test_parse_time_against_brute_force(spark):
    import random

    rng = random.Random(11)
    texts = []
    for _ in range(600):
        y, mo, d = rng.choice([2023, 2024, 1999]), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, s = rng.randint(0, 25), rng.randint(0, 60), rng.randint(0, 60)
        sep = rng.choice([" ", "T", "_"])
        frac = rng.choice(["", ".5", ".123456", ".1234567"])
        off = rng.choice(["", "Z", "+05:30", "-03:00", "+0530", " "])
        texts.append(f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{off}")
    texts += ["", "NA", "nan", "None", "2024-02-29 00:00:00", "2023-02-29 00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    fmt = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    got = {r["s"]: r["t"] for r in df.select("s", F.date_format(parse_time(F.col("s")), fmt).alias("t")).collect()}
    for text in texts:
        want = _python_parse(text)
        assert got[text] == (want.strftime("%Y-%m-%d %H:%M:%S.%f") if want else None), text


def test_label_codes_and_unseen(spark):
    from roadcast.operators.encoders import encode, fit_label_codes

    fit = spark.createDataFrame([("debris",), ("Debris",), ("accident",)], "c string")
    codes = fit_label_codes(fit, {"event_cause": F.col("c")})
    rows = spark.createDataFrame([("debris",), ("Debris",), ("accident",), ("fog",), (None,)], "c string")
    got = {r["c"]: r["code"] for r in encode(rows, codes, "event_cause", "c", "code").collect()}
    # Code-point order puts upper case first: Debris 0, accident 1, debris 2.
    assert got == {"debris": 2, "Debris": 0, "accident": 1, "fog": -1, None: -1}


def test_merge_on_real_exports_is_idempotent(spark, sf_small):
    import os

    cur = spark.read.parquet(os.path.join(sf_small, "incidents.parquet"))
    upd = spark.read.parquet(os.path.join(sf_small, "incident_updates.parquet"))
    once = newest_versions(cur, upd)
    twice = newest_versions(once, upd)
    key = lambda df: sorted(tuple(str(v) for v in r) for r in df.collect())
    assert key(once) == key(twice)
    ids = cur.select("id").union(upd.select("id")).distinct().count()
    assert once.count() == ids
