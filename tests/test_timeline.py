"""Incident history, clearance curves, request situations, follow-on incidents and hotspot areas on small rows
with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadcast.operators import areas, features as feat, nearby, situation, survival
from roadcast.sources.history import add_export, version_changes
from roadcast.sources.incidents import typed_incidents

DAY = "2024-01-10 "


def export(spark, *rows):
    """Raw rows, each given as a dictionary of columns."""
    names = sorted({name for row in rows for name in row})
    types = {"latitude": "double", "longitude": "double"}
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], ", ".join(f"{n} {types.get(n, 'string')}" for n in names))


def log(spark, *rows):
    return feat.with_durations(typed_incidents(export(spark, *rows)))


def at(text):
    return dt.datetime.fromisoformat(DAY + text)


def local(df, *columns):
    """Times as UTC text, whatever the machine's time zone."""
    times = {c: F.date_format(c, "yyyy-MM-dd HH:mm:ss") for c, t in df.dtypes if t == "timestamp"}
    return sorted((tuple(r) for r in df.withColumns(times).select(*columns).collect()), key=str) if times else sorted(map(tuple, df.select(*columns).collect()))


def test_history(spark):
    first = export(
        spark,
        {"id": "a", "modified_datetime": DAY + "10:00:00", "status": "active", "priority": "High"},
        {"id": "a", "modified_datetime": DAY + "12:00:00", "status": "closed", "priority": "High"},
        {"id": "b", "modified_datetime": "soon", "status": "active", "priority": "Low"},
    )
    second = export(
        spark,
        {"id": "a", "modified_datetime": DAY + "11:00:00", "status": "active", "priority": "NA"},
        {"id": "a", "modified_datetime": DAY + "12:00:00", "status": "resolved", "priority": "Low"},
        {"id": "b", "modified_datetime": DAY + "09:00:00", "status": "active", "priority": "Low"},
    )
    history = add_export(add_export(None, first, 1), second, 2)
    found = local(version_changes(history), "id", "version", "valid_from", "valid_to", "status", "priority", "changed")
    ten, eleven, twelve, nine = (f"{DAY}{h}:00:00" for h in ("10", "11", "12", "09"))
    assert found == [
        ("a", 1, ten, eleven, "active", "High", []),
        ("a", 2, eleven, twelve, "active", None, ["priority"]),
        ("a", 3, twelve, None, "resolved", "Low", ["status", "priority"]),
        ("b", 1, None, nine, "active", "Low", []),
        ("b", 2, nine, None, "active", "Low", []),
    ]
    again = add_export(add_export(history, second, 2), first, 1)
    assert again.exceptAll(history).count() == 0 and history.exceptAll(again).count() == 0


def test_clearance_curve(spark):
    def row(cause, minutes, **more):
        return {"event_cause": cause, "start_datetime": DAY + "10:00:00", "closed_datetime": f"{DAY}10:{minutes}:00" if minutes else None, "status": "closed"} | more

    active = {"status": "active", "modified_datetime": DAY + "10:20:00"}
    rows = [row("x", "10"), row("x", "20"), row("x", "20"), row("x", "40"), row("x", None, **active), row("x", None), row("NA", "10"), row("y", None, **active)]
    found = local(survival.clearance_curves(log(spark, *rows)), "event_cause", "minutes", "at_risk", "closed", "share_open")
    assert [r[:4] for r in found] == [("x", 10.0, 5, 1), ("x", 20.0, 4, 2), ("x", 40.0, 1, 1)]
    assert [r[4] for r in found] == pytest.approx([0.8, 0.4, 0.0])


def test_situation(spark):
    def row(corridor, start, closed=None, status="closed", priority="Low"):
        return {"corridor": corridor, "start_datetime": DAY + start, "closed_datetime": closed and DAY + closed, "status": status, "priority": priority}

    incidents = log(
        spark, row("A", "10:00:00", "12:00:00", priority="High"), row("A", "11:30:00", None, "active"), row("A", "11:40:00"),
        row("A", "09:00:00", "09:30:00"), row("B", "10:00:00", "13:00:00"), row("NA", "10:00:00", "13:00:00"),
    )
    asked = [(1, at("11:59:59"), "A"), (2, at("12:00:00"), "A"), (3, at("09:00:00"), "A"), (4, at("12:30:00"), "NA"), (5, at("10:59:59"), "B"), (6, at("12:30:00"), "A"), (7, at("12:30:00"), "A")]
    requests = spark.createDataFrame(asked, "request_id long, received_at timestamp_ntz, corridor string").withColumn("received_at", F.col("received_at").cast("timestamp"))
    result = situation.situation_at(requests, incidents)
    found = local(result, "request_id", *situation.COUNTS, "last_cleared_at")
    assert found == [
        (1, 2, 1, 2, DAY + "09:30:00"), (2, 1, 0, 2, DAY + "12:00:00"), (3, 1, 0, 1, None), (4, 0, 0, 0, None), (5, 1, 0, 1, None),
        (6, 1, 0, 2, DAY + "12:00:00"), (7, 1, 0, 2, DAY + "12:00:00"),
    ]
    three_days = requests.where("request_id = 1").withColumn("received_at", F.col("received_at") + F.expr("interval 71 hours 30 minutes"))
    assert local(situation.situation_at(three_days, incidents), *situation.COUNTS) == [(1, 0, 0)]
    late = three_days.withColumn("received_at", F.col("received_at") + F.expr("interval 1 second"))
    assert local(situation.situation_at(late, incidents), *situation.COUNTS) == [(0, 0, 0)]


def test_follow_on(spark):
    def row(id_, start, lat, lng):
        return {"id": id_, "start_datetime": DAY + start, "latitude": lat, "longitude": lng, "event_cause": f"c{id_}"}

    rows = [
        row("a", "10:00:00", 10.0, 20.0), row("b", "10:00:00", 10.0, 20.0), row("c", "10:30:00", 10.008, 20.0), row("d", "11:00:00", 10.0, 20.0),
        row("e", "11:00:01", 10.0, 20.0), row("f", "10:10:00", 10.1, 20.0),
        row("g", "10:00:00", 0.0, 179.999), row("h", "10:05:00", 0.0, -179.999),  # both sides of the date line
        row("i", "10:00:00", 89.999, 0.0), row("j", "10:05:00", 89.999, 180.0),  # both sides of the pole
        row("k", "10:00:00", 91.0, 0.0), row("l", "10:05:00", 91.0, 0.0), row("m", "never", 10.0, 20.0),
    ]
    found = local(nearby.follow_on_incidents(log(spark, *rows)), "id", "earlier_incidents", "lead_id", "lead_cause", "minutes_after", F.round("distance_m"))
    assert found == [
        ("c", 2, "a", "ca", 30.0, 890.0), ("d", 3, "c", "cc", 30.0, 890.0), ("e", 2, "d", "cd", 1 / 60, 0.0), ("h", 1, "g", "cg", 5.0, 222.0), ("j", 1, "i", "ci", 5.0, 222.0),
    ]


def test_entries_of_earlier_incidents_are_not_broadcast(spark):
    rows = [{"id": str(i), "start_datetime": f"{DAY}10:{i:02}:00", "latitude": 10.0, "longitude": 20.0, "event_cause": "x"} for i in range(3)]
    found = nearby.follow_on_incidents(log(spark, *rows))
    assert len(found.collect()) == 2
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_areas(spark):
    cells = {(0, 0): 5, (1, 1): 6, (2, 0): 5, (5, 5): 7, (9, 9): 1, (9, 0): 1, (0, 9): 1, (20, 20): 1, (30, 30): 1, (40, 40): 1}
    rows = [
        {"latitude": (y + 0.5) / 100, "longitude": (x + 0.5) / 100, "event_cause": ("b", "a", "NA", "NA", "NA", "NA", "NA")[i]} for (y, x), n in cells.items() for i in range(n)
    ]
    incidents = typed_incidents(export(spark, *rows, {"latitude": None, "longitude": 1.0, "event_cause": "a"}))
    found = local(areas.hotspot_areas(incidents, quantile=0.6), "peak_lat_cell", "peak_lng_cell", "cells", "incidents", F.round("latitude", 6), F.round("longitude", 6), "top_cause")
    assert found == [(1, 1, 3, 16, 0.015, 0.00875, "a"), (5, 5, 1, 7, 0.055, 0.055, "a")]
    assert areas.hotspot_areas(incidents.limit(0)).count() == 0


def test_all_cells_are_busy_when_counts_are_equal(spark):
    rows = [{"latitude": (y + 0.5) / 100, "longitude": 0.005, "event_cause": None} for y in range(40)] + [{"latitude": 0.905, "longitude": 0.005, "event_cause": None}]
    found = local(areas.hotspot_areas(typed_incidents(export(spark, *rows))), "peak_lat_cell", "cells", "incidents", "top_cause")
    assert found == [(0, 40, 40, None), (90, 1, 1, None)]
