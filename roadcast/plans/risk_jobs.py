"""Location risk jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadcast.operators import risk
from roadcast.operators.features import with_durations
from roadcast.plans.inputs import incidents
from roadcast.session import fresh_dir
from roadcast.plans.sql_parts import TYPED_INCIDENTS_CTE, risk_index_sql


def risk_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_durations(incidents(spark, data_dir))


def location_risk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each corridor with at least 10 incidents (Non-corridor excluded) by
    frequency, mean clearance, high-priority share and closure share; band by
    quartile. The lookup is written as a table (a new folder per run) and read back."""
    target = fresh_dir(spark, "corridor_risk_lookup")
    risk.location_risk_index(risk_input(spark, data_dir), "corridor").write.parquet(target)
    return spark.read.parquet(target)


def police_station_risk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same index one level down: per police station with at least 10 incidents."""
    return risk.location_risk_index(risk_input(spark, data_dir), "police_station", excluded=())


def junction_risk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index per junction with at least 10 incidents: the finest location level
    the export carries, for ranking individual crossings."""
    return risk.location_risk_index(risk_input(spark, data_dir), "junction", excluded=())


def top_risk_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight highest-scoring corridors with incident count and band."""
    return risk.top_risk_locations(risk.location_risk_index(risk_input(spark, data_dir), "corridor"), "corridor", 8)


def attach_location_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident with its corridor's risk score and band (Unscored when none)."""
    rows = risk_input(spark, data_dir)
    index = risk.location_risk_index(rows, "corridor")
    return risk.attach_location_risk(rows, index, "corridor").select(
        "id", "corridor", "location_risk_score", "location_risk_band"
    )


# DuckDB statement of the corridor risk index over the raw incidents table.
LOCATION_RISK_INDEX_SQL = risk_index_sql("corridor", "('Non-corridor')")
# DuckDB statement of the junction risk index.
JUNCTION_RISK_INDEX_SQL = risk_index_sql("junction", "")
# DuckDB statement of the police-station risk index.
POLICE_STATION_RISK_INDEX_SQL = risk_index_sql("police_station", "")
# DuckDB statement of the top eight corridors by risk score.
TOP_RISK_LOCATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY location_risk_score DESC, corridor) AS INTEGER) AS rank,
       corridor, frequency, location_risk_score, location_risk_band
FROM ({LOCATION_RISK_INDEX_SQL})
ORDER BY rank LIMIT 8
"""
# DuckDB statement of every incident with its corridor's risk score and band.
ATTACH_LOCATION_RISK_SQL = f"""
WITH {TYPED_INCIDENTS_CTE}, r AS ({LOCATION_RISK_INDEX_SQL})
SELECT d.id, d.corridor, r.location_risk_score, coalesce(r.location_risk_band, 'Unscored') AS location_risk_band
FROM derived d LEFT JOIN r ON d.corridor = r.corridor
"""
