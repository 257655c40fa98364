"""Response jobs: request parsing and enrichment, rule-based response plans for
incidents, and forecasts turned into full response plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast import config
from roadcast.operators import enrichment, features as feat, labels, rules
from roadcast.operators.bundle import Bundle, decode_classes
from roadcast.operators.encoders import encode
from roadcast.operators.lookups import Lookup, join_lookup, materialize
from roadcast.operators.training import class_scores
from roadcast.plans.inputs import incidents
from roadcast.session import fresh_dir, read_table
from roadcast.plans.sql_parts import PARSED_REQUESTS_CTE, with_typed
from roadcast.sources.requests import parse_requests as parse_request_rows


# ---------------------------------------------------------------- requests
def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, validated requests, with a rejection reason where invalid.
    Valid requests and the quarantined rejects are written to two tables (a new
    folder per run); the result reads both back."""
    from roadcast.sources.requests import write_parsed

    run = fresh_dir(spark, "parsed_requests")
    write_parsed(parse_request_rows(read_table(spark, data_dir, "requests")), f"{run}/valid", f"{run}/rejected")
    return spark.read.parquet(f"{run}/valid").unionByName(spark.read.parquet(f"{run}/rejected"))


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_request_rows(read_table(spark, data_dir, "requests")).where(F.col("valid"))


def normalized_requests(spark: SparkSession, data_dir: str, parsed: DataFrame | None = None) -> DataFrame:
    aliases = enrichment.alias_table(read_table(spark, data_dir, "label_aliases"))
    rows = parsed if parsed is not None else valid_requests(spark, data_dir)
    return enrichment.normalize_labels(rows, aliases)


def normalize_request_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests with cause, vehicle type and corridor mapped to data codes."""
    return normalized_requests(spark, data_dir).select("request_id", "cause", "vehicle_type", "corridor")


def request_geo_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's corridor display name and map point (default point
    when unknown)."""
    rows = normalized_requests(spark, data_dir)
    out = enrichment.geo_context(rows, read_table(spark, data_dir, "corridor_points"))
    return out.select("request_id", "corridor", "matched", "corridor_name", "lat", "lng")


def request_diversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered alternative routes of each valid request's corridor."""
    rows = normalized_requests(spark, data_dir).select("request_id", "corridor")
    out = enrichment.explode_routes(enrichment.with_routes(rows, read_table(spark, data_dir, "diversions")))
    return out.select("request_id", "corridor", "position", "route")


def apply_override_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ordered override rule each valid request triggers, if any."""
    rows = normalized_requests(spark, data_dir)
    ordered = rules.collect_rules(read_table(spark, data_dir, "override_rules"))
    out = rules.apply_overrides(rows, ordered)
    return out.select(
        "request_id", "override.rule_id", "override.resolution_class", "override.severity", "override.impact_score",
        *[f"override.{r}" for r in rules.OVERRIDE_RESOURCES],
    )


# ---------------------------------------------------------------- incident plans
def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = feat.with_durations(incidents(spark, data_dir))
    return rows.withColumn("resolution_class", labels.duration_class(F.col("resolution_time_minutes")))


def incident_response_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response plan each incident's observed clearance class calls for."""
    plans = rules.response_plan(_classified(spark, data_dir), "resolution_class", "event_cause")
    return plans.select("id", "resolution_class", "impact_score", "severity", *config.RESOURCE_NAMES)


def narrative_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response summary text for every incident with a duration class."""
    rows = _classified(spark, data_dir).where(F.col("resolution_class").isNotNull())
    sev = rules.severity(F.col("resolution_class"))
    return rows.select(
        "id", rules.summary_text(F.col("event_cause"), F.col("corridor"), sev, F.col("resolution_class")).alias("summary")
    )


def deployment_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resources each incident's plan deploys, as text."""
    plans = rules.response_plan(_classified(spark, data_dir), "resolution_class", "event_cause")
    counts = {n: F.col(n) for n in config.RESOURCE_NAMES}
    return plans.select("id", rules.deployment_text(counts).alias("deployment"))


def impact_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-layer radius and colour of each incident's plan."""
    rows = _classified(spark, data_dir)
    score = rules.impact_score(F.col("resolution_class"))
    sev = rules.severity(F.col("resolution_class"))
    return rows.select(
        "id", score.alias("impact_score"), sev.alias("severity"),
        rules.impact_radius(score).alias("radius_m"), rules.severity_colour(sev).alias("color"),
    )


# ---------------------------------------------------------------- forecasts
def request_feature_frame(requests: DataFrame, bundle: Bundle) -> DataFrame:
    """All model features for normalised requests, from the bundle's lookups.

    Counts and hotspot flags of unseen or absent locations are 0; coordinates are
    the request's, else the corridor centroid, else the overall centroid, and the
    end point copies the start; an unseen hour gets the median hour share; month
    is 1, the request is unplanned and authenticated unless it says otherwise.
    """
    df = requests
    if "day_of_week" in df.columns:
        df = df.withColumnRenamed("day_of_week", "day_name")
    defaults = {
        "month": F.lit(config.DEFAULT_MONTH),
        "is_planned": F.lit(0),
        "is_authenticated": F.lit(1),
        "police_station": F.lit(None).cast("string"),
        "junction": F.lit(None).cast("string"),
    }
    df = df.withColumns({k: v for k, v in defaults.items() if k not in df.columns})
    df = df.withColumns(
        {
            "event_cause": F.col("cause"),
            "veh_type": F.col("vehicle_type"),
            "hour": F.coalesce(F.col("hour"), F.lit(config.DEFAULT_HOUR)),
            "day_of_week": F.coalesce(F.col("day_index"), F.lit(config.DEFAULT_DAY_OF_WEEK)),
        }
    )
    df = df.withColumns(
        {
            "weekend_flag": F.when(F.col("day_of_week") >= 5, 1).otherwise(0).cast("int"),
            "peak_hour_flag": feat.peak_flag(F.col("hour")),
        }
    )
    df = feat.apply_location_lookup(df, bundle.fitted.locations)
    rates = bundle.fitted.hour_rates.select("hour", F.col("rate").alias("_rate"))
    df = df.join(F.broadcast(rates), "hour", "left")
    median_rate = bundle.metadata.get("median_hour_rate")
    df = df.withColumn("hour_incident_rate", F.coalesce(F.col("_rate"), F.lit(median_rate).cast("double"))).drop("_rate")
    centroids = materialize(bundle.centroids)
    per_corridor = centroids.df.where(~F.col("is_total")).select("corridor", F.col("lat").alias("_clat"), F.col("lng").alias("_clng"))
    df = join_lookup(df, Lookup(per_corridor, centroids.rows), "corridor")
    df = df.withColumns({
        "_glat": F.lit(bundle.metadata.get("overall_lat")).cast("double"),
        "_glng": F.lit(bundle.metadata.get("overall_lng")).cast("double"),
    })
    lat = F.coalesce(F.col("latitude"), F.col("_clat"), F.col("_glat"))
    lng = F.coalesce(F.col("longitude"), F.col("_clng"), F.col("_glng"))
    df = df.withColumns({"latitude": lat, "longitude": lng}).withColumns(
        {"endlatitude": F.col("latitude"), "endlongitude": F.col("longitude")}
    ).drop("_clat", "_clng", "_glat", "_glng")
    df = encode(df, bundle.codes, "event_cause", "event_cause", "event_cause_encoded")
    df = feat.apply_vehicle_one_hot(df, bundle.fitted.vocabulary)
    return df


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model features of every valid request, in the model's order."""
    from roadcast.plans.model_jobs import request_lookups

    lookups = request_lookups(spark, data_dir)
    rows = request_feature_frame(normalized_requests(spark, data_dir), lookups)
    return rows.select("request_id", *[F.col(f).cast("double").alias(f) for f in lookups.features])


def forecast_frame(requests: DataFrame, bundle: Bundle, rule_list: list, points: Lookup, routes: Lookup) -> DataFrame:
    """Normalised requests -> response plans: predicted class, rule-based plan,
    overrides, summary, deployment text, map attributes, geo context and routes.
    One narrow plan of broadcast joins and projections, usable on a stream."""
    featured = request_feature_frame(requests, bundle)
    keep = ["request_id", "received_at", "cause", "corridor", "vehicle_type", "day_name"]
    scored = class_scores(
        featured.select(*keep, *[F.col(f).cast("double").alias(f) for f in bundle.features]), bundle.model
    )
    scored = decode_classes(scored, bundle.classes, out="model_class").select(
        *keep, F.col("hour").cast("int").alias("hour"), "model_class"
    ).withColumnRenamed("day_name", "day_of_week")
    plan = rules.response_plan(scored, "model_class", "cause")
    plan = rules.apply_overrides(plan, rule_list)
    o = F.col("override")
    fired = o.isNotNull()
    res_names = list(config.RESOURCE_NAMES) + ["pumps"]
    resources = {}
    for name in res_names:
        base = F.col(name) if name in config.RESOURCE_NAMES else F.lit(None).cast("int")
        resources[name] = F.when(fired, o[name]).otherwise(base)
    plan = plan.withColumns(
        {
            "resolution_class": F.when(fired, o["resolution_class"]).otherwise(F.col("model_class")),
            "severity": F.when(fired, o["severity"]).otherwise(F.col("severity")),
            "impact_score": F.when(fired, o["impact_score"]).otherwise(F.col("impact_score")),
            "override_rule_id": o["rule_id"],
            **{f"_{k}": v for k, v in resources.items()},
        }
    )
    res_map = F.map_filter(
        F.create_map(*[x for n in res_names for x in (F.lit(n), F.col(f"_{n}"))]), lambda k, v: v.isNotNull()
    )
    plan = plan.withColumns(
        {
            "resources": res_map,
            "summary": rules.summary_text(F.col("cause"), F.col("corridor"), F.col("severity"), F.col("resolution_class")),
            "deployment": rules.deployment_text({n: F.coalesce(F.col(f"_{n}"), F.lit(0)) for n in res_names}),
            "radius_m": rules.impact_radius(F.col("impact_score")),
            "color": rules.severity_colour(F.col("severity")),
        }
    )
    plan = enrichment.geo_context(plan, points)
    plan = enrichment.with_routes(plan, routes)
    return plan.select(
        "request_id", "received_at", F.lit("success").alias("status"), "cause", "corridor", "vehicle_type", "hour",
        "day_of_week", "model_class", "override_rule_id", "resolution_class", "impact_score", "severity", "resources",
        "summary", "deployment", "radius_m", "color",
        F.struct(
            F.col("corridor_name"), F.struct(F.col("lat"), F.col("lng")).alias("coordinates")
        ).alias("geo_context"),
        F.coalesce(F.col("routes"), F.array().cast("array<string>")).alias("diversions"),
    )


def response_json(plans: DataFrame) -> DataFrame:
    """The service response of each plan as one JSON text."""
    body = F.struct("status", "resolution_class", "impact_score", "severity", "resources", "summary", "geo_context", "diversions")
    return plans.select("request_id", F.to_json(body).alias("response"))


def forecast_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service response of every valid request as one JSON text: status,
    class, impact, severity, resources, summary, geo context and diversions."""
    return response_json(forecast_requests(spark, data_dir))


def forecast_inputs(spark: SparkSession, data_dir: str):
    from roadcast.plans.model_jobs import trained_bundle

    _, bundle = trained_bundle(spark, data_dir)
    rule_list = rules.collect_rules(read_table(spark, data_dir, "override_rules"))
    points = materialize(read_table(spark, data_dir, "corridor_points"))
    routes = materialize(read_table(spark, data_dir, "diversions"))
    aliases = enrichment.alias_table(read_table(spark, data_dir, "label_aliases"))
    return bundle, rule_list, points, routes, aliases


def forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid request turned into a full response plan."""
    bundle, rule_list, points, routes, aliases = forecast_inputs(spark, data_dir)
    rows = enrichment.normalize_labels(valid_requests(spark, data_dir), aliases)
    return forecast_frame(rows, bundle, rule_list, points, routes)


# ---------------------------------------------------------------- DuckDB statements
# Deduplicated, validated requests.
PARSE_REQUESTS_SQL = f"WITH {PARSED_REQUESTS_CTE}\nSELECT * FROM parsed"

# Valid requests with labels mapped to data codes.
NORMALIZE_REQUEST_LABELS_SQL = f"WITH {PARSED_REQUESTS_CTE}\nSELECT request_id, cause, vehicle_type, corridor FROM normalized"

# Valid requests with corridor name and map point.
REQUEST_GEO_CONTEXT_SQL = f"""WITH {PARSED_REQUESTS_CTE}
SELECT n.request_id, n.corridor, p.corridor IS NOT NULL AS matched,
  CASE WHEN p.corridor IS NOT NULL THEN coalesce(p.display_name, n.corridor) ELSE n.corridor END AS corridor_name,
  CASE WHEN p.corridor IS NOT NULL THEN p.lat ELSE 12.9716 END AS lat,
  CASE WHEN p.corridor IS NOT NULL THEN p.lng ELSE 77.5946 END AS lng
FROM normalized n LEFT JOIN corridor_points p ON p.corridor = n.corridor
"""

# Ordered diversion routes per valid request.
REQUEST_DIVERSIONS_SQL = f"""WITH {PARSED_REQUESTS_CTE},
d AS (SELECT n.request_id, n.corridor, v.routes FROM normalized n LEFT JOIN diversions v ON v.corridor = n.corridor),
e AS (SELECT request_id, corridor, CAST(generate_subscripts(routes, 1) AS INTEGER) AS position, unnest(routes) AS route
      FROM d WHERE len(routes) > 0)
SELECT * FROM e
UNION ALL SELECT request_id, corridor, NULL, NULL FROM d WHERE routes IS NULL OR len(routes) = 0
"""

# First matching override rule per valid request.
APPLY_OVERRIDE_RULES_SQL = f"""WITH {PARSED_REQUESTS_CTE},
m AS (
  SELECT n.request_id, r.*, row_number() OVER (PARTITION BY n.request_id ORDER BY r.rule_order, r.rule_id) AS rn
  FROM normalized n JOIN override_rules r
    ON (r.cause IS NULL OR r.cause = n.cause) AND (r.vehicle_type IS NULL OR r.vehicle_type = n.vehicle_type)
   AND (r.min_hour IS NULL OR n.hour >= r.min_hour)
)
SELECT n.request_id, m.rule_id, m.resolution_class, m.severity, m.impact_score, m.officers, m.barricades, m.marshals, m.tow_trucks, m.pumps
FROM normalized n LEFT JOIN (SELECT * FROM m WHERE rn = 1) m USING (request_id)
"""

_PLAN_CTES = """
, p AS (
  SELECT id, event_cause, resolution_class,
    CASE resolution_class WHEN 'Quick' THEN 30 WHEN 'Moderate' THEN 60 WHEN 'Prolonged' THEN 90 ELSE 0 END AS impact_score,
    CASE resolution_class WHEN 'Quick' THEN 'Low' WHEN 'Moderate' THEN 'Medium' WHEN 'Prolonged' THEN 'High' ELSE 'Unknown' END AS severity
  FROM labelled
),
r AS (
  SELECT *,
    CASE severity WHEN 'Medium' THEN 4 WHEN 'High' THEN 8 ELSE 2 END AS officers,
    CASE severity WHEN 'Medium' THEN 6 WHEN 'High' THEN 12 ELSE 2 END AS barricades,
    CASE severity WHEN 'Medium' THEN 3 WHEN 'High' THEN 6 ELSE 1 END AS marshals,
    CASE WHEN event_cause IN ('vehicle_breakdown', 'accident')
      THEN greatest(CASE severity WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 ELSE 0 END, 1)
      ELSE CASE severity WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 ELSE 0 END END AS tow_trucks
  FROM p
)
"""

# Rule-based response plan of every incident.
INCIDENT_RESPONSE_PLANS_SQL = with_typed(_PLAN_CTES + """
SELECT id, resolution_class, impact_score, severity, officers, barricades, marshals, tow_trucks FROM r
""")

# Deployment text of every incident's plan.
DEPLOYMENT_LISTS_SQL = with_typed(_PLAN_CTES + """
SELECT id, CASE WHEN officers + barricades + marshals + tow_trucks = 0 THEN 'Minimal / standby' ELSE concat_ws(', ',
  CASE WHEN officers > 0 THEN officers || ' Officers' END, CASE WHEN barricades > 0 THEN barricades || ' Barricades' END,
  CASE WHEN marshals > 0 THEN marshals || ' Marshals' END, CASE WHEN tow_trucks > 0 THEN tow_trucks || ' Tow Trucks' END) END AS deployment
FROM r
""")

# Map radius and colour of every incident's plan.
IMPACT_ZONES_SQL = with_typed(_PLAN_CTES + """
SELECT id, impact_score, severity, CAST(CASE WHEN impact_score = 0 THEN 50 ELSE impact_score END * 15 AS INTEGER) AS radius_m,
  CASE WHEN contains(lower(severity), 'high') OR contains(lower(severity), 'critical') THEN 'red'
       WHEN contains(lower(severity), 'medium') OR contains(lower(severity), 'moderate') THEN 'yellow'
       WHEN contains(lower(severity), 'low') OR contains(lower(severity), 'minor') OR contains(lower(severity), 'quick') THEN 'green'
       ELSE 'blue' END AS color
FROM p
""")

# Response summary of every incident with a duration class.
NARRATIVE_SUMMARIES_SQL = with_typed("""
, t AS (
  SELECT id, resolution_class,
    list_aggr(list_transform(
      regexp_extract_all(replace(coalesce(event_cause, 'None'), '_', ' '), '[A-Za-z]+|[^A-Za-z]+'),
      lambda x: CASE WHEN regexp_matches(x, '^[A-Za-z]') THEN upper(x[1]) || lower(x[2:]) ELSE x END), 'string_agg', '') AS pretty,
    coalesce(corridor, 'None') AS place,
    CASE resolution_class WHEN 'Quick' THEN 'LOW' WHEN 'Moderate' THEN 'MEDIUM' WHEN 'Prolonged' THEN 'HIGH' END AS sev
  FROM labelled WHERE resolution_class IS NOT NULL
)
SELECT id, 'A ' || pretty || ' event has been forecasted along the ' || place || ' corridor. The ML engine classifies this as a '
  || sev || ' severity disruption with an expected ' || resolution_class
  || ' resolution window. Standard operating procedures dictate immediate deployment of the recommended resource matrix below.' AS summary
FROM t
""")
