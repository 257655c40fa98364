"""Parameters shared by the jobs. Every operator takes these as defaults and
accepts overrides, so a team can retune thresholds without touching code."""

from __future__ import annotations

# Text values a raw export writes instead of a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# The six text columns that carry instants.
TIME_COLUMNS = (
    "start_datetime",
    "end_datetime",
    "closed_datetime",
    "resolved_datetime",
    "created_date",
    "modified_datetime",
)

SEED = 42
TEST_FRACTION = 0.20
CV_FOLDS = 5

# Columns with more than this share missing are pruned from the feature table.
SPARSE_THRESHOLD = 0.90

# Peak windows, half-open [start, end) in hours.
PEAK_WINDOWS = ((7, 11), (16, 21))

# A duration is usable when strictly between these bounds, in minutes (three days).
MIN_DURATION_MIN = 0.0
MAX_DURATION_MIN = 4320.0

# Duration classes: Quick (0, 60], Moderate (60, 240], Prolonged above.
QUICK_MAX_MIN = 60.0
MODERATE_MAX_MIN = 240.0
CLASS_NAMES = ("Quick", "Moderate", "Prolonged")

# Location risk index: component weights, eligibility and band names.
RISK_WEIGHTS = {"frequency": 0.40, "duration": 0.25, "priority": 0.20, "closure": 0.15}
RISK_MIN_INCIDENTS = 10
RISK_EXCLUDED = ("Non-corridor",)
RISK_BANDS = ("Low", "Medium", "High", "Critical")
UNSCORED_BAND = "Unscored"

# Hotspot threshold: the share of per-location counts a hotspot must reach.
HOTSPOT_QUANTILE = 0.80

# Response rules: class -> impact score and severity.
IMPACT_BY_CLASS = {"Quick": 30, "Moderate": 60, "Prolonged": 90}
SEVERITY_BY_CLASS = {"Quick": "Low", "Moderate": "Medium", "Prolonged": "High"}
UNKNOWN_SEVERITY = "Unknown"

# Severity -> resource counts (officers, barricades, marshals, tow trucks).
RESOURCE_NAMES = ("officers", "barricades", "marshals", "tow_trucks")
RESOURCES_BY_SEVERITY = {
    "Low": {"officers": 2, "barricades": 2, "marshals": 1, "tow_trucks": 0},
    "Medium": {"officers": 4, "barricades": 6, "marshals": 3, "tow_trucks": 1},
    "High": {"officers": 8, "barricades": 12, "marshals": 6, "tow_trucks": 2},
}
# Causes that always need at least one tow truck.
TOW_CAUSES = ("vehicle_breakdown", "accident")

# Request defaults when a field is absent, and the map's fallback point.
DEFAULT_HOUR = 9
DEFAULT_DAY_OF_WEEK = 0
DEFAULT_MONTH = 1
DEFAULT_POINT = (12.9716, 77.5946)
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Location levels used for frequency and hotspot features.
LOCATION_LEVELS = ("corridor", "junction", "police_station")
