"""Code tables and thresholds with their standard values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transponder emergency squawk codes and their labels.
EMERGENCY_LABELS = {
    "7500": "Hijack (7500)",
    "7600": "Radio failure (7600)",
    "7700": "General emergency (7700)",
}
EMERGENCY_CODES = list(EMERGENCY_LABELS)

# Label given to aircraft whose callsign prefix matches no airline.
OTHER_AIRLINE = "Other / GA"

# Default anomaly thresholds: steep descent and climb (ft/min), overspeed (kts), altitude (ft).
DEFAULT_THRESHOLDS = {"descent_fpm": 2500, "climb_fpm": 3000, "speed_kts": 650, "altitude_ft": 50000}

# Selectable thresholds of each anomaly rule: first, last and step.
THRESHOLD_CHOICES = {
    "Steep descent": (1000, 6000, 250),
    "Steep climb": (1000, 6000, 250),
    "Overspeed": (400, 800, 10),
    "Extreme altitude": (40000, 60000, 1000),
}


def emergency_label(squawk: Column, labels: dict | None = None) -> Column:
    """The alert label of an emergency squawk, null for any other value."""
    labels = labels or EMERGENCY_LABELS
    expr = None
    for code, label in labels.items():
        expr = (F.when(squawk == code, F.lit(label)) if expr is None
                else expr.when(squawk == code, F.lit(label)))
    return expr.otherwise(F.lit(None).cast("string"))


def is_emergency(squawk: Column) -> Column:
    return F.coalesce(squawk.isin(EMERGENCY_CODES), F.lit(False))


def anomaly_rules(thresholds: dict | None = None) -> list[tuple[str, str, Column]]:
    """The four threshold rules as (rule name, label, predicate on staged columns).

    All comparisons are inclusive and a null value never matches; the labels keep
    their customary wording.
    """
    t = dict(DEFAULT_THRESHOLDS)
    t.update(thresholds or {})
    fpm, kts, ft = F.col("vertical_rate_fpm"), F.col("speed_kts"), F.col("altitude_ft")
    return [
        ("Steep descent", f"Steep descent (< -{t['descent_fpm']} fpm)", fpm <= -t["descent_fpm"]),
        ("Steep climb", f"Steep climb (> {t['climb_fpm']} fpm)", fpm >= t["climb_fpm"]),
        ("Overspeed", f"Overspeed (≥ {t['speed_kts']} kts)", kts >= t["speed_kts"]),
        ("Extreme altitude", f"Extreme altitude (≥ {t['altitude_ft']} ft)", ft >= t["altitude_ft"]),
    ]
