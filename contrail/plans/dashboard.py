"""Panels of the operations and anomaly views, each a lazy function of the mart.

They take the current-flights mart (or history) as a DataFrame; nothing is
collected. Rankings are top-k over one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import codes
from contrail.operators.rules import count_rules, flag_rules
from contrail.operators.topk import top_k_counts
from contrail.plans.marts import latest_snapshot, staging_normalize

LISTING_COLUMNS = ["icao24", "callsign", "airline", "origin_country", "altitude_ft", "speed_kts",
                   "vertical_rate_fpm", "on_ground", "squawk", "alert", "nearest_airport",
                   "nearest_airport_km"]
FLAG_COLUMNS = ["icao24", "callsign", "airline", "origin_country", "altitude_ft", "speed_kts",
                "vertical_rate_fpm", "on_ground", "nearest_airport"]


def flight_listing(current: DataFrame) -> DataFrame:
    return current.select(*LISTING_COLUMNS)


def active_alerts(current: DataFrame) -> DataFrame:
    """Aircraft squawking an emergency, with identity and operator for the alerts panel."""
    return current.where(F.col("alert").isNotNull()).select(
        "icao24", "alert", F.coalesce("callsign", "icao24").alias("ident"),
        F.coalesce("airline", "origin_country").alias("operator"),
        "nearest_airport", "nearest_airport_km")


def _rules(thresholds=None):
    return [(label, pred) for _, label, pred in codes.anomaly_rules(thresholds)]


def _named_rules(thresholds=None):
    return [(name, pred) for name, _, pred in codes.anomaly_rules(thresholds)]


def anomaly_flags(current: DataFrame, thresholds: dict | None = None) -> DataFrame:
    """One row per (rule, aircraft) broken, tagged with the rule's label."""
    return flag_rules(current.select(*FLAG_COLUMNS), _rules(thresholds))


def anomaly_counts(current_staged: DataFrame, thresholds: dict | None = None) -> DataFrame:
    """Matches per rule, zeros included; equals ``anomaly_flags`` counted per label."""
    return count_rules(current_staged, _named_rules(thresholds))


def anomaly_history(history: DataFrame, thresholds: dict | None = None) -> DataFrame:
    staged = staging_normalize(history).select(
        "icao24", "batch_time", "callsign", "altitude_ft", "speed_kts", "vertical_rate_fpm",
        "on_ground")
    return flag_rules(staged, _rules(thresholds))


def anomaly_trend(history: DataFrame, thresholds: dict | None = None) -> DataFrame:
    return count_rules(staging_normalize(history), _named_rules(thresholds), group=["batch_time"])


def threshold_sweep(history: DataFrame) -> DataFrame:
    """Positions and aircraft that every selectable threshold of the anomaly rules would flag.

    An aircraft counts up to its highest value, so history shrinks to its rows per (rule,
    highest threshold reached, aircraft) before anything is counted over thresholds."""
    staged = staging_normalize(history)
    values = {"Steep descent": -F.col("vertical_rate_fpm"), "Steep climb": F.col("vertical_rate_fpm"),
              "Overspeed": F.col("speed_kts"), "Extreme altitude": F.col("altitude_ft")}
    reached = []
    for rule, (first, last, step) in codes.THRESHOLD_CHOICES.items():
        level = F.least(F.lit(last), values[rule] - F.pmod(values[rule] - first, F.lit(step))).cast("long")
        reached.append(F.when(values[rule] >= first, F.struct(F.lit(rule).alias("rule"), level.alias("level"))))
    rows = staged.select("icao24", F.explode(F.array_compact(F.array(*reached))).alias("r")).select("icao24", "r.*")
    rows = rows.groupBy("rule", "icao24", "level").agg(F.count(F.lit(1)).alias("n"))
    highest = rows.groupBy("rule", "icao24").agg(F.max("level").alias("level"))
    counted = rows.groupBy("rule", "level").agg(F.sum("n").alias("positions"), F.lit(0).cast("long").alias("aircraft")).unionByName(
        highest.groupBy("rule", "level").agg(F.lit(0).cast("long").alias("positions"), F.count(F.lit(1)).alias("aircraft")))
    choices = staged.sparkSession.createDataFrame(
        [(rule, t) for rule, (first, last, step) in codes.THRESHOLD_CHOICES.items() for t in range(first, last + 1, step)],
        "rule string, threshold bigint")
    met = F.broadcast(choices).alias("c").join(counted.alias("n"), (F.col("c.rule") == F.col("n.rule")) & (F.col("level") >= F.col("threshold")))
    met = met.groupBy("c.rule", "threshold").agg(F.sum("positions").alias("positions"), F.sum("aircraft").alias("aircraft"))
    zero = F.lit(0).cast("long")
    return choices.join(met, ["rule", "threshold"], "left").select(
        "rule", "threshold", F.coalesce("positions", zero).alias("positions"), F.coalesce("aircraft", zero).alias("aircraft"))


def map_points(current: DataFrame, thresholds: dict | None = None) -> DataFrame:
    """The three map layers: all aircraft, alerting ones, and one point per rule broken."""
    base = current.select("icao24", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                          "alert", "altitude_ft", "speed_kts", "vertical_rate_fpm")
    flagged = F.array_compact(F.array(*[F.when(pred, F.lit("anomaly")) for _, pred in _rules(thresholds)]))
    layers = F.concat(F.array(F.lit("all")),
                      F.when(F.col("alert").isNotNull(), F.array(F.lit("alert")))
                      .otherwise(F.array().cast("array<string>")),
                      flagged)
    return base.select(F.explode(layers).alias("layer"), "icao24", "lat", "lon")


def top_airlines(current: DataFrame, k: int = 10) -> DataFrame:
    named = current.select(F.coalesce("airline", F.lit(codes.OTHER_AIRLINE)).alias("airline"))
    return top_k_counts(named, "airline", k)


def busiest_hubs(current: DataFrame, k: int = 10) -> DataFrame:
    return top_k_counts(current.select("nearest_airport"), "nearest_airport", k)


def top_countries(snapshot_rows: DataFrame, k: int = 10) -> DataFrame:
    return top_k_counts(snapshot_rows.select("origin_country"), "origin_country", k)


def traffic_density_grid(history: DataFrame) -> DataFrame:
    """Current aircraft per one-degree cell."""
    rows = latest_snapshot(history)
    return rows.groupBy(F.floor("latitude").cast("int").alias("cell_lat"),
                        F.floor("longitude").cast("int").alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("aircraft"),
        F.count_if(F.col("on_ground") == F.lit(False)).alias("airborne"))


def map_points_sample(history: DataFrame, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """A Bernoulli sample of the current positions (each kept independently)."""
    rows = latest_snapshot(history).select("icao24", F.col("latitude").alias("lat"),
                                           F.col("longitude").alias("lon"))
    return rows.sample(withReplacement=False, fraction=fraction, seed=seed)


def ops_overview(current: DataFrame, history: DataFrame) -> DataFrame:
    """Every figure of the operations overview as long-form rows.

    Columns: panel, rank (order within the panel, null where order is not
    meaningful), item, value and detail. Panels: kpi, alerts, top_airlines,
    busiest_hubs, top_countries, anomalies, map (each point of each layer), flights
    (each row of the listing) and activity_trend (airborne per snapshot). Points and
    listed flights are JSON objects in detail. ``current`` is the stored mart, read once
    per panel.
    """
    from contrail.plans.metrics import activity_trend, latest_kpis

    def rows(df, panel, item, value, detail=None, rank=None):
        return df.select(F.lit(panel).alias("panel"),
                         (rank if rank is not None else F.lit(None)).cast("int").alias("rank"),
                         item.cast("string").alias("item"), value.cast("double").alias("value"),
                         (detail if detail is not None else F.lit(None)).cast("string").alias("detail"))

    kpis = latest_kpis(history)
    kpi_items = F.inline(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("v"))
                                   for c in kpis.columns]))
    parts = [rows(kpis.select(kpi_items), "kpi", F.col("k"), F.col("v"))]
    alerts = active_alerts(current)
    parts.append(rows(alerts, "alerts", F.col("ident"), F.col("nearest_airport_km"),
                      F.concat_ws(" | ", "alert", "operator", "nearest_airport")))
    for panel, df, key in (("top_airlines", top_airlines(current), "airline"),
                           ("busiest_hubs", busiest_hubs(current), "nearest_airport"),
                           ("top_countries", top_countries(current), "origin_country")):
        ranked = df.withColumn("_rank", F.row_number().over(
            Window.orderBy(F.col("aircraft").desc(), F.col(key))))
        parts.append(rows(ranked, panel, F.col(key), F.col("aircraft"), rank=F.col("_rank")))
    counts = anomaly_counts(current)
    parts.append(rows(counts, "anomalies", F.col("rule"), F.col("aircraft")))
    whole = lambda df: F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    points, listing = map_points(current).drop("icao24"), flight_listing(current)
    parts.append(rows(points, "map", F.col("layer"), F.lit(None), whole(points.drop("layer"))))
    parts.append(rows(listing, "flights", F.col(listing.columns[0]), F.lit(None), whole(listing)))
    trend = activity_trend(history)
    parts.append(rows(trend, "activity_trend", F.date_format("snapshot_ts", "yyyy-MM-dd HH:mm:ss"),
                      F.col("airborne"), F.col("avg_altitude_ft")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
