"""Declared schemas of the stored tables. Tables are always read with these."""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

HISTORY_COLUMNS = [
    ("batch_time", LongType()), ("icao24", StringType()), ("callsign", StringType()),
    ("origin_country", StringType()), ("time_position", LongType()), ("last_contact", LongType()),
    ("longitude", DoubleType()), ("latitude", DoubleType()), ("baro_altitude", DoubleType()),
    ("on_ground", BooleanType()), ("velocity", DoubleType()), ("true_track", DoubleType()),
    ("vertical_rate", DoubleType()), ("squawk", StringType()), ("ingested_at", TimestampType()),
]
HISTORY = StructType([StructField(n, t, True) for n, t in HISTORY_COLUMNS])
HISTORY_NAMES = [n for n, _ in HISTORY_COLUMNS]
# History columns without the storage stamp, as decoded rows carry them.
POSITION_NAMES = HISTORY_NAMES[:-1]

SNAPSHOT_DOCS = StructType([
    StructField("file_name", StringType(), True),
    StructField("landed_at", TimestampType(), True),
    StructField("body", StringType(), True),
])

AIRPORTS = StructType([
    StructField("iata", StringType(), True), StructField("name", StringType(), True),
    StructField("country", StringType(), True), StructField("latitude", DoubleType(), True),
    StructField("longitude", DoubleType(), True),
])

AIRLINES = StructType([
    StructField("icao", StringType(), True), StructField("name", StringType(), True),
])

STAGED = StructType([
    StructField("icao24", StringType()), StructField("callsign", StringType()),
    StructField("origin_country", StringType()), StructField("longitude", DoubleType()),
    StructField("latitude", DoubleType()), StructField("baro_altitude", DoubleType()),
    StructField("altitude_ft", LongType()), StructField("on_ground", BooleanType()),
    StructField("velocity", DoubleType()), StructField("speed_kts", LongType()),
    StructField("vertical_rate", DoubleType()), StructField("vertical_rate_fpm", LongType()),
    StructField("squawk", StringType()), StructField("batch_time", LongType()),
])

FLIGHTS_CURRENT = StructType(STAGED.fields + [
    StructField("airline", StringType()), StructField("alert", StringType()),
    StructField("nearest_airport", StringType()), StructField("nearest_airport_km", LongType()),
])
FLIGHTS_CURRENT_NAMES = [f.name for f in FLIGHTS_CURRENT.fields]

ACTIVITY_METRICS = StructType([
    StructField("batch_time", LongType()), StructField("snapshot_ts", TimestampType()),
    StructField("total_aircraft", LongType()), StructField("airborne", LongType()),
    StructField("on_ground", LongType()), StructField("countries", LongType()),
    StructField("avg_altitude_ft", LongType()), StructField("p95_altitude_ft", LongType()),
    StructField("avg_speed_kts", LongType()), StructField("emergencies", LongType()),
])
ACTIVITY_METRICS_NAMES = [f.name for f in ACTIVITY_METRICS.fields]

DECODED = StructType([
    StructField("file_name", StringType()), StructField("pos", IntegerType()),
    StructField("batch_time", LongType())] + [StructField(n, t) for n, t in HISTORY_COLUMNS[1:-1]])
DECODED_NAMES = [f.name for f in DECODED.fields]

QUARANTINE = StructType([
    StructField("file_name", StringType()), StructField("pos", IntegerType()),
    StructField("reason", StringType()),
])

# Files that loads have finished with: states offered to history, and rows that history took from each.
LOADED_FILES = StructType([
    StructField("file_name", StringType()), StructField("landed_at", TimestampType()),
    StructField("rows_offered", LongType()), StructField("rows_inserted", LongType()),
])
# Arrivals in a landing folder: the name of each file in it, where it came from, and when.
ARRIVALS = StructType([
    StructField("file", StringType()), StructField("file_name", StringType()),
    StructField("landed_at", TimestampType()),
])

LATEST_STATE = StructType([
    StructField("icao24", StringType()), StructField("batch_time", LongType()),
    StructField("callsign", StringType()), StructField("origin_country", StringType()),
    StructField("longitude", DoubleType()), StructField("latitude", DoubleType()),
    StructField("baro_altitude", DoubleType()), StructField("on_ground", BooleanType()),
    StructField("velocity", DoubleType()), StructField("squawk", StringType()),
])

STRING_ARRAY = ArrayType(StringType())

ELT_REPORT = StructType([
    StructField("docs_read", LongType()), StructField("docs_rejected", LongType()),
    StructField("states_seen", LongType()), StructField("rows_offered", LongType()),
    StructField("rows_inserted", LongType()), StructField("newest_batch_time", LongType()),
    StructField("current_aircraft", LongType()),
])

DAILY_REPORT = StructType([
    StructField("landing_day", DateType()), StructField("docs_read", LongType()),
    StructField("rows_inserted", LongType()), StructField("newest_batch_time", LongType()),
    StructField("current_aircraft", LongType()), StructField("metrics_rows", LongType()),
    StructField("metrics_aircraft", LongType()),
])
