"""Decoding landed feed documents into typed position rows.

A landed document is one JSON object ``{"time": <epoch s>, "states": [[...], ...]}``
whose states are positional, mixed-type arrays. Each state becomes a VARIANT of its
own, so a document may be far larger than one VARIANT can hold; every slot is read with
``get`` (null when out of range) and converted by the type of the value it actually
holds, so short arrays, numbers written as strings, padded strings and junk never
raise. All of it is built-in expressions: no Python runs per row.

Slots: 0 icao24, 1 callsign, 2 origin_country, 3 time_position, 4 last_contact,
5 longitude, 6 latitude, 7 baro_altitude, 8 on_ground, 9 velocity, 10 true_track,
11 vertical_rate, 14 squawk; the others are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.text import strip_to_null
from contrail.operators.dedup import first_per_key as _first_per_key
from contrail.schemas import DECODED_NAMES, POSITION_NAMES

# (slot, column, kind) of the decoded fields, in output order.
SLOTS = [
    (0, "icao24", "string"), (1, "callsign", "string"), (2, "origin_country", "string"),
    (3, "time_position", "long"), (4, "last_contact", "long"), (5, "longitude", "double"),
    (6, "latitude", "double"), (7, "baro_altitude", "double"), (8, "on_ground", "bool"),
    (9, "velocity", "double"), (10, "true_track", "double"), (11, "vertical_rate", "double"),
    (14, "squawk", "string"),
]
SLOT_OF = {name: slot for slot, name, _ in SLOTS}

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_FLOAT_TYPES = ["DOUBLE", "FLOAT"]
# Whole numbers of up to 18 digits are integers unless they were written with a fraction.
_WHOLE_FRACTION = r"^DECIMAL\((\d|1[0-8]),0\)$"
_DIGITS = r"^\s*[+-]?[0-9]+\s*$"
_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_decimal(t: Column) -> Column:
    return t.startswith("DECIMAL")


def _is_numeric(t: Column) -> Column:
    return t.isin(_INTEGER_TYPES + _FLOAT_TYPES) | _is_decimal(t)


def _present(v: Column) -> Column:
    return v.isNotNull() & ~F.is_variant_null(v)


def decode_string(v: Column) -> Column:
    """Value as text (numbers as written), trimmed of any white space; blank is null.

    VARIANT drops a fraction of zero: 7700.0 is a decimal without fraction digits, while
    7700 is an integer. The fraction is put back.
    """
    text = F.try_variant_get(v, "$", "string")
    text = F.when(_vtype(v).rlike(_WHOLE_FRACTION), F.concat(text, F.lit(".0"))).otherwise(text)
    return F.when(_present(v), strip_to_null(text))


def decode_long(v: Column) -> Column:
    """Integers as is, fractions truncated toward zero, digit strings parsed, else null."""
    t = _vtype(v)
    s = F.try_variant_get(v, "$", "string")
    return (F.when(~_present(v), F.lit(None).cast("long"))
            .when(t.isin(_INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))
            .when(t.isin(_FLOAT_TYPES) | _is_decimal(t), F.try_variant_get(v, "$", "double").try_cast("long"))
            .when((t == "STRING") & s.rlike(_DIGITS), F.trim(s).try_cast("long")))


def decode_double(v: Column) -> Column:
    """Numbers or numeric strings; NaN, infinities and other text give null."""
    t = _vtype(v)
    s = F.try_variant_get(v, "$", "string")
    d = (F.when(~_present(v), F.lit(None).cast("double"))
         .when(_is_numeric(t), F.try_variant_get(v, "$", "double"))
         .when((t == "STRING") & s.rlike(_NUMBER), F.trim(s).try_cast("double")))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def decode_truthy(v: Column) -> Column:
    """Truthiness: false, numeric zero and the empty string are false; any other value true."""
    t = _vtype(v)
    return (F.when(~_present(v), F.lit(None).cast("boolean"))
            .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
            .when(_is_numeric(t), F.try_variant_get(v, "$", "double") != F.lit(0.0))
            .when(t == "STRING", F.try_variant_get(v, "$", "string") != F.lit(""))
            .otherwise(F.lit(True)))


_DECODERS = {"string": decode_string, "long": decode_long, "double": decode_double,
             "bool": decode_truthy}


def state_slots(state: Column) -> Column:
    """The state element as an array of variants (null when it is not an array)."""
    return F.try_variant_get(state, "$", "array<variant>")


def decode_slot(state_array: Column, name: str) -> Column:
    kind = {n: k for _, n, k in SLOTS}[name]
    return _DECODERS[kind](F.get(state_array, SLOT_OF[name]))


def decoded_columns(state_array: Column) -> list[Column]:
    return [decode_slot(state_array, name).alias(name) for _, name, _ in SLOTS]


# Parsed documents stand between brackets, followed by an empty one. If text follows a
# document, the brackets no longer hold exactly these two.
_PARSED = "array<struct<time: variant, states: array<variant>>>"


def parse_documents(docs: DataFrame) -> DataFrame:
    """One row per landed document with its parse status, snapshot time and states.

    status is ``invalid_json``, ``missing_time`` (absent, null or not an integer that a long
    can hold), ``no_states`` (null, absent, empty or not an array) or ``ok``. The last of
    repeated keys counts.
    """
    closed = F.concat(F.lit("["), F.col("body"), F.lit(",{}]"))
    other_json = F.size(F.try_variant_get(F.try_parse_json(closed), "$", "array<variant>")) == 2
    parsed = docs.select("file_name", "landed_at", "body", F.from_json(closed, _PARSED, {"allowSingleQuotes": "false"}).alias("_docs"))
    time_v, states = F.get("_docs", F.lit(0)).time, F.get("_docs", F.lit(0)).states
    alone = F.size("_docs") == 2
    integral = alone & _present(time_v) & _vtype(time_v).isin(_INTEGER_TYPES)
    integral = F.coalesce(integral, F.lit(False))
    status = (F.when(integral & (F.size(states) > 0), F.lit("ok"))
              .when(integral, F.lit("no_states"))
              .when(alone, F.lit("missing_time"))
              .when(F.col("_docs").isNull() & other_json, F.lit("missing_time"))
              .otherwise(F.lit("invalid_json")))
    return parsed.select(
        "file_name", "landed_at", status.alias("status"),
        F.when(integral, F.try_variant_get(time_v, "$", "bigint")).alias("batch_time"),
        F.when(integral, states).alias("states"))


def accepted_states(docs: DataFrame) -> DataFrame:
    """One row per state element of accepted documents: (file_name, landed_at, batch_time, pos, state).

    ``states`` is null for rejected documents, so exploding it drops them without a
    filter (a filter would be pushed below the parse and parse every body twice).
    """
    parsed = parse_documents(docs)
    return parsed.select("file_name", "landed_at", "batch_time",
                         F.posexplode("states").alias("pos", "state"))


def snapshot_scan(docs: DataFrame) -> DataFrame:
    """One row per state element, the element as compact JSON text (null for a JSON null)."""
    s = accepted_states(docs)
    text = F.when(F.is_variant_null(F.col("state")), F.lit(None).cast("string")).otherwise(
        F.to_json(F.col("state")))
    return s.select("file_name", "batch_time", F.col("pos").cast("int").alias("pos"), text.alias("state"))


def _decode(states: DataFrame, extra: list[str]) -> DataFrame:
    arr = state_slots(F.col("state"))
    return states.where(~F.is_variant_null(F.col("state")) & arr.isNotNull()).select(
        "file_name", F.col("pos").cast("int").alias("pos"), "batch_time", *extra,
        *decoded_columns(arr))


def decode_all(docs: DataFrame) -> DataFrame:
    """Every state element of accepted documents, decoded, with ``is_state`` false for
    elements that are JSON null or not arrays. Loads materialize this once and derive
    the offered rows and the state-level rejects from it."""
    arr = state_slots(F.col("state"))
    is_state = ~F.is_variant_null(F.col("state")) & arr.isNotNull()
    return accepted_states(docs).select(
        "file_name", F.col("pos").cast("int").alias("pos"), "batch_time", "landed_at",
        is_state.alias("is_state"), *decoded_columns(arr))


def offered_from(decoded: DataFrame) -> DataFrame:
    """Rows of ``decode_all`` with a state, a key and both coordinates."""
    return decoded.where(F.col("is_state") & F.col("icao24").isNotNull() & F.col("latitude").isNotNull()
                         & F.col("longitude").isNotNull()).drop("is_state")


def state_rejects(decoded: DataFrame) -> DataFrame:
    """State-level rejects of ``decode_all``: null or non-array elements, then missing keys."""
    reason = (F.when(~F.col("is_state"), F.lit("null_state"))
              .when(F.col("icao24").isNull(), F.lit("missing_icao24")))
    return decoded.select("file_name", "pos", reason.alias("reason")).where(F.col("reason").isNotNull())


def document_rejects(docs: DataFrame) -> DataFrame:
    """Documents that are not JSON or lack an integer time (pos null)."""
    return parse_documents(docs).where(F.col("status").isin("invalid_json", "missing_time")).select(
        "file_name", F.lit(None).cast("int").alias("pos"), F.col("status").alias("reason"))


def state_decode(docs: DataFrame) -> DataFrame:
    """Thirteen typed columns per non-null state element of accepted documents."""
    return _decode(accepted_states(docs), [])


def position_filter(decoded: DataFrame) -> DataFrame:
    """Rows with both coordinates; zero is valid and there is no range check."""
    return decoded.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def offered_rows(docs: DataFrame) -> DataFrame:
    """Decoded rows with a key and a position, with ``landed_at`` kept for ordering."""
    decoded = _decode(accepted_states(docs), ["landed_at"])
    return position_filter(decoded).where(F.col("icao24").isNotNull())


def first_delivered(offered: DataFrame) -> DataFrame:
    """One row per (icao24, batch_time): earliest landed, then file name, then position."""
    return _first_per_key(offered, ["icao24", "batch_time"],
                          [F.col("landed_at"), F.col("file_name"), F.col("pos")])


def first_per_key(docs: DataFrame) -> DataFrame:
    return first_delivered(offered_rows(docs)).select(*DECODED_NAMES)


def delivery_conflicts(docs: DataFrame, history: DataFrame) -> DataFrame:
    """Offered rows that lose to the row history keeps for their key, though their values differ.

    The kept row is the stored one, else the first delivered."""
    keys, values = ["icao24", "batch_time"], [c for c in POSITION_NAMES if c not in ("icao24", "batch_time")]
    offered = offered_rows(docs)
    row = F.struct(*values)
    first = first_delivered(offered).select(*keys, row.alias("first"), F.struct("file_name", "pos").alias("winner"))
    stored = history.join(first.select(*keys), keys, "left_semi").select(*keys, row.alias("kept"))
    kept = first.join(stored, keys, "left")
    rows = offered.join(kept, keys).withColumn("stored", F.col("kept").isNotNull())
    rows = rows.where(F.col("stored") | (F.struct("file_name", "pos") != F.col("winner")))
    best = F.coalesce("kept", "first")
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(best[c]), F.lit(c)) for c in values]))
    return rows.select("file_name", "pos", *keys, "stored", changed.alias("changed")).where(F.size("changed") > 0)


def decode_quarantine(docs: DataFrame) -> DataFrame:
    """Every rejected document (pos null) or state, with the reason."""
    return document_rejects(docs).unionByName(state_rejects(decode_all(docs)))


def landing_inventory(docs: DataFrame) -> DataFrame:
    """Per landed file: status, snapshot time, and counts of states, usable rows and duplicates.

    Counted per document with array functions over its states, so the job is a
    single map over the documents with no shuffle.
    """
    parsed = parse_documents(docs)
    ok = F.col("status") == "ok"

    def usable_key(e):
        arr = state_slots(e)
        icao = decode_slot(arr, "icao24")
        good = icao.isNotNull() & decode_slot(arr, "latitude").isNotNull() & \
            decode_slot(arr, "longitude").isNotNull()
        return F.when(good, icao)

    keys = F.array_compact(F.transform(F.col("states"), usable_key))
    zero = F.lit(0).cast("long")
    return parsed.select(
        "file_name", "landed_at", "status",
        F.when(F.col("status").isin("ok", "no_states"), F.col("batch_time")).alias("batch_time"),
        F.when(ok, F.size("states").cast("long")).otherwise(zero).alias("states"),
        F.when(ok, F.size(keys).cast("long")).otherwise(zero).alias("usable"),
        F.when(ok, (F.size(keys) - F.size(F.array_distinct(keys))).cast("long"))
        .otherwise(zero).alias("duplicate_keys"))
