"""Plain-Python statements of the decoding and loading rules, for checking the jobs."""

from __future__ import annotations

import json
import math
import re

import pyarrow.parquet as pq

STRING, LONG, DOUBLE, BOOL = "s", "l", "d", "b"
SLOTS = [(0, "icao24", STRING), (1, "callsign", STRING), (2, "origin_country", STRING),
         (3, "time_position", LONG), (4, "last_contact", LONG), (5, "longitude", DOUBLE),
         (6, "latitude", DOUBLE), (7, "baro_altitude", DOUBLE), (8, "on_ground", BOOL),
         (9, "velocity", DOUBLE), (10, "true_track", DOUBLE), (11, "vertical_rate", DOUBLE),
         (14, "squawk", STRING)]
_DIGITS = re.compile(r"^\s*[+-]?[0-9]+\s*$")
_NUMBER = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def _string(v):
    if v is None:
        return None
    text = v if isinstance(v, str) else json.dumps(v)
    text = text.strip()
    return text or None


def _long(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if math.isfinite(v) else None
    if isinstance(v, str) and _DIGITS.match(v):
        return int(v.strip())
    return None


def _double(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        f = float(v)
    elif isinstance(v, str) and _NUMBER.match(v):
        f = float(v.strip())
    else:
        return None
    return f if math.isfinite(f) else None


def _bool(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return v != 0
    if isinstance(v, str):
        return v != ""
    return True


DECODE = {STRING: _string, LONG: _long, DOUBLE: _double, BOOL: _bool}


def parse(body):
    """(status, time, states) of one landed document."""
    try:
        doc = json.loads(body, parse_float=float)
    except ValueError:
        return "invalid_json", None, None
    t = doc.get("time") if isinstance(doc, dict) else None
    if not isinstance(t, int) or isinstance(t, bool):
        return "missing_time", None, None
    states = doc.get("states")
    if not isinstance(states, list) or not states:
        return "no_states", t, None
    return "ok", t, states


def decode_state(state):
    return {name: DECODE[kind](state[slot] if slot < len(state) else None) for slot, name, kind in SLOTS}


def docs(folder):
    return pq.read_table(f"{folder}/snapshot_docs.parquet").to_pylist()


def decoded_rows(folder):
    """Every non-null array state of accepted documents, decoded, with its document."""
    out = []
    for d in docs(folder):
        status, t, states = parse(d["body"])
        if status != "ok":
            continue
        for pos, s in enumerate(states):
            if isinstance(s, list):
                row = {"file_name": d["file_name"], "pos": pos, "batch_time": t, "landed_at": d["landed_at"]}
                row.update(decode_state(s))
                out.append(row)
    return out


def offered(folder):
    return [r for r in decoded_rows(folder)
            if r["icao24"] is not None and r["latitude"] is not None and r["longitude"] is not None]


def winners(folder):
    best = {}
    for r in offered(folder):
        k = (r["icao24"], r["batch_time"])
        order = (r["landed_at"], r["file_name"], r["pos"])
        if k not in best or order < best[k][0]:
            best[k] = (order, r)
    return {k: v[1] for k, v in best.items()}


def stored_keys(folder):
    t = pq.read_table(f"{folder}/state_vectors.parquet", columns=["icao24", "batch_time"]).to_pylist()
    return {(r["icao24"], r["batch_time"]) for r in t}
