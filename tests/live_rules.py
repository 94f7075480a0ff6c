"""A plain-Python statement of the live-feed rules, used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import re

KEYS = ["temperatura", "radiacion", "humedad_relativa", "precipitacion", "velocidad_viento",
        "mojadura", "direccion_viento", "indice_calor"]
NUMBER = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
FECHA = re.compile(r"^(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2})$")
UTC = dt.timezone.utc


def _time(fecha, received_at):
    if not isinstance(fecha, str):
        return None
    m = FECHA.match(fecha)
    if not m:
        return None
    d, mo, h, mi = map(int, m.groups())
    rec = received_at.astimezone(UTC)

    def at(year):
        try:
            return dt.datetime(year, mo, d, h, mi, tzinfo=UTC)
        except ValueError:
            return None
    t = at(rec.year)
    if t is None:
        return None
    if t > rec:
        t = at(rec.year - 1)
    return t


def _value(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUMBER.match(v):
        return float(v)
    return None


def parse(row):
    body = row["body"]
    if body is None:
        return "empty", None, None
    try:
        obj = json.loads(body)
    except ValueError:
        return "unparseable", None, None
    lect = obj.get("lecturas") if isinstance(obj, dict) else None
    if not isinstance(lect, dict) or not lect:
        return "empty", None, None
    t = _time(obj.get("fecha"), row["received_at"])
    if t is None:
        return "bad_time", None, None
    values = [0.0 if k not in lect else _value(lect[k]) for k in KEYS]
    if any(v is None for v in values):
        return "bad_reading", t, None
    return "ok", t, values


def run(messages, station_ids, register_keys):
    """(parsed, passing seqs, appended, refused) for rows of the message table."""
    parsed = [(r, *parse(r)) for r in messages]
    mark = {}
    passing = []
    for r, status, t, values in sorted(parsed, key=lambda x: x[0]["seq"]):
        if status not in ("ok", "bad_reading"):
            continue
        last = mark.get(r["station_id"])
        if last is None or t > last:
            mark[r["station_id"]] = t
            passing.append((r, status, t, values))
    appended, refused = {}, {}
    for r, status, t, values in passing:
        if status == "bad_reading":
            refused[r["seq"]] = "bad_reading"
        elif r["station_id"] not in station_ids:
            refused[r["seq"]] = "unknown_station"
        elif (r["station_id"], t) in register_keys:
            refused[r["seq"]] = "duplicate_key"
        else:
            appended[(r["station_id"], t)] = tuple(values)
    for r, status, _, _ in parsed:
        if status in ("unparseable", "bad_time"):
            refused[r["seq"]] = status
    return parsed, passing, appended, refused
