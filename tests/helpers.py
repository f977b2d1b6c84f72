"""Builders of small topic records for tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from ridestream.functions.schemas import TOPIC_RECORD_SCHEMA

T0 = dt.datetime(2026, 3, 3, 12, 0, 0)


def record(value, partition=0, offset=0, seconds=0.0, topic="topic.geolocation", key=None):
    """One broker record; ``value`` may be a dict (JSON-encoded), text, bytes or None."""
    if isinstance(value, dict):
        payload = json.dumps(value).encode("utf-8")
    elif isinstance(value, str):
        payload = value.encode("utf-8")
    else:
        payload = value
    key_bytes = key.encode("utf-8") if isinstance(key, str) else key
    return (key_bytes, payload, topic, partition, offset, T0 + dt.timedelta(seconds=seconds), 0)


def records_df(spark, rows):
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def gps(event_id, ts, trip="trip-1", driver="driver_1", lat=4.6, lon=-74.1, status="PROGRESS", user="user_1", **extra):
    doc = {
        "event_id": event_id,
        "timestamp_utc": ts,
        "trip_id": trip,
        "user_id": user,
        "driver_id": driver,
        "lat": lat,
        "lon": lon,
        "status": status,
        "schema_version": "1.0",
    }
    doc.update(extra)
    return doc


def lifecycle(event_id, event_type, ts, trip="trip-1", driver=None, price=10.0, city="Port Élan", ride_type="ECONOMY",
              user="user_1", currency="EUR", status="SEARCHING", destination=True):
    place = {"lat": 4.6, "lon": -74.1, "city": city, "country": "Kestania"}
    return {
        "event_id": event_id,
        "event_type": event_type,
        "timestamp_utc": ts,
        "trip_id": trip,
        "user_id": user,
        "driver_id": driver,
        "ride_type": ride_type,
        "status": status,
        "origin": place,
        "destination": {"lat": 4.7, "lon": -74.0, "city": city, "country": "Kestania"} if destination else None,
        "estimated_price": price,
        "currency": currency,
        "schema_version": "1.0",
    }
