"""Builders of small event and report tables for unit tests."""

from __future__ import annotations

import datetime as dt

from gamepulse.schemas import EVENT_SCHEMA, INSTALL_REPORT_SCHEMA

DAY_US = 86_400_000_000


def day_ts(day: str, seconds: int = 3600) -> int:
    """Microseconds at ``seconds`` past UTC midnight of an ISO day."""
    d = dt.date.fromisoformat(day)
    return (d - dt.date(1970, 1, 1)).days * DAY_US + seconds * 1_000_000


def value(v):
    """A parameter value struct with the slot chosen by the Python type."""
    if isinstance(v, dict):
        return {"string_value": None, "int_value": None, "float_value": None, "double_value": None, **v}
    if isinstance(v, bool) or v is None:
        return {"string_value": None, "int_value": None, "float_value": None, "double_value": None}
    if isinstance(v, int):
        return {"string_value": None, "int_value": v, "float_value": None, "double_value": None}
    if isinstance(v, float):
        return {"string_value": None, "int_value": None, "float_value": None, "double_value": v}
    return {"string_value": str(v), "int_value": None, "float_value": None, "double_value": None}


def params(*pairs):
    return [{"key": k, "value": value(v)} for k, v in pairs]


def event(name, user, day, seconds=3600, params_=(), props=(), usd=None, version="20", country="Chile", ts=None):
    return {
        "event_date": day.replace("-", ""),
        "event_timestamp": ts if ts is not None else day_ts(day, seconds),
        "event_name": name,
        "user_pseudo_id": user,
        "event_previous_timestamp": None,
        "event_value_in_usd": usd,
        "event_bundle_sequence_id": 1,
        "event_server_timestamp_offset": 0,
        "app_info": {"id": "app", "version": version, "install_source": "store"},
        "geo": {"continent": "Americas", "country": country},
        "device": {"category": "mobile", "operating_system": "Android", "language": "en"},
        "platform": "ANDROID",
        "event_params": params(*params_),
        "user_properties": params(*props),
    }


def events_df(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def report_df(spark, rows):
    """Rows of ``(row_no, appsflyer_id, install_time, media_source, campaign)``."""
    full = [(r[0], r[1], r[2], "", "", r[3], r[4], "", "android", "20") for r in rows]
    return spark.createDataFrame(full, INSTALL_REPORT_SCHEMA)
