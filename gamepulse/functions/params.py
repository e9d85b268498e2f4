"""Readers for the repeated key/value parameter lists of an event.

A list holds structs ``(key, value)`` where ``value`` is a tagged union of
string, int, float and double slots. The first entry with the wanted key wins;
later duplicates are ignored. The lookup is ``array_position`` on the key
array followed by ``get`` on the value array: no explode, no shuffle, no
lambda, and it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(list_col: str | Column) -> Column:
    return F.col(list_col) if isinstance(list_col, str) else list_col


def _position(key: str, arr: Column) -> Column:
    """0-based index of the first entry keyed ``key``; -1 when absent."""
    return F.array_position(arr.getField("key"), F.lit(key)).cast("int") - F.lit(1)


def param_value(key: str, list_col: str | Column = "event_params") -> Column:
    """Value struct of the first entry keyed ``key``; null when absent."""
    arr = _as_col(list_col)
    return F.get(arr.getField("value"), _position(key, arr))


def param_slot(key: str, slot: str, list_col: str | Column = "event_params") -> Column:
    """One slot of the first entry keyed ``key``. Reading the slot as its own
    array (``list.value.slot``) lets the Parquet scan read only that leaf."""
    arr = _as_col(list_col)
    return F.get(arr.getField("value").getField(slot), _position(key, arr))


def param_str(key: str, list_col: str | Column = "event_params") -> Column:
    """String slot of the first entry keyed ``key``."""
    return param_slot(key, "string_value", list_col)


def param_int(key: str, list_col: str | Column = "event_params") -> Column:
    """Int slot only; a value held as text or a double reads as null."""
    return param_slot(key, "int_value", list_col)


def param_num(key: str, list_col: str | Column = "event_params") -> Column:
    """First non-null of the double, float and int slots; text is ignored."""
    return F.coalesce(
        param_slot(key, "double_value", list_col),
        param_slot(key, "float_value", list_col),
        param_slot(key, "int_value", list_col).cast("double"),
    )


def param_num_lenient(key: str, list_col: str | Column = "event_params") -> Column:
    """First non-null of the int slot, the double slot and the text parsed as a
    number (unparseable text is null). The float slot is ignored."""
    return F.coalesce(
        param_slot(key, "int_value", list_col).cast("double"),
        param_slot(key, "double_value", list_col),
        param_slot(key, "string_value", list_col).try_cast("double"),
    )


def user_property_str(key: str) -> Column:
    """String slot of a device property such as ``appsflyer_id``."""
    return param_str(key, "user_properties")


def user_property_num(key: str) -> Column:
    """Lenient number of a device property such as ``online_time``."""
    return param_num_lenient(key, "user_properties")
