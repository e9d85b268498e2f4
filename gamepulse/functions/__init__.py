"""Column builders shared by the reports. All return native Spark Columns."""

from gamepulse.functions.params import (
    param_int,
    param_num,
    param_num_lenient,
    param_str,
    param_value,
    user_property_num,
    user_property_str,
)
from gamepulse.functions.metrics import (
    event_date_as_date,
    event_revenue,
    is_custom_event,
    is_integer_text,
    pct1,
    round_half_up,
    strip_unicode,
    sum_exact,
    wilson_bounds,
)

__all__ = [
    "event_date_as_date",
    "event_revenue",
    "is_custom_event",
    "is_integer_text",
    "param_int",
    "param_num",
    "param_num_lenient",
    "param_str",
    "param_value",
    "pct1",
    "round_half_up",
    "strip_unicode",
    "sum_exact",
    "user_property_num",
    "user_property_str",
    "wilson_bounds",
]
