"""Declared schemas of the inputs and of the tables the jobs publish."""

from pyspark.sql import types as T

# The tagged union every parameter value carries; normally one slot is set.
PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("float_value", T.DoubleType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)

PARAM_LIST = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)])
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("event_previous_timestamp", T.LongType()),
        T.StructField("event_value_in_usd", T.DoubleType()),
        T.StructField("event_bundle_sequence_id", T.LongType()),
        T.StructField("event_server_timestamp_offset", T.LongType()),
        T.StructField(
            "app_info",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("version", T.StringType()),
                    T.StructField("install_source", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "geo",
            T.StructType(
                [T.StructField("continent", T.StringType()), T.StructField("country", T.StringType())]
            ),
        ),
        T.StructField(
            "device",
            T.StructType(
                [
                    T.StructField("category", T.StringType()),
                    T.StructField("operating_system", T.StringType()),
                    T.StructField("language", T.StringType()),
                ]
            ),
        ),
        T.StructField("platform", T.StringType()),
        T.StructField("event_params", PARAM_LIST),
        T.StructField("user_properties", PARAM_LIST),
    ]
)

# The landed event table: the export's columns plus its day partition.
INGESTED_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, T.StructField("event_day", T.DateType())])

# Install reports are text as delivered; only the line number is numeric.
INSTALL_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("appsflyer_id", T.StringType()),
        T.StructField("install_time", T.StringType()),
        T.StructField("attributed_touch_time", T.StringType()),
        T.StructField("attributed_touch_type", T.StringType()),
        T.StructField("media_source", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("app_version", T.StringType()),
    ]
)

INSTALLS_SCHEMA = T.StructType(
    [
        T.StructField("af_id", T.StringType()),
        T.StructField("install_date", T.DateType()),
        T.StructField("campaign", T.StringType()),
    ]
)

# Column names that identify a person or device and must never be published.
IDENTIFIER_COLUMNS = ("af_id", "appsflyer_id", "user_id", "user_pseudo_id", "churned", "online_time")
