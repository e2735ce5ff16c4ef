"""Column lists and declared schemas of the flight tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Delay causes reported by carriers, in tie-breaking order.
CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")
CAUSE_COLUMNS = tuple(f"delay_due_{cause}" for cause in CAUSES)

# Maps each cancellation code to its reason.
CANCELLATION_REASONS = {"A": "carrier", "B": "weather", "C": "nas", "D": "security"}

# Columns of a raw record, in file order.
RAW_COLUMNS = (
    "fl_date",
    "airline",
    "airline_dot",
    "airline_code",
    "dot_code",
    "fl_number",
    "origin",
    "origin_city",
    "dest",
    "dest_city",
    "crs_dep_time",
    "dep_time",
    "dep_delay",
    "taxi_out",
    "wheels_off",
    "wheels_on",
    "taxi_in",
    "crs_arr_time",
    "arr_time",
    "arr_delay",
    "cancelled",
    "cancellation_code",
    "diverted",
    "crs_elapsed_time",
    "elapsed_time",
    "air_time",
    "distance",
    *CAUSE_COLUMNS,
)

# Column names and types of a clean flight, in table order.
FLIGHT_TYPES = {
    "fl_date": "date",
    "airline": "string",
    "airline_code": "string",
    "fl_number": "int",
    "origin": "string",
    "origin_city": "string",
    "dest": "string",
    "dest_city": "string",
    "crs_dep_time": "int",
    "dep_time": "double",
    "dep_delay": "double",
    "crs_arr_time": "int",
    "arr_time": "double",
    "arr_delay": "double",
    "distance": "double",
    "crs_elapsed_time": "double",
    "elapsed_time": "double",
    "air_time": "double",
    **dict.fromkeys(CAUSE_COLUMNS, "double"),
    "cancelled": "double",
    "cancellation_code": "string",
    "diverted": "double",
}
FLIGHT_COLUMNS = tuple(FLIGHT_TYPES)

# Target types of all raw columns that get parsed, including the taxi times that silver drops.
COLUMN_TYPES = {**FLIGHT_TYPES, "taxi_out": "double", "taxi_in": "double"}

NUMERIC_COLUMNS = tuple(
    name for name in RAW_COLUMNS if FLIGHT_TYPES.get(name) in ("int", "double")
)

REQUIRED_COLUMNS = ("fl_date", "airline", "origin", "dest")
FLIGHT_KEY = ("fl_date", "airline_code", "fl_number", "origin", "dest")
ROUTE_KEY = ("origin", "dest")
AIRLINE_ROUTE_KEY = ("airline_code", *ROUTE_KEY)
ROUTE_GROUP_KEY = (
    "airline",
    "airline_code",
    "origin",
    "origin_city",
    "dest",
    "dest_city",
)


def string_schema(names: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in names])


RAW_SCHEMA = string_schema(RAW_COLUMNS)

_CHANGE_FIELDS = [
    StructField("change_id", LongType()),
    StructField("issued_at", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("withdrawn", BooleanType()),
]
CHANGE_COLUMNS = tuple(field.name for field in _CHANGE_FIELDS)
CHANGE_SCHEMA = StructType([*_CHANGE_FIELDS, *RAW_SCHEMA.fields])

CSV_LINE_SCHEMA = (
    string_schema(["file_name"])
    .add("line_no", LongType())
    .add("line_text", StringType())
)
AIRPORT_SCHEMA = string_schema(
    ["airport_code", "airport_name", "city", "state_code"]
).add("utc_offset_min", IntegerType())
CARRIER_SCHEMA = string_schema(["airline_code", "airline", "dot_code"])


def require_raw_columns(records: DataFrame) -> None:
    """Raise `ValueError` if any raw column is missing from `records` or is not a string column."""
    dtypes = dict(records.dtypes)
    invalid_columns = [name for name in RAW_COLUMNS if dtypes.get(name) != "string"]
    if invalid_columns:
        raise ValueError(
            f"bronze columns are missing or not text: {', '.join(invalid_columns)}"
        )
