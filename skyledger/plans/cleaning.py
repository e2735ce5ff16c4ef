"""Validate, cast and deduplicate raw flight records.

A record is valid if it has an airline, origin and destination, a valid yyyy-mm-dd date and no
invalid number in any retained column. String columns are never modified.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import cells
from skyledger.operators.copies import COPIES, tasks_for, thinned
from skyledger.schema import (
    CAUSE_COLUMNS,
    FLIGHT_TYPES,
    NUMERIC_COLUMNS,
    REQUIRED_COLUMNS,
)
from skyledger.sources.dataset import read_table

# Compact silver schema used when loading directly from files: 32-bit measures, air time before
# elapsed time, and no scheduled elapsed time.
COMPACT_TYPES = {
    "fl_date": "date",
    "airline": "string",
    "airline_code": "string",
    "fl_number": "int",
    **dict.fromkeys(["origin", "origin_city", "dest", "dest_city"], "string"),
    "crs_dep_time": "int",
    **dict.fromkeys(["dep_time", "dep_delay"], "float"),
    "crs_arr_time": "int",
    **dict.fromkeys(
        [
            "arr_time",
            "arr_delay",
            "distance",
            "air_time",
            "elapsed_time",
            *CAUSE_COLUMNS,
        ],
        "float",
    ),
    "cancelled": "float",
    "cancellation_code": "string",
    "diverted": "float",
}

REJECT_RULES = (
    *(f"null_{name}" for name in REQUIRED_COLUMNS),
    "date_shape",
    "date_invalid",
    "bad_number",
)


def has_required_fields() -> Column:
    """Check that date, airline, origin and destination are all non-null. Empty strings count as present."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS))


def is_valid_record(column_types: Mapping[str, str] = FLIGHT_TYPES) -> Column:
    """Check that a record is valid for the schema in `column_types`. The result is never null."""
    return (
        has_required_fields()
        & cells.is_valid_date("fl_date")
        & cells.has_no_invalid_numbers(_numeric_columns(column_types))
    )


def cast_columns(column_types: Mapping[str, str] = FLIGHT_TYPES) -> list[Column]:
    """Return cast expressions for `column_types`, for use on validated records."""
    return [
        cells.cast_cell(name, data_type) for name, data_type in column_types.items()
    ]


def parse_valid_flights(
    records: DataFrame,
    keep: Sequence[str] = (),
    column_types: Mapping[str, str] = FLIGHT_TYPES,
) -> DataFrame:
    """Filter to valid records, cast them and append the `keep` columns. Does not deduplicate."""
    return records.where(is_valid_record(column_types)).select(
        *cast_columns(column_types), *keep
    )


def clean_flights(records: DataFrame) -> DataFrame:
    """Parse and deduplicate valid flights. Records differing only in formatting or a dropped column are duplicates."""
    return parse_valid_flights(records).distinct()


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that fail validation, with their original values and the reject reason."""
    return with_reject_reason(records.where(~is_valid_record()))


def with_reject_reason(
    invalid_records: DataFrame, column_types: Mapping[str, str] = FLIGHT_TYPES
) -> DataFrame:
    """Add `reject_rule` and `reject_column` for the first validation rule that each invalid record violates."""
    checks = [
        *((F.isnull(name), f"null_{name}", name) for name in REQUIRED_COLUMNS),
        (~cells.matches_date_format("fl_date"), "date_shape", "fl_date"),
        (~cells.is_valid_date("fl_date"), "date_invalid", "fl_date"),
        *(
            (cells.is_invalid_number(name), "bad_number", name)
            for name in _numeric_columns(column_types)
        ),
    ]
    conditions, rules, columns = zip(*checks)
    first_violation = F.coalesce(
        *[F.when(is_violated, index) for index, is_violated in enumerate(conditions)]
    )
    rule_index = F.col("_fault")
    return (
        invalid_records.withColumn("_fault", first_violation)
        .withColumns(
            {
                "reject_rule": F.lit(list(rules))[rule_index],
                "reject_column": F.lit(list(columns))[rule_index],
            }
        )
        .drop("_fault")
    )


def read_clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the `flights_raw` table in `data_dir`."""
    return clean_flights(read_table(spark, data_dir, "flights_raw"))


def read_clean_flights_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as `read_clean_flights` without spilling, for jobs that need disk space in later stages."""
    records = read_table(spark, data_dir, "flights_raw")
    flights = (
        thinned(parse_valid_flights(records))
        .drop(COPIES)
        .withColumn("share", F.hash(*FLIGHT_TYPES))
    )
    return flights.repartition(tasks_for(records), "share").distinct().drop("share")


def _numeric_columns(column_types: Mapping[str, str]) -> list[str]:
    return [name for name in NUMERIC_COLUMNS if name in column_types]
