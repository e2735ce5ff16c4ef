"""Column profiling for raw and cleaned flights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import cells
from skyledger.functions.arithmetic import percent
from skyledger.functions.clock import flight_year
from skyledger.functions.outcomes import arrived_late, was_cancelled, was_diverted
from skyledger.schema import (
    CAUSE_COLUMNS,
    CAUSES,
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
    ROUTE_GROUP_KEY,
)

# Maps each route size band to its minimum flight count.
SIZE_BANDS = {"1-9": 1, "10-49": 10, "50-99": 50, "100+": 100}

_MISSING_VALUE_TYPES = ("null_cells", "nan_cells", "other_nan_cells", "blank_cells")


def missing_value_profile(records: DataFrame) -> DataFrame:
    """Count the nulls, `NaN` markers, other NaN spellings, blanks and populated cells in each bronze column.

    Exports use `NaN` for measures that do not apply to a cancelled flight, and a single one would turn
    an average into NaN. `nan_on_cancelled` counts the markers that occur on cancelled flights.
    """
    cancelled_if_nan = F.when(F.col("cell") == "NaN", F.col("cancelled")).alias(
        "cancelled"
    )
    cell_counts_df = (
        records.select(
            "cancelled", F.posexplode(F.array(*RAW_COLUMNS)).alias("place", "cell")
        )
        .groupBy(
            "place", _classify_missing_value("cell").alias("kind"), cancelled_if_nan
        )
        .agg(F.count("*").alias("cells"))
    )
    all_columns_df = records.sparkSession.range(len(RAW_COLUMNS)).selectExpr(
        "id AS place", "0L AS cells"
    )

    def count_cells_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("cells")).otherwise(0))

    missing_type = F.col("kind")
    return (
        cell_counts_df.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy(F.lit(list(RAW_COLUMNS))[F.col("place")].alias("column_name"))
        .agg(
            F.sum("cells").alias("total_rows"),
            *[
                count_cells_if(missing_type == index).alias(name)
                for index, name in enumerate(_MISSING_VALUE_TYPES)
            ],
            count_cells_if(missing_type.isNull()).alias("value_cells"),
            count_cells_if(cells.typed_or_null("cancelled") == 1).alias(
                "nan_on_cancelled"
            ),
        )
    )


def measure_profile(flights: DataFrame) -> DataFrame:
    """Compute yearly counts, min, max, mean and standard deviation for each numeric silver column."""
    value = F.col("value")
    return (
        flights.unpivot([flight_year()], list(NUMERIC_COLUMNS), "column_name", "value")
        .groupBy("flight_year", "column_name")
        .agg(
            (F.count("*") - F.count(value)).alias("null_count"),
            F.count(value).alias("value_count"),
            F.count_distinct(value).alias("distinct_values"),
            F.count_if(value < 0).alias("negative_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("stddev_value"),
        )
    )


def delay_cause_coverage(flights: DataFrame) -> DataFrame:
    """Count the flights with each delay cause recorded, per airline and flight status.

    A null cause is expected for an on-time or cancelled flight. On a late flight it is missing data,
    so the cause averages in gold are based on fewer flights than they appear to be.
    """
    status = (
        F.when(was_cancelled(), "cancelled")
        .when(was_diverted(), "diverted")
        .when(F.isnull("arr_delay"), "unknown")
        .when(arrived_late(), "late")
        .otherwise("on_time")
    )
    cause_count = sum(F.isnotnull(name).cast("int") for name in CAUSE_COLUMNS)
    return flights.groupBy("airline_code", status.alias("status")).agg(
        F.count("*").alias("flights"),
        *[
            F.count(column).alias(f"with_{cause}")
            for cause, column in zip(CAUSES, CAUSE_COLUMNS)
        ],
        F.count_if(cause_count == 0).alias("none_recorded"),
        F.count_if(cause_count == len(CAUSES)).alias("all_recorded"),
        percent(F.count_if(cause_count > 0), F.count("*")).alias("recorded_pct"),
    )


def route_sample_size_bands(flights: DataFrame) -> DataFrame:
    """Summarize route groups by size band to show how much more mean delays vary on low-volume routes."""
    route_groups_df = (
        flights.groupBy(*ROUTE_GROUP_KEY)
        .agg(F.count("*").alias("size"), F.avg("arr_delay").alias("mean_delay"))
        .select(size_band("size"), "size", "mean_delay")
    )
    all_bands_df = flights.sparkSession.tvf.explode(F.lit(list(SIZE_BANDS))).toDF(
        "size_band"
    )
    return (
        route_groups_df.unionByName(all_bands_df, allowMissingColumns=True)
        .groupBy("size_band")
        .agg(
            F.count("size").alias("route_groups"),
            F.coalesce(F.sum("size"), F.lit(0)).alias("flights"),
            (F.count("size") - F.count("mean_delay")).alias("groups_without_delay"),
            F.min("mean_delay").alias("lowest_avg_delay"),
            F.max("mean_delay").alias("highest_avg_delay"),
            F.stddev_samp("mean_delay").alias("stddev_avg_delay"),
        )
    )


def size_band(flights: str) -> Column:
    """Return the size band label for the flight count in the given column."""
    bands = [
        F.when(F.col(flights) >= lower_bound, name)
        for name, lower_bound in reversed(SIZE_BANDS.items())
    ]
    return F.coalesce(*bands).alias("size_band")


def _classify_missing_value(col_name: str) -> Column:
    """Return the index in `_MISSING_VALUE_TYPES`, or null if populated. Cheap checks skip the regex for most cells."""
    return F.expr(f"""CASE WHEN {col_name} IS NULL THEN 0
                 WHEN {col_name} = 'NaN' THEN 1
                 WHEN (startswith({col_name}, 'n') OR startswith({col_name}, 'N') OR startswith({col_name}, ' '))
                      AND {col_name} RLIKE r'\\A *{cells.NAN_PATTERN} *\\z' THEN 2
                 WHEN trim({col_name}) = '' THEN 3 END""")
