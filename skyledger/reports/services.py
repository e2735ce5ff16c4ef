"""Report on chronically delayed services, identified by airline, flight number and route."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import flight_month, month_index
from skyledger.functions.outcomes import was_cancelled
from skyledger.operators.runs import summarize_runs
from skyledger.schema import ROUTE_KEY

SERVICE_KEY = ("airline_code", "fl_number", *ROUTE_KEY)


def chronically_late_flights(
    flights: DataFrame, min_flights: int = 10, bad_minutes: int = 30
) -> DataFrame:
    """Find runs of months in which most of a service's flights were cancelled or over `bad_minutes` late."""
    is_late_or_cancelled = (F.col("arr_delay") > bad_minutes) | was_cancelled()
    chronic_months = (
        flights.dropna(subset=["airline_code", "fl_number"])
        .groupBy(*SERVICE_KEY, flight_month())
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_late_or_cancelled).alias("bad_flights"),
        )
        .where(
            (F.col("flights") >= min_flights)
            & (2 * F.col("bad_flights") > F.col("flights"))
        )
    )
    return summarize_runs(
        chronic_months,
        SERVICE_KEY,
        month_index("flight_month"),
        F.min("flight_month").alias("first_month"),
        F.max("flight_month").alias("last_month"),
        F.count("*").cast("int").alias("months"),
        F.sum("flights").alias("flights"),
        F.sum("bad_flights").alias("bad_flights"),
    )
