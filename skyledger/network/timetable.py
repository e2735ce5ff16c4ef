"""UTC conversion of flight times and inference of airport UTC offsets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    MINUTES_PER_DAY,
    local_departure_minute,
    minute_of_day,
)
from skyledger.schema import FLIGHT_KEY, ROUTE_KEY

INSTANT_COLUMNS = (
    "scheduled_departure",
    "scheduled_arrival",
    "actual_departure",
    "actual_arrival",
)


def with_utc_minutes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the four `INSTANT_COLUMNS` as whole minutes since the Unix epoch, null where an input is missing.

    Only the scheduled departure is converted from local time. The others are derived by adding durations,
    which stays correct across midnight, time zones and multi-day delays, where local times are ambiguous.
    """
    offsets = airports.selectExpr("airport_code AS origin", "utc_offset_min")
    return (
        flights.join(offsets, "origin", "left")
        .withColumn(
            "scheduled_departure", local_departure_minute() - F.col("utc_offset_min")
        )
        .withColumn(
            "scheduled_arrival", _add_minutes("scheduled_departure", "crs_elapsed_time")
        )
        .withColumn(
            "actual_departure", _add_minutes("scheduled_departure", "dep_delay")
        )
        .withColumn("actual_arrival", _add_minutes("scheduled_arrival", "arr_delay"))
        .select(*flights.columns, *INSTANT_COLUMNS)
    )


def flight_utc_times(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each flight's scheduled and actual departure and arrival as UTC timestamps."""
    timestamps = [
        F.timestamp_seconds(F.col(name) * 60).alias(name) for name in INSTANT_COLUMNS
    ]
    return with_utc_minutes(flights, airports).select(*FLIGHT_KEY, *timestamps)


def inferred_utc_offsets(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Infer each airport's UTC offset from the timetable, to validate listed offsets and fill in missing ones.

    A flight's local departure time, local arrival time and duration give the time difference between its
    airports. Each flight to or from an airport with a listed offset therefore votes for an offset at the
    other airport. Local times carry no date, so offsets beyond twelve hours wrap around by a whole day.
    """
    offset_diff = (
        minute_of_day("crs_arr_time")
        - minute_of_day("crs_dep_time")
        - F.round("crs_elapsed_time").cast("long")
    )
    half_day = MINUTES_PER_DAY // 2
    listed_offset = F.col("utc_offset_min")
    inferred_offset = F.col("inferred_offset_min")
    flight_count = F.col("flights")
    implied_offset = half_day - F.pmod(
        half_day - listed_offset - F.col("ahead"), F.lit(MINUTES_PER_DAY)
    )
    votes = (
        flights.where(
            (F.col("origin") != F.col("dest"))
            & (F.col("crs_elapsed_time") > 0)
            & offset_diff.isNotNull()
        )
        .groupBy(*ROUTE_KEY, offset_diff.alias("shift"))
        .agg(F.count("*").alias("flights"))
        .selectExpr(
            "stack(2, dest, origin, shift, origin, dest, -shift) AS (airport_code, other, ahead)",
            "flights",
        )
        .join(
            airports.where(listed_offset.isNotNull()).select(
                F.col("airport_code").alias("other"), listed_offset
            ),
            "other",
        )
        .groupBy("airport_code", implied_offset.cast("int").alias("offset"))
        .agg(F.sum(flight_count).alias("flights"))
    )
    finding = F.when(listed_offset.isNull(), "filled").when(
        (listed_offset - inferred_offset) % MINUTES_PER_DAY == 0, "confirmed"
    )
    return (
        votes.groupBy("airport_code")
        .agg(
            F.min_by("offset", F.struct(-flight_count, "offset")).alias(
                "inferred_offset_min"
            ),
            F.sum(flight_count).alias("flights"),
            F.max(flight_count).alias("agreeing_flights"),
        )
        .join(airports, "airport_code", "left")
        .select(
            "airport_code",
            listed_offset.alias("listed_offset_min"),
            inferred_offset,
            flight_count,
            "agreeing_flights",
            finding.otherwise("contradicted").alias("finding"),
        )
    )


def _add_minutes(instant_col: str, minutes_col: str) -> Column:
    return F.col(instant_col) + F.round(minutes_col).cast("long")
