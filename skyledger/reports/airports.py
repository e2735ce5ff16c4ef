"""Airport performance reports: summary metrics, hourly delays, congestion, taxi times and disruptions."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions import cells
from skyledger.functions.arithmetic import floor_divide, percent
from skyledger.functions.clock import (
    MINUTES_PER_DAY,
    flight_year,
    is_valid_hhmm,
    local_departure_minute,
    minute_of_day,
)
from skyledger.functions.outcomes import (
    arrived_late,
    departed_late,
    was_cancelled,
    was_diverted,
    was_disrupted,
)
from skyledger.operators import quantiles
from skyledger.operators.runs import summarize_runs
from skyledger.operators.time_ranges import with_range_window
from skyledger.plans.cleaning import parse_valid_flights
from skyledger.plans.gold import MIN_FLIGHTS
from skyledger.schema import AIRLINE_ROUTE_KEY, FLIGHT_COLUMNS, ROUTE_KEY


def airport_scorecard(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute departure and arrival metrics per airport, including airports missing from `airports`."""
    route_totals = flights.groupBy(*AIRLINE_ROUTE_KEY).agg(
        F.count("*").alias("flights"),
        F.count_if(was_cancelled()).alias("cancelled"),
        F.count_if(was_diverted()).alias("diverted"),
        F.sum("dep_delay").alias("dep_minutes"),
        F.count("dep_delay").alias("dep_timed"),
        F.sum("arr_delay").alias("arr_minutes"),
        F.count("arr_delay").alias("arr_timed"),
    )
    is_origin = F.col("end") == ROUTE_KEY.index("origin")
    is_dest = F.col("end") == ROUTE_KEY.index("dest")

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0))

    metrics = {
        "departures": sum_if("flights", is_origin),
        "cancelled_departures": sum_if("cancelled", is_origin),
        "avg_dep_delay": F.try_divide(
            sum_if("dep_minutes", is_origin), sum_if("dep_timed", is_origin)
        ),
        "destinations": F.count_distinct(F.when(is_origin, F.col("dest"))),
        "airlines": F.count_distinct(F.when(is_origin, F.col("airline_code"))),
        "arrivals": sum_if("flights", is_dest),
        "diverted_arrivals": sum_if("diverted", is_dest),
        "avg_arr_delay": F.try_divide(
            sum_if("arr_minutes", is_dest), sum_if("arr_timed", is_dest)
        ),
    }
    return (
        route_totals.select(
            "*", F.posexplode(F.array(*ROUTE_KEY)).alias("end", "airport_code")
        )
        .groupBy("airport_code")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .join(airports, "airport_code", "left")
        .select("airport_code", "airport_name", "state_code", *metrics)
    )


def on_time_cube(flights: DataFrame) -> DataFrame:
    """Build a dashboard cube of delays and cancellations by airline, origin and year, with all subtotals.

    Flights are pre-aggregated by route and year, so the cube expands those rows instead of every flight.
    """
    dimensions = {
        "all_airlines": "airline_code",
        "all_origins": "origin",
        "all_years": "flight_year",
    }
    yearly_route_totals = flights.groupBy(*AIRLINE_ROUTE_KEY, flight_year()).agg(
        F.count("*").alias("flights"),
        F.count_if(arrived_late()).alias("late"),
        F.count_if(was_cancelled()).alias("cancelled"),
        F.sum("arr_delay").alias("minutes"),
        F.count("arr_delay").alias("timed"),
    )
    metrics = {
        "flights": F.sum("flights"),
        "late_flights": F.sum("late"),
        "cancelled_flights": F.sum("cancelled"),
        "routes": F.count_distinct(*ROUTE_KEY),
        "avg_arr_delay": F.try_divide(F.sum("minutes"), F.sum("timed")),
    }
    return (
        yearly_route_totals.cube(*dimensions.values())
        .agg(
            *[
                (F.grouping(column) == 1).alias(flag)
                for flag, column in dimensions.items()
            ],
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .select(*dimensions, *dimensions.values(), *metrics)
    )


def hour_weekday_delays(flights: DataFrame) -> DataFrame:
    """Aggregate departure delays by airport, weekday (Monday is 1) and scheduled hour.

    A scheduled time of 2400 counts as hour 0 of the next day.
    """
    minute = minute_of_day("crs_dep_time")
    day = F.when(minute == MINUTES_PER_DAY, F.date_add("fl_date", 1)).otherwise(
        F.col("fl_date")
    )
    hour = floor_divide(minute % MINUTES_PER_DAY, 60).cast("int")
    return flights.groupBy(
        "origin", (F.weekday(day) + 1).alias("day_of_week"), hour.alias("dep_hour")
    ).agg(
        F.count("*").alias("flights"),
        F.count_if(was_cancelled()).alias("cancelled_flights"),
        F.avg("dep_delay").alias("avg_dep_delay"),
        percent(F.count_if(departed_late()), F.count("dep_delay")).alias("delayed_pct"),
    )


def departure_congestion(flights: DataFrame, within_minutes: int = 30) -> DataFrame:
    """Aggregate departure delays by airport and number of other departures scheduled within `within_minutes`.

    Flights are counted per airport and minute, then a rolling sum gives the number of nearby departures.
    """
    minute_totals = (
        flights.where(is_valid_hhmm("crs_dep_time"))
        .groupBy("origin", local_departure_minute().alias("minute"))
        .agg(
            F.count("*").alias("flights"),
            F.count_if(departed_late()).alias("delayed"),
            F.sum("dep_delay").alias("delay_minutes"),
            F.count("dep_delay").alias("timed"),
        )
    )

    def count_nearby(window: WindowSpec) -> dict[str, Column]:
        range_window = window.orderBy("minute").rangeBetween(
            -within_minutes, within_minutes
        )
        return {"nearby_departures": F.sum("flights").over(range_window) - 1}

    return (
        with_range_window(
            minute_totals,
            ["origin"],
            "minute",
            within_minutes,
            within_minutes,
            count_nearby,
        )
        .groupBy("origin", "nearby_departures")
        .agg(
            F.sum("flights").alias("flights"),
            F.sum("delayed").alias("delayed_flights"),
            F.try_divide(F.sum("delay_minutes"), F.sum("timed")).alias("avg_dep_delay"),
        )
    )


def airport_taxi_times(records: DataFrame, min_flights: int = MIN_FLIGHTS) -> DataFrame:
    """Compute taxi-out and taxi-in times and estimated queueing time per airport and year.

    The 10th percentile approximates the unimpeded taxi time, and `avg_queue_minutes` is the mean minus it.
    Taxi times are read from bronze because silver drops them. Records are deduplicated to one row
    per clean flight, keeping the minimum taxi time in each direction.
    """
    taxi_columns = ["taxi_out", "taxi_in"]
    group_keys = ["airport_code", "direction", "flight_year"]
    taxi_times = (
        parse_valid_flights(records, keep=taxi_columns)
        .groupBy(*FLIGHT_COLUMNS)
        .agg(*[F.min(cells.typed_or_null(name)).alias(name) for name in taxi_columns])
        .select(
            flight_year(),
            F.expr(
                "stack(2, origin, 'out', taxi_out, dest, 'in', taxi_in) AS (airport_code, direction, minutes)"
            ),
        )
        .where(F.col("minutes") > 0)
    )
    unimpeded_minutes = quantiles.quantile(0.1)
    return (
        quantiles.build_histogram(taxi_times, group_keys, F.col("minutes"))
        .where(F.col("total") >= min_flights)
        .groupBy(*group_keys)
        .agg(
            F.sum("copies").alias("flights"),
            unimpeded_minutes.alias("unimpeded_minutes"),
            quantiles.quantile(0.5).alias("median_minutes"),
            quantiles.quantile(0.9).alias("p90_minutes"),
            (quantiles.mean() - unimpeded_minutes).alias("avg_queue_minutes"),
        )
    )


def airport_disruption_spells(
    flights: DataFrame, baseline_days: int = 28, min_hit_flights: int = 2
) -> DataFrame:
    """Find runs of days when an airport's rate of cancelled or late departures was at least twice its baseline."""
    day = F.unix_date("fl_date")
    baseline_window = (
        Window.partitionBy("origin").orderBy(day).rangeBetween(-baseline_days, -1)
    )
    total = F.col("flights")
    disrupted = F.col("hit_flights")
    # Compare the rates by cross-multiplying. Use decimals because the products can overflow 64 bits.
    base_total, base_disrupted = (
        F.sum(c).over(baseline_window).cast("decimal(18, 0)")
        for c in (total, disrupted)
    )
    disrupted_days = (
        flights.groupBy("origin", "fl_date")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(was_disrupted()).alias("hit_flights"),
        )
        .withColumn("doubled", disrupted * base_total >= 2 * total * base_disrupted)
        .where(F.col("doubled") & (disrupted >= min_hit_flights))
    )
    return summarize_runs(
        disrupted_days,
        ["origin"],
        day,
        F.min("fl_date").alias("first_day"),
        F.max("fl_date").alias("last_day"),
        F.count("*").cast("int").alias("days"),
        F.sum(total).alias("flights"),
        F.sum(disrupted).alias("hit_flights"),
        F.min_by("fl_date", F.struct(-disrupted, "fl_date")).alias("peak_day"),
    )
