"""Downstream impact of delays and cancellations on subsequent flights and connections."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import is_valid_hhmm, local_departure_minute
from skyledger.functions.outcomes import (
    LATE_THRESHOLD_MINUTES,
    departed_late,
    was_cancelled,
)
from skyledger.network.timetable import with_utc_minutes
from skyledger.operators.pair_counts import count_lesser_in_range
from skyledger.operators.time_ranges import join_asof_forward, with_range_window
from skyledger.schema import FLIGHT_KEY, ROUTE_KEY
from skyledger.sources.scratch import materialize

_HUB_KEYS = ["airline_code", "airport_code"]


def through_flight_knock_on(flights: DataFrame) -> DataFrame:
    """Measure delay propagation between consecutive legs of a through flight, per airline and stopover.

    A departure's inbound leg is the latest leg scheduled to depart before it that has the same date,
    airline and flight number and arrives at its origin. `slope` is the minutes of departure delay per
    minute of inbound delay. Legs are pre-aggregated by scheduled departure time, so a window partition
    has at most one row per minute of the day.
    """
    stopover_keys = ["fl_date", "fl_number", *_HUB_KEYS]
    preceding_window = (
        Window.partitionBy(*stopover_keys)
        .orderBy("crs_dep_time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_arrival = F.col("end") == ROUTE_KEY.index("dest")
    is_departure = F.col("end") == ROUTE_KEY.index("origin")
    # `landed` wraps the delay in an array so that `ignorenulls` does not skip a leg with a null delay.
    paired_legs = (
        flights.dropna(subset=["airline_code", "fl_number"])
        .where(is_valid_hhmm("crs_dep_time"))
        .select("*", F.posexplode(F.array(*ROUTE_KEY)).alias("end", "airport_code"))
        .groupBy(*stopover_keys, "crs_dep_time")
        .agg(
            F.when(
                F.bool_or(is_arrival),
                F.array(F.max(F.when(is_arrival, F.col("arr_delay")))),
            ).alias("landed"),
            F.count(F.when(is_departure, F.col("dep_delay"))).alias("legs"),
            F.count_if(is_departure & departed_late()).alias("late_legs"),
            F.sum(F.when(is_departure, F.col("dep_delay"))).alias("outbound_minutes"),
        )
        .withColumn(
            "inbound_delay",
            F.last("landed", ignorenulls=True).over(preceding_window)[0],
        )
        .where(F.isnotnull("inbound_delay") & (F.col("legs") > 0))
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("legs", "late_legs", "outbound_minutes")
    ]
    totals_by_delay = materialize(
        paired_legs.groupBy(*_HUB_KEYS, "inbound_delay").agg(*sum_exprs)
    )

    inbound_delay = F.col("inbound_delay")
    legs = F.col("legs")
    outbound_minutes = F.col("outbound_minutes")
    pair_count = F.sum(legs)
    mean_exprs = {
        "avg_inbound_delay": F.sum(legs * inbound_delay) / pair_count,
        "avg_outbound_delay": F.sum(outbound_minutes) / pair_count,
    }
    hub_means = totals_by_delay.groupBy(*_HUB_KEYS).agg(
        *(mean.alias(name) for name, mean in mean_exprs.items())
    )
    # Mean-centre both delays to avoid catastrophic cancellation when subtracting raw sums of squares.
    x = inbound_delay - F.col("avg_inbound_delay")
    y = outbound_minutes - legs * F.col("avg_outbound_delay")
    is_late = inbound_delay >= LATE_THRESHOLD_MINUTES
    return (
        totals_by_delay.join(hub_means, _HUB_KEYS)
        .groupBy(*_HUB_KEYS)
        .agg(
            pair_count.alias("pairs"),
            F.sum(F.when(is_late, legs).otherwise(0)).alias("late_inbound"),
            F.sum(F.when(is_late, F.col("late_legs")).otherwise(0)).alias("passed_on"),
            *(F.first(name).alias(name) for name in mean_exprs),
            F.when(
                F.min(inbound_delay) < F.max(inbound_delay),
                F.try_divide(F.sum(x * y), F.sum(legs * x * x)),
            ).alias("slope"),
        )
    )


def cancelled_flight_next_departure(
    flights: DataFrame, max_wait_hours: int = 48
) -> DataFrame:
    """Find the next operated flight of any airline on each cancelled flight's route, and the wait time."""
    flight_columns = [*FLIGHT_KEY, "crs_dep_time"]
    scheduled = flights.where(is_valid_hhmm("crs_dep_time")).withColumn(
        "minute", local_departure_minute()
    )
    cancelled = materialize(
        scheduled.where(was_cancelled()).select(*flight_columns, "minute")
    )
    operated = scheduled.where(F.col("cancelled") == 0)
    return join_asof_forward(
        cancelled,
        operated,
        ROUTE_KEY,
        "minute",
        max_wait_hours * 60,
        ["airline_code", "fl_number"],
    ).select(
        *flight_columns,
        F.col("next.airline_code").alias("next_airline_code"),
        F.col("next.fl_number").alias("next_fl_number"),
        (F.col("next.minute") - F.col("minute")).cast("int").alias("wait_minutes"),
    )


def missed_connections(
    flights: DataFrame,
    airports: DataFrame,
    min_layover: int = 45,
    max_layover: int = 180,
    transfer_minutes: int = 30,
) -> DataFrame:
    """Count scheduled, cancelled and missed connections per airline and airport.

    An arrival connects to every departure scheduled `min_layover` to `max_layover` minutes later. The
    connection is missed if the actual departure is less than `transfer_minutes` after the actual arrival.

    Connections grow quadratically with hub size, so they are counted without enumerating pairs. Rolling
    aggregates give the scheduled and cancelled counts and identify candidates for missed connections.
    """
    layover_span = max_layover - min_layover
    is_inbound = F.col("inbound")
    flight_count = F.col("flights")
    operated_count = F.col("operated")
    actual = F.col("actual")

    def build_window_aggregates(window: WindowSpec) -> dict[str, Column]:
        outbound_window, inbound_window = (
            window.orderBy("slot").rangeBetween(*bounds)
            for bounds in [(0, layover_span), (-layover_span, 0)]
        )
        return {
            "onward_flights": F.sum(F.when(~is_inbound, flight_count)).over(
                outbound_window
            ),
            "onward_operated": F.sum(F.when(~is_inbound, operated_count)).over(
                outbound_window
            ),
            "first_onward": F.min(F.when(~is_inbound, actual)).over(outbound_window),
            "last_feeding": F.max(F.when(is_inbound, actual)).over(inbound_window),
        }

    movements = _build_hub_movements(flights, airports, min_layover, transfer_minutes)
    is_at_risk = F.when(is_inbound, F.col("first_onward") < actual).otherwise(
        actual < F.col("last_feeding")
    )
    connecting_movements = materialize(
        with_range_window(
            movements,
            _HUB_KEYS,
            "slot",
            layover_span,
            layover_span,
            build_window_aggregates,
        )
        .withColumn("at_risk", is_at_risk)
        .where((is_inbound & F.isnotnull("onward_flights")) | F.col("at_risk"))
        .drop("first_onward", "last_feeding")
    )

    scheduled_pairs = F.sum(flight_count * F.col("onward_flights"))
    operated_pairs = F.sum(operated_count * F.col("onward_operated"))
    totals = (
        connecting_movements.where(is_inbound)
        .groupBy(*_HUB_KEYS)
        .agg(
            scheduled_pairs.alias("connections"),
            (scheduled_pairs - operated_pairs).alias("cancelled_connections"),
        )
    )
    candidates = connecting_movements.where("at_risk").selectExpr(
        *_HUB_KEYS,
        "inbound AS is_probe",
        "slot AS position",
        "actual AS value",
        "flights AS weight",
    )
    missed_counts = count_lesser_in_range(candidates, _HUB_KEYS, layover_span + 1)
    return totals.join(missed_counts, _HUB_KEYS, "left").select(
        *totals.columns, F.coalesce("pairs", F.lit(0)).alias("missed_connections")
    )


def _build_hub_movements(
    flights: DataFrame, airports: DataFrame, min_layover: int, transfer_minutes: int
) -> DataFrame:
    """Return arrivals and departures per hub, aggregating identical movements into counts.

    For a departure, `slot` and `actual` are its scheduled and actual minute. For an arrival they are
    the earliest connecting departure minute and the minute its passengers are ready to board. `actual`
    is null for a cancelled flight.
    """
    exploded_movements = F.expr(f"""inline(array(
            struct(true AS inbound, dest AS airport_code, scheduled_arrival + {min_layover} AS slot,
                   actual_arrival + {transfer_minutes} AS actual),
            struct(false AS inbound, origin AS airport_code, scheduled_departure AS slot,
                   actual_departure AS actual)))""")
    is_operated = ~was_cancelled().eqNullSafe(True)
    return (
        with_utc_minutes(
            flights.where(
                F.isnotnull("airline_code") & (F.col("crs_elapsed_time") > 0)
            ),
            airports,
        )
        .where(F.isnotnull("scheduled_departure"))
        .select("airline_code", "cancelled", exploded_movements)
        .groupBy(
            *_HUB_KEYS,
            "inbound",
            "slot",
            F.when(is_operated, F.col("actual")).alias("actual"),
        )
        .agg(F.count("*").alias("flights"), F.count_if(is_operated).alias("operated"))
    )
