"""Airline performance reports: trends, peer comparisons and delay causes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.arithmetic import exact_sum, percent
from skyledger.functions.clock import flight_month, flight_year, month_index
from skyledger.functions.outcomes import (
    LATE_THRESHOLD_MINUTES,
    arrived_late,
    departed_late,
    primary_delay_cause,
    was_cancelled,
)
from skyledger.operators import quantiles
from skyledger.operators.ranking import rank_by
from skyledger.schema import (
    AIRLINE_ROUTE_KEY,
    CANCELLATION_REASONS,
    CAUSE_COLUMNS,
    CAUSES,
    ROUTE_KEY,
)
from skyledger.sources.scratch import materialize

_MARKET_KEY = [*ROUTE_KEY, "flight_year"]


def airline_monthly_trend(flights: DataFrame) -> DataFrame:
    """Compare each airline's on-time rate month over month and year over year. Rank 1 is the worst."""
    month_window = Window.partitionBy("airline_code").orderBy(
        month_index("flight_month")
    )

    def lag_on_time_pct(months: int) -> Column:
        return F.max("on_time_pct").over(month_window.rangeBetween(-months, -months))

    return (
        flights.where(F.isnotnull("airline_code"))
        .groupBy("airline_code", flight_month())
        .agg(
            F.count("*").alias("flights"),
            percent(F.count_if(was_cancelled()), F.count("*")).alias("cancelled_pct"),
            F.avg("arr_delay").alias("avg_arr_delay"),
            percent(F.count_if(~arrived_late()), F.count("arr_delay")).alias(
                "on_time_pct"
            ),
        )
        .withColumns(
            {
                "previous_month_pct": lag_on_time_pct(1),
                "previous_year_pct": lag_on_time_pct(12),
            }
        )
        .withColumn(
            "month_rank",
            rank_by("on_time_pct", descending=False, within=["flight_month"]),
        )
    )


def delay_change_attribution(flights: DataFrame) -> DataFrame:
    """Decompose each airline's year-over-year change in average arrival delay into three additive effects.

    `same_routes_effect` covers performance changes on routes flown the previous year, `route_mix_effect`
    covers shifting flights among those routes or dropping some, and `new_routes_effect` covers new routes.
    """
    flight_count = F.col("flights")
    delay_minutes = F.col("minutes")
    previous_route_avg = F.col("route_before")
    previous_airline_avg = F.col("previous_avg_delay")

    def get_previous_year_avg(*keys: str) -> Column:
        return F.max(delay_minutes / flight_count).over(
            Window.partitionBy(*keys).orderBy("flight_year").rangeBetween(-1, -1)
        )

    def sum_for_routes(value: Column, new_routes: bool) -> Column:
        return F.sum(
            F.when(previous_route_avg.isNull() == new_routes, value).otherwise(0)
        )

    return (
        flights.dropna(subset=["airline_code", "arr_delay"])
        .groupBy(*AIRLINE_ROUTE_KEY, flight_year())
        .agg(F.count("*").alias("flights"), F.sum("arr_delay").alias("minutes"))
        .withColumn("route_before", get_previous_year_avg(*AIRLINE_ROUTE_KEY))
        .groupBy("airline_code", "flight_year")
        .agg(
            F.sum(flight_count).alias("flights"),
            F.sum(delay_minutes).alias("minutes"),
            sum_for_routes(flight_count * previous_route_avg, new_routes=False).alias(
                "expected_minutes"
            ),
            sum_for_routes(flight_count, new_routes=True).alias("new_flights"),
            sum_for_routes(delay_minutes, new_routes=True).alias("new_minutes"),
        )
        .withColumn("previous_avg_delay", get_previous_year_avg("airline_code"))
        .where(previous_airline_avg.isNotNull())
        .selectExpr(
            "airline_code",
            "flight_year",
            "flights",
            "previous_avg_delay",
            "minutes / flights AS avg_arr_delay",
            "(minutes - new_minutes - expected_minutes) / flights AS same_routes_effect",
            "(expected_minutes - (flights - new_flights) * previous_avg_delay) / flights AS route_mix_effect",
            "(new_minutes - new_flights * previous_avg_delay) / flights AS new_routes_effect",
        )
    )


def delay_cause_shares(flights: DataFrame) -> DataFrame:
    """Break down each airline's yearly delay minutes by all five causes, including security, which gold omits."""
    cause_aggs = [
        F.struct(
            F.lit(cause).alias("cause"),
            F.count_if(F.col(column) > 0).alias("flights_affected"),
            F.sum(F.greatest(column, F.lit(0))).alias("delay_minutes"),
            F.count_if(F.col("main_cause") == cause).alias("main_cause_flights"),
        )
        for cause, column in zip(CAUSES, CAUSE_COLUMNS)
    ]
    total_minutes = F.aggregate(
        "causes.delay_minutes", F.lit(0.0), lambda acc, minutes: acc + minutes
    )
    return (
        flights.where(F.greatest(*CAUSE_COLUMNS) > 0)
        .withColumn("main_cause", primary_delay_cause())
        .groupBy("airline_code", flight_year())
        .agg(F.array(*cause_aggs).alias("causes"))
        .select("*", F.inline("causes"))
        .select(
            "airline_code",
            "flight_year",
            "cause",
            "flights_affected",
            "delay_minutes",
            percent(F.col("delay_minutes"), total_minutes).alias("share_pct"),
            "main_cause_flights",
        )
    )


def cancellation_reasons(flights: DataFrame) -> DataFrame:
    """Count each airline's monthly cancellations, with one column per reason."""
    cancelled_count = F.count_if(was_cancelled())
    counts_by_reason = {
        f"by_{reason}": F.count_if(
            was_cancelled() & (F.col("cancellation_code") == code)
        )
        for code, reason in CANCELLATION_REASONS.items()
    }
    return flights.groupBy("airline_code", flight_month()).agg(
        F.count("*").alias("flights"),
        cancelled_count.alias("cancelled_flights"),
        *[count.alias(name) for name, count in counts_by_reason.items()],
        (cancelled_count - sum(counts_by_reason.values())).alias("by_unknown"),
    )


def airline_vs_route_peers(flights: DataFrame) -> DataFrame:
    """Compare each airline's arrival delay with that of its competitors on the same routes in the same years.

    Unlike a simple average, this does not penalize an airline for serving delay-prone airports.
    Peer metrics are the market totals minus the airline's own, which avoids a self-join.
    """
    market_window = Window.partitionBy(*_MARKET_KEY)
    flight_count = F.col("own_flights")
    delay_minutes = F.col("own_minutes")
    peer_delay = F.col("peer_delay")
    has_peers = peer_delay.isNotNull()
    compared_count = F.sum(F.when(has_peers, flight_count).otherwise(0))
    airline_totals_df = (
        flights.dropna(subset=["airline_code", "arr_delay"])
        .groupBy("airline_code", *ROUTE_KEY, flight_year())
        .agg(
            F.count("*").alias("own_flights"),
            exact_sum("arr_delay").alias("own_minutes"),
        )
    )
    # Compute both means with the same decimal type so that equal values compare as equal.
    peer_minutes = (F.sum(delay_minutes).over(market_window) - delay_minutes).cast(
        airline_totals_df.schema["own_minutes"].dataType
    )
    return (
        airline_totals_df.withColumn(
            "peer_delay",
            F.try_divide(
                peer_minutes, F.sum(flight_count).over(market_window) - flight_count
            ),
        )
        .groupBy("airline_code")
        .agg(
            F.sum(flight_count).alias("flights"),
            compared_count.alias("compared_flights"),
            F.count_if(has_peers).alias("shared_markets"),
            F.try_divide(
                F.sum(F.when(has_peers, delay_minutes)).cast("double"), compared_count
            ).alias("own_avg_delay"),
            F.try_divide(
                F.sum(peer_delay.cast("double") * flight_count), compared_count
            ).alias("peer_avg_delay"),
            F.count_if(delay_minutes / flight_count > peer_delay).alias(
                "markets_worse"
            ),
        )
    )


def schedule_padding(flights: DataFrame) -> DataFrame:
    """Measure how much of each airline's yearly on-time performance comes from schedule padding.

    A route's `typical_time` is its median elapsed time across all airlines that year. `unpadded_late`
    counts the flights that would have been late if scheduled for exactly that duration.
    """
    completed_flights_df = materialize(
        flights.dropna(subset=["dep_delay", "arr_delay"])
        .where((F.col("crs_elapsed_time") > 0) & (F.col("elapsed_time") > 0))
        .select(
            "airline_code",
            *ROUTE_KEY,
            flight_year(),
            "dep_delay",
            "arr_delay",
            "crs_elapsed_time",
            "elapsed_time",
        )
    )
    medians_df = (
        quantiles.build_histogram(
            completed_flights_df, _MARKET_KEY, F.col("elapsed_time")
        )
        .groupBy(*_MARKET_KEY)
        .agg(quantiles.quantile(0.5).alias("typical_time"))
    )
    median_elapsed = F.col("typical_time")
    return (
        completed_flights_df.join(materialize(medians_df), _MARKET_KEY)
        .groupBy("airline_code", "flight_year")
        .agg(
            F.count("*").alias("flights"),
            F.avg(F.col("crs_elapsed_time") - median_elapsed).alias("avg_padding"),
            F.count_if(arrived_late()).alias("reported_late"),
            F.count_if(
                F.col("dep_delay") + F.col("elapsed_time") - median_elapsed
                >= LATE_THRESHOLD_MINUTES
            ).alias("unpadded_late"),
            F.count_if(departed_late() & ~arrived_late()).alias("recovered"),
        )
    )
