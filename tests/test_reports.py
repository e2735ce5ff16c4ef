"""Test each report on small inputs with hand-computed results, covering ties, null keys and boundary values."""

from datetime import date, timedelta

from skyledger.plans.gold import route_stats
from skyledger.reports import airlines, airports, rankings, routes, services
from skyledger.schema import ROUTE_KEY, ROUTE_GROUP_KEY
from tests.builders import (
    make_delayed_flights,
    make_flight,
    make_flights_df,
    make_record,
    make_records_df,
)
from tests.comparison import assert_rows_equal

MARCH = date(2022, 3, 1)


def day(offset: int) -> date:
    """Return the date `offset` days after 2022-03-01, which is a Tuesday."""
    return MARCH + timedelta(offset)


def test_route_ranking_breaks_rounded_delay_ties_by_code_point(spark):
    flights = [
        *make_delayed_flights(*[30.004] * 10, origin_city="a"),
        *make_delayed_flights(*[30.001] * 10, origin_city="B"),
        *make_delayed_flights(29.995, *[None] * 9, origin_city=None),
        *make_delayed_flights(*[1] * 10),
        *make_delayed_flights(*[99] * 9, origin_city="too small"),
        *make_delayed_flights(*[None] * 10, origin_city="never timed"),
    ]
    ranking = rankings.worst_routes_by_delay(
        route_stats(make_flights_df(spark, flights)), k=3
    )
    assert_rows_equal(
        ranking.select("place", "origin_city", "avg_arr_delay_min"),
        [(1, None, 30), (2, "B", 30), (3, "a", 30)],
    )


def test_fully_cancelled_route_ranks_first_by_cancellation_rate(spark):
    flights = [
        *[make_flight(dest="SHUT", cancelled=1, arr_delay=None)] * 10,
        *(
            make_flight(airline_code=code, cancelled=flag)
            for code in ("EX", None)
            for flag in [1, *[None] * 31]
        ),
        *[make_flight(dest="UNFLAGGED", cancelled=None)] * 10,
        *[make_flight(dest="SMALL", cancelled=1)] * 9,
    ]
    ranking = rankings.worst_routes_by_cancellation(make_flights_df(spark, flights))
    assert_rows_equal(
        ranking.select(
            "place", "airline_code", "dest", "total_flights", "cancellation_rate_pct"
        ),
        [
            (1, "EX", "SHUT", 10, 100),
            (2, None, "BBB", 32, 3.13),
            (3, "EX", "BBB", 32, 3.13),
        ],
    )


def test_airline_ranking_is_flight_weighted_and_ties_share_rank(spark):
    flights = [
        *make_delayed_flights(*[0] * 9),
        make_flight(dest="CCC", arr_delay=100, cancelled=1),
        *make_delayed_flights(*[10] * 10, airline_code=None),
        *make_delayed_flights(*[5] * 10, airline_code="WY", cancelled=None),
        *make_delayed_flights(*[None] * 10, airline_code="ZE"),
        *make_delayed_flights(*[99] * 9, airline_code="too small"),
    ]
    assert_rows_equal(
        rankings.worst_airlines(make_flights_df(spark, flights)).drop(
            "airline", "total_flights"
        ),
        [
            ("EX", 10, 10, 1, 1),
            (None, 10, 0, 1, 2),
            ("WY", 5, None, 3, None),
            ("ZE", None, 0, None, 2),
        ],
    )


def test_three_worst_routes_report_share_of_total_delay_minutes(spark):
    delays_by_dest = {"D": [10], "C": [10], "B": [20, 10, 0, -50, None], "E": [50]}
    flights = [
        row
        for dest, delays in delays_by_dest.items()
        for row in make_delayed_flights(*delays, dest=dest, airline_code=None)
    ]
    flights += make_delayed_flights(1, fl_date=date(2023, 1, 1), airline_code=None)
    assert_rows_equal(
        rankings.worst_routes_per_airline_year(make_flights_df(spark, flights)).drop(
            "airline_code", "origin"
        ),
        [
            (2022, 1, "E", 1, 50, 50, 50),
            (2022, 2, "B", 2, 30, 30, 80),
            (2022, 3, "C", 1, 10, 10, 90),
            (2023, 1, "BBB", 1, 1, 100, 100),
        ],
    )


def test_year_over_year_persistence_includes_all_tied_worst_routes(spark):
    yearly_delays_by_dest = {
        "A": {2021: 10, 2022: 5},
        "B": {2021: 40, 2022: 30},
        "C": {2021: 40, 2022: 10},
        "D": {2020: 99, 2022: 99},
    }
    flights = [
        make_flight(
            dest=dest, fl_date=date(year, 1, 1), arr_delay=delay, airline_code=None
        )
        for dest, delays in yearly_delays_by_dest.items()
        for year, delay in delays.items()
    ]
    result = rankings.worst_route_persistence(
        make_flights_df(spark, flights), min_flights=1
    )
    assert_rows_equal(result, [(2021, "1-9", 3, 2, 1, 40, 20, 0.5)])


def test_reliable_route_stats_report_non_null_count_per_average(spark):
    flights = [
        *make_delayed_flights(0, 10, delay_due_security=0.125),
        *make_delayed_flights(*[None] * 98),
        *make_delayed_flights(7, *[None] * 99, dest_city=None),
        *make_delayed_flights(*[1] * 99, dest="SMALL"),
        *make_delayed_flights(*[None] * 100, dest="UNTIMED"),
    ]
    columns = [
        "dest_city",
        "n_arr_delay",
        "arr_delay_std_error",
        "n_security",
        "avg_security_delay",
    ]
    result = routes.reliable_route_stats(make_flights_df(spark, flights))
    assert_rows_equal(
        result.select(columns),
        [("Beeton, BB", 2, 5, 2, 0.13), (None, 1, None, 0, None)],
    )


def test_percentiles_interpolate_and_trimming_starts_at_twenty_flights(spark):
    flights = [
        *make_delayed_flights(*[0] * 10, *[10] * 8, 20, 1020, None, airline_code=None),
        *make_delayed_flights(*[0] * 18, 190),
        *make_delayed_flights(*[5] * 9, None, airline_code="too small"),
    ]
    assert_rows_equal(
        routes.route_delay_percentiles(make_flights_df(spark, flights)).drop(
            *ROUTE_KEY
        ),
        [(None, 20, 5, 11, 830, 56, 100 / 18), ("EX", 19, 0, 0, 155.8, 10, 10)],
    )


def test_rolling_window_includes_27_preceding_days(spark):
    flights = [
        *make_delayed_flights(10, 20, fl_date=day(0), airline_code=None),
        *make_delayed_flights(60, fl_date=day(27), airline_code=None),
        *make_delayed_flights(None, fl_date=day(28), airline_code=None, cancelled=1),
        *make_delayed_flights(None, fl_date=day(56), airline_code=None, cancelled=2),
    ]
    assert_rows_equal(
        routes.route_rolling_delay(make_flights_df(spark, flights)).drop(
            *ROUTE_GROUP_KEY
        ),
        [
            (day(0), 2, 1, 2, 15, 0),
            (day(27), 1, 2, 3, 30, 0),
            (day(28), 1, 2, 2, 60, 50),
            (day(56), 1, 1, 1, None, 0),
        ],
    )


def test_small_sample_routes_shrink_toward_airline_mean(spark):
    flights = [
        *make_delayed_flights(30, dest="A", airline_code=None),
        *make_delayed_flights(0, 0, dest="B", airline_code=None),
        *make_delayed_flights(None, dest="C", airline_code=None, cancelled=1),
        *make_delayed_flights(None, dest="D"),
    ]
    result = routes.small_sample_adjusted_routes(
        make_flights_df(spark, flights), prior_flights=3
    )
    assert_rows_equal(
        result.select(
            "dest", "avg_arr_delay", "adjusted_delay", "adjusted_cancelled_pct"
        ),
        [
            ("A", 30, 15, 18.75),
            ("B", 0, 6, 15),
            ("C", None, 10, 43.75),
            ("D", None, None, 0),
        ],
    )


def test_monthly_trend_uses_exact_one_and_twelve_month_lags(spark):
    february = date(2022, 2, 1)
    next_march = date(2023, 3, 1)
    flights = [
        *make_delayed_flights(15, fl_date=date(2022, 2, 28)),
        *make_delayed_flights(14, 15, None),
        *make_delayed_flights(0, fl_date=next_march),
        *make_delayed_flights(0, 0, 20, 20, airline_code="WY"),
        *make_delayed_flights(None, airline_code="ZE"),
        *make_delayed_flights(99, airline_code=None),
    ]
    assert_rows_equal(
        airlines.airline_monthly_trend(make_flights_df(spark, flights)).drop(
            "flights", "cancelled_pct", "avg_arr_delay"
        ),
        [
            ("EX", february, 0, None, None, 1),
            ("EX", MARCH, 50, 0, None, 1),
            ("EX", next_march, 100, None, 50, 1),
            ("WY", MARCH, 50, None, None, 1),
            ("ZE", MARCH, None, None, None, None),
        ],
    )


def test_attribution_effects_sum_to_delay_change(spark):
    previous_year = [
        make_flight(dest=dest, arr_delay=delay, fl_date=date(2021, 12, 31))
        for dest, delay in (("A", 0), ("B", 20))
    ]
    current_year = [
        *make_delayed_flights(24, 24, 24, dest="B"),
        *make_delayed_flights(50, None, dest="C"),
        *make_delayed_flights(9, airline_code="WY"),
    ]
    result = airlines.delay_change_attribution(
        make_flights_df(spark, previous_year + current_year)
    )
    assert_rows_equal(result, [("EX", 2022, 4, 10, 30.5, 3, 7.5, 10)])


def test_delay_cause_ties_are_broken_by_column_order(spark):
    flights = [
        make_flight(
            airline_code=None,
            delay_due_weather=20,
            delay_due_nas=20,
            delay_due_carrier=-5,
        ),
        make_flight(airline_code=None, delay_due_nas=10, delay_due_security=50),
        make_flight(delay_due_carrier=0),
    ]
    assert_rows_equal(
        airlines.delay_cause_shares(make_flights_df(spark, flights)).drop(
            "airline_code", "flight_year"
        ),
        [
            ("carrier", 0, 0, 0, 0),
            ("weather", 1, 20, 20, 1),
            ("nas", 2, 30, 30, 0),
            ("security", 1, 50, 50, 1),
            ("late_aircraft", 0, 0, 0, 0),
        ],
    )


def test_cancellation_reasons_require_exact_code_and_cancelled_flag(spark):
    cancelled = [
        make_flight(cancelled=1, cancellation_code=code)
        for code in ("A", "B", "B", "D", "a", "NaN", None)
    ]
    not_cancelled = [
        make_flight(cancelled=flag, cancellation_code="C", airline_code=None)
        for flag in (0, 2, None)
    ]
    assert_rows_equal(
        airlines.cancellation_reasons(
            make_flights_df(spark, cancelled + not_cancelled)
        ),
        [("EX", MARCH, 7, 7, 1, 2, 0, 1, 3), (None, MARCH, 3, 0, 0, 0, 0, 0, 0)],
    )


def test_peers_are_other_airlines_with_same_route_and_year(spark):
    flights = [
        *make_delayed_flights(10, 30),
        *make_delayed_flights(10, airline_code="WY"),
        *make_delayed_flights(30, airline_code="ZE"),
        *make_delayed_flights(99, airline_code=None),
        *make_delayed_flights(99, airline_code="SO", fl_date=date(2023, 3, 1)),
    ]
    assert_rows_equal(
        airlines.airline_vs_route_peers(make_flights_df(spark, flights)),
        [
            ("EX", 2, 2, 1, 20, 20, 0),
            ("WY", 1, 1, 1, 10, 70 / 3, 0),
            ("ZE", 1, 1, 1, 30, 50 / 3, 1),
            ("SO", 1, 0, 0, None, None, 0),
        ],
    )


def test_schedule_padding_uses_median_across_all_airlines(spark):
    flights = [
        make_flight(crs_elapsed_time=90, elapsed_time=70, dep_delay=10, arr_delay=-10),
        make_flight(
            crs_elapsed_time=70,
            elapsed_time=60,
            dep_delay=19,
            arr_delay=9,
            airline_code=None,
        ),
        make_flight(elapsed_time=0, arr_delay=15),
    ]
    result = airlines.schedule_padding(make_flights_df(spark, flights))
    assert_rows_equal(
        result, [("EX", 2022, 1, 25, 0, 1, 0), (None, 2022, 1, 5, 0, 0, 1)]
    )


def test_scorecard_reports_departures_and_arrivals_for_known_and_unknown_airports(
    spark,
):
    flights = [
        make_flight(dep_delay=10, arr_delay=None, cancelled=1),
        make_flight(
            dest="AAA", dep_delay=None, arr_delay=40, diverted=1, airline_code=None
        ),
    ]
    airport_lookup = spark.sql(
        "SELECT explode(array('AAA', 'IDLE')) AS airport_code, 'Field' AS airport_name, 'AA' state_code"
    )
    assert_rows_equal(
        airports.airport_scorecard(make_flights_df(spark, flights), airport_lookup),
        [
            ("AAA", "Field", "AA", 2, 1, 10, 2, 1, 1, 1, 40),
            ("BBB", None, None, 0, 0, None, 0, 0, 1, 0, None),
        ],
    )


def test_cube_distinguishes_null_airline_from_total(spark):
    flights = [
        *make_delayed_flights(15, 14),
        *make_delayed_flights(None, airline_code=None, cancelled=1),
        *make_delayed_flights(1, dest="CCC"),
    ]
    cube = airports.on_time_cube(make_flights_df(spark, flights))
    per_airline = [
        (False, "EX", 3, 1, 0, 2, 10),
        (False, None, 1, 0, 1, 1, None),
        (True, None, 4, 1, 1, 2, 10),
    ]
    assert_rows_equal(
        cube.drop("all_origins", "all_years", "origin", "flight_year"), per_airline * 4
    )


def test_2400_rolls_over_to_next_weekday_and_invalid_time_has_null_hour(spark):
    delay_by_dep_time = {2400: 15, 2359: 14, 0: None, 960: 30, 2401: 0, None: None}
    flights = [
        make_flight(fl_date=day(5), crs_dep_time=dep_time, dep_delay=delay)
        for dep_time, delay in delay_by_dep_time.items()
    ]
    assert_rows_equal(
        airports.hour_weekday_delays(make_flights_df(spark, flights)).drop(
            "origin", "cancelled_flights"
        ),
        [
            (1, 0, 1, 15, 100),
            (7, 23, 1, 14, 0),
            (7, 0, 1, None, None),
            (7, None, 3, 15, 50),
        ],
    )


def test_congestion_counts_departures_within_thirty_minutes_across_midnight(spark):
    departures = [
        (0, 2345, 15),
        (0, 2400, 14),
        (1, 0, None),
        (1, 30, 1),
        (1, 101, 2),
        (1, 75, 99),
    ]
    flights = [
        make_flight(fl_date=day(offset), crs_dep_time=dep_time, dep_delay=delay)
        for offset, dep_time, delay in departures
    ]
    assert_rows_equal(
        airports.departure_congestion(make_flights_df(spark, flights)).drop("origin"),
        [(2, 2, 1, 8), (3, 2, 0, 14), (0, 1, 0, 2)],
    )


def test_taxi_times_deduplicate_flights_keeping_minimum_time(spark):
    taxi_times = [(1, "10"), (1, "99"), (2, "20"), (3, "60"), (4, "0"), (5, "soon")]
    records = [
        make_record(fl_number=number, taxi_out=minutes)
        for number, minutes in taxi_times
    ] + [make_record(taxi_in="5")]
    result = airports.airport_taxi_times(make_records_df(spark, records), min_flights=3)
    assert_rows_equal(result, [("AAA", "out", 2022, 3, 12, 20, 52, 18)])


def test_disruption_period_requires_baseline_and_ends_at_day_without_flights(spark):
    counts_by_day = {0: (2, 18), 1: (2, 8), 2: (2, 0), 4: (3, 0), 5: (1, 0), 34: (9, 0)}
    flights = [
        make_flight(fl_date=day(offset), dep_delay=delay)
        for offset, (num_disrupted, num_normal) in counts_by_day.items()
        for delay in [15] * num_disrupted + [14] * num_normal
    ]
    assert_rows_equal(
        airports.airport_disruption_spells(make_flights_df(spark, flights)).drop(
            "origin"
        ),
        [(day(1), day(2), 2, 12, 4, day(1)), (day(4), day(4), 1, 3, 3, day(4))],
    )


def test_chronically_late_month_requires_ten_flights_and_majority_disrupted(spark):
    months = [date(2021, 12, 1), *(date(2022, number, 1) for number in range(1, 5))]
    counts = [(6, 4), (6, 5), (5, 5), (10, 0), (9, 0)]
    flights = [
        row
        for month, (num_disrupted, num_normal) in zip(months, counts)
        for row in [
            *make_delayed_flights(
                *[31] * (num_disrupted - 1), *[30] * num_normal, fl_date=month
            ),
            make_flight(fl_date=month, cancelled=1),
        ]
    ]
    result = services.chronically_late_flights(
        make_flights_df(
            spark, flights + make_delayed_flights(*[99] * 10, fl_number=None)
        )
    )
    assert_rows_equal(
        result.drop(*services.SERVICE_KEY),
        [(months[0], months[1], 2, 21, 12), (MARCH, MARCH, 1, 10, 10)],
    )
