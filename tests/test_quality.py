"""Test each data quality check on small inputs with hand-computed results. The data defects are synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from skyledger.plans.changes import gold_as_of, build_version_history
from skyledger.plans.cleaning import read_clean_flights
from skyledger.quality import (
    continuity,
    duplicates,
    lookups,
    plausibility,
    profiles,
    reconciliation,
)
from skyledger.schema import CAUSE_COLUMNS, FLIGHT_KEY, ROUTE_GROUP_KEY
from tests.builders import (
    make_change,
    make_changes_df,
    make_delayed_flights,
    make_flight,
    make_flights_df,
    make_record,
    make_records_df,
)
from tests.comparison import assert_rows_equal


def month(number: int) -> date:
    return date(2022, number, 1)


@pytest.fixture
def lists(spark) -> tuple:
    airports = spark.sql(
        "VALUES ('AAA', 'Aton, AA'), ('BBB', NULL) AS listed(airport_code, city)"
    )
    return airports, spark.sql("SELECT 'EX' AS airline_code, 'Example Air' AS airline")


def test_missing_value_profile_assigns_each_value_to_one_category(spark):
    values = [None, "NaN", "nan", " NaN ", "", "  ", "\t", "NaNa", "5"]
    records = [make_record(arr_delay=value) for value in values]
    records += [
        make_record(arr_delay="NaN", cancelled=flag)
        for flag in ("1", " +1.00 ", "1e0", "2")
    ]
    profile = profiles.missing_value_profile(make_records_df(spark, records))
    assert profile.count() == 32
    assert_rows_equal(
        profile.where("column_name = 'arr_delay'"),
        [("arr_delay", 13, 1, 5, 2, 2, 3, 2)],
    )


def test_delay_cause_coverage_assigns_first_matching_status(spark):
    flights = [
        make_flight(cancelled=1, diverted=1),
        make_flight(cancelled=2, diverted=1, arr_delay=None),
        make_flight(cancelled=None, arr_delay=None, airline_code=None),
        make_flight(arr_delay=14.9),
        make_flight(arr_delay=15, **dict.fromkeys(CAUSE_COLUMNS, 0)),
        *make_delayed_flights(15, delay_due_nas=0),
        *make_delayed_flights(99, 99),
    ]
    columns = [
        "airline_code",
        "status",
        "flights",
        "with_nas",
        "none_recorded",
        "all_recorded",
        "recorded_pct",
    ]
    assert_rows_equal(
        profiles.delay_cause_coverage(make_flights_df(spark, flights)).select(columns),
        [
            *(
                ("EX", status, 1, 0, 1, 0, 0)
                for status in ("cancelled", "diverted", "on_time")
            ),
            (None, "unknown", 1, 0, 1, 0, 0),
            ("EX", "late", 4, 2, 2, 1, 50),
        ],
    )


def test_sample_size_bands_include_empty_bands_and_respect_bounds(spark):
    delays_by_city = {
        None: [2] * 9,
        "b": [0] * 10,
        "c": [6] * 49,
        "d": [None] * 20,
        "e": [1] * 100,
    }
    flights = [
        row
        for city, delays in delays_by_city.items()
        for row in make_delayed_flights(*delays, dest_city=city)
    ]
    assert_rows_equal(
        profiles.route_sample_size_bands(make_flights_df(spark, flights)),
        [
            ("1-9", 1, 9, 0, 2, 2, None),
            ("10-49", 3, 79, 1, 0, 6, math.sqrt(18)),
            ("50-99", 0, 0, 0, None, None, None),
            ("100+", 1, 100, 0, 1, 1, None),
        ],
    )


def test_measure_profile_includes_all_null_columns(spark):
    flights = [
        *make_delayed_flights(-1, -1, 5, None),
        make_flight(fl_date=date(2023, 1, 1)),
    ]
    profile = profiles.measure_profile(make_flights_df(spark, flights))
    assert_rows_equal(
        profile.where(
            "column_name = 'arr_delay' OR column_name = 'delay_due_nas' AND flight_year = 2022"
        ),
        [
            (2022, "arr_delay", 1, 3, 2, 2, -1, 5, 1, math.sqrt(12)),
            (2023, "arr_delay", 0, 1, 1, 0, 0, 0, 0, None),
            (2022, "delay_due_nas", 4, 0, 0, 0, None, None, None, None),
        ],
    )


def test_duplicates_are_classified_as_exact_cosmetic_or_conflict(spark):
    records = [
        *[make_record(fl_number=None)] * 2,
        *(make_record(fl_number=number) for number in ("1", "01", "01")),
        make_record(fl_number=2),
        make_record(fl_number=2, distance=None, arr_delay=9),
        make_record(fl_number=3),
        make_record(fl_number=3, distance="far"),
    ]
    assert_rows_equal(
        duplicates.duplicate_flight_audit(make_records_df(spark, records)).drop(
            "fl_date", *ROUTE_GROUP_KEY
        ),
        [
            (None, 2, 1, 1, "exact", ""),
            (1, 3, 2, 1, "cosmetic", ""),
            (2, 2, 2, 2, "conflict", "arr_delay,distance"),
        ],
    )


def test_deduplication_prefers_fewest_violations_then_fewest_nulls(spark):
    flights = [
        make_flight(fl_number=1, distance=-1),
        make_flight(fl_number=1, distance=None),
        *(make_flight(fl_number=2, distance=miles) for miles in (None, 500, 400)),
        make_flight(fl_number=3, distance=0),
        *(make_flight(fl_number=None, distance=miles) for miles in (1, 2)),
    ]
    resolved = duplicates.resolved_flights(make_flights_df(spark, flights))
    assert_rows_equal(
        resolved.select("fl_number", "distance", "versions", "broken_rules"),
        [
            (1, None, 2, 0),
            (2, 400, 3, 0),
            (3, 0, 1, 1),
            (None, 1, 1, 0),
            (None, 2, 1, 0),
        ],
    )


def test_reconciliation_accounts_for_every_bronze_row(spark):
    records = [
        *[make_record()] * 3,
        make_record(distance="300"),
        make_record(fl_number=2),
        make_record(dest="SMALL"),
        *(
            make_record(dest="UNTIMED", fl_number=number, arr_delay="NaN")
            for number in (1, 2)
        ),
        *[make_record(airline_code=None, fl_date=None)] * 2,
    ]
    assert_rows_equal(
        reconciliation.layer_reconciliation(
            make_records_df(spark, records), min_flights=2
        ),
        [("EX", 8, 0, 2, 1, 5, 1, 2, 2), (None, 2, 2, 0, 0, 0, 0, 0, 0)],
    )


def test_gold_variants_differ_on_duplicates_and_routes_with_all_null_delays(spark):
    records = [
        *(make_record(dest_city=None, arr_delay=delay) for delay in (0, 30, 30)),
        make_record(dest_city="untimed", arr_delay=None),
        make_record(dest_city="alike", cancelled=None),
    ]
    result = reconciliation.gold_variant_diff(
        make_records_df(spark, records), min_flights=1
    )
    assert_rows_equal(
        result.drop(*ROUTE_GROUP_KEY[:-1]),
        [
            (None, "differs", 2, 3, 15, 20, 0, 0),
            ("untimed", "raw_only", None, 1, None, None, None, 0),
        ],
    )


def test_change_log_reports_inserted_deleted_and_updated_groups(spark):
    bulk_flights = [make_flight(dest=dest) for dest in ("GOES", "CHANGES", "RESTATED")]
    changes = [
        make_change(1, 0, withdrawn=True, dest="GOES"),
        make_change(2, 0, dest="CHANGES", arr_delay=8),
        make_change(3, 0, dest="RESTATED"),
        make_change(4, 0, dest="COMES", arr_delay=3),
    ]
    log = reconciliation.gold_change_log(
        make_flights_df(spark, bulk_flights),
        make_changes_df(spark, changes),
        min_flights=1,
    )
    assert_rows_equal(
        log.select("dest", "status", "before_avg_arr_delay", "after_avg_arr_delay"),
        [
            ("GOES", "before_only", 0, None),
            ("CHANGES", "differs", 0, 8),
            ("COMES", "after_only", None, 3),
        ],
    )


def test_rule_violations_are_flagged_only_beyond_tolerance(spark):
    cases = [
        (
            {
                "arr_delay": 1,
                "delay_due_nas": 2,
                "crs_dep_time": 2400,
                "crs_arr_time": None,
                "distance": None,
            },
            [],
        ),
        ({"diverted": None, "arr_delay": None}, ["flag"]),
        (
            {"cancelled": 1, "cancellation_code": "a"},
            ["cancelled_but_arrived", "cancellation_code"],
        ),
        ({"arr_delay": None, "distance": 0}, ["delay_missing", "distance"]),
        (
            {"arr_delay": 1.5, "delay_due_nas": 0, "crs_arr_time": 1060},
            ["cause_sum", "elapsed", "clock"],
        ),
    ]
    flights = make_flights_df(
        spark,
        [
            make_flight(fl_number=number, **fields)
            for number, (fields, _) in enumerate(cases)
        ],
    )
    assert_rows_equal(
        plausibility.flight_rule_violations(flights).select("fl_number", "rule_name"),
        [(number, rule) for number, (_, rules) in enumerate(cases) for rule in rules],
    )


def test_outliers_exceed_twenty_mads_with_mad_floor_of_one_minute(spark):
    flights = [
        *make_delayed_flights(*[5] * 6, 25, 26, 26, -16),
        *make_delayed_flights(*[5] * 8, 999, None, dest="SMALL"),
    ]
    outliers = plausibility.route_delay_outliers(make_flights_df(spark, flights)).drop(
        *FLIGHT_KEY
    )
    assert_rows_equal(
        outliers, [(26, 10, 5, 0, 21), (26, 10, 5, 0, 21), (-16, 10, 5, 0, -21)]
    )


def test_lookup_mismatches_report_unknown_codes_and_differing_names(spark, lists):
    flights = [
        make_flight(origin_city=None),
        make_flight(origin_city=None, fl_date=month(5), airline_code=None, dest="bbb"),
    ]
    assert_rows_equal(
        lookups.lookup_mismatches(make_flights_df(spark, flights), *lists).drop(
            "last_date"
        ),
        [
            ("origin", "AAA", None, "name_differs", "Aton, AA", 2, month(3)),
            ("airline", None, "Example Air", "unknown_code", None, 1, month(5)),
            ("dest", "bbb", "Beeton, BB", "unknown_code", None, 1, month(5)),
        ],
    )


def test_conformed_route_stats_normalize_codes_and_outdated_names(spark, lists):
    flights = [
        make_flight(airline="Old Name", arr_delay=10),
        make_flight(airline_code=" ex", origin="aaa ", arr_delay=None, cancelled=1),
        *make_delayed_flights(1, 3, airline_code=None),
        make_flight(dest="SMALL"),
    ]
    assert_rows_equal(
        lookups.conformed_route_stats(
            make_flights_df(spark, flights), *lists, min_flights=2
        ).drop("origin", "dest"),
        [
            ("EX", "Example Air", "Aton, AA", None, 2, 2, 10, 50),
            (None, None, "Aton, AA", None, 2, 1, 2, 0),
        ],
    )


def test_name_history_ignores_spurious_names_and_keeps_rare_codes(spark):
    names_by_month = {
        1: ["Typo"],
        2: ["Old"] * 3 + ["Typo"],
        3: ["New"] * 2,
        5: ["New"] * 3,
        6: ["New", "Old"],
    }
    flights = [
        make_flight(airline=name, fl_date=month(number))
        for number, names in names_by_month.items()
        for name in names
    ]
    flights += [
        make_flight(airline_code="WY", airline=name, fl_date=month(number))
        for number, name in enumerate("ABB", 1)
    ]
    assert_rows_equal(
        lookups.name_history(make_flights_df(spark, flights))
        .where("kind = 'airline'")
        .drop("kind"),
        [
            ("EX", 1, "Old", month(1), month(3), False, 3, 4),
            ("EX", 2, "New", month(5), month(6), True, 4, 1),
            ("WY", 1, "B", month(1), month(3), True, 2, 1),
        ],
    )


def test_name_history_counts_all_occurrences_of_each_code(spark, sample_dir):
    flights = read_clean_flights(spark, sample_dir)
    mentions = flights.selectExpr(
        "stack(3, airline_code, airline, origin, origin_city, dest, dest_city) (code, name)"
    )
    totals = (
        lookups.name_history(flights)
        .groupBy("code")
        .agg(F.expr("sum(mentions + other_mentions)"))
    )
    assert_rows_equal(totals, mentions.dropna().groupBy("code").count().collect())


def test_detects_gaps_between_reporting_days(spark):
    days = [date(2020, 2, 27), date(2020, 2, 28), date(2020, 2, 28), date(2020, 3, 2)]
    flights = [
        make_flight(fl_date=day, airline_code=code)
        for day in days
        for code in ("EX", None)
    ]
    gaps = continuity.reporting_gaps(make_flights_df(spark, flights))
    assert_rows_equal(gaps, [("EX", date(2020, 2, 29), date(2020, 3, 1), 2, 2, 1)])


def test_drift_compares_only_consecutive_months_with_enough_flights(spark):
    delays_by_month = {
        1: [14] * 30,
        2: [15] * 30,
        3: [59] * 30,
        4: [0] * 29,
        5: [0] * 30,
    }
    flights = [
        row
        for number, delays in delays_by_month.items()
        for row in make_delayed_flights(*delays, fl_date=month(number))
    ]
    assert_rows_equal(
        continuity.monthly_delay_drift(make_flights_df(spark, flights)),
        [
            ("EX", month(2), 30, 30, 2 * 30 / 35 * math.log(31), True),
            ("EX", month(3), 30, 30, 0, False),
        ],
    )


SEPTEMBER = date(2023, 9, 1)
BULK_FLIGHTS = [
    make_flight(fl_date=SEPTEMBER, fl_number=number, airline_code=None)
    for number in (1, 1, 2)
]
CHANGE_FEED = [
    make_change(1, hour=719.9, fl_date=SEPTEMBER, airline_code=None, arr_delay=15),
    *[
        make_change(
            2,
            hour=1,
            lag_hours=719,
            withdrawn=True,
            fl_date=SEPTEMBER,
            airline_code=None,
            fl_number=2,
        )
    ]
    * 2,
]


def test_monthly_restatement_cutoff_is_midnight_utc(spark):
    result = continuity.monthly_restatement(
        make_flights_df(spark, [*BULK_FLIGHTS, make_flight()]),
        make_changes_df(spark, CHANGE_FEED),
    )
    assert_rows_equal(result, [(None, SEPTEMBER, 2, 1, 1, 1, 7.5, 15, 1)])


def test_gold_as_of_supports_only_dates_from_bulk_load_end(spark):
    def get_metrics_as_of(day: date):
        gold = gold_as_of(
            make_flights_df(spark, BULK_FLIGHTS),
            make_changes_df(spark, CHANGE_FEED),
            day,
            min_flights=1,
        )
        return gold.select("total_flights", "avg_arr_delay_min")

    for day, expected in {
        SEPTEMBER: (3, 0),
        date(2023, 9, 30): (2, 7.5),
        date(2023, 10, 1): (1, 15),
    }.items():
        assert_rows_equal(get_metrics_as_of(day), [expected])
    with pytest.raises(ValueError, match="flights up to 2023-09-01"):
        get_metrics_as_of(date(2020, 12, 31))


def test_version_history_skips_noop_updates_and_never_marks_deletes_current(spark):
    changes = [
        make_change(3, 1, arr_delay=5),
        make_change(2, 1),
        make_change(4, 2, arr_delay="5.0"),
        make_change(1, 3, withdrawn=True),
    ]
    history = build_version_history(
        make_changes_df(
            spark, [*changes, changes[0], make_change(9, 0, fl_number=None)]
        )
    )
    hours_valid = (F.unix_seconds("valid_to") - F.unix_seconds("valid_from")) / 3600
    assert_rows_equal(
        history.select("version_no", "change_id", hours_valid, "is_current"),
        [(1, 2, 0, False), (2, 3, 2, False), (3, 1, None, False), (1, 9, None, True)],
    )
