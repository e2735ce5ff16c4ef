"""Tests for shuffle-efficient duplicate detection."""

from skyledger.plans.cleaning import read_clean_flights, read_clean_flights_in_batches
from tests.builders import collect_sorted_rows


def test_batched_cleaning_matches_unbatched_cleaning(spark, awkward_dir):
    assert collect_sorted_rows(
        read_clean_flights_in_batches(spark, awkward_dir)
    ) == collect_sorted_rows(read_clean_flights(spark, awkward_dir))
