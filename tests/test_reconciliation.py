"""Test the shuffle cost of reconciling bronze row counts."""

from skyledger.quality.reconciliation import layer_reconciliation
from tests.builders import make_record, make_records_df, collect_sorted_rows
from tests.shuffles import count_shuffles


def test_exact_and_post_cast_duplicates_are_detected_in_one_shuffle(spark):
    records = [
        make_record(),
        make_record(),
        make_record(distance=300),
        make_record(taxi_in=4.0),
        make_record(fl_number=2),
        make_record(dest=None),
    ]
    result = layer_reconciliation(make_records_df(spark, records))
    assert count_shuffles(result, "distance") == 1
    assert collect_sorted_rows(result) == [("EX", 6, 1, 1, 2, 2, 2, 0, 0)]
