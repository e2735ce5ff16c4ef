"""Tests that salted joins spread a hot key across tasks without changing results."""

import pytest
from pyspark.sql import functions as F

from skyledger.llm import salting
from skyledger.llm.line_dedup import dedup_lines
from skyledger.llm.salting import salted_join
from skyledger.llm.simhash import simhash_groups
from skyledger.llm.substring_dedup import dedup_passages
from skyledger.sources.scratch import materialize
from tests.faults import fail_first_task_attempt
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    generate_text,
    replace_words,
)

HOT_KEY_ROWS = 3000


@pytest.fixture
def rows(spark, monkeypatch):
    """Skewed rows: a third are exact duplicates with key 0, keys 1 to 9 are mildly skewed, and one key is null."""
    monkeypatch.setattr(salting, "ROWS_PER_PART", 10)
    key_expr = f"CASE WHEN id = 1 THEN null WHEN id % 3 = 0 THEN 0 WHEN id < 400 THEN id % 10 ELSE id % {HOT_KEY_ROWS} END"
    return spark.range(0, 3 * HOT_KEY_ROWS, 1, 40).selectExpr(
        f"{key_expr} AS key", "if(id % 3 = 0, 0, id) AS value"
    )


@pytest.fixture
def lookup(rows):
    key_counts = rows.groupBy("key").count().where("key IS NULL OR key % 2 = 0")
    return materialize(key_counts.withColumn("found", -F.col("key")))


@pytest.fixture
def plain_shuffles(spark):
    """Disable automatic broadcast joins and adaptive query execution."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_join_matches_unsalted_join(rows, lookup, how):
    assert collect_multiset(
        salted_join(rows, lookup, ["key"], how)
    ) == collect_multiset(rows.join(lookup.drop("count"), "key", how))


def test_hot_key_limit_and_inaccurate_counts_do_not_drop_rows(
    rows, lookup, monkeypatch
):
    monkeypatch.setattr(salting, "MAX_HOT_KEYS", 2)
    expected = collect_multiset(rows.join(lookup.drop("count"), "key"))
    for counts in (lookup, lookup.withColumn("count", F.lit(500)), lookup.limit(0)):
        assert (
            collect_multiset(salted_join(rows, lookup, ["key"], counts=counts))
            == expected
        )


def test_exact_duplicates_are_spread_across_partitions_despite_task_retries(
    rows, lookup, plain_shuffles
):
    joined = salted_join(fail_first_task_attempt(rows), lookup, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_task = collect_multiset(
        joined.where("key = 0 AND value = 0").select("task")
    )
    assert (
        rows_per_task.total() == HOT_KEY_ROWS
        and max(rows_per_task.values()) < HOT_KEY_ROWS / 3
    )


def test_rejects_full_outer_join(rows):
    with pytest.raises(ValueError, match="inner, left or semi"):
        salted_join(rows, rows, ["key"], "full")


@pytest.mark.parametrize("operator", [dedup_lines, dedup_passages, simhash_groups])
def test_salting_does_not_change_operator_results(spark, operator, monkeypatch):
    text = generate_text(400, "much copied")
    lightly_edited, heavily_edited = (
        [replace_words(text, range(n, 400, step)) for n in range(10)]
        for step in (400, 40)
    )
    texts = [
        *[text] * 10,
        *lightly_edited,
        *heavily_edited,
        *(f"{generate_text(40, n)}\nAll rights reserved" for n in range(10)),
    ]
    docs = materialize(
        make_documents_df(
            spark, [*enumerate(texts), (3, text), (None, text)], clashing=False
        )
    )
    expected = collect_multiset(operator(docs).selectExpr("to_json(struct(*))"))
    monkeypatch.setattr(salting, "ROWS_PER_PART", 1)
    assert collect_multiset(operator(docs).selectExpr("to_json(struct(*))")) == expected
