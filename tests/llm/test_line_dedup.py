"""Tests for line-level deduplication across documents."""

import pytest

from skyledger.llm import queries
from skyledger.llm.line_dedup import dedup_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    run_sql_definition,
    make_documents_df,
    get_physical_plan,
)

FOOTER = "All rights reserved"


def run_line_dedup(spark, rows, **options):
    return collect_multiset(
        dedup_lines(make_documents_df(spark, rows), **options).select(
            "row.doc_id", "n_dropped", "kept_text"
        )
    )


def test_keeps_duplicate_line_only_in_first_document(spark):
    rows = [
        (2, f"{FOOTER}\nmine\n\t{FOOTER.upper()}\r\n"),
        (1, f"{FOOTER}\n{FOOTER}"),
        (None, FOOTER),
        (3, "123456789\n123456789é\nÉtoile filante"),
        (4, "123456789\n123456789é\nétoile filante"),
        (4, "123456789\n123456789é\nétoile filante"),
        (4, "another text\n123456789é"),
    ]
    assert run_line_dedup(spark, rows) == collect_multiset(
        [
            (2, 2, "mine\n"),
            (1, 0, rows[1][1]),
            (None, 1, ""),
            (3, 0, rows[3][1]),
            *[(4, 1, "123456789\nétoile filante")] * 2,
            (4, 1, "another text"),
        ]
    )


def test_drops_all_occurrences_at_min_documents_without_keep_first(spark):
    rows = [
        (1, f"{FOOTER}\nonly in two texts\nonly in two texts"),
        (2, f"{FOOTER}\nonly in two texts"),
        (3, FOOTER),
    ]
    result = run_line_dedup(spark, rows, min_documents=3, keep_first=False)
    assert result == collect_multiset(
        [
            (1, 1, "only in two texts\nonly in two texts"),
            (2, 1, "only in two texts"),
            (3, 1, ""),
        ]
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_preserves_documents_without_shared_lines(spark, rows):
    assert run_line_dedup(spark, rows) == collect_multiset(
        (row[0], 0, row[1] or "") for row in rows
    )


def test_reassembles_document_with_many_lines(spark):
    lines = [f"line number {i}" for i in range(60_000)]
    result = run_line_dedup(spark, [(1, "\n".join(lines[::2])), (2, "\n".join(lines))])
    assert result[2, 30_000, "\n".join(lines[1::2])] == 1


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result = queries.deduplicated_lines(spark, sample_dir)
    assert collect_multiset(result) == run_sql_definition(
        "deduplicated_lines", sample_dir, "documents"
    )
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)
