"""Changes between two states of a table, and replaying them."""

from __future__ import annotations

import pytest

from playtrail.operators.changes import apply_changes, same_rows, table_changes
from playtrail.plans import corrections
from tests.helpers import assert_same, duck_rows, rows_of


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_published_changes_match_duckdb(spark, request, which):
    d = request.getfixturevalue(which)
    expected = duck_rows(d, corrections.PUBLISHED_CHANGE_CAPTURE_SQL)
    assert {r[11] for r in expected} == {"INSERT", "DELETE"}
    assert_same(rows_of(corrections.published_change_capture(spark, d)), expected)


def test_copies_and_nulls(spark):
    table = lambda *rows: spark.createDataFrame(rows, "event int, place string")
    before = table((1, "a"), (1, "a"), (1, "a"), (2, None), (2, None), (3, "c"), (None, None))
    after = table((1, "a"), (2, None), (2, None), (3, "d"), (4, "e"), (4, "e"), (None, None))
    changes = table_changes(before, after, ["event"])
    assert {tuple(r) for r in changes.collect()} == {
        (1, "a", "DELETE", False, 2), (3, "c", "DELETE", True, 1), (3, "d", "INSERT", True, 1), (4, "e", "INSERT", False, 2)}
    assert rows_of(apply_changes(before, changes)) == rows_of(after)
    assert table_changes(after, after, ["event"]).isEmpty()
    with pytest.raises(Exception, match="lacks a row"):
        apply_changes(after, changes).collect()


def test_same_rows_in_any_order(spark):
    table = lambda *rows: spark.createDataFrame(rows, "event string, place string")
    rows = [("a", "b"), ("a", "b"), ("c", None), (None, None)]
    assert same_rows(table(*rows), table(*reversed(rows)))
    assert same_rows(table(), table())
    for other in ([("a", "b"), ("c", None), ("c", None), (None, None)], [("a", "b"), ("a", "b"), (None, "c"), (None, None)],
                  [("a", "b"), ("ab", ""), ("c", None), (None, None)], rows[1:], []):
        assert not same_rows(table(*rows), table(*other))


def test_states_are_compared_without_a_shuffle_of_rows(spark, small_dir, monkeypatch):
    compared = []
    monkeypatch.setattr(corrections, "table_changes", lambda *states: compared.append(states) or table_changes(*states))
    corrections.published_change_capture(spark, small_dir)
    assert len(compared) == 1
