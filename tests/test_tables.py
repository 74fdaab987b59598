"""Tests for schema enforcement and atomic table writes."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, lit

from matinee.operators.updates import additive_merge
from matinee.sources import tables
from matinee.sources.inputs import create_literal_df, read_input
from matinee.sources.journal import ConcurrentWriteError, Journal
from matinee.sources.schemas import bind_by_name, bind_by_position
from matinee.sources.tables import Batch, StoredTable, partition_by_month
from tests.helpers import to_sorted_tuples

JANUARY = date(2024, 1, 5)
MARCH = date(2024, 3, 5)
SUM_BY_DAY = additive_merge(["day"])


@pytest.fixture
def totals(spark):
    return lambda *rows: create_literal_df(spark, rows, "day date, n bigint")


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"), partition_by_month("day"))


def test_bind_by_position_casts_columns_and_rounds_half_away_from_zero(spark):
    df = spark.sql("select 2.5 as b, -2.5d as b, 7 as a, 1.005 as c")
    bound_df = bind_by_position(
        df, "w int not null, x bigint, y string, z decimal(4,2)"
    )
    assert bound_df.first().asDict() == {
        "w": 3,
        "x": -3,
        "y": "7",
        "z": Decimal("1.01"),
    }
    with pytest.raises(ValueError, match="declares 1 columns"):
        bind_by_position(df, "w int")


def test_bind_by_name_fills_missing_columns_with_null_only_if_nullable(spark):
    df = spark.sql("select 1 as b")
    assert to_sorted_tuples(bind_by_name(df, "a string, b int")) == [(None, 1)]
    with pytest.raises(Exception, match="Column a is declared not null"):
        bind_by_name(df, "a string not null, b int").collect()
    with pytest.raises(ValueError, match="does not declare"):
        bind_by_name(df, "a string")


def test_read_input_reports_missing_columns(spark, tmp_path):
    spark.sql("select 'Adult' as ticket_type").write.parquet(
        str(tmp_path / "ticket_types.parquet")
    )
    with pytest.raises(
        ValueError, match=r"ticket_types .* lacks the columns \['price'\]"
    ):
        read_input(spark, str(tmp_path), "ticket_types")


def test_replace_overwrites_table_and_preserves_reader_snapshot(table, totals):
    with pytest.raises(FileNotFoundError):
        table.read()
    snapshot_df = table.replace(totals((JANUARY, 1), (None, 2)))
    assert to_sorted_tuples(table.replace(totals((MARCH, 3)))) == [(MARCH, 3)]
    assert to_sorted_tuples(snapshot_df) == [(JANUARY, 1), (None, 2)]
    assert len(table.unused_folders()) == 1 and not table.folders()[0].startswith(
        table.unused_folders()[0]
    )
    assert to_sorted_tuples(table.replace(totals())) == []


def test_merge_rewrites_only_affected_partitions_and_applies_each_batch_once(
    table, totals
):
    table.merge(totals((JANUARY, 1), (MARCH, None)), SUM_BY_DAY, Batch("till", 0))
    january_folder, march_folder = table.folders()
    for batch in (
        Batch("till", 1),
        Batch("till", 1),
        Batch("till", 0),
        Batch("web", 0),
    ):
        table.merge(totals((MARCH, 10)), SUM_BY_DAY, batch)
    table.merge(totals(), SUM_BY_DAY)
    assert to_sorted_tuples(table.read()) == [(JANUARY, 1), (MARCH, 20)]
    assert january_folder in table.folders() and march_folder not in table.folders()
    assert to_sorted_tuples(table.read(near=totals((date(2024, 1, 31), 0)))) == [
        (JANUARY, 1)
    ]


def test_partitioning_persists_when_table_is_reopened(spark, table, totals):
    table.replace(totals((JANUARY, 1), (MARCH, 2)))
    StoredTable(spark, table.path).merge(totals((MARCH, 10)), SUM_BY_DAY)
    assert to_sorted_tuples(table.read()) == [(JANUARY, 1), (MARCH, 12)]


def test_failed_write_leaves_table_unchanged_and_batch_uncommitted(table, totals):
    table.replace(totals((JANUARY, 1), (MARCH, 2)))
    failing_expr = expr("if(n = 2, raise_error('stopped'), n)")
    with pytest.raises(Exception, match="stopped"):
        table.merge(
            totals((MARCH, 5)),
            lambda target_df, _: target_df.withColumn("n", failing_expr),
            Batch("till"),
        )
    assert to_sorted_tuples(table.read()) == [
        (JANUARY, 1),
        (MARCH, 2),
    ] and not table.holds(Batch("till"))


def test_append_enforces_schema_and_rewrite_excludes_note_columns_from_table(
    table, totals
):
    for batch in (Batch("a"), Batch("a"), Batch("b")):
        table.append(totals((JANUARY, 1)), batch)
    with pytest.raises(ValueError, match="do not fit"):
        table.append(totals((MARCH, 1)).withColumn("n", lit("one")))
    annotated_df = table.rewrite(
        lambda df: df.selectExpr("day", "n + 1 as n", "n as was"), notes=["was"]
    )
    assert (
        to_sorted_tuples(annotated_df) == [(JANUARY, 2, 1)] * 2
        and to_sorted_tuples(table.read()) == [(JANUARY, 2)] * 2
    )


def test_exceeding_max_appends_triggers_compaction(table, totals, monkeypatch):
    monkeypatch.setattr(tables, "MAX_APPENDS", 2)
    for n in range(3):
        table.append(totals((JANUARY, n)), Batch("till", n))
    assert len(table.folders()) == 1 and table.last_batch("till") == 2
    assert to_sorted_tuples(table.read()) == [(JANUARY, n) for n in range(3)]


def test_journal_rejects_concurrent_write(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.write(1, {"by": "première"})
    with pytest.raises(ConcurrentWriteError):
        journal.write(1, {"by": "second"})
    assert journal.latest() == (1, {"by": "première"})
