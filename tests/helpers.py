"""Test helpers for collecting results, comparing against DuckDB, stubbing models and injecting failures."""

import json
import math
import uuid
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pytest
import regex

from matinee.operators.text import TextModel
from matinee.plans import shared_views
from matinee.sources.inputs import create_literal_df
from matinee.sources.journal import Journal


def connect_duckdb(data_dir, **results):
    """Return a DuckDB connection with the input tables, shared views and any Spark results registered by name."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    for name in ("calendar_days", "daily_totals", "observations", "scored_predictions"):
        connection.execute(
            f"create temporary view {name} as {shared_views()} from {name}"
        )
    for name, result_df in results.items():
        connection.register(name, result_df.toArrow())
    return connection


def scalar(connection, sql):
    return connection.execute(sql).fetchone()[0]


def _row_sort_key(row):
    return [
        (value is None, f"{value:.9e}" if isinstance(value, float) else value)
        for value in row
    ]


def to_sorted_tuples(result):
    """Return the rows of a DataFrame or Arrow table as sorted tuples."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def _values_match(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs


def assert_same_rows(result_df, connection, sql):
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = result_df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_same_keys(connection, ours, theirs):
    """Assert that two queries return the same rows, including duplicate counts."""
    for left, right in ((ours, theirs), (theirs, ours)):
        assert (
            connection.execute(
                f"from (({left}) except all ({right})) limit 3"
            ).fetchall()
            == []
        )


def apply_to_values(spark, values, data_type, operator):
    """Apply an operator to a DataFrame with a ``value`` column and return its ``result`` column in input order."""
    df = create_literal_df(spark, enumerate(values), f"id int, value {data_type}")
    return (
        operator(df)
        .select("id", "result")
        .toArrow()
        .sort_by("id")["result"]
        .to_pylist()
    )


def evaluate(spark, values, data_type, expression):
    """Evaluate an expression over the ``value`` column for each input value."""
    return apply_to_values(
        spark, values, data_type, lambda df: df.withColumn("result", expression)
    )


def tokenize_words(text):
    return [word.lower() for word in regex.findall(r"[\p{L}\p{M}]+", text)]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark, action):
    """Run ``action`` and return the total number of shuffle records written by its jobs."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def make_row_model(predict_row, log_dir=None):
    """Build a stub model that calls ``predict_row`` on each row and logs input batches to ``log_dir``, if given."""

    def predict_batch(*columns):
        if log_dir:
            (Path(log_dir) / f"{uuid.uuid4().hex}.json").write_text(
                json.dumps(list(zip(*columns)))
            )
        return list(map(predict_row, *columns))

    return TextModel(lambda: predict_batch, batch_size=8)


def read_logged_calls(log_dir):
    return sorted(
        call
        for path in Path(log_dir).glob("*.json")
        for call in json.loads(path.read_text())
    )


@contextmanager
def stopping_at_commit(number, after):
    """Inject a failure just before or after the ``number``-th commit, and assert that it is raised."""
    original_write = Journal.write
    commit_counter = count(1)

    def write_with_failure(*args):
        should_fail = next(commit_counter) == number
        if after or not should_fail:
            original_write(*args)
        if should_fail:
            raise InterruptedError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Journal, "write", write_with_failure)
        yield
