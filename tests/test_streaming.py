"""Tests for the streaming jobs, run one micro-batch at a time against a file source."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from matinee.operators import distribution
from matinee.sources.inputs import create_literal_df
from matinee.sources.schemas import INPUT_SCHEMAS
from matinee.sources.tables import (
    Batch,
    StoredTable,
    partition_by_hash,
    partition_by_month,
)
from matinee.streaming import reviews, sales
from matinee.streaming.runner import read_stream, replay_as_stream, start
from tests.helpers import count_shuffled_rows, to_sorted_tuples

DAY = date(2024, 6, 1)


@pytest.fixture
def table(spark, tmp_path):
    return lambda name, date_col: StoredTable(
        spark, str(tmp_path / name), partition_by_month(date_col)
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to the source directory and restarts the stream to process them."""

    def append_and_process(source, handler, *rows):
        source_dir = str(tmp_path / "inbox")
        schema = INPUT_SCHEMAS[source]
        create_literal_df(spark, rows, schema).coalesce(1).write.parquet(
            source_dir, mode="append"
        )
        start(
            read_stream(spark, source_dir, schema, 1),
            handler,
            str(tmp_path / "checkpoint"),
        ).awaitTermination()

    return append_and_process


def make_posting(qty, posted_on=DAY):
    return 1, DAY, "Adult", qty, Decimal(qty), datetime(*posted_on.timetuple()[:3], 23)


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_all_rows_across_batches_and_copies_input_only_when_needed(
    spark, tmp_path, files
):
    spark.range(0, 120, 1, files).write.parquet(str(tmp_path / "rows"))
    stream = replay_as_stream(
        spark, str(tmp_path / "rows"), "id bigint", 3, str(tmp_path / "landing")
    )
    batches = {}
    start(
        stream,
        lambda df, batch: batches.update({batch: to_sorted_tuples(df)}),
        str(tmp_path / "state"),
    ).awaitTermination()
    assert [batch.number for batch in batches] == [0, 1, 2] and all(
        batch.source for batch in batches
    )
    assert sorted(sum(batches.values(), [])) == [(n,) for n in range(120)]
    assert (tmp_path / "landing").exists() == (files == 1)


def test_daily_totals_deduplicate_postings_and_include_late_arrivals(table, deliver):
    totals = table("totals", "ticket_date")
    handler = sales.update_daily_totals(totals, table("seen", "posted_at"))
    deliver(
        "ticket_sales",
        handler,
        make_posting(5),
        make_posting(5),
        make_posting(1, date(2024, 6, 2)),
    )
    assert to_sorted_tuples(totals.read()) == [(1, DAY, "Adult", 2, 6, 6, 0)]
    deliver("ticket_sales", handler, make_posting(5), make_posting(2, date(2025, 1, 1)))
    assert to_sorted_tuples(totals.read()) == [(1, DAY, "Adult", 3, 8, 8, 1)]


def test_interval_alert_is_raised_cleared_and_raised_again(spark, table, deliver):
    bounds_by_run_date = {
        date(2024, 5, 1): (0.0, 1.0),
        date(2024, 5, 2): (10.0, 20.0),
        date(2024, 5, 3): (None, 99.0),
    }
    predictions = [
        (1, '"Adult"', datetime(2024, 6, 1), None, *bounds, "m", day)
        for day, bounds in bounds_by_run_date.items()
    ]
    intervals = table("intervals", "ticket_date")
    alerts = table("alerts", "ts")
    intervals.replace(
        sales.latest_intervals(
            create_literal_df(spark, predictions, INPUT_SCHEMAS["past_predictions"])
        )
    )
    handler = sales.update_interval_alerts(
        intervals, table("actuals", "ticket_date"), alerts
    )
    for qty, expected in [(4, [(4, "below")]), (6, []), (11, [(21, "above")])]:
        deliver("ticket_sales", handler, make_posting(qty))
        assert to_sorted_tuples(alerts.read().select("actual", "direction")) == expected


def test_out_of_order_edit_is_counted_but_not_applied(spark, table, deliver, tmp_path):
    reviews_table = StoredTable(
        spark, str(tmp_path / "reviews"), partition_by_hash("review_id", 16)
    )
    archive = [
        (1, datetime(2024, 1, 1), "sent"),
        (2, datetime(2024, 2, 1), "untouched"),
    ]
    archive = create_literal_df(
        spark, archive, "review_id bigint, review_date timestamp_ntz, offer string"
    )
    reviews_table.replace(reviews.init_edit_columns(archive))
    folders_before = set(reviews_table.folders())
    handler = reviews.apply_offer_edits(reviews_table, table("seen", "edited_at"))
    withdrawal = (8, 1, None, None, datetime(2024, 10, 1))
    deliver("offer_edits", handler, withdrawal)
    deliver(
        "offer_edits", handler, withdrawal, (9, 1, None, "older", datetime(2024, 9, 1))
    )
    edited_df = reviews_table.read().select("review_id", "offer", "edit_id", "n_edits")
    assert to_sorted_tuples(edited_df) == [(1, None, 8, 2), (2, "untouched", None, 0)]
    assert (
        len(folders_before) == 2
        and len(folders_before & set(reviews_table.folders())) == 1
    )


def make_daily_postings(spark, day_offsets, qty):
    """Create one posting per day for each of ten cinemas, with days given as offsets from ``DAY``."""
    dates = [DAY + timedelta(offset) for offset in day_offsets]
    rows = [
        (cinema_id, day, *make_posting(qty, day)[2:])
        for day in dates
        for cinema_id in range(10)
    ]
    return create_literal_df(spark, rows, INPUT_SCHEMAS["ticket_sales"])


def test_postings_for_new_dates_are_shuffled_once(spark, table):
    totals = table("totals", "ticket_date")
    handler = sales.update_daily_totals(totals, table("seen", "posted_at"))
    handler(make_daily_postings(spark, range(-5, 0), 1), Batch("till", 0))
    assert (
        1_000
        <= count_shuffled_rows(
            spark,
            lambda: handler(
                make_daily_postings(spark, range(100), 1), Batch("till", 1)
            ),
        )
        < 1_200
    )
    assert totals.read().count() == 1_050


def test_overlapping_batches_aggregate_correctly_across_range_partitions(
    spark, table, monkeypatch
):
    monkeypatch.setattr(distribution, "_MOST_ROWS_PER_RANGE", 130)
    totals = table("totals", "ticket_date")
    handler = sales.update_daily_totals(totals, table("seen", "posted_at"))
    for batch_id, (day_offsets, qty) in enumerate(
        [(range(20, 40), 1), (range(60), 2), (range(30, 50), 1)]
    ):
        handler(make_daily_postings(spark, day_offsets, qty), Batch("till", batch_id))
    expected = [
        (cinema_id, DAY + timedelta(offset), 2 + (20 <= offset < 50))
        for cinema_id in range(10)
        for offset in range(60)
    ]
    assert (
        to_sorted_tuples(totals.read().select("cinema_id", "ticket_date", "qty"))
        == expected
    )


def test_postings_for_dates_without_prediction_interval_are_not_shuffled(spark, table):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    prediction = (
        1,
        '"Adult"',
        datetime(2024, 6, 1),
        None,
        10.0,
        20.0,
        "m",
        date(2024, 5, 1),
    )
    intervals = table("intervals", "ticket_date")
    alerts = table("alerts", "ts")
    intervals.replace(
        sales.latest_intervals(
            create_literal_df(spark, [prediction], INPUT_SCHEMAS["past_predictions"])
        )
    )
    handler = sales.update_interval_alerts(
        intervals, table("actuals", "ticket_date"), alerts
    )
    assert (
        0
        < count_shuffled_rows(
            spark,
            lambda: handler(make_daily_postings(session, range(200), 4), Batch("till")),
        )
        < 500
    )
    assert to_sorted_tuples(alerts.read().select("actual", "direction")) == [
        (4, "below")
    ]
