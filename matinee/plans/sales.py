"""Jobs that load, validate and maintain the date dimension and sales tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, lower, trim, when

from matinee.functions.dates import weekend_flag
from matinee.functions.numbers import uniform_integer
from matinee.functions.strings import map_to_label
from matinee.operators.calendar import (
    Period,
    calendar,
    holiday_flag,
    join_to_calendar,
    filter_recent,
)
from matinee.operators.distribution import (
    cached,
    lookup_join,
    repartition_for_parallelism,
)
from matinee.operators.pricing import (
    amount_to_units,
    fill_missing_amounts,
    scale_by_rules,
)
from matinee.operators.totals import (
    SALE_KEY,
    merge_postings,
    recompute_incomplete_days,
    sales_totals,
)
from matinee.plans.chain import (
    CALENDAR,
    CALENDAR_DAYS,
    CALENDAR_START,
    REPORT_DAY,
    Workspace,
    publish_view,
)
from matinee.sources.inputs import create_literal_df
from matinee.sources.schemas import CALENDAR_TABLE_SCHEMA, bind_by_position
from matinee.sources.tables import Batch, partition_by_month
from matinee.sources.till_exports import SALE_FIELDS, parse_till_lines

# Revenue multipliers, in order: holiday weekday, holiday weekend, term-time weekday, term-time weekend.
DEMAND_FACTORS = {
    "Adult": ("3", "4", "2", "2.5"),
    "Child": ("4", "4", "0.5", "2"),
    "Senior": ("1", "0.8", "2", "1.75"),
}
# Minimum and maximum daily base revenue.
BASE_TAKINGS = {"Adult": (1250, 1500), "Child": (800, 900), "Senior": (700, 750)}

DELIVERY_DAYS = (date(2025, 1, 1), date(2025, 2, 1))


def calendar_dimension_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = CALENDAR_START,
    days: int = CALENDAR_DAYS,
) -> DataFrame:
    """Overwrite ``date_dim`` with one row per date and ticket type, including date features and the holiday flag."""
    workspace = Workspace(spark, data_dir, output_dir)
    calendar_df = calendar(workspace.ticket_types(), Period.starting(start, days))
    return workspace.table("date_dim").replace(
        bind_by_position(calendar_df, CALENDAR_TABLE_SCHEMA)
    )


def ticket_sales_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the till exports into ``till_sales`` and quarantine invalid lines in ``till_quarantine``.

    Returns every stored line with its status: ``loaded`` (with the parsed values) or ``rejected``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    with cached(
        parse_till_lines(repartition_for_parallelism(workspace.input("till_exports")))
    ) as parsed_df:
        loaded_df = workspace.table("till_sales").replace(
            parsed_df.filter("reason is null").select("line_id", *SALE_FIELDS)
        )
        rejected_df = workspace.table("till_quarantine").replace(
            parsed_df.filter("reason is not null").drop(*SALE_FIELDS)
        )
    return loaded_df.selectExpr(
        "line_id", "'loaded' as status", *SALE_FIELDS
    ).unionByName(
        rejected_df.selectExpr("line_id", "'rejected' as status"),
        allowMissingColumns=True,
    )


def till_export_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines by export file and reason, with the first line ID, to report back to the source site."""
    parsed_df = parse_till_lines(
        repartition_for_parallelism(Workspace(spark, data_dir).input("till_exports"))
    )
    counts_df = parsed_df.groupBy("file_name", "reason").agg(
        expr("count(*) as n_lines"), expr("min(line_id) as first_line_id")
    )
    share = expr("n_lines / sum(n_lines) over (partition by file_name)")
    return counts_df.withColumn("share_of_file", share).filter("reason is not null")


def ticket_sales_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``ticket_sales_enriched`` view: sales with date features, and nulls for dates without sales."""
    workspace = Workspace(spark, data_dir)
    sales_df = workspace.input("ticket_sales").drop("posted_at")
    calendar_df = calendar(workspace.ticket_types(), CALENDAR)
    enriched_df = join_to_calendar(
        sales_df,
        calendar_df,
        {"ticket_date": "date_value", "ticket_type": "ticket_type"},
    )
    return publish_view(enriched_df, "ticket_sales_enriched")


def recent_sales_explore(
    spark: SparkSession, data_dir: str, today: date | None = REPORT_DAY, days: int = 60
) -> DataFrame:
    """Return enriched sales from ``days`` days ago onwards, for exploring weekend and holiday peaks."""
    return filter_recent(
        ticket_sales_enrich(spark, data_dir), "date_value", days, today
    )


def sales_outside_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by cinema and calendar match status: ``matched`` or the first check that failed."""
    workspace = Workspace(spark, data_dir)
    normalized_type = lower(trim("ticket_type")).alias("spelling")
    sales_df = workspace.input("ticket_sales").select("*", normalized_type)
    sales_df = lookup_join(
        sales_df,
        workspace.ticket_types().withColumn("is_listed", lit(True)),
        ["ticket_type"],
    )
    normalized_types_df = (
        workspace.ticket_types()
        .select(normalized_type, lit(True).alias("is_like_listed"))
        .distinct()
    )
    reason = (
        when(col("ticket_date").isNull(), "no_date")
        .when(~CALENDAR.holds("ticket_date"), "date_outside")
        .when(col("ticket_type").isNull(), "no_type")
        .when(col("is_listed"), "matched")
        .when(col("is_like_listed"), "type_spelling")
        .otherwise("type_unlisted")
    )
    return (
        lookup_join(sales_df, normalized_types_df, ["spelling"])
        .groupBy("cinema_id", reason.alias("reason"))
        .agg(*sales_totals())
    )


def sales_scale_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each sale amount by the demand factor for its ticket type, holiday flag and weekend flag."""
    flag_combinations = ((1, 0), (1, 1), (0, 0), (0, 1))
    rules_df = create_literal_df(
        spark,
        [
            (ticket_type, *flag_values, Decimal(factor))
            for ticket_type, factors in DEMAND_FACTORS.items()
            for flag_values, factor in zip(flag_combinations, factors)
        ],
        "ticket_type string, is_holiday int, is_weekend int, factor decimal(3,2)",
    )
    flags = {
        "is_holiday": holiday_flag("ticket_date"),
        "is_weekend": weekend_flag("ticket_date"),
    }
    sales_df = Workspace(spark, data_dir).input("ticket_sales").withColumns(flags)
    return scale_by_rules(sales_df, "total_amount", rules_df).select(
        *SALE_KEY, "total_amount", "factor", "scaled_amount"
    )


def sales_amount_to_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sale amount to whole tickets at list price and compute the difference from the recorded quantity."""
    workspace = Workspace(spark, data_dir)
    sales_df = workspace.input("ticket_sales").drop("posted_at")
    units_df = amount_to_units(
        sales_df, "total_amount", workspace.input("ticket_types"), ["ticket_type"]
    )
    return units_df.withColumn("qty_gap", expr("qty - units"))


def series_random_draw(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample a reproducible base revenue within the ticket type's bounds for each cinema, date and type with sales."""
    bounds = {
        name: map_to_label(
            col("ticket_type"),
            {
                ticket_type: limits[index]
                for ticket_type, limits in BASE_TAKINGS.items()
            },
        )
        for index, name in enumerate(("low", "high"))
    }
    random_amount = uniform_integer(col("low"), col("high"), *SALE_KEY, seed=seed).cast(
        "int"
    )
    sale_keys_df = (
        Workspace(spark, data_dir)
        .input("ticket_sales")
        .select(*SALE_KEY)
        .dropna()
        .distinct()
    )
    return sale_keys_df.withColumns(bounds).withColumn("draw", random_amount)


def sales_fill_missing_amounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute null amounts in the stored ``ticket_sales`` table as quantity times list price."""
    workspace = Workspace(spark, data_dir, output_dir)
    sales_df = workspace.input("ticket_sales").withColumn("was_filled", lit(False))
    prices_df = workspace.input("ticket_types")
    sales_table = workspace.table(
        "ticket_sales", partition_by_month("posted_at")
    ).create_if_absent(sales_df)
    if "was_filled" not in sales_table.read().columns:
        return sales_table.rewrite(lambda df: fill_missing_amounts(df, prices_df))
    updates_df = fill_missing_amounts(
        sales_table.read().filter("total_amount is null"), prices_df
    ).filter("was_filled")
    sales_table.merge(updates_df, lambda df, _: fill_missing_amounts(df, prices_df))
    return sales_table.read()


def daily_totals_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_dates: Sequence[date] = DELIVERY_DAYS,
) -> DataFrame:
    """Incrementally merge postings into ``daily_totals``, in batches split by ``posted_at`` at ``cutoff_dates``.

    Each batch is recorded under its time range, with its latest posting time as a high-water mark. A later run with
    the same ``output_dir`` and ``cutoff_dates`` processes missing batches and any postings above each batch's mark.
    Days with late-arriving postings below the mark are recomputed.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    totals_table = workspace.table("daily_totals", partition_by_month("ticket_date"))
    sales_df = workspace.input("ticket_sales")
    posted_at_micros = expr(
        "(posted_at - timestamp_ntz'0001-01-01') div interval '0.000001' second"
    )
    is_incremental_run = totals_table.exists()
    for start_date, end_date in pairwise([None, *sorted(cutoff_dates), None]):
        batch_name = (
            f"posted from {start_date or 'the start'} to {end_date or 'the end'}"
        )
        batch_df = sales_df
        if start_date:
            batch_df = batch_df.filter(col("posted_at") >= start_date)
        if end_date:
            batch_df = batch_df.filter(col("posted_at") < end_date)
        if (high_water_mark := totals_table.last_batch(batch_name)) is not None:
            batch_df = batch_df.filter(posted_at_micros > high_water_mark)
        merge_postings(
            totals_table,
            batch_df,
            Batch(batch_name, batch_df.agg(F.max(posted_at_micros)).first()[0] or 0),
        )
    if is_incremental_run:
        recompute_incomplete_days(
            totals_table,
            sales_df,
            array(*(col("posted_at") >= cutoff for cutoff in cutoff_dates)),
        )
    return totals_table.read()


def sql_views_with_parameters(
    spark: SparkSession,
    data_dir: str,
    ticket_type: str = "Senior",
    first_day: date = date(2024, 1, 1),
) -> DataFrame:
    """Find the days when a cinema sold a ticket type below list price, using parameterized SQL over two views."""
    workspace = Workspace(spark, data_dir)
    publish_view(workspace.input("ticket_sales"), "till_postings")
    publish_view(workspace.input("ticket_types"), "price_list")
    spark.sql("""
        create or replace temporary view daily_sales as
        select cinema_id, ticket_date, ticket_type, sum(qty) as qty, sum(total_amount) as takings
        from till_postings
        where cinema_id is not null and qty is not null and total_amount is not null
        group by all
    """)
    spark.sql("""
        create or replace temporary view daily_sales_at_list_price as
        select daily_sales.*, cast(qty * price as decimal(32,2)) as list_value, list_value - takings as shortfall
        from daily_sales join price_list using (ticket_type)
    """)
    below_list_price_query = """
        with chosen as (
            select * from daily_sales_at_list_price where ticket_type = :ticket_type and ticket_date >= :first_day
        )
        select * except (ticket_type) from chosen where shortfall > 0
    """
    return spark.sql(
        below_list_price_query,
        args={"ticket_type": ticket_type, "first_day": first_day},
    )
