"""Cinema chain settings, and the workspace that gives jobs access to their input and output tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr

from matinee.operators.calendar import Period
from matinee.operators.distribution import (
    broadcast_if_small,
    estimated_bytes,
    lookup_join,
    cross_join_values,
)
from matinee.operators.forecast import ModelStore
from matinee.operators.reviews import Enricher
from matinee.operators.series import to_partitioned_series
from matinee.session import new_shared_folder
from matinee.sources.inputs import read_input
from matinee.sources.tables import StoredTable, partition_by_hash, partition_by_month

# Default as-of date for reports. Pass ``today=None`` to a job to use the current date instead.
REPORT_DAY = date(2025, 3, 1)

CALENDAR_START = date(2020, 1, 1)
CALENDAR_DAYS = 2_555
CALENDAR = Period.starting(CALENDAR_START, CALENDAR_DAYS)

SERIES_KEYS = ["cinema_id", "ticket_type"]

_MIN_BUCKETS = 16
_BYTES_PER_BUCKET = 256 * 2**20


class Workspace:
    """Provides access to the input tables in ``data_dir`` and the output tables and models in ``output_dir``."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._output_dir = output_dir
        self._inputs: dict[str, DataFrame] = {}

    @cached_property
    def output_dir(self) -> str:
        """The configured output directory, or a new shared directory if none was given."""
        return self._output_dir or new_shared_folder(self.spark)

    @property
    def models(self) -> ModelStore:
        """The forecast model store."""
        return ModelStore(self.spark, f"{self.output_dir}/models")

    def table(self, name: str, partition_by: str | None = None) -> StoredTable:
        """Return a handle to the named output table."""
        return StoredTable(self.spark, f"{self.output_dir}/tables/{name}", partition_by)

    def archive(self) -> StoredTable:
        """Return the ``review_archive`` table, initializing it from the input table if it does not exist."""
        return self.table(
            "review_archive", partition_by_month("review_date")
        ).create_if_absent(self.input("review_archive"))

    def table_by_review(self, name: str) -> StoredTable:
        """Return a table hash-partitioned by ``review_id``, with a bucket count based on the review archive's size."""
        n_buckets = max(
            estimated_bytes(self.input("review_archive")) // _BYTES_PER_BUCKET,
            _MIN_BUCKETS,
        )
        return self.table(name, partition_by_hash("review_id", n_buckets))

    def failures(self) -> StoredTable:
        """Return the ``model_failures`` table, which logs the review, stage and error of each failed model call."""
        return self.table("model_failures")

    def input(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        if name not in self._inputs:
            self._inputs[name] = read_input(self.spark, self.data_dir, name)
        return self._inputs[name]

    def ticket_types(self) -> DataFrame:
        """Return the ticket types on the price list."""
        return self.input("ticket_types").select("ticket_type")

    def all_series(self) -> DataFrame:
        """Return every combination of cinema and ticket type, including those with no sales."""
        return cross_join_values(
            self.input("cinemas").select("cinema_id"),
            self.ticket_types(),
            "ticket_type",
        )

    def listed_sales(self, period: Period) -> DataFrame:
        """Return the sales in ``period`` whose ticket type is on the price list."""
        return filter_known_ticket_types(
            self.input("ticket_sales"), self.ticket_types()
        ).filter(period.holds("ticket_date"))

    def observations(self, period: Period) -> DataFrame:
        """Return daily ticket totals per cinema and known ticket type, for the days in ``period`` with sales."""
        return to_partitioned_series(
            self.listed_sales(period).filter("cinema_id is not null"),
            SERIES_KEYS,
            "ticket_date",
            "qty",
        )

    def with_region(self, df: DataFrame) -> DataFrame:
        """Add the cinema's ``region_name``, defaulting to ``unknown``."""
        regions = self.input("cinemas").select("cinema_id", "region_name")
        return lookup_join(df, regions, ["cinema_id"]).fillna(
            "unknown", ["region_name"]
        )

    def enricher(self, custom_enricher: Enricher | None = None) -> Enricher:
        """Return ``custom_enricher``, or build the default one from the chain's glossary and sentiment terms.

        If a custom enricher has no languages set, it uses those the glossary can translate into English.
        """
        if custom_enricher is None:
            return Enricher.built_in(
                self.input("glossary"), self.input("sentiment_terms")
            )
        if custom_enricher.languages is not None:
            return custom_enricher
        english_glossary = self.input("glossary").filter("target_lang = 'en'")
        return replace(
            custom_enricher,
            languages=english_glossary.agg(collect_set("source_lang")).first()[0],
        )


def publish_view(df: DataFrame, view_name: str) -> DataFrame:
    """Create or replace a temporary view of ``df`` and return the view as a DataFrame."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)


def filter_known_ticket_types(sales: DataFrame, ticket_types: DataFrame) -> DataFrame:
    """Keep the sales whose ticket type has an exact match in ``ticket_types``."""
    return sales.join(broadcast_if_small(ticket_types), "ticket_type", "left_semi")


def roll_up_regions(
    regional_df: DataFrame, keys: list[str], **agg_exprs: str
) -> DataFrame:
    """Aggregate by ``keys`` at both region and chain level, labeling each row with its ``level_name``."""
    rollup_df = regional_df.groupingSets(
        [["region_name", *keys], keys], "region_name", *keys
    ).agg(
        expr("if(grouping(region_name) = 1, 'chain', 'region') as level_name"),
        *(expr(f"{agg_expr} as {name}") for name, agg_expr in agg_exprs.items()),
    )
    return rollup_df.selectExpr(
        "level_name", "coalesce(region_name, 'all') as region_name", *keys, *agg_exprs
    )
