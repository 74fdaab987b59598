"""A directory-backed store of named models. Model names are in a separate namespace from tables and views."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from matinee.operators.distribution import reading_in_parts
from matinee.operators.forecast.model import ForecastModel
from matinee.operators.forecast.shared_features import DAY_COLUMN
from matinee.operators.forecast.spec import SPEC_KEY, ForecastSpec
from matinee.operators.forecast.training import retrain_changed, train, train_methods
from matinee.sources.inputs import create_literal_df
from matinee.sources.journal import list_folder
from matinee.sources.tables import StoredTable

_MODEL_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_-]*")
_CATALOG_SCHEMA = (
    "model_name string, method string, n_series bigint, n_skipped bigint, n_observations bigint, "
    "first_day date, last_day date"
)


def _available_columns(rows: DataFrame, calendar: DataFrame | None) -> StructType:
    calendar_fields = (
        [] if calendar is None else calendar.drop(DAY_COLUMN).schema.fields
    )
    if duplicate_cols := [
        field.name for field in calendar_fields if field.name in rows.columns
    ]:
        raise ValueError(
            f"Both the rows and the calendar have the columns {duplicate_cols}."
        )
    return StructType([*rows.schema, *calendar_fields])


class ModelStore:
    """Trains, stores and loads models. Overwrites are atomic, so a failed job leaves the previous model intact."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def train(
        self,
        name: str,
        rows: DataFrame,
        spec: ForecastSpec,
        calendar: DataFrame | None = None,
    ) -> ForecastModel:
        """Train a model, save it as ``name``, overwriting any existing one, and return the stored model.

        ``calendar`` has one row per ``date_value``, with features shared by all series. It yields the same model
        as joining those features to the rows, but shuffles far less data.
        """
        spec = spec.resolved(_available_columns(rows, calendar))
        return self._put(name, spec, train(rows, spec, calendar))

    def train_methods(
        self, methods: Mapping[str, str], rows: DataFrame, spec: ForecastSpec
    ) -> list[ForecastModel]:
        """Train and save a model for each name-to-method entry in ``methods``, reading the rows only once."""
        spec = spec.resolved(rows.schema)
        tables = train_methods(rows, spec, list(methods.values()))
        return [
            self._put(name, replace(spec, method=methods[name]), table)
            for name, table in zip(methods, tables)
        ]

    def save(self, name: str, table: DataFrame) -> ForecastModel:
        """Save the output of the SQL function ``forecast_train`` as ``name``, overwriting any existing model."""
        return self._put(
            name,
            ForecastSpec.from_json(
                json.loads(table.schema["state"].metadata[SPEC_KEY])
            ),
            table,
        )

    def refresh(
        self, name: str, rows: DataFrame, calendar: DataFrame | None = None
    ) -> ForecastModel:
        """Retrain the series whose history in ``rows`` is new or has changed, and drop those no longer present."""
        spec = self.load(name).spec.resolved(_available_columns(rows, calendar))
        with reading_in_parts(rows):
            table = self._table(name).rewrite(
                lambda stored: retrain_changed(stored, rows, spec, calendar)
            )
        return ForecastModel(spec, table)

    def load(self, name: str) -> ForecastModel:
        """Load a stored model by name."""
        table, spec = self._table(name).read_with_properties()
        return ForecastModel(ForecastSpec.from_json(spec), table)

    def names(self) -> list[str]:
        """List the names of the stored models."""
        folders = filter(
            _MODEL_NAME_PATTERN.fullmatch, list_folder(self._spark, self._path)
        )
        return [name for name in folders if self._table(name).exists()]

    def catalog(self) -> DataFrame:
        """Return the name and summary of every stored model."""
        summaries = (
            self.load(name).summary().withColumn("model_name", lit(name))
            for name in self.names()
        )
        return reduce(
            DataFrame.unionByName,
            summaries,
            create_literal_df(self._spark, [], _CATALOG_SCHEMA),
        )

    def _put(self, name: str, spec: ForecastSpec, table: DataFrame) -> ForecastModel:
        with reading_in_parts(table):
            return ForecastModel(spec, self._table(name).replace(table, spec.to_json()))

    def _table(self, name: str) -> StoredTable:
        if not _MODEL_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"A model name is a letter followed by letters, digits, _ or -, not {name!r}."
            )
        return StoredTable(self._spark, f"{self._path}/{name}")
