"""Prediction and reporting from a trained model table. This module does no training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    lit,
    struct,
)

from matinee.functions.sql import quoted
from matinee.operators.distribution import (
    replicate_for_salts,
    min_tasks_for_memory,
    find_skewed_keys,
    task_count,
    tasks_for_rows,
    with_salt,
)
from matinee.operators.forecast.history import future_points_sql, point, series_key
from matinee.operators.forecast.intervals import DEFAULT_INTERVAL, bounds, z_score
from matinee.operators.forecast.members.points import TIME_FEATURES
from matinee.operators.forecast.spec import ForecastSpec
from matinee.operators.forecast.tasks import member_columns, make_predict_udf

ROWS_PER_ARRAY = 20_000


@dataclass(frozen=True)
class ForecastModel:
    """A model table with one row per series, and the spec it was trained with.

    Predictions have the series columns, ``ts``, ``forecast``, ``lower_bound`` and ``upper_bound``. The method
    ``best`` adds the forecast of each ensemble member.
    """

    spec: ForecastSpec
    table: DataFrame

    def trained_series(self) -> DataFrame:
        """Return the keys of the series that have a model."""
        return self._trained().select(*self._keys())

    def forecast(
        self, periods: int, interval: float | Sequence[float] = DEFAULT_INTERVAL
    ) -> DataFrame:
        """Predict the next ``periods`` steps after each series' last observation, without a shuffle.

        Multiple intervals produce one row each, identified by the ``interval`` column.
        """
        if self.spec.features:
            raise ValueError(
                f"This model needs future values of {list(self.spec.features)}; use predict()."
            )
        if periods < 1:
            raise ValueError(f"Expected at least one period, not {periods}.")
        requests = expr(
            f"transform({future_points_sql(str(int(periods)))}, point -> struct(point as point))"
        )
        return self._answer(self._trained().withColumn("requests", requests), interval)

    def predict(
        self,
        rows: DataFrame,
        interval: float | Sequence[float] = DEFAULT_INTERVAL,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Predict each input row from its timestamp and features, passing through the ``keep`` columns.

        Any target column is ignored, and rows with a null timestamp are dropped. Rows of a series that has no
        model are dropped or fail the job, depending on the spec's ``on_error``.
        """
        spec = self.spec
        ts_col = quoted(self.spec.timestamp)
        spec.check_rows_to_predict(rows.columns)
        passthrough = struct(*map(quoted, keep)).alias("kept")
        request = struct(
            expr(point(spec, rows.columns)).alias("point"), passthrough
        ).alias("request")
        requests = rows.filter(f"{ts_col} is not null").select(
            series_key(spec), request
        )
        states = self._trained().select("series", "state")
        if spec.on_error == "skip":
            return self._answer(
                _pack_requests(requests, states, "inner"), interval, keep
            )
        required_state = expr(
            "coalesce(state, raise_error('There is no model for the series ' || to_json(series)))"
        )
        return self._answer(
            _pack_requests(requests, states, "left").withColumn(
                "state", required_state
            ),
            interval,
            keep,
        )

    def training_log(self) -> DataFrame:
        """Return each series' input statistics, status (``trained`` or ``skipped``) and skip reason."""
        status = expr("if(message is null, 'trained', 'skipped') as status")
        counts = ("n_rows", "n_unusable_rows", "n_observations")
        return self.table.select(
            *self._keys(), *counts, "first_ts", "last_ts", "step", status, "message"
        )

    def backtest(self) -> DataFrame:
        """Return the out-of-sample predictions made during training, with their ``cutoff`` and ``actual``."""
        return self._evaluated().select(*self._keys(), inline("backtest"))

    def evaluation_metrics(self) -> DataFrame:
        """Return each series' backtest metrics, as defined by ``error_metrics``."""
        return (
            self._evaluated()
            .filter("metrics.n_points > 0")
            .select(*self._keys(), "metrics.*")
        )

    def feature_importance(self) -> DataFrame:
        """Rank each series' features by their share of the total split gain. Scores are 0 if there are no splits."""
        time_features = [
            f"timestamp_{name}" for name in TIME_FEATURES if self.spec.clock_features
        ]
        gain = "aggregate(splits, 0d, (sum, one) -> sum + if({}, one.split_gain, 0))"
        share = f"coalesce(try_divide({gain.format('one.split_feature = at')}, {gain.format('true')}), 0)"
        return (
            self._trained()
            .selectExpr(
                "series",
                "arrays_zip(state.boosted.split_feature, state.boosted.split_gain) as splits",
            )
            .withColumn("features", lit([*self.spec.features, *time_features]))
            .selectExpr(
                "series",
                f"transform(features, (name, at) -> struct(-{share} as minus, name as name)) as all",
            )
            .selectExpr("series", "posexplode(sort_array(all))")
            .selectExpr(
                *self._keys(),
                "col.name as feature",
                "abs(col.minus) as score",
                "pos + 1 as feature_rank",
            )
        )

    def summary(self) -> DataFrame:
        """Return one row with the trained and skipped series counts, and the training data's size and date range."""
        return self.table.agg(
            lit(self.spec.method).alias("method"),
            expr("count_if(message is null) as n_series"),
            expr("count(message) as n_skipped"),
            expr(
                "coalesce(sum(n_observations) filter (where message is null), 0) as n_observations"
            ),
            expr("date(min(first_ts) filter (where message is null)) as first_day"),
            expr("date(max(last_ts) filter (where message is null)) as last_day"),
        )

    def changes_since(self, previous: ForecastModel) -> DataFrame:
        """Compare with a previous model, returning each series' old and new observation counts and refresh action.

        The action is ``dropped``, ``skipped``, ``new``, ``kept`` or ``retrained``.
        """
        before = previous.table.select(
            "series", struct("n_observations", "fingerprint", "message").alias("before")
        )
        action = """case
            when n_rows is null then 'dropped'
            when message is not null then 'skipped'
            when before is null or before.message is not null then 'new'
            when before.fingerprint = fingerprint then 'kept'
            else 'retrained'
        end as refresh_action"""
        counts = (
            "coalesce(before.n_observations, 0) as n_before",
            "coalesce(n_observations, 0) as n_after",
        )
        return self.table.join(before, "series", "full").selectExpr(
            *self._keys(), *counts, action
        )

    def _keys(self) -> list[str]:
        return ["series.*"] if self.spec.series else []

    def _trained(self) -> DataFrame:
        return self.table.filter("message is null")

    def _evaluated(self) -> DataFrame:
        if not self.spec.evaluation:
            raise ValueError("This model was trained without an evaluation.")
        return self.table

    def _answer(
        self,
        packed: DataFrame,
        interval: float | Sequence[float],
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Score rows of ``series``, ``state`` and a ``requests`` array, and explode to one row per prediction."""
        predicted = make_predict_udf(self.spec)(
            col("state"), col("requests.point")
        ).alias("predicted")
        rows = packed.select("series", inline(arrays_zip("requests", predicted)))
        rows = rows.select("series", "requests", "predicted.*")
        id_cols = [
            *self._keys(),
            "requests.point.ts",
            *(["requests.kept.*"] if keep else []),
        ]
        value_cols = [
            "forecast",
            "lower_bound",
            "upper_bound",
            *member_columns(self.spec),
        ]
        if isinstance(interval, Sequence):
            z_scores = (
                struct(lit(level).alias("interval"), lit(z_score(level)).alias("z"))
                for level in interval
            )
            rows = rows.select("*", inline(array(*z_scores)))
            id_cols = [*id_cols, "interval"]
            z = col("z")
        else:
            z = z_score(interval)
        return rows.withColumns(bounds(col, z, greatest)).select(*id_cols, *value_cols)


def _pack_requests(rows: DataFrame, states: DataFrame, how: str) -> DataFrame:
    """Collect each series' ``request`` rows into arrays, salting skewed series, and join the model state.

    Requests are often generated, in which case the optimizer badly underestimates their size. They are therefore
    counted explicitly and never broadcast: a sort-merge join shuffles the states to the request partitions.
    """
    group_keys = ["series"]
    min_partitions = max(tasks_for_rows(rows.count()), min_tasks_for_memory(states))
    if (skewed_keys := find_skewed_keys(rows, "series", ROWS_PER_ARRAY)) is not None:
        rows = with_salt(rows, skewed_keys, "series", ["request"])
        group_keys = ["series", "share_no"]
        states = replicate_for_salts(states, skewed_keys, "series")
    repartitioned = rows.repartition(max(task_count(rows), min_partitions), *group_keys)
    packed = repartitioned.groupBy(*group_keys).agg(
        collect_list("request").alias("requests")
    )
    return packed.join(states.hint("merge"), group_keys, how)
