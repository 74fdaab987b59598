"""Batch inference over DataFrame columns with a user-supplied model."""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, struct, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from matinee.functions.sql import quoted


@dataclass(frozen=True)
class TextModel:
    """A model to run on the executors.

    Rows with a null input are skipped, and inputs are deduplicated within each Arrow batch. A retried task repeats
    its calls, so persist expensive results before reusing them.

    Attributes:
        load: Called once in each task that has rows to process. Returns a function that takes one list per input
            column and returns a list of results.
        name: Identifies this model's stored results. Defaults to a hash of ``load``.
        outages: Exception types that mean the model is unavailable. Any other is treated as a row-level error.
        retry_delays: Seconds to wait before each retry during an outage.
        raises: Whether a failed call fails the job, instead of being recorded as an error on its row.
    """

    load: Callable[[], Callable[..., Sequence]]
    batch_size: int = 64
    name: str | None = None
    outages: tuple[type[Exception], ...] = (ConnectionError, TimeoutError)
    retry_delays: Sequence[float] = (0.5, 2.0)
    raises: bool = False

    def identity(self) -> str:
        """Return the model name, falling back to a hash of the pickled ``load`` function."""
        return (
            self.name or hashlib.sha256(cloudpickle.dumps(self.load)).hexdigest()[:16]
        )


def with_raise_on_error(model: TextModel | None) -> TextModel | None:
    """Return a copy that raises on failure, for outputs with no error column, where a failure would look like null."""
    return model and replace(model, raises=True)


class _ModelCaller:
    """Calls a model within one task, handling retries and row-level errors."""

    def __init__(self, model: TextModel, value_type: pa.DataType):
        self._model = model
        self._value_type = value_type
        self._run = model.load()
        self._is_down = False

    def _attempt(self, inputs: Sequence[tuple]) -> list[dict]:
        values = pa.array(list(self._run(*map(list, zip(*inputs)))), self._value_type)
        if len(values) != len(inputs):
            raise ValueError(
                f"The model gave {len(values)} results for {len(inputs)} inputs."
            )
        self._is_down = False
        return [{"value": value} for value in values.to_pylist()]

    def _patiently(self, inputs: Sequence[tuple]) -> list[dict]:
        """Retry during an outage. Once retries are exhausted, try each batch only once until the model recovers."""
        for delay in () if self._is_down else self._model.retry_delays:
            try:
                return self._attempt(inputs)
            except self._model.outages:
                time.sleep(delay)
        return self._attempt(inputs)

    def outcomes(self, inputs: Sequence[tuple]) -> list[dict]:
        """Return a value or error per input. Except in an outage, bisect a failed batch to isolate the bad rows."""
        try:
            return self._patiently(inputs)
        except Exception as error:
            self._is_down = isinstance(error, self._model.outages)
            if len(inputs) > 1 and not self._is_down:
                return self.outcomes(inputs[: len(inputs) // 2]) + self.outcomes(
                    inputs[len(inputs) // 2 :]
                )
            if self._model.raises:
                raise
            return [{"error": f"{type(error).__name__}: {error}"}] * len(inputs)


def model_function(model: TextModel, value_type: str) -> Callable[[Column], Column]:
    """Build a UDF that maps a struct of inputs to a struct holding the model's ``value`` or ``error``."""
    outcome_type = DataType.fromDDL(f"struct<value: {value_type}, error: string>")
    arrow_type = to_arrow_type(outcome_type)

    def call_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        caller = None
        for batch in batches:
            rows = list(zip(*(column.to_pylist() for column in batch.flatten())))
            keys = [repr(row) for row in rows]
            pending = list(
                {key: row for key, row in zip(keys, rows) if None not in row}.items()
            )
            outcomes = {}
            for start in range(0, len(pending), model.batch_size):
                caller = caller or _ModelCaller(model, arrow_type.field("value").type)
                input_keys, inputs = zip(*pending[start : start + model.batch_size])
                outcomes.update(zip(input_keys, caller.outcomes(inputs)))
            yield pa.array([outcomes.get(key, {}) for key in keys], arrow_type)

    # Mark as nondeterministic, since Spark may re-evaluate a deterministic UDF for every reference to its result.
    return arrow_udf(call_model, outcome_type).asNondeterministic()


def all_not_null(names: Iterable[str]) -> str:
    """Return a SQL predicate that all named inputs are non-null, to guard a ``model_function`` call.

    The guard also references each input a second time, which stops Spark from inlining its expression into the call.
    Spark 4.1 cannot run a Python UDF whose argument contains nested lambdas, which the built-in methods use.
    """
    return " and ".join(f"{name} is not null" for name in names)


def with_model_result(
    df: DataFrame,
    model: TextModel,
    inputs: Sequence[Column | str],
    output: str,
    value_type: str,
) -> DataFrame:
    """Add the model's result as ``output``, and the error message for failed rows as ``<output>_error``."""
    input_cols = {
        f"_input_{i}": F.col(quoted(col)) if isinstance(col, str) else col
        for i, col in enumerate(inputs)
    }
    outcome = when(
        expr(all_not_null(input_cols)),
        model_function(model, value_type)(struct(*input_cols)),
    )
    output_cols = {
        output: F.col("_outcome.value"),
        f"{output}_error": F.col("_outcome.error"),
    }
    return (
        df.withColumns(input_cols)
        .withColumn("_outcome", outcome)
        .withColumns(output_cols)
        .drop("_outcome", *input_cols)
    )
