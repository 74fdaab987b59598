"""Forecast error metrics over outcomes with ``actual``, ``forecast``, ``lower_bound`` and ``upper_bound`` fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from matinee.functions.sql import let


def _build_metric_expressions(
    count_template: str, mean_template: str, of: str = ""
) -> dict[str, str]:
    """Build the SQL for each metric from templates that count true values and average non-null values."""
    actual, forecast, lower, upper = (
        of + name for name in ("actual", "forecast", "lower_bound", "upper_bound")
    )
    error = f"({forecast} - {actual})"
    is_bounded = f"abs({lower}) < double('inf') and abs({upper}) < double('inf')"
    return {
        "n_points": count_template.format("true"),
        "n_nonzero": count_template.format(f"{actual} != 0"),
        "n_over": count_template.format(f"{error} > 0"),
        "mae": mean_template.format(f"abs({error})"),
        "rmse": f"sqrt({mean_template.format(f'{error} * {error}')})",
        "mape": mean_template.format(f"abs(try_divide({error}, {actual}))"),
        "smape": mean_template.format(
            f"try_divide(2 * abs({error}), abs({forecast}) + abs({actual}))"
        ),
        "coverage": mean_template.format(
            f"if({is_bounded}, int({lower} <= {actual} and {actual} <= {upper}), null)"
        ),
    }


def error_metrics(*names: str) -> list[Column]:
    """Return aggregate expressions for the named metrics, given one outcome per row.

    ``n_points`` counts all outcomes, ``n_nonzero`` counts nonzero actuals and ``n_over`` counts over-forecasts.
    ``mae``, ``rmse``, ``mape`` and ``smape`` are the standard error metrics; the last two are fractions and skip
    zero denominators. ``coverage`` is the fraction of actuals within their bounds, where both bounds are finite.
    """
    metrics = _build_metric_expressions("count_if({})", "avg({})")
    return [expr(f"{metrics[name]} as {name}") for name in names]


def array_error_metrics(outcomes: str) -> Column:
    """Compute all ``error_metrics`` over an array of outcomes and return them as a struct."""
    mean_template = let(
        "try_divide(aggregate(_terms, 0d, (_sum, _term) -> _sum + _term), size(_terms))",
        _terms=f"array_compact(transform({outcomes}, _one -> {{}}))",
    )
    metrics = _build_metric_expressions(
        f"bigint(size(filter({outcomes}, _one -> {{}})))", mean_template, of="_one."
    )
    return expr(
        f"struct({', '.join(f'{sql} as {name}' for name, sql in metrics.items())})"
    )
