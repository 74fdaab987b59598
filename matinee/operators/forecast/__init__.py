"""Forecasting for any number of time series of any length.

A model is a table with one row per series. ``history`` validates and packs the series, ``training`` fits and
backtests them, ``model`` generates predictions and reports from the table, and ``store`` persists models by name.
``long_series`` fits a series that is too long for a single task, and ``table_function`` exposes forecasting to SQL.
"""

from matinee.operators.forecast.model import ForecastModel
from matinee.operators.forecast.publishing import publish_model
from matinee.operators.forecast.spec import Evaluation, ForecastSpec
from matinee.operators.forecast.store import ModelStore
from matinee.operators.forecast.table_function import register_forecast_function

__all__ = [
    "Evaluation",
    "ForecastModel",
    "ForecastSpec",
    "ModelStore",
    "publish_model",
    "register_forecast_function",
]
