"""Numerical routines that run inside a task, on a batch of series that Spark has validated and packed.

Each model provides ``fit(batch)``, which returns one numeric state per series. ``STATE`` (``STATE_SCHEMA`` in
``arima``) defines the persisted fields. ``arima`` and ``smoothing`` forecast from that state with ``predict``.
``boosting`` and ``regression`` predict two components, ``trend`` and ``effects``, and their newly fitted states also
include ``in_sample``, the effects at the training points. A series' result never depends on the others in its batch.
"""
