"""sensorflow: keyed sensor-stream analytics on Spark DataFrames.

Every operator is a plain ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``. Key, order, value and time columns are parameters where
it matters, so nothing is tied to one table layout. Batch and streaming forms of
stateful operators return the same schema.

Subpackages:

- ``functions``: column expressions (parsing, formatting, thresholds, tokens).
- ``sources``: table, text-file, message-topic and generated inputs.
- ``operators``: batch operators (running aggregates, count and time windows,
  sessions, routing, redistribution, character counts, reports).
- ``streaming``: Structured Streaming jobs and per-key state.
- ``sinks``: file, topic and key-value outputs.
- ``plans``: the named jobs that read the sensor tables and run the operators.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's callbacks by value, so executors need not have it installed."""
    import sys

    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, ValueError):
        pass


_ship_by_value()
