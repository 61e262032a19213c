"""tidemark: clickstream and user-behaviour analytics on Spark.

The library is a set of plain functions that take and return Spark
DataFrames. They cover ingestion of click, behaviour-log and text inputs,
row transforms, per-key and running aggregates, leaderboards, event-time
windows with exact lateness rules, per-window top-N rankings, daily
frequent-user detection, timer-driven stateful processing, SQL over
streams and rolling text output.

Modules:

* ``sources``   -- table, text, behaviour-log, literal and generated inputs
* ``functions`` -- Column expressions (tokenizer, time text, record text)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- the named jobs, each a function of (spark, data_dir)
* ``streaming`` -- Structured Streaming runners and stateful processors
* ``sinks``     -- per-batch table output and rolling text files
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Functions that run inside Spark tasks (``mapInPandas``, pandas UDFs,
    stateful processors) are pickled together with the code they use, so
    executors need no installed copy of the package.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    import sys

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
