"""tierlake: a layered customer data lake on Apache Spark.

The library snapshots operational tables into landing Parquet, refines them
through bronze, silver and gold layers (projections, derived columns, joins and
conditional merges), publishes the marts in a catalog and as one-item-per-key
exports, and decodes, routes and delivers packed log records in batch or with
Structured Streaming.

Sub-packages:

* ``functions`` - column expressions (bands, ages, lenient integer readings,
  payload codecs, JSON items).
* ``operators`` - DataFrame-to-DataFrame transforms (refine, marts, merges,
  change batches, serving reductions, log routing, profiles, reports).
* ``sources`` - readers and writers (declared schemas, versioned layer tables,
  snapshots, catalog, item stores).
* ``plans`` - whole jobs that read tables from a folder and run operators.
* ``streaming`` - Structured Streaming jobs.
"""

from datetime import date

DEFAULT_RUN_DATE = date(2027, 1, 1)
"""Run date used for ages when a job is not given one (the day after the
change batch's time span ends)."""


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark sends them to Python workers.

    Pandas UDFs, ``mapInPandas`` hooks and ``foreachPartition`` writers then
    run on executors that do not have the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
