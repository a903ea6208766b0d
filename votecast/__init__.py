"""votecast: predict the vote count of community posts from their text and metadata, on Spark.

The library is organised in layers:

* ``votecast.functions`` -- ``Column -> Column`` expressions (text cleaning, text and time
  features, target transforms). They stay inside Spark's generated code.
* ``votecast.operators`` -- ``DataFrame -> DataFrame`` operators (snapshots, splits, encodings,
  TF-IDF, evaluation tables, order statistics) and ``pyspark.ml`` estimators for anything that is
  fitted.
* ``votecast.sources`` -- reading and writing posts and result tables.
* ``votecast.plans`` -- whole jobs over a folder of tables: prepare, train, score, evaluate.
* ``votecast.streaming`` -- the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"


def _ship_with_closures() -> None:
    """Pickle this package's functions by value, so Python workers need not have it installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_closures()
