"""ledgerlens: profile, classify and flag anomalous bank-customer records on Spark.

The package is a set of DataFrame -> DataFrame functions:

* ``sources``    read the record tables, raw export lines and message topics
* ``functions``  column expressions (lenient numbers, field splitting, JSON)
* ``operators``  cleaning, profiling, features, splits, metrics, series, tensors
* ``models``     MLlib training, evaluation, saving and serving
* ``streaming``  Structured Streaming jobs over message topics
* ``plans``      ready-made jobs that take ``(spark, data_dir)``
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run in Python workers (mapInPandas steps of
# the NumPy models) are shipped by value, so executors need not have the
# package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
