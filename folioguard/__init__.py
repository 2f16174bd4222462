"""Governed processing of financial documents on Apache Spark.

Subpackages include ``functions`` (column expressions), ``operators`` (DataFrame transformations), ``sources``
(readers and writers), ``models`` (trained and offline models), ``jobs`` and ``streaming`` (entry points that
write tables), and ``plans`` (named queries over a directory of tables).
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
