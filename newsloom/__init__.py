"""News-article ingestion on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, and ``sources`` and ``sinks`` the
readers and writers. ``plans`` and ``streaming`` compose them into the jobs that ``python -m newsloom`` runs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so its code ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
