"""Weekly retail demand forecasting on Apache Spark: predict if a store sells an item next week."""

import sys

from pyspark import cloudpickle
from shelfcast.session import build_session
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.tables import Tables

__all__ = ["StoredTable", "Tables", "build_session"]

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
