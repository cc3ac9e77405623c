"""Gauges, histories and health analytics for a fleet of database servers, on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers used inside tasks by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
