"""Spark pipelines for staffing polling places with volunteers.

Reads sign-up exports and a precinct list, and produces a volunteer master, a staffed roster and
reports on staffing gaps.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
