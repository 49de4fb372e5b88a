"""eddy: batch and streaming analytics on Spark DataFrames.

Jobs for sensor readings, activity events, web access logs, word feeds, database change
messages and member tables. Every job is a Spark plan: relational work stays in built-in
expressions so Catalyst can push filters and prune columns, order-dependent work is split
into bounded blocks so one hot key never lands in a single task, and Python runs on the
executors only where a user-supplied function or an external store needs it.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions and classes of this package that run on executors (writers, resolvers,
# per-batch Python) travel by value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
