"""Prepare a corpus for language-model training: filter, deduplicate, sanitize, mix and shard it.

Operators take and return DataFrames; `jobs` applies each one to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
