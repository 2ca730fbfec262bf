"""Operators that prepare text corpora for language-model training.

The functions that run in tasks travel to the executors by value, so only the
session's own Python needs this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
