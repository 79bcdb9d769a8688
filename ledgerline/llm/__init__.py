"""Operators that prepare text for language-model training.

The functions that run inside Spark tasks are pickled by value, so executors
need NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
