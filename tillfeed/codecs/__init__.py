"""Helpers that decode a single payload inside a task, using the standard library, NumPy and Arrow.

They are pickled by value with each task, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
