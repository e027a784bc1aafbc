"""Operators that prepare a text corpus for training language models. Nothing else in keyferry depends on them.

Unless documented otherwise, each operator reads the ``text`` column (and ``doc_id`` if needed), preserves
all input rows and columns, and adds its output columns, overwriting any with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
