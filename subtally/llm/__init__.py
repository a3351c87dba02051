"""Text preparation for language-model training: filtering, deduplication, mixing and encoding.

Operators take DataFrames and read only the columns they specify, so other columns can have any
name. Unless documented otherwise, they return one row per input row, treat null text as empty,
and return an empty result for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
