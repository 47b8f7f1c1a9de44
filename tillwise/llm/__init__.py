"""Text corpus preprocessing for language model training: filtering, deduplication, scoring and tokenization.

Every operator takes DataFrames, reads only its documented columns and returns a new DataFrame, so extra
input columns never cause name collisions. See ``corpus`` for how documents are identified.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
