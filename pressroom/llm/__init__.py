"""Operators that prepare text for training language models: cleaning, deduplication, mixing,
tokenising, chat formatting and search, each a function over DataFrames."""

import sys

from pyspark import cloudpickle

# The Python functions of these operators travel to the executors whole, so that a cluster
# needs no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
