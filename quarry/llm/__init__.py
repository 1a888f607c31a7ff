"""Operators that prepare text corpora for training language models.

Functions that run in Python workers are shipped by value, so executors need
the libraries they use but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
