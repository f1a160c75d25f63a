"""Preparing text corpora for training language models: filtering, deduplication, mixing and tokenising.

The modules ship their functions to the workers by value, so executors need
NumPy, pandas and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
