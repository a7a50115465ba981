"""Operators that prepare text and vectors for training language models."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with each job, which then need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
