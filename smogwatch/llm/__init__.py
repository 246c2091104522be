"""Operators that turn raw text documents and web pages into training data."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the tasks, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
