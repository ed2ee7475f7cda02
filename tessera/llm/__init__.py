"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so a
# cluster needs no copy of it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
