"""Operators for preparing text corpora to train language models."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so executors do not need
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
