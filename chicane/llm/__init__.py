"""Prepare text for training language models: extract, filter, deduplicate, mix and tokenise it."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
