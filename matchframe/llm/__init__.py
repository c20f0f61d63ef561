"""Operators for preparing language-model training data on Spark."""

from pyspark import cloudpickle

import matchframe

# Python code travels with the tasks, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(matchframe)
