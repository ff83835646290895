"""Load, prepare, train on and score labelled images and feature vectors with Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value in task closures so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
