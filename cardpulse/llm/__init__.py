"""Preparation of text and embedding corpora for model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job, so the package
# need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
