"""Preparation of text corpora for language-model training.

The functions that run inside Spark tasks are sent along with each job, so executors
need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
