"""Preparing text corpora for language-model training.

Functions of this package travel with the tasks that call them, so executors
need its third-party libraries, but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
