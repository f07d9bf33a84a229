"""Prepare text corpora for language model training: filtering, deduplication, scoring and encoding.

Nothing else in the library depends on this package. Code that runs in Python workers is pickled by
value with each task, so the library does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
