"""Run user code over tables of payloads and profile every call.

These are the only modules whose code runs in Python workers. They are pickled by value and shipped
with each task, so the library does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
