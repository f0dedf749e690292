"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and packing.

This package is optional; nothing else in the library depends on it. `queries` runs each operator on a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so they ship with each task and the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
