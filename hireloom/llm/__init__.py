"""Text preparation for language model training: extraction, filtering, deduplication, mixing and packing.

Spark handles partitioning, shuffles and joins; NumPy and Arrow process small batches of texts within each task.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
