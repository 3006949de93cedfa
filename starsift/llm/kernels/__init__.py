"""Array kernels that run inside tasks, on Arrow batches that Spark has partitioned.

These functions are pickled by value and sent to the executors, so they may import other kernels
but nothing else from the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
