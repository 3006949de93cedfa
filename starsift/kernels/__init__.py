"""Linear algebra kernels that run inside Spark tasks on partitioned Arrow batches.

These functions are pickled by value, so the library doesn't need to be installed on the executors.
Kernel modules may import NumPy, Arrow and each other, but no other part of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
