"""Text-processing kernels that run inside Spark tasks, with each call handling a slice of bounded size.

These modules are pickled by value and shipped with the tasks, so executors don't need this package installed.
They may import other kernels, but nothing else from the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
