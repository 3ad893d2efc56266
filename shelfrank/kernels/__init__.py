"""NumPy kernels that run inside Spark tasks. Each call processes one tile of bounded size.

These modules are pickled by value with the tasks, so executors need NumPy and PyArrow but don't need
``shelfrank`` installed. They must not import from the rest of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
