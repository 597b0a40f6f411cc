"""NumPy kernels that run inside Spark tasks, each on a block of bounded size.

They are pickled by value with the tasks that call them, so executors need NumPy and PyArrow but not this package.
For that reason these modules must not import from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
