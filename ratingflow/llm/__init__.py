"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this subpackage. It is pickled by value with the tasks that call it, so
executors need NumPy, PyArrow, xxhash and tokenizers, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
