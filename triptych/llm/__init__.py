"""Operators that prepare a corpus for training language models.

Nothing else in the library depends on this subpackage. Its task functions are pickled by value,
so executors need the third-party dependencies installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
