"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle the helpers by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
