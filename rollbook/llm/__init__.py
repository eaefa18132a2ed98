"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. See its README for details on each operator.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
