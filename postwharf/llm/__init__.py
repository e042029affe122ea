"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library depends on this package. Operators that add columns overwrite input columns with the
same names and leave all others unchanged.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
