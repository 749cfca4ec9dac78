"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library depends on this package. `documents` defines the input contract for
all operators, and `datasets` applies each operator with its production parameters.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
