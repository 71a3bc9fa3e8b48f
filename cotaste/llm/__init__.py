"""Operators that turn raw documents, pages and embeddings into training data for language models.

Nothing else in the library depends on this package. Its README describes the operators and their methods.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the NumPy code with each task, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
