"""Operators that turn a text corpus into training data for language models.

The rest of the library does not depend on this package. Unless documented otherwise, operators take documents as
a DataFrame with an integer ``doc_id`` column and a string ``text`` column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only the dependencies installed, not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
