"""Operators that prepare a text corpus for training language models.

They take DataFrames with an integer ``doc_id`` column and a ``text`` column. Operators that annotate rows
keep the input columns and add their own, overwriting any with the same name. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that the code ships with each task and executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
