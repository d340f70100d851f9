"""Text corpus preprocessing for language-model training.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Operators that
return documents preserve all other columns, regardless of name; the rest ignore them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
