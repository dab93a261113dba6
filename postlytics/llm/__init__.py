"""Operators that prepare a text corpus for language-model training: filter, deduplicate, score, encode and pack.

Unless documented otherwise, an operator reads only the ``doc_id`` (long) and ``text`` columns and returns a
result for every input row. Null text is treated as empty, and ids may be null or duplicated.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
