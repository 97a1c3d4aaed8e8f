"""Prepare text corpora for language model training: cleaning, deduplication, mixing and output.

Operators read the `doc_id` and `text` columns. Unless documented otherwise, they add columns to
the input rows, overwriting any with the same name and passing the rest through.
Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
