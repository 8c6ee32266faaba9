"""Preparing text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame,
and the query that applies it to landed tables.  Operators read only the
columns named in their arguments and return the id column with their own
result columns, so further input columns, whatever their names, do no harm.
Python functions run on Arrow batches inside tasks.  They travel with the code
of this package, so workers need not have it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
