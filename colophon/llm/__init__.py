"""Operators that turn raw text into training data for language models.

Operators take the names of their id and text columns as arguments. Those that return the input
rows preserve all other columns, and overwrite any column with the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
