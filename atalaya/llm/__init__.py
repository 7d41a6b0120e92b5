"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame and its input column names. Operators that add columns preserve the
existing ones, overwriting any that share a name with an output. IDs are integers. ``queries``
applies the operators to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
