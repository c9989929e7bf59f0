"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with ``doc_id`` (bigint) and ``text`` columns. Reports read only those two,
so other columns cannot cause name collisions. Filters, named ``drop_...``, return the retained
rows with all their columns unchanged, regardless of column names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
