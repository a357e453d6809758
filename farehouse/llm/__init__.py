"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. Every operator selects its input columns before adding new
ones, so extra columns never cause name collisions. Null text is treated as empty, and text is never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
