"""Operators that turn a raw text corpus into training data for language models.

Input documents have an integer ``doc_id`` column and a string ``text`` column. Operators that add
columns overwrite existing columns of the same name and leave all others unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
