"""Operators that turn raw pages, documents and chats into training data for language models.

Each module defines one operator and documents how it handles nulls, duplicates and empty input. When an operator
preserves its input columns, its outputs overwrite columns of the same name and all others pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle the few Python functions that run in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
