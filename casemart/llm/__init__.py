"""Operators that turn crawled documents into training data for language models.

Text operators take a DataFrame with an integer id column and a text column, both with configurable
names, and ignore all other columns regardless of name. The output id column is ``doc_id``. Null
text is treated as empty, invalid UTF-8 is decoded as U+FFFD, and empty input gives empty output.
Each operator documents how it handles null and duplicate ids.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
