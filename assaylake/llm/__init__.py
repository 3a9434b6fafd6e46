"""Operators that prepare a text corpus for training language models.

They take DataFrames of documents with `doc_id` and `text` columns. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- duplicate rows each produce their own result, and empty input produces empty output;
- other columns are ignored, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle the batch functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
