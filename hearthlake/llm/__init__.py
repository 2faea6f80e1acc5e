"""Operators that prepare a text corpus for training language models.

Documents are rows with `doc_id` (bigint) and `text` columns. Nothing else in the library imports
this package. It requires the `llm` extra (regex, tiktoken, xxhash and zstandard) on every node.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
