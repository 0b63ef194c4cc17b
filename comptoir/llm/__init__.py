"""Operators that turn a text corpus into training data for language models.

Covers filtering (`language`, `toxicity`, `secret_scan`), near-duplicate removal (`simhash`, `embedding_dedup`),
vector search (`search`), tokenization (`bpe`, `token_counts`) and data layout (`packing`, `sharding`).
The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
