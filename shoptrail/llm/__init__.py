"""Corpus preparation for language-model training: filtering, deduplication and packing.

The operators take a DataFrame with ``doc_id`` and ``text`` columns. This package's README.md lists
them and describes how each one scales. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the array helpers by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
