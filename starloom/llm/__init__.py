"""Operators that turn raw documents, pages and embeddings into training data."""

import sys

from pyspark import cloudpickle

# Serialize task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
