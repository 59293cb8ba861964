"""Operators that prepare text and embeddings for training language models.

Each module holds one operator that works on DataFrames, and a thin query that
applies it to the tables of a folder. Python code that runs inside tasks is sent
to the executors by value, so they don't need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
