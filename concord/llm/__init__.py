"""Operators that prepare text, web pages and embeddings as training data for language models."""

import sys

from pyspark import cloudpickle

# Functions sent to tasks carry this package's code with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
