"""Text corpus preprocessing for LLM training: extract, filter, deduplicate, mix and tokenize."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
