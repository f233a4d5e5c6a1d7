"""Text corpus preparation for language model training: filtering, deduplication, tokenization, packing and sharding."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors can run its kernels without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
