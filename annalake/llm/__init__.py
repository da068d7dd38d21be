"""Text corpus preparation for language model training: filtering, deduplication, tokenization and sharding."""

import sys

from pyspark import cloudpickle

# Serialize this package's task code by value, so executors need its dependencies installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
