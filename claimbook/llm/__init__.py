"""Operators that turn a crawl into training data: archiving, extraction, filtering, deduplication, mixing, packing.

Nothing else in the library depends on this package. :mod:`claimbook.llm.queries` binds each operator to a data folder.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's helpers by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
