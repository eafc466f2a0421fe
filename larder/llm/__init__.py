"""Text corpus preparation for language-model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame with a bigint ``doc_id`` and a ``text`` column; ``jobs`` applies them to stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
