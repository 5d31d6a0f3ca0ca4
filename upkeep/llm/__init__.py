"""Text preprocessing for LLM training: filtering, deduplication, redaction and packing.

A *corpus* is any DataFrame with ``doc_id`` and ``text`` columns. Reporting operators read only
those two columns and return their own schema. Operators that filter or transform a corpus return
exactly the input columns. Extra input columns therefore never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
