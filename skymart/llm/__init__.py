"""Text corpus preparation for LLM training: filtering, deduplication, mixing and packing.

Documents are rows with an integer `doc_id` and a `text` column. Operators read only the columns
they specify, so other columns can have any name. Null text is treated as an empty string, and an
empty table produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
