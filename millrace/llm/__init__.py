"""Text corpus preparation for language model training: filtering, deduplication, redaction and packing.

The operators take documents as rows with ``doc_id`` and ``text`` columns. Unless documented otherwise,
null text is treated as empty, null ids are passed through, duplicate rows produce duplicate results,
other columns are ignored regardless of their names, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
