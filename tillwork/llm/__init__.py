"""Text corpus preprocessing for LLM training: filter, deduplicate, redact, shard and pack.

Documents are rows with an integer ``doc_id`` and a ``text``. Each operator documents how it handles
nulls, empty texts and duplicate rows. All operators accept texts of any length without truncation,
return an empty result for empty input, and tolerate extra columns with any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
