"""Prepare a text corpus for language model training: filtering, deduplication and packing.

Operators take documents as a DataFrame with an integer `doc_id` and a `text` column, and ignore
other columns. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
