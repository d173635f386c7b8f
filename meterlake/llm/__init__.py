"""Preparing text corpora for training language models: cleaning, deduplication, mixing and sharding.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a
``text`` column; other columns are ignored unless an operator says otherwise, so
clashing names do no harm.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the code they need, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
