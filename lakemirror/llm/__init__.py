"""Prepare text corpora for training language models: score, filter, clean and pack documents.

All document operators follow the same contract. They read the ``text`` column and return one row
per input row, with the ``keep`` columns followed by the output columns. Other columns are ignored
regardless of name, and an output column replaces a ``keep`` column of the same name. IDs may be
duplicated or missing. Null text is treated as empty, text is never truncated, and an empty input
produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
