"""Prepare text corpora for training language models: filter, deduplicate and tokenize.

A text operator takes a DataFrame with `doc_id` and `text` and returns the same rows with its output
columns added. An output column replaces any input column of the same name; all other columns pass
through unchanged, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
