"""Corpus preparation for language model training: filtering, scanning, deduplication and tokenization.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
