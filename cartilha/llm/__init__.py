"""Corpus preprocessing for language-model training: cleaning, scoring, deduplication and packing.

Document operators take a DataFrame with `doc_id` and `text`. Each documents how it handles
nulls, empty texts and duplicate rows. Added columns overwrite existing columns of the same
name. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
