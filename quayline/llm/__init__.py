"""Preparation of text corpora for language-model training: filtering, deduplication, packing."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
