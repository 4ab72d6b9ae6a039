"""Preparing a text corpus for training language models: extracting, filtering, deduplicating, mixing and packing.

Nothing else in the library imports this package. Operators that annotate rows preserve all input
columns, and a result column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, PyArrow and tokenizers installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
