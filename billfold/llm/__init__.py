"""LLM training data preparation: text scoring, filtering, deduplication and packing.

Nothing else in the library depends on this package. ``queries`` applies each operator to the
tables in an input folder.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
