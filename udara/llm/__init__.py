"""Preparing text corpora for language-model training: classifiers, near copies, packing and archives.

Nothing outside this package imports it. ``jobs`` holds the jobs over a
tables folder; the other modules hold the operators they apply.
"""

import sys

from pyspark import cloudpickle

# Workers get this package's functions by value, so only the driver needs the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
