"""Operators that prepare a text corpus for training a language model.

Text operators read the columns ``doc_id`` and ``text``; vector operators read ``vec_id`` and
``embedding``. Other input columns can have any name without causing collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
