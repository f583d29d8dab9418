"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. `queries` applies each operator to the tables
in a data directory, and `stages` exposes five of them as document-to-document pipeline stages.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
