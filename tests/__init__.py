"""Tests for cloakfeed."""

import sys

from pyspark import cloudpickle

# Pickle by value so that services defined in tests are available on Spark's Python workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
