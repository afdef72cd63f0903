"""Indoor presence analytics on Spark: visits, statistics and heat maps from Wi-Fi sensor readings."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's functions by value, so executors need numpy and Arrow installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
