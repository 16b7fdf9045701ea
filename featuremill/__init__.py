"""Feature engineering, training, scoring and evaluation on Spark for sensor, market, solar and text data."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers used in tasks by value, so this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
