"""Road-sensor speed analytics and congestion forecasting on PySpark.

Vehicle readings are aggregated into one *cell* (speed sum and vehicle count) per monitor and
minute. The cells of a *target* monitor's *neighbours* become features, one model per target
predicts its speed *level* from 0 to 10, and the level classifies the road as clear or congested.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
