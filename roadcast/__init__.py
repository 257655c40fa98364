"""roadcast: road-incident analytics and response forecasting on Spark.

The package profiles raw incident exports, derives time, duration and location
features, scores locations by risk, trains duration-class models and
turns forecasts into response plans, over batch tables and Structured Streaming.

Functions that run inside tasks are sent to the executors by value, so a cluster needs
numpy and pyarrow on its workers, but no copy of this package.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.4.0"

cloudpickle.register_pickle_by_value(sys.modules[__name__])
