"""Loadline: predict each courier's safe next-day capacity and assign parcels accordingly."""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
