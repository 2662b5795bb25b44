"""Operators that prepare text for language-model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so only the driver needs this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
