"""Build labelled image datasets from eye-scan archives and evaluate classifiers on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions and their helpers by value so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
