"""Jobs that prepare text for training language models."""

import sys

from pyspark import cloudpickle

# Functions of these jobs travel to the workers whole, so that workers need not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
