"""tabml: survey-table profiling, feature preparation and logistic modelling on Spark.

Every job reads its input tables with ``spark.read``, expresses the work as
DataFrame aggregations, joins and windows, and returns a DataFrame.  Iterative
trainers keep the data on the executors and ship only the weight matrix to
them; one gradient pass over the cached design table runs per step.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks (Arrow maps, gradient passes) are shipped by
# value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
