"""ledgerline: validation, cleaning, reporting, statistics and tabular ML as Spark jobs.

Every public function takes and returns Spark DataFrames. Work is expressed with the
DataFrame API so that Catalyst prunes columns, pushes filters into the Parquet scan and
plans partial aggregation; Python runs inside tasks only where an operator cannot be
written with built-in expressions.
"""

import sys

from pyspark import cloudpickle

# The few Python functions that run inside tasks (pandas UDFs for tail probabilities,
# the retrying fetch loop) travel with the task by value, so executors need no copy of
# this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
