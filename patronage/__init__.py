"""Customer value and churn analytics on Apache Spark.

``sources`` reads and writes tables, ``functions`` builds column expressions, ``operators``
transforms DataFrames and fits models, and ``plans`` and ``streaming`` compose them into jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy kernels with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
