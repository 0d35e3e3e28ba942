"""Preparing text and vectors for training language models.

Each module holds one operation: the general function over DataFrames, and a
`*_job(spark, data_dir)` that applies it to a folder of Parquet tables.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the tasks, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
