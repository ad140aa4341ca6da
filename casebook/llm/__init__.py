"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames and, at its end, a job
``*_job(spark, folder)`` that applies it to the tables in ``folder``.  Operators read
only the columns they need and name their own columns, so extra input columns are
harmless.

The functions that run inside tasks are sent to the executors with their code, so only
the packages they use have to be installed there, not this library.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
