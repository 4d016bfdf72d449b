"""Readers and writers for CSV drop folders, Parquet tables and published reports."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its executor-side functions are shipped with the job.
# Executors then need pyarrow, but do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
