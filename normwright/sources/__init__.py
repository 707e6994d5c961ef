"""Readers and writers for stored tables, file directories, workbooks and intermediate results."""

import sys

from pyspark import cloudpickle

# All Python code that runs in tasks is in this package. Pickle it by value so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
