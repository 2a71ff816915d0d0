"""Find topics in large collections of notes and e-mails with PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Arrow UDFs by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
