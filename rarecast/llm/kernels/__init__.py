"""The arithmetic that runs inside tasks, on one bounded batch of rows at a time.

These modules travel to the executors inside the task, so the package need not be installed
there. For the same reason they import nothing from it but each other.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
