"""Network intrusion detection on Spark.

Connection records arrive as comma-separated text. This package parses them, trains and
evaluates classifiers on the labelled ones, and scores captures or a live feed to raise alerts.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
