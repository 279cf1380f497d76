"""Ship Python code to executors that do not have it installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(*module_names: str) -> None:
    """Pickle this package and the given modules by value, so tasks include the code they use."""
    for name in (__package__, *module_names):
        cloudpickle.register_pickle_by_value(sys.modules[name])
