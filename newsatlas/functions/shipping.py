"""Shipping task-side Python code to executors without installing the package.

Modules whose functions run inside Spark tasks (HTML parsing, unzipping, fetching)
register themselves here, so cloudpickle sends their code by value with each task.
"""

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
