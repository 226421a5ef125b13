"""Shipping Python task code to executors.

Functions run by ``mapInPandas`` / ``applyInPandas`` are pickled and sent to
Python workers. Registering their module for pickling by value sends the code
itself with each task, so executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when they are sent to executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
