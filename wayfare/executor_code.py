"""Ship Python code that runs inside Spark tasks together with the task.

Functions used by pandas UDFs, ``mapInPandas`` and ``applyInPandas`` are
normally pickled as a reference to their module, which then has to be
installed on every executor. Modules registered here are pickled by value
instead, so executors only need NumPy and pandas.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def travels_with_tasks(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark ships them."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
