"""Shipping the Python code of Arrow-batched task functions to executors.

Functions passed to ``mapInPandas`` and ``applyInPandasWithState`` are pickled on the driver. A
module registered here is pickled by value, so executors run it without having this package
installed (or on their path).
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
