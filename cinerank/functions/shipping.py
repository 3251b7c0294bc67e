"""Make this package's Python functions run on executors that do not have it installed.

Functions handed to ``applyInPandas``-style operators are pickled by reference when they are
top-level functions of an importable module; executors would then need the package. Registering
the package with cloudpickle ships its code by value instead, so a job also runs when only the
driver has the package on its path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_done = False


def ship_package() -> None:
    """Register this package with cloudpickle once per process."""
    global _done
    if not _done:
        cloudpickle.register_pickle_by_value(sys.modules["cinerank"])
        _done = True
