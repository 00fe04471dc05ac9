"""equiaudit: fairness analytics on Spark DataFrames.

Every fairness metric here is a function of a small table of counts per
(group, outcome, prediction) cell.  One partial-then-final aggregate over the
large input produces that table; everything after it (rest-of-population
rates, ratios, windows, ranks) runs on the aggregated rows only.
"""

import sys

__all__ = ["__version__"]

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions by value when Spark sends them to
    Python workers, so executors need no installed copy of the package."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
