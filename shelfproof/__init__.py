"""Shelfproof: reliable stock, sales and margin metrics from inconsistent retail extracts."""

import sys

from pyspark import cloudpickle

from shelfproof.session import build_session
from shelfproof.settings import Assumptions, FeedPolicy, OutlierLimits

# Pickle the few helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Assumptions", "FeedPolicy", "OutlierLimits", "build_session"]
__version__ = "0.1.0"
