"""Reuse of constant column expressions within one Spark application.

A Column is an immutable expression tree that any number of DataFrames can
use.  Building a wide projection from Python costs one JVM round trip per
function call, so builders of constant expressions are run once per
application and their Columns reused.
"""

import functools

from pyspark import SparkContext

_BUILT = {}


def per_application(builder):
    """Memoize ``builder(*args)`` (hashable args) for the active Spark application."""

    @functools.wraps(builder)
    def wrapper(*args):
        sc = SparkContext._active_spark_context
        app = sc.applicationId if sc is not None else None
        key = (app, builder.__module__, builder.__qualname__, args)
        if key not in _BUILT:
            _BUILT[key] = builder(*args)
        return _BUILT[key]

    return wrapper
