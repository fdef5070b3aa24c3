"""Operators that turn raw documents into training data for language models.

Each operator takes a DataFrame with ``doc_id`` and ``text`` and reads no other column unless
documented, so extra input columns cannot collide with its internal ones. Null text is treated as
empty, text is never truncated, and empty input produces an empty result with the usual schema.

Multi-pass operators materialize intermediate results to shared storage, so they tolerate executor
loss. They delete intermediate data that the result does not depend on. The rest is stored in the
caller's ``scratch``, which the caller may delete once the result is no longer needed. Without a
``scratch``, it is written to a new directory that is not cleaned up.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
