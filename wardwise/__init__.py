"""wardwise: a dimensional warehouse for hospital data, built on Spark DataFrames.

The library checks staged feeds, keeps type 2 dimension history, loads
accumulating and insert-only facts incrementally, monitors load health and
computes period marts and reports.  Operators are plain functions from
DataFrames to DataFrames; only :mod:`wardwise.sources.warehouse` writes.
"""

from wardwise.session import build_session, scratch_path

__all__ = ["build_session", "scratch_path"]
