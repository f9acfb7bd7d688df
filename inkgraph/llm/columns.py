"""Operators that carry all columns of their input, whatever those are called."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

USED = ("doc_id", "text", "source")


def any_columns(work: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Give columns that ``work`` only carries numbered names while it runs, so that none clashes with its own.

    ``work`` takes documents first, and returns their columns first.
    """
    @wraps(work)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        names = docs.columns
        done = work(docs.toDF(*[c if c in USED else f"given_{i}" for i, c in enumerate(names)]), *args, **kwargs)
        return done.toDF(*names, *done.columns[len(names):])

    return run
