"""Working through a run plan in batches, one failing trace leaving the others finished."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Traces in a batch that has grown; their names still fit a filter.
LARGEST = 10_000


def run_batches(todo: DataFrame, work: Callable[[DataFrame], None], failed: Callable[[DataFrame, str], None],
                batch_size: int | None = None, max_batches: int | None = None) -> None:
    """Call ``work`` on batches of ``todo``, whose rows carry a ``position``.

    A batch is a range of positions, so no ids pass through the driver. A batch
    that raises is tried again in halves, down to the single traces that fail;
    those go to ``failed`` with the error text.

    ``batch_size`` is the size of the first batch. Each later one is twice as
    large, up to ``LARGEST``, so that small first batches don't cost a long run
    one round of Spark jobs per trace, and a stopped run repeats at most about as
    much as it has finished. With ``max_batches`` all batches keep the first size.
    """
    first, last = todo.agg(F.min("position"), F.max("position")).first()
    if first is None:
        return

    def attempt(low: int, high: int) -> bool:
        part = todo.where(F.col("position").between(low, high))
        if part.isEmpty():
            return False
        try:
            work(part)
        except Exception as error:
            if low == high:
                failed(part, f"{type(error).__name__}: {error}")
            else:
                middle = (low + high) // 2
                attempt(low, middle)
                attempt(middle + 1, high)
        return True

    size = batch_size or last - first + 1
    low, done = first, 0
    while low <= last and (max_batches is None or done < max_batches):
        done += attempt(low, min(low + size - 1, last))
        low += size
        if max_batches is None:
            size = max(size, min(2 * size, LARGEST))
