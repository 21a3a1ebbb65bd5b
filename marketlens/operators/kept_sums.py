"""Partial sums that reports are built from, stored once and grown by new rows alone.

A function decorated with :func:`kept_sums` takes a :class:`Tables` bundle and
returns one row per key.  It computes them from the tables, unless the bundle
carries them ready-made in ``sums``.  Because each column merges by a sum or a
maximum, the rows of new orders can be computed by themselves and merged in.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.tables import Tables


@dataclass(frozen=True)
class KeptSums:
    """How one set of partial sums is computed and merged."""

    compute: Callable[..., DataFrame]
    keys: tuple[str, ...]
    merges: dict[str, Callable]
    of_matched: bool


KEPT: dict[str, KeptSums] = {}


def kept_sums(*keys: str, of_matched: bool = True, **merges: Callable):
    """Register a function of partial sums per ``keys``, with an aggregate for each other column.

    With keys and no aggregates the distinct keys are kept; with neither, plain
    rows that are only ever added.  ``of_matched`` says that a row counts once
    its order exists, rather than as soon as it is there.

    Ready-made sums hold the function's default arguments.  A call with other
    arguments computes them from the tables.
    """

    def register(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        name = compute.__name__
        KEPT[name] = KeptSums(compute, keys, merges, of_matched)

        @functools.wraps(compute)
        def read(t: Tables, *args) -> DataFrame:
            if name in t.sums and args in ((), compute.__defaults__):
                return t.sums[name]
            return compute(t, *args)

        return read

    return register


def merged(name: str, stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored sums with those of new rows merged in, in the stored column types."""
    kept = KEPT[name]
    both = stored.unionByName(new)
    if kept.merges:
        both = both.groupBy(*kept.keys).agg(*(merge(column).alias(column) for column, merge in kept.merges.items()))
    elif kept.keys:
        both = both.distinct()
    return both.select(*(F.col(field.name).cast(field.dataType) for field in stored.schema))
