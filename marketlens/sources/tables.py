"""Loading the tables with their declared schemas, and their distinct rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import limit_task_size
from marketlens.sources.schemas import SIDE_TABLES, TABLES

READABLE = TABLES | SIDE_TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with the declared schema (no inference)."""
    spec = READABLE[name]
    return spark.read.schema(spec.schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def distinct_rows(df: DataFrame, cluster_by: str) -> DataFrame:
    """Exact distinct rows, shuffled once on ``cluster_by``.

    Hash partitioning on one column satisfies the clustering that a
    distinct over all columns needs, so the de-duplication adds no second
    exchange, and a later join or grouping on the same column reuses it.
    """
    return df.repartition(cluster_by).distinct()


class Tables:
    """A bundle of the ten tables, loaded lazily and shared within a job.

    ``raw(name)`` is the table as stored; ``clean(name)`` its distinct rows.
    Reusing the same DataFrame objects lets Spark reuse exchanges when a
    table appears twice in one plan.  ``distinct`` names tables whose frames
    hold no repeated rows, so none are looked for.  ``sums`` holds ready-made partial
    sums over these tables by name (see :mod:`marketlens.operators.kept_sums`),
    and ``order_lines`` the lines already joined to their orders and the
    orders' shipment counts, if stored.
    """

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame] | None = None, folder: str | None = None,
                 distinct: Iterable[str] = (), sums: dict[str, DataFrame] | None = None,
                 order_lines: DataFrame | None = None):
        self.spark = spark
        self.folder = folder
        self.distinct = frozenset(distinct)
        self.sums: dict[str, DataFrame] = dict(sums or {})
        self.order_lines = order_lines
        self._raw: dict[str, DataFrame] = dict(frames or {})
        self._clean: dict[str, dict[tuple, DataFrame]] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Tables") -> "Tables":
        limit_task_size(spark)
        if isinstance(source, Tables):
            return source
        return cls(spark, folder=source)

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            if self.folder is None:
                raise KeyError(f"table {name} is not in this bundle")
            self._raw[name] = read_table(self.spark, self.folder, name)
        return self._raw[name]

    def clean(self, name: str, columns: list[str] | None = None, by_key: bool = False) -> DataFrame:
        """Distinct rows of ``name``, optionally of a projection holding its key.

        ``by_key`` spreads the rows on the table's own key instead of the
        column a later join uses.  Choose it where no such join follows: rows
        without a value in that column would otherwise all meet in one task.

        Rows equal in the key are copies, so the distinct rows of a projection
        that keeps the key are the projections of the distinct rows; projecting
        first lets the scan read only the columns a report needs.
        """
        spec = READABLE[name]
        cols = tuple(columns) if columns else tuple(spec.columns)
        cluster_by = spec.key if by_key else spec.cluster_by
        if spec.key not in cols or cluster_by not in cols:
            raise ValueError(f"a projection of {name} must keep {spec.key} and {cluster_by}")
        if (cols, cluster_by) not in self._clean.setdefault(name, {}):
            df = self.raw(name)
            if columns:
                df = df.select(*cols)
            self._clean[name][cols, cluster_by] = df if spec.unique or name in self.distinct else distinct_rows(df, cluster_by)
        return self._clean[name][cols, cluster_by]

    def replaced(self, **frames: DataFrame) -> "Tables":
        """A new bundle with some tables swapped for other DataFrames."""
        names = set(TABLES) if self.folder is not None else set(self._raw)
        merged = {n: (frames[n] if n in frames else self.raw(n)) for n in names | set(frames)}
        return Tables(self.spark, merged)

    def with_sums(self, sums: dict[str, DataFrame]) -> "Tables":
        """The same tables with ready-made partial sums over them."""
        return Tables(self.spark, self._raw, self.folder, self.distinct, sums, self.order_lines)
