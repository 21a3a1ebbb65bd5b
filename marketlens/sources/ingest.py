"""Reading raw extracts into typed tables.

Extracts are read with the declared schema, never an inferred one.  A file
whose columns or types differ from the declaration stops the whole ingest
before anything is written.  An extract that omits a declared column gets
the column's declared default (or NULL); a NULL that is present stays NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlens.session import output_dir, run_concurrently
from marketlens.sources.schemas import TABLES


# How CSV extracts are written and read: quotes inside values are doubled,
# values may hold line breaks and outer spaces, an unquoted empty field is
# NULL and a quoted one the empty string.
CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark's reader turns every field equal to its NULL marker into NULL, and the
# default marker is the empty string.  A marker that no text holds keeps a
# quoted empty string; unquoted empty fields are NULL either way.
READ_NULL_MARKER = "\u0000"


class SchemaMismatch(ValueError):
    """An extract's columns or types differ from the table's declaration.

    ``undeclared`` lists the extract's columns that the table does not have.
    """

    def __init__(self, message: str, undeclared: list[str] | None = None):
        super().__init__(message)
        self.undeclared = undeclared or []


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_extract(spark: SparkSession, path: str, table: str) -> None:
    """Raise :class:`SchemaMismatch` unless the Parquet file at ``path`` has exactly the declared columns and types.

    Only the file footers are read.
    """
    found = _shape(spark.read.parquet(path).schema)
    declared = _shape(TABLES[table].schema)
    if found != declared:
        raise SchemaMismatch(f"{table}: found {found}, declared {declared}")


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Add each declared column the extract omits, filled with its default or NULL.

    Columns that are present keep their values, NULLs included; the result
    has the declared column order and types.
    """
    spec = TABLES[table]
    present = set(df.columns)
    cols = []
    for field in spec.schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            default = spec.defaults.get(field.name)
            cols.append(F.lit(default).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_extract(spark: SparkSession, path: str, table: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read an extract that may omit declared columns, and fill them with defaults.

    The file's own columns are read under their declared types (a subset of
    the declared schema, in file order); CSV files need a header.
    """
    spec = TABLES[table]
    if fmt == "csv":
        options = CSV_FORMAT | {"nullValue": READ_NULL_MARKER} | options
        header = spark.read.options(**options).csv(path).columns
        unknown = [n for n in header if n not in spec.columns]
        if unknown:
            raise SchemaMismatch(f"{table}: undeclared columns {unknown}", unknown)
        ordered = StructType([spec.schema[name] for name in header])
        df = spark.read.options(mode="FAILFAST", enforceSchema=False, **options).schema(ordered).csv(path)
    else:
        names = spark.read.parquet(path).columns
        unknown = [n for n in names if n not in spec.columns]
        if unknown:
            raise SchemaMismatch(f"{table}: undeclared columns {unknown}", unknown)
        wanted = StructType([f for f in spec.schema.fields if f.name in names])
        df = spark.read.schema(wanted).parquet(path)
    return apply_defaults(df, table)


def customer_loads(spark: SparkSession, omitted: DataFrame, present: DataFrame) -> DataFrame:
    """Customers loaded from an extract without addresses and from a full one.

    ``omitted`` lacks the address column; ``present`` has it.  Each load
    keeps its distinct rows and is tagged 'omitted' or 'present'.
    """
    a = apply_defaults(omitted, "customers").distinct().withColumn("load", F.lit("omitted"))
    b = apply_defaults(present, "customers").distinct().withColumn("load", F.lit("present"))
    cols = ["load"] + TABLES["customers"].columns
    return a.select(*cols).unionByName(b.select(*cols))


def load_csv_extracts(
    spark: SparkSession, extracts: dict[str, str], table: str, output: str | None = None
) -> DataFrame:
    """Load several CSV extracts of ``table`` into one typed table, each tagged with its name.

    ``extracts`` maps a name to the extract's path.  Values go to the column
    their header names, whatever its position; omitted columns get their
    defaults.  An extract with an undeclared column is refused as a whole and
    gives no rows.  ``output/loaded`` holds the rows, ``output/refused`` one
    row per refused extract and undeclared column.
    """
    target = output_dir(spark, "load_csv_extracts", output)
    schema = StructType([StructField("extract", StringType()), *TABLES[table].schema.fields])
    refused = []
    loaded = spark.createDataFrame([], schema)
    for name, path in extracts.items():
        try:
            df = read_extract(spark, path, table, fmt="csv")
        except SchemaMismatch as mismatch:
            refused += [(name, column) for column in mismatch.undeclared]
        else:
            loaded = loaded.unionByName(df.withColumn("extract", F.lit(name)))
    loaded.write.parquet(f"{target}/loaded")
    spark.createDataFrame(refused, "extract STRING, undeclared_column STRING").coalesce(1).write.parquet(
        f"{target}/refused"
    )
    return spark.read.schema(schema).parquet(f"{target}/loaded")


def _fingerprint(df: DataFrame) -> DataFrame:
    """Row count and two order-independent sums of row hashes (a multiset fingerprint)."""
    cols = [F.col(c) for c in df.columns]
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2"),
    )


def raw_table_ingest(spark: SparkSession, source: str, output: str | None = None, tables: list[str] | None = None) -> DataFrame:
    """Read the raw tables with their declared schemas and store them as typed Parquet tables.

    Every declared schema is checked first, so a mismatch fails the job with
    nothing written.  Each stored table is read back and compared with its
    source as a multiset (row count and row-hash sums).  Returns one row per
    table: ``table_name, rows_read, rows_written``.
    """
    names = tables or list(TABLES)
    target = output_dir(spark, "raw_table_ingest", output)
    for name in names:
        check_extract(spark, f"{source.rstrip('/')}/{name}.parquet", name)

    def one(name: str) -> tuple:
        df = spark.read.schema(TABLES[name].schema).parquet(f"{source.rstrip('/')}/{name}.parquet")
        df.write.mode("errorifexists").parquet(f"{target}/{name}")
        stored = spark.read.schema(TABLES[name].schema).parquet(f"{target}/{name}")
        src, dst = _fingerprint(df).first(), _fingerprint(stored).first()
        if tuple(src) != tuple(dst):
            raise RuntimeError(f"{name}: stored table differs from its source ({tuple(src)} vs {tuple(dst)})")
        return (name, int(src["n"]), int(dst["n"]))

    counts = run_concurrently(one, names)
    return spark.createDataFrame(counts, "table_name STRING, rows_read BIGINT, rows_written BIGINT")
