"""Table maintenance and data-quality jobs: keys, references, lengths, repeats, snapshots.

The reference database enforces keys, references and text limits on every
insert.  Parquet enforces none of them, so these jobs check whole tables
and report every violation as a row instead of failing on the first one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import day_first_date, line_revenue, text_length
from marketlens.session import output_dir, run_concurrently
from marketlens.sources.schemas import (
    FOREIGN_KEYS,
    ORIGIN_LIMIT_AFTER,
    ORIGIN_LIMIT_BEFORE,
    STORE_TABLES,
    TABLES,
    TEXT_LIMITS,
)
from marketlens.sources.tables import Tables, distinct_rows


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _all_distinct(t: Tables, name: str) -> DataFrame:
    """Distinct rows of a table, computed even where the key promises uniqueness."""
    return distinct_rows(t.raw(name), TABLES[name].key)


# ---------------------------------------------------------------------------
def primary_key_check(spark: SparkSession, source) -> DataFrame:
    """NULL or repeated primary keys in all ten tables.

    One row per table and key value that is NULL or held by several rows:
    ``table_name, key_value`` (as text), ``n_rows`` and ``identical`` (all
    those rows equal in every column).
    """
    t = Tables.of(spark, source)
    frames = []
    for name, spec in TABLES.items():
        df = t.raw(name)
        row = F.struct(*[F.col(c) for c in df.columns])
        frames.append(
            df.groupBy(spec.key)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(row).alias("_variants"))
            .where(F.col(spec.key).isNull() | (F.col("n_rows") > 1))
            .select(
                F.lit(name).alias("table_name"),
                F.col(spec.key).cast("string").alias("key_value"),
                "n_rows",
                (F.col("_variants") == 1).alias("identical"),
            )
        )
    return _union(frames)


PRIMARY_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, {spec.key}::VARCHAR AS key_value, count(*)::BIGINT AS n_rows,
       count(DISTINCT {name}) = 1 AS identical
FROM {name} GROUP BY {spec.key} HAVING {spec.key} IS NULL OR count(*) > 1"""
    for name, spec in TABLES.items()
)


# ---------------------------------------------------------------------------
def dangling_references(t: Tables, child: str, column: str, parent: str, parents_distinct: bool = False) -> DataFrame:
    """Distinct child rows whose non-NULL ``column`` names no parent key.

    Parent keys are reduced to distinct values map-side before the anti
    join, so a hot reference value costs one row per task on that side.
    """
    pkey = TABLES[parent].key
    parent_rows = _all_distinct(t, parent) if parents_distinct else t.raw(parent)
    keys = parent_rows.select(F.col(pkey).alias(column)).where(F.col(column).isNotNull()).distinct()
    return t.clean(child, by_key=True).where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def foreign_key_check(spark: SparkSession, source) -> DataFrame:
    """Non-NULL references without a parent row, for all eight declared references."""
    t = Tables.of(spark, source)
    frames = [
        dangling_references(t, child, column, parent).select(
            F.lit(child).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(TABLES[child].key).alias("key_value"),
            F.col(column).alias("ref_value"),
        )
        for child, column, parent in FOREIGN_KEYS
    ]
    return _union(frames)


FOREIGN_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT DISTINCT '{child}' AS table_name, '{column}' AS column_name, c.{TABLES[child].key} AS key_value,
       c.{column} AS ref_value
FROM {child} c WHERE c.{column} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{TABLES[parent].key} = c.{column})"""
    for child, column, parent in FOREIGN_KEYS
)


# ---------------------------------------------------------------------------
def text_length_check(spark: SparkSession, source, limits: list[tuple[str, str, int]] | None = None) -> DataFrame:
    """Text values longer than their declared limit, trailing spaces not counted."""
    t = Tables.of(spark, source)
    frames = []
    for table, column, limit in limits or TEXT_LIMITS:
        spec = TABLES[table]
        cols = list(dict.fromkeys([spec.key, spec.cluster_by, column]))
        frames.append(
            t.clean(table, cols)
            .withColumn("length", text_length(F.col(column)))
            .where(F.col("length") > limit)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(spec.key).alias("key_value"),
                F.col("length").cast("int"),
            )
        )
    return _union(frames)


TEXT_LENGTH_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT DISTINCT '{table}' AS table_name, '{column}' AS column_name, {TABLES[table].key} AS key_value,
       length(rtrim({column}, ' '))::INTEGER AS length
FROM {table} WHERE length(rtrim({column}, ' ')) > {limit}"""
    for table, column, limit in TEXT_LIMITS
)


# ---------------------------------------------------------------------------
def evolve_schema(df: DataFrame, retype: dict | None = None, add: dict | None = None) -> DataFrame:
    """Change column types or limits, or add NULL-filled columns, keeping every row.

    ``retype`` maps a column to ``(type, metadata)``; a text limit is kept as
    ``{"max_length": n}`` metadata.  ``add`` maps a new column to its type.
    """
    out = df
    for col, (dtype, metadata) in (retype or {}).items():
        out = out.withColumn(col, F.col(col).cast(dtype).alias(col, metadata=metadata or {}))
    for col, dtype in (add or {}).items():
        out = out.withColumn(col, F.lit(None).cast(dtype))
    return out


def seller_origin_widening(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Store sellers with the origin limit widened from 5 to 15 characters; report which origins fit each.

    The limit is recorded as ``max_length`` metadata on the stored origin
    column; no row is dropped or changed.
    """
    t = Tables.of(spark, source)
    target = output_dir(spark, "seller_origin_widening", output)
    widened = evolve_schema(t.raw("sellers"), retype={"origin": ("string", {"max_length": ORIGIN_LIMIT_AFTER})})
    widened.write.parquet(f"{target}/sellers")
    stored = spark.read.parquet(f"{target}/sellers")
    length = text_length(F.col("origin"))
    return stored.select(
        "seller_id",
        "seller_name",
        "origin",
        (length <= ORIGIN_LIMIT_BEFORE).alias("fits_old"),
        (length <= ORIGIN_LIMIT_AFTER).alias("fits_new"),
    )


SELLER_ORIGIN_WIDENING_SQL = """
SELECT seller_id, seller_name, origin, length(rtrim(origin, ' ')) <= 5 AS fits_old,
       length(rtrim(origin, ' ')) <= 15 AS fits_new
FROM sellers
"""


# ---------------------------------------------------------------------------
def line_total_backfill(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Store every order line (repeats included) with ``total_sales`` = quantity × unit price."""
    t = Tables.of(spark, source)
    target = output_dir(spark, "line_total_backfill", output)
    t.raw("order_items").withColumn("total_sales", line_revenue().cast("decimal(18,2)")).write.parquet(
        f"{target}/order_items"
    )
    return spark.read.parquet(f"{target}/order_items")


LINE_TOTAL_BACKFILL_SQL = """
SELECT *, (quantity * price_per_unit)::DECIMAL(18,2) AS total_sales FROM order_items
"""


# ---------------------------------------------------------------------------
def exact_duplicate_removal(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Store the distinct rows of every table; report rows in, out and removed per table."""
    t = Tables.of(spark, source)
    target = output_dir(spark, "exact_duplicate_removal", output)

    def one(name: str) -> tuple:
        _all_distinct(t, name).write.parquet(f"{target}/{name}")
        rows_in = t.raw(name).count()
        rows_out = spark.read.parquet(f"{target}/{name}").count()
        return (name, rows_in, rows_out, rows_in - rows_out)

    counts = run_concurrently(one, list(TABLES))
    return spark.createDataFrame(counts, "table_name STRING, rows_in BIGINT, rows_out BIGINT, rows_removed BIGINT")


EXACT_DUPLICATE_REMOVAL_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name})::BIGINT AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name}))::BIGINT AS rows_out,
       ((SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})))::BIGINT AS rows_removed"""
    for name in TABLES
)


# ---------------------------------------------------------------------------
def _flag_rows(t: Tables, name: str) -> DataFrame:
    """Distinct rows of ``name`` with three rule flags: key_bad, orphan, too_long."""
    spec = TABLES[name]
    d = _all_distinct(t, name)
    holders = F.count(F.lit(1)).over(Window.partitionBy(spec.key))
    flagged = d.withColumn("key_bad", F.col(spec.key).isNull() | (holders > 1))
    orphan = F.lit(False)
    for i, (child, column, parent) in enumerate(FOREIGN_KEYS):
        if child != name:
            continue
        pkey = TABLES[parent].key
        keys = (
            _all_distinct(t, parent)
            .select(F.col(pkey).alias(f"_p{i}"))
            .where(F.col(f"_p{i}").isNotNull())
            .distinct()
            .withColumn(f"_has{i}", F.lit(True))
        )
        flagged = flagged.join(keys, flagged[column] == keys[f"_p{i}"], "left").drop(f"_p{i}")
        orphan = orphan | (F.col(column).isNotNull() & F.col(f"_has{i}").isNull())
    too_long = F.lit(False)
    for table, column, limit in TEXT_LIMITS:
        if table == name:
            too_long = too_long | F.coalesce(text_length(F.col(column)) > limit, F.lit(False))
    return flagged.withColumn("orphan", orphan).withColumn("too_long", too_long).select(
        *spec.columns, "key_bad", "orphan", "too_long"
    )


def validated_table_snapshot(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Write a clean snapshot of the nine store tables, a quarantine and a summary.

    Per table, on distinct rows: rows whose key is NULL or shared, rows with a
    dangling reference, and rows with an over-long text go to the quarantine
    with the names of the rules they break; the rest are written as the clean
    table.  The summary (returned, and written) has one row per table.
    """
    t = Tables.of(spark, source)
    target = output_dir(spark, "validated_table_snapshot", output)

    def one(name: str) -> DataFrame:
        spec = TABLES[name]
        flagged = _flag_rows(t, name)
        flagged.write.parquet(f"{target}/_flagged/{name}")
        stored = spark.read.parquet(f"{target}/_flagged/{name}")
        bad = F.col("key_bad") | F.col("orphan") | F.col("too_long")
        rules = F.filter(
            F.array(
                F.when(F.col("key_bad"), F.lit("key")),
                F.when(F.col("orphan"), F.lit("reference")),
                F.when(F.col("too_long"), F.lit("length")),
            ),
            lambda r: r.isNotNull(),
        )
        stored.where(~bad).select(*spec.columns).write.parquet(f"{target}/clean/{name}")
        stored.where(bad).select(*spec.columns, rules.alias("rules")).write.parquet(f"{target}/quarantine/{name}")
        return (
            stored.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count(F.when(F.col("key_bad"), 1)).alias("key_bad"),
                F.count(F.when(F.col("orphan"), 1)).alias("orphan"),
                F.count(F.when(F.col("too_long"), 1)).alias("too_long"),
                F.count(F.when(~bad, 1)).alias("rows_clean"),
            ).crossJoin(t.raw(name).agg(F.count(F.lit(1)).alias("rows_in")))
        )

    summaries = run_concurrently(one, STORE_TABLES)
    summary = _union(summaries).select(
        "table_name", "rows_in", "distinct_rows", "key_bad", "orphan", "too_long", "rows_clean"
    )
    summary.coalesce(1).write.parquet(f"{target}/summary")
    return spark.read.parquet(f"{target}/summary")


def _snapshot_sql() -> str:
    parts = []
    for name in STORE_TABLES:
        spec = TABLES[name]
        refs = [(c, p) for ch, c, p in FOREIGN_KEYS if ch == name]
        orphan = " OR ".join(
            f"(d.{c} IS NOT NULL AND d.{c} NOT IN (SELECT {TABLES[p].key} FROM {p} WHERE {TABLES[p].key} IS NOT NULL))"
            for c, p in refs
        ) or "FALSE"
        longs = " OR ".join(
            f"coalesce(length(rtrim(d.{c}, ' ')) > {n}, FALSE)" for tb, c, n in TEXT_LIMITS if tb == name
        ) or "FALSE"
        parts.append(
            f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name})::BIGINT AS rows_in,
       count(*)::BIGINT AS distinct_rows,
       count(*) FILTER (WHERE kb)::BIGINT AS key_bad, count(*) FILTER (WHERE orp)::BIGINT AS orphan,
       count(*) FILTER (WHERE tl)::BIGINT AS too_long,
       count(*) FILTER (WHERE NOT (kb OR orp OR tl))::BIGINT AS rows_clean
FROM (SELECT d.{spec.key} IS NULL OR count(*) OVER (PARTITION BY d.{spec.key}) > 1 AS kb,
             ({orphan}) AS orp, ({longs}) AS tl
      FROM (SELECT DISTINCT * FROM {name}) d) f"""
        )
    return "\nUNION ALL\n".join(parts)


VALIDATED_TABLE_SNAPSHOT_SQL = _snapshot_sql()


# ---------------------------------------------------------------------------
def inventory_date_parsing(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Parse the raw day-first stock dates; quarantine values that are not valid ``dd/MM/yy`` dates.

    Writes the parsed inventory and, for status 'invalid', a quarantine
    table with the raw text.  Returns the stored parsed inventory.
    """
    t = Tables.of(spark, source)
    target = output_dir(spark, "inventory_date_parsing", output)
    raw = F.col("last_stock_date")
    parsed = day_first_date(raw)
    status = (
        F.when(raw.isNull() | (raw == ""), F.lit("missing")).when(parsed.isNotNull(), F.lit("ok")).otherwise(F.lit("invalid"))
    )
    staged = t.raw("inventory").select(
        "inventory_id", "product_id", "stock", "warehouse_id", "last_stock_date",
        parsed.alias("stock_date"), status.alias("date_status"),
    )
    staged.write.parquet(f"{target}/_staged")
    stored = spark.read.parquet(f"{target}/_staged")
    stored.where(F.col("date_status") == "invalid").select(
        "inventory_id", "product_id", F.col("last_stock_date").alias("raw_value")
    ).write.parquet(f"{target}/quarantine")
    stored.drop("last_stock_date").write.parquet(f"{target}/inventory")
    return spark.read.parquet(f"{target}/inventory")


INVENTORY_DATE_PARSING_SQL = """
SELECT inventory_id, product_id, stock, warehouse_id,
       CASE WHEN regexp_full_match(last_stock_date, '[0-9]{2}/[0-9]{2}/[0-9]{2}')
            THEN try_cast('20' || substr(last_stock_date, 7, 2) || '-' || substr(last_stock_date, 4, 2)
                          || '-' || substr(last_stock_date, 1, 2) AS DATE) END AS stock_date,
       CASE WHEN last_stock_date IS NULL OR last_stock_date = '' THEN 'missing'
            WHEN regexp_full_match(last_stock_date, '[0-9]{2}/[0-9]{2}/[0-9]{2}')
             AND try_cast('20' || substr(last_stock_date, 7, 2) || '-' || substr(last_stock_date, 4, 2)
                          || '-' || substr(last_stock_date, 1, 2) AS DATE) IS NOT NULL THEN 'ok'
            ELSE 'invalid' END AS date_status
FROM inventory
"""


QUALITY = {
    "primary_key_check": primary_key_check,
    "foreign_key_check": foreign_key_check,
    "text_length_check": text_length_check,
    "seller_origin_widening": seller_origin_widening,
    "line_total_backfill": line_total_backfill,
    "exact_duplicate_removal": exact_duplicate_removal,
    "validated_table_snapshot": validated_table_snapshot,
    "inventory_date_parsing": inventory_date_parsing,
}

QUALITY_SQL = {
    "primary_key_check": PRIMARY_KEY_CHECK_SQL,
    "foreign_key_check": FOREIGN_KEY_CHECK_SQL,
    "text_length_check": TEXT_LENGTH_CHECK_SQL,
    "seller_origin_widening": SELLER_ORIGIN_WIDENING_SQL,
    "line_total_backfill": LINE_TOTAL_BACKFILL_SQL,
    "exact_duplicate_removal": EXACT_DUPLICATE_REMOVAL_SQL,
    "validated_table_snapshot": VALIDATED_TABLE_SNAPSHOT_SQL,
    "inventory_date_parsing": INVENTORY_DATE_PARSING_SQL,
}
