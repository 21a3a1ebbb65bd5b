"""Chat logs as training text: only whole conversations, each rendered once.

Chat services often log a conversation again after every turn, so the log holds all its beginnings. Each turn
gets a rolling hash of the conversation up to it. A conversation whose last hash is also that of an earlier
turn elsewhere is the beginning of a longer one and is left out, as is a repeated conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import output_dir

#: Turns in a rendered part; a longer conversation has several.
PART_TURNS = 500


def _prefixes(turns: DataFrame, path: str) -> DataFrame:
    """Each turn with the hashes of its conversation up to it, ``a`` and ``b``, and whether it is the last.

    Turns are dealt out in order, so a long conversation spans several slices. Hashes run within a slice; the
    few conversations that continue from one slice to the next carry over what came before.
    """
    turns.repartitionByRange("conv_id", "turn").withColumn("slice", F.spark_partition_id()).write.parquet(path)
    turns = turns.sparkSession.read.parquet(path)
    a = F.xxhash64("turn", F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0")))
    b = F.xxhash64(F.coalesce("text", F.lit("\0")), F.coalesce("role", F.lit("\0")), "turn", F.lit(1))
    hashed = turns.withColumns({"a": a, "b": b})
    parts = hashed.groupBy("conv_id", "slice").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    cut = parts.groupBy("conv_id").agg(F.max("slice").alias("last"), F.min("slice").alias("first")).where("first < last")
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.join(cut, "conv_id").select(
        "conv_id", "slice", F.bit_xor("a").over(earlier).alias("a0"), F.bit_xor("b").over(earlier).alias("b0"),
        (F.col("slice") < F.col("last")).alias("goes_on"),
    )
    here = Window.partitionBy("conv_id", "slice").orderBy("turn")
    running = hashed.select(
        "conv_id", "slice", F.bit_xor("a").over(here).alias("a"), F.bit_xor("b").over(here).alias("b"),
        F.lead(F.lit(1)).over(here).isNull().alias("ends"),
    )
    # At most two rows for each slice, whatever the number of conversations.
    return running.join(F.broadcast(carried), ["conv_id", "slice"], "left").select(
        "conv_id",
        F.col("a").bitwiseXOR(F.coalesce("a0", F.lit(0))).alias("a"),
        F.col("b").bitwiseXOR(F.coalesce("b0", F.lit(0))).alias("b"),
        (F.col("ends") & ~F.coalesce("goes_on", F.lit(False))).alias("last"),
    )


def maximal_conversations(turns: DataFrame, work_dir: str | None = None) -> DataFrame:
    """The ``conv_id`` of conversations in ``turns(conv_id, turn, role, text)`` that no longer one begins with.

    Of equal conversations the smallest id stays. Of several rows for one turn one with a text counts, if
    possible with a role too, and of these the smallest role and text. Turns are told apart by their numbers, so a beginning must be numbered like the whole.
    """
    path = output_dir(turns.sparkSession, "chat_format", work_dir)
    _prefixes(_single_turns(turns), f"{path}/turns").write.parquet(f"{path}/prefixes")
    prefixes = turns.sparkSession.read.parquet(f"{path}/prefixes")
    whole = prefixes.where("last").groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"))
    begun = prefixes.where("NOT last").select("a", "b").distinct()
    return whole.join(begun, ["a", "b"], "left_anti").select("conv_id")


def _single_turns(turns: DataFrame) -> DataFrame:
    rows = turns.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL AND turn IS NOT NULL")
    empty = [(F.coalesce(name, F.lit("")) == "").alias(f"no_{name}") for name in ("text", "role")]
    said = F.min(F.struct(*empty, "role", "text")).alias("said")
    return rows.groupBy("conv_id", "turn").agg(said).select("conv_id", "turn", "said.role", "said.text")


def render_conversations(turns: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Render the maximal conversations of ``turns(conv_id, turn, role, text)``.

    A turn becomes ``<|role|>``, a line feed, its text and ``<|end|>``; a missing role is ``user`` and a missing
    text empty. A ``<|`` within a text gets a backslash between its characters (one more where it has some), so no
    text can pass for a marker and taking one away restores it. Returns ``conv_id``, ``part``, ``n_turns`` and ``text``: a conversation's parts hold up to 500
    turn numbers each and follow one another. Rows without a conversation or turn number are left out, other
    columns are ignored, and an empty table gives no rows.
    """
    kept = _single_turns(turns).join(maximal_conversations(turns, work_dir), "conv_id", "left_semi")
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"<(\\*)\|", r"<\\$1|")
    said = F.concat(F.lit("<|"), F.coalesce("role", F.lit("user")), F.lit("|>\n"), text, F.lit("<|end|>\n"))
    parts = kept.groupBy("conv_id", F.floor(F.col("turn") / PART_TURNS).alias("part"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", said.alias("said"))))
    parts = parts.agg(ordered.alias("turns"))
    return parts.select(
        "conv_id", "part", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.said", "").alias("text")
    )


def rendered_chats(spark: SparkSession, source: str) -> DataFrame:
    """Render all maximal conversations of the ``conversations`` table."""
    return render_conversations(spark.read.parquet(f"{source.rstrip('/')}/conversations.parquet"))
