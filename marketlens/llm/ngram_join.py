"""Exact Jaccard self-join of documents on word n-grams, through a token-group matrix.

Two documents link when their shingle sets are similar enough; linked documents form classes.

1. *Partition similar documents into groups.* Each set is cut by hash into a few more parts than two similar
   sets can differ in, so similar sets agree in several parts. Sets that share a part with the same least
   set form a group, and each set that has enough parts in common with a group's members is a query of it.
   Texts that merely have a passage in common rarely agree in whole parts and are left at this point.
2. *Store each group's token union.* A group's sets lie together as a sparse matrix, from each token of the
   union to the sets that have it. Large groups are split into blocks of bounded size.
3. *Bound, then open.* A query can only be similar to a member if enough of its tokens lie in the union.
   Only groups that pass are opened, which counts the shared tokens with all members at once.

No pair is written out: a block reports each query's number of links and the classes found inside it, and
connected components join these. Exact copies are one set throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.shingles import mix, shingle_sets
from marketlens.operators.components import connected_components
from marketlens.session import output_dir

#: Parts that two similar sets share at least. More parts are cut for it, but fewer sets meet by chance.
SHARED_PARTS = 3
#: Shingles in a block of a group's members or of its queries, about.
BLOCK_TOKENS = 500_000
#: Sets that a task remembers, to write the parts of copies once.
REMEMBERED_SETS = 200_000
#: Rows of an output batch.
BATCH_ROWS = 200_000


def _digests(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Each document's set size and set key; the key is null for a document without words."""
    for batch in batches:
        sizes, keys = zip(*((len(s), _set_key(s)) for s in shingle_sets(batch.column(1), words))) if len(batch) else ((), ())
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch.column(0),
                "n_shingles": pa.array(sizes, pa.int64()),
                "set_key": pa.array(keys, pa.int64()),
            }
        )


def _set_key(tokens: np.ndarray) -> int | None:
    if not len(tokens):
        return None
    return int(mix(mix(tokens).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0])


def part_keys(tokens: np.ndarray, percent: int, bounds: list[int]) -> np.ndarray:
    """Keys of the set's parts. Any two different sets with a Jaccard similarity of ``percent`` or more have
    at least ``SHARED_PARTS`` keys in common.

    ``bounds`` starts as [1] and gathers the least sizes of classes so wide that two similar sets are in the
    same class or in neighbouring ones; a set has parts for its own class and the next.
    Two similar sets of at most u tokens differ in at most d = 2u (100 - percent) / (100 + percent) tokens.
    Of d + spare parts at least ``spare`` are thus equal. Empty parts get no key, as they would match most
    sets; only a set with so many of them that too few equal parts could be left has keys for them.
    """
    while len(bounds) < 3 or bounds[-3] <= len(tokens):
        bounds.append(bounds[-1] * 100 // percent + 1)
    own = int(np.searchsorted(bounds, len(tokens), side="right")) - 1
    keys = []
    codes = mix(tokens)
    for size_class in (own, own + 1):
        differ = 2 * (bounds[size_class + 1] - 1) * (100 - percent) // (100 + percent)
        if differ == 0:
            continue  # in this class only equal sets are similar
        spare = SHARED_PARTS + 2 + differ // 10
        n_parts = differ + spare
        part = (tokens % np.uint64(n_parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        part = part[order]
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        content = np.add.reduceat(codes[order], starts)
        part = part[starts]
        if n_parts - len(part) > spare - SHARED_PARTS:
            empty = np.setdiff1d(np.arange(n_parts), part)
            part = np.concatenate([part, empty])
            content = np.concatenate([content, np.zeros(len(empty), np.uint64)])
        place = part.astype(np.uint64) * np.uint64(4096) + np.uint64(size_class)
        keys.append(mix(content + mix(place)))
    return np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)


def _parts(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    bounds = [1]
    seen: set[int] = set()
    for batch in batches:
        keys, owners, size = [], [], 0
        for tokens in shingle_sets(batch.column(0), words):
            owner = _set_key(tokens)
            if owner is None or owner in seen:
                continue
            if len(seen) >= REMEMBERED_SETS:
                seen.clear()
            seen.add(owner)
            keys.append(part_keys(tokens, percent, bounds))
            owners.append(np.full(len(keys[-1]), owner))
            size += len(keys[-1])
            if size >= BATCH_ROWS:
                yield pa.RecordBatch.from_pydict({"part": np.concatenate(keys), "set_key": np.concatenate(owners)})
                keys, owners, size = [], [], 0
        if keys:
            yield pa.RecordBatch.from_pydict({"part": np.concatenate(keys), "set_key": np.concatenate(owners)})


def _shared_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by part and set, those whose part belongs to several sets, with the least of these.

    Of the run that a batch breaks off only its part, its least and its last set are carried over.
    """
    part = least = last = None
    written = False  # whether the carried run's least set has been put out
    for batch in batches:
        parts, sets = (batch.column(i).to_numpy() for i in (0, 1))
        if part is not None:
            later = ~((parts == part) & (sets == last))
            parts, sets = np.r_[part, parts[later]], np.r_[least, sets[later]]
        if not len(parts):
            continue
        new = np.r_[True, (parts[1:] != parts[:-1]) | (sets[1:] != sets[:-1])]
        parts, sets = parts[new], sets[new]
        begins = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]])
        lengths = np.diff(begins, append=len(parts))
        leaders = np.repeat(sets[begins], lengths)
        shared = np.repeat(lengths > 1, lengths)
        shared[0] &= not written
        yield pa.RecordBatch.from_pydict({"part": parts[shared], "set_key": sets[shared], "leader": leaders[shared]})
        written = bool(lengths[-1] > 1) or (written and len(begins) == 1)
        if len(parts) > 1 or part is None:
            last = sets[-1]
        part, least = parts[-1], leaders[-1]


def _unit_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Send each set's tokens to the blocks it is a member or a query of."""
    for batch in batches:
        texts, expected, copies, roles = (batch.column(i) for i in range(4))
        rows: list[tuple] = []
        size = 0
        for tokens, key, weight, units in zip(
            shingle_sets(texts, words), expected.to_pylist(), copies.to_pylist(), roles.to_pylist()
        ):
            if _set_key(tokens) != key:
                continue  # another row with the same document id
            data = tokens.tobytes()
            rows += [(u["unit"], u["query"], key, weight, data) for u in units]
            size += len(data) * len(units)
            if size > 4_000_000:
                yield _columns(rows, UNIT_TYPES)
                rows, size = [], 0
        if rows:
            yield _columns(rows, UNIT_TYPES)


UNIT_ROWS = "unit long, query boolean, set_key long, copies long, tokens binary"
UNIT_TYPES = pa.schema(
    [("unit", pa.int64()), ("query", pa.bool_()), ("set_key", pa.int64()), ("copies", pa.int64()), ("tokens", pa.binary())]
)
LINKS = "a long, b long, n_links long"
LINK_TYPES = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n_links", pa.int64())])


def _columns(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


class TokenGroupMatrix:
    """A block of similar sets: for each token of their union, the members that have it."""

    def __init__(self, members: list[tuple[int, int, np.ndarray]], percent: int) -> None:
        self.percent = percent
        self.keys = np.array([key for key, _, _ in members], np.int64)
        self.copies = np.array([copies for _, copies, _ in members], np.int64)
        self.sizes = np.array([len(tokens) for _, _, tokens in members], np.int64)
        tokens = np.concatenate([tokens for _, _, tokens in members])
        order = np.argsort(tokens, kind="stable")
        self.owners = np.repeat(np.arange(len(members)), self.sizes)[order]
        self.union, self.starts = np.unique(tokens[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(tokens))
        #: The class of each member, as the least place of a member linked with it so far.
        self.classes = np.arange(len(members))

    def link(self, key: int, tokens: np.ndarray) -> tuple[int, int] | None:
        """The query's number of links, and one member of the class that they make of the members linked."""
        at = np.searchsorted(self.union, tokens)
        at[at == len(self.union)] = 0
        at = at[self.union[at] == tokens]
        if 100 * len(at) < self.percent * len(tokens):
            return None
        lengths = self.ends[at] - self.starts[at]
        inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        shared = np.bincount(self.owners[np.repeat(self.starts[at], lengths) + inside], minlength=len(self.keys))
        linked = np.flatnonzero(
            (100 * shared >= self.percent * (len(tokens) + self.sizes - shared)) & (self.keys != key)
        )
        if not len(linked):
            return None
        classes = np.unique(self.classes[linked])
        if len(classes) > 1:
            self.classes[np.isin(self.classes, classes)] = classes[0]
        return int(self.copies[linked].sum()), int(self.keys[linked[0]])


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by unit, members first: each query's links, and the classes among the members."""
    unit = matrix = last = None
    members: list[tuple[int, int, np.ndarray]] = []

    def classes() -> list[tuple]:
        if matrix is None:
            return []
        return [(int(k), int(matrix.keys[c]), 0) for k, c in zip(matrix.keys, matrix.classes) if k != matrix.keys[c]]

    for batch in batches:
        found: list[tuple] = []
        for row_unit, query, key, copies, data in zip(*(column.to_pylist() for column in batch.columns)):
            if row_unit != unit:
                found += classes()
                unit, matrix, members, last = row_unit, None, [], None
            if (query, key) == last:
                continue  # a repeated row
            last = (query, key)
            tokens = np.frombuffer(data, np.uint64)
            if not query:
                members.append((key, copies, tokens))
                continue
            if matrix is None and members:
                matrix, members = TokenGroupMatrix(members, percent), []
            if matrix is not None and (link := matrix.link(key, tokens)):
                found.append((key, link[1], link[0]))
        yield _columns(found, LINK_TYPES)
    yield _columns(classes(), LINK_TYPES)


def _units(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """For each set the blocks that it is a member or a query of."""
    groups = shared.groupBy("set_key").agg(F.min("leader").alias("grp"))
    placed = shared.join(groups, "set_key").select("part", "set_key", "grp")
    present = placed.groupBy("part", F.col("grp").alias("other")).agg(F.count("*").alias("n"))
    # A set asks the groups, its own included, that have enough of its parts in other sets.
    met = placed.join(present, "part").where((F.col("other") != F.col("grp")) | (F.col("n") > 1))
    queries = met.groupBy("set_key", "grp", "other").agg(F.count("*").alias("n")).where(F.col("n") >= SHARED_PARTS)
    queries = queries.select("set_key", F.col("grp").alias("own_grp"), F.col("other").alias("grp"))
    queries = queries.join(sets, "set_key")
    own = queries.select("set_key", F.col("own_grp").alias("grp"), "n_shingles").distinct()

    def blocks(rows, name):
        tokens = rows.groupBy("grp").agg(F.sum("n_shingles").alias("tokens"))
        return tokens.select("grp", F.ceil(F.col("tokens") / BLOCK_TOKENS).cast("long").alias(name))

    # Both the members of a group and its queries are dealt to blocks; each block of one meets each of the other.
    sizes = blocks(own, "member_blocks").join(blocks(queries, "query_blocks"), "grp")

    def placed_in(rows, mine, others, query):
        turn = F.pmod(F.xxhash64("set_key"), F.col(mine)).alias("turn")
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1)).alias("i")
        rows = rows.join(sizes, "grp").select("set_key", "grp", turn, every)
        unit = F.xxhash64("grp", "i", "turn") if query else F.xxhash64("grp", "turn", "i")
        return rows.select("set_key", unit.alias("unit"), F.lit(query).alias("query"))

    members = placed_in(own, "member_blocks", "query_blocks", False)
    rows = members.union(placed_in(queries, "query_blocks", "member_blocks", True))
    return rows.groupBy("set_key").agg(F.collect_list(F.struct("unit", "query")).alias("units"))


def ngram_classes(docs: DataFrame, words: int = 5, percent: int = 80, work_dir: str | None = None) -> DataFrame:
    """Link ``docs(doc_id, text)`` whose sets of ``words``-word shingles have a similarity of ``percent`` or more.

    Returns for each row ``doc_id``, ``n_shingles`` (the set's size), ``component_id`` (the smallest document
    id reachable over links, its own included) and ``n_links`` (rows linked with it, copies included).
    Missing and empty texts have no shingles and link with nothing. Repeated rows are copies of each other; a
    row without an id keeps its place in its class. Other columns are ignored; an empty table gives no rows.
    Intermediate tables go to ``work_dir``, by default a new folder in the cluster's shared one.
    """
    spark = docs.sparkSession
    work_dir = output_dir(spark, "ngram_join", work_dir)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    digests = rows.mapInArrow(partial(_digests, words=words), "doc_id long, n_shingles long, set_key long")
    digests.write.parquet(f"{work_dir}/digests")
    digests = spark.read.parquet(f"{work_dir}/digests")
    sets = digests.where("set_key IS NOT NULL").groupBy("set_key")
    sets = sets.agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.count("*").alias("copies"))

    parts = rows.select("text").mapInArrow(partial(_parts, words=words, percent=percent), "part long, set_key long")
    parts = parts.repartition("part").sortWithinPartitions("part", "set_key")
    shared = parts.mapInArrow(_shared_parts, "part long, set_key long, leader long")
    shared.write.parquet(f"{work_dir}/shared")
    units = _units(spark.read.parquet(f"{work_dir}/shared"), sets.select("set_key", "n_shingles"))

    wanted = units.join(sets, "set_key").select(F.col("doc_id").alias("id"), "set_key", "copies", "units")
    wanted.write.parquet(f"{work_dir}/wanted")
    wanted = spark.read.parquet(f"{work_dir}/wanted")
    # Most texts are in no block. The ids of those that are take little room by themselves, so Spark can
    # broadcast them and shuffle no other texts.
    wanted.select("id").write.parquet(f"{work_dir}/wanted_ids")
    same_id = F.col("doc_id").eqNullSafe(F.col("id"))
    texts = rows.join(spark.read.parquet(f"{work_dir}/wanted_ids"), same_id, "left_semi")
    texts = texts.join(wanted, same_id).select("text", "set_key", "copies", "units")
    blocks = texts.mapInArrow(partial(_unit_rows, words=words), UNIT_ROWS)
    blocks = blocks.repartition("unit").sortWithinPartitions("unit", "query", "set_key")
    blocks.mapInArrow(partial(_links, percent=percent), LINKS).write.parquet(f"{work_dir}/links")
    links = spark.read.parquet(f"{work_dir}/links")

    found = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("linked"))
    members = sets.join(found.join(counts, "node", "left"), F.col("set_key") == F.col("node"), "left")
    members = members.withColumn("class", F.coalesce("component", "set_key"))
    least = members.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    classes = members.join(least, "class").select(
        "set_key", "component_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return digests.join(classes, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def near_copy_classes(spark: SparkSession, source: str) -> DataFrame:
    """Classes of near copies in the whole ``documents`` table: four-word shingles, a similarity of 0.85."""
    return ngram_classes(spark.read.parquet(f"{source.rstrip('/')}/documents.parquet"), words=4, percent=85)
