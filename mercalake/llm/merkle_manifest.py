"""A Merkle tree over a dataset's rows, with a proof for each row.

Every source has a tree of its own: its rows, in order of their ids, are the leaves, and every 16
neighbours are hashed into their parent until one node is left. These tops, ordered by source, are the
leaves of a last tree, whose top stands for the whole dataset. A parent's children are spread into 16
columns: all of them together give its hash, and all but a child's own are that child's siblings, which
is what a proof consists of.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from mercalake.llm.text import text_table
from mercalake.session import StoredTables

FANOUT = 16
SLOTS = [f"slot_{slot}" for slot in range(FANOUT)]
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def row_digest(values: list[Column]) -> Column:
    """SHA-256 over all values, each with its length in bytes; a null has a sign of its own."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
                             for text in texts)), 256)


def numbered(tables: StoredTables, rows: DataFrame, order: list[str]) -> DataFrame:
    """Add `position`, from 0 in each `tree` by `order`, and `size`, the tree's number of rows.

    The rows are dealt out by range, so a tree of any size is spread over many tasks; only row counts
    per task and tree are added up. `rows` should be a stored table: dealing reads it twice.
    """
    dealt = tables.store(rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()))
    of_tree = Window.partitionBy("tree")
    parts = dealt.groupBy("tree", "part").agg(F.count("*").alias("rows")).select(
        "tree", "part", F.sum("rows").over(of_tree).alias("size"),
        (F.sum("rows").over(of_tree.orderBy("part")) - F.col("rows")).alias("before"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return dealt.join(parts, ["tree", "part"]).withColumn("position", F.col("before") + place - 1).drop("part", "before")


def hash_up(tables: StoredTables, nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level, children side by side in columns, and each tree's top and height.

    `nodes` are the leaves: tree, position, size (of the level) and digest. A tree of one leaf has that as its top.
    """
    top = lambda height, level: level.where("size = 1").select("tree", "digest", F.lit(height).alias("height"))
    levels, tops = [], top(0, nodes)
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        children = [F.max(F.when(F.col("position") % FANOUT == slot, F.col("digest"))).alias(name)
                    for slot, name in enumerate(SLOTS)]
        runs = (nodes.where("size > 1")
                .groupBy("tree", F.expr(f"position div {FANOUT}").alias("position"),
                         F.expr(f"(size + {FANOUT - 1}) div {FANOUT}").alias("size")).agg(*children))
        nodes = tables.store(runs.withColumn("digest", F.sha2(F.concat_ws("", *SLOTS), 256)))
        levels.append(nodes)
        tops = tops.unionByName(top(len(levels), nodes))
        most = -(-most // FANOUT)
    return levels, tops


def _siblings(slot: Column) -> Column:
    """The digests left and right of a slot, each side joined."""
    side = lambda belongs: F.concat_ws("", *(F.when(belongs(F.lit(other)), F.col(name)) for other, name in enumerate(SLOTS)))
    return F.array(F.struct(side(lambda other: other < slot).alias("left"), side(lambda other: other > slot).alias("right")))


def prove_down(levels: list[DataFrame], leaves: DataFrame, tops: DataFrame) -> DataFrame:
    """The leaves with `path`: the siblings at every level, from the leaf up, and with their tree's `top`.

    `tops` holds tree, height and top, and the path that leads on from the top.
    """
    known = lambda height: tops.where(F.col("height") == height).select("tree", F.lit(0).cast("bigint").alias("position"), "top", "path")
    parents = known(len(levels))
    for height in range(len(levels), 1, -1):
        slots = F.explode(F.array([F.when(F.col(name).isNotNull(), F.lit(slot)) for slot, name in enumerate(SLOTS)]))
        children = (levels[height - 1].join(parents, ["tree", "position"]).select("*", slots.alias("slot")).where("slot IS NOT NULL")
                    .select("tree", (F.col("position") * FANOUT + F.col("slot")).alias("position"), "top",
                            F.concat(_siblings(F.col("slot")), "path").alias("path")))
        parents = children.unionByName(known(height - 1))
    alone = leaves.join(tops.where("height = 0").select("tree", "top", "path"), "tree")
    if not levels:
        return alone
    # A leaf's siblings are put together after the join, so no long path is shuffled for every leaf.
    runs = levels[0].select("tree", "position", *SLOTS).join(parents, ["tree", "position"]).withColumnRenamed("position", "run")
    joined = leaves.where("size > 1").withColumn("run", F.expr(f"position div {FANOUT}")).join(runs, ["tree", "run"])
    proven = joined.withColumn("path", F.concat(_siblings(F.col("position") % FANOUT), "path")).drop("run", *SLOTS)
    return proven.unionByName(alone.select(*proven.columns))


def folded(leaf: Column, path: Column) -> Column:
    """The top that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def with_proofs(rows: DataFrame, tables: StoredTables) -> DataFrame:
    """Build all trees over `rows` (source, doc_id, leaf and more) and add subroot, root and path.

    `path` holds the siblings left and right at each level, up to the root. Rows without a source are a
    source of their own, which comes first; rows without an id come first in their source, and rows of
    one id are ordered by their digest. Repeated rows are leaves of their own.
    """
    # Trees are named by a struct, so that joins and groups treat a missing source like any other.
    stored = tables.store(rows.withColumn("tree", F.struct("source")))
    leaves = tables.store(numbered(tables, stored, ["doc_id", "leaf"]).withColumn("digest", F.col("leaf")))
    levels, tops = hash_up(tables, leaves)
    whole = F.struct(F.lit(None).cast("string").alias("source"))
    sources = tables.store(tops.select(whole.alias("tree"), F.col("tree").alias("member"), "digest", F.col("height").alias("levels")))
    sources = tables.store(numbered(tables, sources, ["member"]))
    upper, last = hash_up(tables, sources)
    root = last.first()
    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    proven = prove_down(upper, sources, last.select("tree", "height", F.col("digest").alias("top"), no_steps.alias("path")))
    starts = tables.store(proven.select(F.col("member").alias("tree"), F.col("levels").alias("height"),
                                        F.col("digest").alias("top"), "path"))
    return (prove_down(levels, leaves, starts).withColumnRenamed("top", "subroot")
            .withColumn("root", F.lit(root["digest"] if root else None).cast("string"))
            .select(*rows.columns, "subroot", "root", "path"))


def proven_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's leaf, roots and proof, and whether it still checks out after some were tampered with.

    A document whose id has a CRC-32 that 5 divides is tampered with by lower-casing its text.
    """
    docs = text_table(spark, tables_dir, "documents")
    tables = StoredTables(spark, "manifest")
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    hashed = docs.select("doc_id", "source", row_digest([F.col(name) for name in FIELDS]).alias("leaf"),
                         F.when(tampered, row_digest([*map(F.col, FIELDS[:-1]), lowered])).alias("changed"))
    proven = with_proofs(hashed, tables)
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    result = (proven.withColumn("folded_root", folded(F.coalesce("changed", "leaf"), F.col("path")))
              .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                      (F.col("folded_root") == F.col("root")).alias("verified")))
    return tables.finish(result)
