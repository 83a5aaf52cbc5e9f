"""A Merkle manifest: one digest per group of records and one for the whole table, and a proof for every record.

Leaves are ordered by id within their group, and every two consecutive nodes hash to their parent, up to the group's
digest; the groups' digests, ordered by group, form one more tree, up to the root. Digests are SHA-256 in lowercase hex.

The built levels are stored as node rows: one for every `stride` levels holds a node's descendants on these levels, and its
position links it to the row above. A recursive query climbs from any set of claimed leaves to the root, appends the
siblings and folds the claim into them. A row with many leaves below it is stored once for every 2**share of them, so no
join key is hot near the root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.lineage import settled
from foldwise.sources.tables import read_table

STRIDE = 8  # levels in a stored row, which so holds up to 256 nodes and those above them
SHARE = 12  # a stored row serves at most 4096 leaves
NODE_LEAVES = 1 << 20  # leaves whose stored rows, about 64 MB, form one part
CLIMB_CONF = {
    "spark.sql.cteRecursionRowLimit": "-1",  # one row per claim and stored level: bounded by the claims, not by a constant
    "spark.sql.adaptive.skewJoin.enabled": "false",  # no key is hot, and splits would read the wide stored rows once for each part
}

# All levels of one row, from its lowest nodes up to the one above them: an array of arrays of digests.
LEVELS = """
aggregate(sequence(1, rise), array(digests), (levels, step) -> concat(levels, array(
  transform(sequence(0, (size(levels[step - 1]) - 1) div 2), i ->
    unhex(sha2(concat(lower(hex(levels[step - 1][2 * i])), coalesce(lower(hex(get(levels[step - 1], 2 * i + 1))), '')), 256))))))"""

# One step up: every claim meets the stored row above it. Its position tells which siblings are on its path (null where a node is
# alone) and on which side they stand. The row at the top of a tree holds the path through the tree of all groups instead.
CLIMB = """
WITH RECURSIVE climb(claim, tree, share, level, place, siblings, folded, ends) AS (
  SELECT claim, tree, shiftright(place, {share}), 0, place, CAST(array() AS array<binary>), digest,
    CAST(NULL AS struct<subroot: binary, root: binary>)
  FROM {claims}
  UNION ALL
  SELECT claim, tree, share, level + 1, shiftright(place, {stride}), concat(siblings, met),
    aggregate(met, struct(folded AS digest, turns AS turns), (below, sibling) -> struct(
      unhex(sha2(CASE WHEN sibling IS NULL THEN lower(hex(below.digest))
                      WHEN below.turns % 2 = 1 THEN lower(concat(hex(sibling), hex(below.digest)))
                      ELSE lower(concat(hex(below.digest), hex(sibling))) END, 256)) AS digest,
      shiftright(below.turns, 1) AS turns)).digest,
    top
  FROM (
    SELECT c.*, n.ends AS top, coalesce(n.turns, c.place) AS turns,
      coalesce(n.way, transform(sequence(0, size(n.levels) - 2), step ->
        get(n.levels[step], CAST(shiftright(c.place % shiftleft(1L, {stride}), step) ^ 1 AS INT)))) AS met
    FROM climb c JOIN {nodes} n
    ON c.tree = n.tree AND c.share = n.share AND c.level = n.level AND shiftright(c.place, {stride}) = n.place
  )
)
SELECT claim, folded, ends.subroot, ends.root, {proof} AS proof FROM climb WHERE ends IS NOT NULL"""
SIBLINGS = "siblings"
SIBLINGS_DIGEST = "sha2(array_join(transform(siblings, s -> lower(hex(s))), ''), 256)"


def record_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values one after another: each as its number of UTF-8 bytes, a colon and its text; null as a dash."""
    texts = [c.cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def placed(leaves: DataFrame) -> DataFrame:
    """Adds `place`, the position from 0 within `tree` by id (null first) and digest, and `size`, the tree's leaves.

    Rows are sorted in ranges; only the number of each tree's rows per range is exchanged to number them.
    """
    order = ["tree", F.asc_nulls_first("id"), "digest"]
    rows = settled(leaves.repartitionByRange(*order).sortWithinPartitions(*order))
    rows = rows.withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id())
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    runs = runs.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return settled(rows.join(runs, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift"))


def build(leaves: DataFrame, stride: int = STRIDE, share: int = SHARE) -> tuple[DataFrame, DataFrame]:
    """The stored rows of all trees, and the tops as (tree, size, level, digest).

    `leaves` has tree, size, place and digest. A tree of one leaf has no rows: the leaf is its top.
    """
    longest = leaves.agg(F.max("size")).first()[0] or 0
    here, level = leaves.select("tree", "size", "place", "digest"), 0
    nodes = tops = None
    while True:
        alone = F.col("size") <= F.lit(1 << stride * level)
        done = here.where(alone).select("tree", "size", F.lit(level).alias("level"), "digest")
        tops = done if tops is None else tops.union(done)
        rows = here.where(~alone).groupBy("tree", "size", F.shiftright("place", stride).alias("place"))
        # levels up to the next stored row, or up to the top if it is nearer
        left = F.ceil(F.col("size") / F.lit(1 << stride * level))
        rise = F.least(F.lit(stride), F.length(F.bin(left - 1))).cast("int")
        rows = rows.agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).digest.alias("digests")).withColumn("rise", rise)
        rows = rows.select("tree", "size", F.lit(level).alias("level"), "place", F.expr(LEVELS).alias("levels"))
        if longest <= 1 << stride * level:
            return _shared(rows if nodes is None else nodes, stride, share), tops
        rows = settled(rows)
        nodes = rows if nodes is None else nodes.union(rows)
        here = rows.select("tree", "size", "place", F.element_at("levels", -1)[0].alias("digest"))
        level += 1


def _shared(rows: DataFrame, stride: int, share: int) -> DataFrame:
    """One copy of each stored row for every 2**share leaves below it."""
    leaves = f"shiftleft(1L, {stride} * (level + 1))"
    span = f"sequence(shiftright(place * {leaves}, {share}), shiftright(least((place + 1) * {leaves}, size) - 1, {share}))"
    return rows.withColumn("share", F.explode(F.expr(span)))


def climb(claims: DataFrame, nodes: DataFrame, proof: str, stride: int = STRIDE, share: int = SHARE) -> DataFrame:
    """claim, folded, subroot, root and proof (SIBLINGS, null where a node is alone, or SIBLINGS_DIGEST) of each claimed leaf.

    `claims` has claim (any value that names it), tree, place and digest.
    """
    nodes = settled(nodes.coalesce(1 + claims.count() // NODE_LEAVES))  # read in every step, so kept in few parts
    conf = claims.sparkSession.conf
    before = {name: conf.get(name) for name in CLIMB_CONF}
    for name, value in CLIMB_CONF.items():
        conf.set(name, value)
    try:
        query = CLIMB.replace("{share}", str(share)).replace("{stride}", str(stride)).replace("{proof}", proof)
        return settled(claims.sparkSession.sql(query, claims=claims, nodes=nodes))
    finally:
        for name, value in before.items():
            conf.set(name, value)


def merkle_nodes(leaves: DataFrame, stride: int = STRIDE, share: int = SHARE) -> DataFrame:
    """The manifest of placed leaves: all stored rows, and for each tree one that leads from its top to the root."""

    def joined(rows: DataFrame, tops: DataFrame) -> DataFrame:
        ends = F.lit(None).cast("struct<subroot: binary, root: binary>")
        inner = rows.select("*", F.lit(None).cast("array<binary>").alias("way"), F.lit(None).cast("long").alias("turns"), ends.alias("ends"))
        return inner.unionByName(_shared(tops.withColumn("place", F.lit(0).cast("long")), stride, share), allowMissingColumns=True)

    nodes, tops = build(leaves, stride, share)
    groups = placed(tops.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest", "level", F.col("size").alias("leaves")))
    above, root = build(groups, stride, share)
    end = F.struct(F.col("digest").alias("subroot"), F.col("digest").alias("root")).alias("ends")
    above = joined(above, root.select("tree", "size", "level", F.expr("CAST(array() AS array<binary>)").alias("way"), F.lit(0).cast("long").alias("turns"), end))
    ways = climb(groups.select(F.struct("id", "leaves", "level", "digest", "place").alias("claim"), "tree", "place", "digest"), above, SIBLINGS, stride, share)
    ends = F.struct(F.col("claim.digest").alias("subroot"), "root").alias("ends")
    joints = ways.select(F.col("claim.id").alias("tree"), F.col("claim.leaves").alias("size"), "claim.level", F.col("proof").alias("way"), F.col("claim.place").alias("turns"), ends)
    return joined(nodes, joints)


def verify(
    df: DataFrame, id_col: str, group_col: str, columns: Sequence[Column], claimed: Column | None = None, stride: int = STRIDE, share: int = SHARE
) -> DataFrame:
    """One row per input row: id_col, leaf, subroot, root, proof_sha256, folded_root, verified.

    The manifest is built over record_digest(columns), one tree per value of `group_col`, null being a group of its own and
    first. `claimed` is the digest that each row shows now (default: the same); it is folded with the stored siblings, and
    `verified` tells whether that still gives the root. Repeated ids are ordered by digest, equal rows each have a leaf, and an
    empty table gives an empty result. Columns other than those named play no part.
    """
    leaf = record_digest(columns)
    group = F.col(group_col).cast("string")
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit(""))  # never null, and null sorts first
    rows = settled(df.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf.alias("digest"), (leaf if claimed is None else claimed).alias("claimed")))
    leaves = placed(rows)
    claims = leaves.select(F.struct("id", F.col("digest").alias("leaf")).alias("claim"), "tree", "place", F.col("claimed").alias("digest"))
    found = climb(claims, merkle_nodes(leaves, stride, share), SIBLINGS_DIGEST, stride, share)
    text = lambda name: F.lower(F.hex(name))
    return found.select(
        F.col("claim.id").alias(id_col), text("claim.leaf").alias("leaf"), text("subroot").alias("subroot"), text("root").alias("root"),
        F.col("proof").alias("proof_sha256"), text("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"),
    )


def documents_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Proofs of all documents, one tree per language; every seventh, by hash of its id, claims one character too many."""
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = [F.col("n_chars") + 1 if i == 3 else c for i, c in enumerate(columns)]
    touched = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    claimed = F.when(touched, record_digest(changed)).otherwise(record_digest(columns))
    return verify(read_table(spark, base, "documents"), "doc_id", "lang", columns, claimed)
