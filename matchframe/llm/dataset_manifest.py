"""Merkle manifest of a document table, and proofs that a document is still as it was.

Each document is a leaf.  Per source, leaves go by ``doc_id``, and every 16
neighbouring nodes hash into one until one is left; the sources' nodes then do
the same.  Blocks of 4096 leaves build their subtree alone.  After that, blocks
swap nodes in a butterfly: in each round every block meets one block of each of
the up to 16 neighbouring groups, so it learns their nodes and hashes the common
ancestor itself.  When the rounds end, each block holds all nodes that its
documents' proofs need, and nothing has to travel down the tree.  A group in
the exchange never has more than 16 rows, however many documents a source has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.session import cut_lineage

FANOUT = 16
BLOCK_LEVELS = 3
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def join_digests(digests: Column) -> Column:
    return F.array_join(digests, "")


def leaf_digest() -> Column:
    """SHA-256 of a document's fields, each as byte count, colon and value, or ``-`` for NULL."""
    value = lambda name: F.col(name).cast("string")
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(value(c)), F.lit(":"), value(c)), F.lit("-"))
                             for c in LEAF_FIELDS]), 256)


def join_same(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, where NULL equals NULL."""
    renamed = right.withColumnsRenamed({key: f"right_{key}" for key in keys})
    same = F.lit(True)
    for key in keys:
        same = same & left[key].eqNullSafe(renamed[f"right_{key}"])
    return left.join(renamed, same, how).drop(*[f"right_{key}" for key in keys])


def number_rows(rows: DataFrame, by: list[str], within: list[str]) -> DataFrame:
    """Add ``at``, the position in the order ``by`` within a group, and ``n``, the group's size.

    ``by`` starts with the columns ``within``.  Rows are dealt in ranges, so a
    large group spreads over many tasks; NULLs come first.
    """
    dealt = cut_lineage(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                        .withColumn("row", F.monotonically_increasing_id())
                        .withColumn("part", F.shiftright("row", 33)))
    group = Window.partitionBy(*within, F.lit(0)).orderBy("part")
    earlier = F.sum("rows").over(group.rowsBetween(Window.unboundedPreceding, -1))
    parts = dealt.groupBy(*within, "part").agg(F.min("row").alias("first"), F.count("*").alias("rows")).select(
        *within, "part", "first", F.coalesce(earlier, F.lit(0)).alias("before"),
        F.sum("rows").over(group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n"))
    return join_same(dealt, parts, [*within, "part"]).withColumn(
        "at", F.col("row") - F.col("first") + F.col("before")).drop("row", "part", "first", "before")


def parents(nodes: Column) -> Column:
    """Hash every 16 neighbouring nodes into one."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: F.sha2(join_digests(F.slice(nodes, i * FANOUT + 1, F.lit(FANOUT))), 256))


def exchange(blocks: DataFrame, tree: list[str], most: int) -> DataFrame:
    """Swap nodes between the blocks of each tree until all of them know its root.

    Every block has its position ``at`` among the tree's ``n`` and its ``node``.
    Returns ``node`` (now the root) and ``above`` extended by one struct per
    level: the digests ``before`` and ``after`` the block's own in its run.

    In round r, groups of 16^r blocks share a node.  Blocks with equal places
    in 16 neighbouring groups meet.  The last group can be short; its blocks
    then stand in for the places that it lacks.
    """
    span = 1
    while span < most:
        team, place = F.floor(F.col("at") / span), F.col("at") % span
        last = F.floor((F.col("n") - 1) / span)
        places = F.when((team == last) & (team % FANOUT > 0), F.sequence(
            place, F.lit(span - 1).cast("long"), F.col("n") - last * span)).otherwise(F.array(place))
        met = blocks.select("*", team.alias("team"), place.alias("home"), F.explode(places).alias("place")).groupBy(
            *tree, "n", F.floor(F.col("team") / FANOUT).alias("run"), "place").agg(F.array_sort(F.collect_list(
                F.struct("team", "at", "node", "above", (F.col("home") == F.col("place")).alias("at_home")))).alias("met"))
        nodes = F.col("met.node")
        below = lambda i: F.struct(join_digests(F.slice(nodes, F.lit(1), i)).alias("before"),
                                   join_digests(F.slice(nodes, i + 2, F.lit(FANOUT))).alias("after"))
        grown = F.col("n") > span  # a tree that already has its root waits
        blocks = met.withColumn("parent", F.sha2(join_digests(nodes), 256)).select(*tree, "n", F.inline(F.filter(
            F.transform("met", lambda m, i: F.struct(
                m.at.alias("at"), F.when(grown, F.col("parent")).otherwise(m.node).alias("node"),
                F.when(grown, F.concat(m.above, F.array(below(i)))).otherwise(m.above).alias("above"),
                m.at_home.alias("at_home"))), lambda m: m.at_home))).drop("at_home")
        span *= FANOUT
    return blocks


def build_manifest(docs: DataFrame) -> DataFrame:
    """Manifest of a document table: one row per block of up to 4096 documents of a source.

    Returns ``source``, ``at`` (the block's position in it), ``doc_ids``, ``leaves``, ``levels``
    (how many levels the block's own subtree has), ``above`` (the neighbours' digests on each
    level from there to the root), ``subroot`` (of the source) and ``root``.  NULL is a source of
    its own and comes first.  Documents that share an id go by their leaves.  An empty table
    gives no row.
    """
    leaves = cut_lineage(docs.select("doc_id", "source", leaf_digest().alias("leaf")))
    placed = number_rows(leaves, ["source", "doc_id", "leaf"], ["source"])
    rows = placed.groupBy("source", "n", F.floor(F.col("at") / FANOUT ** BLOCK_LEVELS).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("at", "doc_id", "leaf"))).alias("rows"))
    levels = F.lit(BLOCK_LEVELS)
    for level in reversed(range(BLOCK_LEVELS)):
        levels = F.when(F.col("n") <= FANOUT ** level, level).otherwise(levels)
    blocks = cut_lineage(rows.select(
        "source", F.ceil(F.col("n") / FANOUT ** BLOCK_LEVELS).alias("n"), F.col("block").alias("at"), levels.alias("levels"),
        F.col("rows.doc_id").alias("doc_ids"), F.col("rows.leaf").alias("leaves")))
    top = F.element_at(own_levels(BLOCK_LEVELS + 1), F.col("levels") + 1)[0]
    none = F.array().cast("array<struct<before:string,after:string>>")
    most = blocks.agg(F.max("n")).first()[0] or 0
    known = cut_lineage(exchange(
        blocks.select("source", "n", "at", top.alias("node"), none.alias("above")), ["source"], most))
    # The same exchange joins the sources, one row each.
    subroots = cut_lineage(number_rows(
        known.where("at = 0").select("source", F.col("node").alias("subroot")), ["source"], []))
    roots = exchange(subroots.select("n", "at", F.col("subroot").alias("node"), none.alias("above")), [],
                     subroots.count()).select("at", F.col("node").alias("root"), F.col("above").alias("over"))
    sources = subroots.join(roots, "at").drop("at", "n")
    proofs = join_same(known.drop("n", "node"), sources, ["source"])
    return join_same(blocks.drop("n"), proofs, ["source", "at"]).withColumn(
        "above", F.concat("above", "over")).drop("over")


def own_levels(count: int) -> Column:
    """The nodes of a block's subtree, level by level from its leaves."""
    levels = [F.col("leaves")]
    for _ in range(count - 1):
        levels.append(parents(levels[-1]))
    return F.array(*levels)


def check_documents(manifest: DataFrame, docs: DataFrame) -> DataFrame:
    """Check the documents of a manifest against a table as it is now.

    One row per document of the manifest: ``doc_id``, ``leaf``, ``subroot``, ``root`` and
    ``proof_sha256`` (over the neighbours' digests, from leaf to root) as the manifest has them;
    ``folded_root``, computed from the document found in ``docs`` and the manifest's neighbours;
    and ``verified``, whether it equals the root.  A missing document has a NULL ``folded_root``
    and isn't verified.  Of documents in ``docs`` that share an id, the one with the least leaf
    is checked.
    """
    found = docs.groupBy("doc_id").agg(F.min(leaf_digest()).alias("found"))
    asked = manifest.select("source", "at", F.posexplode("doc_ids").alias("i", "doc_id"))
    answers = join_same(asked, found, ["doc_id"], "left").groupBy("source", "at").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "found"))), lambda x: x.found).alias("found"))
    blocks = join_same(manifest, answers, ["source", "at"]).withColumn("nodes", own_levels(BLOCK_LEVELS))

    def neighbours(i: Column, level: Column) -> Column:
        """Digests before and after the node over leaf ``i`` in its run of a level."""
        at = F.floor(i / F.pow(F.lit(FANOUT), level)).cast("int")
        nodes, place = F.get("nodes", level), at % FANOUT
        return F.struct(join_digests(F.slice(nodes, at - place + 1, place)).alias("before"),
                        join_digests(F.slice(nodes, at + 2, FANOUT - 1 - place)).alias("after"))

    def fold(leaf: Column, i: Column) -> Column:
        levels = F.slice(F.array(*map(F.lit, range(BLOCK_LEVELS))), F.lit(1), F.col("levels"))
        path = F.concat(F.transform(levels, lambda level: neighbours(i, level)), F.col("above"))
        return F.aggregate(
            path, F.struct(F.get("found", i).alias("node"), F.lit("").alias("seen")),
            lambda state, run: F.struct(F.sha2(F.concat(run.before, state.node, run.after), 256).alias("node"),
                                        F.concat(state.seen, run.before, run.after).alias("seen")),
            lambda state: F.struct(F.get("doc_ids", i).alias("doc_id"), leaf.alias("leaf"),
                                   F.col("subroot").alias("subroot"), F.col("root").alias("root"),
                                   F.sha2(state.seen, 256).alias("proof_sha256"), state.node.alias("folded_root")))

    return blocks.select(F.inline(F.transform("leaves", fold))).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
