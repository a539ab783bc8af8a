"""Mix sources to target weights by budgets handed down a tree.

The leaves of the tree are, say, the sources of each language of each domain.  A
token budget goes down from the root: every node shares its own among its children
by their weights.  A child that cannot use its share, because its documents may be
repeated only so often, leaves the rest to its siblings; only when a whole family
is used up does the shortage reach the parent's siblings.

A leaf then spends its budget in epochs, full passes over its documents, and on the
beginning of one more pass in an order shuffled by a seeded hash.

Everything here is built-in column functions, so Spark runs it inside the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.llm.staging import staged
from lakeferry.sources.files import read_source_table

Weights = Mapping[tuple[str, ...], float]
# Documents of one leaf whose running total is taken together.
BUCKET_DOCS = 100_000


def count_words(text: Column | str = "text") -> Column:
    """Words of a text, the default measure of its tokens; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(path: list[str], weights: Weights) -> Column:
    """The weight of the node at ``path``, 1 where none is given."""
    given = [(node, value) for node, value in weights.items() if len(node) == len(path)]
    if not given:
        return F.lit(1.0)
    names = F.array(*path)
    pairs = [x for node, value in given for x in (F.array(*map(F.lit, node)), F.lit(float(value)))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), names), F.lit(1.0))


def share(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Add ``grant``: each node's part of its family's ``budget``.

    ``nodes`` has the columns ``parent`` names, ``name``, ``weight``, ``capacity`` and
    ``budget``, the same for all siblings.  Nobody gets more than its capacity, and
    what one can't take goes to its siblings in proportion to their weights.
    """
    family = Window.partitionBy(*parent, "budget")
    # From the least able to take its share to the most able.
    queue = family.orderBy(F.col("capacity") / F.col("weight"), "name").rowsBetween(Window.unboundedPreceding, -1)
    ahead = nodes.where(F.col("weight") > 0).select(
        "*",
        F.coalesce(F.sum("capacity").over(queue), F.lit(0)).alias("taken"),
        (F.sum("weight").over(family) - F.coalesce(F.sum("weight").over(queue), F.lit(0.0))).alias("waiting"),
    )
    full = F.col("capacity") / F.col("weight") * F.col("waiting") + F.col("taken") <= F.col("budget")
    marked = ahead.withColumn("full", full)
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(family), F.lit(0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(family)
    grant = F.when(F.col("full"), F.col("capacity")).otherwise(F.col("weight") * left / open_weight)
    return marked.withColumn("grant", grant.cast("double")).drop("taken", "waiting", "full")


def leaf_budgets(leaves: DataFrame, tree: list[str], weights: Weights, total: int | None, max_epochs: int) -> DataFrame:
    """``tree`` columns, ``tokens`` and ``grant`` of every leaf; ``leaves`` has its ``tokens``."""
    if total is None:
        total = leaves.agg(F.sum("tokens")).first()[0] or 0
    for level in range(1, len(tree) + 1):  # what has no weight can take nothing
        leaves = leaves.where(_weight(tree[:level], weights) > 0)
    above = leaves.select(*tree, "tokens", F.lit(float(total)).alias("budget"))
    for level in range(1, len(tree) + 1):
        path = tree[:level]
        nodes = above.groupBy(*path, "budget").agg((F.sum("tokens") * max_epochs).alias("capacity"))
        granted = share(
            nodes.withColumn("name", F.col(path[-1])).withColumn("weight", _weight(path, weights)), path[:-1]
        ).select(*path, "grant")
        above = above.drop("budget").join(granted, path).withColumnRenamed("grant", "budget")
    return above.withColumnRenamed("budget", "grant")


def mix(
    docs: DataFrame,
    tree: Mapping[str, Column],
    weights: Weights,
    *,
    tokens: Column | None = None,
    total: int | None = None,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with each row as often as its leaf's budget wants it, none or several times.

    ``tree`` names the levels from the top and gives each a column expression; null
    counts as the empty name.  ``weights`` gives nodes, as tuples of names from the
    top, their weight among their siblings (1 by default; 0 leaves a node out).
    ``total`` is the number of tokens wanted, by default as many as ``docs`` has.  A
    leaf never gets more than its budget and misses it by less than one document.

    The result has the columns of ``docs``.  Rows that repeat a ``doc_id``, or have
    none, stand together in the shuffled order and are taken or left together.
    Documents without tokens come along with the passes they stand in.
    """
    levels = [f"level_{i}" for i in range(len(tree))]
    names = [F.coalesce(c.cast("string"), F.lit("")) for c in tree.values()]
    size = count_words(docs["text"]) if tokens is None else tokens
    # 56 bits of a seeded hash: where a document stands in its leaf's shuffled order.
    place = F.shiftrightunsigned(F.xxhash64(docs["doc_id"], F.lit(seed)), 8)
    marks = staged(
        docs.select(*(n.alias(c) for c, n in zip(levels, names)), docs["doc_id"], place.alias("place"), size.alias("tokens")),
        "mixing",
    )
    leaves = marks.groupBy(*levels).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs"))
    budgets = leaf_budgets(leaves, levels, weights, total, max_epochs).select(*levels, "grant")
    passes = F.floor(F.col("grant") / F.greatest("tokens", F.lit(1)) + 1e-9)
    plan = staged(
        leaves.join(budgets, levels).select(
            *levels,
            passes.alias("passes"),
            (F.col("grant") - passes * F.col("tokens")).alias("rest"),
            F.ceil(F.col("docs") / BUCKET_DOCS).alias("buckets"),
        ),
        "budgets",
    )
    return _take(docs, names, place, _cut_offs(marks, plan, levels), levels)


def _cut_offs(marks: DataFrame, plan: DataFrame, levels: list[str]) -> DataFrame:
    """``plan`` with ``cut``: the place at which each leaf's last, partial pass ends.

    Running totals are taken over buckets of the shuffled order first, then within
    the one bucket where the budget runs out, so no task sorts a whole leaf.
    """
    bucket = F.floor(F.col("place") / float(1 << 56) * F.col("buckets"))
    placed = marks.join(plan, levels).withColumn("bucket", bucket)
    sums = placed.groupBy(*levels, "bucket", "rest").agg(F.sum("tokens").alias("tokens"), F.max("place").alias("last"))
    running = sums.withColumn("upto", F.sum("tokens").over(Window.partitionBy(*levels).orderBy("bucket")))
    whole = running.where(F.col("upto") <= F.col("rest")).groupBy(*levels).agg(F.max("last").alias("whole_cut"))
    edge = running.where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("tokens") <= F.col("rest"))).select(
        *levels, "bucket", (F.col("rest") - F.col("upto") + F.col("tokens")).alias("room")
    )
    order = Window.partitionBy(*levels, "bucket").orderBy("place")  # rows with equal places count together
    within = placed.join(edge, [*levels, "bucket"]).withColumn("used", F.sum("tokens").over(order))
    part = within.where(F.col("used") <= F.col("room")).groupBy(*levels).agg(F.max("place").alias("part_cut"))
    return (
        plan.join(whole, levels, "left")
        .join(part, levels, "left")
        .withColumn("cut", F.coalesce(F.greatest("whole_cut", "part_cut"), F.lit(-1)))
    )


def _take(docs: DataFrame, names: list[Column], place: Column, cuts: DataFrame, levels: list[str]) -> DataFrame:
    """Look up each row's leaf and repeat the row as often as its passes say."""
    row = docs.select(F.struct("*").alias("row"), *(n.alias(c) for c, n in zip(levels, names)), place.alias("place"))
    leaf = staged(cuts.select(*(F.col(c).alias(f"leaf_{c}") for c in levels), "passes", "cut"), "cuts")
    same = reduce(Column.__and__, (F.col(c) == F.col(f"leaf_{c}") for c in levels))
    times = F.col("passes") + F.when(F.col("place") <= F.col("cut"), 1).otherwise(0)
    taken = row.join(leaf, same).withColumn("times", times.cast("int")).where(F.col("times") > 0)
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("row.*")


# Half long-form and half short-form text, English as much as all other languages together.
FORM_WEIGHTS: Weights = {
    ("long",): 1.0,
    ("short",): 1.0,
    ("long", "en"): 3.0,
    ("short", "en"): 3.0,
}


def mix_forms(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Mix documents by form (long or short), language and source to ``FORM_WEIGHTS``."""
    form = F.when(F.length("text") >= 2000, "long").otherwise("short")
    return mix(docs, {"form": form, "lang": docs["lang"], "source": docs["source"]}, FORM_WEIGHTS, seed=seed)


def run_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to the standard weights."""
    return mix_forms(read_source_table(spark, folder, "documents"))
