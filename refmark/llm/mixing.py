"""Mix sources to target weights given on a tree of domains, languages and sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refmark.llm.staging import beside, kept, read_table, totals_before

# A leaf's seeded order is cut into 2 ** this many blocks.
ORDER_BITS = 12

WORDS = r"[^\x20\x09-\x0D]+"


def share_out(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Add ``share``: each node's part of its parent's ``budget``, by ``weight``, at most ``room``.

    What a node can't take goes to its siblings in proportion to their weights.
    Siblings are ranked by how soon they fill up; the first that doesn't fill
    sets the level for the rest.
    """
    ranked = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), *[c for c in nodes.columns if c[:2] == "_n"])
    before = F.coalesce(F.sum("room").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(ranked.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = nodes.withColumn("_level", (F.col("budget") - before) / rest)
    full = F.col("room") <= F.col("weight") * F.col("_level")
    level = F.max(F.when(~full, F.col("_level"))).over(Window.partitionBy(*parent))
    return levelled.withColumn(
        "share", F.when(full, F.col("room")).otherwise(F.floor(F.greatest(F.col("weight") * level, F.lit(0.0)))).cast("long")
    ).drop("_level")


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple[str, ...], float],
    tokens: Column,
    share: float,
    epochs: int,
    seed: int = 0,
) -> DataFrame:
    """Rows of ``docs`` in the proportions ``weights`` asks for, with their ``epoch`` from 0.

    ``levels`` names the tree's levels from the top, each with the column that
    gives a row's node. ``weights`` maps a path such as ``("web", "en")`` to its
    weight among its siblings; others weigh 1. The budget is ``share`` of all
    ``tokens`` and is passed down by weight. A node holds at most ``epochs``
    times its tokens; what it lacks is made up by its siblings, and by its
    parent's siblings only when they are exhausted too.

    Each leaf is read in an order that depends on ``seed`` and the epoch: whole
    epochs first, then the next one up to the row that crosses the leaf's budget.
    That row is taken if this comes nearer to the budget, so a leaf misses its
    budget by at most half of that row's tokens, above or below. Rows equal in
    all columns are taken or left together and count as one row here. A null node
    counts as the empty name and null tokens as 0; an empty table gives an empty
    result.
    """
    if min(weights.values(), default=1) <= 0:
        raise ValueError("weights must be greater than 0")
    names = [f"_n{i}" for i in range(len(levels))]
    keyed = docs.withColumns(
        {n: F.coalesce(c.cast("string"), F.lit("")) for n, c in zip(names, levels.values())}
        | {"_key": F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns])})
    # equal rows collapse to one, so that no key has many rows
    light = kept(keyed.select(*names, "_key", F.coalesce(tokens, F.lit(0)).cast("long").alias("_tokens"))
                 .groupBy(*names, "_key").agg(F.sum("_tokens").alias("_tokens")))
    leaves = light.groupBy(*names).agg(F.sum("_tokens").alias("_held"))
    rooms = leaves.withColumn("room", F.col("_held") * epochs)
    total = leaves.agg(F.sum("_held")).first()[0] or 0
    budgets = None
    for depth in range(1, len(names) + 1):
        path, parent = names[:depth], names[:depth - 1]
        nodes = rooms.groupBy(*path).agg(F.sum("room").alias("room"))
        given = [(*p, float(w)) for p, w in weights.items() if len(p) == depth]
        table = docs.sparkSession.createDataFrame(given, ", ".join(f"{n} string" for n in path) + ", _given double")
        nodes = nodes.join(F.broadcast(table), path, "left").withColumn("weight", F.coalesce("_given", F.lit(1.0)))
        nodes = nodes.join(budgets, parent) if parent else nodes.withColumn("budget", F.lit(int(total * share)))
        budgets = share_out(nodes, parent).select(*path, F.col("share").alias("budget"))
    plan = beside(
        leaves.join(budgets, names)
        .withColumn("_whole", F.when(F.col("_held") > 0, F.expr("budget div _held")).otherwise(F.lit(0)))
        .withColumn("_part", F.col("budget") - F.col("_whole") * F.col("_held"))
        .select(*names, "_whole", "_part"))
    order = F.xxhash64("_key", "_whole")
    ordered = light.join(plan, names).withColumn("_order", order)
    run = totals_before(ordered, {"_before": F.col("_tokens")}, "_order",
                        F.shiftright("_order", 64 - ORDER_BITS), tuple(names))
    over = run.where("_before + _tokens > _part").groupBy(*names).agg(
        F.min("_order").alias("_cut"), F.min_by(F.expr("2 * _before + _tokens < 2 * _part"), "_order").alias("_crosses"))
    cuts = beside(plan.join(over, names, "left"))
    # a leaf without a cut has its whole next epoch within budget, which only an empty leaf has
    copies = F.col("_whole") + F.when((order < F.col("_cut")) | ((order == F.col("_cut")) & F.col("_crosses")), 1).otherwise(0)
    return (
        keyed.join(cuts, names)
        .withColumn("_copies", copies).where("_copies > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), (F.col("_copies") - 1).cast("int"))))
        .select(*[F.col(f"`{c}`") for c in docs.columns if c != "epoch"], "epoch"))


# Target weights of domains, and of languages within them.
WEIGHTS = {
    ("web",): 5, ("reference",): 3, ("forum",): 2,
    ("web", "en"): 6, ("web", "de"): 2, ("web", "fr"): 1, ("web", "es"): 1,
    ("reference", "en"): 4, ("reference", "de"): 2, ("reference", "fr"): 2, ("reference", "es"): 2,
}


def mix_documents(docs: DataFrame, share: float, epochs: int) -> DataFrame:
    """``docs`` mixed by domain, language and source; a document's tokens are its words.

    A source's number tells its domain: below 10 web crawls, then five reference
    works, then forums.
    """
    number = F.expr(r"try_cast(regexp_extract(source, '(\\d+)$', 1) as int)")
    domain = F.when(number < 10, "web").when(number < 15, "reference").otherwise("forum")
    levels = {"domain": domain, "language": F.col("lang"), "source": F.col("source")}
    return mix(docs, levels, WEIGHTS, F.regexp_count("text", F.lit(WORDS)), share, epochs, seed=1)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A training mix of half the corpus's tokens in which scarce leaves repeat up to 4 times."""
    return mix_documents(read_table(spark, folder, "documents"), share=0.5, epochs=4)
