"""Mixing sources to target weights under one token budget.

Documents form a tree: domains hold languages, which hold sources. The budget
flows down by the weights of siblings. A node never gets more than its documents
can give in the allowed number of epochs; what it can't use goes to its siblings
by their weights, and only what a whole branch can't use reaches the branches
beside it. Each source then repeats its documents for as many whole epochs as
its share allows, and takes a prefix of the next epoch for the rest. The document
at the end of the prefix is taken if that brings the source nearer to its share.
Every epoch has its own order, fixed by a seed.

Only sums per source, and per slice of an epoch, are sorted; the prefix ends in
one slice, and only that slice's rows are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm.tables import read_table, saved

LEVELS = ("domain", "lang", "source")
MISSING = "unknown"
SEED = 20240229
#: Share of all tokens that the mixture holds, and how often a document may appear.
BUDGET_SHARE = 0.8
MAX_EPOCHS = 2
#: Slices of an epoch, by the leading bits of a document's place in it.
SLICE_BITS = 12
#: Plans of more sources than this are joined, not broadcast.
BROADCAST_SOURCES = 50_000

#: Domain of each group of sources; others belong to the domain "other".
DOMAINS = {
    "web": [f"src{i}" for i in range(10)],
    "reference": [f"src{i}" for i in range(10, 15)],
    "forums": [f"src{i}" for i in range(15, 20)],
}
#: Weight of a node among its siblings, by its path; 1 where none is given.
WEIGHTS = {
    "web": 5.0,
    "reference": 3.0,
    "forums": 2.0,
    "web/en": 4.0,
    "web/de": 2.0,
    "web/fr": 2.0,
    "reference/en": 3.0,
}


def source_domain(source: Column) -> Column:
    domain = F.lit("other")
    for name, sources in DOMAINS.items():
        domain = F.when(source.isin(sources), F.lit(name)).otherwise(domain)
    return domain


def word_tokens(text: Column) -> Column:
    """Number of white-space separated words."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def path_of(depth: int) -> Column:
    return F.concat_ws("/", *(F.col(f"_{level}") for level in LEVELS[:depth]))


def weight_of(depth: int, weights: dict[str, float]) -> Column:
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*(F.lit(x) for item in weights.items() for x in item))
    return F.coalesce(F.element_at(table, path_of(depth)), F.lit(1.0))


def share_out(nodes: DataFrame) -> DataFrame:
    """Add to ``parent, budget, weight, capacity`` each node's ``share`` of the
    budget that it has in common with its siblings.

    Sorted by how soon they are exhausted, siblings split what the ones before
    them leave. The highest rate at which any of them would be served is the
    rate for all that aren't exhausted.
    """
    order = Window.partitionBy("parent").orderBy(F.col("capacity") / F.col("weight"), "path")
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rated = nodes.withColumn("rate", (F.col("budget") - before) / after)
    rate = F.max("rate").over(Window.partitionBy("parent"))
    return rated.withColumn("share", F.least("capacity", F.col("weight") * rate)).drop("rate")


def source_budgets(sources: DataFrame, budget: float, weights: dict[str, float], epochs: int) -> DataFrame:
    """Tokens for each source: ``sources`` (levels and ``tokens``) with ``share``.

    Sources of weight zero, or below a node of weight zero, get nothing.
    """
    weight = F.lit(1.0)
    for depth in range(1, len(LEVELS) + 1):
        weight = F.when(weight_of(depth, weights) > 0, weight).otherwise(F.lit(0.0))
    leaves = sources.withColumn("capacity", F.col("tokens").cast("double") * epochs).where((F.col("capacity") > 0) & (weight > 0))
    total = leaves.agg(F.coalesce(F.sum("capacity"), F.lit(0.0))).first()[0]
    given = None
    for depth in range(1, len(LEVELS) + 1):
        nodes = leaves.groupBy(
            path_of(depth).alias("path"), (path_of(depth - 1) if depth > 1 else F.lit("")).alias("parent"), weight_of(depth, weights).alias("weight")
        ).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumn("budget", F.lit(float(min(budget, total)))) if given is None else nodes.join(given, "parent")
        given = share_out(nodes).select(F.col("path").alias("parent"), F.col("share").alias("budget"))
    return leaves.withColumn("path", path_of(len(LEVELS))).join(given.select(F.col("parent").alias("path"), F.col("budget").alias("share")), "path")


def place_in_epoch(seed: int, epoch: Column | str) -> Column:
    """A document's place in the order of an epoch, from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(epoch) if isinstance(epoch, str) else epoch, F.col("_document")), 1)


def plan_mixture(rows: DataFrame, budget_share: float, weights: dict[str, float], epochs: int, seed: int) -> DataFrame:
    """For each source path: whole ``epochs``, and ``last_place`` of the prefix
    of the next one. ``rows`` holds the levels, ``_document`` and ``tokens``."""
    levels = [f"_{level}" for level in LEVELS]
    sources = saved(rows.groupBy(*levels).agg(F.sum("tokens").alias("tokens")), "sources")
    budget = budget_share * (sources.agg(F.sum("tokens")).first()[0] or 0)
    shares = source_budgets(sources, budget, weights, epochs)
    whole = F.floor(F.col("share") / F.col("tokens") + 1e-9)
    plan = saved(
        shares.select("path", whole.alias("epochs"), F.greatest(F.lit(0.0), F.col("share") - whole * F.col("tokens")).alias("rest")), "source_plan"
    )

    placed = rows.select(path_of(len(LEVELS)).alias("path"), "_document", "tokens").join(plan, "path")
    placed = placed.withColumn("place", place_in_epoch(seed, "epochs"))
    placed = placed.withColumn("slice", F.shiftright("place", 63 - SLICE_BITS))
    slices = placed.groupBy("path", "slice", "rest").agg(F.sum("tokens").alias("slice_tokens"))
    until = F.sum("slice_tokens").over(Window.partitionBy("path").orderBy("slice"))
    # The first slice that doesn't fit whole holds the end of the prefix.
    ends = slices.withColumn("before", until - F.col("slice_tokens")).where("before <= rest and before + slice_tokens > rest")
    ends = ends.groupBy("path").agg(F.min(F.struct("slice", "before")).alias("end"))
    inside = placed.join(ends, "path").where("slice = end.slice")
    order = Window.partitionBy("path").orderBy("place")
    reached = F.col("end.before") + F.sum("tokens").over(order)
    # Repeated rows share a place and count as one document.
    own = F.sum("tokens").over(order.rangeBetween(Window.currentRow, Window.currentRow))
    last = (
        inside.withColumn("fits", reached - own / 2 <= F.col("rest"))
        .groupBy("path")
        .agg(F.max(F.when(F.col("fits"), F.col("place"))).alias("place"), F.first("end.slice").alias("slice"))
        .select("path", F.coalesce("place", F.shiftleft("slice", 63 - SLICE_BITS) - 1).alias("last_place"))
    )
    # Without an end the whole epoch fits.
    return plan.join(last, "path", "left").select("path", "epochs", F.coalesce("last_place", F.lit(2**63 - 1)).alias("last_place"))


def mix(
    docs: DataFrame,
    budget_share: float = BUDGET_SHARE,
    weights: dict[str, float] = WEIGHTS,
    epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Documents of the mixture: ``document``, a struct of all columns of ``docs``,
    its ``domain``, and ``copies``: how often the mixture holds it.

    The budget is ``budget_share`` of the words of all documents. A missing
    language or source counts as one named "unknown". Documents without words
    add nothing to a budget and come along with the documents around them. Rows
    that repeat both id and text are taken or left together.
    """
    named = docs.select(
        F.struct("*").alias("document"),
        source_domain(F.col("source")).alias("_domain"),
        F.coalesce("lang", F.lit(MISSING)).alias("_lang"),
        F.coalesce("source", F.lit(MISSING)).alias("_source"),
        F.xxhash64("doc_id", "text").alias("_document"),
    )
    tokens = word_tokens(F.col("document.text")).alias("tokens")
    measured = saved(named.select("_domain", "_lang", "_source", "_document", tokens), "measured")
    plan = saved(plan_mixture(measured, budget_share, weights, epochs, seed), "mixture")
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    plan = plan.withColumnsRenamed({c: f"_plan_{c}" for c in plan.columns})
    copies = F.col("_plan_epochs") + (place_in_epoch(seed, "_plan_epochs") <= F.col("_plan_last_place")).cast("long")
    return (
        named.join(plan, path_of(len(LEVELS)) == F.col("_plan_path"))
        .select("document", F.col("_domain").alias("domain"), copies.alias("copies"))
        .where("copies > 0")
    )


def mixed_corpus(docs: DataFrame) -> DataFrame:
    """The mixture as rows of ``docs``, repeated as often as it holds them."""
    return mix(docs).select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents of the whole table the mixture holds, and how often."""
    mixture = mix(read_table(spark, tables_dir, "documents"))
    return mixture.select("document.doc_id", "domain", "document.lang", "document.source", "copies")
