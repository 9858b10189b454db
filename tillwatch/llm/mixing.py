"""Mixing sources to target weights by hierarchical budgeting, with built-in functions only.

Documents are the leaves' supply in a tree of domain, language and source. The token budget flows
down from the root, and each node divides its part among its children by weight. A child that cannot
fill its part, even with all allowed epochs, gives what it has, and its siblings make up the rest.
Only when a whole family is exhausted does the shortage pass to the siblings of its parent.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.ordering import exclusive_window_sum, add_prefix_sum
from tillwatch.llm.tables import pack_row_struct, materialize, workspace
from tillwatch.operators.joins import join_lookup
from tillwatch.sizing import broadcast_if_small


@dataclass(frozen=True)
class MixtureConfig:
    """What to mix. Weights are relative among siblings; what is not listed, or null, weighs 1.

    `domains` maps sources to their domain, and all others belong to `other_domain`. The budget is
    `budget_tokens` if given, else `budget_share` of all tokens in the corpus.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    other_domain: str = "web"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    budget_tokens: int | None = None
    budget_share: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self):
        weights = chain.from_iterable(level.values() for level in self.levels())
        if (
            self.max_epochs < 1
            or min(self.budget_share, self.budget_tokens or 0, *weights) < 0
        ):
            raise ValueError(
                "Expected at least one epoch, and no negative weight or budget."
            )

    def levels(self) -> tuple[Mapping[str, float], ...]:
        return self.domain_weights, self.language_weights, self.source_weights

    def leaf(self) -> Column:
        """A document's path in the tree: an array of its domain, `lang` and `source`."""
        lang = F.col("lang").cast("string")
        source = F.col("source").cast("string")
        return F.array(
            _lookup_or_default(source, self.domains, self.other_domain), lang, source
        )

    def weight(self, path: Column, depth: int) -> Column:
        weights = {name: float(weight) for name, weight in self.levels()[depth].items()}
        return _lookup_or_default(path[depth], weights, 1.0)


def count_words(text: Column | str = "text") -> Column:
    """The number of words between white space; 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"\S+"))).cast("long")


def mix_sources(
    documents: DataFrame, recipe: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """The mixture: one row per document and `epoch` (from 0) in which it is read.

    In each epoch a leaf's documents stand in a new seeded order, that of the added column `draw`.
    The leaf gives the shortest prefix of these epochs that meets its quota of `tokens`, by default
    words, so it exceeds the quota by less than one document. The texts are not sorted for this:
    each leaf's last draw is worked out on counts, and documents are then compared with it.

    A null language or source is a node like any other. Null or negative tokens count as none, and
    a leaf without tokens gives nothing. Rows equal in id and text are drawn as one document.
    """
    size = F.greatest(
        (count_words() if tokens is None else tokens).cast("long"), F.lit(0)
    )
    keys = [recipe.leaf().alias("leaf"), F.xxhash64("doc_id", "text").alias("key")]

    def draw(epoch: str) -> Column:
        return F.xxhash64("key", epoch, F.lit(recipe.seed))

    with workspace(documents.sparkSession) as store:
        sizes = documents.select(*keys, size.alias("tokens"))
        ledger = store(
            sizes.groupBy("leaf", "key").agg(F.sum("tokens").alias("tokens"))
        )
        supply = store(ledger.groupBy("leaf").agg(F.sum("tokens").alias("supply")))
        plan = store(
            plan_quotas(supply, recipe).select(
                "leaf",
                F.expr("int(quota div supply)").alias("full_epochs"),
                (F.col("quota") % F.col("supply")).alias("rest"),
            )
        )
        last_epoch = join_lookup(
            ledger,
            broadcast_if_small(plan.filter(F.col("rest") > 0)),
            ["leaf"],
            "inner",
        ).withColumn("draw", draw("full_epochs"))
        last_draws = (
            add_prefix_sum(last_epoch, ["leaf"], ["draw"], F.col("tokens"), store)
            .filter(F.col("before") < F.col("rest"))
            .groupBy("leaf")
            .agg(F.max("draw").alias("last_draw"))
        )
        cuts = materialize(plan.join(last_draws, "leaf", "left"))

    in_last_epoch = F.coalesce(draw("full_epochs") <= F.col("last_draw"), F.lit(False))
    epochs = F.col("full_epochs") + in_last_epoch.cast("int")
    keyed = documents.select(pack_row_struct(documents, "epoch", "draw"), *keys)
    return (
        join_lookup(keyed, broadcast_if_small(cuts), ["leaf"], "inner")
        .withColumn(
            "epoch", F.explode(F.when(epochs > 0, F.sequence(F.lit(0), epochs - 1)))
        )
        .select("row.*", "epoch", draw("epoch").alias("draw"))
    )


def plan_quotas(supply: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Add the `quota` of tokens to each `leaf` that has a `supply` and no weight of zero."""
    total = supply.agg(F.sum("supply")).first()[0] or 0
    budget = (
        recipe.budget_share * total
        if recipe.budget_tokens is None
        else recipe.budget_tokens
    )
    depths = range(len(recipe.levels()))
    leaves = supply.filter(
        F.least("supply", *(recipe.weight(F.col("leaf"), depth) for depth in depths))
        > 0
    )

    def nodes(depth: int) -> DataFrame:
        return (
            leaves.groupBy(F.slice("leaf", 1, depth + 1).alias("node"))
            .agg((F.sum("supply") * recipe.max_epochs).alias("capacity"))
            .withColumn("parent", F.slice("node", 1, depth))
            .withColumn("weight", recipe.weight(F.col("node"), depth))
        )

    parents = _allocate_budget(nodes(0).withColumn("budget", F.lit(float(budget))))
    for depth in depths[1:]:
        parents = _allocate_budget(nodes(depth).join(parents, "parent"))
    return leaves.join(parents, F.col("leaf") == F.col("parent")).select(
        *supply.columns, F.round("budget").cast("long").alias("quota")
    )


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Divide each parent's `budget` by weight, but give no child more than its `capacity`.

    Children run out in the order of capacity per weight. Supposing that all before some child have
    run out gives a rate of tokens per weight for the rest; the largest such rate is the true one.
    """
    siblings = Window.partitionBy("parent")
    lasts = F.col("capacity") / F.col("weight")
    tokens_left = F.col("budget") - exclusive_window_sum(
        F.col("capacity"), siblings.orderBy(lasts, "node")
    )
    weight_left = F.sum("weight").over(siblings.orderBy(lasts.desc(), F.desc("node")))
    part = F.least("capacity", F.max("rate").over(siblings) * F.col("weight"))
    rated = children.withColumn("rate", tokens_left / weight_left)
    return rated.select("node", part).toDF("parent", "budget")


def _lookup_or_default(
    key: Column, values: Mapping[str, object], default: object
) -> Column:
    if not values:
        return F.lit(default)
    table = F.create_map(*map(F.lit, chain.from_iterable(values.items())))
    return F.coalesce(F.try_element_at(table, key), F.lit(default))
