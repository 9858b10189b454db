"""Graph-based fraud analysis of card-to-card and card-to-merchant relationships."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import as_flag, percent
from tillwatch.functions.personal import card_digest, digest_to_hex
from tillwatch.functions.rows import evaluate_once
from tillwatch.functions.times import DAY, event_time
from tillwatch.operators.joins import join_lookup
from tillwatch.session import truncate_lineage, run_concurrently
from tillwatch.sizing import fits_broadcast, with_join_hint, measured

# Cards are linked when they match on every column of a group: same person or same address.
LINK_COLUMN_GROUPS = (
    ("customer_first_name", "customer_last_name", "dob"),
    ("street", "zip"),
)

_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node of its component, as `parent`.

    `edges` has `node` and `parent` columns with node > parent. Component roots are omitted from
    the output. Uses the large-star / small-star algorithm (Kiveris et al., "Connected Components in
    MapReduce and Beyond"): the edge count never grows, and a chain converges in a number of
    iterations that is polylogarithmic in its length.
    """
    edges = truncate_lineage(edges.distinct())
    while not _is_star_forest(edges):
        grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
        large_star = join_lookup(edges, grandparents, ["parent"]).select(
            "node", F.coalesce("lowest", "parent").alias("parent")
        )
        child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
            F.col("parent")
        )
        small_star = join_lookup(
            large_star, _min_parent_per_node(large_star), ["node"]
        ).select(child.alias("node"), F.col("lowest").alias("parent"))
        edges = truncate_lineage(small_star.distinct())
    return edges


def find_linked_card_groups(
    transactions: DataFrame, column_groups: Sequence[Sequence[str]] = LINK_COLUMN_GROUPS
) -> DataFrame:
    """Group cards that share a cardholder or an address, directly or transitively.

    Cards that share a value are linked to the smallest card among them rather than pairwise, so
    the edge count stays linear even for an address used by a million cards.
    """
    link_cols = sorted({column for group in column_groups for column in group})
    profiles = truncate_lineage(
        transactions.filter(F.col("cc_num").isNotNull())
        .groupBy("cc_num", *link_cols)
        .agg(F.max(as_flag(F.col("is_fraud") == 1)).alias("has_fraud"))
        .select(
            card_digest().alias("node"),
            F.array_compact(F.array(*map(_hash_link_columns, column_groups))).alias(
                "links"
            ),
            "has_fraud",
        )
    )
    card_links = profiles.select("node", F.explode("links").alias("link"))
    link_parents = card_links.groupBy("link").agg(F.min("node").alias("parent"))
    edges = (
        join_lookup(card_links, link_parents, ["link"])
        .filter(F.col("node") != F.col("parent"))
        .drop("link")
    )

    cards = profiles.groupBy("node").agg(F.max("has_fraud").alias("has_fraud"))
    members = join_lookup(cards, connected_components(edges), ["node"]).select(
        "node", F.coalesce("parent", "node").alias("root"), "has_fraud"
    )
    groups = members.groupBy("root").agg(
        F.count("*").alias("group_cards"), F.sum("has_fraud").alias("group_fraud_cards")
    )
    return join_lookup(members, groups, ["root"]).select(
        digest_to_hex("node").alias("customer_id"),
        digest_to_hex("root").alias("group_id"),
        "group_cards",
        "group_fraud_cards",
    )


def propagate_fraud_risk(
    transactions: DataFrame, iterations: int = 10, restart_prob: float = 0.15
) -> DataFrame:
    """Propagate risk from labelled fraud across the bipartite card-merchant graph.

    A card's seed is 1 if it has any labelled fraud. Each iteration sets a merchant's risk to the
    mean risk of its cards, and a card's risk to a weighted average of its seed (with weight
    `restart_prob`) and the mean risk of its merchants.

    Nodes are assigned numeric ids first, so the edges, which every iteration reads twice, hold only
    two integers and a seed. Each half-iteration is one join and one partial aggregation. Joining
    one side's risks does not shuffle the edges as long as those risks can be broadcast.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    pairs = truncate_lineage(
        transactions.dropna(subset=["cc_num", "merchant"])
        .groupBy("cc_num", "merchant")
        .agg(F.max(as_flag(F.col("is_fraud") == 1)).alias("seed"))
        .select(card_digest().alias("card"), "merchant", "seed")
    )
    cards, merchants = run_concurrently(
        pairs.sparkSession,
        partial(_BipartiteNodeSet, pairs, "card"),
        partial(_BipartiteNodeSet, pairs, "merchant"),
    )
    edges = truncate_lineage(merchants.numbered(cards.numbered(pairs)))

    # Iterations between two checkpoints reuse any shuffles of the edges.
    checkpoint_interval = (
        1 if cards.fits_broadcast and merchants.fits_broadcast else _CHECKPOINT_INTERVAL
    )
    weighted_risk = restart_prob * F.max("seed") + (1 - restart_prob) * F.avg("risk")
    card_risks = cards.gather(edges, F.max("seed"))
    for iteration in range(1, iterations + 1):
        merchant_risks = merchants.gather(
            cards.scatter(edges, card_risks), F.avg("risk")
        )
        if iteration == iterations or iteration % checkpoint_interval == 0:
            merchant_risks = truncate_lineage(merchant_risks)
        card_risks = cards.gather(
            merchants.scatter(edges, merchant_risks), weighted_risk
        )

    card_nodes = cards.report(card_risks, digest_to_hex())
    return card_nodes.union(merchants.report(merchant_risks, F.col("merchant")))


def find_common_points_of_purchase(
    transactions: DataFrame, lookback_seconds: int = 7 * DAY, min_victims: int = 3
) -> DataFrame:
    """Find merchants where cards were used shortly before their first labelled fraud.

    An unusually high ratio of `victim_cards` to `cards` suggests that card numbers may have been
    stolen at that merchant. Purchases labelled as fraud do not count as visits.
    """
    events = transactions.withColumn(
        "second", evaluate_once(F.unix_seconds(event_time()))
    )
    events = events.dropna(subset=["cc_num", "second"]).withColumn(
        "card", card_digest()
    )
    is_fraud = F.col("is_fraud").eqNullSafe(1)
    victims = (
        events.filter(is_fraud).groupBy("card").agg(F.min("second").alias("onset"))
    )
    in_lookback = (F.col("onset") - F.col("second")).between(1, lookback_seconds)
    visits = events.filter(~is_fraud & F.col("merchant").isNotNull())
    return (
        join_lookup(visits, measured(victims), ["card"])
        .groupBy("merchant", "card")
        .agg(F.max(as_flag(in_lookback)).alias("is_victim"))
        .groupBy("merchant")
        .agg(F.count("*").alias("cards"), F.sum("is_victim").alias("victim_cards"))
        .filter(F.col("victim_cards") >= min_victims)
        .withColumn("victim_pct", percent(F.col("victim_cards"), F.col("cards")))
    )


class _BipartiteNodeSet:
    """One side (`kind`) of the card-merchant graph, with a numeric id for each node."""

    def __init__(self, pairs: DataFrame, kind: str):
        self.kind, self.number = kind, f"{kind}_number"
        nodes = pairs.groupBy(kind).agg(F.count("*").alias("neighbours"))
        self.nodes = truncate_lineage(
            nodes.withColumn(self.number, F.monotonically_increasing_id())
        )
        self.fits_broadcast = fits_broadcast(self.nodes)

    def numbered(self, pairs: DataFrame) -> DataFrame:
        """Replace this side's natural keys in `pairs` with numeric ids."""
        return self._attach(pairs, self.nodes.drop("neighbours"), self.kind).drop(
            self.kind
        )

    def scatter(self, edges: DataFrame, risks: DataFrame) -> DataFrame:
        """Join each node's `risk` onto its edges."""
        return self._attach(edges, risks, self.number)

    def gather(self, edges: DataFrame, risk_agg: Column) -> DataFrame:
        """Compute each node's new `risk` by aggregating over its edges."""
        return edges.groupBy(self.number).agg(risk_agg.alias("risk"))

    def report(self, risks: DataFrame, node_id: Column) -> DataFrame:
        return self._attach(self.nodes, risks, self.number).select(
            F.lit(self.kind).alias("node_type"),
            node_id.alias("node_id"),
            "neighbours",
            "risk",
        )

    def _attach(
        self, df: DataFrame, node_lookup: DataFrame, join_key: str
    ) -> DataFrame:
        """Join `node_lookup`, reusing the broadcast check since it is no larger than `nodes`."""
        return join_lookup(
            df, with_join_hint(node_lookup, self.fits_broadcast), [join_key]
        )


def _hash_link_columns(columns: Sequence[str]) -> Column:
    """Hash the link columns to keep raw PII out of storage. Return null if any is null or empty."""
    all_populated = F.forall(F.array(*columns), lambda value: value != "")
    return F.when(all_populated, F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)))


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    is_unconverged = (F.max("is_child") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
