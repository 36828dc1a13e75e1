"""Algorithms on the unweighted user-item graph: k-core, maximum coverage and community detection.

Each job iterates a few joins over the distinct user-item pairs. Every iteration is materialized to
shared storage and releases the previous one, which keeps lineage and scratch space bounded.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    bool_and,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ratecraft.operators.graph import OPPOSITE, RatingGraph
from ratecraft.operators.grouping import aggregate_by_key
from ratecraft.operators.hot_keys import HotKeys
from ratecraft.operators.joins import salted_lookup_join, union_with_label
from ratecraft.operators.screening import PAIR_KEYS, RATING_COLUMNS
from ratecraft.session import partitions_for
from ratecraft.sources.scratch import materialize, materialize_and_measure, release

PICK_SCHEMA = (
    "rank int, item_id bigint, title string, raters bigint, added_users bigint, "
    "reached_users bigint"
)


def compute_k_core(
    ratings: DataFrame, min_items: int = 20, min_raters: int = 5
) -> DataFrame:
    """Return the ratings in the largest subgraph whose users and items meet their minimum degree.

    Duplicate pairs count once, but all their rows are kept. Each iteration prunes the users below
    the minimum, then the items left below theirs, until no more are removed. The pairs are
    partitioned up front, and iterations only decrement the degree (``partners``) of affected nodes.
    """
    pairs = materialize(
        aggregate_by_key(ratings.select(PAIR_KEYS), PAIR_KEYS, lambda df: df.distinct())
    )
    below_min = {
        key: col("partners") < minimum
        for key, minimum in zip(PAIR_KEYS, (min_items, min_raters))
    }
    checkpoints, nodes, num_to_prune = {}, {}, {}

    def checkpoint_nodes(key: str, df: DataFrame) -> None:
        nodes[key], metrics = materialize_and_measure(
            df, leaving=count_if(below_min[key])
        )
        release(checkpoints.get(key, df))
        checkpoints[key], num_to_prune[key] = nodes[key], metrics["leaving"]

    for key in PAIR_KEYS:
        checkpoint_nodes(key, pairs.groupBy(key).agg(count("*").alias("partners")))
    with _pair_counter(pairs, "user_id") as user_counter, _pair_counter(
        pairs, "item_id"
    ) as item_counter:
        while any(num_to_prune.values()):
            for (key, other_key), count_pairs in zip(
                OPPOSITE.items(), (user_counter, item_counter)
            ):
                if num_to_prune[key]:
                    decrements = count_pairs(nodes[key].filter(below_min[key]))
                    checkpoint_nodes(
                        other_key,
                        _subtract_counts(nodes[other_key], "partners", decrements),
                    )
                    nodes[key], num_to_prune[key] = (
                        nodes[key].filter(~below_min[key]),
                        0,
                    )
    release(pairs)
    core = ratings.select(RATING_COLUMNS)
    for key, hot in zip(
        PAIR_KEYS, HotKeys.find_each(core, *([key] for key in PAIR_KEYS))
    ):
        core = salted_lookup_join(core, nodes[key].select(key), key, "left_semi", hot)
    return core


def greedy_max_coverage(
    ratings: DataFrame, catalogue: DataFrame, picks: int = 20
) -> DataFrame:
    """Greedily select items, each time choosing the one rated by the most uncovered users.

    Ties go to the smaller id, and selection stops early if no item adds a user. The pairs are
    partitioned once; each step subtracts only the newly covered users from the marginal gains.
    """
    candidates = catalogue.select("item_id")
    item_id = col("item_id")
    eligible = salted_lookup_join(
        ratings.select(PAIR_KEYS), candidates, "item_id", "left_semi"
    )
    pairs = materialize(
        aggregate_by_key(eligible, PAIR_KEYS, lambda df: df.distinct(), source=ratings)
    )
    gains = pairs.groupBy("item_id").agg(
        count("*").alias("raters"), count("*").alias("gain")
    )
    items = materialize(gains)

    selected, coverage = {}, 0
    with _pair_counter(pairs, "user_id") as count_pairs:
        while len(selected) < picks and (
            best := items.orderBy(desc("gain"), "item_id").first()
        ):
            coverage += best.gain
            selected[best.item_id] = best.raters, best.gain, coverage
            covered = pairs.filter(item_id.isin(*selected)).groupBy("user_id")
            newly_covered = covered.agg(
                bool_and(item_id == best.item_id).alias("newly")
            ).filter("newly")
            updated = _subtract_counts(items, "gain", count_pairs(newly_covered))
            previous, items = items, materialize(updated.filter("gain > 0"))
            release(previous)
    release(pairs, items)
    titles_df = (
        catalogue.filter(item_id.isin(list(selected)))
        .groupBy(item_id)
        .agg(F.min("title"))
    )
    titles = dict(titles_df.collect())
    rows = [
        (rank, item, titles[item], *selected[item])
        for rank, item in enumerate(selected, 1)
    ]
    return ratings.sparkSession.createDataFrame(rows, PICK_SCHEMA)


@contextmanager
def _pair_counter(
    pairs: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that counts the pairs matching given ``key`` values, by the opposite key.

    The pairs are partitioned by ``key`` and cached, so a call shuffles only the values and counts.
    """
    other_key = OPPOSITE[key]
    partitions = partitions_for(pairs.sparkSession, pairs.count())
    (hot,) = HotKeys.find_each(pairs, [key], partitions=partitions)
    cached = (
        hot.scatter(pairs, F.hash(other_key))
        .repartition(partitions, *hot.salted_keys)
        .persist()
    )

    def count_pairs(nodes: DataFrame) -> DataFrame:
        lookup_keys = hot.replicate(nodes.select(key)).repartition(
            partitions, *hot.salted_keys
        )
        matched = cached.join(
            lookup_keys.hint("shuffle_hash"), hot.salted_keys, "left_semi"
        )
        return matched.groupBy(other_key).count()

    try:
        yield count_pairs
    finally:
        cached.unpersist()


def _subtract_counts(df: DataFrame, column: str, counts: DataFrame) -> DataFrame:
    """Subtract each key's ``count`` from ``column``, treating missing counts as zero."""
    joined = df.join(counts, counts.columns[0], "left")
    return joined.withColumn(column, col(column) - zeroifnull("count")).drop("count")


@dataclass(frozen=True)
class TasteGroups:
    """User-item communities, with ``members`` as ``entity, id, group_id, pairs, inside_pairs``.

    ``quality`` is bipartite modularity: the fraction of pairs within groups minus the fraction
    expected by chance (Barber, "Modularity and community detection in bipartite networks").
    """

    members: DataFrame
    quality: float

    @classmethod
    def find(
        cls,
        ratings: DataFrame,
        num_groups: int = 24,
        min_gain: float = 0.002,
        max_passes: int = 30,
        seed: int = 5,
    ) -> "TasteGroups":
        """Optimize modularity by alternately reassigning all users and items from a random start.

        Reassignment never lowers modularity. Stops when an iteration gains less than ``min_gain``.
        """
        group = col("group_id")
        counts = array(*(count_if(group == index) for index in range(num_groups)))
        inside_pairs = get("counts", group.cast("int")).alias("inside_pairs")
        totals = (
            F.sum(when(group == index, col("pairs"))) for index in range(num_groups)
        )
        metrics = {
            "sizes": array(*map(zeroifnull, totals)),
            "inside": F.sum("inside_pairs"),
        }

        def reassign(
            key: str, neighbors: DataFrame, sizes: list[int]
        ) -> tuple[DataFrame, dict]:
            labels = neighbors.drop("pairs", "inside_pairs")
            label_counts = graph.gather(
                labels, count("*").alias("pairs"), counts.alias("counts")
            )
            shares = lit([size / max(sum(sizes), 1) for size in sizes])
            scores = zip_with(
                "counts", shares, lambda n, share: n - col("pairs") * share
            )
            best_group = array_position(scores, array_max(scores)) - 1
            assigned = label_counts.withColumn("group_id", best_group)
            return materialize_and_measure(
                assigned.select(key, group, "pairs", inside_pairs), **metrics
            )

        with RatingGraph(ratings, sums=num_groups + 1) as graph:
            initial_group = pmod(xxhash64("item_id", lit(seed)), lit(num_groups))
            items = (
                graph.edges_by("item_id")
                .groupBy("item_id")
                .agg(count("*").alias("pairs"))
            )
            items = items.withColumns(
                {"group_id": initial_group, "inside_pairs": lit(0)}
            )
            items, item_stats = materialize_and_measure(items, **metrics)
            users, modularity = items, 0.0
            for _ in range(max_passes):
                superseded, previous_modularity = (users, items), modularity
                users, user_stats = reassign("user_id", items, item_stats["sizes"])
                items, item_stats = reassign("item_id", users, user_stats["sizes"])
                release(*superseded)
                num_pairs = max(sum(item_stats["sizes"]), 1)
                degree_products = sum(
                    a * b for a, b in zip(user_stats["sizes"], item_stats["sizes"])
                )
                modularity = (
                    item_stats["inside"] or 0
                ) / num_pairs - degree_products / num_pairs**2
                if modularity - previous_modularity < min_gain:
                    break
            # Recount the users' within-group pairs, since items were reassigned after the count.
            user_counts = graph.gather(
                items.select("item_id", group), counts.alias("counts")
            )
            recounted = (
                users.drop("inside_pairs")
                .hint("shuffle_hash")
                .join(user_counts, "user_id")
            )
            users = materialize(
                recounted.select("user_id", group, "pairs", inside_pairs)
            )
        columns = ["id", "group_id", "pairs", "inside_pairs"]
        members_by_entity = {"user": users.toDF(*columns), "item": items.toDF(*columns)}
        return cls(union_with_label("entity", members_by_entity), modularity)

    def summary(self, ratings: DataFrame) -> DataFrame:
        """Return each group's ``users`` and ``items`` counts and within-group ``mean_rating``."""
        joined, member_counts = ratings, []
        for key, hot in zip(
            PAIR_KEYS, HotKeys.find_each(ratings, *([key] for key in PAIR_KEYS))
        ):
            entity = key.removesuffix("_id")
            labels = self.members.filter(col("entity") == entity).select(
                "id", "group_id"
            )
            joined = salted_lookup_join(
                joined, labels.toDF(key, f"{entity}_group"), key, source=hot
            )
            member_counts.append(count_if(col("entity") == entity).alias(f"{entity}s"))
        in_group = joined.filter("user_group = item_group").withColumnRenamed(
            "user_group", "group_id"
        )
        means = in_group.groupBy("group_id").agg(avg("rating").alias("mean_rating"))
        return (
            self.members.groupBy("group_id")
            .agg(*member_counts)
            .join(means, "group_id", "left")
        )
