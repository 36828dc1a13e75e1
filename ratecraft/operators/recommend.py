"""Recommendations from the baseline model.

A ``catalogue`` has one row per ``item_id``. Recommendations are ranked by prediction, with ties
broken by the smaller item id. Items with no ratings are scored at the global mean. Catalogue
columns named in ``carry`` are passed through, avoiding a later skewed join on a few hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from ratecraft.concurrency import run_concurrently
from ratecraft.functions.comparison import TIE_WIDTH
from ratecraft.functions.methods import prediction
from ratecraft.functions.scale import MAX_RATING, MIN_RATING, denormalize
from ratecraft.operators.baseline import BaselineModel, user_statistics
from ratecraft.operators.hot_keys import HotKeys
from ratecraft.operators.joins import salted_lookup_join
from ratecraft.operators.ordering import DEFAULT_K, top_k
from ratecraft.operators.screening import PAIR_KEYS, RATING_COLUMNS, usable
from ratecraft.operators.shelves import Shelves
from ratecraft.sources.scratch import materialize

MIN_LIKED_RATING = 4.0

CANDIDATE_TIERS = 4
GRADED, ONLY_HIGHEST, ONLY_LOWEST, UNTRAINED = range(CANDIDATE_TIERS)


class BaselineRecommender:
    """Recommends items to any number of users from one sorted copy of the catalogue.

    Predictions are non-decreasing in item deviation, so nearly all users share the ``GRADED``
    candidate tier. For users who only give the highest or lowest rating, all deviations in that
    direction tie, so each case has its own tier. ``UNTRAINED`` items tie for every user.
    """

    def __init__(
        self,
        model: BaselineModel,
        catalogue: DataFrame,
        smoothing: float = 0.0,
        carry: Sequence[str] = (),
    ) -> None:
        self._item = ["item_id", *carry]
        deviation = model.deviation(smoothing)

        def to_entries(sort_keys: dict[int, Column]) -> Column:
            structs = (
                struct(lit(tier).alias("shelf"), sort_key.alias("merit"))
                for tier, sort_key in sort_keys.items()
            )
            return array(*structs)

        trained = {
            GRADED: deviation,
            ONLY_HIGHEST: least(deviation, lit(0.0)),
            ONLY_LOWEST: greatest(deviation, lit(0.0)),
        }
        untrained = {UNTRAINED: lit(None).cast("double")}
        entries = when(deviation.isNull(), to_entries(untrained)).otherwise(
            to_entries(trained)
        )
        items = catalogue.select(self._item).join(
            model.materialized().items, "item_id", "left"
        )
        self._shelves = Shelves(
            items.select(*self._item, inline(entries)), CANDIDATE_TIERS
        )
        self._global_mean = model.global_mean()

    def recommend(
        self,
        users: DataFrame,
        rated: DataFrame,
        k: int = DEFAULT_K,
        unfitted_ratings: Column | int = 0,
    ) -> DataFrame:
        """Return the top ``k`` items per user, excluding the user-item pairs in ``rated``.

        ``users`` is a materialized table with ``user_mean`` and ``user_ratings``, the user's row
        count in ``rated``. ``unfitted_ratings`` is how many of those the model was not fitted on.
        """
        mean = col("user_mean")
        margin = least(MAX_RATING - mean, mean - MIN_RATING)
        user_tier = (
            when(margin > 0, GRADED)
            .when(mean > MIN_RATING, ONLY_HIGHEST)
            .otherwise(ONLY_LOWEST)
        )
        # Lower bound on the prediction's slope with respect to the sort key of the user's tier.
        min_slope = when(margin > 0, margin).otherwise(MAX_RATING - MIN_RATING)

        def build_query(tier: Column, num_excluded: Column | int) -> Column:
            depth = (lit(k) + num_excluded).cast("bigint")
            return struct(tier.alias("shelf"), depth.alias("depth"))

        def score(sort_key: Column) -> Column:
            return coalesce(denormalize(sort_key, mean), self._global_mean)

        trained_query = build_query(user_tier, col("user_ratings"))
        untrained_query = build_query(lit(UNTRAINED), unfitted_ratings)
        queries = users.select(
            "user_id", mean, inline(array(trained_query, untrained_query))
        )
        unrated = self._shelves.unrated(
            queries, rated, score, reach=2 * TIE_WIDTH / min_slope
        )
        scored = unrated.withColumn("prediction", score(col("merit")))
        top_items = top_k(scored, "prediction", k, per=["user_id"])
        return top_items.select("user_id", "rank", *self._item, "prediction", mean)


def recommend_for_all(
    train: DataFrame,
    catalogue: DataFrame,
    smoothing: float = 0.0,
    k: int = DEFAULT_K,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Fit the baseline and return the top ``k`` unrated items for every user in ``train``."""
    model = BaselineModel.fit(train)
    return BaselineRecommender(model, catalogue, smoothing, carry).recommend(
        model.users, train, k
    )


def recommend_with_shared_fit(
    ratings: DataFrame,
    lists: DataFrame,
    catalogue: DataFrame,
    k: int = DEFAULT_K,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Recommend items to new users from one fit on the ratings plus all their unvalidated lists."""
    train = add_personal_ratings(ratings, lists)
    model = BaselineModel.fit(train)
    list_user_ids = lists.select("user_id").distinct()
    recommender, new_users = run_concurrently(
        train.sparkSession,
        lambda: BaselineRecommender(model, catalogue, carry=carry),
        lambda: materialize(model.users.join(list_user_ids, "user_id", "left_semi")),
    )
    user_ids = new_users.select("user_id")
    rated = salted_lookup_join(
        train.select(PAIR_KEYS), user_ids, "user_id", "left_semi", model.hot_users()
    )
    return recommender.recommend(new_users, rated, k)


def recommend_with_per_user_fits(
    ratings: DataFrame,
    lists: DataFrame,
    catalogue: DataFrame,
    k: int = DEFAULT_K,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Recommend unrated items from each new user's list, as if refitted with only that user added.

    A single fit is enough: a new user's ratings affect only their own mean, the global mean and
    the items they rated, which are not candidates. ``lists`` is unvalidated input.
    """
    model = BaselineModel.fit(ratings)
    list_stats = user_statistics(usable(lists)).select(
        "user_id",
        col("user_ratings").alias("list_ratings"),
        col("user_sum").alias("list_sum"),
    )
    new_users = lists.select("user_id").distinct()

    def mean_with_list(total: Column | float, count: Column | int) -> Column:
        return try_divide(col("list_sum") + total, col("list_ratings") + count)

    means = (
        new_users.join(list_stats, "user_id", "left")
        .join(model.users, "user_id", "left")
        .fillna(0)
        .select(
            "user_id",
            mean_with_list(col("user_sum"), col("user_ratings")).alias("user_mean"),
            mean_with_list(model.totals.rating_sum, model.totals.ratings).alias(
                "global_mean"
            ),
        )
        .filter(col("user_mean").isNotNull())
    )
    rated = salted_lookup_join(
        add_personal_ratings(ratings, lists), new_users, "user_id", "left_semi"
    )
    unrated = (
        lists.filter(col("rating").isNull())
        .select(PAIR_KEYS)
        .distinct()
        .join(rated.select(PAIR_KEYS).distinct(), PAIR_KEYS, "left_anti")
    )
    items = catalogue.select("item_id", *carry).join(
        model.item_features(), "item_id", "left"
    )
    hot_users, hot_items = HotKeys.find_each(lists, ["user_id"], ["item_id"])
    candidates = salted_lookup_join(unrated, means, "user_id", source=hot_users)
    candidates = salted_lookup_join(candidates, items, "item_id", source=hot_items)
    scored = candidates.withColumn("prediction", prediction("baseline"))
    top_items = top_k(scored, "prediction", k, per=["user_id"])
    return top_items.select(
        "user_id", "rank", "item_id", *carry, "prediction", "user_mean"
    )


def recommend_for_person(
    ratings: DataFrame, personal: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return the top ``k`` unrated titles in a new user's list, as if refitted with that user.

    ``personal`` holds ``item_id``, ``title`` and a ``rating`` that is null for unrated items.
    No user id is needed: the new ratings affect the global mean but no candidate's deviation.
    """
    model = BaselineModel.fit(ratings)
    stats = personal.agg(
        F.count("rating").alias("ratings"), F.sum("rating").alias("rating_sum")
    )
    total = col("rating_sum")
    count = col("ratings")
    means = struct(
        try_divide(total, count).alias("user_mean"),
        try_divide(total + model.totals.rating_sum, count + model.totals.ratings).alias(
            "global_mean"
        ),
    )
    scored = (
        personal_candidates(personal)
        .join(model.item_features(), "item_id", "left")
        .withColumn("means", stats.select(means).scalar())
        .select("item_id", "title", "item_deviation", "means.*")
        .filter(col("user_mean").isNotNull())
        .withColumn("prediction", prediction("baseline"))
    )
    top_items = top_k(scored, "prediction", k)
    return top_items.select("rank", "item_id", "title", "prediction", "user_mean")


def personal_ratings(personal: DataFrame, user_id: int) -> DataFrame:
    """Return the rated rows of a personal list as ratings by ``user_id``."""
    rated = personal.filter(col("rating").isNotNull())
    return rated.select(
        lit(user_id).cast("bigint").alias("user_id"), "item_id", "rating"
    )


def personal_candidates(personal: DataFrame) -> DataFrame:
    """Return the items in a personal list with no rated row, each with its minimum title."""
    return listed_items(personal).filter(~col("rated")).drop("rated")


def listed_items(personal: DataFrame) -> DataFrame:
    """Deduplicate a personal list by item, keeping the minimum title and a ``rated`` flag."""
    return personal.groupBy("item_id").agg(
        F.min("title").alias("title"), (F.count("rating") > 0).alias("rated")
    )


def add_personal_ratings(ratings: DataFrame, lists: DataFrame) -> DataFrame:
    """Union the ratings with the valid rows of new users' lists, without deduplicating."""
    return ratings.select(RATING_COLUMNS).unionByName(
        usable(lists).select(RATING_COLUMNS)
    )


def attach_titles(
    df: DataFrame, catalogue: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Add a ``title`` column after ``item_id``, dropping items missing from the catalogue.

    If ``df`` is expensive to compute, pass a materialized ``source`` for hot key detection.
    """
    columns = df.columns
    columns.insert(columns.index("item_id") + 1, "title")
    titles = catalogue.select("item_id", "title")
    return salted_lookup_join(df, titles, "item_id", source=source).select(columns)


def get_top_items(
    model: BaselineModel, catalogue: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return the top ``k`` titles by mean rating, by deviation and by smoothed deviation."""
    metrics = [
        col("item_mean").alias("mean"),
        col("item_deviation").alias("deviation"),
        col("smoothed_deviation").alias("smoothed"),
    ]
    items = model.item_features().join(catalogue, "item_id")
    scores = items.unpivot(["item_id", "title"], metrics, "measure", "score")
    top_items = top_k(scores, "score", k, per=["measure"])
    return top_items.select("measure", "rank", "item_id", "title", "score")


def item_exposure(recommendations: DataFrame, test: DataFrame) -> DataFrame:
    """Count each recommended item's impressions: in total, at rank 1, and liked in ``test``."""
    return (
        _with_liked(recommendations, test)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("shown_to"),
            count_if(col("rank") == 1).alias("first_for"),
            F.count("liked").alias("liked_by"),
        )
    )


def count_hits(recommendations: DataFrame, test: DataFrame) -> DataFrame:
    """Count the ``users`` with recommendations and those who liked at least one (``hits``)."""
    users = (
        _with_liked(recommendations, test)
        .groupBy("user_id")
        .agg(F.max("liked").alias("hit"))
    )
    return users.agg(F.count("*").alias("users"), F.count("hit").alias("hits"))


def _with_liked(recommendations: DataFrame, test: DataFrame) -> DataFrame:
    liked = test.filter(col("rating") >= MIN_LIKED_RATING).select(PAIR_KEYS).distinct()
    return recommendations.join(liked.withColumn("liked", lit(True)), PAIR_KEYS, "left")
