"""A brute-force Python implementation of the baseline model, used to verify the Spark jobs."""

from collections import defaultdict
from collections.abc import Iterable
from statistics import fmean


def group_by_key(pairs: Iterable[tuple]) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def deviation_scale(value: float, mean: float) -> float:
    if value == mean:
        return 1
    return 5 - mean if value > mean else mean - 1


class ReferenceModel:
    def __init__(self, ratings: list[tuple]) -> None:
        self.rated = {(user, item) for user, item, _ in ratings}
        self.global_mean = fmean(rating for _, _, rating in ratings)
        ratings_by_user = group_by_key((user, rating) for user, _, rating in ratings)
        self.user_means = {
            user: fmean(values) for user, values in ratings_by_user.items()
        }
        self.item_ratings = group_by_key((item, rating) for _, item, rating in ratings)
        self.deviations = group_by_key(
            (
                item,
                (rating - self.user_means[user])
                / deviation_scale(rating, self.user_means[user]),
            )
            for user, item, rating in ratings
        )

    def predict(self, method: str, user: int, item: int) -> float:
        user_mean = self.user_means[user]
        if method == "user":
            return user_mean
        if method == "global" or item not in self.item_ratings:
            return self.global_mean
        if method == "item":
            return fmean(self.item_ratings[item])
        smoothing = 0.0013 if method == "smoothed" else 0
        values = self.deviations[item]
        deviation = (sum(values) + smoothing) / (
            len(values) + smoothing * len(self.user_means)
        )
        return user_mean + deviation * deviation_scale(user_mean + deviation, user_mean)

    def top(
        self, user: int, items: Iterable[int], method: str = "baseline"
    ) -> list[tuple]:
        """Return the user's top five unrated items as (user, rank, item, prediction) tuples."""
        scores = {
            i: self.predict(method, user, i)
            for i in items
            if (user, i) not in self.rated
        }
        return rank_top_k(user, scores)


def rank_top_k(user: int, scores: dict[int, float], k: int = 5) -> list[tuple]:
    top_items = sorted(scores, key=lambda item: (-round(scores[item], 9), item))[:k]
    return [(user, rank, item, scores[item]) for rank, item in enumerate(top_items, 1)]
