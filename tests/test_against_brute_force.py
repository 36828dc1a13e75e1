"""Test built-in reports against plain Python reference implementations on skewed, dirty ratings."""

import hashlib
import math
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from statistics import fmean, stdev

import pytest

from ratecraft.plans.index import all_queries
from tests.brute_force import ReferenceModel, group_by_key, deviation_scale
from tests.support import assert_same_rows, random_ratings, write_tables

UNSMOOTHED_METHODS = ("global", "user", "item", "baseline")
METHODS = (*UNSMOOTHED_METHODS, "smoothed")
TRAIN = random_ratings(11, 300, 40, 50)
TEST = random_ratings(12, 500, 45, 60)
INVALID_RATINGS = [
    (None, 1, 3.0),
    (1, None, 3.0),
    (1, 1, None),
    (1, 1, math.nan),
    (1, 1, 5.5),
]
MOVIES = range(2, 55)
REFERENCE_MODEL = ReferenceModel(TRAIN)
KNOWN_USER_TEST_ROWS = [row for row in TEST if row[0] in REFERENCE_MODEL.user_means]

PERSONAL_RATINGS = [
    (user, item, 1.0 + item % 4)
    for user in (1, 90, 91)
    for item in range(19 + (user > 1))
]
PERSONAL_RATINGS += [
    (1, 3, 2.0),
    (1, 3, None),
    (1, 30, None),
    (1, 30, None),
    (90, 77, None),
    (92, 4, None),
]
PERSONAL_RATINGS += [(91, 40, math.nan), (91, 41, 0.5), (91, 41, 0.5), (91, 41, None)]


def month_boundary_timestamp(index):
    """Return a timestamp within a few hours of a month boundary."""
    return datetime(2023, 1, 31, 21, tzinfo=UTC) + timedelta(hours=index % 7)


def support_bucket(count):
    return 2 ** count.bit_length() // 2


def mean_absolute_error(method, rows, model=REFERENCE_MODEL):
    return fmean(
        abs(model.predict(method, user, item) - rating) for user, item, rating in rows
    )


def group_ratings_by_entity(rows):
    for key_index, entity in enumerate(["user", "item"]):
        yield entity, list(
            group_by_key((row[key_index], row[2]) for row in rows).values()
        )


def summarize_group_means(groups, overall_mean):
    means = list(map(fmean, groups))
    close_fraction = fmean(round(abs(mean - overall_mean), 9) < 0.5 for mean in means)
    return min(means), max(means), fmean(means), close_fraction


def closeness_threshold_sweep():
    max_deviation = max(
        abs(rating - REFERENCE_MODEL.global_mean) for _, _, rating in TRAIN
    )
    for entity, groups in group_ratings_by_entity(TRAIN):
        for threshold in (step / 4 for step in range(1, 13)):
            is_close = [
                abs(fmean(group) - REFERENCE_MODEL.global_mean) < threshold
                for group in groups
            ]
            yield entity, threshold, sum(is_close), fmean(is_close), all(
                is_close
            ), max_deviation < threshold


def means_by_support():
    for entity, groups in group_ratings_by_entity(TRAIN):
        for bucket, bucket_groups in group_by_key(
            (support_bucket(len(group)), group) for group in groups
        ).items():
            yield entity, bucket, len(bucket_groups), sum(
                map(len, bucket_groups)
            ), *summarize_group_means(bucket_groups, REFERENCE_MODEL.global_mean)


def monthly_rating_statistics():
    for month, rows in group_by_key(
        (month_boundary_timestamp(n).month, row) for n, row in enumerate(TRAIN)
    ).items():
        mean = fmean(rating for _, _, rating in rows)
        for entity, groups in group_ratings_by_entity(rows):
            yield date(2023, month, 1), entity, len(
                groups
            ), mean, *summarize_group_means(groups, mean)


def check_personal_lists():
    for user, rows in group_by_key(
        (user, (item, rating)) for user, item, rating in PERSONAL_RATINGS
    ).items():
        validity_flags = [
            (item, 1 <= rating <= 5) for item, rating in rows if rating is not None
        ]
        rated_items = {item for item, valid in validity_flags if valid}
        invalid_count = sum(not valid for _, valid in validity_flags)
        unrated_items = {item for item, rating in rows if rating is None} - rated_items
        unknown_items = {item for item, _ in rows} - set(MOVIES)
        yield user, len(rated_items), len(unrated_items), invalid_count, len(
            unknown_items
        ), user == 90


def error_by_support():
    user_counts, item_counts = (
        Counter(row[key_index] for row in TRAIN) for key_index in (0, 1)
    )
    rows_by_buckets = group_by_key(
        (
            (support_bucket(user_counts[row[0]]), support_bucket(item_counts[row[1]])),
            row,
        )
        for row in KNOWN_USER_TEST_ROWS
    )
    for buckets, rows in rows_by_buckets.items():
        yield *buckets, len(rows), *(
            mean_absolute_error(method, rows) for method in UNSMOOTHED_METHODS
        )


def compare_predictors_paired():
    user_groups = group_by_key((row[0], row) for row in KNOWN_USER_TEST_ROWS).values()
    for method in set(METHODS) - {"baseline"}:
        mae_diffs = [
            mean_absolute_error(method, rows) - mean_absolute_error("baseline", rows)
            for rows in user_groups
        ]
        wins = sum(diff > 1e-9 for diff in mae_diffs)
        losses = sum(diff < -1e-9 for diff in mae_diffs)
        yield method, len(mae_diffs), fmean(mae_diffs), stdev(mae_diffs) / math.sqrt(
            len(mae_diffs)
        ), wins, losses


def prediction_calibration():
    for method in UNSMOOTHED_METHODS:
        pairs = [
            (REFERENCE_MODEL.predict(method, user, item), rating)
            for user, item, rating in KNOWN_USER_TEST_ROWS
        ]
        for stars, rows in group_by_key(
            (int(round(pair[0], 9) + 0.5), pair) for pair in pairs
        ).items():
            errors = [abs(predicted - rating) for predicted, rating in rows]
            rmse = math.sqrt(fmean(error**2 for error in errors))
            yield method, stars, len(rows), *map(fmean, zip(*rows)), fmean(errors), rmse


def ranking_quality():
    def compute_dcg(gains):
        return sum(gain / math.log2(rank + 1) for rank, gain in enumerate(gains[:5], 1))

    def compute_ndcg(method, user, gains):
        ranked_items = sorted(
            gains,
            key=lambda item: (
                -round(REFERENCE_MODEL.predict(method, user, item), 9),
                item,
            ),
        )
        ideal_gains = sorted(gains.values(), reverse=True)
        return compute_dcg([gains[item] for item in ranked_items]) / compute_dcg(
            ideal_gains
        )

    ratings_by_pair = group_by_key(
        ((user, item), rating) for user, item, rating in KNOWN_USER_TEST_ROWS
    )
    gains_by_user = group_by_key(
        (user, (item, fmean(ratings)))
        for (user, item), ratings in ratings_by_pair.items()
    )
    gains_by_user = {
        user: dict(gains) for user, gains in gains_by_user.items() if len(gains) > 5
    }
    for method in METHODS:
        yield method, len(gains_by_user), fmean(
            compute_ndcg(method, *entry) for entry in gains_by_user.items()
        )


def cross_validate_predictors():
    def assign_fold(row):
        return int(hashlib.md5(f"5:{row[0]}:{row[1]}".encode()).hexdigest()[:8], 16) % 5

    for fold in range(5):
        model = ReferenceModel([row for row in TRAIN if assign_fold(row) != fold])
        rows = [
            row
            for row in TRAIN
            if assign_fold(row) == fold and row[0] in model.user_means
        ]
        for method in METHODS:
            yield fold, method, len(rows), mean_absolute_error(method, rows, model)


def smoothing_sweep():
    def compute_absolute_error(smoothing, user, item, rating):
        if item not in REFERENCE_MODEL.deviations:
            return abs(REFERENCE_MODEL.global_mean - rating)
        values = REFERENCE_MODEL.deviations[item]
        mean = REFERENCE_MODEL.user_means[user]
        deviation = (sum(values) + smoothing) / (
            len(values) + smoothing * len(REFERENCE_MODEL.user_means)
        )
        return abs(mean + deviation * deviation_scale(mean + deviation, mean) - rating)

    rare_item_rows = [
        row
        for row in KNOWN_USER_TEST_ROWS
        if 1 <= len(REFERENCE_MODEL.deviations.get(row[1], ())) <= 5
    ]
    for smoothing in (0.0, 0.00001, 0.0001, 0.0013, 0.01, 0.1):
        errors = [
            fmean(compute_absolute_error(smoothing, *row) for row in rows)
            for rows in (KNOWN_USER_TEST_ROWS, rare_item_rows)
        ]
        yield smoothing, len(KNOWN_USER_TEST_ROWS), *errors


def recommendation_exposure():
    liked_pairs = {(user, item) for user, item, rating in TEST if rating >= 4}
    for method in ("baseline", "smoothed"):
        recommendations = (
            row
            for user in REFERENCE_MODEL.user_means
            for row in REFERENCE_MODEL.top(user, MOVIES, method)
        )
        impressions_by_item = group_by_key(
            (item, (rank == 1, (user, item) in liked_pairs))
            for user, rank, item, _ in recommendations
        )
        for item, impressions in impressions_by_item.items():
            yield method, item, len(impressions), *map(sum, zip(*impressions))


def score_with_saved_model():
    model = ReferenceModel(TRAIN)
    ratings_by_user = group_by_key(
        (user, rating)
        for user, _, rating in PERSONAL_RATINGS
        if 1 <= (rating or 0) <= 5
    )
    model.user_means = {
        user: fmean(ratings) for user, ratings in ratings_by_user.items()
    }
    for user, item in {
        (user, item) for user, item, rating in PERSONAL_RATINGS if rating is None
    }:
        mean = model.user_means.get(user)
        yield user, item, mean, mean and model.predict("baseline", user, item)


def weighted_item_means():
    ratings_by_item = group_by_key(
        (item, (user, rating)) for user, item, rating in TRAIN
    )
    weights = dict.fromkeys(REFERENCE_MODEL.user_means, 1.0)
    for _ in range(10):
        scores = {
            item: fmean(
                [rating for _, rating in rows], [weights[user] for user, _ in rows]
            )
            for item, rows in ratings_by_item.items()
        }
        squared_errors = group_by_key(
            (user, (rating - scores[item]) ** 2) for user, item, rating in TRAIN
        )
        weights = {
            user: 1 / (0.5 + fmean(values)) for user, values in squared_errors.items()
        }
    for item, ratings in REFERENCE_MODEL.item_ratings.items():
        yield item, len(ratings), fmean(ratings), scores[item]


def stream_daily_error():
    dated_rows = (
        (month_boundary_timestamp(n).date(), row)
        for n, row in enumerate(TEST)
        if row[0] in REFERENCE_MODEL.user_means
    )
    for day, rows in group_by_key(dated_rows).items():
        for method in UNSMOOTHED_METHODS:
            yield day, method, len(rows), mean_absolute_error(method, rows)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    feed = [
        (
            n,
            u,
            i,
            "rate",
            r,
            month_boundary_timestamp(n),
            month_boundary_timestamp(n // 3),
        )
        for n, (u, i, r) in enumerate(TEST)
    ]
    tables = {
        "ratings": [
            (*row, month_boundary_timestamp(n))
            for n, row in enumerate(TRAIN + INVALID_RATINGS)
        ],
        "test_ratings": [(*row, None) for row in TEST + INVALID_RATINGS],
        "rating_feed": feed + feed[:50],
        "movies": [(item, "x") for item in MOVIES],
        "personal_lists": PERSONAL_RATINGS,
    }
    return write_tables(tmp_path_factory.mktemp("tables"), tables)


@pytest.mark.parametrize(
    "definition",
    [
        closeness_threshold_sweep,
        means_by_support,
        monthly_rating_statistics,
        check_personal_lists,
        error_by_support,
        compare_predictors_paired,
        prediction_calibration,
        ranking_quality,
        cross_validate_predictors,
        smoothing_sweep,
        recommendation_exposure,
        score_with_saved_model,
        weighted_item_means,
        stream_daily_error,
    ],
)
def test_query_matches_reference_implementation(spark, folder, definition):
    assert_same_rows(
        all_queries()[definition.__name__].run(spark, folder), definition()
    )
