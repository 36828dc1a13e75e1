"""Queries that recommend movies with the baseline model."""

from pyspark.sql import DataFrame, SparkSession

from ratecraft.concurrency import run_concurrently
from ratecraft.functions.scale import DEFAULT_SMOOTHING
from ratecraft.jobs import serving
from ratecraft.jobs.reporting import report_recommendations
from ratecraft.operators import recommend
from ratecraft.operators.joins import union_with_label
from ratecraft.operators.predictors import predict_baseline
from ratecraft.plans.inputs import (
    FIT_CTES,
    PERSONAL_LINES_CTES,
    PREDICTION_SQL,
    RATING_LINES_CTES,
    SCORED_TEST_CTES,
    TEST_CTE,
    TRAIN_CTE,
    VALID_RATING_SQL,
    fit_baseline_model,
    held_out,
    load_training_ratings,
    load_personal_list,
)
from ratecraft.sources.replay import restore_lines
from ratecraft.sources.scratch import new_output_folder
from ratecraft.sources.tables import read_table

NEW_USER_ID = -1

BEST_FIRST = "ORDER BY round(prediction, 9) DESC, item_id"

# Top five recommendations per method for each user in "served", from scoring every unrated movie.
TOP_FIVE = f"""
candidates AS (
    SELECT *, if(method = 'smoothed', smoothed, plain) AS d, {PREDICTION_SQL} AS prediction
    FROM (FROM served, (FROM movies LEFT JOIN items USING (item_id)), totals,
               (VALUES ('baseline'), ('smoothed')) AS methods(method))
    ANTI JOIN seen USING (user_id, item_id)),
top_five AS (
    SELECT *, (row_number() OVER (PARTITION BY method, user_id {BEST_FIRST}))::INT AS rank
    FROM candidates QUALIFY rank <= 5)"""


def recommend_personal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a new user's top five unrated movies from rating and personal list files."""
    output_dir = new_output_folder(spark, "recommend_personal")
    rating_line_count, personal_line_count = run_concurrently(
        spark,
        lambda: restore_lines(
            read_table(spark, data_dir, "rating_lines"), f"{output_dir}/ratings"
        ),
        lambda: restore_lines(
            read_table(spark, data_dir, "personal_lines"), f"{output_dir}/personal"
        ),
    )
    return report_recommendations(
        spark,
        f"{output_dir}/ratings",
        f"{output_dir}/personal",
        f"{output_dir}/picks.json",
        expected_rating_lines=rating_line_count,
        expected_personal_lines=personal_line_count,
        rejects_path=f"{output_dir}/rejects",
    )


RECOMMEND_PERSONAL_SQL = f"""WITH {RATING_LINES_CTES}, {PERSONAL_LINES_CTES},
train AS (
    SELECT user_id::VARCHAR AS user_id, item_id, rating FROM valid_lines
    UNION ALL SELECT 'new', item_id, rating FROM personal WHERE rating IS NOT NULL), {FIT_CTES},
unrated AS (SELECT item_id, min(title) AS title FROM personal GROUP BY 1 HAVING count(rating) = 0),
candidates AS (
    SELECT *, plain AS d, {PREDICTION_SQL} AS prediction
    FROM unrated LEFT JOIN items USING (item_id), totals, users WHERE user_id = 'new')
SELECT (row_number() OVER ({BEST_FIRST}))::INT AS rank, item_id, title, prediction, m AS user_mean
FROM candidates QUALIFY rank <= 5"""


def personal_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new user's ratings under user ID -1."""
    return recommend.personal_ratings(load_personal_list(spark, data_dir), NEW_USER_ID)


PERSONAL_RATED_SQL = f"""WITH {PERSONAL_LINES_CTES}
SELECT ({NEW_USER_ID})::BIGINT AS user_id, item_id, rating FROM personal WHERE rating IS NOT NULL"""


def personal_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct unrated movies on the new user's list."""
    return recommend.personal_candidates(load_personal_list(spark, data_dir))


PERSONAL_CANDIDATES_SQL = f"""WITH {PERSONAL_LINES_CTES}
SELECT item_id, min(title) AS title FROM personal GROUP BY ALL HAVING count(rating) = 0"""


def item_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title of each movie on the new user's list."""
    return recommend.listed_items(load_personal_list(spark, data_dir)).select(
        "item_id", "title"
    )


ITEM_TITLES_SQL = f"""WITH {PERSONAL_LINES_CTES}
SELECT item_id, min(title) AS title FROM personal GROUP BY ALL"""


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join titles to the baseline's test predictions, keeping only movies in the catalogue."""
    test = held_out(spark, data_dir)
    scored = predict_baseline(fit_baseline_model(spark, data_dir), test)
    return recommend.attach_titles(
        scored.rows, read_table(spark, data_dir, "movies"), test
    )


ATTACH_TITLES_SQL = f"""WITH {SCORED_TEST_CTES}
SELECT user_id, item_id, title, rating, prediction
FROM scored JOIN movies USING (item_id) WHERE method = 'baseline'"""


def top_k_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five movies by mean rating, by deviation and by smoothed deviation."""
    return recommend.get_top_items(
        fit_baseline_model(spark, data_dir), read_table(spark, data_dir, "movies")
    )


TOP_K_ITEMS_SQL = f"""WITH {TRAIN_CTE}, {FIT_CTES},
scores AS (
    SELECT item_id, title, unnest(['mean', 'deviation', 'smoothed']) AS measure,
           unnest([item_mean, plain, smoothed]) AS prediction
    FROM items JOIN movies USING (item_id))
SELECT measure, (row_number() OVER (PARTITION BY measure {BEST_FIRST}))::INT AS rank,
       item_id, title, prediction AS score
FROM scores QUALIFY rank <= 5"""


def recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five unrated catalogue movies per new user, using one shared model."""
    return serving.serve_newcomers(
        load_training_ratings(spark, data_dir),
        read_table(spark, data_dir, "personal_lists"),
        read_table(spark, data_dir, "movies"),
        new_output_folder(spark, "recommend_for_users"),
    )


RECOMMEND_FOR_USERS_SQL = f"""WITH
train AS (FROM (FROM ratings UNION ALL BY NAME FROM personal_lists) WHERE {VALID_RATING_SQL}), {FIT_CTES},
served AS (FROM users SEMI JOIN personal_lists USING (user_id)), seen AS (FROM train), {TOP_FIVE}
SELECT user_id, rank, item_id, title, prediction, m AS user_mean
FROM top_five WHERE method = 'baseline'"""


def recommend_each_newcomer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five unrated movies from each new user's own list.

    Each user is scored as if they were the only one added to the training set.
    """
    movies = read_table(spark, data_dir, "movies")
    personal_lists = read_table(spark, data_dir, "personal_lists")
    ratings = load_training_ratings(spark, data_dir)
    recommendations = recommend.recommend_with_per_user_fits(
        ratings, personal_lists, movies, carry=["title"]
    )
    return recommendations.drop("user_mean")


RECOMMEND_EACH_NEWCOMER_SQL = f"""WITH {TRAIN_CTE}, {FIT_CTES},
own AS (FROM personal_lists WHERE {VALID_RATING_SQL}),
seen AS (FROM train UNION ALL BY NAME FROM own),
people AS (
    SELECT user_id, m, (all_sum + coalesce(own_sum, 0)) / (all_rows + coalesce(own_rows, 0)) AS g
    FROM (SELECT user_id, avg(rating) AS m FROM seen GROUP BY ALL)
    LEFT JOIN (SELECT user_id, sum(rating) AS own_sum, count(*) AS own_rows FROM own GROUP BY ALL)
        USING (user_id),
    (SELECT coalesce(sum(rating), 0) AS all_sum, count(*) AS all_rows FROM train)),
candidates AS (
    SELECT *, plain AS d, {PREDICTION_SQL} AS prediction
    FROM (SELECT DISTINCT user_id, item_id FROM personal_lists WHERE rating IS NULL)
    ANTI JOIN seen USING (user_id, item_id) JOIN people USING (user_id)
    JOIN movies USING (item_id) LEFT JOIN items USING (item_id))
SELECT user_id, (row_number() OVER (PARTITION BY user_id {BEST_FIRST}))::INT AS rank,
       item_id, title, prediction
FROM candidates QUALIFY rank <= 5"""


def recommend_all_users_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five unrated movies for every known user.

    Smoothing prevents movies with few ratings from dominating the results.
    """
    return serving.serve_all_users(
        load_training_ratings(spark, data_dir),
        read_table(spark, data_dir, "movies"),
        new_output_folder(spark, "recommend_all_users_smoothed"),
    )


RECOMMEND_ALL_USERS_SMOOTHED_SQL = f"""WITH {TRAIN_CTE}, {FIT_CTES},
served AS (FROM users), seen AS (FROM train), {TOP_FIVE}
SELECT user_id, rank, item_id, title, prediction FROM top_five WHERE method = 'smoothed'"""


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recommendations and matching test-set likes per movie, with and without smoothing."""
    train = load_training_ratings(spark, data_dir)
    test = held_out(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    model = fit_baseline_model(spark, data_dir).materialized()

    def compute_exposure(smoothing: float) -> DataFrame:
        recommender = recommend.BaselineRecommender(model, movies, smoothing)
        return recommend.item_exposure(recommender.recommend(model.users, train), test)

    return union_with_label(
        "method",
        {
            "baseline": compute_exposure(0.0),
            "smoothed": compute_exposure(DEFAULT_SMOOTHING),
        },
    )


RECOMMENDATION_EXPOSURE_SQL = f"""WITH {TRAIN_CTE}, {TEST_CTE}, {FIT_CTES},
served AS (FROM users), seen AS (FROM train), {TOP_FIVE},
likes AS (SELECT DISTINCT user_id, item_id, true AS liked FROM test WHERE rating >= 4)
SELECT method, item_id, count(*) AS shown_to, count(*) FILTER (rank = 1) AS first_for,
       count(liked) AS liked_by
FROM top_five LEFT JOIN likes USING (user_id, item_id) GROUP BY ALL"""
