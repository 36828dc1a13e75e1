"""Queries on the user-item graph: the k-core, an onboarding movie list and taste clusters."""

from pyspark.sql import DataFrame, SparkSession

from ratecraft.jobs import curating
from ratecraft.plans.inputs import load_training_ratings
from ratecraft.sources.scratch import new_output_folder
from ratecraft.sources.tables import read_table


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the k-core as rating files, with at least 20 movies per user and 5 users per movie."""
    return curating.export_k_core(
        load_training_ratings(spark, data_dir), new_output_folder(spark, "dense_core")
    )


def starter_movie_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 20 movies for new users to rate, chosen to maximize user coverage."""
    ratings = load_training_ratings(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    return curating.write_starter_list(
        ratings, movies, new_output_folder(spark, "starter_list")
    )


def taste_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users and movies into taste groups based on the user-item graph."""
    output_dir = new_output_folder(spark, "taste_groups")
    return curating.publish_taste_groups(
        load_training_ratings(spark, data_dir), output_dir
    )
