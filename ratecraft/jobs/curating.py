"""Jobs that curate datasets from user-item interactions. A rerun fully replaces each output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    format_string,
    lit,
    nullif,
    regexp_replace,
    trim,
)

from ratecraft.operators.structure import (
    TasteGroups,
    compute_k_core,
    greedy_max_coverage,
)
from ratecraft.sources.files import Folder
from ratecraft.sources.reports import write_report
from ratecraft.sources.stores import VersionedOutput, publish
from ratecraft.sources.tables import RATING_SCHEMA

STARTER_FILE = "personal.csv"
MISSING_TITLE = "(untitled)"


def export_k_core(
    ratings: DataFrame, path: str, min_items: int = 20, min_raters: int = 5
) -> DataFrame:
    """Publish the k-core of the ratings as TSV files and return the exported rows."""
    output = VersionedOutput(ratings.sparkSession, path)
    with output.publishing() as staging_dir:
        compute_k_core(ratings, min_items, min_raters).write.csv(staging_dir, sep="\t")
    return ratings.sparkSession.read.csv(
        output.latest(), schema=RATING_SCHEMA, sep="\t"
    )


def write_starter_list(
    ratings: DataFrame, catalogue: DataFrame, output_dir: str, num_items: int = 20
) -> DataFrame:
    """Select movies by greedy maximum user coverage and write an unrated ``personal.csv``.

    The format has no quoting, so commas and control characters in titles are replaced with spaces.
    """
    selected_items = greedy_max_coverage(ratings, catalogue, num_items)
    title = nullif(trim(regexp_replace("title", r"[,\p{Cc}\v ]+", " ")), lit(""))
    line_expr = format_string("%d,%s\n", "item_id", coalesce(title, lit(MISSING_TITLE)))
    csv_text = "".join(
        line for _, line in sorted(selected_items.select("rank", line_expr).collect())
    )
    Folder(ratings.sparkSession, output_dir).write_text(STARTER_FILE, csv_text)
    return selected_items


def publish_taste_groups(
    ratings: DataFrame, output_dir: str, **params: float
) -> DataFrame:
    """Publish group assignments to ``members``, a summary to ``groups``, and the quality score to
    ``report.json``. ``params`` are passed to ``TasteGroups.find``.
    """
    clustering = TasteGroups.find(ratings, **params)
    members = publish(clustering.members, f"{output_dir}/members")
    groups = publish(clustering.summary(ratings), f"{output_dir}/groups")
    report = groups.agg(count("*").alias("groups")).withColumn(
        "quality", lit(clustering.quality)
    )
    write_report(report, f"{output_dir}/report.json")
    return members
