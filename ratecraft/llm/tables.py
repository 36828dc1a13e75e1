"""Schemas and reader for the corpus tables, each stored as a Parquet dataset."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, preserving its stored column types."""
    columns = [field.split()[0] for field in SCHEMAS[name].split(", ")]
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(columns)
