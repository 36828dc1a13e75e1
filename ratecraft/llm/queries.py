"""Predefined queries that take ``(spark, data_dir)`` and each apply one operator to a full table."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, crc32, length, lit, sha2, size, to_json

from ratecraft.llm import html_extraction, language, quality_ranker, quality_rules
from ratecraft.llm.bpe import Tokenizer
from ratecraft.llm.jaccard_join import JaccardJoin
from ratecraft.llm.mixing import Mixture, TemperedTarget, with_topic, word_count
from ratecraft.llm.pivot_index import PivotIndex, quantize
from ratecraft.llm.shards import write_shards
from ratecraft.llm.tables import read_table
from ratecraft.sources.scratch import materialize, new_output_folder

# Sources are rebalanced most strongly so that no crawl dominates; topics are rebalanced least.
TRAINING_MIX = {
    "source": TemperedTarget(0.5),
    "lang": TemperedTarget(0.7),
    "topic": TemperedTarget(0.9),
}


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by integer inner product for every 100th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return PivotIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 100 == 0), k=10
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]), 0) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scored
QUALIFY rank <= 10"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = language.fit_language_model(docs.filter(~col("held_out")))
    predictions_df = language.identify_language(docs, model)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned quality rules."""
    docs = read_table(spark, data_dir, "documents")
    rules = quality_rules.learn_rules(docs, read_table(spark, data_dir, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = quality_rules.apply_rules(docs, rules)
    return evaluated_df.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    weights = html_extraction.learn_weights(html_extraction.label_by_markup(pages))
    extracted_df = html_extraction.extract_main_text(pages, weights).select(
        "page_id", "url", "text"
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity >= 0.8 on 5-word shingles."""
    return JaccardJoin.of(read_table(spark, data_dir, "documents")).components()


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place <= greatest(n - 4, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    round_trip_df = Tokenizer.load(spark).round_trip(
        read_table(spark, data_dir, "documents")
    )
    ids_csv = btrim(to_json("token_ids"), lit("[]"))
    return round_trip_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    weights = quality_ranker.fit_ranker(docs, quality_ranker.pairs_from_labels(labels))
    ranked_df = materialize(
        quality_ranker.with_strength(docs, weights).select("doc_id", "strength")
    )
    distribution = quality_ranker.StrengthDistribution.of(ranked_df, labels)
    scored_df = quality_ranker.classify(
        ranked_df, distribution.threshold(distribution.best_quantile())
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mix of half the corpus, rebalanced by source, language and topic."""
    docs = with_topic(read_table(spark, data_dir, "documents")).withColumn(
        "n_tokens", word_count()
    )
    sample_df = Mixture.rake(docs, TRAINING_MIX, "n_tokens").sample(
        docs, rate_column="probability"
    )
    return sample_df.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability"
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled shards of token ids, and return the slot index."""
    tokenizer = Tokenizer.load(spark)
    docs = read_table(spark, data_dir, "documents")
    encoded_df = docs.select(
        "doc_id", tokenizer.encode_packed("text").alias("token_ids")
    )
    export_uri = write_shards(
        encoded_df, new_output_folder(spark, "shards"), end_of_text=tokenizer.size
    )
    return spark.read.parquet(f"{unquote(export_uri)}/index")


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
