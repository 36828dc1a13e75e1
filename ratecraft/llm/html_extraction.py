"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Words have positive scores and tags negative scores, and a single scan finds the contiguous region
with the highest sum. Weights are learned from labelled pages: a word's score is the odds that
similar words are content, and a tag's penalty is the odds that similar tags are not. Paragraph
tags thus have little effect, while crossing the article's container takes many words to offset.

A token's feature is its kind and block name, and all pages share the same weights. Markup such as
``article`` provides labels and a capped penalty discount for the tags between its words. It never
increases a word's score or a tag's penalty, so a teaser scores at most the sum of its few words.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from ratecraft.llm.arrays import map_texts
from ratecraft.llm.frames import bounded_sample
from ratecraft.llm.html_tokens import BLOCK_TAGS, WORD_KINDS, TokenizedPage, tokenize

Weights = dict[tuple[str, str], float]

# For each token kind: the prior probability of being content, and the maximum absolute weight
# of a single token.
TOKEN_KIND_PRIORS = {
    "word": (0.8, 1.0),
    "link": (0.1, 1.0),
    "inline": (0.9, 1.0),
    "leaf": (0.9, 3.0),
    "list": (0.7, 3.0),
    "furniture": (0.3, 5.0),
    "container": (0.05, 25.0),
}
# Maximum total tag discount per marked span: enough for one title wrapper and one body wrapper.
MARKUP_BONUS = 4 * TOKEN_KIND_PRIORS["container"][1]
PRIOR_TOKENS = 20
MIN_WEIGHT = 1e-4
COUNT_SCHEMA = "kind string, name string, content boolean, tokens bigint"


def label_by_markup(pages: DataFrame, max_pages: int = 2000) -> DataFrame:
    """Sample up to ``max_pages`` by ``page_id`` and label them from their article markup. Return
    ``html`` and the marked ``text`` for pages where the markup covers more than half of the words.
    """

    def extract_articles(sources: pa.Array) -> pa.Array:
        pages = map(tokenize, sources.to_pylist())
        return pa.array([page.text(page.article()) for page in pages], pa.string())

    sample = bounded_sample(pages.select("page_id", "html"), ["page_id"], max_pages)
    labelled = sample.select(
        "html", map_texts(extract_articles, "html", "string").alias("text")
    )
    return labelled.filter(col("text") != "")


def learn_weights(labelled: DataFrame) -> Weights:
    """Learn token weights from each page's ``html`` and main ``text`` (one block per line).

    Rows with a null are ignored. Without labels, the weights fall back to the priors.
    """
    pages = labelled.select(make_valid_utf8("html"), make_valid_utf8("text")).dropna()
    features = pages.mapInArrow(_count_tokens, COUNT_SCHEMA)
    counts = Counter()
    for *feature, n_tokens in (
        features.groupBy("content", "kind", "name").sum().collect()
    ):
        counts[tuple(feature)] += n_tokens
        counts[tuple(feature[:-1])] += n_tokens

    def estimate_content_prob(prior: float, *feature: str) -> float:
        n_content = counts[(True, *feature)]
        n_other = counts[(False, *feature)]
        return (n_content + PRIOR_TOKENS * prior) / (n_content + n_other + PRIOR_TOKENS)

    def compute_weight(kind: str, name: str) -> float:
        prior, max_weight = TOKEN_KIND_PRIORS[kind]
        kind_prob = estimate_content_prob(prior, kind)
        # Sites use different blocks for their text, so the per-block estimate gets half the weight.
        content_prob = (kind_prob + estimate_content_prob(kind_prob, kind, name)) / 2
        sign = 1 if kind in WORD_KINDS else -1
        return sign * min(
            max((content_prob / (1 - content_prob)) ** sign, MIN_WEIGHT), max_weight
        )

    return {
        (kind, name): compute_weight(kind, name)
        for kind in TOKEN_KIND_PRIORS
        for name in (*BLOCK_TAGS, "")
    }


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add or replace ``text`` with the main text extracted from each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined with newlines. Null pages and pages without content produce an empty string.
    """

    def extract_batch(sources: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, weights) for page in sources.to_pylist()],
            pa.string(),
        )

    return pages.withColumn("text", map_texts(extract_batch, "html", "string"))


def extract_page_text(source: str, weights: Weights) -> str:
    """Return the text of the blocks that overlap the page's highest-scoring region."""
    page = tokenize(source)
    scores = [weights[kind, name] * count for kind, name, count, _ in page.tokens]
    for span in page.marked:
        tag_indices = [index for index in span if scores[index] < 0]
        penalty = -sum(scores[index] for index in tag_indices)
        for index in tag_indices:
            scores[index] *= max(1 - MARKUP_BONUS / penalty, 0)
    return page.text(find_best_region(scores))


def find_best_region(scores: Iterable[float]) -> range:
    """Return the first maximum-sum range (Kadane's algorithm), empty if no score is positive."""
    best_region = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = range(start, index + 1)
            best_sum = running_sum
    return best_region


def _find_labelled_region(page: TokenizedPage, text: str) -> range:
    """Return the token range that best matches the lines of the labelled main text."""
    lines = set(text.split("\n"))
    signs = {
        block_id: 1 if page.block_text(block_id) in lines else -1
        for block_id in page.blocks
    }
    return find_best_region(
        signs[block_id] * count if kind in WORD_KINDS else 0
        for kind, _, count, block_id in page.tokens
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for source, text in (row for batch in batches for row in zip(*batch.columns)):
        page = tokenize(source.as_py())
        content_region = _find_labelled_region(page, text.as_py())
        for index, (kind, name, count, _) in enumerate(page.tokens):
            counts[kind, name, index in content_region] += count
    if counts:
        columns = [*map(list, zip(*counts)), list(counts.values())]
        yield pa.record_batch(columns, ["kind", "name", "content", "tokens"])
