"""An exact self-join of documents on the Jaccard similarity of their word shingles.

This is a grouped prefix join (Bouros, Ge and Mamoulis, 2012). Similar sets share one of their
rarest shingles, their *prefix*. Sets with the same size and prefix pass or fail every filter
together, so they collapse into one *group*. Only groups are indexed and filtered in pairs, and
only the pairs that pass are expanded to their members and verified.

Candidate pairs are never materialized as rows. Each prefix shingle is assigned one group that
contains it as its *anchor*, and the groups that share an anchor form a *neighbourhood*; every
similar pair falls within at least one. Neighbourhoods are split into chunks of bounded size, and
a task processes one *tile*, made up of one or two chunks, at a time.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from ratecraft.llm.components import connected_components
from ratecraft.llm.frames import (
    store,
    hash_uniform,
    unique_column_name,
    with_group_totals,
)
from ratecraft.llm.jaccard_tiles import similar_pairs, spanning_edges
from ratecraft.llm.shingles import build_shingle_profiles
from ratecraft.operators.joins import salted_lookup_join
from ratecraft.session import shuffle_partitions
from ratecraft.sources.scratch import materialize, materialize_and_measure, release

CHUNK_SETS = 1024
CHUNK_SHINGLES = 2**20
# Fraction of a chunk used by scouts: sets replicated to every chunk of their neighbourhood.
SCOUT_LOAD = 1 / 32
EDGE_SCHEMA = "node bigint, other bigint"

# Bit flags for a set within a neighbourhood. Sets that share a flag need not be compared there.
UNINDEXED, CONNECTED = 1, 2
FLAG_VALUES = range(4)


@dataclass(frozen=True)
class JaccardJoin:
    """Materialized join candidates, used to compute similar pairs or their connected components.

    Documents are rows with an integer ``doc_id`` and a ``text``. A document's set holds its
    distinct shingles of ``width`` words, with A-Z lowercased. A shorter text is a single shingle,
    and a text that is null or has no words matches nothing. Rows with a null id are dropped,
    duplicate ids are deduplicated by keeping the maximum text, and other columns are ignored.
    """

    profiles: DataFrame
    copies: DataFrame
    members: DataFrame
    has_crowds: bool
    percent: int

    @classmethod
    def of(cls, docs: DataFrame, width: int = 5, percent: int = 80) -> "JaccardJoin":
        """Prepare the join for a minimum Jaccard similarity of ``percent`` / 100."""
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")
        profiles = build_shingle_profiles(docs, width, percent)
        keyed = profiles.select("doc_id", "set_key").dropna()
        keyed = with_group_totals(
            keyed, "set_key", "doc_id", class_id=(F.min, "doc_id")
        )
        duplicates = materialize(
            keyed.filter("doc_id != class_id").select("doc_id", "class_id")
        )

        # A set's load is the fraction of a chunk that it occupies, scaled to CHUNK_SHINGLES.
        fraction = greatest(col("n_shared") / CHUNK_SHINGLES, lit(1 / CHUNK_SETS))
        load = ceil(least(fraction, lit(1)) * CHUNK_SHINGLES).alias("load")
        sets = profiles.filter(col("group_key").isNotNull()).select(
            "doc_id", "group_key", load
        )
        unique_sets = sets.join(duplicates, "doc_id", "left_anti")
        anchored = store(
            salted_lookup_join(
                unique_sets, _find_anchors(profiles), "group_key", source=sets
            )
        )
        totals = {"sets": (F.sum, lit(1)), "total_load": (F.sum, "load")}
        with_totals = with_group_totals(anchored, "anchor", "doc_id", **totals).filter(
            "sets > 1"
        )
        members, metrics = materialize_and_measure(
            with_totals, load=F.max("total_load")
        )
        release(anchored)
        return cls(
            profiles,
            duplicates,
            members,
            (metrics["load"] or 0) > CHUNK_SHINGLES,
            percent,
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``class_id``, the minimum id with the same set."""
        return self._label(self.copies, "class_id")

    def pairs(self) -> DataFrame:
        """Return all similar pairs of classes as ``doc_a < doc_b``, with their ``similarity``."""
        tiles = _build_all_tiles(
            self.members.withColumn("flags", col("unindexed") * UNINDEXED)
        )
        schema = "doc_a bigint, doc_b bigint, similarity double"
        return self._compare(tiles, similar_pairs, schema).distinct()

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the minimum id in its
        connected component.

        Sets are first compared within their chunks. That connects most of a large cluster of near
        duplicates in linear time, and only the remaining sets are compared with all the others.
        """
        edges = self._compare(
            _build_diagonal_tiles(self.members), spanning_edges, EDGE_SCHEMA
        )
        if self.has_crowds:
            roots = connected_components(edges)
            multi_chunk_members = self.members.filter(
                col("total_load") > CHUNK_SHINGLES
            )
            tiles = _build_all_tiles(_flag_connected(multi_chunk_members, roots))
            edges = roots.union(self._compare(tiles, spanning_edges, EDGE_SCHEMA))
        roots = connected_components(edges).toDF("class_id", "component_id")
        duplicates = salted_lookup_join(self.copies, roots, "class_id", "left")
        duplicates = duplicates.select("doc_id", coalesce("component_id", "class_id"))
        return self._label(
            duplicates.union(roots).toDF("doc_id", "component_id"), "component_id"
        )

    def _label(self, labels: DataFrame, name: str) -> DataFrame:
        labelled = self.profiles.select("doc_id", "n_shingles").join(
            labels, "doc_id", "left"
        )
        return labelled.withColumn(name, coalesce(name, "doc_id"))

    def _compare(
        self,
        tiles: DataFrame,
        compare_fn: Callable[[pa.Table, int], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Replicate each set to one tile per chunk in ``partners`` and apply ``compare_fn``."""
        percent = self.percent
        sets = self.profiles.select(
            "doc_id", "n_shingles", "group_key", "prefix", "shared"
        )
        sets = sets.filter(col("group_key").isNotNull())
        joined = sets.join(
            tiles.select("doc_id", "anchor", "chunk", "partners"), "doc_id"
        )
        exploded = joined.withColumn("partner", explode("partners")).drop("partners")
        chunk_pair = {
            "low": least("chunk", "partner"),
            "high": greatest("chunk", "partner"),
        }
        tile_key = ["anchor", *chunk_pair]
        num_partitions = shuffle_partitions(sets.sparkSession)
        tiled = exploded.withColumns(chunk_pair).repartition(num_partitions, *tile_key)
        return tiled.groupBy(tile_key).applyInArrow(
            lambda tile: compare_fn(tile, percent), schema
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one unchanged row, with the minimum ``doc_id``, per component of similar documents."""
    components = JaccardJoin.of(docs, width, percent).components()
    canonical = docs.join(
        components.filter("doc_id = component_id"), "doc_id", "left_semi"
    )
    rank_col = unique_column_name(docs, "place")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    return (
        canonical.withColumn(rank_col, row_number)
        .filter(col(rank_col) == 1)
        .select(docs["*"])
    )


def _find_anchors(profiles: DataFrame) -> DataFrame:
    """Return each group's anchors, flagging those matched only through ``unindexed`` shingles.

    A shingle's anchor is the group with the longest indexed prefix containing it. Many shingles
    share an anchor, so each group has few. Anchor label collisions only merge neighbourhoods.
    """
    groups = profiles.filter(col("group_key").isNotNull())
    groups = groups.select("group_key", "indexed", "prefix").distinct()
    indexed_length = least("indexed", lit(2**22))
    label = shiftleft(indexed_length, 40) + shiftrightunsigned("group_key", 24)
    postings = groups.select(
        "*", posexplode("prefix").alias("place", "shingle")
    ).select(
        "group_key",
        "shingle",
        when(col("place") < col("indexed"), label).alias("label"),
    )
    anchored = with_group_totals(
        postings, "shingle", "group_key", anchor=(F.max, "label")
    )
    grouped = anchored.filter(col("anchor").isNotNull()).groupBy("group_key", "anchor")
    return grouped.agg(F.max("label").isNull().cast("int").alias("unindexed"))


def _chunk_count(load: Column | str) -> Column:
    return ceil(coalesce(load, lit(0)) / CHUNK_SHINGLES)


def _build_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Assign each set to one chunk, replicating a small sample to all chunks to connect them."""
    num_chunks = _chunk_count("total_load")
    is_replicated = hash_uniform("doc_id", "anchor") * num_chunks < SCOUT_LOAD
    hashed_chunk = array(pmod(xxhash64("doc_id"), num_chunks))
    chunks = when(is_replicated, sequence(lit(0), num_chunks - 1)).otherwise(
        hashed_chunk
    )
    return members.withColumn("chunk", explode(chunks)).withColumn(
        "partners", array("chunk")
    )


def _build_all_tiles(members: DataFrame) -> DataFrame:
    """Chunk sets by ``flags`` and pair each chunk with every chunk that shares no flag with it."""
    flags, stride = col("flags"), len(FLAG_VALUES)
    load_aggs = {
        f"load_{n}": (F.sum, when(flags == n, col("load"))) for n in FLAG_VALUES
    }
    with_loads = with_group_totals(members, "anchor", "doc_id", **load_aggs)
    counts = [_chunk_count(load) for load in load_aggs]
    partners = (
        when(
            (flags.bitwiseAND(value) == 0) & (count > 0),
            sequence(lit(value), count * stride - 1, lit(stride)),
        )
        for value, count in zip(FLAG_VALUES, counts)
    )
    return with_loads.withColumns(
        {
            "chunk": pmod(xxhash64("doc_id"), get(array(*counts), flags)) * stride
            + flags,
            "partners": flatten(array_compact(array(*partners))),
        }
    )


def _flag_connected(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``flags``, marking the largest component of each neighbourhood as connected."""
    with_roots = members.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    with_roots = materialize(with_roots.withColumn("root", coalesce("root", "doc_id")))
    sizes = with_roots.groupBy("anchor", "root").count()
    largest = sizes.groupBy("anchor").agg(
        F.max(struct("count", "root"))["root"].alias("largest")
    )
    is_connected = (col("root") == col("largest")).cast("int")
    flags = col("unindexed") * UNINDEXED + is_connected * CONNECTED
    return materialize(
        salted_lookup_join(with_roots, largest, "anchor").withColumn("flags", flags)
    )
