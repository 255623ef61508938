"""Near-duplicate detection: cluster documents transitively by the weighted similarity of their word shingles.

1. Compute a DartMinHash signature for each document and split it into LSH bands. Documents that match in a band
   share a bucket. Documents with identical shingles are collapsed to one representative.
2. Compare every member of a bucket with the bucket's pivot. This resolves groups of duplicates in linear time.
3. If a pivot's buckets still contain multiple clusters, compare every member outside the largest cluster with
   all other members. No edge within a bucket is lost, and bucket sizes are not capped.
4. Step 3 would be quadratic for a group with many clusters, such as pages generated from one template. Members
   of such groups are first rebucketed by their rarest shingles (prefix filtering), which is also lossless.

Comparisons are exact and use the shingles themselves. They run in tiles of bounded size, and each tile emits only
the edges that merge two clusters, never all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloakfeed.llm.arrays import (
    as_list,
    mix64,
    sizes_to_offsets,
    run_bounds,
    split_words,
    expand_counts,
)
from cloakfeed.llm.corpus import (
    document_key,
    unique_column_names,
    materialize_table,
    text_or_empty,
)
from cloakfeed.llm.dart_minhash import WeightedSets, compute_signatures
from cloakfeed.llm.tasks import map_groups, with_computed_columns
from cloakfeed.operators.components import find_component_roots
from cloakfeed.operators.skew import salted_join, with_group_stats
from cloakfeed.session import materialize

# A document takes one slot in a tile, plus one for each full chunk of this many shingles.
_SHINGLES_PER_CHUNK = 1024
_TEXT_BYTES_PER_BATCH = 2 << 20
_ROUNDING_TOLERANCE = 1e-12
_LONG_SUM_TOLERANCE = 1e-6
# Above this many probe slices, counting a group's shingles is cheaper than replicating its texts to every tile.
_LARGE_GROUP_SLICES = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    A shingle is ``shingle_words`` consecutive lowercased words; a shorter text is a single shingle. Its weight is
    ``1 + ln(count)``, so a repeated phrase cannot dominate. Two texts match if their weighted Jaccard similarity
    is at least ``threshold``. With the defaults, the LSH false negative rate is 1 in 17,000 at the threshold and
    1 in 4 million at 0.85. ``tile_places`` is the number of slots per tile and only limits task size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    tile_places: int = 256

    def shingles(self, texts: pa.Array) -> WeightedSets:
        """Return the sorted shingle hashes of each text, with their weights. Sets are never empty."""
        words = split_words(pc.utf8_lower(texts))
        width = self.shingle_words
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_list(words.vocabulary.cast(pa.binary()))),
            np.uint64,
        )
        padded = np.zeros(len(words.codes) + width * len(texts), np.uint64)
        padded[np.arange(len(words.codes)) + width * words.rows] = hashes[words.codes]

        counts = np.maximum(words.counts - width + 1, 1)
        rows, positions = expand_counts(counts)
        starts = sizes_to_offsets(words.counts + width)[rows] + positions
        shingles = np.zeros(len(starts), np.uint64)
        for offset in range(width):
            shingles = mix64(shingles ^ padded[starts + offset])
        for start, stop in pairwise(sizes_to_offsets(counts).tolist()):
            shingles[start:stop].sort()
        bounds = run_bounds(rows, shingles)
        sizes = np.bincount(rows[bounds[:-1]], minlength=len(texts))
        return WeightedSets(
            shingles[bounds[:-1]], 1 + np.log(np.diff(bounds)), sizes_to_offsets(sizes)
        )

    def sign(self, texts: pa.Array) -> dict:
        """Compute each text's LSH buckets, weighted shingle digest and tile slot count (``places``)."""
        sets = self.shingles(texts)
        banded = compute_signatures(sets, self.bands * self.band_rows).reshape(
            len(texts), self.bands, self.band_rows
        )
        buckets = mix64(
            np.tile(np.arange(self.bands, dtype=np.uint64), (len(texts), 1))
        )
        for row in range(self.band_rows):
            buckets = mix64(buckets ^ banded[:, :, row])
        entries = np.column_stack((sets.elements, sets.weights.view(np.uint64)))
        return {
            "buckets": pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * self.bands, buckets.ravel().view(np.int64)
            ),
            "digest": [
                xxhash.xxh3_128_digest(entries[start:stop])
                for start, stop in pairwise(sets.offsets)
            ],
            "places": 1 + np.diff(sets.offsets) // _SHINGLES_PER_CHUNK,
        }

    def shares(self, texts: pa.Array) -> dict:
        """Return each text's ``shingles``, each with its ``share`` of the text's total weight."""
        sets = self.shingles(texts)
        norms = np.repeat(
            np.add.reduceat(sets.weights, sets.offsets[:-1]), np.diff(sets.offsets)
        )
        entries = pa.StructArray.from_arrays(
            [sets.elements.view(np.int64), sets.weights / norms], ["shingle", "share"]
        )
        return {"shingles": pa.ListArray.from_arrays(sets.offsets, entries)}

    def link(self, tiles: pa.RecordBatch) -> dict:
        """Return the edges that merge clusters within each tile."""
        sets = self.shingles(tiles["text"])
        labels = tiles["class"].to_numpy().copy()
        asks, answers = (
            tiles[side].to_numpy(zero_copy_only=False) for side in ("asks", "answers")
        )
        edges = [
            edge
            for start, stop in pairwise(run_bounds(tiles["tile"].to_numpy()))
            for edge in self._join(
                sets.part(start, stop),
                labels[start:stop],
                asks[start:stop],
                answers[start:stop],
            )
        ]
        return {
            "high": [max(edge) for edge in edges],
            "low": [min(edge) for edge in edges],
        }

    def _join(
        self,
        sets: WeightedSets,
        labels: np.ndarray,
        asks: np.ndarray,
        answers: np.ndarray,
    ) -> Iterator[tuple]:
        shingles, codes = np.unique(sets.elements, return_inverse=True)
        norms = np.add.reduceat(sets.weights, sets.offsets[:-1])
        probe_weights = np.zeros(len(shingles))
        sizes = np.diff(sets.offsets)
        targets = np.flatnonzero(answers)
        target_mask = np.repeat(answers, sizes)
        target_codes = codes[target_mask]
        target_weights = sets.weights[target_mask]
        target_starts = sizes_to_offsets(sizes[targets])[:-1]
        for probe in np.flatnonzero(asks):
            in_other_cluster = labels[targets] != labels[probe]
            if not in_other_cluster.any():
                continue
            probe_span = slice(sets.offsets[probe], sets.offsets[probe + 1])
            probe_weights[codes[probe_span]] = sets.weights[probe_span]
            overlap = np.add.reduceat(
                np.minimum(probe_weights[target_codes], target_weights), target_starts
            )
            probe_weights[codes[probe_span]] = 0
            is_similar = (
                overlap / (norms[probe] + norms[targets] - overlap)
                >= self.threshold - _ROUNDING_TOLERANCE
            )
            for matched_label in set(
                labels[targets[in_other_cluster & is_similar]].tolist()
            ):
                yield int(labels[probe]), matched_label
                labels[labels == matched_label] = labels[probe]


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each row of ``docs``.

    ``class_id`` is the smallest ``doc_id`` in the cluster, and that row is kept; if the row is duplicated, only
    one copy is. A document with no near duplicates forms a singleton cluster. All texts without words, including
    nulls, share one cluster.
    """
    return _build_clusters(docs, config).drop("key")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` marks as kept, with only their original columns."""
    (key_col,) = unique_column_names(docs, "key")
    kept_keys = (
        _build_clusters(docs, config).filter("kept").select(F.col("key").alias(key_col))
    )
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(kept_keys, key_col, "left_semi")
        .drop(key_col)
    )


def _build_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select(
        "doc_id", document_key().alias("key"), text_or_empty().alias("text")
    )
    signatures = with_computed_columns(
        texts,
        config.sign,
        "buckets array<long>, digest binary, places long",
        F.col("text"),
    )
    signatures = materialize_table(
        signatures.drop("text").withColumn("row", F.monotonically_increasing_id()),
        "signatures",
    )

    memberships = materialize(_group_by_pivot(_band_buckets(signatures)))
    candidate_keys = signatures.select(F.col("row").alias("node"), "key").join(
        memberships.select("node").distinct(), "node"
    )
    candidates = materialize_table(
        texts.join(candidate_keys, "key")
        .select("node", "text")
        .dropDuplicates(["node"]),
        "candidates",
    )
    pivot_roots = find_component_roots(
        _find_similar_pairs(_plan_pivot_comparisons(memberships), candidates, config)
    )
    non_pivots = memberships.filter(
        F.col("has_company") & (F.col("node") != F.col("group"))
    )
    comparisons = _split_large_groups(
        materialize(_plan_cross_cluster_comparisons(non_pivots, pivot_roots)),
        pivot_roots,
        candidates,
        config,
    )
    cross_cluster_roots = find_component_roots(
        _find_similar_pairs(comparisons, candidates, config)
    )

    rows = signatures.select("doc_id", "key", "row", "digest")
    digest_clusters = with_group_stats(
        rows, ["digest"], ["row"], F.min("row").alias("class")
    ).drop("digest")
    roots = (
        _relabel_with_roots(pivot_roots.toDF("row", "class"), cross_cluster_roots)
        .select("row", "class")
        .union(cross_cluster_roots)
    )
    clustered = materialize(_relabel_with_roots(materialize(digest_clusters), roots))
    representative = F.min(F.struct("key", "row", "doc_id")).alias("keeper")
    cluster_size = F.count("*").alias("class_size")
    return with_group_stats(
        clustered, ["class"], ["row"], representative, cluster_size
    ).select(
        "doc_id",
        F.col("keeper.doc_id").alias("class_id"),
        "class_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
        "key",
    )


def _relabel_with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = salted_join(df, roots.toDF("class", "root"), "class", ["row"], "left")
    return joined.withColumn("class", F.coalesce("root", "class")).drop("root")


def _band_buckets(signatures: DataFrame) -> DataFrame:
    """Deduplicate to one ``node`` per shingle set and emit its ``bucket`` for each LSH band."""
    nodes = signatures.groupBy("digest").agg(
        F.min("row").alias("node"),
        F.first("places").alias("places"),
        F.first("buckets").alias("buckets"),
    )
    return nodes.select("node", "places", F.explode("buckets").alias("bucket"))


def _rare_shingle_buckets(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each ``node`` a ``bucket`` for every shingle that could be the rarest it shares with a near duplicate.

    This is prefix filtering (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007). The overlap of two
    matching texts is at least ``threshold`` of either text's weight, so their rarest common shingle plus all more
    frequent shingles must reach that fraction in both. A text with too many unique shingles gets no bucket.
    """
    schema = "shingles array<struct<shingle: long, share: double>>"
    weighted = with_computed_columns(members, config.shares, schema, F.col("text"))
    entries = weighted.select("node", "places", F.inline("shingles"))
    shared = with_group_stats(
        entries,
        ["shingle"],
        ["node"],
        F.count("*").alias("texts"),
        having=F.col("texts") > 1,
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("texts"), "shingle")
    cumulative = shared.withColumn("reach", F.sum("share").over(frequency_window))
    rare_shingles = cumulative.filter(
        F.col("reach") >= config.threshold - _LONG_SUM_TOLERANCE
    )
    return rare_shingles.select("node", "places", F.col("shingle").alias("bucket"))


def _group_by_pivot(buckets: DataFrame) -> DataFrame:
    """Merge buckets with the same pivot into one ``group``. Near duplicates share many buckets but few groups.

    ``has_company`` is true if the node is in one of the group's buckets with more than two members, so comparing
    it with the pivot alone may not be enough.
    """
    shared_buckets = with_group_stats(
        buckets,
        ["bucket"],
        ["node"],
        F.count("*").alias("members"),
        F.min("node").alias("group"),
        having=F.col("members") > 1,
    )
    return shared_buckets.groupBy("group", "node", "places").agg(
        (F.max("members") > 2).alias("has_company")
    )


def _plan_pivot_comparisons(memberships: DataFrame) -> DataFrame:
    """Start each node in its own cluster and mark only the pivots as probes (``asks``)."""
    return memberships.withColumns(
        {"class": F.col("node"), "asks": F.col("node") == F.col("group")}
    )


def _plan_cross_cluster_comparisons(
    memberships: DataFrame, roots: DataFrame
) -> DataFrame:
    """Select groups with multiple clusters and mark nodes outside the largest cluster as probes (``asks``)."""
    clustered = memberships.join(roots.toDF("node", "root"), "node", "left").select(
        "group", "node", "places", F.coalesce("root", "node").alias("class")
    )
    multi_cluster_groups = (
        clustered.groupBy("group", "class")
        .count()
        .groupBy("group")
        .agg(
            F.count("*").alias("classes"),
            F.max(F.struct("count", "class"))["class"].alias("largest"),
        )
        .filter(F.col("classes") > 1)
    )
    comparisons = salted_join(clustered, multi_cluster_groups, "group", ["node"])
    return comparisons.select(
        *clustered.columns, (F.col("class") != F.col("largest")).alias("asks")
    )


def _split_large_groups(
    comparisons: DataFrame,
    roots: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Replace groups that have too many probes with groups of nodes that share a rare shingle."""
    probe_sizes = (
        comparisons.filter("asks").groupBy("group").agg(F.sum("places").alias("crowd"))
    )
    large_groups = probe_sizes.filter(
        F.col("crowd") > _LARGE_GROUP_SLICES * config.tile_places
    )
    if large_groups.isEmpty():
        return comparisons
    flagged = materialize(
        salted_join(comparisons, large_groups, "group", ["node"], "left")
    )
    members = (
        flagged.filter(F.col("crowd").isNotNull())
        .select("node", "places")
        .distinct()
        .join(candidates, "node")
    )
    memberships = materialize(
        _group_by_pivot(materialize(_rare_shingle_buckets(members, config)))
    )
    return materialize(
        flagged.filter(F.col("crowd").isNull())
        .drop("crowd")
        .unionByName(_plan_cross_cluster_comparisons(memberships, roots))
    )


def _find_similar_pairs(
    comparisons: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each probe (``asks``) with all other members of its group.

    A small group fits in one tile. A large group is split into probe slices followed by non-probe slices, and
    each probe slice forms a tile with itself and with every later slice.
    """
    is_probe = F.col("asks")
    tile_capacity = config.tile_places

    def count_slices(slots: Column, small_group_default: int) -> Column:
        return F.when(
            F.sum("places") > tile_capacity, F.ceil(F.sum(slots) / tile_capacity)
        ).otherwise(small_group_default)

    with_slice_counts = with_group_stats(
        comparisons,
        ["group"],
        ["node"],
        count_slices(F.when(is_probe, F.col("places")).otherwise(0), 1).alias("asking"),
        count_slices(F.when(is_probe, 0).otherwise(F.col("places")), 0).alias("silent"),
    )
    node_hash = F.xxhash64("node", "group")
    probe_slices = F.col("asking")
    non_probe_slices = F.col("silent")
    assigned_slice = F.when(
        is_probe | (non_probe_slices == 0), F.pmod(node_hash, probe_slices)
    ).otherwise(probe_slices + F.pmod(node_hash, non_probe_slices))
    partner_ids = F.sequence(
        F.lit(0).cast("long"),
        F.when(is_probe, probe_slices + non_probe_slices).otherwise(probe_slices) - 1,
    )
    slice_id = F.col("slice")
    partner_id = F.col("partner")
    tiles = with_slice_counts.select(
        "*", assigned_slice.alias("slice"), F.explode(partner_ids).alias("partner")
    ).select(
        F.xxhash64(
            "group", F.least(slice_id, partner_id), F.greatest(slice_id, partner_id)
        ).alias("tile"),
        "node",
        "class",
        (is_probe & (slice_id <= partner_id)).alias("asks"),
        (slice_id >= partner_id).alias("answers"),
    )
    tiles_with_text = salted_join(materialize(tiles), candidates, "node", ["tile"])
    return map_groups(
        tiles_with_text,
        "tile",
        "text",
        _TEXT_BYTES_PER_BATCH,
        config.link,
        "high long, low long",
    )
