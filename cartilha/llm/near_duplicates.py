"""Near-duplicate detection and deduplication using a Jaccard similarity join on word shingles.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates add no comparisons.
2. Nodes that match on a MinHash band share an LSH *bucket* and become candidate pairs.
3. Each bucket is split into tiles, where unlikely candidates are pruned (see `tiles`).
4. Each node is assigned a home *block*, usually the same as its near duplicates. Its shingles are sent
   once to each block holding one of its remaining candidates, where exact similarity is verified.
5. Tasks emit only each node's link count and an edge to its local component root.

No sizes are capped. A cluster of n distinct near duplicates takes O(n^2) comparisons, which counting
its links requires, but the work is distributed across tiles of bounded size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    array_max,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from cartilha.llm.arrays import (
    to_list_array,
    as_numpy,
    run_offsets,
    sorted_distinct,
    rebatch_by_group,
)
from cartilha.llm.components import find_connected_components, find_local_components
from cartilha.llm.frames import broadcast_if_small, with_text_columns
from cartilha.llm.shingles import (
    SHINGLE_WORDS,
    compute_minhash_signatures,
    compute_shingle_sets,
)
from cartilha.llm.tiles import BOTH, LEFT, RIGHT, ShingleBitsets, BayesianPruner
from cartilha.operators.joins import join_null_safe
from cartilha.operators.skew import MAX_BROADCAST_ROWS, join_lookup
from cartilha.runtime import choose_num_partitions, materialize_as_parquet


@dataclass(frozen=True)
class JaccardJoin:
    """Settings and per-batch operations for the Jaccard similarity join.

    With the defaults, LSH misses a pair exactly at the threshold with probability 3e-6, and pruning
    has a similar false negative rate. Both fall quickly above the threshold, and pairs below it are
    never reported. A bucket partition or block holds about `part_nodes` nodes, and a block about
    `block_shingles` shingles. Narrow lookup tables are counted first, and use a shuffle join
    instead of a broadcast if they exceed `max_broadcast_rows` rows.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 32
    band_hashes: int = 5
    tolerance: float = 1e-6
    part_nodes: int = 1024
    block_shingles: int = 500_000
    max_broadcast_rows: int = MAX_BROADCAST_ROWS

    @property
    def pruning(self) -> BayesianPruner:
        return BayesianPruner(
            self.threshold, self.tolerance, self.bands * self.band_hashes
        )

    def sketch(self, texts: pa.Array) -> list[list]:
        """Return the fingerprint, size, MinHash signature and raw bytes of each text's shingle set."""
        shingle_sets = compute_shingle_sets(texts, self.shingle_words)
        serialized = [shingles.tobytes() for shingles in shingle_sets]
        signatures = [
            row.tobytes()
            for row in compute_minhash_signatures(
                shingle_sets, self.bands * self.band_hashes
            )
        ]
        return [
            list(map(xxhash.xxh3_128_digest, serialized)),
            list(map(len, shingle_sets)),
            signatures,
            serialized,
        ]

    def prune(self, tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Prune candidate pairs and yield each remaining node with its candidates' home blocks."""
        block_ids, block_indices = np.unique(
            as_numpy(tiles["home"]), return_inverse=True
        )
        row_block_keys = [np.zeros(0, np.int64)]
        for left, right in self.pruning.survivors(tiles):
            rows = np.append(left, right).astype(np.int64)
            paired_rows = np.append(right, left)
            row_block_keys.append(
                sorted_distinct(rows * len(block_ids) + block_indices[paired_rows])
            )
        rows, blocks = np.divmod(
            sorted_distinct(np.concatenate(row_block_keys)), len(block_ids)
        )
        offsets = run_offsets(rows)
        nodes = tiles["node"].take(rows[offsets[:-1]])
        yield pa.record_batch(
            {"node": nodes, "blocks": to_list_array(block_ids[blocks], offsets)}
        )

    def verify(self, tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Check exact similarity and yield each matched node's linked document count and root per tile."""
        copies = as_numpy(tiles["copies"])
        offsets = run_offsets(as_numpy(tiles["tile"])).tolist()
        link_counts = np.zeros(len(tiles), np.int64)
        roots = np.arange(len(tiles))
        pruner = self.pruning
        for start, end in pairwise(offsets):
            left, right = map(
                np.concatenate, zip(*pruner.survivors(tiles[start:end]), strict=True)
            )
            is_match = (
                ShingleBitsets(tiles["shingles"][start:end]).jaccard(left, right)
                >= self.threshold
            )
            left, right = left[is_match], right[is_match]
            np.add.at(
                link_counts,
                start + np.append(left, right),
                copies[start + np.append(right, left)],
            )
            roots[start:end] = start + find_local_components(end - start, left, right)
        result = pa.record_batch(
            {
                "node": tiles["node"],
                "links": link_counts,
                "root": tiles["node"].take(roots),
            }
        )
        yield result.filter(link_counts > 0)


def find_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `class_id`, `n_links` and `class_size` for each row.

    Two rows are linked if the Jaccard similarity of their lowercase word shingles meets the
    threshold. `n_links` counts the other rows linked to a row, including exact duplicates and
    repeated rows. A cluster is a connected component of these links, and `class_id` is its smallest
    non-null `doc_id`. A text shorter than one shingle matches only texts with the same words.
    Null texts and texts with no words never match.
    """
    fingerprints, cluster_lookup = _cluster_fingerprints(docs, join)
    fingerprints = fingerprints.select("doc_id", "fingerprint")
    return join_lookup(
        fingerprints, cluster_lookup, ["fingerprint"], join.max_broadcast_rows
    ).select(
        "doc_id",
        coalesce("keeper.doc_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep one row per `find_near_duplicates` cluster, choosing the smallest id and preserving all columns."""
    fingerprints, cluster_lookup = _cluster_fingerprints(docs, join)
    fingerprints = fingerprints.select("fingerprint", "row")
    clustered = join_lookup(
        fingerprints, cluster_lookup, ["fingerprint"], join.max_broadcast_rows
    )
    keep_flags = (
        clustered.filter(col("keeper").isNotNull())
        .groupBy(col("row.digest").alias("digest"))
        .agg(bool_or(col("row.digest") == col("keeper.digest")).alias("stays"))
    )
    rows = docs.select(struct("*").alias("doc"), _row_digest().alias("digest"))
    flagged = join_lookup(rows, keep_flags, ["digest"], join.max_broadcast_rows)
    canonical_docs = (
        flagged.filter("stays").groupBy("digest").agg(any_value("doc").alias("doc"))
    )
    return (
        flagged.filter(col("stays").isNull())
        .select("doc.*")
        .unionByName(canonical_docs.select("doc.*"))
    )


def _row_digest() -> Column:
    """Build a row key from hashes of `doc_id` and `text`, since ids may be null or duplicated."""
    return struct(xxhash64("doc_id").alias("of_id"), xxhash64("text").alias("of_text"))


def _cluster_fingerprints(
    docs: DataFrame, join: JaccardJoin
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and the link count and cluster of each fingerprint with duplicates."""
    row_key = struct(
        col("doc_id").isNull().alias("nameless"),
        "doc_id",
        _row_digest().alias("digest"),
    )
    texts = docs.select("doc_id", "text", row_key.alias("row"))
    schema = "fingerprint binary, size long, signature binary"
    sketches = materialize_as_parquet(
        with_text_columns(texts, lambda texts: join.sketch(texts)[:3], schema).drop(
            "text"
        )
    )
    sketch_aggs = [any_value(name).alias(name) for name in ("size", "signature")]
    nodes = materialize_as_parquet(
        sketches.filter(col("size") > 0)
        .groupBy("fingerprint")
        .agg(count("*").alias("copies"), F.min("row").alias("row"), *sketch_aggs)
        .withColumn("node", monotonically_increasing_id())
    )

    num_partitions = choose_num_partitions(docs)
    candidates = _find_candidates(nodes, join)
    edges = _verify_candidates(
        texts, _prune_candidates(candidates, join, num_partitions), join, num_partitions
    )
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    clustered_nodes = materialize_as_parquet(
        nodes.select("node", "fingerprint", "copies", "row")
        .join(link_counts, "node", "left")
        .withColumn("n_links", col("copies") - 1 + coalesce("links", lit(0)))
        .filter(col("n_links") > 0)
        .join(
            find_connected_components(
                edges.select("node", "root"), join.max_broadcast_rows
            ),
            "node",
            "left",
        )
        .withColumn("root", coalesce("root", "node"))
    )
    clusters = clustered_nodes.groupBy("root").agg(
        F.min("row").alias("keeper"), F.sum("copies").alias("class_size")
    )
    return sketches, join_lookup(
        clustered_nodes, clusters, ["root"], join.max_broadcast_rows
    ).select("fingerprint", "n_links", "keeper", "class_size")


def _find_candidates(nodes: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return nodes that share an LSH bucket, with their shared `buckets` and a `home` block in the largest."""
    band_bytes = 2 * join.band_hashes
    bands = [
        xxhash64(lit(i), substring("signature", i * band_bytes + 1, band_bytes))
        for i in range(join.bands)
    ]
    entries = nodes.select("node", "size", explode(array(*bands)).alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").agg(
        count("*").alias("nodes"), F.sum("size").alias("shingles")
    )
    bucket_sizes = bucket_sizes.filter(col("nodes") > 1)
    node_buckets = (
        join_lookup(
            entries.drop("size"), bucket_sizes, ["bucket"], join.max_broadcast_rows
        )
        .filter(col("nodes").isNotNull())
        .groupBy("node")
        .agg(collect_list(struct("nodes", "bucket", "shingles")).alias("buckets"))
    )
    largest = array_max("buckets")
    num_blocks = ceil(
        greatest(
            largest["nodes"] / join.part_nodes,
            largest["shingles"] / join.block_shingles,
        )
    )
    block_id = xxhash64(largest["bucket"], pmod(xxhash64("fingerprint"), num_blocks))
    return materialize_as_parquet(
        nodes.join(node_buckets, "node").withColumn("home", block_id)
    )


def _prune_candidates(
    candidates: DataFrame, join: JaccardJoin, num_partitions: int
) -> DataFrame:
    """Return the nodes that pass pruning, with the `blocks` to verify each one against."""
    num_parts = ceil(col("nodes") / join.part_nodes)
    own_part = pmod(xxhash64("fingerprint"), num_parts)
    other_part = explode(sequence(lit(0), num_parts - 1))
    payload_cols = ("node", "home", "signature")
    entries = candidates.select(*payload_cols, "fingerprint", inline("buckets"))
    entries = entries.select(
        *payload_cols, "bucket", own_part.alias("own"), other_part.alias("other")
    )
    remaining = _compare_in_tiles(
        entries,
        payload_cols,
        join.prune,
        "node long, blocks array<long>",
        num_partitions,
    )
    targets = remaining.groupBy("node").agg(
        array_distinct(flatten(collect_set("blocks"))).alias("blocks")
    )
    return materialize_as_parquet(
        candidates.select("node", "fingerprint", "copies", "row", "home").join(
            targets, "node"
        )
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, join: JaccardJoin, num_partitions: int
) -> DataFrame:
    """Verify the remaining candidates using exact Jaccard similarity.

    Shingles are recomputed from one text per node, which is cheaper than storing them all.
    """
    digests = broadcast_if_small(
        candidates.select(col("row.digest").alias("digest")), join.max_broadcast_rows
    )
    candidate_texts = texts.select("text", col("row.digest").alias("digest")).join(
        digests, "digest", "semi"
    )
    schema = "fingerprint binary, size long, signature binary, shingles binary"
    sketches = with_text_columns(candidate_texts.distinct(), join.sketch, schema)
    # A regular join would push a null filter on fingerprint down to the scan, shingling every text again.
    sketches = join_null_safe(sketches, candidates, ["fingerprint"], "inner")
    payload_cols = ("node", "copies", "signature", "shingles")
    tile_cols = (
        lit(0).alias("bucket"),
        col("home").alias("own"),
        explode("blocks").alias("other"),
    )
    return materialize_as_parquet(
        _compare_in_tiles(
            sketches.select(*payload_cols, *tile_cols),
            payload_cols,
            join.verify,
            "node long, links long, root long",
            num_partitions,
        )
    )


def _compare_in_tiles(
    entries: DataFrame,
    payload_cols: tuple[str, ...],
    compare: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
    num_partitions: int,
) -> DataFrame:
    """Partition rows into tiles keyed by `bucket` and the unordered (`own`, `other`) pair, then apply `compare`."""
    own_part = col("own")
    other_part = col("other")
    tile_id = xxhash64(
        "bucket", least(own_part, other_part), greatest(own_part, other_part)
    )
    side = (
        when(own_part == other_part, BOTH)
        .when(own_part < other_part, LEFT)
        .otherwise(RIGHT)
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_group(batches, "tile"):
            yield from compare(tiles)

    tiled = entries.select(
        *payload_cols, tile_id.alias("tile"), side.alias("side")
    ).repartition(num_partitions, "tile")
    return tiled.sortWithinPartitions("tile", "side").mapInArrow(
        compare_partition, schema
    )
