"""Near-duplicate clustering with MinHash LSH, odd-sketch filtering and exact Jaccard verification.

Identical texts are sketched once. Texts that share a band key form a bucket, and each bucket is
split into blocks of bounded size. A *tile* is one block or a pair of blocks compared within a single
task, so candidate pairs are never materialized as rows. The first pass compares within blocks. This
resolves every single-block bucket and merges most of any large cluster, because each band splits it
differently. The second pass compares across the blocks of oversized buckets, skipping pairs within
the bucket's largest component. Buckets are never truncated: any two texts that share one are
compared, unless they are already known to be connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom.llm.arrays import (
    to_byte_buffer,
    to_list_array,
    from_bytes,
    offsets_to_row_indices,
)
from giftloom.llm.documents import deduplicate_by_key
from giftloom.llm.odd_sketches import Sketcher, estimate_similarity
from giftloom.llm.tasks import (
    Columns,
    iter_groups,
    map_groups,
    sanitize_text,
    make_text_udf,
)
from giftloom.operators.components import connected_components
from giftloom.operators.skew import join_skewed
from giftloom.sources.workspace import materialize, release

# Target number of texts per block. A long text counts once per thousand shingles.
BLOCK_WEIGHT = 512
_SHINGLES_PER_WEIGHT = 1000

DEFAULT_SKETCHER = Sketcher()


def mark_near_duplicates(
    docs: DataFrame,
    sketcher: Sketcher = DEFAULT_SKETCHER,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component of similar texts, and
    ``kept`` is true if that is the row's own id. Null or blank texts have no shingles and match
    nothing. A null id is kept only if its component has no other id. Duplicate rows all get the
    same result.
    """
    clustered = _cluster_documents(docs, sketcher, block_weight)
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    sketcher: Sketcher = DEFAULT_SKETCHER,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return the full rows that :func:`mark_near_duplicates` keeps, one per component."""
    representatives = _cluster_documents(docs, sketcher, block_weight).filter(
        "kept AND node = kept_node"
    )
    dedup_key = F.struct("doc_id", _node_id())
    return deduplicate_by_key(
        docs, dedup_key, materialize(representatives.select(F.struct("doc_id", "node")))
    )


def _node_id() -> Column:
    """Return a text's graph node id: the first 128 bits of its SHA-256."""
    return F.unhex(
        F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32)
    ).alias("node")


def _component_id() -> Column:
    """Return the component id, falling back to the node id for texts with no edges."""
    return F.coalesce("component", "node")


def _cluster_documents(
    docs: DataFrame, sketcher: Sketcher, block_weight: int
) -> DataFrame:
    def compute_sketches(texts: pa.Array) -> Columns:
        shingle_counts, band_keys, sketches = sketcher.sketch(texts)
        row_offsets = np.arange(len(texts) + 1)
        bitmaps = from_bytes(sketches, row_offsets * sketches[0].nbytes, pa.binary())
        return (
            shingle_counts,
            to_list_array(
                band_keys.view(np.int64).ravel(), row_offsets * band_keys.shape[1]
            ),
            bitmaps,
        )

    schema = "n_shingles long, buckets array<long>, sketch binary"
    sketch_col = make_text_udf(docs.sparkSession, compute_sketches, schema)(
        "text"
    ).alias("sketched")
    text_counts = (
        docs.select(_node_id(), sanitize_text("text").alias("text"))
        .groupBy("node", "text")
        .count()
    )
    texts = materialize(
        text_counts.select("*", sketch_col).select(*text_counts.columns, "sketched.*")
    )
    components = _find_text_components(texts, sketcher, block_weight)

    labelled_nodes = texts.select("node", "n_shingles").join(components, "node", "left")
    labelled_docs = materialize(
        join_skewed(
            docs.select("doc_id", _node_id()),
            labelled_nodes,
            ["node"],
            key_counts=texts,
        ).withColumn("component", _component_id())
    )
    release(texts)
    first_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "node"))
    representatives = materialize(
        labelled_docs.filter("n_shingles > 0")
        .groupBy("component")
        .agg(first_doc.alias("first"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    return join_skewed(
        labelled_docs, representatives, ["component"], "left"
    ).withColumns(
        {
            "component_id": F.coalesce("first.doc_id", "doc_id"),
            "kept": F.col("doc_id").eqNullSafe(F.coalesce("first.doc_id", "doc_id")),
            "kept_node": F.coalesce("first.node", "node"),
        }
    )


def _find_text_components(
    texts: DataFrame, sketcher: Sketcher, block_weight: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one edge."""
    weight = F.least(
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_WEIGHT), F.lit(block_weight)
    )
    band_entries = texts.filter("n_shingles > 0").select(
        "node", weight.alias("weight"), F.posexplode("buckets").alias("band", "bucket")
    )
    buckets = materialize(
        band_entries.groupBy("bucket")
        .agg(
            F.count("*").alias("count"),
            F.ceil(F.sum("weight") / block_weight).alias("blocks"),
        )
        .filter("count > 1")
    )
    members = materialize(
        join_skewed(band_entries, buckets, ["bucket"], key_counts=buckets)
    )

    block = _assign_block("blocks")
    intra_block_members = members.withColumns(
        {"block": block, "against": F.array(block), "component": F.col("node")}
    )
    edges = _find_similarity_edges(intra_block_members, texts, sketcher)
    components = materialize(connected_components(edges))
    multi_block_members = members.filter("blocks > 1")
    if multi_block_members.isEmpty():
        return components

    multi_block_members = multi_block_members.join(
        components, "node", "left"
    ).withColumn("component", _component_id())
    edges = _find_similarity_edges(
        _build_block_pairs(materialize(multi_block_members), block_weight),
        texts,
        sketcher,
    )
    merges = materialize(connected_components(edges))
    with_merges = join_skewed(
        components, merges.toDF("component", "merged"), ["component"], "left"
    )
    relabelled = with_merges.select(
        "node", F.coalesce("merged", "component").alias("component")
    )
    return materialize(relabelled.union(merges).distinct())


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), F.col(block_count_col))


def _build_block_pairs(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign each member a block and the blocks to compare it against.

    Each bucket's largest component gets dedicated blocks, which are not compared with each other.
    All other block pairs are compared.
    """
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    bucket_plans = component_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        F.ceil(F.max("weight") / block_weight).alias("inner"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("outer"),
    )
    with_plans = join_skewed(
        members, materialize(bucket_plans.filter("outer > 0")), ["bucket"]
    )
    in_largest = F.col("component") == F.col("largest")
    n_outer_blocks = F.col("outer")
    block = F.when(in_largest, n_outer_blocks + _assign_block("inner")).otherwise(
        _assign_block("outer")
    )
    n_paired_blocks = F.when(in_largest, n_outer_blocks).otherwise(
        n_outer_blocks + F.col("inner")
    )
    return with_plans.withColumns(
        {"block": block, "against": F.sequence(F.lit(0), n_paired_blocks - 1)}
    )


def _find_similarity_edges(
    members: DataFrame, texts: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Find edges between components by comparing each ``block`` with the blocks in ``against``."""

    def find_candidates(
        batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> Iterator[Columns]:
        yield _find_candidate_pairs(batch, tile_offsets, sketcher)

    def verify_candidates(
        batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> Iterator[Columns]:
        roots = np.concatenate(
            [
                _verify_candidate_pairs(tile, sketcher)
                for tile in iter_groups(batch, tile_offsets)
            ]
        )
        roots += tile_offsets[offsets_to_row_indices(tile_offsets)]
        yield batch["component"], batch["component"].take(roots)

    with_sketches = members.join(texts.select("node", "buckets", "sketch"), "node")
    tiled = with_sketches.withColumn("against", F.explode("against")).select(
        F.xxhash64("bucket", F.sort_array(F.array("block", "against"))).alias("tile"),
        F.signum(F.col("block") - F.col("against")).cast("byte").alias("side"),
        *("node", "component", "band", "buckets", "sketch"),
    )
    schema = "tile long, node binary, component binary, seat int, partners array<int>"
    candidates = materialize(
        map_groups(tiled, "tile", find_candidates, schema, ["node"])
    )
    with_texts = candidates.join(
        texts.select("node", F.col("text").cast("binary")), "node"
    )
    return map_groups(
        with_texts, "tile", verify_candidates, "a binary, b binary", ["seat"]
    )


def _find_candidate_pairs(
    batch: pa.RecordBatch, tile_offsets: np.ndarray, sketcher: Sketcher
) -> Columns:
    """Return the rows in candidate pairs, each with the tile positions of its later candidates.

    Comparisons are vectorized across all tiles in the batch: each iteration pairs row ``i`` with
    row ``i + gap``. A pair is emitted only for the first band it shares, to avoid duplicates.
    """
    n_rows = len(batch)
    tile_indices = offsets_to_row_indices(tile_offsets)
    sketches = to_byte_buffer(batch["sketch"])[0].view(np.uint64).reshape(n_rows, -1)
    buckets = batch["buckets"].flatten().to_numpy().reshape(n_rows, -1)
    components = batch["component"].dictionary_encode().indices.to_numpy()
    bands = batch["band"].to_numpy()
    sides = batch["side"].to_numpy()
    pairs = [np.zeros(0, np.int64)]
    rows = np.arange(n_rows)
    for gap in range(1, np.diff(tile_offsets).max()):
        rows = rows[rows + gap < tile_offsets[tile_indices[rows] + 1]]
        should_compare = (components[rows] != components[rows + gap]) & (
            sides[rows] == -sides[rows + gap]
        )
        left = rows[should_compare]
        estimates = estimate_similarity(sketches[left], sketches[left + gap])
        left = left[estimates >= sketcher.min_estimate]
        left = left[
            (buckets[left] == buckets[left + gap]).argmax(axis=1) == bands[left]
        ]
        pairs.append(left * n_rows + left + gap)
    left, right = np.divmod(np.sort(np.concatenate(pairs)), n_rows)
    candidate_rows = np.flatnonzero(np.bincount(np.concatenate([left, right])))
    tile_positions = np.arange(n_rows) - tile_offsets[tile_indices]
    neighbours = to_list_array(
        tile_positions[right], np.searchsorted(left, np.append(candidate_rows, n_rows))
    )
    members = batch.select(["tile", "node", "component"]).take(candidate_rows)
    return *members.columns, tile_positions[candidate_rows], neighbours


def _verify_candidate_pairs(tile: pa.RecordBatch, sketcher: Sketcher) -> np.ndarray:
    """Verify candidates by exact Jaccard similarity and return each row's component root index.

    Pairs that are already connected are skipped.
    """
    get_shingles = cache(lambda row: sketcher.shingles(tile["text"][row].as_py()))
    roots = (
        pc.index_in(tile["component"], tile["component"]).to_numpy().astype(np.int64)
    )
    neighbour_rows = pc.index_in(tile["partners"].flatten(), tile["seat"]).to_numpy()
    end_offsets = np.cumsum(pc.list_value_length(tile["partners"]).to_numpy())
    for row, neighbours in enumerate(np.split(neighbour_rows, end_offsets[:-1])):
        for neighbour in neighbours[roots[neighbours] != roots[row]].tolist():
            if roots[neighbour] != roots[row] and sketcher.are_similar(
                get_shingles(row), get_shingles(neighbour)
            ):
                roots[roots == roots[neighbour]] = roots[row]
    return roots
