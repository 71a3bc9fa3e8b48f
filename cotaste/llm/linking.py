"""Verify candidates from a similarity index and group them into connected components, without materializing pairs.

The index defines the candidates: a row that *probes* a bucket may match any row indexed (`listed`) in it.
Rows that lead to the same minimum id share a *home cluster*, which co-locates near duplicates, and large clusters
are split into blocks of bounded size. A pair of blocks forms a *tile*. A tile that spans two clusters receives only
the rows with a candidate in the other cluster. A task compares each tile as a single matrix and emits only a link
count and one connected row for each row. Every pair belongs to a single tile, so no link is counted twice, and very
large clusters are distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.graph.components import label_connected_components, assign_group_ids
from cotaste.llm.batches import align_batches_to_groups
from cotaste.operators.skew import size_aware_join, skew_join
from cotaste.settings import TILE_SIZE, estimate_task_count
from cotaste.sources.scratch import get_table_size, materialize, stored_result

_NUM_HOPS = 3

# Takes the payloads of two sets of rows and returns a boolean matrix of matching pairs.
Comparison = Callable[[pa.Array, pa.Array], np.ndarray]


def find_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Return (id, original, copies) for (id, digest) rows that share a digest. `original` is their smallest id."""
    digests = rows.select("id", "digest").dropna()
    groups = digests.groupBy("digest").agg(
        F.min("id").alias("original"), F.count("*").alias("copies")
    )
    return materialize(
        skew_join(digests, materialize(groups.filter("copies > 1")), ["digest"]).drop(
            "digest"
        )
    )


def collapse_exact_duplicates(rows: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Drop exact duplicates, recording the size of each remaining row's duplicate group in `copies`."""
    joined = size_aware_join(rows, duplicates, ["id"], "left")
    return (
        joined.filter("original IS NULL OR original = id")
        .drop("original")
        .fillna({"copies": 1})
    )


@stored_result
def verify_candidates(
    postings: DataFrame, rows: DataFrame, compare: Comparison
) -> DataFrame:
    """Return (id, root, n_links) for each tile in which a row has matches. `root` is an id in the same component.

    postings: (bucket, id, listed, probing). Scanned more than once.
    rows: materialized (id, copies, weight, payload). Each block has a total weight of about `TILE_SIZE`.
    """
    assignments = _assign_block_pairs(postings, rows)
    tile_key = [
        F.least("block", "other_block").alias("low"),
        F.greatest("block", "other_block").alias("high"),
    ]
    tiled_rows = size_aware_join(rows, assignments, ["id"]).select(
        *tile_key, "block", "id", "copies", "payload"
    )
    shuffle_bytes = (
        get_table_size(rows).bytes
        / max(get_table_size(rows).rows, 1)
        * get_table_size(assignments).rows
    )
    return (
        tiled_rows.repartition(
            estimate_task_count(rows.sparkSession, shuffle_bytes / 4), "low", "high"
        )
        .sortWithinPartitions("low", "high", "block", "id")
        .mapInArrow(
            partial(_compare_tiles, compare), "id bigint, root bigint, n_links bigint"
        )
    )


def assign_components(
    rows: DataFrame, duplicates: DataFrame, links: DataFrame
) -> DataFrame:
    """Add `n_links` (including exact duplicates) and `component_id` (the component's smallest id) to rows by `id`."""
    edges = links.filter("id != root").selectExpr(
        "id AS item_id", "root AS other_item_id"
    )
    components = assign_group_ids(label_connected_components(edges)).selectExpr(
        "item_id AS id", "group_id AS component_id"
    )
    link_counts = (
        links.groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "id")
    )
    members = size_aware_join(rows, duplicates, ["id"], "left").withColumn(
        "original", F.coalesce("original", "id")
    )
    return (
        skew_join(
            members,
            materialize(link_counts.withColumnRenamed("id", "original")),
            ["original"],
            "left",
        )
        .withColumn(
            "n_links", F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)
        )
        .withColumn("component_id", F.coalesce("component_id", "original"))
        .drop("original", "copies")
    )


@stored_result
def _assign_block_pairs(postings: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the (id, block, other_block) assignments for each row.

    A row's block is paired with every block of its home cluster and of any other cluster where it has a candidate.
    """
    buckets = postings.groupBy("bucket").agg(
        F.min("id").alias("lead"),
        F.expr("min(id) < max(id) AND any(listed) AND any(probing) AS live"),
    )
    active_postings = materialize(
        skew_join(
            postings, materialize(buckets.filter("live").drop("live")), ["bucket"]
        )
    )
    clusters = _assign_home_clusters(active_postings, rows)

    clustered_postings = size_aware_join(active_postings, clusters, ["id"])
    bucket_clusters = clustered_postings.groupBy(
        "bucket", F.col("home").alias("other_home")
    ).agg(
        F.bool_or("listed").alias("other_listed"),
        F.bool_or("probing").alias("other_probing"),
    )
    cross_cluster = skew_join(
        clustered_postings, materialize(bucket_clusters), ["bucket"]
    ).filter(
        "home != other_home AND (probing AND other_listed OR listed AND other_probing)"
    )
    intra_cluster = clusters.selectExpr("id", "home", "home AS other_home")
    cluster_pairs = materialize(
        intra_cluster.unionByName(
            cross_cluster.select(*intra_cluster.columns).distinct()
        )
    )

    block_counts = clusters.groupBy("home").agg(
        F.ceil(F.sum("weight") / TILE_SIZE.get(rows.sparkSession)).alias("parts")
    )
    large_clusters = materialize(block_counts.filter("parts > 1"))
    pairs_with_counts = skew_join(cluster_pairs, large_clusters, ["home"], "left")
    pairs_with_counts = skew_join(
        pairs_with_counts,
        large_clusters.toDF("other_home", "other_parts"),
        ["other_home"],
        "left",
    )
    assignments = pairs_with_counts.withColumn(
        "other_part", F.expr("explode(sequence(0L, nvl(other_parts, 1) - 1))")
    )
    return assignments.selectExpr(
        "id",
        "xxhash64(home, pmod(xxhash64(id), nvl(parts, 1)))",
        "xxhash64(other_home, other_part)",
    ).toDF("id", "block", "other_block")


def _assign_home_clusters(postings: DataFrame, rows: DataFrame) -> DataFrame:
    """Return (id, home, weight), finding `home` by following the smallest id in a row's buckets for `_NUM_HOPS` hops."""
    parents = materialize(
        postings.groupBy(F.col("id").alias("home")).agg(F.min("lead").alias("lead"))
    )
    clusters = parents.toDF("id", "home")
    for _ in range(_NUM_HOPS - 1):
        clusters = skew_join(clusters, parents, ["home"]).selectExpr(
            "id", "lead AS home"
        )
    return materialize(size_aware_join(clusters, rows.select("id", "weight"), ["id"]))


def _compare_tiles(
    compare: Comparison, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in align_batches_to_groups(batches, ["low", "high"]):
        low, high, block, ids, copies = (
            batch[name].to_numpy() for name in ("low", "high", "block", "id", "copies")
        )
        payload = batch["payload"]
        roots = np.arange(len(batch))
        n_links = np.zeros(len(batch), np.int64)
        for start, stop in pairwise(offsets.tolist()):
            boundary = start + np.count_nonzero(block[start:stop] == low[start])
            is_diagonal = low[start] == high[start]
            left = slice(start, boundary)
            right = slice(start if is_diagonal else boundary, stop)
            if stop - start < 2 or boundary == start or right.start == stop:
                continue
            matches = compare(payload[left], payload[right])
            if is_diagonal:
                matches = np.triu(matches, 1)
            if matches.any():
                n_links[left] += matches @ copies[right]
                n_links[right] += copies[left] @ matches
                src, dst = np.nonzero(matches)
                roots[start:stop] = start + _find_component_roots(
                    stop - start, src, dst + right.start - start
                )
        yield pa.record_batch(
            {"id": ids, "root": ids[roots], "n_links": n_links}
        ).filter(n_links > 0)


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges between `src` and `dst`."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        endpoint_labels = labels[src], labels[dst]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
