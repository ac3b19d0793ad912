"""Near-duplicate document detection using a Chosen Path set similarity join.

1. Compute a MinHash signature for each document and deduplicate identical shingle sets.
2. In each of several independent trees, assign documents to child nodes by the tokens each node samples.
3. Compare each document with a single pivot first: the document that most often has the minimum id in
   its nodes. This connects a near-duplicate cluster of any size with one comparison per duplicate.
4. A node is resolved if all its documents are connected, and small if few are outside its largest
   component. Other nodes are split further. Small nodes, and any that reach the maximum depth,
   are compared exhaustively in tiles of bounded size.
5. Verify every edge on the full shingle sets. The connected components are the duplicate groups.

Only ids and signatures pass through the trees; shingle sets are loaded only for verification. Many
trees produce the same pairs, so candidates are verified per pair of buckets, where a bucket is a small
group of documents with the same minimum pivot. A set is shuffled once per bucket it has candidates in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corkboard.llm.arrays import iter_chunks, flatten, map_column
from corkboard.llm.corpus import text_or_empty
from corkboard.llm.joins import (
    salted_join,
    salted_left_join,
    approx_semi_join,
    anti_join,
)
from corkboard.llm.minhash import SIGNATURE_SCHEMA, ChosenPath
from corkboard.operators.graph import connected_components
from corkboard.operators.relational import union_by_name
from corkboard.operators.skew import join_spread, compute_salt
from corkboard.session import staged, materialize_result

# A similar pair shares about one node per tree. A pivot needs this fraction of that many votes to be compared.
PIVOT_VOTE_SHARE = 0.25

_ROWS_PER_BATCH = 1024


def _for_each_block(
    rows: DataFrame, compare_fn: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Group by ``block``, which must be the first column, and call ``compare_fn`` with each group's other columns.

    Most blocks have two rows, so they are streamed in shared batches rather than one batch per block.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for chunk in iter_chunks(batches, -1)
            for row in zip(*chunk.to_pydict().values())
        )
        blocks = (
            list(zip(*block))[1:] for _, block in groupby(input_rows, itemgetter(0))
        )
        output_rows = (row for columns in blocks for row in compare_fn(*columns))
        while batch_rows := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return (
        rows.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(process_partition, schema)
    )


def _expand_nodes(parents: DataFrame, join: ChosenPath) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``node`` for each node a document reaches in one pass from its ``nodes``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "signature"):
            signatures = flatten(chunk["signature"], np.uint16)[0].reshape(
                -1, join.tokens
            )
            parent_nodes = chunk["nodes"]
            rows, nodes = join.descend(
                signatures,
                parent_nodes.value_parent_indices().to_numpy(),
                parent_nodes.flatten().to_numpy(),
            )
            yield chunk.select(["doc_id", "label"]).take(rows).append_column(
                "node", pa.array(nodes)
            )

    projected = parents.select("doc_id", "label", "nodes", "signature")
    return projected.mapInArrow(
        process_partition, "doc_id bigint, label bigint, node bigint"
    )


def _select_pivots(members: DataFrame, join: ChosenPath) -> DataFrame:
    """Return each document's minimum pivot (``least``) and, given enough votes, its most frequent one (``best``)."""
    votes = members.groupBy("doc_id", "pivot").count()
    is_eligible = (F.col("pivot") != F.col("doc_id")) & (
        F.col("count") >= join.trees * PIVOT_VOTE_SHARE
    )
    best_pivot = F.min_by(
        "pivot", F.when(is_eligible, F.struct(-F.col("count"), "pivot"))
    )
    return staged(
        votes.groupBy("doc_id").agg(
            F.min("pivot").alias("least"), best_pivot.alias("best")
        ),
        "pivots",
    )


def _assign_buckets(pivots: DataFrame, join: ChosenPath) -> DataFrame:
    """Assign each document a bucket (``home``) by minimum pivot, salting hot pivots to keep buckets near leaf size."""
    hot_pivots = staged(
        pivots.groupBy("least").count().where(F.col("count") > join.leaf_size),
        "crowded-pivots",
    )
    salt = compute_salt("doc_id", F.ceil(F.col("count") / join.leaf_size))
    with_counts = salted_left_join(pivots, hot_pivots, "least", "count", "doc_id")
    return with_counts.select("doc_id", F.xxhash64("least", salt).alias("home"))


def _unresolved_nodes(members: DataFrame) -> DataFrame:
    """Return multi-component nodes: ``size``, most common label (``main``) and other-member count (``outsiders``)."""
    label_counts = members.groupBy("node", "label").count()
    nodes = label_counts.groupBy("node").agg(
        F.sum("count").alias("size"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.max_by("label", "count").alias("main"),
    )
    return staged(nodes.where(F.col("outsiders") > 0), "open-nodes")


def _expand_to_leaves(
    members: DataFrame, signatures: DataFrame, join: ChosenPath
) -> DataFrame:
    """Split nodes until small or at maximum depth. Return their members with the :func:`_unresolved_nodes` columns."""
    leaves = []
    for pass_number in range(1, join.passes + 1):
        nodes = _unresolved_nodes(members)
        with_stats = salted_join(members, nodes, "node", "size", "doc_id")
        is_leaf = (F.col("outsiders") <= join.leaf_size) | F.lit(
            pass_number == join.passes
        )
        leaves.append(with_stats.where(is_leaf))
        if nodes.where(~is_leaf).isEmpty():
            break
        parents = (
            with_stats.where(~is_leaf)
            .groupBy("doc_id", "label")
            .agg(F.collect_set("node").alias("nodes"))
        )
        members = staged(
            _expand_nodes(parents.join(signatures, "doc_id"), join), "node-members"
        )
    return staged(union_by_name(leaves), "leaves")


def _explode_tiles(join: ChosenPath) -> Column:
    """Explode a leaf member into its tile ids.

    Tile (i, j) compares block i of the members outside the largest component with block j of all members.
    """
    n_rows = F.ceil(F.col("outsiders") / join.leaf_size)
    n_columns = F.ceil(F.col("size") / join.leaf_size)
    row = F.pmod(F.xxhash64("doc_id"), n_rows)
    column = F.pmod(F.xxhash64("doc_id"), n_columns)
    column_tiles = F.sequence(column, n_rows * n_columns - 1, n_columns)
    row_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    is_outside_main = F.col("label") != F.col("main")
    return F.explode(
        F.when(is_outside_main, F.array_union(column_tiles, row_tiles)).otherwise(
            column_tiles
        )
    )


def _leaf_candidates(
    leaves: DataFrame, signatures: DataFrame, join: ChosenPath
) -> DataFrame:
    """Compare signatures within each tile to find candidate pairs with different labels.

    Pairs are not materialized. Each ``block`` is a pair of buckets, and ``suspects`` lists the documents
    that have a candidate pair in it.
    """
    min_shared_tokens = join.min_shared_tokens

    def find_candidates(
        doc_ids: tuple, labels: tuple, buckets: tuple, packed_signatures: tuple
    ) -> Iterator[dict]:
        tokens = np.frombuffer(b"".join(packed_signatures), np.uint16).reshape(
            -1, join.tokens
        )
        ids_by_block: dict[tuple, list[int]] = {}
        all_labels = np.array(labels)
        all_buckets = np.array(buckets)
        for doc_id, label, bucket, doc_tokens in zip(doc_ids, labels, buckets, tokens):
            is_candidate = ((tokens == doc_tokens).sum(axis=1) >= min_shared_tokens) & (
                all_labels != label
            )
            for other_bucket in set(all_buckets[is_candidate].tolist()):
                ids_by_block.setdefault(
                    (min(bucket, other_bucket), max(bucket, other_bucket)), []
                ).append(doc_id)
        return (
            {"block": block, "suspects": candidate_ids}
            for block, candidate_ids in ids_by_block.items()
        )

    with_signatures = leaves.select(
        "node", _explode_tiles(join).alias("tile"), "doc_id", "label"
    ).join(signatures, "doc_id")
    tiles = with_signatures.select(
        F.array("node", "tile").alias("block"), "doc_id", "label", "home", "signature"
    )
    candidates = _for_each_block(
        tiles, find_candidates, "block array<bigint>, suspects array<bigint>"
    )
    return candidates.groupBy("block").agg(
        F.array_distinct(F.flatten(F.collect_set("suspects"))).alias("suspects")
    )


def _bitsets(shingle_sets: list[np.ndarray]) -> Iterator[int]:
    """Encode each set as an integer bitset, so that an intersection is a single bitwise operation."""
    elements, _ = np.unique(np.concatenate(shingle_sets), return_counts=True)
    for shingles in shingle_sets:
        bits = np.zeros(len(elements), bool)
        bits[np.searchsorted(elements, shingles)] = True
        yield int.from_bytes(np.packbits(bits).tobytes())


def _confirmed(blocks: DataFrame, texts: DataFrame, join: ChosenPath) -> DataFrame:
    """Verify each ``block``'s candidates by exact Jaccard similarity and return enough edges to connect all matches."""

    def serialize_shingles(text_array: pa.Array) -> list[list[bytes]]:
        return [[shingles.tobytes() for shingles in join.shingle_sets(text_array)]]

    def verify_block(doc_ids: tuple, packed_shingles: tuple) -> Iterator[dict]:
        bitsets = list(
            _bitsets(
                [np.frombuffer(shingles, np.uint64) for shingles in packed_shingles]
            )
        )

        def is_similar(i: int, j: int) -> bool:
            intersection_size = (bitsets[i] & bitsets[j]).bit_count()
            union_size = (bitsets[i] | bitsets[j]).bit_count()
            return (
                intersection_size > 0
                and 100 * intersection_size >= join.min_percent * union_size
            )

        components: list[list[int]] = []
        for i, doc_id in enumerate(doc_ids):
            merged, unmatched = [i], []
            for component in components:
                match_index = next((j for j in component if is_similar(i, j)), None)
                if match_index is None:
                    unmatched.append(component)
                else:
                    merged += component
                    yield {"source": doc_id, "target": doc_ids[match_index]}
            components = [*unmatched, merged]

    candidates = staged(
        blocks.select("block", F.explode("suspects").alias("doc_id")), "suspects"
    )
    candidate_texts = (
        approx_semi_join(texts, candidates, "doc_id")
        .join(candidates.groupBy("doc_id").count(), "doc_id")
        .distinct()
    )
    shingle_sets = staged(
        map_column(
            candidate_texts,
            F.col("text"),
            ["doc_id", "count"],
            "shingles binary",
            serialize_shingles,
        ),
        "suspect-sets",
    )
    with_shingles = join_spread(
        candidates, shingle_sets, ["doc_id"], F.col("count"), "block"
    ).select("block", "doc_id", "shingles")
    return staged(
        _for_each_block(with_shingles, verify_block, "source bigint, target bigint"),
        "links",
    )


def _similarity_edges(
    signatures: DataFrame, texts: DataFrame, join: ChosenPath
) -> DataFrame:
    """Return enough ``source``/``target`` edges between distinct shingle sets to connect all similar ones."""
    expanded = _expand_nodes(
        signatures.withColumns(
            {"label": F.col("doc_id"), "nodes": F.lit(join.roots())}
        ),
        join,
    ).drop("label")
    nodes = expanded.groupBy("node").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("pivot")
    )
    shared_nodes = staged(nodes.where(F.col("size") > 1), "shared-nodes")
    members = staged(
        salted_join(expanded, shared_nodes, "node", "size", "doc_id").drop("size"),
        "node-members",
    )

    pivots = _select_pivots(members, join)
    pivot_pairs = pivots.dropna().withColumns(
        dict.fromkeys(["block", "suspects"], F.array("best", "doc_id"))
    )
    pivot_components = connected_components(_confirmed(pivot_pairs, texts, join)).toDF(
        "doc_id", "label"
    )
    labelled = members.join(pivot_components, "doc_id", "left").withColumn(
        "label", F.coalesce("label", "doc_id")
    )

    bucketed = staged(
        approx_semi_join(signatures, pivots, "doc_id").join(
            _assign_buckets(pivots, join), "doc_id"
        ),
        "housed-sets",
    )
    leaves = _expand_to_leaves(
        staged(labelled.select("doc_id", "label", "node"), "node-members"),
        bucketed,
        join,
    )
    return _confirmed(_leaf_candidates(leaves, bucketed, join), texts, join).union(
        pivot_components
    )


def near_duplicate_groups(
    documents: DataFrame, join: ChosenPath = ChosenPath()
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    The component id is the minimum ``doc_id`` in the connected component, and that document is kept.
    Words are compared after ASCII lowercasing. Rows with no words or a null ``doc_id`` never match and
    are kept. Rows that share a ``doc_id`` are treated as versions of one document: each gets an output
    row, and a match on one applies to all. Other columns are ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    signatures = staged(
        map_column(texts, F.col("text"), ["doc_id"], SIGNATURE_SCHEMA, join.sign),
        "signatures",
    )
    eligible = signatures.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    distinct_sets = eligible.groupBy("set_digest", "signature").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("size")
    )
    distinct_sets = staged(distinct_sets, "distinct-sets")

    duplicate_sets = distinct_sets.where(F.col("size") > 1).select(
        "set_digest", F.col("doc_id").alias("target"), "size"
    )
    duplicates = salted_join(
        eligible.select("set_digest", "doc_id"),
        duplicate_sets,
        "set_digest",
        "size",
        "doc_id",
    )
    edges = _similarity_edges(
        distinct_sets.select("doc_id", "signature"), texts, join
    ).union(duplicates.select("doc_id", "target"))

    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    return signatures.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, join: ChosenPath = ChosenPath()
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` keeps, with all columns unchanged.

    Of the join's intermediate tables, only the list of ids to drop remains in the shared folder.
    """

    def find_duplicate_ids() -> DataFrame:
        return (
            near_duplicate_groups(documents, join)
            .where(~F.col("kept"))
            .select("doc_id")
        )

    return anti_join(
        documents, materialize_result(find_duplicate_ids, "near-duplicates"), "doc_id"
    )
