"""Near-duplicate detection using circulant MinHash, LSH banding and exact verification.

Buckets are never expanded into all pairs or capped in size:

1. Documents with identical shingle sets are deduplicated into a single *node*.
2. Each bucket member is compared with the bucket's *hub*, its most connected member. This links a
   cluster of near duplicates with about one comparison per member.
3. A bucket is resolved once its non-hub members are all in one component. Members of the remaining
   buckets, mostly texts that share only a passage, go through an exact prefix filter (Xiao et al.,
   2008), which generates candidate pairs only between different components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    min_by,
    row_number,
    struct,
)

from inclina.llm.batches import map_texts
from inclina.llm.components import connected_components, relabel_components
from inclina.llm.intermediates import id_list, materialize
from inclina.llm.minhash import MinHash
from inclina.llm.tables import DOC_ID, TEXT
from inclina.operators.joins import salted_join


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), min_percent: int = 80
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents are linked if their full shingle sets have a Jaccard similarity of ``min_percent`` or
    more. ``component_id`` is the smallest id in the connected component, and that document is
    marked ``kept``.

    A text that is null or has no words has no shingles and forms its own component. A row with a
    null id is never linked, has a null component and is kept. Duplicate rows produce duplicate
    results, and different texts with the same id may be treated as linked. Columns other than
    ``doc_id`` and ``text`` are ignored. Empty input produces empty output.
    """
    docs = docs.select(col(DOC_ID).cast("long"), TEXT)
    signatures = materialize(
        map_texts(
            docs,
            minhash.summarize,
            "n_shingles long, digest binary, buckets array<long>",
        )
    )
    is_linkable = (col("n_shingles") > 0) & isnotnull(DOC_ID)
    nodes = materialize(
        signatures.filter(is_linkable)
        .groupBy("digest")
        .agg(
            F.min(DOC_ID).alias("node"), _count(), any_value("buckets").alias("buckets")
        )
    )
    components = _find_components(docs, nodes, minhash, min_percent)
    digest_components = nodes.join(components, "node", "left").select(
        "digest", coalesce("component_id", "node").alias("component_id")
    )
    doc_digests = signatures.select(DOC_ID, "n_shingles", "digest")
    linkable_docs = salted_join(
        doc_digests.filter(is_linkable), digest_components, "digest", nodes
    )
    unlinkable_docs = doc_digests.filter(~is_linkable).withColumn(
        "component_id", col(DOC_ID)
    )
    is_kept = col(DOC_ID).eqNullSafe(col("component_id"))
    return linkable_docs.unionByName(unlinkable_docs).select(
        DOC_ID, "n_shingles", "component_id", is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), min_percent: int = 80
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` marks ``kept``, with all their columns.

    If several rows share an id, at most one is retained: the one with the smallest text.
    """
    groups = near_duplicate_groups(docs, minhash, min_percent).filter(isnotnull(DOC_ID))
    keep_flags = groups.groupBy(DOC_ID).agg(bool_or("kept").alias("kept"), _count())
    affected_ids = materialize(keep_flags.filter(~col("kept") | (col("count") > 1)))
    unaffected_docs = docs.join(id_list(affected_ids.select(DOC_ID)), DOC_ID, "anti")
    duplicate_id_docs = docs.join(
        id_list(affected_ids.filter("kept").select(DOC_ID)), DOC_ID, "semi"
    )
    min_text_row = min_by(struct("*"), coalesce(TEXT, lit(""))).alias("row")
    return unaffected_docs.unionByName(
        duplicate_id_docs.groupBy(DOC_ID).agg(min_text_row).select("row.*")
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, minhash: MinHash, min_percent: int
) -> DataFrame:
    """Return ``(node, component_id)`` for nodes that share a bucket with another node."""
    candidates = _find_candidate_nodes(nodes)
    shingle_sets = _shingle_sets(docs, candidates, minhash)
    star_edges = _build_star_edges(candidates)
    hub_pairs = star_edges.select(col("hub").alias("left"), col("node").alias("right"))
    hub_components = connected_components(
        _verify_pairs(hub_pairs, shingle_sets, min_percent)
    )
    component = coalesce("component", "node").alias("component")
    members = materialize(
        candidates.join(hub_components, "node", "left").select("node", component)
    )

    unresolved = materialize(
        shingle_sets.join(_find_unresolved_nodes(star_edges, members), "node")
    )
    pairs = materialize(_prefix_filter_pairs(unresolved, min_percent))
    component_edges = _verify_pairs(
        pairs, unresolved.select("node", "shingles"), min_percent
    ).select(col("left_component").alias("left"), col("right_component").alias("right"))
    members = materialize(
        relabel_components(members, connected_components(component_edges))
    )
    component_ids = members.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    return salted_join(members, component_ids, "component").select(
        "node", "component_id"
    )


def _find_candidate_nodes(nodes: DataFrame) -> DataFrame:
    """Return ``(node, buckets, neighbours)``: each node's shared buckets and their total size."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().filter(col("count") > 1)
    )
    return materialize(
        salted_join(node_buckets, shared_buckets, "bucket", shared_buckets)
        .groupBy("node")
        .agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("neighbours")
        )
    )


def _shingle_sets(
    docs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return ``(node, shingles)`` for the candidate nodes.

    Duplicate rows would multiply every comparison. They are rare, so deduplicate only when needed.
    """
    texts = docs.toDF("node", TEXT).join(
        id_list(candidates.select("node")), "node", "semi"
    )
    shingle_sets = materialize(
        map_texts(texts, minhash.list_shingles, "shingles array<long>", ["node"])
    )
    return (
        materialize(shingle_sets.distinct())
        if shingle_sets.count() > candidates.count()
        else shingle_sets
    )


def _build_star_edges(candidates: DataFrame) -> DataFrame:
    """Return ``(hub, node, buckets)`` edges linking each node to the hubs of its buckets."""
    node_buckets = candidates.select(
        "node", "neighbours", explode("buckets").alias("bucket")
    )
    hub = F.max(struct("neighbours", "node"))["node"]
    hubs = materialize(node_buckets.groupBy("bucket").agg(hub.alias("hub"), _count()))
    edges = salted_join(node_buckets, hubs, "bucket", hubs).filter(
        col("node") != col("hub")
    )
    return materialize(
        edges.groupBy("hub", "node").agg(collect_list("bucket").alias("buckets"))
    )


def _find_unresolved_nodes(star_edges: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a bucket's non-hub nodes if they span several components."""
    star_edges = star_edges.join(members, "node").select(
        "node", "component", explode("buckets").alias("bucket")
    )
    is_mixed = F.min("component") != F.max("component")
    bucket_stats = star_edges.groupBy("bucket").agg(is_mixed.alias("mixed"), _count())
    mixed_buckets = materialize(bucket_stats.filter("mixed"))
    return (
        salted_join(star_edges, mixed_buckets, "bucket", mixed_buckets)
        .select("node", "component")
        .distinct()
    )


def _prefix_filter_pairs(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return cross-component candidate pairs, including every pair that meets the threshold.

    With shingles ordered from rare to frequent, the overlap of two sets is bounded by either set's
    suffix length (``rest``) at their first shared shingle. Only shingles with a long enough suffix
    need to be joined. Boilerplate shared by many texts sorts last and generates no candidates.
    """
    size = F.size("shingles").alias("size")
    shingle = explode("shingles").alias("shingle")
    node_shingles = shingle_sets.select("node", "component", size, shingle)
    is_shared = F.min("component") != F.max("component")
    shingle_stats = node_shingles.groupBy("shingle").agg(
        is_shared.alias("shared"), _count()
    )
    shared_shingles = materialize(shingle_stats.filter("shared").drop("shared"))
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    prefixes = materialize(
        salted_join(node_shingles, shared_shingles, "shingle", shared_shingles)
        .withColumn("rest", row_number().over(frequency_window).cast("long"))
        .filter(100 * col("rest") >= min_percent * col("size").cast("long"))
        .select("shingle", "node", "component", "size", "rest")
    )
    probe_prefixes = prefixes.toDF(
        "shingle", "left", "left_component", "left_size", "left_rest"
    )
    index_prefixes = prefixes.filter(
        _meets_jaccard_threshold(col("rest"), 2 * col("size"), min_percent)
    ).toDF("shingle", "right", "right_component", "right_size", "right_rest")
    total_size = col("left_size") + col("right_size")
    can_match = _meets_jaccard_threshold(
        least("left_rest", "right_rest"), total_size, min_percent
    ) & (col("right_size") <= col("left_size"))
    # Join on per-component bounds first to avoid enumerating pairs within a set's own component.
    component_bounds = index_prefixes.groupBy("shingle", "right_component").agg(
        F.min("right_size").alias("right_size"), F.max("right_rest").alias("right_rest")
    )
    shingle_counts = materialize(prefixes.groupBy("shingle").count())
    component_matches = (
        salted_join(probe_prefixes, component_bounds, "shingle", shingle_counts)
        .filter((col("left_component") != col("right_component")) & can_match)
        .select(*probe_prefixes.columns, col("right_component").alias("visited"))
    )
    return (
        salted_join(index_prefixes, component_matches, "shingle", shingle_counts)
        .filter((col("right_component") == col("visited")) & can_match)
        .select("left", "right", "left_component", "right_component")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the ``pairs`` whose full shingle sets meet the Jaccard threshold."""
    pairs_with_sets = salted_join(
        pairs, shingle_sets.toDF("left", "left_set"), "left"
    ).join(shingle_sets.toDF("right", "right_set"), "right")
    overlap = F.size(array_intersect("left_set", "right_set"))
    total_size = F.size("left_set") + F.size("right_set")
    return pairs_with_sets.filter(
        _meets_jaccard_threshold(overlap, total_size, min_percent)
    ).select(*pairs.columns)


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, min_percent: int
) -> Column:
    """Check that the overlap is at least ``min_percent`` of the union, using integer arithmetic."""
    return (100 + min_percent) * overlap.cast("long") >= min_percent * total_size.cast(
        "long"
    )


def _count() -> Column:
    return count("*").alias("count")
