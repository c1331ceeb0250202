"""Group near-duplicate documents without enumerating all pairs in an LSH bucket.

1. Documents with identical shingle sets are deduplicated.
2. Documents that share a bucket are candidates. Each bucket has a pivot, and each candidate is assigned to the
   partition (``home``) of its first pivot, which co-locates similar documents. Partitions are split into blocks of
   bounded size.
3. Two blocks that share a bucket form a tile. A task verifies the tile's pairs and returns only the edges needed to
   connect them. Each candidate pair belongs to exactly one tile, however many bands it shares.

Two linear-cost steps keep a skewed (``crowded``) bucket from pairing all its blocks, and neither loses an edge.
Documents with too many unique shingles to match any other member are pruned from it, which filters out shared
boilerplate. Each block of a skewed bucket is also first compared with only its partition's pivot and first block,
which merges large groups of near-duplicates early; blocks known to be in the same component form no tile.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm.components import label_components
from casemart.llm.minhash import MinHash
from casemart.workspace import (
    broadcast_if_small,
    lookup_table,
    materialize,
    materialize_result,
)

# Blocks hold fewer documents when texts exceed this size.
_TYPICAL_TEXT_BYTES = 4096


def group_near_duplicates(
    docs: DataFrame, scheme: MinHash | None = None, block_docs: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and a row is kept if that id is its own.
    ``block_docs`` limits how much of a bucket one task processes and never changes the result.

    Texts that are null or have no words match nothing, and long texts are compared in full. The similarity threshold
    is inclusive. Rows that share an id are treated as one document with the edges of all its texts. Rows with a null
    id match nothing and are kept. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    return materialize_result(
        lambda: _assign_components(texts, scheme or MinHash(), block_docs)
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHash | None = None, block_docs: int = 256
) -> DataFrame:
    """Keep the row with the lowest id in each group from ``group_near_duplicates``, with all columns unchanged.

    If that id has several rows, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    groups = group_near_duplicates(docs, scheme, block_docs).dropna(subset="doc_id")
    id_counts = groups.groupBy("doc_id", "kept").count()
    affected = materialize(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    unique_docs = docs.join(
        broadcast_if_small(affected), docs["doc_id"] == affected["doc_id"], "left_anti"
    )
    if affected.filter("kept").isEmpty():
        return unique_docs
    duplicate_id_docs = docs.join(
        affected, (docs["doc_id"] == affected["doc_id"]) & affected["kept"], "left_semi"
    )
    deduplicated = duplicate_id_docs.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), F.struct("text")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _assign_components(texts: DataFrame, scheme: MinHash, block_docs: int) -> DataFrame:
    sketches = materialize(
        texts.select("doc_id", scheme.sketch(F.col("text")).alias("of")).select(
            "doc_id", "of.*"
        )
    )
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    unique_sketches = materialize(
        valid_sketches.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *[F.first(name).alias(name) for name in ("n_shingles", "signature")],
        )
    )
    duplicates = lookup_table(
        unique_sketches.filter(F.col("copies") > 1).select(
            "fingerprint", F.col("doc_id").alias("b")
        )
    )
    duplicate_edges = valid_sketches.join(duplicates, "fingerprint").select(
        F.col("doc_id").alias("a"), "b"
    )
    labels = label_components(
        duplicate_edges.union(
            _similarity_edges(texts, unique_sketches, scheme, block_docs)
        )
    )
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(broadcast_if_small(labels), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _similarity_edges(
    texts: DataFrame, sketches: DataFrame, scheme: MinHash, block_docs: int
) -> DataFrame:
    """Return edges that connect all similar documents in the deduplicated ``sketches``."""
    members = materialize(_candidate_buckets(sketches, scheme, block_docs))
    member_ids = lookup_table(
        members.groupBy("doc_id").agg(F.max("crowded").alias("crowded"))
    )
    member_texts = texts.join(member_ids, "doc_id", "left_semi").distinct()
    candidates = materialize(
        sketches.drop("fingerprint")
        .join(member_ids, "doc_id")
        .join(member_texts, "doc_id")
    )
    if not candidates.filter("crowded").isEmpty():
        members = materialize(
            _prune_candidates(members, candidates.filter("crowded"), scheme)
        )
    partition_key = F.min(F.struct(~F.col("crowded"), "pivot"))["pivot"][
        "doc_id"
    ].alias("home")
    partitions = members.groupBy("doc_id").agg(
        partition_key, F.max("crowded").alias("crowded")
    )
    load = F.greatest(F.octet_length("text"), F.lit(_TYPICAL_TEXT_BYTES)).alias("load")
    assignments = materialize(
        candidates.select("doc_id", load, F.lit(False).alias("merged")).join(
            partitions, "doc_id"
        )
    )

    def verify_tiles(tile_docs: DataFrame) -> DataFrame:
        tiles = (
            candidates.select("doc_id", "signature", "text")
            .dropna()
            .join(tile_docs, "doc_id")
            .groupBy("tile")
        )
        return tiles.applyInArrow(
            lambda tile: scheme.link_tile(tile), "a bigint, b bigint"
        )

    blocks = _assign_blocks(assignments, block_docs)
    skewed_blocks = blocks.filter("crowded")
    if skewed_blocks.isEmpty():
        return verify_tiles(_tiles_of_buckets(members, blocks))
    known_components = label_components(
        verify_tiles(_tiles_with_first_block(skewed_blocks))
    )
    blocks = _assign_blocks(
        _reassign_merged_groups(assignments, known_components, block_docs), block_docs
    )
    return verify_tiles(_tiles_of_buckets(members, blocks)).union(known_components)


def _candidate_buckets(
    sketches: DataFrame, scheme: MinHash, block_docs: int
) -> DataFrame:
    """Return each ``doc_id`` in a shared ``bucket``, with the bucket's ``docs`` count, ``crowded`` and ``pivot``."""
    banded = sketches.select(
        "doc_id", F.explode(scheme.buckets(F.col("signature"))).alias("bucket")
    )
    shared = (
        banded.groupBy("bucket")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("docs"))
        .filter("docs > 1")
    )
    pivot = F.struct(F.lit(0).cast("bigint").alias("own"), "doc_id").alias("pivot")
    is_skewed = (F.col("docs") > block_docs).alias("crowded")
    return banded.join(
        lookup_table(shared.select("bucket", "docs", is_skewed, pivot)), "bucket"
    )


def _prune_candidates(
    members: DataFrame, skewed_docs: DataFrame, scheme: MinHash
) -> DataFrame:
    """Keep the ``members`` that could match within their bucket. ``skewed_docs`` are the documents of skewed buckets.

    ``own`` counts the shingles unique to a document within ``skewed_docs``. Two such documents x and y share at most
    size(x) - own(x) shingles, and their union is at least size(x) + own(y) and size(y) + own(x), which bounds their
    similarity. The bound applies to every bucket whose members are all in ``skewed_docs``; that bucket's ``pivot``
    becomes the member with the fewest unique shingles.
    """
    unique_counts = scheme.lone_shingles(skewed_docs)
    sizes = skewed_docs.groupBy("doc_id").agg(
        F.max("n_shingles").alias("size"),
        F.min("n_shingles").alias("least_size"),
        F.count("*").alias("texts"),
    )
    # Conservatively assume that an id with several texts has no unique shingles.
    n_unique = F.zeroifnull(F.when(F.col("texts") == 1, F.col("count"))).alias("own")
    stats = lookup_table(
        sizes.join(unique_counts, "doc_id", "left").select(
            "doc_id", "size", "least_size", n_unique
        )
    )
    member_stats = members.join(stats, "doc_id")
    bucket_stats = member_stats.groupBy("bucket").agg(
        F.min(F.struct("own", "doc_id")).alias("ordinary"),
        F.min("least_size").alias("smallest"),
        (F.count("*") == F.max("docs")).alias("in_crowd"),
    )
    joined = member_stats.join(
        lookup_table(bucket_stats.filter("in_crowd")), "bucket", "left"
    )
    min_union = F.greatest(
        F.col("size") + F.col("ordinary.own"), F.col("smallest") + F.col("own")
    )
    is_below_threshold = (
        100 * (F.col("size") - F.col("own")) < scheme.min_percent * min_union
    )
    retained = joined.filter(~is_below_threshold.eqNullSafe(True)).withColumn(
        "pivot", F.coalesce("ordinary", "pivot")
    )
    return members.join(stats, "doc_id", "left_anti").unionByName(
        retained.select(*members.columns)
    )


def _assign_blocks(assignments: DataFrame, block_docs: int) -> DataFrame:
    """Materialize each document's partition (``home``), its block count (``parts``) and block index (``part``)."""
    num_blocks = F.ceil(F.sum("load") / (block_docs * _TYPICAL_TEXT_BYTES)).alias(
        "parts"
    )
    oversized = lookup_table(
        assignments.groupBy("home", "merged").agg(num_blocks).filter(F.col("parts") > 1)
    )
    with_block_counts = (
        assignments.join(oversized, ["home", "merged"], "left")
        .fillna({"parts": 1})
        .drop("load")
    )
    return materialize(
        with_block_counts.withColumn(
            "part", F.pmod(F.xxhash64("doc_id"), F.col("parts"))
        )
    )


def _tiles_with_first_block(skewed_blocks: DataFrame) -> DataFrame:
    """Build one all-pairs tile per block, containing the block plus its partition's first block and pivot."""
    parts = F.when(
        F.col("part") == 0, F.sequence(F.lit(0), F.col("parts") - 1)
    ).otherwise(F.array("part"))
    replicated = skewed_blocks.select("doc_id", "home", F.explode(parts).alias("part"))
    with_pivots = replicated.select(
        F.explode(F.array("doc_id", "home")).alias("doc_id"), "home", "part"
    ).distinct()
    return with_pivots.select(
        "doc_id", F.array("home", "part").alias("tile"), F.lit(0).alias("side")
    )


def _reassign_merged_groups(
    assignments: DataFrame, known_components: DataFrame, block_docs: int
) -> DataFrame:
    """Move each known component that fills at least one block to its own partition, flagged as ``merged``."""
    labelled = assignments.join(broadcast_if_small(known_components), "doc_id", "left")
    loads = (
        labelled.dropna(subset="component_id")
        .groupBy("component_id")
        .agg(F.sum("load").alias("group_load"))
    )
    large_components = lookup_table(
        loads.filter(F.col("group_load") >= block_docs * _TYPICAL_TEXT_BYTES)
    )
    is_merged = F.col("group_load").isNotNull()
    partition_key = F.when(is_merged, F.col("component_id")).otherwise(F.col("home"))
    keyed = labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    joined = keyed.join(large_components, "component_id", "left")
    return joined.select(
        "doc_id", partition_key.alias("home"), "load", is_merged.alias("merged")
    )


def _tiles_of_buckets(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign each document to one tile for every block that it shares a bucket with.

    Pairing is done at block level, with each block carrying its ids in the bucket. Blocks are joined to partitions
    first and then to those partitions' blocks, so that a merged partition is never paired with its own blocks.
    """
    partition = F.struct("home", "merged").alias("home")
    block = F.xxhash64("home", "merged", "part").alias("block")
    doc_blocks = members.join(broadcast_if_small(blocks), "doc_id").select(
        "bucket", partition, block, "doc_id"
    )
    bucket_blocks = materialize(
        doc_blocks.groupBy("bucket", "home", "block").agg(
            F.collect_set("doc_id").alias("ids")
        )
    )
    other_partition = F.col("home").alias("other_home")
    other_block = F.col("block").alias("other_block")
    other_partitions = lookup_table(
        bucket_blocks.select("bucket", other_partition).distinct()
    )
    other_blocks = broadcast_if_small(bucket_blocks).select(
        "bucket", other_partition, other_block
    )
    is_connected = F.col("home.merged") & (F.col("home") == F.col("other_home"))
    pairs = (
        bucket_blocks.join(other_partitions, "bucket")
        .filter(~is_connected)
        .join(other_blocks, ["bucket", "other_home"])
    )

    block = F.col("block")
    other = F.col("other_block")
    grouped_pairs = pairs.filter((block != other) | (F.size("ids") > 1)).groupBy(
        block, other
    )
    ids_by_pair = grouped_pairs.agg(
        F.array_distinct(F.flatten(F.collect_set("ids"))).alias("ids")
    )
    tile = F.array(F.least(block, other), F.greatest(block, other))
    side = (block > other).cast("int") - (block < other).cast("int")
    return ids_by_pair.select(
        F.explode("ids").alias("doc_id"), tile.alias("tile"), side.alias("side")
    )
