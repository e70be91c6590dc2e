"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

Texts that share a band are candidates. Enumerating all pairs in a bucket would be quadratic, and is unnecessary
because a duplicate class only needs enough edges to be connected. Candidates are therefore verified in two steps:

1. Compare every member of a bucket with the bucket's leader. This connects a group of copies of any size.
2. If a bucket still has members of different classes, compare them with each other so that no edge is missed.
   An upper bound on similarity first prunes texts with too much unique content to match any other.

Both steps operate on tiles: size-bounded groups of texts in which each probe is compared with the targets
from other classes. A tile emits only one edge for each class that it merges into another.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillroll.llm.arrays import ROW_BYTES, iter_batch_slices
from tillroll.llm.columns import select_with_non_null_id, sanitize_text
from tillroll.llm.components import find_connected_components
from tillroll.llm.overlap_bound import prune_by_overlap_bound
from tillroll.llm.prob_minhash import (
    MAX_BATCH_BYTES,
    ShingleBag,
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
    compute_similarities,
)
from tillroll.llm.shared_ids import DuplicateIds
from tillroll.operators.joins import lookup_join, salted_join
from tillroll.shipping import ship_library
from tillroll.workspace import materialize

_BAGS_PER_CHUNK = 32
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s ** band_registers) ** bands. With the defaults,
    that is 6 in 100,000 at 0.8 and 3 in 10 million at 0.85. `tile_bytes` only affects how the work is partitioned.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_registers: int = 6
    tile_bytes: int = 1 << 20


def mark_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, its `class_id` (the smallest id in its class), and `kept` if the two are equal.

    Two texts are linked if the probability Jaccard similarity of their frequency-weighted shingles is greater than
    or equal to the threshold. A class is a connected component of these links. Case and the type and amount of
    whitespace are ignored.

    A text shorter than a shingle only matches texts with the same words. Null, empty and blank texts form one class.
    Duplicate rows are searched and compared once, and each gets the same result. A row with a null id cannot be
    linked, so it has a null class and is kept. Other columns are ignored, and empty input gives empty output.
    """
    ship_library(docs.sparkSession)
    texts = select_with_non_null_id(docs, sanitize_text().alias("text"))
    duplicate_ids = DuplicateIds(docs)
    sketches = _group_identical_sketches(materialize(_compute_sketches(texts, config)))
    representatives = sketches.filter(F.col("doc_id") == F.col("class_id"))
    members = materialize(
        _find_bucket_members(
            duplicate_ids.treat(representatives, lambda df: df.distinct())
        )
    )
    candidates = lookup_join(
        texts, members.select("doc_id").distinct(), ["doc_id"], "semi"
    )
    candidates = materialize(duplicate_ids.treat(candidates, lambda df: df.distinct()))

    def find_components(tile_members: DataFrame) -> DataFrame:
        return find_connected_components(
            _verify_candidate_pairs(tile_members.join(candidates, "doc_id"), config)
        )

    followers = members.filter(F.col("doc_id") != F.col("leader"))
    leader_components = find_components(
        _build_leader_tiles(followers, config.tile_bytes)
    )
    followers = _remap_class_ids(
        followers.withColumn("class_id", F.col("doc_id")), leader_components
    )
    followers = prune_by_overlap_bound(
        followers, candidates, config.shingle_words, config.threshold - _FLOAT_TOLERANCE
    )
    follower_components = find_components(
        _build_follower_tiles(followers, config.tile_bytes)
    )
    classes = _remap_class_ids(
        _remap_class_ids(sketches.select("doc_id", "class_id"), leader_components),
        follower_components,
    )
    null_id_docs = docs.select(F.col("doc_id").cast("bigint")).filter(
        F.isnull("doc_id")
    )
    classes = classes.unionByName(null_id_docs, allowMissingColumns=True)
    return classes.select(
        "doc_id", "class_id", F.equal_null("doc_id", "class_id").alias("kept")
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's size, a fingerprint of its weighted shingles, and its LSH band keys."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[span]
            for batch in batches
            for span in iter_batch_slices(batch["text"], MAX_BATCH_BYTES)
        ):
            bags = build_shingle_bags(rows["text"], config.shingle_words)
            bag_chunks = (
                bags[i : i + _BAGS_PER_CHUNK]
                for i in range(0, len(bags), _BAGS_PER_CHUNK)
            )
            signatures = [
                compute_signatures(chunk, config.bands * config.band_registers)
                for chunk in bag_chunks
            ]
            band_keys = compute_band_keys(np.concatenate(signatures), config.bands)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "size": rows["size"],
                    "fingerprint": [
                        xxh3_128_digest(bag.shingles.tobytes() + bag.weights.tobytes())
                        for bag in bags
                    ],
                    "buckets": pa.ListArray.from_arrays(
                        np.arange(len(bags) + 1) * config.bands, band_keys.ravel()
                    ),
                }
            )

    texts_with_size = texts.withColumn(
        "size", F.octet_length("text").cast("bigint") + ROW_BYTES
    )
    return texts_with_size.mapInArrow(
        sketch_batches,
        "doc_id bigint, size bigint, fingerprint binary, buckets array<bigint>",
    )


def _group_identical_sketches(sketches: DataFrame) -> DataFrame:
    """Assign texts with identical weighted shingles to one class, so only the smallest id needs to be searched."""
    duplicate_groups = (
        sketches.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    joined = lookup_join(
        sketches, duplicate_groups.drop("copies"), ["fingerprint"], "left"
    )
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _find_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, each with the bucket's `leader` and that leader's `reach`.

    A text's `reach` is the total size of its non-singleton buckets. The member with the highest `reach` is chosen
    as leader, because the text that the others were copied from shares the most bands with them.
    """
    entries = sketches.select("doc_id", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.sum("size").alias("bucket_size"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    total_bucket_size = (
        F.sum("bucket_size").over(Window.partitionBy("doc_id")).alias("reach")
    )
    members = materialize(
        salted_join(entries, shared_buckets, ["bucket"]).select(
            "bucket", "doc_id", "size", total_bucket_size
        )
    )
    leaders = members.groupBy("bucket").agg(
        F.max(F.struct("reach", F.col("doc_id").alias("leader"))).alias("best")
    )
    return salted_join(
        members.drop("reach"), leaders.select("bucket", "best.*"), ["bucket"]
    )


def _build_leader_tiles(followers: DataFrame, tile_bytes: int) -> DataFrame:
    """Hash-partition each leader's followers into tiles, and add the leader to each tile as its probe."""
    tile = F.struct(
        "leader", _chunk_id(F.ceil(F.col("reach") / tile_bytes)).alias("chunk")
    ).alias("tile")
    tile_members = followers.select(
        tile, F.explode(F.array("doc_id", "leader")).alias("doc_id")
    )
    is_leader = F.col("doc_id") == F.col("tile.leader")
    return tile_members.distinct().withColumns(
        {"class_id": F.col("doc_id"), "is_probe": is_leader, "is_target": ~is_leader}
    )


def _build_follower_tiles(followers: DataFrame, tile_bytes: int) -> DataFrame:
    """Build tiles that cover every pair of followers in a bucket, except pairs known to be in the same class.

    Buckets with the same leader contain mostly the same texts, so they are merged. A class larger than a tile gets
    its own `part` of the bucket and is not compared with itself; smaller classes are pooled in the null `part`.
    Parts are split into chunks, and each tile is a pair of chunks.
    """
    members = materialize(
        followers.select(
            F.col("leader").alias("bucket"), "doc_id", "class_id", "size"
        ).distinct()
    )
    class_sizes = members.groupBy("bucket", "class_id").agg(F.sum("size").alias("size"))
    dedicated_part = F.when(F.col("size") > tile_bytes, F.col("class_id")).alias("part")
    parts = class_sizes.groupBy("bucket", dedicated_part).agg(
        F.ceil(F.sum("size") / tile_bytes).alias("chunks")
    )
    layouts = parts.groupBy("bucket").agg(
        F.collect_list(F.struct("part", "chunks")).alias("parts")
    )

    part = F.when(
        F.array_contains(F.col("parts.part"), F.col("class_id")), F.col("class_id")
    )
    num_chunks = F.filter("parts", lambda entry: entry["part"].eqNullSafe(part))[0][
        "chunks"
    ]
    own_chunk = F.col("own")
    other_chunk = F.struct("part", "chunk")
    return (
        lookup_join(members, layouts, ["bucket"])
        .withColumn(
            "own", F.struct(part.alias("part"), _chunk_id(num_chunks).alias("chunk"))
        )
        .select("bucket", "doc_id", "class_id", "own", F.inline("parts"))
        .filter(F.col("part").isNull() | ~F.col("part").eqNullSafe(own_chunk["part"]))
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select(
            F.struct(
                "bucket",
                F.least(own_chunk, other_chunk).alias("low"),
                F.greatest(own_chunk, other_chunk).alias("high"),
            ).alias("tile"),
            "doc_id",
            "class_id",
            (own_chunk <= other_chunk).alias("is_probe"),
            (own_chunk >= other_chunk).alias("is_target"),
        )
    )


def _verify_candidate_pairs(
    tile_members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        bags = build_shingle_bags(tile["text"].combine_chunks(), config.shingle_words)
        old_ids, is_probe, is_target = (
            tile[name].to_numpy() for name in ("class_id", "is_probe", "is_target")
        )
        new_ids = _merge_similar_classes(
            bags, old_ids, is_probe, is_target, config.threshold
        )
        merged_ids, first_indices = np.unique(
            old_ids[old_ids != new_ids], return_index=True
        )
        return pa.table(
            {"a": merged_ids, "b": new_ids[old_ids != new_ids][first_indices]}
        )

    return tile_members.groupBy("tile").applyInArrow(verify_tile, "a bigint, b bigint")


def _merge_similar_classes(
    bags: list[ShingleBag],
    class_ids: np.ndarray,
    is_probe: np.ndarray,
    is_target: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Compare each probe with the targets outside its class, merge matches, and return the updated class ids."""
    class_ids = class_ids.copy()
    is_target = is_target.copy()
    for probe in np.flatnonzero(is_probe):
        is_target[probe] = False
        targets = np.flatnonzero(is_target & (class_ids != class_ids[probe]))
        if len(targets):
            is_match = (
                compute_similarities(bags[probe], [bags[target] for target in targets])
                >= threshold - _FLOAT_TOLERANCE
            )
            ids_to_merge = class_ids[np.append(targets[is_match], probe)]
            class_ids[np.isin(class_ids, ids_to_merge)] = ids_to_merge.min()
    return class_ids


def _remap_class_ids(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each `class_id` with the root of its connected component, if it has one."""
    joined = lookup_join(
        df, components.withColumnRenamed("node", "class_id"), ["class_id"], "left"
    )
    return joined.withColumn("class_id", F.coalesce("root", "class_id")).drop("root")


def _chunk_id(num_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_chunks)
