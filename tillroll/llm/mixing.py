"""Mix sources to target weights by sampling whole documents to fill each source's token budget."""

import zlib
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import WORD_PATTERN, unpack_row, sanitize_text, pack_row
from tillroll.llm.numbering import with_random_row_number
from tillroll.llm.shared_ids import DuplicateIds, deduplicate_by_keys
from tillroll.llm.subset_sum import sample_to_budget
from tillroll.operators.ranking import RANK, with_rank
from tillroll.shipping import ship_library
from tillroll.workspace import materialize

_QUOTAS_SCHEMA = "origin struct<source: string>, size bigint, source_size bigint, target double, epochs bigint, quota bigint"


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Build a `weight` expression for `plan_mix` from a mapping of source to weight."""
    case_expr = F.when(F.lit(False), None)
    for source, weight in weights.items():
        case_expr = case_expr.when(F.col("source").eqNullSafe(source), float(weight))
    return case_expr.otherwise(float(default))


def round_robin_weights(*weights: float) -> Column:
    """Build a `weight` expression for `plan_mix` that cycles `weights` over sources in code point order, nulls last."""
    return F.get(
        F.lit(list(map(float, weights))), ((F.col(RANK) - 1) % len(weights)).cast("int")
    )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget_ratio: float,
    max_epochs: int,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute copies per document, splitting `budget_ratio` times the corpus size across sources by `weight`.

    `size` is a document's token count and defaults to its word count. Each target is capped at `max_epochs` times
    the source size, and the excess is redistributed by weight. A source is repeated for as many full epochs as its
    target allows. For the remainder, `sample_to_budget` picks how many documents of each size to sample, and `seed`
    determines which ones. Each task sees only a source's size histogram, regardless of its document count.

    Returns one row per input row with `doc_id`, `size`, `source_size`, `target`, `taken` (size times copies),
    `copies`, `source` and `fingerprint`, which `apply_mix` uses to distinguish rows with the same id. A null source
    is treated as a separate source. Null and empty texts have size 0 and are never sampled. Duplicate rows and rows
    with a null id each count as a document. Other columns are ignored. Empty input yields empty output.
    """
    ship_library(docs.sparkSession)
    size = (
        F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN))
        if size is None
        else F.greatest(size, F.lit(0))
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias(
        "origin"
    )
    doc_sizes = materialize(
        docs.select(
            F.col("doc_id").cast("bigint"),
            _fingerprint(),
            source_key,
            size.cast("bigint").alias("size"),
        )
    )
    histogram = materialize(
        doc_sizes.groupBy("origin", "size").agg(F.count("*").alias("documents"))
    )

    def assign_source_quotas(source_histogram: pa.Table) -> pa.Table:
        return _assign_quotas(source_histogram.sort_by("size"), seed)

    with_targets = histogram.join(
        _compute_source_targets(histogram, weight, budget_ratio, max_epochs), "origin"
    )
    quotas = with_targets.groupBy("origin").applyInArrow(
        assign_source_quotas, _QUOTAS_SCHEMA
    )
    copies = F.col("epochs") + (F.col("turn") < F.col("quota")).cast("bigint")
    return with_random_row_number(
        doc_sizes, ["origin", "size"], ["doc_id", "fingerprint"], seed, quotas
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * copies).alias("taken"),
        copies.alias("copies"),
        "origin.source",
        "fingerprint",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of `docs` the number of times given by `plan`, preserving all columns.

    Rows with the same id, source and text are deduplicated, and the remaining row gets their combined copy count.
    """
    # Null ids join as 0. The fingerprint distinguishes them from a document whose id really is 0.
    doc_id = F.zeroifnull(F.col("doc_id").cast("bigint")).alias("doc_id")
    join_keys = ["doc_id", "fingerprint"]
    copy_counts = (
        plan.filter(F.col("copies") > 0)
        .groupBy(doc_id, "fingerprint")
        .agg(F.sum("copies").alias("copies"))
    )
    packed = docs.select(doc_id, _fingerprint(), pack_row())
    sampled = (
        DuplicateIds(packed)
        .treat(packed, lambda df: deduplicate_by_keys(df, *join_keys))
        .join(copy_counts.hint("merge"), join_keys)
    )
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        *unpack_row(docs.columns)
    )


def _fingerprint() -> Column:
    return F.xxhash64("doc_id", "source", sanitize_text()).alias("fingerprint")


def _compute_source_targets(
    histogram: DataFrame, weight: Column, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and target, raising the budget per unit weight until no more sources hit their cap."""
    source_sizes = histogram.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    ranked = with_rank(
        source_sizes.select("*", "origin.source"), [F.col("source").asc_nulls_last()]
    )
    sources = materialize(
        ranked.select(
            "origin", "source_size", F.greatest(weight, F.lit(0.0)).alias("weight")
        )
    )

    cap = F.col("source_size") * max_epochs
    unit_budget = 0.0
    while True:
        is_capped = cap <= F.col("weight") * unit_budget
        corpus_size, capped_total, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_unit_budget := (budget_ratio * corpus_size - capped_total)
                / uncapped_weight
            )
            <= unit_budget
        ):
            return sources.select(
                "origin",
                "source_size",
                F.least(cap, F.col("weight") * unit_budget).alias("target"),
            )
        unit_budget = next_unit_budget


def _assign_quotas(histogram: pa.Table, seed: int) -> pa.Table:
    """For each document size in one source, compute the full `epochs` and the `quota` of documents to sample once more."""
    source = histogram.slice(0, 1).to_pylist()[0]
    sizes = histogram["size"].to_numpy()
    counts = histogram["documents"].to_numpy()
    epochs, remainder = divmod(source["target"], max(source["source_size"], 1))
    rng = np.random.default_rng([seed, zlib.crc32(repr(source["origin"]).encode())])
    quotas = np.zeros_like(counts)
    has_text = sizes > 0
    quotas[has_text] = sample_to_budget(
        sizes[has_text], counts[has_text], remainder, rng
    )
    result = histogram.select(["origin", "size", "source_size", "target"])
    return result.append_column(
        "epochs", pa.array(has_text * int(epochs))
    ).append_column("quota", pa.array(quotas))
