"""Batch processing of report requests, with one scan of the sales per batch.

Requests are job parameters, so they are collected to the driver. Their date bounds split the date axis into
intervals. Sales are pre-aggregated per interval and key, and only those sums are joined to the requested ranges.
Requests that differ only in their limit share one range query, which is computed once up to the highest limit.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.conditions import all_not_null, matching_condition_names
from tillroll.measures import MEASURES, STORE_PROFIT, STORE_REPORT, Measure
from tillroll.operators.ranking import (
    RANK,
    ranking_order,
    top_k_by_order,
    can_push_down_limit,
    with_rank,
)
from tillroll.operators.totals import drop_zero_totals, filter_date_range, sum_by
from tillroll.plans.stores import with_employees
from tillroll.plans.totals import to_measure_schema
from tillroll.schemas import DAY, MONEY_TYPE, STORE, TOTAL_TYPE
from tillroll.sources.records import REASON
from tillroll.workspace import materialize

DATE_RANGE_COLUMNS = ("start_date_sk", "end_date_sk")
MEASURES_BY_REPORT = {measure.report: measure for measure in MEASURES}

# The query-to-interval mapping is broadcast, and this batch size caps it at a million rows.
# Additional requests are handled in further scans, never dropped.
REQUESTS_PER_SCAN = 1_000


class _RangeQuery(NamedTuple):
    """A measure over a date range, with the row limit of each request for it, keyed by request id."""

    number: int
    measure: Measure
    start: int
    end: int
    limits: dict[int, int]


def requested_rankings(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the top `row_limit` keys, with their ranks and totals, for each ranking request."""
    order = ranking_order("group_key", "total")
    results = (
        _run_range_queries(queries, sales, order, with_zeros=True)
        for queries in _batch_range_queries(requests, MEASURES_BY_REPORT)
    )
    return reduce(DataFrame.union, results)


def requested_store_reports(
    requests: DataFrame, sales: DataFrame, store: DataFrame
) -> DataFrame:
    """Return the `row_limit` lowest store keys with non-zero profit for each store report request."""
    batches = _batch_range_queries(requests, {STORE_REPORT: STORE_PROFIT})
    results = (
        _run_range_queries(queries, sales, [F.col("group_key")], with_zeros=False)
        for queries in batches
    )
    profits = to_measure_schema(
        reduce(DataFrame.union, results), STORE_PROFIT, F.col("request_id"), F.col(RANK)
    )
    return with_employees(profits, store).select(
        "request_id", RANK, STORE, "net_profit", "employees"
    )


def get_request_statuses(
    requests: DataFrame, results: DataFrame, reports: Sequence[str]
) -> DataFrame:
    """Return each request's `status` and result row count (`answer_rows`) for a run that handles `reports`.

    The status is `answered` (even with no rows), `refused` (with a `reason`) or `other_report` (for another run).
    """
    error_conditions = {
        "null_argument": ~all_not_null("report", "row_limit", *DATE_RANGE_COLUMNS),
        "unknown_report": ~F.col("report").isin(*MEASURES_BY_REPORT, STORE_REPORT),
    }
    status = (
        F.when(F.col(REASON).isNotNull(), "refused")
        .when(F.col("report").isin(*reports), "answered")
        .otherwise("other_report")
    )
    statuses = requests.withColumn(
        REASON, matching_condition_names(error_conditions)
    ).select("request_id", status.alias("status"), REASON)
    combined = statuses.unionByName(
        results.select("request_id", RANK), allowMissingColumns=True
    )
    return combined.groupBy("request_id").agg(
        F.max("status").alias("status"),
        F.count(RANK).alias("answer_rows"),
        F.max(REASON).alias(REASON),
    )


def _batch_range_queries(
    requests: DataFrame, measures: Mapping[str, Measure]
) -> Iterator[list[_RangeQuery]]:
    """Yield one batch of range queries per scan for the given reports, skipping requests that cannot return rows."""
    is_eligible = (
        F.col("report").isin(*measures)
        & (F.col("row_limit") > 0)
        & (F.col(DATE_RANGE_COLUMNS[0]) <= F.col(DATE_RANGE_COLUMNS[1]))
    )
    pending = eligible = requests.filter(is_eligible).select(
        "request_id", "row_limit", "report", *DATE_RANGE_COLUMNS
    )
    while True:
        rows, limits_by_query = pending.orderBy("request_id").take(
            REQUESTS_PER_SCAN
        ), defaultdict(dict)
        for request_id, row_limit, report, start, end in rows:
            limits_by_query[measures[report], start, end][request_id] = row_limit
        yield [
            _RangeQuery(query_id, *query_key, limits)
            for query_id, (query_key, limits) in enumerate(limits_by_query.items())
        ]
        if len(rows) < REQUESTS_PER_SCAN:
            return
        pending = eligible.filter(F.col("request_id") > rows[-1].request_id)


def _run_range_queries(
    queries: Sequence[_RangeQuery],
    sales: DataFrame,
    order: Sequence[Column],
    with_zeros: bool,
) -> DataFrame:
    """Run a batch of queries, pushing small limits down before the shuffle and ranking larger results in slices."""
    spark = sales.sparkSession
    boundaries = _get_interval_boundaries(queries)
    interval_sums = materialize(_sum_by_interval(sales, boundaries))

    def compute_totals(selected_queries: Sequence[_RangeQuery]) -> DataFrame:
        query_intervals = [
            (query_id, MEASURES.index(measure), interval)
            for query_id, measure, start, end, _ in selected_queries
            for interval in range(
                bisect_right(boundaries[measure], start) - 1,
                bisect_right(boundaries[measure], end),
            )
        ]
        joined = interval_sums.join(
            _broadcast_lookup(
                spark, query_intervals, "question", "measure", "interval"
            ),
            ["measure", "interval"],
        )
        totals = joined.groupBy("question", "group_key").agg(
            F.sum("total").cast(TOTAL_TYPE).alias("total")
        )
        return totals if with_zeros else drop_zero_totals(totals, "total")

    small_queries = [
        query
        for query in queries
        if can_push_down_limit(max(query.limits.values()), in_groups=True)
    ]
    max_limit = max(
        (limit for query in small_queries for limit in query.limits.values()), default=0
    )
    ranked = top_k_by_order(
        compute_totals(small_queries), order, max_limit, ["question"]
    )
    if large_queries := [query for query in queries if query not in small_queries]:
        ranked = ranked.union(
            with_rank(
                compute_totals(large_queries), order, ["question"], few_groups=True
            )
        )

    request_limits = [
        (query.number, *request_limit)
        for query in queries
        for request_limit in query.limits.items()
    ]
    results = ranked.join(
        _broadcast_lookup(spark, request_limits, "question", "request_id", "row_limit"),
        "question",
    )
    return results.filter(F.col(RANK) <= F.col("row_limit")).select(
        "request_id", RANK, "group_key", "total"
    )


def _get_interval_boundaries(
    queries: Sequence[_RangeQuery],
) -> dict[Measure, list[int]]:
    """Return each measure's sorted interval start dates, followed by the exclusive end of its last interval."""
    boundaries = defaultdict(set)
    for query in queries:
        boundaries[query.measure].update((query.start, query.end + 1))
    return {measure: sorted(days) for measure, days in boundaries.items()} or {
        STORE_PROFIT: [0, 0]
    }


def _sum_by_interval(
    sales: DataFrame, boundaries: Mapping[Measure, list[int]]
) -> DataFrame:
    measure_structs = [
        F.struct(
            F.lit(MEASURES.index(measure)).alias("measure"),
            F.expr(_interval_search_sql(days, 0, len(days) - 1)).alias("interval"),
            F.col(measure.key).alias("group_key"),
            F.when(
                F.col(DAY).between(days[0], days[-1] - 1),
                F.col(measure.value).cast(MONEY_TYPE),
            ).alias("value"),
        )
        for measure, days in boundaries.items()
    ]
    sales_in_range = filter_date_range(
        sales,
        DAY,
        min(map(min, boundaries.values())),
        max(map(max, boundaries.values())) - 1,
    )
    return sum_by(
        sales_in_range.select(F.inline(F.array(*measure_structs))),
        ["measure", "interval", "group_key"],
        "value",
    )


def _interval_search_sql(boundaries: Sequence[int], low: int, high: int) -> str:
    """Build a SQL expression that binary searches for a row's interval index in [`low`, `high`)."""
    if high - low == 1:
        return str(low)
    middle = (low + high) // 2
    left_sql = _interval_search_sql(boundaries, low, middle)
    right_sql = _interval_search_sql(boundaries, middle, high)
    return f"if({DAY} < {boundaries[middle]}L, {left_sql}, {right_sql})"


def _broadcast_lookup(
    spark: SparkSession, rows: Sequence[tuple[int, ...]], *column_names: str
) -> DataFrame:
    columns = {
        name: pa.array([row[index] for row in rows], pa.int64())
        for index, name in enumerate(column_names)
    }
    return F.broadcast(spark.createDataFrame(pa.table(columns)))
