"""Boundary-value tests for each business rule, with hand-computed expected results."""

from datetime import datetime, timedelta

from tests.awkward import write_warehouse
from tests.builders import (
    make_df,
    make_raw_record,
    collect_sorted_rows,
    make_sale_row,
    make_sales_df,
)
from tillroll.measures import STORE_PROFIT
from tillroll.plans.baskets import association_rules
from tillroll.plans.deliveries import delivery_audit
from tillroll.plans.rankings import item_share_classes, rank_changes_from_corrections
from tillroll.plans.store_days import store_running_profit, unusual_store_days
from tillroll.queries.streams import stream_day_profit_with_late_records
from tillroll.schemas import SALES_CHANGES_SCHEMA, TABLE_SCHEMAS

NEW_YEAR = datetime(1998, 1, 1)
NEW_YEAR_KEY = 2450815


def test_item_starting_at_exactly_80_or_95_percent_falls_in_next_abc_class(spark):
    def classify_items(*quantities):
        sales_df = make_sales_df(
            spark,
            *(
                make_sale_row(day=1, item=item, quantity=quantity)
                for item, quantity in enumerate(quantities)
            )
        )
        return "".join(
            row[-1] for row in collect_sorted_rows(item_share_classes(sales_df, 1, 1))
        )

    assert classify_items(80, 15, 5) == "ABC"
    assert classify_items(79, 15, 6) == "AAB"


def test_outlier_requires_deviation_above_six_mads_and_at_least_ten_days(spark):
    # Including the last two days, each store has a median of 100 and a median absolute deviation (MAD) of 1.
    baseline_profits = [99, 99, 99, 100, 100, 101, 101, 101]
    profits_by_store = {
        1: [*baseline_profits, 94, 106],
        2: [*baseline_profits, "93.99", "106.01"],
        3: [*baseline_profits[1:], 0, 500],
    }
    rows = [
        make_sale_row(store=store, day=day, profit=profit)
        for store, daily_profits in profits_by_store.items()
        for day, profit in enumerate(daily_profits)
    ]
    assert collect_sorted_rows(
        unusual_store_days(make_sales_df(spark, *rows), 0, 9)
    ) == [
        (2, 8, "93.99", "100.00", "1.00"),
        (2, 9, "106.01", "100.00", "1.00"),
    ]


def test_trailing_profit_window_includes_27_preceding_days_but_not_28(spark):
    sales_df = make_sales_df(
        spark,
        *(
            make_sale_row(store=1, day=day, profit=profit)
            for day, profit in ((0, 1), (27, 10), (28, 100))
        )
    )
    totals = [row[3:] for row in collect_sorted_rows(store_running_profit(sales_df))]
    assert totals == [("1.00", "1.00"), ("11.00", "11.00"), ("111.00", "110.00")]


def test_record_is_late_at_exactly_15_days(spark, tmp_path):
    deadline = NEW_YEAR + timedelta(days=15)
    lines = [
        {
            "line_id": profit,
            "file_name": "a",
            "delivered_at": delivered_at,
            "line": make_raw_record(day=NEW_YEAR_KEY, profit=profit),
        }
        for profit, delivered_at in (
            (1, deadline - timedelta(seconds=1)),
            (10, deadline),
        )
    ]
    result_df = stream_day_profit_with_late_records(
        spark, str(write_warehouse(tmp_path, {"store_sales_text": lines}))
    )
    assert collect_sorted_rows(result_df) == [
        (NEW_YEAR_KEY, "1.00", "10.00", "11.00", 1)
    ]


def test_records_with_same_delivery_timestamp_are_not_counted_as_resent(spark):
    later_timestamp = NEW_YEAR + timedelta(microseconds=1)
    lines = [("a", NEW_YEAR, "5| 5|"), ("b", NEW_YEAR, "5|"), ("b", NEW_YEAR, "")]
    lines += [("c", later_timestamp, "5| 6|"), ("c", later_timestamp, "")]
    audit_df = delivery_audit(
        make_df(
            spark,
            TABLE_SCHEMAS["store_sales_text"],
            [(line_id, *line) for line_id, line in enumerate(lines)],
        )
    )
    assert collect_sorted_rows(audit_df) == [
        ("a", 1, 2, 5, 5, 0),
        ("b", 2, 1, 5, 5, 0),
        ("c", 2, 2, 5, 6, 1),
    ]


def test_association_rule_with_exactly_50_percent_confidence_is_included(spark):
    baskets = [[1, 2]] * 5 + [[1]] * 5 + [[2]] * 6
    rows = [
        make_sale_row(day=1, ticket=ticket, item=item)
        for ticket, items in enumerate(baskets)
        for item in items
    ]
    assert collect_sorted_rows(
        association_rules(make_sales_df(spark, *rows), 1, 1)
    ) == [("1", 2, 5, 0.5, 0.5 * 16 / 11)]


def test_store_is_unranked_when_its_only_sale_is_deleted(spark):
    sales_df = make_sales_df(
        spark,
        *(
            make_sale_row(day=1, ticket=key, item=1, store=key, profit=30 - 10 * key)
            for key in (1, 2)
        )
    )
    changes_df = make_df(
        spark,
        SALES_CHANGES_SCHEMA,
        [make_sale_row(change_id=1, is_deleted=True, ticket=1, item=1)],
    )
    assert collect_sorted_rows(
        rank_changes_from_corrections(sales_df, changes_df, STORE_PROFIT, 1, 1)
    ) == [
        (1, "20.00", "0.00", 1, None, None),
        (2, "10.00", "10.00", 2, 1, 1),
    ]
