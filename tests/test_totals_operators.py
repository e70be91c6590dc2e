from tests.builders import make_df, collect_sorted_rows
from tillroll.operators import totals


def test_date_range_is_inclusive_and_excludes_nulls(spark):
    days_df = make_df(spark, "day bigint", [(None,), (1,), (2,), (3,), (4,)])
    assert collect_sorted_rows(totals.filter_date_range(days_df, "day", 2, 3)) == [
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(totals.filter_date_range(days_df, "day", 3, 2)) == []


def test_projection_keeps_duplicate_rows_and_deduplicates_columns(spark):
    df = make_df(spark, "a int, b int, c int", [(1, 2, None), (1, 2, 3), (None, 2, 3)])
    assert collect_sorted_rows(
        totals.project_measure(totals.filter_not_null(df, "a", "b"), ["a", "a"], "b")
    ) == [(1, 2), (1, 2)]


def test_sums_are_exact_and_skip_nulls(spark):
    df = make_df(
        spark,
        "key int, n int",
        [(1, 2**31 - 1), (1, 671089), (2, None), (None, 5), (3, 0)],
    )
    assert collect_sorted_rows(totals.sum_by(df, "key", "n", count="rows")) == [
        (1, 2**31 - 1 + 671089, 2),
        (3, 0, 1),
    ]


def test_zero_totals_are_dropped_after_rounding(spark):
    df = make_df(spark, "total double", [(0.004,), (-0.005,), (0.005,), (-20.0,)])
    assert collect_sorted_rows(
        totals.drop_zero_totals(totals.round_cents(df, "total"), "total")
    ) == [("-20.00",), ("0.01",)]


def test_rounding_preserves_exact_values(spark):
    df = make_df(
        spark, "a decimal(28,2), b bigint", [("-12345678901234567890.05", 2**63 - 1)]
    )
    rounded_df = totals.round_cents(totals.round_cents(df, "a"), "b")
    assert collect_sorted_rows(rounded_df) == [
        ("-12345678901234567890.05", f"{2**63 - 1}.00")
    ]


def test_join_and_add_totals_treat_missing_keys_as_zero(spark):
    left_df = make_df(spark, "key int, a int", [(1, 10), (2, 20)])
    right_df = make_df(spark, "key int, b int", [(2, 5), (3, 7)])
    assert collect_sorted_rows(totals.join_totals(left_df, right_df, "key")) == [
        (1, 10, 0),
        (2, 20, 5),
        (3, 0, 7),
    ]
    assert collect_sorted_rows(
        totals.add_totals(left_df, right_df.toDF("key", "a"), ["key"])
    ) == [(1, 10), (2, 25), (3, 7)]
