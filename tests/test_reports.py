"""Tests for the four reports, built from tables and from files. The malformed records are synthetic."""

import gzip
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import golden
from tests.builders import (
    list_files,
    write_text_file,
    read_output_lines,
    make_raw_record,
    collect_sorted_rows,
    make_sale_row,
    make_sales_df,
)
from tests.golden import END, START
from tillroll.jobs import all_reports
from tillroll.jobs.all_reports import FINISHED_NOTE, ReportsFailedError, run_all_reports
from tillroll.jobs.reports import run_ranking_report, run_store_report
from tillroll.measures import DAY_PROFIT, ITEM_QUANTITY, STORE_PROFIT
from tillroll.operators.totals import add_totals
from tillroll.plans import rankings
from tillroll.plans.stores import store_profit_with_employees
from tillroll.plans.totals import compute_range_totals
from tillroll.schemas import STORE
from tillroll.sources.records import MalformedRecordError
from tillroll.sources.sales_text import read_store_sales
from tillroll.sources.store_text import read_store

EXPECTED_RANKINGS = {
    STORE_PROFIT: golden.TOP_STORES,
    ITEM_QUANTITY: golden.TOP_ITEMS,
    DAY_PROFIT: golden.TOP_DAYS,
}


@pytest.fixture
def sales_path(tmp_path):
    write_text_file(tmp_path / "sales", "a.dat", golden.SALES_LINES[::2])
    return write_text_file(tmp_path / "sales", "b.dat", golden.SALES_LINES[1::2])


@pytest.fixture
def store_path(tmp_path):
    return write_text_file(tmp_path / "stores", "store.dat", golden.STORE_LINES)


@pytest.mark.parametrize("k", [10, 2, 0, -1])
def test_reports_from_tables(spark, sales_path, store_path, k):
    sales_df = read_store_sales(spark, sales_path)
    store_df = read_store(spark, store_path)
    first_k = slice(max(k, 0))
    assert (
        collect_sorted_rows(rankings.top_stores_by_profit(sales_df, k, START, END))
        == golden.TOP_STORES[first_k]
    )
    assert (
        collect_sorted_rows(rankings.top_items_by_quantity(sales_df, k, START, END))
        == golden.TOP_ITEMS[first_k]
    )
    assert (
        collect_sorted_rows(rankings.top_days_by_profit(sales_df, k, START, END))
        == golden.TOP_DAYS[first_k]
    )
    assert (
        collect_sorted_rows(
            store_profit_with_employees(sales_df, store_df, k, START, END)
        )
        == golden.STORE_EMPLOYEES[first_k]
    )


@given(
    st.lists(st.tuples(*[st.none() | st.integers(-3, 12)] * 3), max_size=40),
    st.integers(0, 9),
)
def test_totals_are_additive_across_adjacent_ranges(spark, rows, split_day):
    sales_df = make_sales_df(
        spark,
        *(
            make_sale_row(day=day, store=store, profit=profit)
            for day, store, profit in rows
        ),
    )
    partial_totals = [
        compute_range_totals(sales_df, STORE_PROFIT, *bounds)
        for bounds in [(0, split_day), (split_day + 1, 10)]
    ]
    assert collect_sorted_rows(
        add_totals(*partial_totals, [STORE])
    ) == collect_sorted_rows(
        compute_range_totals(sales_df.repartition(3), STORE_PROFIT, 0, 10)
    )


@pytest.mark.parametrize(
    "measure", EXPECTED_RANKINGS, ids=lambda measure: measure.report
)
def test_ranking_job_saves_all_totals_and_reports_top_k(
    spark, sales_path, output, measure
):
    report_df = run_ranking_report(spark, measure, 2, START, END, sales_path, output)
    assert (
        collect_sorted_rows(report_df.drop("report_line"))
        == EXPECTED_RANKINGS[measure][:2]
    )
    assert sorted(read_output_lines(f"{output}/out1")) == sorted(
        f"{key}\t{total}" for _, key, total in EXPECTED_RANKINGS[measure]
    )
    assert (
        read_output_lines(f"{output}/out2")
        == golden.EXPECTED_REPORT_LINES[measure.report][:2]
    )


def test_store_job_saves_zero_profit_stores_but_omits_them_from_report(
    spark, sales_path, store_path, output
):
    run_store_report(spark, 10, START, END, sales_path, store_path, output)
    assert "3\t0.00" in read_output_lines(f"{output}/out1")
    assert (
        read_output_lines(f"{output}/out2")
        == golden.EXPECTED_REPORT_LINES["store_employees"]
    )


@pytest.mark.parametrize(
    "k, start, end, totals",
    [(0, START, END, 6), (-1, START, END, 6), (5, END, START, 0)],
)
def test_empty_reports(spark, sales_path, store_path, tmp_path, k, start, end, totals):
    run_ranking_report(
        spark, STORE_PROFIT, k, start, end, sales_path, f"{tmp_path}/ranking"
    )
    run_store_report(
        spark, k, start, end, sales_path, store_path, f"{tmp_path}/listing"
    )
    for job in ("ranking", "listing"):
        assert (
            len(read_output_lines(tmp_path / job / "out1")),
            read_output_lines(tmp_path / job / "out2"),
        ) == (totals, [])


@pytest.mark.parametrize("taken", ["out1", "out2"])
def test_job_fails_if_output_already_exists(spark, sales_path, output, taken):
    write_text_file(Path(output, taken), "part-0", ["kept"])
    with pytest.raises(FileExistsError):
        run_ranking_report(
            spark, STORE_PROFIT, 2, START, END, sales_path, output, quarantine=True
        )
    assert list_files(output) == {Path(output, taken, "part-0")}


@pytest.mark.parametrize(
    "broken, reason",
    [
        (make_raw_record(day="1998-07-05", store=2, profit=1), "date"),
        (make_raw_record(day=START, store=2, profit="12,50"), "profit"),
        (make_raw_record(day=START, store="S13", profit=1), "store"),
        (f"{START}||1|||||2|||5", "profit"),
    ],
)
def test_malformed_field_fails_job_unless_quarantined(
    spark, sales_path, output, broken, reason
):
    write_text_file(Path(sales_path), "c.dat", [broken, broken])
    with pytest.raises(MalformedRecordError, match=f"c.dat.*{reason}"):
        run_ranking_report(spark, STORE_PROFIT, 10, START, END, sales_path, output)
    assert not Path(output).exists()

    run_ranking_report(
        spark, STORE_PROFIT, 10, START, END, sales_path, output, quarantine=True
    )
    assert (
        read_output_lines(f"{output}/out2")
        == golden.EXPECTED_REPORT_LINES["top_stores"]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{output}/quarantine")) == [
        ("c.dat", broken, reason, 2)
    ]


def test_malformed_values_unused_by_report_are_ignored(spark, sales_path, output):
    ignored_records = [
        make_raw_record(day=END + 1, profit="x"),
        "|x",
        make_raw_record(day=START, store="x"),
        make_raw_record(day=START, item="x"),
    ]
    write_text_file(Path(sales_path), "c.dat", ignored_records)
    run_ranking_report(spark, STORE_PROFIT, 10, START, END, sales_path, output)
    assert (
        read_output_lines(f"{output}/out2")
        == golden.EXPECTED_REPORT_LINES["top_stores"]
    )


def test_malformed_store_record_fails_job_unless_quarantined(
    spark, sales_path, store_path, output
):
    write_text_file(Path(store_path), "more.dat", ["", "2||||||about 49"])
    with pytest.raises(MalformedRecordError, match="head_count"):
        run_store_report(spark, 10, START, END, sales_path, store_path, output)
    run_store_report(
        spark, 10, START, END, sales_path, store_path, output, quarantine=True
    )
    assert (
        read_output_lines(f"{output}/out2")
        == golden.EXPECTED_REPORT_LINES["store_employees"]
    )
    assert spark.read.parquet(f"{output}/quarantine").count() == 1


def test_store_record_without_employee_count_is_skipped_even_if_key_is_malformed(
    spark, sales_path, store_path, output
):
    write_text_file(Path(store_path), "more.dat", ["S13|||||made-up junk key||"])
    run_store_report(spark, 10, START, END, sales_path, store_path, output)
    assert (
        read_output_lines(f"{output}/out2")
        == golden.EXPECTED_REPORT_LINES["store_employees"]
    )


def test_supports_glob_patterns_and_compressed_inputs(spark, tmp_path, output):
    write_text_file(tmp_path / "week-1", "sales.dat", golden.SALES_LINES[:5])
    write_text_file(tmp_path / "week-2", "notes.txt", ["not sales"])
    for name, lines in (
        ("sales.dat.gz", golden.SALES_LINES[5:]),
        ("stores.gz", golden.STORE_LINES),
    ):
        (tmp_path / "week-2" / name).write_bytes(
            gzip.compress("\n".join(lines).encode())
        )
    run_all_reports(
        spark,
        10,
        START,
        END,
        f"{tmp_path}/week-*/sales*",
        f"{tmp_path}/week-2/stores.gz",
        output,
    )
    assert {
        name: read_output_lines(f"{output}/{name}/out2")
        for name in golden.EXPECTED_REPORT_LINES
    } == golden.EXPECTED_REPORT_LINES


class TestAllReports:
    @pytest.fixture
    def run(self, spark, sales_path, store_path, output):
        def run_reports(k=10, end=END, stores=store_path):
            return collect_sorted_rows(
                run_all_reports(spark, k, START, end, sales_path, stores, output)
            )

        return run_reports

    @staticmethod
    def printed(output):
        return {
            name: read_output_lines(f"{output}/{name}/out2")
            for name in golden.EXPECTED_REPORT_LINES
        }

    def test_rerun_after_success_reads_no_sales_and_writes_nothing(
        self, run, output, monkeypatch
    ):
        rows = run()
        assert self.printed(output) == golden.EXPECTED_REPORT_LINES
        output_files = list_files(output)
        monkeypatch.delattr(all_reports, "tally_text")
        assert (run(), list_files(output)) == (rows, output_files)

    @pytest.mark.parametrize(
        "step", ["write_totals", "write_report", "folders.write_note"]
    )
    def test_rerun_recovers_from_failure_at_any_step(
        self, run, output, monkeypatch, step
    ):
        def raise_os_error(*_, **__):
            raise OSError("stopped")

        with monkeypatch.context() as patch, pytest.raises(ReportsFailedError):
            patch.setattr(f"tillroll.jobs.all_reports.{step}", raise_os_error)
            run()
        run()
        assert self.printed(output) == golden.EXPECTED_REPORT_LINES

    def test_rerun_rewrites_only_incomplete_output(self, run, output):
        run()
        completed_files = list_files(f"{output}/top_days") | list_files(
            f"{output}/top_items/out1"
        )
        Path(output, "top_items/out2", FINISHED_NOTE).unlink()
        write_text_file(Path(output, "top_items/out2"), "part-99999", ["half a li"])
        run()
        assert self.printed(output) == golden.EXPECTED_REPORT_LINES
        assert completed_files <= list_files(output)

    def test_changing_k_rewrites_reports_and_reuses_totals(self, run, output):
        run()
        totals_files = list_files(f"{output}/top_stores/out1")
        run(k=1)
        assert self.printed(output) == {
            name: lines[:1] for name, lines in golden.EXPECTED_REPORT_LINES.items()
        }
        assert list_files(f"{output}/top_stores/out1") == totals_files

    def test_changing_date_range_or_input_recomputes_totals(
        self, run, sales_path, store_path
    ):
        assert ("top_items", 1, 1, "61.00", None) in run(end=END + 1)
        assert ("top_items", 1, 1, "11.00", None) in run()
        write_text_file(
            Path(sales_path), "c.dat", [make_raw_record(day=START, item=1, quantity=1)]
        )
        write_text_file(Path(store_path), "more.dat", ["2||||||1"])
        assert {
            ("top_items", 1, 1, "12.00", None),
            ("store_employees", 1, 2, "15.50", 251),
        } <= set(run())

    def test_failed_report_does_not_block_other_reports(self, run, output, tmp_path):
        with pytest.raises(ReportsFailedError, match="failed: store_employees."):
            run(stores=f"{tmp_path}/missing")
        assert (
            read_output_lines(f"{output}/top_days/out2")
            == golden.EXPECTED_REPORT_LINES["top_days"]
        )

    def test_malformed_records_are_quarantined_per_report(
        self, spark, run, sales_path, output
    ):
        write_text_file(
            Path(sales_path),
            "c.dat",
            [make_raw_record(day=START, store="S13", profit=0)],
        )
        run()
        quarantine_counts = {
            name: spark.read.parquet(f"{output}/{name}/quarantine").count()
            for name in golden.EXPECTED_REPORT_LINES
        }
        assert quarantine_counts == {
            "top_stores": 1,
            "top_items": 0,
            "top_days": 0,
            "store_employees": 1,
        }
