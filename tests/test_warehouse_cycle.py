"""Integration tests for chained jobs and reruns on changed inputs. The malformed lines here are synthetic."""

import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests import golden
from tests.awkward import write_warehouse
from tests.builders import (
    make_arrow_table,
    list_files,
    make_df,
    write_text_file,
    read_output_lines,
    get_physical_plan,
    make_raw_record,
    collect_sorted_rows,
    make_sale_row,
    make_sales_df,
)
from tillroll.jobs import archives, corrections, loads
from tillroll.jobs.archives import (
    ArchiveMismatchError,
    archive_deliveries,
    get_archive_glob,
)
from tillroll.jobs.refresh import refresh_warehouse
from tillroll.jobs.reports import run_ranking_report
from tillroll.measures import STORE_PROFIT
from tillroll.queries.catalog import QUERIES
from tillroll.queries.defaults import END, START
from tillroll.schemas import SALES_CHANGES_SCHEMA, TABLE_SCHEMAS
from tillroll.sources.folders import ArgumentMismatchError
from tillroll.sources.warehouse import read_table


def make_change_row(change_id, ticket, is_deleted=False, **values):
    return make_sale_row(
        change_id=change_id, is_deleted=is_deleted, ticket=ticket, item=1, **values
    )


def test_ranking_loaded_and_corrected_sales_prunes_year_partitions(spark, tmp_path):
    lines = [
        make_raw_record(day=day, ticket=n, item=1, store=n, profit=n)
        for n, day in enumerate((START - 1, START, END))
    ]
    loaded_dir = f"{tmp_path}/loaded"
    corrected_dir = f"{tmp_path}/corrected"
    loads.load_sales(
        spark, write_text_file(tmp_path / "in", "a.dat", lines), loaded_dir
    )
    changes_df = make_df(
        spark,
        SALES_CHANGES_SCHEMA,
        [
            make_change_row(1, 2, True),
            make_change_row(2, 3, day=END, store=3, profit=30),
        ],
    )
    corrections.apply_sales_changes(
        read_table(spark, loaded_dir, "store_sales"), changes_df, corrected_dir
    )
    for data_dir, expected_top_row in (
        (loaded_dir, (1, 2, "2.00")),
        (corrected_dir, (1, 3, "30.00")),
    ):
        ranking_df = QUERIES["top_stores_by_profit"](spark, data_dir)
        assert re.search(
            r"PartitionFilters: .*sold_year#\d+ >= 1998.* <= 2000",
            get_physical_plan(ranking_df),
        )
        assert collect_sorted_rows(ranking_df) == [expected_top_row, (2, 1, "1.00")]


def test_all_reports_recompute_only_when_input_tables_change(spark, tmp_path, output):
    def make_sales_rows(profit):
        return [
            {"line_id": 1, "line": make_raw_record(day=START, store=2, profit=profit)}
        ]

    def get_store_report(data_dir):
        return collect_sorted_rows(
            QUERIES["all_reports_restartable_job"](spark, str(data_dir), output=output)
        )[0][3:]

    tables = {
        "store_sales_text": make_sales_rows(5),
        "store_text": [{"line_id": 1, "line": golden.STORE_LINES[0]}],
    }
    first_dir, second_dir = (
        write_warehouse(tmp_path / name, tables) for name in ("first", "second")
    )
    assert get_store_report(first_dir) == get_store_report(second_dir) == ("5.00", 200)
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS["store_sales_text"], make_sales_rows(7)),
        second_dir / "store_sales_text.parquet/0.parquet",
    )
    assert get_store_report(second_dir) == ("7.00", 200)
    files_before = list_files(output)
    assert (get_store_report(second_dir), list_files(output)) == (
        ("7.00", 200),
        files_before,
    )


def test_load_rejects_rerun_with_different_warehouse(
    spark, empty_warehouse, awkward_warehouse, output
):
    QUERIES["load_store_sales"](spark, str(empty_warehouse), output=output)
    with pytest.raises(ArgumentMismatchError):
        QUERIES["load_store_sales"](spark, str(awkward_warehouse), output=output)


def test_query_reads_text_files_from_sales_path(spark, tmp_path, output):
    input_dir = write_text_file(tmp_path / "in", "a.dat", golden.SALES_LINES)
    QUERIES["top_items_report_job"](
        spark,
        "",
        start=golden.START,
        end=golden.END,
        sales_path=input_dir,
        output=output,
    )
    assert (
        read_output_lines(f"{output}/out2") == golden.EXPECTED_REPORT_LINES["top_items"]
    )


def test_refresh_does_not_duplicate_sales_or_restore_deleted_sales(
    spark, tmp_path, output, stopped_before
):
    def make_sale_fields(ticket, quantity):
        return {
            "day": START,
            "ticket": ticket,
            "item": 1,
            "store": 2,
            "quantity": quantity,
            "profit": 1,
        }

    tables = {
        "store_sales": [make_sale_row(**make_sale_fields(1, 1))],
        "store_sales_changes": [make_change_row(1, 3, True)],
    }
    input_paths = [
        f"{write_warehouse(tmp_path / name, tables)}/{name}.parquet" for name in tables
    ]
    write_text_file(
        tmp_path / "in",
        "b.dat",
        [
            make_raw_record(**make_sale_fields(2, 900)),
            make_raw_record(**make_sale_fields(1, 900)),
            make_raw_record(**make_sale_fields(3, 900)),
            "junk",
        ],
    )
    write_text_file(
        tmp_path / "in", "a.dat", ["", make_raw_record(**make_sale_fields(2, 10))]
    )
    store_path = write_text_file(
        tmp_path / "stores", "s.dat", [*golden.STORE_LINES, "S1||||||", "2||||||x"]
    )

    def run_refresh():
        return collect_sorted_rows(
            refresh_warehouse(
                spark,
                1,
                START,
                END,
                *input_paths,
                f"{tmp_path}/in/*.dat",
                store_path,
                output,
            )
        )

    with stopped_before("/sales"):
        run_refresh()
    rows = run_refresh()
    assert {
        ("top_items", 1, 1, "11.00", None),
        ("store_employees", 1, 2, "2.00", 250),
    } < set(rows)
    files_before = list_files(output)
    assert (run_refresh(), list_files(output)) == (rows, files_before)
    assert read_table(spark, output, "store_sales").count() == 2
    for quarantine_dir, expected_text in (
        ("quarantine", "junk"),
        ("store_employees/store_quarantine", "2||||||x"),
    ):
        assert collect_sorted_rows(
            spark.read.parquet(f"{output}/{quarantine_dir}").select("record_text")
        ) == [(expected_text,)]


class TestArchives:
    @staticmethod
    def delivered(spark, **lines_by_month):
        delivery_times = {
            "may": datetime(1998, 5, 31, 23, 59),
            "june": datetime(1998, 6, 1),
        }
        rows = [
            {"delivered_at": delivery_times[month], "line": line}
            for month, lines in lines_by_month.items()
            for line in lines
        ]
        return make_df(spark, TABLE_SCHEMAS["store_sales_text"], rows)

    def test_reports_read_archives_and_reruns_do_not_lose_or_duplicate_records(
        self, spark, tmp_path, output, stopped_before
    ):
        may_lines = [" \r".join(golden.SALES_LINES[:5])]
        june_lines = golden.SALES_LINES[5:]
        with stopped_before("/archives/"):
            archive_deliveries(self.delivered(spark, may=may_lines), output)
        manifest_df = archive_deliveries(
            self.delivered(spark, may=may_lines, june=[" "]), output
        )
        assert collect_sorted_rows(manifest_df) == [
            ("1998-05", 5, golden.START, golden.END, 20, "31.00"),
            ("1998-06", 0, None, None, 0, "0.00"),
        ]
        may_files = list_files(f"{output}/archives/delivery_month=1998-05")
        assert [
            row[1]
            for row in collect_sorted_rows(
                archive_deliveries(self.delivered(spark, june=june_lines), output)
            )
        ] == [5, 9]
        with pytest.raises(ArchiveMismatchError, match="no longer"):
            archive_deliveries(
                self.delivered(spark, may=may_lines, june=june_lines[1:]), output
            )
        assert may_files <= list_files(f"{output}/archives")

        archive_glob = get_archive_glob(f"{output}/archives")
        run_ranking_report(
            spark,
            STORE_PROFIT,
            10,
            golden.START,
            golden.END,
            archive_glob,
            f"{tmp_path}/report",
        )
        assert (
            read_output_lines(f"{tmp_path}/report/out2")
            == golden.EXPECTED_REPORT_LINES["top_stores"]
        )

    def test_archive_is_not_published_if_read_back_verification_fails(
        self, spark, output, monkeypatch
    ):
        lines_df = self.delivered(spark, may=["\ufeff1|", "\ufeff1|"])
        original_write = archives._write
        with monkeypatch.context() as patch, pytest.raises(
            ArchiveMismatchError, match="read back"
        ):
            patch.setattr(
                archives,
                "_write",
                lambda records_df, path: original_write(records_df.limit(1), path),
            )
            archive_deliveries(lines_df, output)
        assert not list_files(output)
        assert collect_sorted_rows(archive_deliveries(lines_df, output)) == [
            ("1998-05", 2, None, None, 0, "0.00")
        ]


def test_version_history_returns_point_in_time_snapshots(spark, output):
    def arrived_on(day):
        return {"arrived_at": datetime(2000, 1, day)}

    sales_df = make_sales_df(
        spark,
        *[make_sale_row(ticket=1, item=1, quantity=1)] * 2,
        make_sale_row(item=1, quantity=2),
    )
    changes = [
        make_change_row(1, 1, quantity=10, **arrived_on(2)),
        make_change_row(2, 1, quantity=20, **arrived_on(4)),
        make_change_row(3, 1, quantity=30, **arrived_on(6)),
        make_change_row(2**40, 1, True, **arrived_on(4)),
        make_change_row(2**41, 1, quantity=50, **arrived_on(8)),
    ]
    assert (
        corrections.publish_version_history(
            sales_df, make_df(spark, SALES_CHANGES_SCHEMA, changes * 2), output
        ).count()
        == 6
    )
    snapshots = (
        corrections.read_sales_as_of(spark, output, f"2000-01-0{day}")
        for day in (1, 2, 4, 7, 8)
    )
    quantities = [
        sorted(row.ss_quantity for row in snapshot_df.collect())
        for snapshot_df in snapshots
    ]
    assert quantities == [[1, 1, 2], [2, 10], [2], [2], [2, 50]]
