"""Tests for readers and writers. The malformed records are synthetic."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import golden
from tests.builders import (
    make_df,
    write_text_file,
    read_output_lines,
    get_physical_plan,
    make_raw_record,
    collect_sorted_rows,
    make_sale_row,
    make_sales_df,
)
from tillroll import workspace
from tillroll.schemas import DAY, ITEM, KEY_TYPE, PROFIT, QUANTITY, TOTAL_TYPE
from tillroll.sources import folders
from tillroll.sources.records import MalformedRecordError
from tillroll.sources.sales_table import append_sales, read_sales, read_sales_between
from tillroll.sources.sales_text import read_store_sales, write_store_sales
from tillroll.sources.store_text import read_store
from tillroll.sources.tables import write_table
from tillroll.sources.text import read_lines, restored_as_files, write_report
from tillroll.sources.totals_text import read_archive, read_totals, write_totals
from tillroll.sources.versions import VersionedTable
from tillroll.sources.warehouse import read_table


def make_failing_df(spark):
    return spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") != 99).isNull()
    )


def test_sales_records_are_split_on_whitespace(spark, tmp_path):
    lines = [
        "",
        f" {make_raw_record(item=1)}\t {make_raw_record(item='007')}\r",
        make_raw_record(item=3, ss_ext_tax="junk") + "extra|",
    ]
    sales_df = read_store_sales(spark, write_text_file(tmp_path, "a.dat", lines))
    assert collect_sorted_rows(sales_df.select(ITEM, "ss_ext_tax")) == [
        (1, None),
        (3, None),
        (7, None),
    ]


def test_read_store_sales_validates_only_requested_columns(spark, tmp_path):
    path = write_text_file(tmp_path, "a.dat", ["5||1||||||||2"])
    assert collect_sorted_rows(
        read_store_sales(spark, path, [DAY, ITEM, QUANTITY])
    ) == [(5, 1, 2)]
    with pytest.raises(Exception, match=r"Unreadable record in a.dat.*\(short\)"):
        read_store_sales(spark, path, [DAY, PROFIT]).collect()


def test_read_store_parses_records_and_rejects_malformed_employee_count(
    spark, tmp_path
):
    stores_df = read_store(
        spark, write_text_file(tmp_path, "a.dat", ["", *golden.STORE_LINES])
    )
    assert collect_sorted_rows(stores_df.select("s_store_sk", "s_store_name"))[:2] == [
        (None, "no key"),
        (2, "north side"),
    ]
    with pytest.raises(Exception, match=r"\(head_count\)"):
        read_store(
            spark, write_text_file(tmp_path, "b.dat", ["1||||||about 49"])
        ).collect()


def test_sales_export_round_trips(spark, awkward_warehouse, output):
    sales_df = read_table(spark, str(awkward_warehouse), "store_sales")
    write_store_sales(sales_df, output)
    assert collect_sorted_rows(read_store_sales(spark, output)) == collect_sorted_rows(
        sales_df
    )
    with pytest.raises(FileExistsError):
        write_store_sales(sales_df, output)


@pytest.mark.parametrize(
    "total_type, total",
    [(TOTAL_TYPE, "-12345678901234567890.05"), (KEY_TYPE, 2**63 - 1)],
)
def test_totals_round_trip(spark, output, total_type, total):
    write_totals(
        make_df(spark, f"key bigint, total {total_type.simpleString()}", [(7, total)]),
        output,
    )
    assert read_output_lines(output) == [f"7\t{total}"]
    assert collect_sorted_rows(read_totals(spark, output, total_type)) == [(7, total)]


def test_read_archive_rejects_totals_without_run_id(spark, tmp_path):
    assert read_archive(spark, str(tmp_path)).count() == 0
    with pytest.raises(MalformedRecordError, match="run_id"):
        read_archive(spark, write_text_file(tmp_path, "part-0", ["7\t1.5"]))


def test_write_report_preserves_rank_order_across_part_files(
    spark, as_if_large, tmp_path
):
    report_df = spark.range(1, 5000).selectExpr(
        "id AS place", "string(id) AS report_line", "string(id % 2) AS side"
    )
    write_report(report_df.repartition(7), f"{tmp_path}/whole")
    write_report(report_df.repartition(7), f"{tmp_path}/parts", ["side"])
    assert len(list((tmp_path / "whole").glob("part-*"))) > 1
    assert read_output_lines(tmp_path / "whole") == [
        str(rank) for rank in range(1, 5000)
    ]
    assert read_output_lines(tmp_path / "parts/side=1") == [
        str(rank) for rank in range(1, 5000, 2)
    ]


def test_failed_write_leaves_no_partial_output(spark, tmp_path, output):
    with pytest.raises(Exception, match="is not true"):
        write_table(make_failing_df(spark), output)
    assert not Path(output).exists()


def test_replaced_output_is_backed_up(spark, tmp_path, output):
    write_table(spark.range(1), output)
    assert write_table(spark.range(2), output, replace=True).count() == 2
    (backup_dir,) = tmp_path.glob(f"{folders.SUPERSEDED}/*/output")
    assert spark.read.parquet(str(backup_dir)).count() == 1


def test_version_is_published_atomically(spark, output):
    table = VersionedTable(spark, output)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(spark.range(3))
    with pytest.raises(Exception, match="is not true"):
        table.publish(make_failing_df(spark))
    assert VersionedTable(spark, output).read().count() == 3


def test_writer_deletes_only_its_own_old_versions(spark, output):
    VersionedTable(spark, output).publish(spark.range(1))
    second_writer = VersionedTable(spark, output)
    for row_count in range(2, 7):
        second_writer.publish(spark.range(row_count))
    assert [
        int(version_dir.name[-1]) for version_dir in sorted(Path(output).iterdir())
    ] == [0, 3, 4, 5]
    assert second_writer.read().count() == 6


def test_recorded_inputs_are_visible_only_after_publish(spark, output):
    table = VersionedTable(spark, output)
    schema = spark.range(1).schema
    table.record_inputs(spark.range(5))
    assert table.recorded_inputs(schema).count() == 0
    table.record_inputs(spark.range(2))
    table.publish(spark.range(1))
    assert collect_sorted_rows(table.recorded_inputs(schema)) == [(0,), (1,)]


def test_date_range_read_prunes_year_partitions(spark, output):
    days = [None, -(2**63), 2450814, 2450815, 2450845, 2450846, 2450900, 2**63 - 1]
    append_sales(
        make_sales_df(spark, *(make_sale_row(day=day) for day in days)), output, "first"
    )
    assert read_sales(spark, output).count() == len(days)
    in_range_df = read_sales_between(spark, output, 2450815, 2450846)
    assert collect_sorted_rows(in_range_df.select(DAY)) == [
        (2450815,),
        (2450845,),
        (2450846,),
    ]
    (partition_filters,) = (
        line
        for line in get_physical_plan(in_range_df).splitlines()
        if line.startswith("PartitionFilters")
    )
    assert ">= 1998" in partition_filters and "<= 1998" in partition_filters
    assert (
        read_sales_between(spark, output, -(2**63), 2**63 - 1).count() == len(days) - 1
    )


def test_read_sales_fails_on_missing_path(spark, output):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_sales(spark, output)


def test_sales_files_are_sorted_by_day(spark, test_data, output):
    append_sales(
        read_table(spark, str(test_data / "sf0.01"), "store_sales"), output, "first"
    )
    (part_file,) = Path(output).glob("batch=first/sold_year=1999/part-*")
    days = pq.ParquetFile(part_file).read([DAY])[DAY].to_pylist()
    assert len(days) > 1000 and days == sorted(days)


def test_marker_file_round_trips_and_fingerprint_detects_changes(spark, tmp_path):
    assert folders.read_small_file(spark, f"{tmp_path}/_note") is None
    folders.write_note(
        spark, f"{tmp_path}/_note", json.dumps("Süd", ensure_ascii=False)
    )
    assert folders.read_small_file(spark, f"{tmp_path}/_note") == '"Süd"'
    original_fingerprint = folders.fingerprint(
        spark, write_text_file(tmp_path, "a.dat", ["x"])
    )
    assert folders.fingerprint(spark, str(tmp_path)) == original_fingerprint
    assert (
        folders.fingerprint(spark, write_text_file(tmp_path, "a.dat", ["xy"]))
        != original_fingerprint
    )


def test_crlf_line_endings_are_stripped_from_fields(spark, tmp_path):
    stores_df = read_store(
        spark, write_text_file(tmp_path, "a.dat", ["1|||||a\rb|68\r", "\r"])
    )
    assert collect_sorted_rows(
        stores_df.select("s_store_name", "s_number_employees")
    ) == [("a\rb", 68)]


def test_restored_files_preserve_lines_and_are_deleted_on_exit(spark):
    lines = [("",), ("\r",), (" a ",), ("b\rc\r\r",)]
    with restored_as_files(make_df(spark, "line string", lines)) as temp_dir:
        assert temp_dir.startswith(workspace.get_shared_folder(spark))
        assert collect_sorted_rows(read_lines(spark, temp_dir).select("line")) == lines
    assert not folders.exists(spark, temp_dir)


@pytest.mark.parametrize(
    "master, configured",
    [("yarn", "hdfs:///shared"), ("local[2]", None), ("yarn", None)],
)
def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode(master, configured):
    checkpoint_dirs = [None]
    fake_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    fake_session = SimpleNamespace(
        sparkContext=fake_context, conf={workspace.SHARED_FOLDER_SETTING: configured}
    )
    if master == "yarn" and not configured:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.get_shared_folder(fake_session)
    else:
        assert workspace.get_shared_folder(fake_session) == checkpoint_dirs[-1]
        assert checkpoint_dirs[-1] == configured or Path(checkpoint_dirs[-1]).is_dir()
