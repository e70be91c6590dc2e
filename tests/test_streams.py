"""Streaming jobs must match the reference SQL when edge-case data arrives in batches with restarts in between."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_arrow_table,
    make_df,
    write_text_file,
    make_store_row,
    make_raw_record,
    collect_sorted_rows,
    make_sale_row,
    make_sales_df,
)
from tests.warehouse import assert_matches_sql, fetch_sql_rows
from tillroll.queries import sql_parts as sql
from tillroll.queries.catalog import get_reference_sql
from tillroll.queries.defaults import END, START, DEFAULT_K
from tillroll.schemas import (
    SALES_SCHEMA,
    SALES_CHANGES_SCHEMA,
    STORE_SCHEMA,
    TABLE_SCHEMAS,
)
from tillroll.sources.folders import ArgumentMismatchError
from tillroll.sources.keyed import KeyedTable
from tillroll.sources.sales_text import SALES_LAYOUT
from tillroll.sources.text import stream_lines
from tillroll.sources.versions import VersionedTable
from tillroll.sources.warehouse import read_table, stream_table
from tillroll.streaming import boards, landing
from tillroll.streaming.batches import merge_batch_totals

SOURCE_TABLES = {
    "stream_store_profit_totals": "store_sales_text",
    "stream_day_profit_with_late_records": "store_sales_text",
    "stream_deduplicated_sales": "store_sales_text",
    "stream_top_items": "store_sales",
    "stream_store_profit_with_employees": "store_sales",
    "stream_store_profit_sliding_ranges": "store_sales",
    "stream_item_totals_under_changes": "store_sales_changes",
}


def make_job(spark, name, warehouse, input_dir, output):
    stream_df = stream_table(spark, str(input_dir), SOURCE_TABLES[name])
    store_df, sales_df = (
        read_table(spark, str(warehouse), table) for table in ("store", "store_sales")
    )
    match name:
        case "stream_store_profit_totals":
            return landing.maintain_store_profit_totals(
                stream_lines(spark, f"{input_dir}/text"), START, END, output
            )
        case "stream_deduplicated_sales":
            return landing.load_distinct_records(
                stream_lines(spark, f"{input_dir}/text"), output
            )
        case "stream_day_profit_with_late_records":
            return landing.maintain_day_profit(stream_df, START, END, output)
        case "stream_top_items":
            return boards.maintain_top_items(stream_df, DEFAULT_K, START, END, output)
        case "stream_store_profit_with_employees":
            return boards.maintain_store_report(
                stream_df, store_df, DEFAULT_K, START, END, output
            )
        case "stream_store_profit_sliding_ranges":
            return boards.maintain_sliding_store_profit(stream_df, START, END, output)
        case "stream_item_totals_under_changes":
            return boards.maintain_item_totals(sales_df, stream_df, START, END, output)


def add_input_file(input_dir, table_name, arrow_table):
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def delete_checkpoint_commit(output, batch_id):
    """Delete a batch's commit files to simulate a crash after its writes but before its checkpoint commit."""
    for path in Path(output, "checkpoint/commits").iterdir():
        if path.name.strip(".").split(".")[0] == str(batch_id):
            path.unlink()


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_stream_matches_sql_across_batches_and_restarts(
    spark, awkward_warehouse, tmp_path, output, stopped_before, name
):
    table_name = SOURCE_TABLES[name]
    input_dir = tmp_path / "feed"

    def add_batch(part):
        arrow_table = pq.read_table(
            awkward_warehouse / f"{table_name}.parquet/{part}.parquet"
        )
        add_input_file(input_dir, table_name, arrow_table)
        if "line" in arrow_table.column_names:
            write_text_file(
                input_dir / "text", f"{part}.dat", arrow_table["line"].to_pylist()
            )

    def run_job():
        return make_job(spark, name, awkward_warehouse, input_dir, output).catch_up()

    add_batch(2)
    run_job()
    add_batch(0)
    with stopped_before(
        "/sales/" if name == "stream_deduplicated_sales" else "/version-"
    ):
        run_job()
    run_job()
    delete_checkpoint_commit(output, 1)
    add_batch(1)
    result_df = run_job()
    assert_matches_sql(result_df, awkward_warehouse, get_reference_sql(name))

    if name == "stream_deduplicated_sales":
        [(invalid_count,)] = fetch_sql_rows(
            awkward_warehouse,
            f"SELECT count(*) FROM {sql.SALES_RECORDS} WHERE NOT ({sql.IS_VALID_RECORD})",
        )
        assert spark.read.parquet(f"{output}/quarantine").count() == invalid_count > 0
    if name == "stream_day_profit_with_late_records":
        assert spark.read.parquet(f"{output}/late_records").count() == sum(
            row.late_records for row in result_df.collect()
        )


def test_running_stream_ingests_new_files_and_quarantines_malformed_records(
    spark, tmp_path, output
):
    # The second record is a synthetic malformed record.
    input_dir = write_text_file(
        tmp_path / "in",
        "a.dat",
        [make_raw_record(day=START, store=1, profit=2), "junk"],
    )
    job = landing.maintain_store_profit_totals(
        stream_lines(spark, input_dir), START, END, output
    )
    query = job.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.result()) == [(1, "2.00", 1)]
        Path(shutil.copy(f"{input_dir}/a.dat", tmp_path)).rename(
            f"{input_dir}/resent.dat"
        )
        query.processAllAvailable()
        assert collect_sorted_rows(job.result()) == [(1, "4.00", 2)]
    finally:
        query.stop()
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantine").select("file_name")
    ) == [("a.dat",), ("resent.dat",)]


def test_returns_evict_items_and_stores_from_top_k(spark, tmp_path):
    store_df = make_df(spark, STORE_SCHEMA, [make_store_row(2, 30)])

    def process_batch(*rows):
        add_input_file(
            tmp_path,
            "store_sales",
            make_arrow_table(TABLE_SCHEMAS["store_sales"], rows),
        )
        sales_df = stream_table(spark, str(tmp_path), "store_sales")
        items_job = boards.maintain_top_items(
            sales_df, 1, START, END, f"{tmp_path}/items"
        )
        stores_job = boards.maintain_store_report(
            sales_df, store_df, 1, START, END, f"{tmp_path}/stores"
        )
        return collect_sorted_rows(items_job.catch_up()) + collect_sorted_rows(
            stores_job.catch_up()
        )

    def make_sale(key, amount):
        return make_sale_row(
            day=START, item=key, store=key, quantity=amount, profit=amount
        )

    assert process_batch(make_sale(1, 5), make_sale(2, 3)) == [
        (1, 1, 5),
        (1, 1, "5.00", 0),
    ]
    assert process_batch(make_sale(1, -5)) == [(1, 2, 3), (1, 2, "3.00", 30)]
    assert "RocksDB" in Path(tmp_path, "items/checkpoint/offsets/0").read_text()


def test_item_totals_are_fully_scanned_only_when_top_k_needs_refilling(
    spark, tmp_path, output, monkeypatch
):
    original_read, read_calls = KeyedTable.read, []
    monkeypatch.setattr(
        KeyedTable,
        "read",
        lambda table: read_calls.append(table) or original_read(table),
    )

    def process_batch(quantity_by_item):
        read_calls.clear()
        rows = [
            make_sale_row(day=START, item=item, quantity=quantity)
            for item, quantity in quantity_by_item.items()
        ]
        add_input_file(
            tmp_path,
            "store_sales",
            make_arrow_table(TABLE_SCHEMAS["store_sales"], rows),
        )
        job = boards.maintain_top_items(
            stream_table(spark, str(tmp_path), "store_sales"), 2, START, END, output
        )
        return [item for _, item, _ in collect_sorted_rows(job.catch_up())], len(
            read_calls
        )

    assert process_batch({7: 50, 8: 20, 1: 10, 2: 5}) == ([7, 8], 0)
    assert process_batch({7: -29}) == ([7, 8], 0)
    assert process_batch({8: -15, 2: 25}) == ([2, 7], 0)
    assert process_batch({7: -11}) == ([2, 1], 1)


def test_out_of_order_change_does_not_restore_deleted_sale(spark, tmp_path, output):
    sale_fields = {"ticket": 1, "item": 1, "day": START}
    sales_df = make_sales_df(
        spark,
        make_sale_row(**sale_fields, quantity=2),
        make_sale_row(**sale_fields, quantity=2),
    )

    def apply_change(change_id, is_deleted):
        row = make_sale_row(
            change_id=change_id,
            is_deleted=is_deleted,
            **sale_fields,
            quantity=change_id,
        )
        add_input_file(
            tmp_path,
            "store_sales_changes",
            make_arrow_table(TABLE_SCHEMAS["store_sales_changes"], [row]),
        )
        changes_df = stream_table(spark, str(tmp_path), "store_sales_changes")
        return collect_sorted_rows(
            boards.maintain_item_totals(
                sales_df, changes_df, START, END, output
            ).catch_up()
        )

    assert apply_change(8, is_deleted=True) == []
    assert apply_change(7, is_deleted=False) == []
    assert apply_change(9, is_deleted=False) == [(1, 9, 1)]


def test_merge_batch_totals_rejects_mismatched_checkpoint(spark, output):
    totals_df = make_df(spark, "key int, total bigint", [(1, 1)])
    table = VersionedTable(spark, output, totals_df.schema)
    for batch_id in (0, 1, 1):
        merge_batch_totals(table, totals_df, ["key"], batch_id)
    assert collect_sorted_rows(table.read()) == [(1, 2)]
    with pytest.raises(RuntimeError, match="expect batch 2"):
        merge_batch_totals(table, totals_df, ["key"], 0)


def test_streams_reject_restart_with_different_arguments(
    spark, empty_warehouse, tmp_path
):
    lines_df, sales_df, changes_df = (
        stream_table(spark, str(empty_warehouse), f"store_sales{suffix}")
        for suffix in ("_text", "", "_changes")
    )
    job_factories = [
        lambda end, output: landing.maintain_store_profit_totals(
            lines_df, START, end, output
        ),
        lambda end, output: landing.maintain_day_profit(lines_df, START, end, output),
        lambda end, output: boards.maintain_top_items(
            sales_df, DEFAULT_K, START, end, output
        ),
        lambda end, output: boards.maintain_store_report(
            sales_df, make_df(spark, STORE_SCHEMA, []), DEFAULT_K, START, end, output
        ),
        lambda end, output: boards.maintain_sliding_store_profit(
            sales_df, START, end, output
        ),
        lambda end, output: boards.maintain_item_totals(
            make_sales_df(spark), changes_df, START, end, output
        ),
    ]
    for index, job_factory in enumerate(job_factories):
        job_factory(END, f"{tmp_path}/{index}").catch_up()
        with pytest.raises(ArgumentMismatchError):
            job_factory(END + 1, f"{tmp_path}/{index}").catch_up()
    with pytest.raises(ArgumentMismatchError):
        landing.load_distinct_records(lines_df, f"{tmp_path}/0").catch_up()


def test_keyed_table_upsert_keeps_latest_row_per_key_and_compacts(spark, output):
    batches = [
        [(key % 5, version) for key in (version, 2 * version + 1)][: 1 + version % 2]
        for version in range(7)
    ]
    schema = make_df(spark, "key bigint, value int", []).schema
    table = KeyedTable(spark, output, ["key"], schema)
    for version in (0, 1, 2, 2, 3, 4, 5, 6):
        table.upsert(make_df(spark, schema, batches[version]), version)
    assert dict(table.read().collect()) == dict(sum(batches, []))
    assert [folder[-1] for folder in table.folders_in_use()] == ["5", "6"]
    assert collect_sorted_rows(
        table.look_up(make_df(spark, "key bigint", [(2,), (4,)]), before=3)
    ) == [(2, 2)]
    with pytest.raises(RuntimeError, match="expects version 7"):
        table.upsert(table.read(), 3)


class TestCostOfABatch:
    """The bytes read for a small micro-batch must stay roughly constant as the history grows."""

    @pytest.fixture(autouse=True)
    def small_row_groups(self, spark):
        """Shrink Parquet row groups to suit the test tables, and disable vectored I/O so Hadoop counts the reads."""
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        settings = {
            "parquet.block.row.count.limit": "5000",
            "parquet.hadoop.vectored.io.enabled": "false",
        }
        for name, value in settings.items():
            hadoop_conf.set(name, value)
        yield
        for name in settings:
            hadoop_conf.unset(name)

    @staticmethod
    def bytes_read_by(spark, job):
        storage_stats = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
                "file"
            )
        )
        bytes_before = storage_stats.getLong("bytesRead")
        job.start(availableNow=True).awaitTermination()
        return storage_stats.getLong("bytesRead") - bytes_before

    @staticmethod
    def history(spark, num_rows, schema):
        column_exprs = {
            "change_id": "id",
            "is_deleted": "false",
            "ss_ticket_number": "id",
            "ss_item_sk": "xxhash64(id)",
            "ss_quantity": "hash(id)",
            "ss_sold_date_sk": f"{START} + id div 500",
        }
        columns = (
            F.expr(column_exprs.get(field.name, "null"))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
        return spark.range(0, num_rows, numPartitions=1).select(*columns)

    def test_deduplication(self, spark, tmp_path):
        def measure_bytes_read(num_rows):
            input_dir = tmp_path / f"in-{num_rows}"
            output = f"{tmp_path}/out-{num_rows}"
            lines_df = self.history(spark, num_rows, SALES_SCHEMA).select(
                SALES_LAYOUT.render()
            )
            lines_df.write.text(str(input_dir))
            job = landing.load_distinct_records(
                stream_lines(spark, str(input_dir)), output
            )
            job.catch_up()
            write_text_file(
                input_dir,
                "late.dat",
                [lines_df.first()[0], make_raw_record(day=START, item=1)],
            )
            bytes_read = self.bytes_read_by(spark, job)
            assert job.result().count() == num_rows + 1
            return bytes_read

        assert measure_bytes_read(150_000) < 2 * measure_bytes_read(15_000)

    def test_corrections(self, spark, tmp_path):
        def measure_bytes_read(num_rows):
            input_dir = tmp_path / f"in-{num_rows}"
            changes_df = self.history(spark, num_rows, SALES_CHANGES_SCHEMA)
            add_input_file(
                input_dir,
                "store_sales_changes",
                changes_df.filter("change_id % 2 = 0").toArrow(),
            )
            stream_df = stream_table(spark, str(input_dir), "store_sales_changes")
            job = boards.maintain_item_totals(
                self.history(spark, num_rows, SALES_SCHEMA),
                stream_df,
                START,
                END,
                f"{input_dir}/out",
            )
            job.catch_up()
            deletes_df = changes_df.limit(2).withColumns(
                {"change_id": F.lit(num_rows), "is_deleted": F.lit(True)}
            )
            add_input_file(input_dir, "store_sales_changes", deletes_df.toArrow())
            bytes_read = self.bytes_read_by(spark, job)
            assert job.result().count() == num_rows - 2
            return bytes_read

        assert measure_bytes_read(150_000) < 2 * measure_bytes_read(15_000)
