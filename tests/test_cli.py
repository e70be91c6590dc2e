import pytest

from tests import golden
from tests.builders import write_text_file, read_output_lines, collect_sorted_rows
from tillroll.cli import FILE_JOBS, main
from tillroll.queries.catalog import QUERIES

CLI_ARGS = ["10", str(golden.START), str(golden.END)]

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def sales(tmp_path):
    return write_text_file(tmp_path / "sales", "a.dat", golden.SALES_LINES)


@pytest.mark.parametrize("report", ["top_stores", "top_items", "top_days"])
def test_ranking_commands(sales, output, report):
    command = [report.replace("_", "-"), *CLI_ARGS, sales, output]
    assert main(command) == 0
    assert read_output_lines(f"{output}/out2") == golden.EXPECTED_REPORT_LINES[report]
    assert main(command) == 1


def test_store_report_totals_can_be_reranked_with_different_k(tmp_path, sales, output):
    stores_dir = write_text_file(tmp_path / "stores", "s.dat", golden.STORE_LINES)
    assert main(["store-employees", *CLI_ARGS, sales, stores_dir, output]) == 0
    assert (
        read_output_lines(f"{output}/out2")
        == golden.EXPECTED_REPORT_LINES["store_employees"]
    )
    assert (
        main(
            ["rank-totals", "2", "store_profit", f"{output}/out1", f"{tmp_path}/again"]
        )
        == 0
    )
    assert (
        read_output_lines(tmp_path / "again/reports/run_id=1/kind=store_profit")
        == golden.EXPECTED_REPORT_LINES["top_stores"][:2]
    )


def test_failures_return_nonzero_exit_code(tmp_path, sales, output):
    # Synthetic malformed record that no report can parse.
    write_text_file(tmp_path / "sales", "b.dat", ["junk"])
    assert main(["top-days", *CLI_ARGS, sales, output]) == 1
    assert main(["top-days", *CLI_ARGS, sales, output, "--quarantine"]) == 0
    assert (
        main(
            ["all-reports", *CLI_ARGS, sales, f"{tmp_path}/missing", f"{tmp_path}/all"]
        )
        == 1
    )


@pytest.mark.parametrize(
    "command, rows",
    [
        (["validate-sales"], 0),
        (["load-sales"], 14),
        (["load-distinct"], 14),
        (["follow-stores", *CLI_ARGS[1:]], 6),
        (["follow-days", *CLI_ARGS[1:]], 3),
    ],
)
def test_landing_directory_jobs(spark, tmp_path, sales, output, command, rows):
    assert main([*command, sales, output, "--save", f"{tmp_path}/result"]) == 0
    assert spark.read.parquet(f"{tmp_path}/result").count() == rows


def test_stream_rejects_restart_with_different_date_range(sales, output):
    assert main(["follow-stores", "1", "20", sales, output]) == 0
    assert main(["follow-stores", "100", "120", sales, output]) == 1


def test_quarantined_records_include_file_name_and_line_number(
    spark, tmp_path, output, configure
):
    configure("spark.sql.files.maxPartitionBytes", 400)
    # The malformed records are synthetic.
    write_text_file(tmp_path / "in", "a.dat", ["junk"])
    input_dir = write_text_file(
        tmp_path / "in",
        "b.dat",
        ["", *golden.SALES_LINES, "junk", *golden.SALES_LINES, "junk"],
    )
    assert main(["validate-sales", input_dir, output]) == 0
    locations_df = spark.read.parquet(f"{output}/quarantine").select(
        "file_name", "line_id"
    )
    assert collect_sorted_rows(locations_df) == [
        ("a.dat", 1),
        ("b.dat", 16),
        ("b.dat", 31),
    ]


def test_archive_jobs(tmp_path, capsys):
    write_text_file(
        tmp_path / "archive/run_id=1/kind=store_profit",
        "part-0",
        ["2\t15.500000000000002"],
    )
    archive_dir = f"{tmp_path}/archive"
    stores_dir = write_text_file(tmp_path / "stores", "s.dat", golden.STORE_LINES)
    for command in (
        ["rank-archive", "1", archive_dir],
        ["store-employees-archive", "1", archive_dir, stores_dir],
        ["merge-archive", archive_dir],
    ):
        assert main([*command, f"{tmp_path}/{command[0]}"]) == 0
        assert "15.50" in capsys.readouterr().out


def test_query_accepts_parameters_as_cli_options(spark, test_data, output, capsys):
    assert (
        main(
            [
                "query",
                "top_items_by_quantity",
                str(test_data / "sf0.001"),
                "--k",
                "3",
                "--save",
                output,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output).count() == 3
    assert "ss_item_sk" in capsys.readouterr().out


@pytest.mark.parametrize("command, names", [([], FILE_JOBS), (["query"], QUERIES)])
def test_help_lists_all_jobs_and_queries(capsys, command, names):
    with pytest.raises(SystemExit):
        main([*command, "--help"])
    assert set(names) <= set(capsys.readouterr().out.split())
