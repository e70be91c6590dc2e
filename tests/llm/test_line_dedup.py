from pyspark.sql import functions as F

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    make_docs_with_edge_case_ids,
)
from tests.warehouse import assert_matches_sql
from tillroll.llm import queries
from tillroll.llm.line_dedup import drop_boilerplate_lines, extract_host


def collect_texts(df):
    return [text for _, text in collect_sorted_rows(df.select("doc_id", "text"))]


def test_sample_matches_reference_sql(spark, sample, either_size):
    assert_matches_sql(
        queries.texts_without_boilerplate(spark, sample),
        sample,
        queries.TEXTS_WITHOUT_BOILERPLATE_SQL,
    )


def test_detects_boilerplate_by_per_site_document_frequency(spark):
    pages = ["Menu\na\n\n Menu\r", "b\n\nMenu", "Menu"]
    texts = [*pages, None, "", *pages, None, "", "c", "Menu\nMenu\nMenu", "Menu"]
    sources = [*[None] * 5, *["half"] * 6, "small", "small"]
    result_df = drop_boilerplate_lines(
        make_documents_df(spark, texts, sources), F.col("source"), max_share=0.5
    )
    assert collect_texts(result_df) == ["a\n", "b\n", "", None, "", *texts[5:]]
    counts = [
        row[1:]
        for row in collect_sorted_rows(
            result_df.select("doc_id", "n_lines", "n_lines_dropped")
        )
    ]
    assert counts[:6] == [(4, 2), (3, 1), (1, 1), (0, 0), (0, 0), (4, 0)]
    assert_extra_columns_preserved(result_df, "n_lines")


def test_handles_boilerplate_lists_of_any_length(spark):
    pages = [
        (num_lines, page)
        for num_lines in (1, 2, 3, 7, 8, 9, 60_000)
        for page in range(3)
    ]
    texts = [
        "\n".join([*map(str, range(num_lines)), "", f"own {page}"])
        for num_lines, page in pages
    ]
    result_df = drop_boilerplate_lines(
        make_documents_df(spark, texts, [str(num_lines) for num_lines, _ in pages]),
        F.col("source"),
    )
    assert collect_texts(result_df) == [f"\nown {page}" for _, page in pages]


def test_extracts_host_from_url(spark):
    urls = [
        "https://WWW.Example.com:8080/a?b",
        "http://blog.example.com#top",
        "not a url",
        None,
    ]
    hosts_df = make_df(spark, "url string", [(url,) for url in urls]).select(
        extract_host("url")
    )
    assert [host for (host,) in hosts_df.collect()] == [
        "example.com",
        "blog.example.com",
        None,
        None,
    ]


def test_handles_edge_case_texts_duplicate_rows_and_empty_input(spark):
    assert (
        collect_texts(
            drop_boilerplate_lines(
                make_documents_df(spark, EDGE_CASE_TEXTS), F.col("source")
            )
        )
        == EDGE_CASE_TEXTS
    )
    assert (
        collect_texts(
            drop_boilerplate_lines(
                make_docs_with_edge_case_ids(spark, "same"),
                F.col("source"),
                min_pages=4,
            )
        )
        == [""] * 4
    )
    assert (
        drop_boilerplate_lines(make_documents_df(spark, []), F.col("source")).count()
        == 0
    )
