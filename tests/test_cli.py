import pytest

from sitesift.cli import main
from sitesift.plans.indexing import build_index
from sitesift.plans.searching import search_index
from sitesift.sources.store import Store
from sitesift.sources.tables import SCHEMAS, table_path
from tests.helpers import assert_same_rows, write_table


def run_cli(*args):
    main([str(arg) for arg in args])


def test_ingest_index_and_search_end_to_end(spark, odd_dir, expected, tmp_path, capsys):
    pages, index, results = (tmp_path / name for name in ("pages", "index", "results"))
    run_cli("ingest", table_path(odd_dir, "fetches"), pages)
    run_cli("index", pages, index, "--sites", table_path(odd_dir, "start_sites"))
    run_cli(
        "search",
        index,
        table_path(odd_dir, "saved_queries"),
        "--table",
        "--output",
        results,
    )
    assert_same_rows(
        Store(spark, str(results)).open().read("results"), expected.fetch_to_search()
    )
    run_cli("domains", index)
    assert "z.test" in capsys.readouterr().out


def test_builds_and_updates_index_from_record_files(
    spark, odd_dir, expected, tmp_path, capsys
):
    pages, records_dir, index = (
        tmp_path / name for name in ("pages", "records", "index")
    )
    run_cli("save-pages", table_path(odd_dir, "page_records"), pages)
    run_cli("export-records", pages, records_dir)
    run_cli("index-records", records_dir, index, "--folder")
    run_cli("search", index, "+walrus +open", "--syntax")
    assert "<b>walrus</b> <b>open</b>" in capsys.readouterr().out
    run_cli(
        "hand-over", table_path(odd_dir, "recrawl_records"), pages, records_dir, index
    )
    run_cli("search", index, "new")
    assert capsys.readouterr().out.count("new.test") == len(
        expected.recrawled_corpus().top("new")
    )
    run_cli("recrawl", table_path(odd_dir, "fetches"), pages, tmp_path / "changes")
    run_cli("host-pages", pages, "c.test")
    assert "http://c.test/m/1" in capsys.readouterr().out


def test_recrawl_updates_store_and_index(spark, odd_dir, expected, store, capsys):
    pages = store.child("pages")
    index = store.child("index")
    changes = table_path(odd_dir, "recrawl_records")
    no_truncation_args = "--title-bytes", 99_999, "--body-bytes", 99_999
    run_cli("save-pages", table_path(odd_dir, "page_records"), pages.root)
    run_cli("index", pages.root, index.root, *no_truncation_args)
    run_cli("merge", changes, pages.root)
    run_cli("update-index", changes, index.root, *no_truncation_args)
    for updated_store in (pages, index):
        run_cli("unused", updated_store.root)
        assert {
            len(table.folders) for table in updated_store.open().tables.values()
        } == {1}

    results = search_index(index, "new the_file").drop("query_id")
    assert_same_rows(results, expected.recrawled_corpus().search("new the_file"))
    run_cli("host-pages", pages.root, "new.test")
    n_new = sum(row[1] == "new.test" for row in expected.recrawl_merge())
    assert capsys.readouterr().out.count("http://new.test") == n_new
    rule_paths = (
        table_path(odd_dir, table) for table in ("start_sites", "robots_files")
    )
    run_cli("purge", pages.root, index.root, *rule_paths)
    assert pages.open().read("removed").where("host = 'new.test'").count() == n_new


def test_all_search_commands_support_unlimited_prefix_expansion(spark, store, tmp_path):
    texts = [*(f"b s{n:02}" for n in range(59)), "a s59"]
    rows = [
        (n, "a.test", f"http://a.test/{n}", "", text) for n, text in enumerate(texts)
    ]
    index = build_index(
        spark.createDataFrame(rows, SCHEMAS["page_records"]), store
    ).store
    assert search_index(index, '"a s"*', syntax=True).count() == 0
    request = 1, None, "query=%22a+s%22*", 1
    request_log = write_table(
        tmp_path / "log" / "requests.parquet", "search_requests", [request]
    )
    for command, table, *args in (
        ("search", "results", '"a s"*', "--syntax", "--output"),
        ("answer", "answers", request_log),
        ("stream-search", "answers", request_log, "--syntax"),
    ):
        output = store.child(command)
        run_cli(command, index.root, *args, output.root, "--expansions", "all")
        assert_same_rows(
            output.open().read(table).select("url"), [("http://a.test/59",)]
        )


def test_runs_named_query(spark, odd_dir, capsys):
    run_cli("query", "unlisted_hosts", odd_dir)
    assert "x.test" in capsys.readouterr().out


def test_search_fails_when_index_is_missing(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run_cli("search", tmp_path, "walrus")
    assert "no complete version" in capsys.readouterr().err
