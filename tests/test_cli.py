"""Tests for the command-line interface, using a stubbed HTTP transport."""

import pytest

from postlake.cli import main
from postlake.lake.extraction_files import write_extraction_files
from postlake.lake.jobs import post_lineage
from postlake.lake.raw import RawLake
from postlake.ledger.store import Ledger
from tests.captures import bluesky_response, reddit_response
from tests.helpers import table, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def transport():
    reddit_body = reddit_response({"id": "a"}, {"id": "b"})
    bluesky_body = bluesky_response({"uri": "u"})
    return lambda url, timeout: (
        "not JSON"
        if "broken" in url
        else reddit_body if "reddit" in url else bluesky_body
    )


def test_collect_then_publish_creates_report_input_tables(spark, tmp_path, transport):
    (tmp_path / "keywords.txt").write_text("um\ndois")
    (tmp_path / "settings.yml").write_text(
        '{"keywords_path": "overridden.txt", "per_keyword_limit": 500}'
    )
    file_args = [
        "--settings",
        f"{tmp_path}/settings.yml",
        "--keywords",
        f"{tmp_path}/keywords.txt",
    ]
    fetch_args = ["--fetch", "--sources", "reddit", "bluesky"]
    assert (
        main(["collect", *file_args, *fetch_args, "--output", str(tmp_path)], transport)
        == 0
    )
    jobs_df = Ledger(spark, f"{tmp_path}/ledger").jobs()
    assert collect_sorted_tuples(
        jobs_df, "status", "total_keywords", "per_keyword_limit", "total_inserted"
    ) == [("completed", 2, 100, 6)]
    lake = RawLake(spark, str(tmp_path))
    assert lake.read().count() == 6

    write_extraction_files(
        table(spark, "extraction_job_tasks", [{}]),
        table(spark, "lake_posts", [{}]),
        lake,
    )
    assert (
        main(["publish", "--output", str(tmp_path), "--data", f"{tmp_path}/tables"])
        == 0
    )
    keyword_counts_df = (
        post_lineage(spark, f"{tmp_path}/tables").groupBy("keyword").count()
    )
    assert collect_sorted_tuples(keyword_counts_df) == [
        (None, 1),
        ("dois", 3),
        ("um", 3),
    ]


@pytest.mark.parametrize("layout", ["bulk", "named"])
def test_collected_lake_can_be_audited_compacted_and_read(
    spark, tmp_path, transport, layout
):
    (tmp_path / "_keywords.txt").write_text("um\ndois")
    lake_args = [f"{tmp_path}/lake", "--prefix", "any/where"]
    collect_args = [
        "collect",
        "--keywords",
        f"{tmp_path}/_keywords.txt",
        "--fetch",
        "--sources",
        "reddit",
    ]
    assert (
        main([*collect_args, "--layout", layout, "--output", *lake_args], transport)
        == 0
    )

    def run_job(job_name):
        assert (
            main(
                [
                    "run",
                    job_name,
                    "--save",
                    f"{tmp_path}/{job_name}",
                    "--lake",
                    *lake_args,
                ]
            )
            == 0
        )
        return spark.read.parquet(f"{tmp_path}/{job_name}")

    valid_files_df = run_job("lake_file_audit").where(
        "layout_ok AND NOT wrong_day AND invalid_lines = 0"
    )
    assert valid_files_df.groupBy().sum("line_count").first()[0] == 4
    assert {
        path.endswith(".jsonl")
        for (path,) in collect_sorted_tuples(valid_files_df, "object_key")
    } == {layout == "named"}
    assert collect_sorted_tuples(
        run_job("lake_compaction"), "source", "line_count"
    ) == [("reddit", 4)]
    assert collect_sorted_tuples(run_job("lake_read_files"), "pos", "post_id") == [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (2, "b"),
    ]


def test_search_prints_numbered_blocks(transport, capsys):
    assert main(["search", "reddit", "um"], transport) == 0
    blocks = capsys.readouterr().out.split("\n\n")
    assert [block.split("\n")[:3] for block in blocks] == [
        ["[1]", "fonte=reddit", "post_id=a"],
        ["[2]", "fonte=reddit", "post_id=b"],
    ]
    assert main(["search", "bluesky", "broken"], transport) == 1


def test_run_passes_options_and_saves_result(spark, data_dir, folder):
    assert (
        main(
            [
                "run",
                "x_search_posts",
                "--data",
                data_dir,
                "--limit",
                "2",
                "--save",
                f"{folder}/posts",
            ]
        )
        == 0
    )
    assert set(collect_sorted_tuples(spark.read.parquet(f"{folder}/posts"), "pos")) == {
        (1,),
        (2,),
    }


def test_usage_errors_return_exit_code_2(data_dir, folder):
    assert main(["run", "ledger_audit", "--data", f"{folder}/absent"]) == 2
    assert main(["run", "no_such_job", "--data", data_dir]) == 2
    assert main(["run", "ledger_audit", "--data", data_dir, "--limit", "2"]) == 2
    assert (
        main(["collect", "--settings", f"{folder}/absent.yml", "--output", folder]) == 2
    )


def test_jobs_command_lists_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert (
        "source_outages                The periods in which a source kept failing"
        in capsys.readouterr().out
    )
