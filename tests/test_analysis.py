"""End-to-end tests for the full analysis: output tables, resuming a run, and input changes."""

from pathlib import Path

import pytest

from stallwise import Warehouse
from stallwise.plans.analysis import full_analysis_run
from stallwise.plans.ingest import read_boundaries
from stallwise.plans.sql import load_query
from stallwise.sources.exports import write_csv_table
from tests.comparing import assert_matches_sql, rows_of
from tests.interruptions import stopped_at_commit


@pytest.fixture(scope="module")
def folder(tmp_path_factory, awkward) -> Path:
    folder = tmp_path_factory.mktemp("analysis")
    for name, table in awkward.raw_tables().items():
        write_csv_table(table, str(folder / "in" / name))
    return folder


@pytest.fixture(scope="module")
def analyse(spark, folder, awkward, awkward_dir):
    lookups = read_boundaries(spark, awkward_dir), awkward.stop_words
    return lambda: dict(
        rows_of(full_analysis_run(spark, f"{folder}/in", f"{folder}/out", *lookups))
    )


@pytest.fixture(scope="module")
def resumed(analyse) -> dict[str, int]:
    with stopped_at_commit("sales_fact/commits"):
        analyse()
    return analyse()


def list_commits(folder: Path) -> list[str]:
    return [file.name for file in folder.glob("out/**/commits/*.json")]


def test_resumed_run_commits_each_table_once_with_correct_rows(
    spark, folder, resumed, exported_dir
):
    assert len(resumed) == 33
    assert {name.split(".")[0] for name in list_commits(folder)} == {"00000001"}
    for name, row_count in resumed.items():
        stored_df = Warehouse(spark, f"{folder}/out").read(name)
        assert stored_df.count() == row_count
        if name not in ("sales_forecast", "forecast_components"):
            assert_matches_sql(stored_df, load_query(name), exported_dir)


def test_rerun_is_noop_until_input_changes(folder, analyse, resumed):
    commits_before = list_commits(folder)
    assert analyse() == resumed
    assert list_commits(folder) == commits_before

    (folder / "in" / "sellers" / "new.csv").write_text(
        "seller_state,seller_id\nNEW,s-new\n"
    )
    assert analyse() == resumed | {
        "sellers_per_state": resumed["sellers_per_state"] + 1
    }
