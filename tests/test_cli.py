"""End-to-end CLI tests, from input files to output tables."""

from decimal import Decimal
from pathlib import Path

import pytest

from stallwise import Warehouse
from stallwise.cli import main
from stallwise.plans.catalogue import discover_table_jobs
from stallwise.plans.sql import load_query
from stallwise.sources import store
from stallwise.sources.exports import write_csv_table
from tests.comparing import assert_matches_sql, assert_rows
from tests.made_up import make_edge_case_tables, write_rows


@pytest.fixture
def output(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "out"))


def test_list_prints_job_descriptions(capsys):
    assert main(["list"]) == 0
    assert "The ten sellers with the most fact rows." in capsys.readouterr().out


def test_run_reads_tables_written_by_load(awkward, exported_dir, tmp_path, output):
    for name, table in awkward.raw_tables().items():
        write_csv_table(table, str(tmp_path / "in" / name.replace("sellers", "lojas")))
    load_args = ["load", "--input", f"{tmp_path}/in", "--file", "sellers", "lojas"]
    assert main([*load_args, "--output", f"{tmp_path}/typed"]) == 0
    run_args = ["run", "top_sellers", "--data", f"{tmp_path}/typed"]
    assert main([*run_args, "--output", output.folder]) == 0
    assert_matches_sql(
        output.read("top_sellers"), load_query("top_sellers"), exported_dir
    )


def test_missing_export_is_reported_without_traceback(
    awkward_dir, tmp_path, output, capsys
):
    boundary_args = ["--boundaries", f"{awkward_dir}/boundaries.parquet"]
    assert (
        main(
            [
                "analyse",
                "--input",
                str(tmp_path),
                "--output",
                output.folder,
                *boundary_args,
            ]
        )
        == 2
    )
    assert (
        f"There is no file or folder at {tmp_path}/market_orders"
        in capsys.readouterr().err
    )
    assert not Path(output.folder).exists()


def test_refresh_and_recatalogue_update_sales_fact(awkward_dir, output, empty_dir):
    batch_args = ["--delivery", awkward_dir, "--id", "opening"]
    assert (
        main(["refresh", "--data", awkward_dir, *batch_args, "--output", output.folder])
        == 0
    )
    assert_matches_sql(output.read("sales_fact"), load_query("sales_fact"), awkward_dir)

    change_args = ["--before", awkward_dir, "--data", empty_dir, "--id", "closing down"]
    assert main(["recatalogue", *change_args, "--output", output.folder]) == 0
    assert output.read("sales_fact").isEmpty()


def test_erase_reports_folders_from_previous_runs(
    awkward_dir, output, monkeypatch, capsys
):
    assert main(["store", "--data", awkward_dir, "--output", output.folder]) == 0
    (previous_folder,) = output.table("customers").folders()
    # Each command is a separate run, so it does not know which folders the previous one wrote.
    monkeypatch.setattr(store, "_own_folders", set())
    all_buyers_args = ["--buyers", f"{awkward_dir}/customers.parquet"]
    assert main(["erase", *all_buyers_args, "--output", output.folder]) == 2
    assert previous_folder in capsys.readouterr().err and Path(previous_folder).exists()
    assert output.read("customers").filter("customer_unique_id IS NOT NULL").isEmpty()


def test_stream_processes_available_files(awkward_dir, tmp_path, output):
    orders = make_edge_case_tables()["market_orders"]
    write_rows(tmp_path / "market_orders" / "all.parquet", "market_orders", orders)
    path_args = [
        "--arrivals",
        str(tmp_path),
        "--data",
        awkward_dir,
        "--output",
        output.folder,
    ]
    assert main(["stream", "order_heat", *path_args]) == 0
    assert_matches_sql(output.read("order_heat"), load_query("order_heat"), awkward_dir)


def test_follow_ingests_csv_files_into_typed_table(tmp_path, output):
    csv_path = tmp_path / "inbox" / "june.csv"
    csv_path.parent.mkdir()
    csv_path.write_text(
        "order_id,payment_sequential,payment_type,payment_value\no,1,voucher,2.5\n"
    )
    path_args = ["--arrivals", str(csv_path.parent), "--output", output.folder]
    assert main(["follow", "payments", *path_args]) == 0
    assert_rows(output.read("payments"), [("o", "1", "voucher", Decimal("2.50"))])


def test_all_jobs_are_documented_in_catalogue():
    catalogue = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert [
        name for name in discover_table_jobs() if f"| `{name}`" not in catalogue
    ] == []
