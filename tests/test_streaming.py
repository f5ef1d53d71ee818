"""Tests that streaming jobs match batch results regardless of file order and restarts."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stallwise import Marketplace, StoredTable
from stallwise.functions.measures import money_total
from stallwise.operators import facts, locations, reports, series, skew, words
from stallwise.schemas import CATEGORY, EXPORT_SCHEMAS, PURCHASED_AT
from stallwise.streaming import jobs
from stallwise.streaming.arrivals import stream_file_paths, read_raw_stream
from stallwise.streaming.sinks import StreamOutput
from tests.comparing import assert_rows, rows_of
from tests.interruptions import stopped_at_commit, unreadable
from tests.made_up import INVALID_TIMESTAMPS, make_edge_case_tables, write_rows
from tests.traffic import PADDING_BYTES, incompressible_padding, measure_shuffle_bytes


class StreamHarness:
    """Manages the source folders and output location for streaming tests."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.output = StreamOutput(str(folder / "out"))

    def receive(self, table: str, file_stem: str, rows: list[tuple]) -> None:
        write_rows(self.folder / table / f"{file_stem}.parquet", table, rows)

    def receive_thirds(self, table: str, *split_indices: int) -> None:
        for index in split_indices:
            self.receive(table, str(index), make_edge_case_tables()[table][index::3])

    def stream(self, table: str):
        return read_raw_stream(
            self.spark, str(self.folder / table), table, files_per_batch=1
        )

    def run_with_stops(self, table: str, start_job):
        """Stream a full table through a job, interrupting once before and once after a commit."""
        self.receive_thirds(table, 2, 0)
        with stopped_at_commit("batch-0"):
            start_job(self.stream(table)).wait()
        with stopped_at_commit("batch-1", after=True):
            start_job(self.stream(table)).wait()
        self.receive_thirds(table, 1)
        return start_job(self.stream(table)).wait()


@pytest.fixture
def inbox(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    return StreamHarness(spark, tmp_path)


def test_stream_daily_items_matches_batch(inbox, awkward):
    result_df = inbox.run_with_stops(
        "order_items", lambda df: jobs.stream_daily_items(df, inbox.output)
    )
    assert_rows(
        result_df, series.aggregate_daily_items(awkward.items, (), money_total("price"))
    )


def test_late_data_upserts_only_affected_days(spark, inbox):
    def make_item(day: str):
        return ("o", "1", "p", "s", f"{day} 10:00:00", "2.5", None)

    inbox.receive(
        "order_items", "first", [make_item("2016-01-01"), make_item("2019-01-01")]
    )
    jobs.stream_daily_items(inbox.stream("order_items"), inbox.output).wait()
    inbox.receive("order_items", "late", [make_item("2016-01-01")])
    assert (
        jobs.stream_daily_items(inbox.stream("order_items"), inbox.output)
        .wait()
        .count()
        == 2
    )
    latest_folder = StoredTable(spark, f"{inbox.output.folder}/daily_items").folders()[
        -1
    ]
    assert_rows(
        spark.read.parquet(latest_folder), [(date(2016, 1, 1), 2, Decimal("5.00"))]
    )


def test_stream_daypart_orders_matches_batch(inbox, awkward):
    result_df = inbox.run_with_stops(
        "market_orders", lambda df: jobs.stream_daypart_orders(df, inbox.output)
    )
    assert_rows(
        result_df,
        reports.daypart_orders(awkward.orders, purchase_date=F.to_date(PURCHASED_AT)),
    )


def test_stream_word_counts_matches_batch(inbox, awkward):
    result_df = inbox.run_with_stops(
        "order_reviews",
        lambda df: jobs.stream_word_counts(df, awkward.stop_words, inbox.output),
    )
    assert_rows(result_df, words.count_words(awkward.reviews, awkward.stop_words))


def test_stream_order_heat_matches_batch(inbox, awkward):
    result_df = inbox.run_with_stops(
        "market_orders", lambda df: jobs.order_heat(df, awkward, inbox.output)
    )
    markers_df = locations.marker_points(
        awkward.orders, awkward.customers, awkward.geolocation
    )
    assert_rows(result_df, locations.order_heat(markers_df))


def test_stream_category_scores_matches_batch(inbox, awkward):
    result_df = inbox.run_with_stops(
        "order_reviews",
        lambda df: jobs.stream_category_scores(df, awkward, inbox.output),
    )
    fact_df = facts.sales_fact(awkward).select(CATEGORY, "review_score")
    assert_rows(result_df.drop("fact_rows"), reports.category_mean_score(fact_df))
    assert_rows(
        result_df.select("category", "fact_rows"),
        reports.category_sales_counts(fact_df).drop("rank_no"),
    )


def test_stream_latest_review_keeps_latest_per_order(inbox, awkward):
    result_df = inbox.run_with_stops(
        "order_reviews", lambda df: jobs.stream_latest_review(df, inbox.output)
    )
    reviews = rows_of(
        awkward.reviews.select(*result_df.columns[:4]).filter("order_id IS NOT NULL")
    )
    reviews.sort(key=lambda row: float("-inf") if row[3] is None else row[3])
    reviews.sort(key=lambda row: row[1], reverse=True)
    reviews.sort(key=lambda row: row[2] or datetime.min)
    order_ids = [row[0] for row in reviews]
    assert_rows(
        result_df, {row[0]: (*row, order_ids.count(row[0])) for row in reviews}.values()
    )


def test_orders_with_invalid_timestamps_are_quarantined_with_raw_values(
    spark, inbox, awkward
):
    for split_indices in ((1,), (2, 0)):
        inbox.receive_thirds("market_orders", *split_indices)
        result_df = jobs.ingest_orders(
            inbox.stream("market_orders"), inbox.output
        ).wait()
    invalid_rows = [
        row
        for row in make_edge_case_tables()["market_orders"]
        if set(row[3:8]) & set(INVALID_TIMESTAMPS)
    ]
    assert_rows(result_df.drop("is_quarantined"), awkward.orders)
    assert_rows(
        result_df.filter("is_quarantined").select("order_id"),
        [row[:1] for row in invalid_rows],
    )
    assert_rows(
        spark.read.parquet(f"{inbox.output.folder}/quarantined_orders"), invalid_rows
    )


def test_order_lines_join_handles_out_of_order_data_and_restarts(spark, inbox, awkward):
    def run_job():
        streams = inbox.stream("market_orders"), inbox.stream("order_items")
        return jobs.stream_order_lines(*streams, inbox.output).wait()

    inbox.receive_thirds("market_orders", 0)
    inbox.receive_thirds("order_items", 2, 1)
    for commit in (
        "order_lines_arrivals/commits/00000001",
        "order_lines/commits/00000002",
    ):
        with stopped_at_commit(commit):
            run_job()
    inbox.receive_thirds("market_orders", 2, 1)
    inbox.receive_thirds("order_items", 0)
    with stopped_at_commit("order_lines/commits/00000003", after=True):
        run_job()
    result_df = run_job()
    assert_rows(
        result_df,
        awkward.items.join(awkward.orders, "order_id").select(*result_df.columns),
    )

    join_state = inbox.output.kept_rows(
        spark, "order_lines_arrivals", {"orders": "order_id string"}
    )
    stored_orders_df = join_state.in_lots("orders", join_state.placements.read()).drop(
        "lot"
    )
    assert_rows(stored_orders_df, awkward.orders.select("order_id"))


def test_micro_batch_reads_only_prior_batches_with_matching_orders(inbox):
    def run_job():
        streams = inbox.stream("market_orders"), inbox.stream("order_items")
        return jobs.stream_order_lines(*streams, inbox.output).wait()

    inbox.receive("market_orders", "old", [("old", *[None] * 7, 1)])
    inbox.receive("order_items", "old", [("old", "1", *[None] * 5)])
    run_job()
    inbox.receive("market_orders", "new", [("new", *[None] * 7, 2)])
    for item_id in "12":
        inbox.receive("order_items", f"new {item_id}", [("new", item_id, *[None] * 5)])
    old_files = list(
        inbox.folder.glob("out/progress/order_lines_arrivals/rows/**/*.parquet")
    )
    assert len(old_files) == 2
    with unreadable(old_files):
        order_lines_df = run_job().select("order_id", "order_item_id")
    assert_rows(order_lines_df, [("old", "1"), ("new", "1"), ("new", "2")])


def test_skewed_order_lines_are_written_by_multiple_tasks(
    inbox, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "12"})
    monkeypatch.setattr(skew, "ROWS_PER_PART", 100)
    inbox.receive("market_orders", "one", [("o", *[None] * 7, 1)])
    inbox.receive("order_items", "many", [("o", "1", *[None] * 5)] * 5_000)
    streams = inbox.stream("market_orders"), inbox.stream("order_items")
    result_df = jobs.stream_order_lines(*streams, inbox.output).wait()
    assert result_df.count() == 5_000 and len(result_df.inputFiles()) > 8


def test_micro_batch_shuffles_only_matching_state_rows_once(spark, inbox, as_if_large):
    def run_job():
        streams = inbox.stream("market_orders"), inbox.stream("order_items")
        return jobs.stream_order_lines(*streams, inbox.output).wait()

    items = rows_of(
        spark.range(3_000)
        .selectExpr("string(id) AS id")
        .select("id", incompressible_padding("id"))
    )
    inbox.receive("market_orders", "first", [("unsold", *[None] * 7, -1)])
    inbox.receive(
        "order_items",
        "all",
        [(order_id, "1", padding, *[None] * 4) for order_id, padding in items],
    )
    run_job()
    inbox.receive(
        "market_orders",
        "late",
        [(order_id, *[None] * 7, int(order_id)) for order_id, _ in items[::3]],
    )
    assert 0 < measure_shuffle_bytes(spark, run_job) < 1.5 * 1_000 * PADDING_BYTES
    assert_rows(run_job().select("order_id", "product_id"), items[::3])


def test_category_weights_are_not_recomputed_on_restart(inbox, awkward):
    def run_job(market: Marketplace):
        return jobs.stream_category_scores(
            inbox.stream("order_reviews"), market, inbox.output
        ).wait()

    inbox.receive_thirds("order_reviews", 0)
    initial_rows = rows_of(run_job(awkward))
    assert_rows(run_job(Marketplace.from_frames({})), initial_rows)


def test_running_stream_picks_up_new_files(inbox):
    inbox.receive(
        "order_reviews", "first", [("r2", "o", "1", None, None, "2018-02-01 00:00:00")]
    )
    output = StreamOutput(inbox.output.folder, every="100 milliseconds")
    job = jobs.stream_latest_review(inbox.stream("order_reviews"), output)
    try:
        inbox.receive(
            "order_reviews",
            "older",
            [("r1", "o", "5", None, None, "2018-01-01 00:00:00")],
        )
        job.queries[0].processAllAvailable()
        assert_rows(job.read(), [("o", "r2", datetime(2018, 2, 1), 1.0, 2)])
    finally:
        job.stop()


@pytest.mark.parametrize(("order", "record"), [(-1, ",,,5,o,r"), (1, "r,o,5,,,,extra")])
def test_csv_with_misaligned_columns_fails_stream(spark, inbox, order, record):
    folder = inbox.folder / "csv"
    columns = list(EXPORT_SCHEMAS["order_reviews"])
    folder.mkdir()

    def run_job():
        stream_df = read_raw_stream(spark, str(folder), "order_reviews", "csv")
        return jobs.stream_latest_review(stream_df, inbox.output).wait()

    (folder / "good.csv").write_text(",".join(columns) + '\nr,o,5,,"two\nlines",\n')
    assert_rows(run_job(), [("o", "r", None, 5.0, 1)])
    (folder / "shifted.csv").write_text(",".join(columns[::order]) + f"\n{record}\n")
    with pytest.raises(StreamingQueryException):
        run_job()


def test_malformed_csv_and_schema_drift_are_ingested_once_across_restarts(
    spark, inbox, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "32"})
    folder = inbox.folder / "csv"
    folder.mkdir()

    def run_job():
        paths_df = stream_file_paths(spark, str(folder), files_per_batch=1)
        return jobs.ingest_exports(paths_df, "sellers", inbox.output).wait()

    # Synthetic malformed records: one with an unclosed quote and one with too few fields.
    (folder / "week [1] 100%.csv").write_text(
        'seller_id,seller_state,shop.name\n1,"open,x\n2,SP,y\n3,", RJ",z\n4,MG,"two\nlines"\n5\n'
    )
    with stopped_at_commit("out/sellers/commits"):
        run_job()
    with stopped_at_commit("out/sellers/commits", after=True):
        run_job()
    (folder / "swapped.csv").write_text("seller_state,seller_id\nBA,6\n")
    (folder / "empty.csv").write_text("")
    (folder / "blank.csv").write_text("\n")
    assert_rows(
        run_job(),
        [
            ("2", "SP", "y"),
            ("3", ", RJ", "z"),
            ("4", "MG", "two\nlines"),
            ("6", "BA", None),
        ],
    )
    quarantine_df = StoredTable(
        spark, f"{inbox.output.folder}/quarantine/sellers_records"
    ).read()
    assert_rows(
        quarantine_df.drop("file_name"),
        [("unclosed_quote", '1,"open,x'), ("too_few_fields", "5")],
    )


def test_csv_with_missing_column_is_ingested_after_fix(spark, inbox):
    csv_path = inbox.folder / "csv" / "sellers.csv"
    csv_path.parent.mkdir()

    def run_job(content: str):
        csv_path.write_text(content)
        paths_df = stream_file_paths(spark, str(csv_path.parent))
        return jobs.ingest_exports(paths_df, "sellers", inbox.output).wait()

    with pytest.raises(
        StreamingQueryException, match="lacks the column.s. seller_state"
    ):
        run_job("seller_id\n1\n")
    assert_rows(run_job("seller_id,seller_state\n1,SP\n"), [("1", "SP")])
