"""Tests for CSV exports, file listings and boundary files. All malformed data is synthetic."""

import csv
import gzip
import io
import random
import timeit
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stallwise import Warehouse
from stallwise.errors import (
    MalformedRecordError,
    InputError,
    MissingInputError,
    UnparseableValueError,
)
from stallwise.operators.facts import FACT_COLUMNS
from stallwise.operators.relational import project, create_small_table
from stallwise.plans.ingest import load_csv_tables, quarantine_broken_records
from stallwise.plans.quality import unreadable_values
from stallwise.plans.reports import payment_type_counts
from stallwise.plans.sales import sales_fact, sales_fact_from_exports
from stallwise.schemas import EXPORT_SCHEMAS, MONEY, TEXT
from stallwise.sources import files
from stallwise.sources.exports import (
    ERROR_COLUMN,
    CsvExports,
    broken_records,
    read_csv_records,
    read_csv_table,
    write_csv_table,
)
from stallwise.sources.files import list_files, read_boundaries, read_raw_table
from stallwise.streaming.arrivals import read_raw_stream
from tests.comparing import assert_rows, rows_of
from tests.made_up import (
    INVALID_NUMBERS,
    make_edge_case_tables,
    write_rows,
    write_tables,
)

TRICKY_TEXTS = (
    *(
        "a\r\nb",
        "a\nb",
        "\r",
        "\n",
        '"',
        '""',
        '" ',
        ' "',
        'a"\nb',
        "a,b",
        "\\",
        '\\"',
        "x\\",
    ),
    *(
        " x ",
        " ",
        "\t",
        "#x",
        "null",
        "NaN",
        "None",
        "01037",
        "\ufeffx",
        "\x00",
        "é😐",
        "left",
    ),
    "long " * 10_000,
)


def make_header_only_exports(folder: Path, **contents: str) -> CsvExports:
    folder.mkdir(exist_ok=True)
    for table, columns in EXPORT_SCHEMAS.items():
        (folder / f"{table}.csv").write_text(
            contents.get(table, ",".join(columns) + "\n")
        )
    return CsvExports(str(folder))


def test_text_round_trips_through_multiple_csv_files(spark, tmp_path):
    rows = [(text, text) for text in (*TRICKY_TEXTS, "", None)]
    folder = str(tmp_path / "with blank")
    write_csv_table(
        create_small_table(spark, rows, "left string, right string").repartition(4),
        folder,
    )
    assert_rows(
        read_csv_table(spark, folder),
        [(left or None, right or None) for left, right in rows],
    )


def test_reads_mixed_column_orders_line_endings_and_compression(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"id,price\n01,1.005\n")
    (tmp_path / "b 100%.csv").write_bytes(
        b'\xef\xbb\xbfprice,"no.te",id\r\nn/d,"x\r\ny",02\r\n'
    )
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"price,id\n3,03"))
    (tmp_path / "empty.csv").write_bytes(b"")
    df = read_csv_table(spark, str(tmp_path), {"id": TEXT, "price": MONEY})
    assert df.columns == ["id", "price", "no.te"]
    assert_rows(
        df,
        [
            ("01", Decimal("1.01"), None),
            ("02", None, "x\r\ny"),
            ("03", Decimal("3.00"), None),
        ],
    )


@pytest.mark.parametrize("note", ["plain", "two\nlines"])
def test_rows_are_numbered_in_file_order(spark, tmp_path, configure, as_if_large, note):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    for name, numbers in (
        ("a", range(1, 50)),
        ("b", range(50, 900)),
        ("c", range(900, 1000)),
    ):
        lines = "".join(f'{number},"{note}"\n' for number in numbers)
        (tmp_path / f"{name}.csv").write_text(f"id,note\n{lines}")
    numbered_df = read_csv_table(spark, str(tmp_path), row_number="file_row")
    assert_rows(numbered_df, [(str(number), note, number) for number in range(1, 1000)])


def test_uncompressed_file_is_read_in_parallel_without_shuffle(
    spark, tmp_path, configure, capsys
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    (tmp_path / "items.csv").write_bytes(
        b"\r\nid,note\r\n" + b'1,"a, ""b"""\r\n' * 2000
    )
    items = read_csv_table(spark, str(tmp_path))
    assert_rows(items, [("1", 'a, "b"')] * 2000)
    assert items.select(F.spark_partition_id()).distinct().count() >= 10
    items.explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_records_are_parsed_across_split_boundaries(
    spark, tmp_path, configure, line_end
):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    rng = random.Random(1)
    tokens = ['"', '"', ",", "\n", "\n", "\r\n", "é", "left,right"]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(7))) or None for _ in "ab"]
        for _ in range(400)
    ]
    rows[200:200] = [["left", "right"], ["many splits long", "no quote\n" * 150]]
    with open(tmp_path / "notes.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows([["left", "right"], *rows])
    assert_rows(read_csv_table(spark, str(tmp_path), strict=True), rows)


def test_malformed_records_are_quarantined_without_affecting_valid_rows(
    spark, tmp_path
):
    lines = [
        "1,2,3",
        "4",
        '5,"open',
        "6,7",
        '8,"two\nlines"',
        "9,",
        'a,5" disk',
        'b,"cut',
    ]
    exports = make_header_only_exports(
        tmp_path, sellers="\n".join(["seller_id,seller_state", *lines])
    )
    output = Warehouse(spark, str(tmp_path / "out"))
    with pytest.raises(MalformedRecordError, match="4 broken .*sellers.csv"):
        quarantine_broken_records(spark, exports, "sellers", output.folder, strict=True)
    with pytest.raises(MalformedRecordError):
        load_csv_tables(spark, exports, output.folder, strict=True)
    assert not Path(output.folder).exists()

    with pytest.warns(UserWarning, match="4 broken"):
        assert (
            quarantine_broken_records(spark, exports, "sellers", output.folder).count()
            == 8
        )
    valid_rows = [("6", "7"), ("8", "two\nlines"), ("9", None), ("a", '5" disk')]
    errors = {
        0: "too_many_fields",
        1: "too_few_fields",
        2: "unclosed_quote",
        7: "unclosed_quote",
    }
    malformed_rows = [
        (f"file:{tmp_path}/sellers.csv", errors[i], lines[i]) for i in errors
    ]
    assert_rows(output.read("sellers"), valid_rows)
    assert_rows(output.read("quarantine/sellers_records"), malformed_rows)

    with pytest.warns(UserWarning, match="4 broken"):
        load_csv_tables(spark, exports, output.folder)
    assert output.read("sellers").count() == 8
    assert_rows(output.read("quarantine/broken_records"), malformed_rows)


def assert_record_verdicts(
    spark, file: Path, records: list[str], errors: dict[int, str]
) -> None:
    """Assert that records indexed in ``errors`` are flagged and the rest parse as columns a,b,c."""
    file.write_bytes("\n".join(["a,b,c", *records]).encode())
    parsed_df = read_csv_records(spark, str(file))
    valid_records = [record for i, record in enumerate(records) if i not in errors]
    expected = [
        [field or None for field in next(csv.reader([record]))]
        for record in valid_records
    ]
    assert_rows(parsed_df.filter(F.isnull(ERROR_COLUMN)).drop(ERROR_COLUMN), expected)
    malformed_rows = [(error, records[i]) for i, error in errors.items()]
    assert_rows(broken_records(parsed_df).drop("file_name"), malformed_rows)


@pytest.mark.parametrize("split_bytes", ["7", "40", "1m"])
def test_unclosed_quote_does_not_consume_valid_records(
    spark, tmp_path, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    records_with_quotes = [
        '4,", fine",z',
        '4,y,", fine"',
        '4,",",""',
        '4,"\nfine",z',
        '4,y,"\nfine"',
        '4,y,",\n"',
        '"\n",",\n","\n,"',
        '4",y,z',
    ]
    records = [
        record
        for unclosed in ('1,"open,x', '1,x,"open')
        for record_with_quotes in records_with_quotes
        for record in (unclosed, "2,y,z", "3,y,z", record_with_quotes, "5,y,z")
    ]
    errors = dict.fromkeys(range(0, len(records), 5), "unclosed_quote")
    assert_record_verdicts(spark, tmp_path / "open.csv", records, errors)


def test_malformed_multiline_record_is_reported_as_one_record(spark, tmp_path):
    short = [
        '1,"two\nlines"',
        '1,"\n"',
        '1,"looks\nlike,a,record\n"',
        '1,"ends\nlike,a,record"',
    ]
    long = ['1,"two\nlines",y,z', '1,y,z,"\n,"']
    records = [*short, '2,y,"\n"', *long, '3,"\n",z']
    errors = dict.fromkeys(range(4), "too_few_fields") | dict.fromkeys(
        (5, 6), "too_many_fields"
    )
    assert_record_verdicts(spark, tmp_path / "short.csv", records, errors)


def test_parser_recovers_from_unclosed_quotes_in_random_records(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    rng, records, errors = random.Random(2), [], {}
    for i in range(3000):
        fields = ["".join(rng.choices('",\nx', k=rng.randrange(4))) for _ in "bc"]
        csv.writer(buffer := io.StringIO()).writerow([i, *fields])
        records.append(buffer.getvalue().removesuffix("\r\n"))
        if rng.random() < 0.1:
            records[i] = rng.choice(['"open', '1,"open', '1,"open,x', '1,"x","open'])
            errors[i] = "unclosed_quote"
    assert_record_verdicts(spark, tmp_path / "random.csv", records, errors)


def test_parses_file_with_ambiguous_opening_and_closing_quotes(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    values = [f"\n{number}\n" for number in range(200)]
    (tmp_path / "notes.csv").write_text(
        "note\n" + "".join(f'"{value}"\n' for value in values)
    )
    assert_rows(read_csv_table(spark, str(tmp_path), strict=True), zip(values))


def test_invalid_utf8_records_are_reported_without_data_loss(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "16"})
    (tmp_path / "plain.csv").write_bytes(
        b"id,note\r\n1,n\xc3\xa3o\r\n2,ma\xe7\xe3\r\n3,\xe9,\r\n"
    )
    (tmp_path / "quoted.csv").write_bytes(
        b'id,note\n4,"two\nl\xednes"\n5,"\xef\xbf\xbd\n"\n'
    )
    (tmp_path / "short.csv").write_bytes(b"id,note\n6,\xff\n")
    records = read_csv_records(spark, str(tmp_path))
    assert_rows(
        records.select(
            "id", "note", f"{ERROR_COLUMN}.verdict", f"{ERROR_COLUMN}.raw_text"
        ),
        [
            ("1", "não", None, None),
            ("2", "maçã", "not_utf8", "2,maçã"),
            ("3", "é", "too_many_fields", "3,é,"),
            ("4", "two\nlínes", "not_utf8", '4,"two\nlínes"'),
            ("5", "\ufffd\n", None, None),
            ("6", "ÿ", "not_utf8", "6,ÿ"),
        ],
    )


@pytest.mark.parametrize("note", ["plain", "two\nlines"])
def test_columns_with_empty_or_reserved_names_are_preserved(spark, tmp_path, note):
    header = ",_fault,_Place,_metadata,running_total,group_total,record,no.te,file_row,"
    (tmp_path / "names.csv").write_text(f'{header}\n0,1,2,3,4,5,6,"{note}",old,9\n')
    df = read_csv_table(spark, str(tmp_path), strict=True, row_number="file_row")
    assert df.columns == [
        *("_c0", "_fault1", "_Place2", "_metadata3", "running_total", "group_total"),
        *("record", "no.te", "_c9", "file_row"),
    ]
    assert_rows(df, [(*"0123456", note, "9", 1)])


def test_rejects_column_names_differing_only_in_case(spark, tmp_path):
    (tmp_path / "twice.csv").write_text("note,Note\n1,2\n")
    with pytest.raises(InputError, match="twice.csv is not a header of distinct"):
        read_csv_table(spark, str(tmp_path))


def test_fact_includes_undeclared_parquet_columns_when_requested(spark, tmp_path):
    folder = write_tables(tmp_path, make_edge_case_tables())
    sellers = pq.read_table(file := tmp_path / "sellers.parquet")
    pq.write_table(sellers.append_column("price", sellers["seller_id"]), file)
    fact = sales_fact(spark, folder, undeclared=True)
    assert fact.columns == [*FACT_COLUMNS, "sellers_price"]
    assert_rows(fact.selectExpr("sellers_price = seller_id").distinct(), [(True,)])


def test_fact_includes_undeclared_columns_present_in_only_some_files(spark, tmp_path):
    def make_csv(table: str, extra_header: str, row: str) -> str:
        return f"{','.join(EXPORT_SCHEMAS[table])}{extra_header}\n{row}\n"

    make_header_only_exports(
        tmp_path,
        market_orders=make_csv("market_orders", ",price", "o,,,,,,,,1,sum"),
        order_items=make_csv("order_items", "", "o,1,p,s,,1.50,"),
        order_reviews=make_csv("order_reviews", ",note", "r,o,5,,,,late"),
        sellers=make_csv("sellers", ",note", "s,AA,new"),
        products=make_csv("products", "", "p,velas,,,,,,,"),
        product_translation=make_csv("product_translation", "", "velas,candles"),
    )
    (tmp_path / "order_items_2.csv").write_text(
        make_csv("order_items", ",tax.id", "o,2,p,s,,2,,007")
    )
    exports = CsvExports(str(tmp_path), {"order_items": "order_items*"})
    fact = sales_fact_from_exports(spark, exports)
    extra_columns = [
        "market_orders_price",
        "tax.id",
        "sellers_note",
        "order_reviews_note",
    ]
    assert fact.columns == [*FACT_COLUMNS, *extra_columns]
    assert_rows(
        project(fact, ["price", *extra_columns]),
        [
            (Decimal("1.50"), "sum", None, "new", "late"),
            (Decimal("2.00"), "sum", "007", "new", "late"),
        ],
    )


def test_missing_parquet_column_raises(spark, awkward, tmp_path):
    folder = str(tmp_path / "payments.parquet")
    awkward.raw("payments").drop("payment_type").write.parquet(folder)
    with pytest.raises(MissingInputError, match="lacks .* payment_type"):
        payment_type_counts(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="lacks .* payment_type"):
        read_raw_stream(spark, folder, "payments")


def test_error_message_names_missing_file_or_column(spark, tmp_path):
    with pytest.raises(MissingInputError, match="market_orders"):
        CsvExports(str(tmp_path)).read(spark)
    with pytest.raises(MissingInputError, match="sellers.csv lacks .* seller_state"):
        make_header_only_exports(tmp_path, sellers="seller_id\ns1\n").read(spark)
    with pytest.raises(InputError, match="distinct column names"):
        make_header_only_exports(
            tmp_path, sellers="seller_id,seller_state,seller_id\n"
        ).read(spark)


def test_exports_support_custom_file_names_and_generated_row_numbers(spark, tmp_path):
    make_header_only_exports(tmp_path)
    header = ",".join(list(EXPORT_SCHEMAS["market_orders"])[:-1])
    (tmp_path / "pedidos.csv").write_text(f"{header}\nz,,,,,,,\na,,,,,,,\n")
    exports = CsvExports(
        str(tmp_path), {"market_orders": "pedidos.csv"}, number_orders=True
    )
    assert_rows(
        exports.read(spark)["market_orders"].select("order_id", "file_row"),
        [("z", 1), ("a", 2)],
    )


def test_load_casts_columns_reports_counts_and_overwrites_tables(spark, tmp_path):
    header = "payment_value,order_id,payment_sequential,payment_type,bank\n"
    output = str(tmp_path / "out")
    dirty_exports = make_header_only_exports(
        tmp_path / "dirty", payments=header + "9.5,o,1,,b\nn/d,o,2,,\n,o,3,,\n"
    )
    summary = load_csv_tables(spark, dirty_exports, output)
    assert summary.count() == sum(map(len, EXPORT_SCHEMAS.values())) + 1
    assert_rows(
        summary.filter(F.col("column_name").isin("payment_value", "bank", "price")),
        [
            ("payments", "payment_value", MONEY, 3, 2, 1),
            ("payments", "bank", TEXT, 3, 2, 0),
            ("order_items", "price", MONEY, 0, 0, 0),
        ],
    )

    clean_exports = make_header_only_exports(
        tmp_path / "clean", payments=header + "7,p,1,,\n"
    )
    load_csv_tables(spark, clean_exports, output, strict=True)
    with pytest.raises(UnparseableValueError, match="payments.payment_value: 'n/d'"):
        load_csv_tables(spark, dirty_exports, output, strict=True)
    assert_rows(
        Warehouse(spark, output).read("payments"),
        [("p", "1", None, Decimal("7.00"), None)],
    )


def test_rows_with_unparseable_values_are_quarantined_unchanged(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(UnparseableValueError, match=r"market_orders\.order_\w+: '"):
        unreadable_values(spark, awkward_dir, str(tmp_path), strict=True)
    expected = [
        row for row in make_edge_case_tables()["payments"] if row[3] in INVALID_NUMBERS
    ]
    assert expected
    assert_rows(Warehouse(spark, str(tmp_path)).read("quarantine/payments"), expected)


def test_list_files_matches_glob_and_skips_only_marker_files(spark, tmp_path):
    (tmp_path / "old").mkdir()
    for name in (
        "são paulo.wkt",
        "notes.txt",
        "_new.wkt",
        "_SUCCESS",
        ".a.wkt.crc",
        "old/b.wkt",
    ):
        (tmp_path / name).write_text("é\n", "utf-8")
    (tmp_path / "empty.wkt").touch()
    files_df = list_files(spark, str(tmp_path), "*.wkt").select(
        "file_name", "size_bytes"
    )
    assert_rows(files_df, [("são paulo.wkt", 3), ("_new.wkt", 3), ("empty.wkt", 0)])
    assert list_files(spark, str(tmp_path), recursive=True).count() == 5


def mount_folder(spark, folder: Path) -> str:
    """Mount the folder in ViewFs and return its URI, which only Hadoop can resolve."""
    mount_table = f"table{abs(hash(folder))}"
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount_table}.link./in", folder.as_uri())
    return f"viewfs://{mount_table}/in"


@pytest.fixture
def calls_to_the_jvm(spark, monkeypatch) -> list:
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command

    def send_command_spy(command, *args, **kwargs):
        calls.extend([command] * command.startswith("c"))
        return original_send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", send_command_spy)
    return calls


@pytest.mark.parametrize("store", ["local", "mounted", "only Hadoop's"])
def test_list_files_recurses_on_any_filesystem(spark, tmp_path, monkeypatch, store):
    names = (
        "a.wkt",
        "x/[1] 5%+/é.wkt",
        "y/z/d.wkt",
        "x/_c.csv",
        "b.txt",
        "y/_temporary/e.wkt",
    )
    for size, name in enumerate(names):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
    (tmp_path / "bare").mkdir()
    root = f"file:{tmp_path}" if store == "local" else mount_folder(spark, tmp_path)
    expected = [
        (f"{root}/{name}", size, (tmp_path / name).stat().st_mtime_ns // 10**6)
        for size, name in enumerate(names[:4])
    ]
    if store == "only Hadoop's":
        monkeypatch.setattr(files, "tasks_can_open", lambda path: False)
        expected = [(f"{root}/a.wkt", 0, None), *expected[1:3]]

    files_df = list_files(spark, root, "*.{wkt,csv}", recursive=True)
    assert_rows(
        files_df.select("path", "size_bytes", F.unix_millis("modified_at")), expected
    )
    assert_rows(list_files(spark, root).select("file_name"), [("a.wkt",), ("b.txt",)])
    assert_rows(list_files(spark, f"{root}/b.txt").select("file_name"), [("b.txt",)])


def test_jvm_calls_do_not_grow_with_file_count(
    spark, tmp_path, monkeypatch, calls_to_the_jvm
):
    monkeypatch.setattr(files, "tasks_can_open", lambda path: False)
    root = mount_folder(spark, tmp_path)
    call_counts = []
    for file_count in (2, 150):
        for number in range(file_count):
            write_rows(tmp_path / f"{number}.parquet", "sellers", [("s", "AA")])
        calls_to_the_jvm.clear()
        assert read_raw_table(spark, root, "sellers").count() == file_count
        assert list_files(spark, root).count() == file_count
        call_counts.append(len(calls_to_the_jvm))
    assert call_counts[1] <= call_counts[0]

    pq.write_table(pa.table({"seller_id": ["s"]}), tmp_path / "77.parquet")
    with pytest.raises(
        MissingInputError, match=r"/in/77\.parquet lacks .* seller_state"
    ):
        read_raw_table(spark, root, "sellers")


def test_schema_validation_uses_only_footers_and_partition_paths(spark, tmp_path):
    file = tmp_path / "order_status=new" / "orders.parquet"
    write_rows(
        file, "market_orders", [("o", None, None, "2018", None, None, None, None, 1)]
    )
    orders = pq.ParquetFile(file).read().drop_columns("order_status")
    pq.write_table(orders, file)
    content = file.read_bytes()
    footer_bytes = int.from_bytes(content[-8:-4], "little") + 8
    file.write_bytes(content[-footer_bytes:].rjust(len(content), b"\0"))
    assert (
        "order_status" in read_raw_table(spark, str(tmp_path), "market_orders").columns
    )

    pq.write_table(orders.drop_columns(["customer_id", "file_row"]), file)
    with pytest.raises(MissingInputError, match="lacks .* customer_id, file_row"):
        read_raw_table(spark, str(tmp_path), "market_orders")


@pytest.mark.parametrize("count", [3, 70])
def test_missing_column_is_detected_in_any_parquet_file(spark, tmp_path, count):
    folder = tmp_path / "são paulo" / "payments.parquet"
    folder.mkdir(parents=True)
    payments = pa.table({name: ["1"] for name in EXPORT_SCHEMAS["payments"]})
    for number in range(count):
        pq.write_table(payments, folder / f"{number:02d}.parquet")
    (folder / "01-empty.parquet").touch()
    assert read_raw_table(spark, str(folder), "payments").count() == count

    pq.write_table(payments.drop_columns("payment_type"), folder / "01.parquet")
    with pytest.raises(MissingInputError, match=r"01\.parquet lacks .* payment_type"):
        payment_type_counts(spark, str(folder.parent))


def test_viewfs_table_opens_at_near_local_speed_and_is_validated(spark, tmp_path):
    sellers = pa.table({"seller_id": ["s"], "seller_state": ["SP"]})
    for number in range(1000):
        pq.write_table(sellers, tmp_path / f"{number}.parquet")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.many.link./in", tmp_path.as_uri()
    )

    def measure_open_seconds(path: str) -> float:
        timer = timeit.Timer(lambda: files.read_raw_table(spark, path, "sellers"))
        return min(timer.repeat(3, 1))

    assert measure_open_seconds("viewfs://many/in") < 3 * measure_open_seconds(
        str(tmp_path)
    )
    assert_rows(
        files.read_raw_table(spark, "viewfs://many/in/0.parquet", "sellers"),
        [("s", "SP")],
    )
    pq.write_table(sellers.drop_columns("seller_state"), tmp_path / "500.parquet")
    with pytest.raises(MissingInputError, match="500.parquet lacks"):
        files.read_raw_table(spark, "viewfs://many/in", "sellers")
    assert spark.conf.get("spark.sql.sources.ignoreDataLocality") == "false"


def test_read_boundaries_supports_custom_key_and_binary_geometry(spark, tmp_path):
    path = str(tmp_path / "states")
    schema = "name string, geometry binary, uf string"
    create_small_table(spark, [("x", b"\x01\x03", "aa ")], schema).write.parquet(path)
    assert rows_of(read_boundaries(spark, path, key="uf")) == [("aa ", b"\x01\x03")]
    with pytest.raises(MissingInputError, match="sigla"):
        read_boundaries(spark, path)
