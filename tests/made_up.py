"""Small synthetic marketplace dataset for tests, including deliberately malformed text.

It is far messier than real data: a single hot order, account, seller, product and zip prefix each
make up a third of their table, row positions are sparse and shuffled, and every column has nulls
and invalid values.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stallwise import Marketplace
from stallwise.schemas import TABLE_SCHEMAS, raw_schema

INVALID_TIMESTAMPS = (
    "",
    "sem data",
    "2018-02-30 10:15:00",
    "2018-03-01",
    " 2018-03-01 10:00:00",
    "2018-03-01 10:00:00\n",
    "2018-03-01T10:00:00",
    "2018-03-01 24:00:00",
    "2018-03-01 10:00:60",
    "0000-01-01 00:00:00",
)
INVALID_NUMBERS = (
    "",
    "NaN",
    "12,5",
    "1e3",
    " 5",
    "5\n",
    "+5",
    ".5",
    "5.",
    "1234567890",
    "٥",
)
WORDS = (
    *(
        "O",
        "não",
        "produto",
        "ÓTIMO",
        "ótimo",
        "o\u0301timo",
        "bom,mas",
        "ruim!",
        "«já»",
        "😐",
    ),
    *('"caixa"', "a\\b", "19", "...", "null", "～", "#1"),
)
WORD_SEPARATORS = (" ", "  ", "\t", "\n", "\r\n", "\u00a0", "\u2003", "\x1f")

Rows = list[tuple]


def make_edge_case_tables(seed: int = 7) -> dict[str, Rows]:
    """Generate rows for all eleven tables, keyed by table name."""
    rng = random.Random(seed)

    def maybe_corrupt(value, invalid_values=(), null_rate=0.12):
        draw = rng.random()
        if draw < null_rate:
            return None
        return (
            rng.choice(invalid_values)
            if invalid_values and draw < null_rate + 0.08
            else value
        )

    def random_key(prefix: str, count: int, hot_key_rate: float = 1 / 3) -> str:
        return (
            f"{prefix}{0 if rng.random() < hot_key_rate else rng.randrange(count + 2)}"
        )

    def random_timestamp(start: datetime, days: int):
        return maybe_corrupt(
            str(start + timedelta(seconds=rng.randrange(days * 86_400))),
            INVALID_TIMESTAMPS,
        )

    def random_number(low: float, high: float, decimals: int):
        return maybe_corrupt(f"{rng.uniform(low, high):.{decimals}f}", INVALID_NUMBERS)

    def random_comment():
        words = rng.choices(WORDS, k=rng.randrange(9))
        text = "".join(word + rng.choice(WORD_SEPARATORS) for word in words)
        return maybe_corrupt(
            text, ("No Comment", "no comment", "!!!", ""), null_rate=0.3
        )

    def random_state():
        return maybe_corrupt(
            rng.choice(["AA", "AA", "BB", "CC"]), ("aa", "AA ", "", "??")
        )

    def add_duplicates(rows: Rows) -> Rows:
        return rows + rng.choices(rows, k=len(rows) // 8)

    start_date = datetime(2016, 9, 1)
    positions = sorted(
        {rng.randrange(-(10**power), 10**power) for power in (2, 6, 17) * 130}
    )
    orders = []
    for index, position in enumerate(positions):
        day = start_date + timedelta(days=index * 1080 // len(positions))
        status = maybe_corrupt(
            rng.choice(["delivered", "delivered", "shipped"]), ("DELIVERED", "")
        )
        timestamps = [random_timestamp(day, days) for days in (1, 2, 5, 20, 20)]
        orders.append(
            (
                f"o{index}",
                maybe_corrupt(random_key("c", 80), ("",)),
                status,
                *timestamps,
                position,
            )
        )
    orders[0] = ("o-first", *[None] * 7, positions[0])
    orders[50] = ("o0", *orders[50][1:])
    rng.shuffle(orders)

    categories = [f"categoria_{i}" for i in range(14)]
    scores = ("5", "5", "5.0", "4", "3", "2", "1", "1", "3.5", "4.5", "0", "-1", "7")
    coordinates = (
        "-12.5",
        "-12.50",
        "0",
        "-0.1",
        "-12.5625",
        "-12.44",
        "89.9",
        "170.25",
    )
    return {
        "market_orders": orders,
        "order_items": add_duplicates(
            [
                (
                    random_key("o", len(orders)),
                    str(rng.randint(1, 3)),
                    maybe_corrupt(random_key("p", 60)),
                    maybe_corrupt(random_key("s", 15)),
                    random_timestamp(start_date, 1100),
                    random_number(-5, 300, 3),
                    random_number(0, 30, 1),
                )
                for _ in range(800)
            ]
        ),
        "payments": add_duplicates(
            [
                (
                    random_key("o", len(orders), hot_key_rate=0.01),
                    str(rng.randint(1, 3)),
                    maybe_corrupt(
                        rng.choice(["credit_card", "voucher"]), ("Voucher", "")
                    ),
                    random_number(0, 500, 2),
                )
                for _ in range(350)
            ]
        ),
        "order_reviews": add_duplicates(
            [
                (
                    random_key("r", 300, hot_key_rate=0.2),
                    maybe_corrupt(random_key("o", len(orders), hot_key_rate=0.02)),
                    maybe_corrupt(rng.choice(scores), INVALID_NUMBERS),
                    random_comment(),
                    random_comment(),
                    maybe_corrupt(
                        f"{rng.choice([2018, 2019])}-0{rng.choice([2, 7])}-01 00:00:00",
                        INVALID_TIMESTAMPS,
                    ),
                )
                for _ in range(500)
            ]
        ),
        "customers": [("c0", "b0", "0100", "AA")]
        + [
            (
                f"c{i}",
                maybe_corrupt(random_key("b", 50), ("",)),
                maybe_corrupt(random_key("010", 12), ("100",)),
                random_state(),
            )
            for i in range(1, 80)
        ],
        "products": [
            (
                f"p{index}",
                (
                    maybe_corrupt(rng.choice(categories), ("", "outra"))
                    if index
                    else categories[0]
                ),
                *(random_number(-2, 20, decimals) for decimals in (0, 0, 0, 1, 2, 3)),
                maybe_corrupt("n/d"),
            )
            for index in range(60)
        ],
        "sellers": [(f"s{i}", random_state()) for i in (*range(15), 99)],
        "geolocation": add_duplicates(
            [
                (
                    random_key("010", 9),
                    maybe_corrupt(rng.choice(coordinates), INVALID_NUMBERS),
                    maybe_corrupt(rng.choice(coordinates), INVALID_NUMBERS),
                    maybe_corrupt("vila nova"),
                )
                for _ in range(70)
            ]
        ),
        "product_translation": [
            *((name, f"category_{i % 12}") for i, name in enumerate(categories[:13])),
            (categories[13], None),
            ("otros", "other"),
        ],
        "boundaries": [
            ("AA", "POLYGON ((0 0, 1 0, 0 1, 0 0))"),
            ("BB", None),
            ("ZZ", "não é WKT"),
        ],
        "stop_words": [("o",), ("não",)],
    }


def write_rows(path: Path, table: str, rows: Rows) -> None:
    """Write the rows of a raw table to a single Parquet file."""
    records = [dict(zip(TABLE_SCHEMAS[table], row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(raw_schema(table))), path
    )


def write_tables(folder: Path, tables: dict[str, Rows]) -> str:
    """Write all raw tables to a folder and return its path. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_raw_table(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    """Create a raw table DataFrame from partial row dicts. Omitted columns are null."""
    schema = raw_schema(table)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_marketplace(spark: SparkSession, **tables: list[dict]) -> Marketplace:
    """Create a Marketplace from partial row dicts. Omitted tables are empty."""
    return Marketplace(lambda name: make_raw_table(spark, name, *tables.get(name, [])))
