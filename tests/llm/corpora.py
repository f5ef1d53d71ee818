"""Small synthetic test corpora, including deliberately garbled text."""

import os
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stallwise.llm.queries import TOKENIZER_NAME
from stallwise.operators.relational import create_small_table

TOKENIZER_FILE = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)

# Column names that the operators use internally.
CLASHING_COLUMN_NAMES = """
    size length prefix digest word bits node component tokens row piece offset sequence_id copies
    mass weight target origin group shard slot label score kept keep_id spans clues position host
    path shape good rule verdict template purity vector fresh place part count step term segment
    block rank ids n_tokens start rest lot
""".split()

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi zo ção ñé".split()


def prose(seed: int, words: int) -> str:
    """Generate text from random pseudo-words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def junk(seed: int, words: int) -> str:
    """Generate low-quality text that is all caps, symbol-heavy or repetitive."""
    clean_words = prose(seed, words).split()
    noisy_variants = (
        [f"{word.upper()}!!" for word in clean_words],
        [f"{word}###" for word in clean_words],
        [word for word in clean_words[::10] for _ in range(10)],
    )
    return " ".join(noisy_variants[seed % 3])


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose name collisions."""
    df = create_small_table(spark, list(rows), schema).repartition(3)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CLASHING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a :func:`table` from ``(doc_id, text)`` rows."""
    return table(spark, rows, "doc_id long, text string")


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
