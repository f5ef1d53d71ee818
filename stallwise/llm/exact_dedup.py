"""Exact deduplication by progressive refinement, in built-in functions only.

Texts can only be equal if their lengths are, and then only if their beginnings are. Each test
leaves fewer suspects for the next, and the costly last one, SHA-256 of the whole text, is made
for those alone. No text is ever shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.expressions import sanitised_text
from stallwise.llm.tables import Store, deduplicate_by_id, stored, temporary_tables

# The bitmap that marks the suspects is broadcast, and has at most this many 64-bit words.
_BITMAP_WORDS = 2**20


def normalised_text() -> Column:
    """The column ``text`` with each run of ASCII white space as one space. Null is empty."""
    return F.regexp_replace(sanitised_text(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def find_exact_duplicates(docs: DataFrame, prefix_chars: int = 128) -> DataFrame:
    """Give every ``doc_id`` its ``keep_id``, ``group_size`` and whether it is ``kept``.

    Texts of any length are equal if their :func:`normalised_text` is, so null and empty texts form
    one group. The smallest id of a group stays. Rows without an id are left out, rows that share
    one count once, other columns are ignored, and an empty table gives no rows.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    with temporary_tables(docs.sparkSession) as store:
        suspects = store(
            docs.withColumn("text", normalised_text()).select(
                "doc_id",
                F.octet_length("text").alias("length"),
                F.xxhash64(F.substring("text", 1, prefix_chars)).alias("prefix"),
            )
        )
        for keys in (["length"], ["length", "prefix"]):
            suspects = store(
                suspects.join(
                    _find_duplicate_keys(suspects, keys, store), keys, "left_semi"
                )
            )

        digest = F.unhex(F.sha2(normalised_text(), 256)).alias("digest")
        hashed = store(_prefilter_by_bitmap(docs, suspects).select("doc_id", digest))
        copies = stored(
            hashed.join(_find_duplicate_keys(hashed, ["digest"], store), "digest").drop(
                "digest"
            )
        )

    keep_id = F.coalesce("keep_id", "doc_id")
    return docs.join(copies, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )


def _find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], store: Store
) -> DataFrame:
    """The values of ``keys`` that several documents have."""
    groups = rows.groupBy(*keys).agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return store(groups.filter("group_size > 1"))


def _prefilter_by_bitmap(docs: DataFrame, suspects: DataFrame) -> DataFrame:
    """Pick the suspects out of the scan with a bitmap of their hashed ids.

    No suspect is missed. A document that shares a suspect's bit is hashed needlessly, and then
    found to be alone in its group.
    """
    word = F.pmod(F.xxhash64("doc_id"), _BITMAP_WORDS).alias("word")
    bit = F.shiftrightunsigned(F.xxhash64("doc_id"), 58).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap = suspects.groupBy(word).agg(F.bit_or(mask).alias("bits"))
    return (
        docs.select("doc_id", "text", word)
        .join(F.broadcast(bitmap), "word")
        .filter(F.bit_get("bits", bit) == 1)
    )
