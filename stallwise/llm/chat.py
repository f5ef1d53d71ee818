"""Deduplicate chat log snapshots and render the conversations as training text.

A chat service logs the full history with every request, so a ten-turn conversation may also appear
as snapshots of two, four, six and eight turns. Each conversation prefix gets a rolling hash of its
turns. A conversation is a snapshot if its full hash matches a prefix hash of another.

Deduplication uses only digests. The texts are shuffled once, to build the rows to render.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.llm.expressions import running_sums, sanitised_text
from stallwise.llm.tables import Store, broadcast_if_small, stored, temporary_tables
from stallwise.operators.ranking import running_total

_DIGEST_BYTES = 16
# Conversations longer than this are hashed across multiple tasks.
_TURNS_PER_TASK = 1024
# Number of salt buckets used to pre-aggregate the partial counts of each prefix.
_SALT_BUCKETS = 32


class ChatTemplate(NamedTuple):
    """Delimiters placed before a turn's role, between its role and text, and after its text."""

    before_role: str
    after_role: str
    after_text: str


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")


def collapse_snapshots(
    turns: DataFrame, turns_per_part: int | None = None
) -> DataFrame:
    """Deduplicate conversations and drop those that are a prefix of a longer one.

    Return one row per ``conv_id`` with its ordered ``turns`` and ``copies``, the number of logged
    conversations with exactly those turns; the smallest id is kept. Turns are compared by role and
    full text; ``turn`` is only used for ordering. All branches of a shared prefix are kept.

    For logs too long for one row, set ``turns_per_part`` to get one row per zero-based ``part`` of
    roughly that many turns. Each part repeats the leading system turns and then starts at a user
    prompt, so a response is never separated from its prompt.

    Null text is treated as empty, a null role becomes ``unknown``, and a null ``turn`` sorts last.
    Ties on ``turn`` are broken by role, then by text digest. Duplicate rows count once, rows with a
    null ``conv_id`` are dropped, other columns are ignored, and empty input produces no rows.
    """
    if turns_per_part is not None and turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    sort_key = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.substring(F.unhex(F.sha2(sanitised_text(), 256)), 1, _DIGEST_BYTES).alias(
            "digest"
        ),
    )
    keyed_turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", sort_key.alias("place"), sanitised_text().alias("text")
    )

    key_cols = ["conv_id", "part"] if turns_per_part else ["conv_id"]
    with temporary_tables(turns.sparkSession) as store:
        hashed_turns = _compute_rolling_hashes(
            keyed_turns.drop("text"), _TURNS_PER_TASK, store
        )
        hashed_turns = store(
            hashed_turns if turns_per_part else hashed_turns.drop("place")
        )
        maximal_convs = _find_maximal_conversations(hashed_turns).select(
            "conv_id", "copies"
        )
        if turns_per_part:
            parts = stored(_parts(hashed_turns, turns_per_part, store))
            keyed_turns = keyed_turns.join(
                broadcast_if_small(parts), ["conv_id", "place"], "left"
            )
            maximal_convs = maximal_convs.join(
                parts.select(key_cols).distinct(), "conv_id", "left"
            )
            keyed_turns, maximal_convs = (
                df.fillna({"part": 0}) for df in (keyed_turns, maximal_convs)
            )
        maximal_convs = stored(maximal_convs)

    sorted_turns = F.sort_array(F.collect_set(F.struct("place", "text")))
    messages = F.transform(
        sorted_turns,
        lambda turn: F.struct(turn.place.role.alias("role"), turn.text.alias("text")),
    )
    return (
        keyed_turns.groupBy(key_cols)
        .agg(messages.alias("turns"))
        .join(maximal_convs, key_cols)
    )


def render_conversations(
    conversations: DataFrame,
    template: ChatTemplate = CHATML,
    target_role: str = "assistant",
) -> DataFrame:
    """Render each row of :func:`collapse_snapshots` as one ``text`` of ``n_turns`` turns.

    ``loss_spans`` are the end-exclusive code point ranges of the ``target_role`` messages,
    including the end-of-turn delimiter. Texts are not escaped, so rely on spans, not delimiters.
    """
    before_role, after_role, after_text = map(F.lit, template)
    rendered = F.transform(
        "turns",
        lambda turn: F.concat(
            before_role, turn.role, after_role, turn.text, after_text
        ),
    )

    def build_loss_span(turn: Column, end: Column) -> Column:
        start = end - F.length(turn.text) - len(template.after_text)
        return F.when(
            turn.role == target_role, F.struct(start.alias("start"), end.alias("end"))
        )

    end_offsets = running_sums(
        F.transform("rendered", lambda text: F.length(text).cast("long"))
    )
    return conversations.withColumn("rendered", rendered).select(
        *(name for name in ("conv_id", "part") if name in conversations.columns),
        F.size("turns").cast("long").alias("n_turns"),
        "copies",
        F.array_join("rendered", "").alias("text"),
        F.array_compact(F.zip_with("turns", end_offsets, build_loss_span)).alias(
            "loss_spans"
        ),
    )


def _find_maximal_conversations(hashed_turns: DataFrame) -> DataFrame:
    """Return the smallest ``conv_id`` and the ``copies`` of each conversation no other extends.

    A common prefix is a hot key in every task, so even its partial counts need a salted,
    two-stage aggregation.
    """
    prefix_cols = ["position", "prefix"]
    salted = hashed_turns.withColumn("salt", F.spark_partition_id() % _SALT_BUCKETS)

    def count_prefixes(condition: str) -> DataFrame:
        counts = salted.filter(condition).withColumn("copies", F.lit(1))
        for key_cols in ([*prefix_cols, "salt"], prefix_cols):
            counts = counts.groupBy(key_cols).agg(
                F.min("conv_id").alias("conv_id"), F.sum("copies").alias("copies")
            )
        return counts

    # The filter references the counts to stop Spark from merging the two aggregation stages.
    proper_prefixes = count_prefixes("position < length").filter("copies > 0")
    return count_prefixes("position = length").join(
        proper_prefixes, prefix_cols, "left_anti"
    )


def _parts(hashed_turns: DataFrame, turns_per_part: int, store: Store) -> DataFrame:
    """Assign each turn of a long conversation to a ``part``, and leading system turns to all parts.

    Positions are bucketed into fixed-size blocks, and the first prompt in each block starts a part.
    """
    role = F.col("place.role")
    position = F.col("position")
    turns = hashed_turns.filter(F.col("length") > turns_per_part).withColumn(
        "block", F.expr(f"(position - 1) div {turns_per_part}")
    )
    after_user_positions = turns.filter(role == "user").select(
        "conv_id", (position + 1).alias("position"), F.lit(True).alias("behind_user")
    )
    is_prompt = (role == "user") & F.isnull("behind_user")
    conv_window = Window.partitionBy("conv_id")
    blocks = store(
        turns.join(after_user_positions, ["conv_id", "position"], "left")
        .groupBy("conv_id", "block")
        .agg(F.min(F.when(is_prompt, position)).alias("cut"))
        .withColumn("cuts_so_far", F.count("cut").over(conv_window.orderBy("block")))
        .withColumn(
            "last_part", F.greatest(F.count("cut").over(conv_window) - 1, F.lit(0))
        )
    )
    parts_started = F.col("cuts_so_far") - F.when(position < F.col("cut"), 1).otherwise(
        0
    )
    part_ids = (
        F.when(parts_started > 0, F.array(parts_started - 1))
        .when(role == "system", F.sequence(F.lit(0), "last_part"))
        .otherwise(F.array(F.lit(0)))
    )
    return turns.join(blocks, ["conv_id", "block"]).select(
        "conv_id", "place", F.explode(part_ids).alias("part")
    )


def _compute_rolling_hashes(
    turns: DataFrame, turns_per_task: int, store: Store
) -> DataFrame:
    """Hash short conversations with a window function and distribute long ones across tasks."""
    lengths = turns.groupBy("conv_id").count()
    long_ids = broadcast_if_small(
        store(lengths.filter(F.col("count") > turns_per_task))
    )
    short_convs = (
        turns.join(long_ids, "conv_id", "left_anti").repartition("conv_id").distinct()
    )
    short_hashes = _with_prefix_hashes(short_convs, _windowed_running_total)
    if long_ids.isEmpty():
        return short_hashes
    long_convs = turns.join(long_ids, "conv_id", "left_semi").distinct()
    return short_hashes.union(_with_prefix_hashes(long_convs, running_total))


def _windowed_running_total(
    df: DataFrame, amount: Column, order_by: Sequence[str], groups: Sequence[str]
) -> DataFrame:
    """Like :func:`~stallwise.operators.ranking.running_total`, for groups of bounded size."""
    group_window = Window.partitionBy(*groups)
    running_window = group_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = F.sum(amount)
    return df.withColumns(
        {
            "running_total": total.over(running_window),
            "group_total": total.over(group_window),
        }
    )


def _with_prefix_hashes(
    turns: DataFrame, running_total_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Add each turn's ``position``, its conversation's ``length`` and the ``prefix`` hash up to it.

    The hash is a running sum of 92-bit terms derived from each turn and its position. Unlike a
    hash chain, a sum can be computed in parallel, regardless of conversation length.
    """
    numbered_turns = running_total_fn(
        turns, F.lit(1), ["place"], ["conv_id"]
    ).withColumnsRenamed({"running_total": "position", "group_total": "length"})
    hash_cols = "position", "place.role", "place.digest"
    high, low = (
        F.shiftrightunsigned(F.xxhash64(F.lit(bits), *hash_cols), 64 - bits)
        for bits in (62, 30)
    )
    turn_hash = (high.cast("decimal(19,0)") * 2**30 + low + 1).cast("decimal(28,0)")
    return running_total_fn(
        numbered_turns, turn_hash, ["position"], ["conv_id"]
    ).select(*numbered_turns.columns, F.col("running_total").alias("prefix"))
