"""Pack document pieces into training sequences with low padding overhead.

Planning uses only the histogram of piece lengths (see :mod:`cutting_stock`). Pieces of each length
are then ranked across the cluster and assigned to slots in the selected patterns. Pieces are split
to fill gaps only if those patterns leave too much padding (see :mod:`layout`).
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallwise.llm.cutting_stock import plan_patterns, choose_size_classes
from stallwise.llm.dealing import assign_to_allocations
from stallwise.llm.layout import CellRange, build_layout
from stallwise.llm.tables import broadcast_if_small, stored
from stallwise.llm.tokens import ID_TYPE
from stallwise.operators.relational import create_small_table


def pack_pieces(
    pieces: DataFrame, capacity: int, max_classes: int = 256, max_padding: float = 0.005
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece.

    ``pieces`` is the output of :func:`~stallwise.llm.tokens.tokenize_into_pieces`.

    Sequences are numbered from 0, hold at most ``capacity`` token ids and have no gaps. For planning,
    lengths are rounded up into at most ``max_classes`` size classes. If the padding fraction exceeds
    ``max_padding``, pieces are split until the limit is met or no more sequences can be removed.
    Each part gets its own ``start`` and ``length``, plus ``ids`` and ``ids_crc32`` if present.

    Pieces in a size class are ranked by a hash of ``doc_id`` and ``start``, so results are
    deterministic. Duplicate pieces are kept. Other columns are passed through unless their names
    conflict with the output columns. Empty input returns no rows.
    """
    if not 0 <= max_padding < 1:
        raise ValueError("max_padding must be a share below 1")
    pieces = pieces.drop("sequence_id", "offset")
    indexed_pieces = stored(
        pieces.select(
            F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("row")
        )
    )
    length = F.col("piece.length")
    histogram = indexed_pieces.groupBy(
        F.when(length.between(1, capacity), length).otherwise(0)
    ).count()
    lengths, counts = np.array(sorted(histogram.collect()), np.int64).reshape(-1, 2).T
    if 0 in lengths:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")

    sizes = choose_size_classes(lengths, counts, max_classes)
    demand = np.bincount(sizes.searchsorted(lengths), counts).astype(np.int64)
    size_class_lookup = F.lit(np.repeat(sizes, np.diff(sizes, prepend=0)))
    items = indexed_pieces.select(
        "row",
        length,
        F.element_at(size_class_lookup, length.cast("int")).alias("size_class"),
        F.xxhash64("piece.doc_id", "piece.start").alias("draw"),
    )

    allocations, cell_ranges = build_layout(
        sizes, plan_patterns(sizes, demand, capacity), capacity, max_padding
    )
    placements = stored(
        _assign_to_cells(
            assign_to_allocations(
                items, ["draw", "length", "row"], allocations, ["lot"]
            ),
            cell_ranges,
        )
    )
    whole_pieces = placements.filter("taken = length").join(indexed_pieces, "row")
    split_pieces = _slice_pieces(
        indexed_pieces.join(
            broadcast_if_small(placements.filter("taken < length")), "row"
        ),
        pieces.columns,
    )
    output_columns = "piece.*", "sequence_id", "offset"
    return whole_pieces.select(*output_columns).union(
        split_pieces.select(*output_columns)
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` padded to ``capacity`` and ``piece_lengths``.

    The lengths let a trainer determine attention mask boundaries and where padding begins.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.rpad(ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
            F.col("pieces.length").alias("piece_lengths"),
        )
    )


def _assign_to_cells(
    allocated_pieces: DataFrame, cell_ranges: list[CellRange]
) -> DataFrame:
    """Return a row per cell a piece overlaps, with the slice's start (``skipped``) and size (``taken``).

    Cell ranges are small enough to broadcast: a few per pattern, and a few patterns per size class.
    """
    schema = ", ".join(f"{name} long" for name in CellRange._fields)
    low, high, cell, width = map(F.col, ("low", "high", "cell", "width"))
    piece_start = F.col("place") * F.col("size_class") - F.col("shift")
    cumulative_window = Window.partitionBy("sequence_id").orderBy("slot", "low")
    return (
        allocated_pieces.join(
            F.broadcast(
                create_small_table(allocated_pieces.sparkSession, cell_ranges, schema)
            ),
            "lot",
        )
        .withColumn("low", F.greatest(piece_start, F.lit(0)))
        .withColumn(
            "high", F.least(piece_start + F.col("length"), width * F.col("cells"))
        )
        .filter(low < high)
        .withColumn(
            "cell", F.explode(F.expr("sequence(low div width, (high - 1) div width)"))
        )
        .withColumn("low", F.greatest(low, cell * width))
        .withColumn("taken", F.least(high, (cell + 1) * width) - low)
        .withColumn("sequence_id", F.col("first_sequence") + cell % F.col("uses"))
        .withColumn("slot", F.expr("first_slot + cell div uses"))
        .withColumn("offset", F.sum("taken").over(cumulative_window) - F.col("taken"))
        .select(
            "row",
            "length",
            (low - piece_start).alias("skipped"),
            "taken",
            "sequence_id",
            "offset",
        )
    )


def _slice_pieces(placements: DataFrame, fields: list[str]) -> DataFrame:
    piece, slice_start, slice_length = map(F.col, ("piece", "skipped", "taken"))
    sliced_piece = piece.withField("start", piece["start"] + slice_start).withField(
        "length", slice_length
    )
    if "ids" in fields:
        byte_offset, byte_length = (
            (num_tokens * ID_TYPE.itemsize).cast("int")
            for num_tokens in (slice_start, slice_length)
        )
        ids = piece["ids"].substr(byte_offset + 1, byte_length)
        sliced_piece = sliced_piece.withField("ids", ids)
        if "ids_crc32" in fields:
            sliced_piece = sliced_piece.withField("ids_crc32", F.crc32(ids))
    return placements.withColumn("piece", sliced_piece)
