"""Line-based CSV parsing that keeps files splittable even when quoted fields contain newlines.

Spark's CSV reader can either split a file or support multiline fields, and it silently pads,
truncates or merges malformed records. :func:`inspect_files` therefore first identifies *plain*
files, which have one valid record per line and are safe for that reader to split. For all other
files, :func:`assemble_records` groups the lines into records.

With sequential parsing, one unclosed quote would turn every later opening quote into a closing one.
Instead, each line is parsed twice: standalone and as the continuation of a quoted field. A *span*
is a range of lines that may form one record. Overlapping spans are resolved using field counts.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from stallwise.operators.sieve import split_by_key_filter
from stallwise.session import checkpoint_dataframe

_OPEN_FIELD = r'"(?:[^"]++|"")*+'
# Only a leading quote opens a quoted field. Quotes inside an unquoted field are literal.
_FIELD = rf'(?:{_OPEN_FIELD}"|(?!")[^,]*+)'
_ENDS_CLOSED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_ENDS_OPEN = rf"\A(?:{_FIELD},)*+{_OPEN_FIELD}\z"
_ANY_FIELD = rf'({_OPEN_FIELD}"|[^,]*+),'
_PLAIN_QUOTED_FIELD = rf'(?<![^,]){_OPEN_FIELD}"(?![^,])'
_QUOTED_OR_OPEN_FIELD = rf'(?<![^,]){_OPEN_FIELD}(?:"(?![^,])|\z)'
_SPLIT_KEYS = ["file", "split"]


def inspect_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return ``header``, ``line_end`` and ``is_plain`` for each non-empty ``file``."""
    line = F.col("line")
    without_quoted_fields = F.when(
        line.contains('"'), F.regexp_replace(line, _PLAIN_QUOTED_FIELD, "")
    )
    unquoted_text = F.col("bare")
    is_blank = line.rlike(r"\A[\x00-\x20]++\z")
    is_irregular = (
        unquoted_text.contains('"') | line.contains("\r") | is_blank | ~F.col("is_utf8")
    )
    first_line = F.min_by(line, F.struct("split", "place"))
    return (
        _read_lines(spark, paths, "\n")
        .withColumn("line", _strip_carriage_return(line))
        .filter(line != "")
        .withColumn("bare", without_quoted_fields.otherwise(line))
        .withColumn(
            "commas",
            F.when(is_irregular, -1).otherwise(_count_occurrences(unquoted_text, ",")),
        )
        .groupBy("file")
        .agg(
            F.substring_index(first_line, "\r", 1).alias("header"),
            F.when(first_line.contains("\r"), "\r").otherwise("\n").alias("line_end"),
            ((F.min("commas") == F.max("commas")) & (F.min("commas") >= 0)).alias(
                "is_plain"
            ),
        )
    )


def assemble_records(
    spark: SparkSession, paths: list[str], line_sep: str, num_fields: int
) -> DataFrame:
    """Return non-header records with ``raw_text``, ``fields``, ``is_unclosed`` and ``is_utf8``.

    ``file``, ``split`` and ``place`` define the record order. Lines are merged only when an open
    quote is properly closed, and the closing quote does not open a field of a later valid record
    (one with ``num_fields`` fields). Every other line becomes its own record, so a malformed line
    cannot corrupt other records.
    """
    lines = checkpoint_dataframe(
        _add_candidate_parses(_read_lines(spark, paths, line_sep))
    )
    spans = _resolve_overlapping_spans(
        checkpoint_dataframe(_find_candidate_spans(lines, num_fields))
    )

    # Look up headers and span lines by position to avoid shuffling the text of the other lines.
    is_non_empty = ~F.col("line").isin("", "\r")
    text_lines = lines.select(
        *_SPLIT_KEYS, "place", "line", "is_utf8", is_non_empty.alias("is_filled")
    )
    header_and_span_lines = _assign_spans(text_lines, spans).filter(
        "first is not null or (split = 0 and place = header)"
    )
    candidate_lines, single_line_records = split_by_key_filter(
        text_lines, checkpoint_dataframe(header_and_span_lines.select("place"))
    )
    data_lines = _assign_spans(candidate_lines, spans).filter(
        "split > 0 or place > header"
    )

    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "place", "line")))
    multiline_records = (
        data_lines.filter("first is not null")
        .groupBy("file", "first")
        .agg(
            F.array_join(sorted_lines["line"], line_sep).alias("line"),
            F.bool_and("is_utf8").alias("is_utf8"),
        )
        .select("file", "first.*", "line", "is_utf8")
    )
    text = F.col("raw_text")
    return (
        multiline_records.union(
            data_lines.filter("first is null").select(multiline_records.columns)
        )
        .union(single_line_records.select(multiline_records.columns))
        .select(
            *_SPLIT_KEYS,
            "place",
            "is_utf8",
            _strip_carriage_return(F.col("line")).alias("raw_text"),
        )
        .filter(text != "")
        .withColumns(
            {"fields": _fields(text), "is_unclosed": _has_unclosed_quote(text)}
        )
    )


def file_order() -> list[Column]:
    """Return columns for a scanned row's source position. Splits are always read sequentially."""
    return [
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
    ]


def _read_lines(spark: SparkSession, paths: list[str], line_sep: str) -> DataFrame:
    """Read each line as UTF-8, falling back to Latin-1, which can decode any byte."""
    value = F.col("value")
    is_utf8 = F.is_valid_utf8("value")
    line = F.when(is_utf8, value).otherwise(
        F.decode(value.cast("binary"), "ISO-8859-1")
    )
    lines = spark.read.text(paths, lineSep=line_sep)
    return lines.select(*file_order(), line.alias("line"), is_utf8.alias("is_utf8"))


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & line.rlike(_ENDS_OPEN)


def _fields(text: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf'\A{_OPEN_FIELD}"\z'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_ANY_FIELD), 1)
    return F.when(text.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(text, ",")
    )


def _count_occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def _position() -> Column:
    return F.struct("split", "place")


def _add_candidate_parses(lines: DataFrame) -> DataFrame:
    """Parse each line both standalone and as the continuation of a quoted field.

    The standalone parse gives a field count (``own_fields``) and an unclosed-quote flag
    (``opens``). The continuation parse gives the number of additional fields (``more_fields``) and
    its own unclosed-quote flag (``stays_open``). ``more_fields`` is null if the continuation parse
    is malformed or leaves more stray quotes in unquoted fields than the standalone parse.
    """
    text = _strip_carriage_return(F.col("line"))
    standalone = F.col("alone")
    continuation = F.col("inside")
    has_quote = F.col("line").contains('"')
    quote_prefixed = F.concat(F.lit('"'), text)

    def strip_quoted_fields(line: Column) -> Column:
        return F.when(has_quote, F.regexp_replace(line, _QUOTED_OR_OPEN_FIELD, ""))

    has_no_extra_quotes = _count_occurrences(continuation, '"') <= _count_occurrences(
        standalone, '"'
    )
    is_continuation = F.col("stays_open") | (
        has_no_extra_quotes & quote_prefixed.rlike(_ENDS_CLOSED)
    )
    return (
        lines.withColumn("alone", strip_quoted_fields(text).otherwise(text))
        .withColumn("inside", strip_quoted_fields(quote_prefixed).otherwise(""))
        .withColumn(
            "stays_open",
            ~has_quote | (has_no_extra_quotes & quote_prefixed.rlike(_ENDS_OPEN)),
        )
        .withColumn(
            "more_fields",
            F.when(is_continuation, _count_occurrences(continuation, ",")),
        )
        .withColumns(
            {
                "own_fields": _count_occurrences(standalone, ",") + 1,
                "opens": _has_unclosed_quote(text),
            }
        )
        .drop("alone", "inside")
    )


def _find_candidate_spans(lines: DataFrame, num_fields: int) -> DataFrame:
    """Find spans from a ``first`` line that opens a quote to a ``last`` line that can close it.

    ``is_sound`` flags spans with the expected field count. Any other span is kept as a possible
    malformed record, unless most of its lines are valid standalone records.
    """
    is_boundary = ~F.col("stays_open")
    standalone_vote = (
        F.when(F.col("line").isin("", "\r"), 0)
        .when((F.col("own_fields") == num_fields) & ~F.col("opens"), 1)
        .otherwise(-1)
    )
    boundary = F.when(
        is_boundary, F.struct(_position().alias("last"), "more_fields", "vote")
    )
    is_valid = F.col("fields") + F.col("next.more_fields") == num_fields
    return (
        _add_next_value(
            lines.withColumn("vote", standalone_vote).drop("line"), boundary
        )
        .filter("next.more_fields is not null")
        .groupBy("file", "next")
        .agg(
            F.min(F.when(is_boundary & F.col("opens"), _position())).alias("first"),
            F.sum(F.expr("if(stays_open, more_fields, own_fields)")).alias("fields"),
            F.sum("vote").alias("votes"),
        )
        .filter(
            F.isnotnull("first")
            & (is_valid | (F.col("votes") + F.col("next.vote") <= 0))
        )
        .select("file", "first", "next.last", is_valid.alias("is_sound"))
    )


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Resolve overlaps where one span starts on the line where another ends.

    A malformed span is discarded if it overlaps a preceding valid span. The rest form chains, in
    which every second span is kept, counting back from and including the last. In a well-formed
    file this also keeps the first span. Otherwise the chain starts with an unclosed quote, and
    only that line is lost.
    """
    previous_spans = spans.select(
        "file", F.col("last").alias("first"), F.col("is_sound").alias("follows")
    )
    should_discard = (F.col("follows") & ~F.col("is_sound")).eqNullSafe(True)
    linked_spans = spans.join(previous_spans, ["file", "first"], "left").select(
        "*", "first.*"
    )
    chain_boundary = F.when(F.isnull("follows") | should_discard, F.col("first"))
    # Spans in a chain share the same next boundary. The struct makes this join key null-safe.
    chains = (
        _add_next_value(linked_spans, chain_boundary)
        .filter(~should_discard)
        .withColumn("chain", F.struct("next"))
    )

    segment_keys = [*_SPLIT_KEYS, "chain"]
    later_segments_window = _preceding_rows(
        Window.partitionBy("file", "chain").orderBy(F.desc("split"))
    )
    segment_offsets = (
        chains.groupBy(segment_keys)
        .count()
        .withColumn("count", F.sum("count").over(later_segments_window))
    )
    reverse_row_number = F.row_number().over(
        Window.partitionBy(segment_keys).orderBy(F.desc("place"))
    )
    return (
        chains.withColumn("from_end", reverse_row_number)
        .join(segment_offsets.filter("count > 0"), segment_keys, "left")
        .filter((F.col("from_end") + F.zeroifnull("count")) % 2 == 1)
    )


def _assign_spans(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each line's span start (``first``) and its split's first non-empty line (``header``)."""
    # Insert a marker just after each span's last line so it is backfilled onto the span's lines.
    span_markers = spans.select(
        "file", "last.*", F.struct("first", "last").alias("span")
    )
    header_position = F.min(F.when(F.col("is_filled"), F.col("place"))).over(
        Window.partitionBy(_SPLIT_KEYS)
    )
    return (
        _add_next_value(
            lines.unionByName(span_markers, allowMissingColumns=True), F.col("span")
        )
        .withColumn("header", header_position)
        .filter("is_filled is not null")
        .withColumn(
            "first", F.when(F.col("next.first") <= _position(), F.col("next.first"))
        )
    )


def _add_next_value(df: DataFrame, value: Column) -> DataFrame:
    """Add ``next``, the first non-null ``value`` in a later row of the same file.

    Values must be ascending. Each split is searched in its own task, and values from later splits
    come from a summary with one row per split.
    """
    later_rows_window = _preceding_rows(
        Window.partitionBy(_SPLIT_KEYS).orderBy(F.desc("place"), F.isnull("next"))
    )
    later_splits_window = _preceding_rows(
        Window.partitionBy("file").orderBy(F.desc("split"))
    )
    df = df.withColumn("next", value)
    split_minimums = df.groupBy(_SPLIT_KEYS).agg(F.min("next").alias("beyond"))
    return (
        df.withColumn("next", F.last("next", True).over(later_rows_window))
        .join(
            split_minimums.withColumn(
                "beyond", F.last("beyond", True).over(later_splits_window)
            ),
            _SPLIT_KEYS,
        )
        .withColumn("next", F.coalesce("next", "beyond"))
        .drop("beyond")
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
