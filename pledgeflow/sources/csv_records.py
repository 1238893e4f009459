"""CSV records from a table of physical lines, parsed in parallel even within one file.

Input rows are ``(file, line_no, line)``. Each file's lines, in ``line_no`` order
and joined by newlines, form one CSV document: comma-separated; a field that
starts with a double quote is quoted, runs to the matching closing quote, may
hold commas and newlines, and a doubled quote inside it stands for one quote.
Empty lines outside quotes are skipped; each file's first record is its header.

A quoted field can span lines, so whether a line starts a new record depends on
every line before it in the file. Each line acts on the "inside an open quoted
field" flag as one of four functions (keep, flip, set, clear), found by regular
expressions that run in the JVM. The flag at each line is then a prefix
computation over the file, done in chunks (``pledgeflow.operators.scan``) so a
file holding most of the lines is still spread over many tasks. Lines are
grouped into records by the line number of the record's first line; only the
lines of one record meet in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgeflow.operators.lookup import bounded
from pledgeflow.operators.scan import CHUNK, running, with_chunks
from pledgeflow.session import cut_lineage

# Building blocks of the CSV grammar, as Java regular expressions. Possessive
# quantifiers keep matching linear on long lines.
_QUOTED_BODY = r'(?:[^"]++|"")*+'  # inside quotes: any text, a quote only doubled
_TAIL = r'(?:[^",][^,]*+)?'  # text after a closing quote, or an unquoted value

# Quote state of a line. A run of quotes changes the state only through its
# parity, so doubled quotes are removed first; in the remaining text every quote
# stands alone. Complete fields (each with its comma) are then stripped one at a
# time from the start (\G), which keeps matching linear without repeating a
# group once per field; an open quoted field is what remains if the line ends
# inside quotes.
_COMPLETE_FIELD = r'\G(?:"[^"]*"[^,]*|[^",][^,]*)?,'
_OPEN_QUOTED = r'^"[^"]*\z'
_THROUGH_CLOSING_QUOTE = r'^[^"]*"[^,]*'


def _ends_inside(pair_free: Column) -> Column:
    """Whether text read from a field start ends inside an open quoted field."""
    return F.regexp_replace(pair_free, _COMPLETE_FIELD, "").rlike(_OPEN_QUOTED)


def _quote_effects(text: Column) -> tuple[Column, Column]:
    """(ends inside quotes when read from a record start, ends inside when read from inside quotes)."""
    pair_free = F.regexp_replace(text, '""', "")
    from_start = _ends_inside(pair_free)
    # From inside quotes, the first quote closes the field; the rest of the line
    # after the next comma is read from a field start.
    after_close = F.regexp_replace(pair_free, _THROUGH_CLOSING_QUOTE, "")
    from_inside = (F.instr(pair_free, '"') == F.lit(0)) | (
        (F.substring(after_close, 1, 1) == F.lit(",")) & _ends_inside(F.substring(after_close, 2, 1 << 30))
    )
    return from_start, from_inside


# One field of a record: quoted (with any text after the closing quote), an
# open quoted field running to the end of the record, or unquoted.
_FIELD_MATCH = rf'(?:^|(?<=,))("{_QUOTED_BODY}"{_TAIL}|"{_QUOTED_BODY}\z|{_TAIL})(?=,|\z)'


def _strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def record_positions(
    lines: DataFrame, file: str = "file_name", line_no: str = "line_no", line: str = "line", chunk: int = CHUNK
) -> DataFrame:
    """``[file, line_no, record_line]`` for each line that belongs to a record: the line
    number where its record starts. Empty lines outside quotes belong to none.

    The prefix scans run on a narrow table (two flags per line, no text) that is
    checkpointed after each scan, so no scan recomputes the ones before it.
    """
    text = _strip_cr(F.col(line))
    # The line's effect on the inside-quotes flag, read from each possible start state.
    from_start, from_inside = _quote_effects(text)
    flags = lines.select(
        F.col(file).alias("file"),
        F.col(line_no).alias("line_no"),
        from_start.alias("__from_start"),
        from_inside.alias("__from_inside"),
        (text == F.lit("")).alias("__empty"),
    )
    rows = with_chunks(flags, "line_no", chunk, "__chunk")
    rows = rows.withColumn("__flips", (F.col("__from_start") & ~F.col("__from_inside")).cast("int")).withColumn(
        "__sets", F.when(F.col("__from_start") == F.col("__from_inside"), F.col("__from_start").cast("int"))
    )
    rows = cut_lineage(rows.drop("__from_start", "__from_inside"))
    # Flips seen up to and including each line.
    rows = running(rows, "file", "line_no", F.col("__flips"), "__flips_through", "sum", chunk_col="__chunk")
    rows = cut_lineage(rows)
    # The last line before this one that set the flag to a fixed value.
    last_set = F.when(
        F.col("__sets").isNotNull(),
        F.struct(F.col("line_no").alias("at"), F.col("__sets").alias("value"), F.col("__flips_through").alias("flips")),
    )
    rows = running(rows, "file", "line_no", last_set, "__last_set", "max", inclusive=False, chunk_col="__chunk")
    flips_before = F.col("__flips_through") - F.col("__flips")
    inside = F.when(F.col("__last_set").isNull(), flips_before).otherwise(
        F.col("__last_set.value") + flips_before - F.col("__last_set.flips")
    ) % F.lit(2)
    rows = rows.withColumn("__inside", inside == F.lit(1))
    # Empty lines outside quotes are not records; every other line outside quotes starts one.
    rows = rows.where(F.col("__inside") | ~F.col("__empty")).select("file", "line_no", "__chunk", "__inside")
    rows = cut_lineage(rows)
    starts = F.when(~F.col("__inside"), F.col("line_no"))
    rows = running(rows, "file", "line_no", starts, "record_line", "max", chunk_col="__chunk")
    return rows.select("file", "line_no", "record_line")


def _without_line_ends(lines: DataFrame, file: str, line_no: str, line: str) -> DataFrame:
    """``[file, line_no, line]`` without the carriage returns of files whose first line ends with one.

    In other files a carriage return before a newline is part of a quoted value.
    """
    returns = lines.where((F.col(line_no) == 1) & F.col(line).endswith("\r")).select(F.col(file).alias("file"), F.lit(True).alias("returns"))
    rows = lines.select(F.col(file).alias("file"), F.col(line_no).alias("line_no"), F.col(line).alias("line"))
    stripped = F.when(F.col("returns"), _strip_cr(F.col("line"))).otherwise(F.col("line"))
    return rows.join(bounded(returns.distinct()), "file", "left").select("file", "line_no", stripped.alias("line"))


def records(
    lines: DataFrame,
    file: str = "file_name",
    line_no: str = "line_no",
    line: str = "line",
    chunk: int = CHUNK,
    keep_returns: bool = False,
) -> DataFrame:
    """``[file, record_line, text, fields, is_header]``: one row per CSV record.

    ``text`` is the record's physical lines joined by newlines; ``fields`` its
    values (an unquoted empty field is null, a quoted one is ''); ``is_header``
    marks each file's first record. Carriage returns at line ends are dropped; with
    ``keep_returns`` only where the file ends its lines so.
    """
    positions = cut_lineage(record_positions(lines, file, line_no, line, chunk))
    if keep_returns:
        text = _without_line_ends(lines, file, line_no, line)
    else:
        text = lines.select(F.col(file).alias("file"), F.col(line_no).alias("line_no"), _strip_cr(F.col(line)).alias("line"))
    placed = text.join(positions, ["file", "line_no"])
    grouped = placed.groupBy("file", "record_line").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("__lines")
    )
    joined_lines = F.array_join(F.transform("__lines", lambda x: x["line"]), "\n")
    recs = grouped.select("file", "record_line", joined_lines.alias("text")).withColumn(
        "__raw_fields", F.regexp_extract_all(F.col("text"), F.lit(_FIELD_MATCH), 1)
    )
    recs = recs.withColumn("fields", F.transform("__raw_fields", field_value)).drop("__raw_fields")
    # One row per file; broadcast when small, as one file may hold most records.
    first = bounded(positions.groupBy("file").agg(F.min("record_line").alias("__first")))
    return recs.join(first, "file").withColumn("is_header", F.col("record_line") == F.col("__first")).drop("__first")


def field_value(raw: Column) -> Column:
    """The value of one raw field: quotes removed and doubled quotes undone; unquoted '' is null."""
    quoted = F.regexp_extract(raw, rf'(?s)^"({_QUOTED_BODY})"?(.*)\z', 1)
    after = F.regexp_extract(raw, rf'(?s)^"{_QUOTED_BODY}"(.*)\z', 1)
    unquoted_value = F.when(raw == F.lit(""), F.lit(None).cast("string")).otherwise(raw)
    quoted_value = F.concat(F.regexp_replace(quoted, '""', '"'), after)
    return F.when(raw.startswith('"'), quoted_value).otherwise(unquoted_value)


def parse(
    lines: DataFrame,
    expected: list[str],
    file: str = "file_name",
    line_no: str = "line_no",
    line: str = "line",
    chunk: int = CHUNK,
) -> tuple[DataFrame, DataFrame]:
    """Parse line tables into ``(accepted, malformed)``.

    accepted: ``[file_name, line_no, *expected]`` for records with exactly as many
    fields as the file's header, values taken by its names. A header with unknown, repeated
    or missing names is an error naming the file.
    malformed: ``[file_name, line_no, field_count, raw]`` for the other non-header records.
    """
    return split_records(records(lines, file, line_no, line, chunk), expected)


def _checked_headers(recs: DataFrame, known: list[str], all_needed: bool) -> DataFrame:
    """``[file, names]`` of every file's header; a header that cannot be used is an error naming the file."""
    # A byte-order mark belongs to the file, not to its first column's name.
    names = F.transform("fields", lambda field: F.coalesce(F.regexp_replace(field, "^\ufeff\"?|\"$", ""), F.lit("")))
    expected = F.array(*[F.lit(n) for n in known])
    headers = recs.where("is_header").select("file", names.alias("names"))
    headers = headers.withColumn("unknown", F.array_except("names", expected)).withColumn("absent", F.array_except(expected, "names"))
    problem = F.when(F.size(F.array_distinct("names")) < F.size("names"), F.lit(" names a column twice"))
    if all_needed:
        problem = problem.when(F.size("absent") > 0, F.concat(F.lit(" lacks the columns "), F.concat_ws(", ", "absent")))
    problem = problem.when(F.size("unknown") > 0, F.concat(F.lit(" holds the unknown columns "), F.concat_ws(", ", "unknown")))
    error = F.raise_error(F.concat(F.lit("header of "), "file", problem)).cast("array<string>")
    return bounded(headers.select("file", F.when(problem.isNotNull(), error).otherwise(F.col("names")).alias("names")))


def split_records(recs: DataFrame, expected: list[str], all_needed: bool = True) -> tuple[DataFrame, DataFrame]:
    """``(accepted, malformed)`` from the output of ``records``; see ``parse``.

    Each value goes to the column that its own file's header names. Unless ``all_needed``, a header may lack
    columns, which are then null.
    """
    headers = _checked_headers(recs, expected, all_needed)
    body = recs.where(~F.col("is_header")).withColumn("field_count", F.size("fields").cast("int")).join(headers, "file")
    fits = F.col("field_count") == F.size("names")
    by_name = F.map_from_arrays("names", "fields")
    accepted = body.where(fits).select(
        F.col("file").alias("file_name"),
        F.col("record_line").alias("line_no"),
        *[by_name.getItem(name).alias(name) for name in expected],
    )
    malformed = body.where(~fits).select(
        F.col("file").alias("file_name"), F.col("record_line").alias("line_no"), "field_count", F.col("text").alias("raw")
    )
    return accepted, malformed
