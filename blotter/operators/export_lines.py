"""Incident CSV export files, read line by line and bound by header name.

Landed export files arrive as a table of physical lines
(``file_name, line_number, line``).  Each line is handled on its own, so
a file's lines can be spread over any number of tasks:

1. A leading byte-order mark and a trailing carriage return are stripped.
2. Line 1 of a file is its header.  Later lines equal to it (a header
   repeated mid-file) and empty lines are neither data nor rejects.
3. Data lines are split on commas; a field in double quotes may hold commas
   and ``""`` for one quote, and loses its outer quotes.  Splitting is a
   single JVM regular expression (``regexp_extract_all``) -- no Python.
4. Rejects, first match wins: ``unclosed_quote`` (malformed quoting),
   ``field_count`` (a field count unlike the header's), ``bad_id`` (the id
   field, found by header name, is empty or not an integer).
5. Fields bind to columns by header name (lower-cased, spaces as ``_``),
   never by position: columns a file does not have are NULL, empty fields
   are NULL.

Each line meets its file's header through an equi-join on ``file_name``
against one header row per file.  The header side is tiny next to the lines,
so adaptive execution broadcasts it once its measured size allows, and
otherwise splits an oversized file's partition through skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Every column of both export layouts, in the export's order, normalised.
EXPORT_COLUMNS = [
    "id", "case_number", "date", "block", "iucr", "primary_type", "description",
    "location_description", "arrest", "domestic", "beat", "district", "ward",
    "community_area", "year", "updated_on", "latitude", "longitude", "location",
]
INT_COLUMNS = ["beat", "district", "ward", "community_area", "year"]
BOOL_COLUMNS = ["arrest", "domestic"]
DOUBLE_COLUMNS = ["latitude", "longitude"]

HEADER = "header"
BLANK = "blank"
DATA = "data"
UNCLOSED_QUOTE = "unclosed_quote"
FIELD_COUNT = "field_count"
BAD_ID = "bad_id"

# One field after a separating comma: a quoted field ("" inside for a quote)
# or a run of non-commas.  The line is prefixed with a comma so that every
# field, the first included, follows one.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'
# A whole line of well-formed fields: quoted ones closed, unquoted ones not
# starting with a quote.
_WELL_FORMED = (r'^(?:"(?:[^"]++|"")*+"|[^,"][^,]*+|)'
                r'(?:,(?:"(?:[^"]++|"")*+"|[^,"][^,]*+|))*+\z')


def clean_line(line: Column | str = "line") -> Column:
    """Strip a leading byte-order mark and a trailing carriage return."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r\\z", "")


def split_fields(text: Column) -> Column:
    """The raw field texts of a CSV line (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)


def field_count(text: Column) -> Column:
    """How many fields a CSV line splits into, without building them."""
    return F.regexp_count(F.concat(F.lit(","), text), F.lit(_FIELD))


def unquote(field: Column) -> Column:
    """Drop a field's outer quotes and undouble inner ones."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inner).otherwise(field)


def field_values(text: Column) -> Column:
    return F.transform(split_fields(text), unquote)


def is_well_formed(text: Column) -> Column:
    return text.rlike(_WELL_FORMED)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header text and normalised column names."""
    text = clean_line("line")
    names = F.transform(field_values(text),
                        lambda n: F.regexp_replace(F.lower(n), " ", "_"))
    return (lines.where(F.col("line_number") == 1)
            .select("file_name", text.alias("header_text"), names.alias("header_names"))
            .dropDuplicates(["file_name"]))


def _bound(names: Column, raw_fields: Column, column: str) -> Column:
    """The unquoted text of ``column``'s field, NULL if absent or empty.

    Fields are kept as raw (quoted) tokens and unquoted one at a time here:
    ``transform`` over the whole array would fall out of code generation and
    be re-evaluated for every column bound.
    """
    pos = F.array_position(names, F.lit(column)).cast("int")
    # An absent column reads past the end (NULL) instead of branching, so the
    # token array stays one shared subexpression for all columns.
    index = F.when(pos > 0, pos).otherwise(F.lit(2147483647))
    raw = F.try_element_at(raw_fields, index)
    return F.nullif(unquote(raw), F.lit(""))


def classify_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every line with ``kind`` (header, blank, data), ``reason`` and bound fields.

    ``reason`` is NULL for good data lines.  The text columns of
    ``EXPORT_COLUMNS`` are filled for data lines that split cleanly.  By
    default each file's header is taken from its line 1 in ``lines``; a
    caller that tracks headers separately (a stream, where a header may land
    after its data) passes ``headers`` and only lines of those files are
    classified.
    """
    text = clean_line("line")
    lines = lines.withColumn("text", text)
    if headers is None:
        joined = lines.join(file_headers(lines), "file_name", "left")
    else:
        joined = lines.join(headers.select("file_name", "header_text", "header_names"),
                            "file_name", "inner")
    kind = (F.when((F.col("line_number") == 1) | (F.col("text") == F.col("header_text")),
                   F.lit(HEADER))
            .when(F.col("text") == F.lit(""), F.lit(BLANK))
            .otherwise(F.lit(DATA)))
    staged = joined.withColumn("kind", kind).withColumn(
        "values", F.when(F.col("kind") == F.lit(DATA), split_fields(F.col("text"))))
    fields = {c: _bound(F.col("header_names"), F.col("values"), c) for c in EXPORT_COLUMNS}
    staged = staged.withColumns(fields)
    # The reject tests are written so that each expensive piece appears once:
    # filters that Catalyst pushes below this projection re-evaluate them.
    integer_id = F.regexp_extract(F.col("id"), r"^([+-]?\d+)\z", 1).try_cast("bigint")
    reason = (F.when(F.col("kind") != F.lit(DATA), F.lit(None).cast("string"))
              .when(~is_well_formed(F.col("text")), F.lit(UNCLOSED_QUOTE))
              .when(F.coalesce(field_count(F.col("text")) != F.size("header_names"),
                               F.lit(True)), F.lit(FIELD_COUNT))
              .when(integer_id.isNull(), F.lit(BAD_ID)))
    return staged.withColumn("reason", reason)


def scanned_rows(classified: DataFrame) -> DataFrame:
    """Data lines that split cleanly, every field kept as written text."""
    kept = classified.where((F.col("kind") == F.lit(DATA))
                            & (F.col("reason").isNull() | (F.col("reason") == F.lit(BAD_ID))))
    return kept.select("file_name", "line_number", *EXPORT_COLUMNS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines: ``file_name, line_number, reason, line`` (as stored)."""
    return (classified.where(F.col("reason").isNotNull())
            .select("file_name", "line_number", "reason", "line"))


def _boolean(text: Column) -> Column:
    low = F.lower(text)
    return F.when(low == F.lit("true"), F.lit(True)).when(low == F.lit("false"), F.lit(False))


def typed_rows(classified: DataFrame) -> DataFrame:
    """Accepted lines with typed fields; unparsable numbers and booleans are NULL."""
    typed = {c: F.col(c) for c in EXPORT_COLUMNS}
    typed["id"] = F.col("id").try_cast("bigint")
    for c in INT_COLUMNS:
        typed[c] = F.col(c).try_cast("int")
    for c in BOOL_COLUMNS:
        typed[c] = _boolean(F.col(c))
    for c in DOUBLE_COLUMNS:
        typed[c] = F.col(c).try_cast("double")
    accepted = classified.where((F.col("kind") == F.lit(DATA)) & F.col("reason").isNull())
    return accepted.select("file_name", "line_number",
                           *[typed[c].alias(c) for c in EXPORT_COLUMNS])


def csv_scan(lines: DataFrame) -> DataFrame:
    """Export lines as header-bound text rows."""
    return scanned_rows(classify_lines(lines))


def export_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: lines, headers, blank, rejected, accepted and header column count."""
    classified = classify_lines(lines)

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    data = F.col("kind") == F.lit(DATA)
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        n(F.col("kind") == F.lit(HEADER)).alias("headers"),
        n(F.col("kind") == F.lit(BLANK)).alias("blank"),
        n(data & F.col("reason").isNotNull()).alias("rejected"),
        n(data & F.col("reason").isNull()).alias("accepted"),
        F.max(F.size("header_names")).cast("int").alias("columns"),
    )


def export_schema_drift(lines: DataFrame) -> DataFrame:
    """Columns that appear, vanish or change type from one export date to the next.

    The date is the last folder of a file's name.  A column's type is the narrowest of integer, double and boolean
    that all its values on good lines fit, else string; each task only keeps which of them still fit.
    Returns (export_date, column_name, change, type_before, type_after).
    """
    dated = lines.withColumn("export_date", F.regexp_extract("file_name", "([^/]*)/[^/]*$", 1))
    named = (file_headers(dated).join(dated.select("file_name", "export_date").distinct(), "file_name")
             .select("export_date", F.explode("header_names").alias("column_name"), F.lit(None).cast("string").alias("value")))
    good = classify_lines(dated).where((F.col("kind") == F.lit(DATA)) & F.col("reason").isNull())
    field = F.explode(F.arrays_zip("header_names", "values")).alias("field")
    values = good.select("export_date", field).select(
        "export_date", F.col("field.header_names").alias("column_name"), F.nullif(unquote(F.col("field.values")), F.lit("")).alias("value"))
    fits = {"integer": r"^-?[0-9]+\z", "double": r"^-?[0-9]+(\.[0-9]+)?\z", "boolean": r"^(?i:true|false)\z"}
    types = named.unionByName(values).groupBy("export_date", "column_name").agg(
        *[F.min(F.col("value").rlike(pattern)).alias(name) for name, pattern in fits.items()])
    kind = F.coalesce(*[F.when(F.col(name), F.lit(name)) for name in fits], F.lit("string"))

    dates = dated.select("export_date").distinct()
    following = F.lead("export_date").over(Window.orderBy("export_date"))  # one row for each date
    dates = dates.select("export_date", following.alias("next"))
    known = types.select("export_date", "column_name", kind.alias("type")).join(F.broadcast(dates), "export_date")
    none = F.lit(None).cast("string")
    after = known.select("export_date", "column_name", none.alias("before"), F.col("type").alias("after"))
    before = known.where("next is not null").select(
        F.col("next").alias("export_date"), "column_name", F.col("type").alias("before"), none.alias("after"))
    change = (F.when(F.col("type_before").isNull(), "added").when(F.col("type_after").isNull(), "removed")
              .when(F.col("type_before") != F.col("type_after"), "retyped"))
    return (after.unionByName(before).groupBy("export_date", "column_name")
            .agg(F.max("before").alias("type_before"), F.max("after").alias("type_after"))
            .select("export_date", "column_name", change.alias("change"), "type_before", "type_after")
            .where("change is not null"))
