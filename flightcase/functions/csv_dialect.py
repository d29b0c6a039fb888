"""The CSV dialect used for deliveries and exports.

Fields are comma-delimited and may be enclosed in double quotes, with embedded quotes doubled.
Backslash is not an escape character, and lines may end in LF or CRLF.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def field_count(line: Column) -> Column:
    """Count the fields in a line, ignoring commas inside quotes."""
    return F.length(F.regexp_replace(line, '"[^"]*+"|[^,"]++', "")) + 1


def parse_line(line: Column, fields: Sequence[str], corrupt_record_col: str) -> Column:
    """Parse a CSV line into a struct of string fields.

    The extra field ``corrupt_record_col`` holds the raw line if the field count is wrong.
    """
    schema = ", ".join(f"{name} string" for name in (*fields, corrupt_record_col))
    return F.from_csv(
        line, schema, OPTIONS | {"columnNameOfCorruptRecord": corrupt_record_col}
    )


def escape_line_breaks(field: Column) -> Column:
    """Escape newlines. The escape sequence includes a comma so that CSV writers quote the field."""
    return F.replace(
        F.replace(field, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%,")
    )


def restore_line_breaks(line: Column) -> Column:
    """Undo ``escape_line_breaks`` for all fields of a line."""
    return F.replace(
        F.replace(line, F.lit("%,"), F.lit("\n")), F.lit("%25"), F.lit("%")
    )


def format_line(values: Sequence[Column]) -> Column:
    """Format values as a CSV record, quoting only those with a comma, quote or line break."""
    return F.concat_ws(",", *map(_format_field, values))


def split_records(content: Column) -> Column:
    """Split file content into LF-terminated records, preserving line breaks inside quotes."""
    return F.regexp_extract_all(content, F.lit('((?:[^"\n]++|"[^"]*+")*+)\n'))


def _format_field(value: Column) -> Column:
    unquoted = F.coalesce(value.cast("string"), F.lit(""))
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(unquoted, quote, F.lit('""')), quote)
    return F.when(unquoted.rlike('[,"\r\n]'), quoted).otherwise(unquoted)
