"""Split raw CSV text into lines, records and fields.

Spark's CSV reader detects one line ending per file, normalises it inside quoted text and does not
expose a record's field count. Delivered files must be preserved and audited exactly as received.
The regexes use possessive quantifiers, so matching takes linear time and constant stack space for any field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    array_size,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"


def records(text: Column) -> Column:
    """Split CSV text into records, preserving line breaks inside quotes and skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD))


def split_physical_lines(text: Column) -> Column:
    """Split the text on every LF, CR or CRLF, including those inside quotes."""
    return split(text, r"\r\n|\r|\n")


def count_non_empty_lines(text: Column) -> Column:
    """Count the non-empty lines, using LF or CRLF as the line terminator."""
    return array_size(array_remove(split(text, r"\r?\n"), ""))


def fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"))


def unquote(field: Column) -> Column:
    """Strip a field's outer quotes and unescape doubled quotes. Return null for an empty value."""
    quoted, trailing = (
        regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT})"?(.*)', group)
        for group in (1, 2)
    )
    value = concat(replace(quoted, lit('""'), lit('"')), trailing)
    return (
        when(field.isin("", '"', '""'), None)
        .when(field.startswith('"'), value)
        .otherwise(field)
    )
