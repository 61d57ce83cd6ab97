"""Parse RFC 4180 CSV stored in a string column.

Spark's CSV reader applies a single schema to a set of files. These expressions handle CSV payloads
that arrive as rows, each with its own header. Every quantifier is possessive, so matching runs in
linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"?+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf"(?:{_QUOTED})?+{_UNQUOTED}"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def csv_header(content: Column | str) -> Column:
    """Return the header's column names, with empty names as null, or null if there is no record."""
    first_record = F.regexp_substr(content, F.lit(_RECORD))
    return F.transform(csv_fields(first_record), csv_value)


def csv_data_records(content: Column | str) -> Column:
    """Return the raw LF- or CRLF-delimited records after the header, skipping empty lines."""
    records = F.regexp_extract_all(content, F.lit(_RECORD), 0)
    return F.slice(records, 2, 2**31 - 2)


def csv_fields(record: Column | str) -> Column:
    """Split a record into fields, keeping quotes so only selected ones need :func:`csv_value`."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1)


def csv_value(field: Column) -> Column:
    """Unquote a field, returning null if it is empty. Backslashes are not escape characters."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    unquoted = F.replace(inner, F.lit('""'), F.lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.nullif(F.when(is_quoted, unquoted).otherwise(field), F.lit(""))
