"""Parse the JSON body of a prediction request."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON allows duplicate keys, with the last value taking precedence. Spark rejects them by default.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def parse_body(body: Column) -> Column:
    """Parse the body for :func:`extract_request_text`, returning null for invalid JSON.

    The query must be built and run with :data:`JSON_SETTINGS` applied.
    Spark's parser ignores trailing content after the first value. To detect it, the body is wrapped
    in an array with its own digest as the second element, a sentinel the body cannot forge.
    """
    return F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(',"'), F.md5(body), F.lit('"]'))
    )


def is_strict_json(body: Column, parsed: Column) -> Column:
    """Check whether the body is exactly one JSON value; false for null."""
    return F.coalesce(
        F.try_variant_get(parsed, "$[1]", "string") == F.md5(body), F.lit(False)
    )


def extract_request_text(parsed: Column) -> Column:
    """Return the top-level "text" field (case-sensitive) if it is a string, otherwise null."""
    text_field = F.try_variant_get(parsed, "$[0].text", "variant")
    return F.when(
        F.schema_of_variant(text_field) == "STRING", text_field.cast("string")
    )
