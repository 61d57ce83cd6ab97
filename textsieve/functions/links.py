"""Parse URLs in raw text. Normalisation splits them, so the classifier never sees a full URL."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phishing URLs often put a trusted name in the userinfo (before "@") to disguise the real host.
_USER = r"[^\s/?#@]*+@"
_HOST = r"[a-z0-9-]++(?:\.[a-z0-9-]++)++"
_LINK = rf"(?i)https?://(?:{_USER})?({_HOST})"


def extract_link_hosts(text: Column | str) -> Column:
    """Return the distinct lower-case hosts of a text's HTTP(S) links, or null for null input."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(text, F.lit(_LINK), 1), F.lower)
    )
