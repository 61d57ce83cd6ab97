"""Text normalisation and tokenisation."""

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

from textsieve.functions.quoting import quote_identifier, sql_string

# A normalised text must be longer than this to be included in a corpus.
SHORT_TEXT_LENGTH = 10

# The characters that normalisation replaces with spaces.
SYMBOLS = r"[^a-zA-Z0-9\s]"

# The characters that Java's \s matches.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Match the segments to keep from a text prefixed with a space. Only words are captured, so a
# leading or trailing tab or line break yields an empty segment, which becomes a space when joined.
_BREAK_BEFORE_FIRST_WORD = r"\A (?=\P{Alnum}*?[\t-\r])"
_EVENLY_SPACED_WORDS = r"\P{Alnum}*+(\p{Alnum}+(?: \p{Alnum}+)*+)"
_BREAK_AFTER_LAST_WORD = r".*?[\t-\r].*"
_PIECE = rf"(?s)\G(?:{_BREAK_BEFORE_FIRST_WORD}|{_EVENLY_SPACED_WORDS}|{_BREAK_AFTER_LAST_WORD})"


def normalize_text(text: Column | str) -> Column:
    """Normalise text to lower-case ASCII letters and digits separated by single spaces.

    Equivalent to four steps: replace :data:`SYMBOLS` with spaces, trim spaces, lower-case, and
    collapse whitespace. This is not idempotent: a leading or trailing tab or line break becomes
    one space, which a second call would remove.

    This is the main bottleneck in most jobs. A single pass that copies whole phrases is faster
    than running the four steps separately.
    """
    segments = F.regexp_extract_all(F.concat(F.lit(" "), text), F.lit(_PIECE), 1)
    return F.lower(F.array_join(segments, " "))


def is_long_enough(
    normalized: Column | str, threshold: int = SHORT_TEXT_LENGTH
) -> Column:
    """Check whether a normalised text exceeds the length threshold for training; false for null."""
    return F.coalesce(F.length(normalized), F.lit(-1)) > threshold


def text_digest(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest to shuffle instead of the text when only equality matters."""
    return F.unhex(F.sha2(text, 256))


def raw_tokens(text: Column | str) -> Column:
    """Lower-case raw text and split it on each whitespace character.

    Leading and interior empty tokens are kept and trailing ones are dropped, but an empty string
    yields one empty token. Matches MLlib's ``Tokenizer``, except that null input returns null.
    """
    stripped = F.rtrim(text, F.lit(WHITE_SPACE))
    is_whitespace_only = (stripped == "") & (F.octet_length(text) > 0)
    return F.when(is_whitespace_only, F.array()).otherwise(
        F.split(F.lower(stripped), r"\s")
    )


def normalized_tokens(normalized: Column | str) -> Column:
    """Tokenise already normalised text. Equivalent to :func:`raw_tokens`, but faster."""
    is_single_space = F.equal_null(normalized, F.lit(" "))
    return F.when(is_single_space, F.array()).otherwise(
        F.split(F.rtrim(normalized), " ")
    )


def english_stop_words() -> tuple[str, ...]:
    """Return MLlib's default English stop words."""
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def remove_words(tokens_col: str, words: Sequence[str]) -> Column:
    """Remove ``words`` from the array column ``tokens_col``, preserving order and duplicates."""
    if not words:
        return F.col(tokens_col)
    # Parsing one SQL expression is much faster than building a Column per word.
    in_list = ", ".join(map(sql_string, words))
    return F.expr(
        f"filter({quote_identifier(tokens_col)}, token -> token NOT IN ({in_list}))"
    )
