"""Expand a regex's Unicode character classes into the code point ranges that tiktoken matches.

Each regex engine ships its own Unicode version, and newer versions define thousands more letters.
Without expansion, another engine would split text containing those letters differently.
"""

import re
import sys
from functools import lru_cache

import numpy as np
import tiktoken

SURROGATES = range(0xD800, 0xE000)
_CHAR_CLASS_PATTERN = r"\\p\{\w+\}|\\[sS]"


@lru_cache(maxsize=None)
def class_ranges(name: str) -> str:
    """Return the code point ranges tiktoken matches for a class, for use inside ``[...]``."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), SURROGATES)
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        name, pat_str=name, mergeable_ranks=byte_ranks, special_tokens={}
    )
    matched = bytes(
        encoding.encode_ordinary(code_points.tobytes().decode("utf-32-le"))
    ).decode()
    code_points = np.frombuffer(matched.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)


def expand_unicode_classes(pattern: str) -> str:
    """Return an ``re`` pattern independent of the Unicode version. Brackets must not be nested."""

    def expand_match(match: re.Match) -> str:
        members = match["members"] or match[0]
        return f"[{re.sub(_CHAR_CLASS_PATTERN, lambda m: class_ranges(m[0]), members)}]"

    return re.sub(
        rf"\[(?P<members>[^]]+)\]|{_CHAR_CLASS_PATTERN}", expand_match, pattern
    )
