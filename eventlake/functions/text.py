"""White-space handling that matches Python's default ``str.strip()``.

Spark's ``trim`` only removes spaces, so text fields are stripped with
``btrim`` and an explicit character set instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 code points Python's str.strip() removes by default, as inclusive ranges:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029,
# U+202F, U+205F and U+3000.
STRIP_RANGES = [
    (0x0009, 0x000D),
    (0x001C, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
]

STRIP_CHARS = "".join(chr(c) for lo, hi in STRIP_RANGES for c in range(lo, hi + 1))


def strip_ws(col: Column) -> Column:
    """Remove the 29 white-space code points from both ends; null stays null."""
    return F.btrim(col, F.lit(STRIP_CHARS))


def is_blank(col: Column) -> Column:
    """True for empty or white-space-only text. Stops at the first other character, where stripping goes through all of a long line."""
    return ~col.rlike(f"[^{STRIP_CHARS}]")


def on_one_line(text: Column) -> Column:
    """Each raw line break replaced by a space. Text without one, as most is, meets no regular expression."""
    broken = text.contains("\n") | text.contains("\r")
    return F.when(broken, F.regexp_replace(text, "\r\n|\r|\n", " ")).otherwise(text)
