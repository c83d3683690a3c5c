"""Text normalization of raw values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# White space removed from both ends of raw text: ASCII space, tab, line feed,
# vertical tab, form feed, carriage return, the four ASCII separator controls
# (U+001C..U+001F), next line (U+0085), no-break space (U+00A0), ogham space
# (U+1680), the en quad to hair space block (U+2000..U+200A), line and
# paragraph separators (U+2028, U+2029), narrow no-break space (U+202F),
# medium mathematical space (U+205F) and ideographic space (U+3000).
WHITESPACE_CLASS = (
    "[ \\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
_EDGES = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def normalize_text(col) -> Column:
    """Trim Unicode white space from both ends and lower-case; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, _EDGES, ""))


def normalize_string_columns(df: DataFrame) -> DataFrame:
    """Apply ``normalize_text`` to every string column in one projection."""
    return df.select(
        [
            normalize_text(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )
