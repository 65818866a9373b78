"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# information separators U+001C..U+001F.
_WS = r"[\s\x{1C}-\x{1F}]"
_TRIM_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_code(c: str | Column) -> Column:
    """Integer area code as text, zero-padded to at least 5 digits (never truncated)."""
    return F.format_string("%05d", col(c).cast("bigint"))


def pad_text_code(c: str | Column) -> Column:
    """Area code already held as text: left-pad with zeros when shorter than 5."""
    c = col(c)
    return F.when(F.length(c) < 5, F.lpad(c, 5, "0")).otherwise(c)


def strip_ws(c: str | Column) -> Column:
    """Trim Unicode white space at both ends (Spark's trim only removes blanks)."""
    return F.regexp_replace(col(c), _TRIM_PATTERN, "")


def normalize_county(c: str | Column, suffix: str = " county") -> Column:
    """Lower-case, remove every occurrence of the suffix, trim white space."""
    return strip_ws(F.replace(F.lower(col(c)), F.lit(suffix), F.lit("")))


def share(part: str | Column, total: str | Column) -> Column:
    """part / total as a double; null when the total is 0 or either side is null."""
    return F.try_divide(col(part).cast("double"), col(total).cast("double"))


def ratio_zero_default(num: str | Column, den: str | Column) -> Column:
    """num / den, 0.0 when den is 0, null when either side is null."""
    num, den = col(num), col(den)
    return (F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
            .when(den == 0, F.lit(0.0))
            .otherwise(num.cast("double") / den.cast("double")))


def round_half_even(c: str | Column, decimals: int) -> Column:
    """Round the binary value to ``decimals`` places, halves to even (x * 10^d, rint,
    / 10^d). ``bround`` rounds the shortest decimal text instead, which differs for
    values such as 139 / 800 whose double lies just below the printed half."""
    scale = float(10 ** decimals)
    return F.rint(col(c) * scale) / scale


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def log1p_nonneg(c: str | Column) -> Column:
    """ln(1 + x), null for x < 0 and for null x."""
    c = col(c).cast("double")
    return F.when(c >= 0, F.log1p(c))


def percent_text(c: str | Column) -> Column:
    """Share as percent text with two decimals, e.g. 0.1234 -> '12.34%'."""
    return F.format_string("%.2f%%", col(c) * 100.0)


def slug_column(c: str | Column) -> Column:
    """Column form of :func:`slug`."""
    replaced = F.regexp_replace(F.lower(col(c)), r"[^\p{L}\p{N}]", "_")
    return F.regexp_replace(replaced, r"^_+|_+$", "")


def slug(name: str) -> str:
    """Dataset name -> column slug: each non letter/digit character becomes '_', lower-cased,
    leading and trailing '_' removed (runs are kept)."""
    out = []
    for ch in name.lower():
        cat = unicodedata.category(ch)
        out.append(ch if cat[0] in ("L", "N") else "_")
    return "".join(out).strip("_")


def prefix_for(name: str) -> str:
    return f"ext_{slug(name)}__"


_SAFE_NAME = re.compile(r"[^0-9A-Za-z_]")


def safe_name(name: str) -> str:
    return _SAFE_NAME.sub("_", name)
