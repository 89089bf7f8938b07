"""Column-level cleaning helpers.

Every helper takes and returns a ``Column`` built from native Spark expressions, so
cleaning stays inside whole-stage code generation and never crosses into Python.
Regexes use Java syntax; ``(?U)`` makes ``\\s`` match NBSP and narrow spaces too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from grimoire import SITE_ORIGIN

WS = r"(?U)\s+"
OUTER_WS = r"(?U)^\s+|\s+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squash(c) -> Column:
    """Collapse white space runs (NBSP included) into one space and trim the ends."""
    c = col_of(c)
    return F.regexp_replace(F.regexp_replace(c, WS, " "), r"^ | $", "")


def clean_text(c) -> Column:
    """``squash`` with blank turned into NULL."""
    return F.nullif(squash(c), F.lit(""))


def utrim(c) -> Column:
    """Trim outer white space, NBSP and narrow spaces included."""
    return F.regexp_replace(col_of(c), OUTER_WS, "")


def snake_case(c) -> Column:
    """Lower-case; each run of characters other than ASCII letters and digits becomes '_'; ends trimmed; NULL if empty."""
    s = F.regexp_replace(F.lower(col_of(c)), r"[^a-z0-9]+", "_")
    return F.nullif(F.regexp_replace(s, r"^_+|_+$", ""), F.lit(""))


def slug(c) -> Column:
    """Lower-case; each run of characters other than ASCII letters and digits becomes '-'; ends trimmed of '-'."""
    s = F.regexp_replace(F.lower(col_of(c)), r"[^a-z0-9]+", "-")
    return F.regexp_replace(s, r"^-+|-+$", "")


def regex_long(c, pattern: str, group: int = 1) -> Column:
    """The regex group read as a bigint; NULL when there is no match or it is not an integer."""
    got = F.regexp_extract(col_of(c), pattern, group)
    return F.nullif(got, F.lit("")).try_cast("bigint")


def regex_double(c, pattern: str, group: int = 1) -> Column:
    got = F.regexp_extract(col_of(c), pattern, group)
    return F.nullif(got, F.lit("")).try_cast("double")


def entity_id(url, kind: str | None = None, dash: bool = True) -> Column:
    """Integer id after '/<kind>/' in a link; with ``dash`` it must be followed by '-'."""
    k = kind if kind else "[a-z_]+"
    tail = "-" if dash else ""
    return regex_long(url, rf"/{k}/(\d+){tail}")


def absolute_url(c, origin: str = SITE_ORIGIN) -> Column:
    """Trimmed link made absolute against the site origin; NULL stays NULL."""
    v = utrim(c)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v.startswith("http://") | v.startswith("https://"), v)
        .when(v.startswith("/"), F.concat(F.lit(origin), v))
        .otherwise(F.concat(F.lit(origin + "/"), v))
    )


def without_query(c) -> Column:
    return F.substring_index(col_of(c), "?", 1)


def icon_name(src) -> Column:
    """File name of an image source without folder and extension; NULL for a missing source."""
    s = F.substring_index(F.substring_index(col_of(src), "?", 1), "/", -1)
    return F.nullif(F.regexp_replace(s, r"\.[^.]*$", ""), F.lit(""))


def first_int(c) -> Column:
    return regex_long(c, r"(-?\d+)")


def lenient_number(c) -> Column:
    """Read messy number text leniently.

    Spaces (NBSP and narrow ones too) are removed, a comma reads as a dot, and a dot
    with a digit before it and exactly three digits after it is a group separator.
    Several separate numbers ('120 / 91', '1-3') give NULL; otherwise everything but
    digits, dots and a minus sign right before the first digit is dropped, and the
    rest must be a number with at most one dot.
    """
    s = F.regexp_replace(col_of(c), r"(?U)\s", "")
    s = F.regexp_replace(s, ",", ".")
    # A dot after a digit run other than a lone leading zero, followed by exactly
    # three digits, separates groups.
    s = F.regexp_replace(s, r"(?<=\d)(?<!(?:^|[^0-9])0)\.(?=\d{3}(?!\d))", "")
    several = s.rlike(r"[0-9.][^0-9.]+[0-9.]")
    sign = F.when(s.rlike(r"^[^0-9]*-\d"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(s, r"[^0-9.]", "")
    number = F.concat(sign, digits)
    ok = digits.rlike(r"^(\d+\.?\d*|\.\d+)$")
    return F.when(several, F.lit(None).cast("double")).when(ok, number.try_cast("double"))


def strict_number(c) -> Column:
    """Commas removed; a signed number with an optional '%' is numeric, anything else NULL."""
    s = F.regexp_replace(utrim(c), ",", "")
    m = F.regexp_extract(s, r"^([+-]?\d+(?:\.\d+)?)%?$", 1)
    return F.nullif(m, F.lit("")).try_cast("double")


def number_to_text(c) -> Column:
    """A double in shortest plain decimal, without a trailing '.0'."""
    d = col_of(c).cast("decimal(38,10)").cast("string")
    d = F.regexp_replace(d, r"(\.\d*?)0+$", "$1")
    return F.regexp_replace(d, r"\.$", "")


def level_after_lv(c) -> Column:
    """The integer after the first 'Lv.' in a text."""
    return regex_long(c, r"Lv\.\s*(\d+)")
