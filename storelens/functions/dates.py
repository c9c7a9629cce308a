"""Date parsing for text dates exported by shop systems.

Parsing is strict: impossible dates such as 31/02/2023 or 00/00/0000, empty text
and other words become NULL instead of failing the job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order-date formats tried by format detection, in order of preference.
ORDER_DATE_FORMATS = ["dd-MM-yyyy", "MM-dd-yyyy", "yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy"]

# Formats accepted when probing text columns for dates (quality checks, type inference).
PROBE_DATE_FORMATS = ["yyyy-MM-dd", "dd-MM-yyyy", "MM-dd-yyyy", "dd/MM/yyyy", "MM/dd/yyyy"]

DAY_FIRST = "dd/MM/yyyy"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def format_shape(fmt: str) -> str:
    """Regex of the text shapes a day/month/year pattern can parse: digits, separators, months to 12, days to 31."""
    out = re.escape(fmt)
    for token, digits in (("yyyy", r"\d{4}"), ("MM", r"(?:0[1-9]|1[0-2])"), ("dd", r"(?:0[1-9]|[12]\d|3[01])")):
        out = out.replace(token, digits)
    return f"^{out}$"


def parse_date(col: Column | str, fmt: str) -> Column:
    """Strict parse: text of the right shape is put in ISO order and cast, which is many times faster than a format parser."""
    c = _c(col)
    year, month, day = (F.substring(c, fmt.index(token) + 1, len(token)) for token in ("yyyy", "MM", "dd"))
    fits = (F.length(c) == len(fmt)) & c.rlike(format_shape(fmt))
    return F.when(fits, F.concat_ws("-", year, month, day).try_cast("date"))


def day_first_date(col: Column | str) -> Column:
    """Parse ``dd/MM/yyyy`` text, the shop export's date layout."""
    return parse_date(col, DAY_FIRST)


def iso_date(col: Column | str) -> Column:
    """ISO date text, with an optional time part."""
    c = _c(col)
    dated = F.when(c.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}"), c)
    return F.coalesce(parse_date(c, "yyyy-MM-dd"), F.to_date(F.try_to_timestamp(dated)))


def any_probe_date(col: Column | str) -> Column:
    """The first of the probe formats that parses the value, else NULL."""
    c = _c(col)
    return F.coalesce(*[parse_date(c, fmt) for fmt in PROBE_DATE_FORMATS])


def iso_timestamp(col: Column | str) -> Column:
    """ISO timestamp text with ``T`` or a space, with an optional fraction of 1 to 6 digits."""
    c = _c(col)
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")),
    ).cast("timestamp_ntz")


def month_start(col: Column | str) -> Column:
    return F.trunc(_c(col), "month")


def whole_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (dates), negative when end is earlier."""
    return F.datediff(end, start).cast("long")
