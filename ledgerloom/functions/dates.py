"""Calendar helpers: accounting periods, free-text dates and US week numbers."""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Free-text dates accepted in operations and account sheets, after trimming:
#   yyyy-MM-dd [HH:mm:ss] | yyyy/M/d | yyyy年M月d日 | yyyy.MM.dd
TEXT_DATE_PATTERN = (
    r"^([0-9]{4})(?:-([0-9]{2})-([0-9]{2})(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?"
    r"|/([0-9]{1,2})/([0-9]{1,2})"
    r"|年([0-9]{1,2})月([0-9]{1,2})日"
    r"|\.([0-9]{2})\.([0-9]{2}))$"
)

# Daily report column headers: unpadded year/month/day text such as 2023/6/13.
DAY_HEADER_PATTERN = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_of_folder(folder) -> Column:
    """First day of the month named by an unpadded ``Y-M`` folder (``2023-6``)."""
    return F.try_to_date(F.concat(_col(folder), F.lit("-1")), "yyyy-M-d")


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")


def as_date(value) -> _dt.date:
    """A Python date from a date or an ISO ``yyyy-MM-dd`` / ``yyyy-MM`` string."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    text = str(value)
    if len(text) == 7:
        text += "-01"
    return _dt.date.fromisoformat(text)


def first_of_month(value) -> _dt.date:
    d = as_date(value)
    return d.replace(day=1)


def shift_month(value, months: int) -> _dt.date:
    """First day of the month ``months`` away from the month of ``value``."""
    d = first_of_month(value)
    index = d.year * 12 + (d.month - 1) + months
    return _dt.date(index // 12, index % 12 + 1, 1)


def month_range(start, end) -> list:
    """Inclusive list of month starts from ``start`` to ``end``; empty if reversed."""
    first, last = first_of_month(start), first_of_month(end)
    out = []
    while first <= last:
        out.append(first)
        first = shift_month(first, 1)
    return out


def day_header_text(day) -> str:
    """A day written as a report column header: unpadded ``Y/M/D``."""
    d = as_date(day)
    return f"{d.year}/{d.month}/{d.day}"


def parse_text_date(c) -> Column:
    """A date from free text in one of the accepted formats, else NULL.

    Incomplete dates (``2022年5月``, ``6月3日``) and impossible ones give NULL.
    """
    t = F.btrim(_col(c), F.lit(" \t\n\r"))
    g = [F.regexp_extract(t, TEXT_DATE_PATTERN, i) for i in range(10)]

    def pick(*idx):
        return F.coalesce(*[F.nullif(g[i], F.lit("")) for i in idx])

    year, month, day = g[1], pick(2, 4, 6, 8), pick(3, 5, 7, 9)
    text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(t.rlike(TEXT_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def is_day_header(h) -> Column:
    return F.coalesce(_col(h).rlike(DAY_HEADER_PATTERN), F.lit(False))


def parse_day_header(h) -> Column:
    """The day named by a report column header, NULL for any other header."""
    h = _col(h)
    return F.when(is_day_header(h), F.try_to_date(h, "yyyy/M/d"))


def us_week_no(d) -> Column:
    """US week number 1-54: 1 January is in week 1 and weeks start on Sunday.

    Not the ISO week (``weekofyear`` gives 52 for 2022-01-01; this gives 1).
    """
    d = _col(d)
    jan1_weekday = F.dayofweek(F.trunc(d, "year"))  # Sunday = 1
    return (F.floor((F.dayofyear(d) + jan1_weekday - 2) / 7) + 1).cast("int")


def months_between_periods(later, earlier) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (ignores the day)."""
    later, earlier = _col(later), _col(earlier)
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
