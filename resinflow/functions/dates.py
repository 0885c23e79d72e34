"""Date and time parsing for report headers, publication times and plans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from resinflow.functions.numbers import strip_ws


def _to_date(text: Column, fmt: str) -> Column:
    return F.try_to_date(text, fmt)


def _to_ts(text: Column, fmt: str) -> Column:
    return F.try_to_timestamp(text, F.lit(fmt))


def strip_brackets(c: Column) -> Column:
    """Remove square brackets, as in ``[2026-03-10 09:30]``."""
    return strip_ws(F.translate(c, "[]", ""))


def parse_local_timestamp(text: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm[:ss]`` or ``yyyy-MM-dd`` (midnight) as a local
    (zone-less) timestamp; anything else gives NULL."""
    t = strip_ws(text)
    ts = F.coalesce(_to_ts(t, "yyyy-MM-dd HH:mm:ss"), _to_ts(t, "yyyy-MM-dd HH:mm"),
                    _to_ts(t, "yyyy-MM-dd"))
    return ts.cast("timestamp_ntz")


def published_time(upload_time: Column, pub_time: Column) -> Column:
    """Publication time of an article: ``upload_time`` without brackets when
    present, else ``pub_time``."""
    return parse_local_timestamp(F.coalesce(strip_brackets(upload_time), pub_time))


def parse_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text (surrounding white space allowed) to a date."""
    return _to_date(strip_ws(text), "yyyy-MM-dd")


def parse_slash_date(text: Column) -> Column:
    """``yyyy/M/d`` text to a date."""
    return _to_date(strip_ws(text), "yyyy/M/d")


def parse_slash_or_iso_date(text: Column) -> Column:
    t = strip_ws(text)
    return F.coalesce(_to_date(t, "yyyy/M/d"), _to_date(t, "yyyy-MM-dd"))


def parse_plan_date(text: Column) -> Column:
    """Maintenance plan dates: ``yyyy/M/d``, ``yyyyMMdd``, ``yyyy年M月d日`` or
    ``yy年M月d日`` (two-digit years are 20yy). Vague text gives NULL."""
    t = strip_ws(text)
    long_year = F.regexp_extract(t, r"^(\d{4})年(\d{1,2})月(\d{1,2})日$", 0)
    short = F.regexp_extract(t, r"^(\d{2})年(\d{1,2})月(\d{1,2})日$", 0)
    return F.coalesce(
        _to_date(t, "yyyy/M/d"),
        F.when(F.length(t) == 8, _to_date(t, "yyyyMMdd")),
        F.when(long_year != "", _to_date(long_year, "yyyy年M月d日")),
        F.when(short != "", _to_date(F.concat(F.lit("20"), short), "yyyy年M月d日")),
    )


def make_date_or_null(year: Column, month: Column, day: Column) -> Column:
    """A date from parts; impossible dates such as 2月30日 give NULL."""
    return _to_date(F.concat_ws("-", year.cast("string"), month.cast("string"),
                                day.cast("string")), "yyyy-M-d")


def nearest_date(day: Column, month: Column, day_of_month: Column) -> Column:
    """The date with this month and day, in the year of ``day`` or one beside it, that lies nearest ``day``;
    of two equally near ones the earlier."""
    dates = F.array(*[make_date_or_null(F.year(day) + shift, month, day_of_month) for shift in (-1, 0, 1)])
    gaps = F.transform(F.array_compact(dates),
                       lambda date: F.struct(F.abs(F.datediff(date, day)).alias("gap"), date.alias("date")))
    return F.array_min(gaps).getField("date")


def workbook_date(text: Column) -> Column:
    """Workbook date cells: ``yyyy-MM-dd``, ``M/d/yyyy`` or a spreadsheet serial
    number, where 25569 is 1970-01-01."""
    t = strip_ws(text)
    serial = F.when(t.rlike(r"^\d+(\.\d+)?$"), F.floor(t.try_cast("double")).cast("int"))
    from_serial = F.when((serial > 0) & (serial < 2958466),
                         F.date_add(F.lit("1970-01-01").cast("date"), serial - F.lit(25569)))
    return F.coalesce(_to_date(t, "yyyy-MM-dd"), _to_date(t, "M/d/yyyy"), from_serial)


FULL_HEADER = r"^\s*(\d{4})年(\d{1,2})月(\d{1,2})日\s*$"
SHORT_HEADER = r"^\s*(\d{1,2})月(\d{1,2})日\s*$"


def is_date_header(header: Column) -> Column:
    """Status report headers that carry a day: they contain 月 and 日."""
    return (F.instr(header, "月") > 0) & (F.instr(header, "日") > 0)


def resolve_header_date(header: Column, published: Column) -> Column:
    """Calendar date named by a status report header.

    ``yyyy年M月d日`` is that date. ``M月d日`` takes the year (publication year
    minus one, itself or plus one) that puts the date nearest the publication
    date, ties going to the earlier date. Impossible dates give NULL and any
    other header gives the publication date.
    """
    full = F.regexp_extract(header, FULL_HEADER, 0) != ""
    short = F.regexp_extract(header, SHORT_HEADER, 0) != ""
    fy = F.regexp_extract(header, FULL_HEADER, 1)
    fm = F.regexp_extract(header, FULL_HEADER, 2)
    fd = F.regexp_extract(header, FULL_HEADER, 3)
    sm = F.regexp_extract(header, SHORT_HEADER, 1)
    sd = F.regexp_extract(header, SHORT_HEADER, 2)
    year = F.year(published)
    cands = [make_date_or_null(year + k, sm, sd) for k in (-1, 0, 1)]
    dist = [F.abs(F.datediff(c, published)) for c in cands]
    big = F.lit(1 << 30)
    d = [F.coalesce(x, big) for x in dist]
    best = (F.when((d[0] <= d[1]) & (d[0] <= d[2]), cands[0])
            .when(d[1] <= d[2], cands[1])
            .otherwise(cands[2]))
    nearest = F.when(F.coalesce(*cands).isNotNull(), best)
    return (F.when(full, make_date_or_null(fy, fm, fd))
            .when(short, nearest)
            .otherwise(published))
