"""Column expressions the analyses group and filter on.

All are built-in Catalyst expressions, so they stay inside whole-stage
codegen; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season of a month: December to February Winter, March to May Spring,
# June to August Summer, everything else (null included) Fall.
SEASON_ORDER = ["Winter", "Spring", "Summer", "Fall"]

# Calendar months, January first, as full English names.
MONTH_ORDER = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Holiday periods of a list week, inclusive (month*100 + day bounds).
HOLIDAY_PERIODS = [
    ("Holiday Season", 1220, 105),  # Dec 20 .. Jan 5, wraps the year end
    ("Valentine's Day", 207, 214),
    ("Mother's Day", 501, 514),
    ("Father's Day", 614, 621),
    ("Back to School", 901, 915),
    ("Thanksgiving", 1120, 1130),
]
REGULAR_PERIOD = "Regular Period"

# Keyword genre of a description: first rule whose substring occurs wins.
KEYWORD_GENRE_RULES = [
    ("crime", ["murder", "crime", "detective"]),
    ("romance", ["love", "romance"]),
    ("fantasy", ["fantasy", "dragon", "magic"]),
    ("war", ["war"]),
    ("historical", ["histor"]),
]
KEYWORD_GENRE_DEFAULT = "other"

# Bands of weeks on list: lower bound included, upper bound excluded.
WEEKS_BINS = [
    ("0-5 weeks", 0, 5),
    ("5-10 weeks", 5, 10),
    ("10-15 weeks", 10, 15),
    ("15-30 weeks", 15, 30),
    ("30-50 weeks", 30, 50),
    ("50-100 weeks", 50, 100),
    ("100+ weeks", 100, None),
]
WEEKS_BIN_OTHER = "Other"

CO_AUTHORED = "Co-Authored"
SINGLE_AUTHORED = "Single-Authored"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int) -> Column:
    """Scale, round half to even, and scale back (2.125 -> 2.12 at 2 digits)."""
    scale = float(10 ** digits)
    return F.rint(_c(c) * F.lit(scale)) / F.lit(scale)


def season_of(date_col: Column | str) -> Column:
    m = F.month(_c(date_col))
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .otherwise("Fall")
    )


def season_order(season: Column | str) -> Column:
    s = _c(season)
    expr = F.when(s == SEASON_ORDER[0], 1)
    for i, name in enumerate(SEASON_ORDER[1:], start=2):
        expr = expr.when(s == name, i)
    return expr


def holiday_period(date_col: Column | str) -> Column:
    d = _c(date_col)
    md = F.month(d) * 100 + F.dayofmonth(d)
    expr = None
    for label, lo, hi in HOLIDAY_PERIODS:
        cond = (md >= lo) | (md <= hi) if lo > hi else md.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(REGULAR_PERIOD)


def month_name(date_col: Column | str) -> Column:
    return F.date_format(_c(date_col), "MMMM")


def iso_date_text(date_col: Column | str) -> Column:
    return F.date_format(_c(date_col), "yyyy-MM-dd")


def author_type(author: Column | str) -> Column:
    """Co-authored when the lower-cased name contains ' and '; null is single."""
    return F.when(
        F.lower(_c(author)).contains(" and "), F.lit(CO_AUTHORED)
    ).otherwise(F.lit(SINGLE_AUTHORED))


def is_debut(rank_last_week: Column | str) -> Column:
    """1 when the book was not on the list the week before (0 or null)."""
    return F.when(F.coalesce(_c(rank_last_week), F.lit(0)) == 0, 1).otherwise(0)


def competition_level(debut_count: Column | str, threshold: int = 5) -> Column:
    return F.when(_c(debut_count) >= threshold, "Crowded").otherwise("Quiet")


def weeks_bin(weeks: Column | str) -> Column:
    w = _c(weeks)
    expr = None
    for label, lo, hi in WEEKS_BINS:
        cond = (w >= lo) if hi is None else ((w >= lo) & (w < hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(WEEKS_BIN_OTHER)


def keyword_genre(text: Column | str) -> Column:
    low = F.lower(F.coalesce(_c(text), F.lit("")))
    expr = None
    for label, words in KEYWORD_GENRE_RULES:
        cond = None
        for w in words:
            c = low.contains(w)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(KEYWORD_GENRE_DEFAULT)


def sentiment_category(polarity: Column | str) -> Column:
    p = _c(polarity)
    return F.when(p > 0.1, "Positive").when(p < -0.1, "Negative").otherwise("Neutral")


def text_length(text: Column | str) -> Column:
    """Length in characters; a null text counts as empty."""
    return F.length(F.coalesce(_c(text), F.lit("")))


def parse_int(text: Column | str) -> Column:
    """INT from decimal-digit text (surrounding blanks ignored), else null."""
    t = F.trim(_c(text))
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("int"))


def parse_date(text: Column | str) -> Column:
    """DATE from yyyy-MM-dd text; empty, impossible or malformed gives null."""
    t = F.trim(_c(text))
    return F.when(
        t.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd")
    )


def parse_price(text: Column | str) -> Column:
    """DECIMAL(10,2) from numeric text, else null."""
    t = F.trim(_c(text))
    return F.when(
        t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast("decimal(10,2)")
    )


def parse_timestamp(text: Column | str) -> Column:
    """TIMESTAMP from ISO text or from a ``{"$date": ...}`` wrapper, else null.

    Text without a zone is UTC (as stored timestamps are), whatever the
    session's time zone.
    """
    t = F.trim(_c(text))
    inner = F.when(t.startswith("{"), F.get_json_object(t, "$['$date']")).otherwise(t)
    zoned = F.when(inner.rlike("(Z|[+-][0-9]{2}:?[0-9]{2})$"), inner).otherwise(
        F.concat(inner, F.lit("Z")))
    return F.try_to_timestamp(zoned)


def publisher_key(publisher: Column | str) -> Column:
    """A publisher name lower-cased, trimmed and without a trailing "inc"/"inc."."""
    return F.trim(F.regexp_replace(F.lower(F.trim(_c(publisher))), r"[,]?\s+inc\.?$", ""))
