"""Column expressions for dirty bulletin text: blanks, numbers, dates and times.

All of them are built-in Spark expressions.  A text that several of them look at is
computed once: repeated in place, they would grow into generated code that is too
long for the JVM to compile, which then runs several times slower.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that stand for a missing measure (compared trimmed and ignoring case).
MISSING_MEASURE_TEXTS = ["", "na", "n.a", "n.a.", "-", "nan"]


_NUMERIC_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def is_blank(c) -> Column:
    """True for NULL, empty or white-space-only text (including no-break spaces)."""
    c = col_of(c)
    return c.isNull() | ~c.rlike(r"(?U)\S")


def blank_to_null(c) -> Column:
    c = col_of(c)
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(c)


def is_numeric_text(c) -> Column:
    """An optional minus, digits and at most one dot, after trimming; never NULL."""
    c = col_of(c)
    return F.coalesce(F.trim(c).rlike(_NUMERIC_TEXT), F.lit(False))


def parse_measure(c) -> Column:
    """Dirty measure text to DOUBLE.

    Sentinels become NULL; every character other than digits, dot and minus is
    removed and the rest must be a plain decimal number, else NULL.
    """
    def parsed(trimmed: Column) -> Column:
        stripped = F.regexp_replace(trimmed, r"[^0-9.\-]", "")
        dirty = once(stripped, lambda t: F.when(t.rlike(_NUMERIC_TEXT), t.try_cast("double")))
        return (F.when(trimmed.rlike(_NUMERIC_TEXT), trimmed.try_cast("double"))
                .when(~F.lower(trimmed).isin(MISSING_MEASURE_TEXTS), dirty))

    return once(F.trim(col_of(c)), parsed)


def finite_or_null(c) -> Column:
    """NaN and +/-infinity become NULL."""
    c = col_of(c)
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None).cast("double")).otherwise(c)


def is_missing_number(c) -> Column:
    c = col_of(c)
    return c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))


def clean_time_text(c) -> Column:
    """Line breaks to spaces, one space per run, a dot between digits to ':', other dots removed."""
    c = col_of(c)
    t = F.regexp_replace(c, r"[\r\n]", " ")
    t = F.regexp_replace(t, r" +", " ")
    t = F.regexp_replace(t, r"([0-9])\.([0-9])", "$1:$2")
    t = F.regexp_replace(t, r"\.", "")
    return F.trim(t)


# Accepted bulletin date layouts (Spark datetime patterns), tried in order.
DATE_PATTERNS = ["d-MMM-yyyy", "yyyy-MM-dd", "dd/MM/yyyy"]
# Accepted time layouts after cleaning: 12-hour with AM/PM, or 24-hour.
TIME_PATTERNS = ["h:mm a", "HH:mm"]

# For each layout, a pattern matching every text the layout could parse (and more).
# A failed parse is far dearer than a regex test, so a layout is only tried on
# texts of its shape; texts of another shape would fail it anyway.
_LAYOUT_SHAPES = {
    "d-MMM-yyyy": r"^[0-9]+-[A-Za-z]+-[0-9]+$",
    "yyyy-MM-dd": r"^[0-9]+-[0-9]+-[0-9]+$",
    "dd/MM/yyyy": r"^[0-9]+/[0-9]+/[0-9]+$",
    "h:mm a": r"^[0-9]+:[0-9]+\s*[A-Za-z]+$",
    "HH:mm": r"^[0-9]+:[0-9]+$",
}


def _try_layouts(text: Column, layouts) -> Column:
    return F.coalesce(*[F.when(text.rlike(_LAYOUT_SHAPES[p]), F.try_to_timestamp(text, F.lit(p))) for p in layouts])


def parse_date_text(c) -> Column:
    """Bulletin date text to DATE, NULL when blank or unreadable."""
    return once(F.trim(col_of(c)), lambda t: _try_layouts(t, DATE_PATTERNS)).cast("date")


def time_of_day_seconds(c) -> Column:
    """Time text (cleaned first) to seconds after midnight: 'h:mm AM' / 'h:mm PM' in any
    case, or 24-hour 'HH:mm'.  Blank gives 0; anything else NULL."""
    parsed = once(clean_time_text(c), lambda t: _try_layouts(t, TIME_PATTERNS))
    secs = once(parsed, lambda p: F.hour(p) * 3600 + F.minute(p) * 60)
    return F.when(is_blank(c), F.lit(0)).otherwise(secs)


def build_timestamp(date_col, time_col) -> Column:
    """Date text and time text to TIMESTAMP_NTZ; NULL when either is unreadable."""
    day = parse_date_text(date_col)
    secs = time_of_day_seconds(time_col)
    return day.cast("timestamp_ntz") + F.make_dt_interval(secs=secs.cast("decimal(18,6)"))


def epoch_date_from_source(c) -> Column:
    """'yyyy-mm-dd' of the ten-digit epoch seconds between '__' and the next '.', UTC."""
    digits = F.regexp_extract(col_of(c), r"__([0-9]{10})\.", 1)
    days = F.floor(digits.cast("long") / 86400).cast("int")
    return F.when(digits != "", F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd"))


def strip(c) -> Column:
    """Remove leading and trailing white space, including no-break spaces."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")
