"""Column expressions that type raw text without failing on bad values.

All of them are native Spark expressions (no Python per row): a value that does
not have the expected shape gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number spelled out: optional sign, ASCII digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A strict ISO calendar date shape; the calendar check is done by try_to_date.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def decimal_or_null(c: Column) -> Column:
    """The DOUBLE that ``c`` spells, or NULL (``12.3.4``, ``1o.22``, blank)."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def count_or_null(c: Column) -> Column:
    """Digit text with optional surrounding spaces as INT; anything else NULL."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("int"))


def blank_to(c: Column, default: str) -> Column:
    """Replace NULL or empty text with ``default``; other text is unchanged."""
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def strict_iso_date(c: Column) -> Column:
    """A real calendar date written exactly ``yyyy-MM-dd``, else NULL.

    ``2012-1-5``, ``2012-13-01``, ``2009-02-30`` and trailing text all give NULL.
    """
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``: a binding, so a value
    used several times in ``body`` is still computed once per row (and filters
    pushed through projections do not multiply the work)."""
    return F.get(F.transform(F.array(value), body), 0)


def dmy_to_date(raw: Column, pivot: int = 30) -> Column:
    """Day/month/year text to a DATE.

    Exactly three ``/``-separated digit parts read as day, month and year. When
    the month part is 13 or more it swaps with the day (month-first dates). A
    two-digit year up to ``pivot`` is 20yy, above it 19yy; a four-digit year is
    kept and any other year length is rejected. Dates that do not exist on the
    calendar (31/2/2005) give NULL.
    """

    def parts(p):
        year_text = F.get(p, 2)
        return F.struct(
            F.get(p, 0).try_cast("int").alias("a"),
            F.get(p, 1).try_cast("int").alias("b"),
            F.length(year_text).alias("yl"),
            year_text.try_cast("int").alias("y"),
        )

    def build(v):
        year = (
            F.when(v["yl"] == 4, v["y"])
            .when((v["yl"] == 2) & (v["y"] <= pivot), v["y"] + 2000)
            .when(v["yl"] == 2, v["y"] + 1900)
        )
        swap = v["b"] >= 13
        day = F.when(swap, v["b"]).otherwise(v["a"])
        month = F.when(swap, v["a"]).otherwise(v["b"])
        return F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd")

    ok = raw.rlike(r"^[0-9]+/[0-9]+/[0-9]+\z")
    return F.when(ok, let(let(F.split(raw, "/", -1), parts), build))


def month_day_of_text(c: Column) -> Column:
    """``MM-dd`` of ISO date text: the text from its 6th character on."""
    return F.substring(c, 6, 1 << 30)
