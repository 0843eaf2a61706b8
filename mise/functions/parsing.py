"""Parsing of report text cells into typed values.

Reports deliver every cell as nullable text. Dates are day/month/year with
day and month of one or two digits and a four-digit year; amounts are plain
decimal numbers with a dot. Lenient parsers turn anything else into null;
strict parsers stop the job with a message naming the bad value, because a
malformed value in those columns means the export itself is broken.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mise.schemas import MONEY

# Shape of a report date: d/m/yyyy, day and month with 1-2 digits.
DAY_MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# A plain decimal number: optional sign, digits, optional dot and one or two digits.
# More places would be a thousands separator, which must not pass for a decimal dot.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fail(what: str, c: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"malformed {what}: '"), c, F.lit("'")))


def parse_date(c: Column | str) -> Column:
    """d/m/yyyy text naming a real calendar day as a date, otherwise null.

    The shape test keeps out text the date parser would otherwise tolerate;
    the parser (strict resolver) rejects impossible days such as 31/02.
    """
    c = _col(c)
    return F.when(c.rlike(DAY_MONTH_YEAR), F.try_to_date(c, "d/M/yyyy"))


def parse_date_strict(c: Column | str, what: str) -> Column:
    """Like parse_date, but non-empty text that is not a real date fails the job.

    Null and empty text are a missing date.
    """
    c = _col(c)
    parsed = parse_date(c)
    return (
        F.when(c.isNull() | (c == ""), F.lit(None).cast("date"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(_fail(what, c).cast("date"))
    )


def parse_money_strict(c: Column | str, what: str) -> Column:
    """Decimal text with up to two places as decimal(18,2); null stays null; other
    text fails."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast(MONEY))
        .when(c.rlike(PLAIN_DECIMAL), c.cast(MONEY))
        .otherwise(_fail(what, c).cast(MONEY))
    )


def parse_int_strict(c: Column | str, what: str) -> Column:
    """Whole-number text as int; null stays null; other text fails the job."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(c.rlike(PLAIN_INTEGER), c.cast("int"))
        .otherwise(_fail(what, c).cast("int"))
    )


def lesson_shift(c: Column | str) -> Column:
    """Shift of a lesson from its time text, read from the first two characters.

    Hours 0-11 are 'Manha', 12-17 'Tarde', anything else up to 99 'Noite'.
    A null time gives null; text that does not start with two digits (such as
    '8:00' or '') fails the job.
    """
    c = _col(c)
    hour = F.substring(c, 1, 2).cast("int")
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(~c.rlike("^[0-9]{2}"), _fail("lesson time", c).cast("string"))
        .when(hour < 12, F.lit("Manha"))
        .when(hour < 18, F.lit("Tarde"))
        .otherwise(F.lit("Noite"))
    )


def date_parts(d: Column | str) -> list[Column]:
    """Unpadded year, month and day of a date as text; null for a null date."""
    d = _col(d)
    return [
        F.year(d).cast("string").alias("Ano"),
        F.month(d).cast("string").alias("Mes"),
        F.dayofmonth(d).cast("string").alias("Dia"),
    ]
