"""Parsing the text fields of CSV chunk rows and formatting numbers as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that mean "missing" in the chunk files, compared exactly.
MISSING_TOKENS = ("", "NA", "N/A", "null", "NULL", "NaN", "nan", "None")

# A plain or scientific decimal number, optionally signed; blanks around it allowed.
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_PARTS = r"^\s*([+-]?)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?\s*$"
_PLAIN_INTEGER = r"^[+-]?\d{1,18}$"
_INFINITE = r"^\s*[+-]?(inf|infinity)\s*$"
_ISO_DAY = r"^\d{4}-\d{2}-\d{2}$"


def missing(c: Column) -> Column:
    """True when a text field is NULL or one of the missing tokens."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def present(c: Column) -> Column:
    """The text, or NULL when it is a missing token."""
    return F.when(~missing(c), c)


def is_infinite_text(c: Column) -> Column:
    return F.lower(c).rlike(_INFINITE)


def parse_device_id(c: Column) -> Column:
    """Integer id from text: a finite decimal number truncated toward zero, else NULL.

    ``'7.0'`` and ``'7.9'`` give 7, ``'-3.5'`` gives -3, ``'1.29e1'`` gives 12.
    Values outside the 64-bit range, infinities and other text give NULL.  The
    text itself is cut at the decimal point, so long fractions cannot round up.

    Plain integers, which most ids are, are cast directly.  The steps for other
    texts stand in a lambda, which Spark keeps out of the generated code: with
    them, the code for a chunk row gets too long for the JVM to compile.
    """
    text = present(c)
    return F.when(text.rlike(_PLAIN_INTEGER), text.try_cast("long")) \
        .otherwise(F.transform(F.array(text), _truncated)[0])


def _truncated(text: Column) -> Column:
    sign, whole, fraction, exponent = (F.regexp_extract(text, _PARTS, k) for k in range(1, 5))
    digits = F.concat(whole, fraction)
    # An exponent too long for an integer is beyond any digits that a text can hold.
    shift = F.when(exponent == "", 0).otherwise(F.coalesce(
        exponent.try_cast("int"), F.when(exponent.startswith("-"), -10 ** 9).otherwise(10 ** 9)))
    # Forty zeros more already leave the 64-bit range, unless all digits are zeros.
    point = F.least(F.length(whole).cast("long") + shift, F.length(digits).cast("long") + 40).cast("int")
    kept = F.when(point <= 0, "0").otherwise(F.rpad(digits, point, F.lit("0")))
    return F.when(text.rlike(_NUMBER), F.concat(sign, kept).try_cast("long"))


def is_finite_number(c: Column) -> Column:
    """Whether a text is a decimal number that a double can hold; NULL for NULL."""
    return c.rlike(_NUMBER) & F.coalesce(F.abs(c.try_cast("double")) < float("inf"), F.lit(False))


def parse_double(c: Column) -> Column:
    """A decimal number as a double; missing tokens, infinities and other text give NULL."""
    text = present(c)
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_day(c: Column) -> Column:
    """A valid ``yyyy-MM-dd`` date, else NULL."""
    text = present(c)
    return F.when(text.rlike(_ISO_DAY), F.try_to_date(text, "yyyy-MM-dd"))


def two_decimals(x: Column) -> Column:
    """``%.2f`` text: the exact binary value rounded half to even, no grouping.

    0.125 gives 0.12, 2.675 gives 2.67, -0.001 gives -0.00.  +Inf and -Inf
    print as such; NULL and NaN give NULL.
    """
    text = F.call_function("format_number", x, F.lit("0.00"))
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string"))
        .when(x == float("inf"), F.lit("+Inf"))
        .when(x == float("-inf"), F.lit("-Inf"))
        .otherwise(text)
    )


def round_two_decimals(x: Column) -> Column:
    """The double nearest to the two-decimal text of ``x`` (NaN stays NULL)."""
    return F.when(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")), two_decimals(x).try_cast("double"))


def shortest_decimal(x: Column) -> Column:
    """Shortest text that reads back as the same double, always with a decimal point.

    Java's ``Double.toString`` gives the digits; values it writes in
    scientific notation are expanded to plain notation, with all their digits.
    NULL and NaN give NULL.
    """
    java = x.cast("string")
    sign, whole, fraction, exponent = (F.regexp_extract(java, _PARTS, k) for k in range(1, 5))
    digits = F.concat(whole, F.regexp_replace(fraction, "^0$", ""))
    point = F.length(whole) + exponent.try_cast("int")
    below_one = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    rest = F.substring(digits, point + 1, F.length(digits))
    above_one = F.concat(F.rpad(digits, point, F.lit("0")), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string"))
        .when(java.contains("E"), F.concat(sign, F.when(point <= 0, below_one).otherwise(above_one)))
        .otherwise(java)
    )


def empty_if_null(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))
