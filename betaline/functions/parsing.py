"""Parse downloaded strings into typed values. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, nullif, rint, substring, upper, when

from betaline.functions.numeric import finite

_ASCII_SPACE = " \t\n\v\f\r"

# Spark's casts are too permissive: they accept "12.5d", "0x1p3" and "2024-3". These patterns define
# the valid formats. Possessive quantifiers reject long input, such as error pages, in linear time.
_PLAIN_DECIMAL = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_ISO_DAY = r"\A(?!0000)\d{4}-\d\d-\d\d"


def trimmed(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return btrim(text, lit(_ASCII_SPACE))


def parse_symbol(text: Column) -> Column:
    """Return the trimmed, uppercase ticker, or null if blank."""
    return nullif(upper(trimmed(text)), lit(""))


def parse_date(text: Column) -> Column:
    """Parse a leading `yyyy-MM-dd` date, ignoring any trailing time or offset."""
    date_prefix = substring(trimmed(text), 1, 10)
    return when(date_prefix.rlike(_ISO_DAY), date_prefix.try_cast("date"))


def parse_price(text: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    return when(text.rlike(_PLAIN_DECIMAL), finite(text.try_cast("double")))


def parse_volume(text: Column) -> Column:
    """Parse a decimal string as a bigint, rounding half away from zero. Return null on overflow.

    Common cases use a fast double cast. Fractions and very large values fall back to a slower
    decimal cast to avoid precision loss; extreme exponents are handled before that cast.
    """
    number = text.try_cast("double")
    magnitude = F.abs(number)
    rounded = (
        when((magnitude < 1e15) & (rint(number) == number), number.cast("bigint"))
        .when(magnitude < 0.25, 0)
        .when(
            magnitude < 1e19, trimmed(text).try_cast("decimal(38,0)").try_cast("bigint")
        )
    )
    return when(text.rlike(_PLAIN_DECIMAL), rounded)
