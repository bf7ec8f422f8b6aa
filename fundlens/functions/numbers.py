"""Column expressions that turn Brazilian-formatted indicator text into numbers.

All of it runs as built-in Spark expressions inside whole-stage codegen; no
Python runs per value.

The cleaning is literal text rewriting, applied in this order:

1. remove every ``.`` (thousands separator)
2. ``,`` becomes ``.`` (decimal separator)
3. remove ``"R$ "`` (with its space), then remove ``%``
4. ``" K"`` becomes ``"0"``, then ``" M"`` becomes ``"0000"``
5. strip surrounding Unicode white space
6. ``"-"`` or ``""`` becomes ``"0"``

Step 4 appends zeros rather than scaling, so ``"15 K"`` reads 150 and
``"1,50 K"`` reads 1.5. Scaling the suffixes reads 15000 and 1500 instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() treats as white space, written as one
# regular-expression class that Java and RE2 both accept.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# A cleaned text is a number only in this shape: optional sign, digits with an
# optional fraction, optional exponent. Rejects inf, nan, hex and type suffixes
# that a plain cast would accept.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _lit(text: str) -> Column:
    return F.lit(text)


def strip_unicode(c: Column) -> Column:
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def _separators_and_units(c: Column) -> Column:
    c = F.replace(c, _lit("."), _lit(""))
    c = F.replace(c, _lit(","), _lit("."))
    c = F.replace(c, _lit("R$ "), _lit(""))
    return F.replace(c, _lit("%"), _lit(""))


def _suffix_zeros(c: Column) -> Column:
    c = F.replace(c, _lit(" K"), _lit("0"))
    return F.replace(c, _lit(" M"), _lit("0000"))


def clean_locale_text(c: Column, placeholders_to_zero: bool = True) -> Column:
    """Rewrite one Brazilian-formatted text into plain decimal text. NULL stays NULL."""
    c = strip_unicode(_suffix_zeros(_separators_and_units(c)))
    if placeholders_to_zero:
        c = F.when(c.isin("-", ""), _lit("0")).otherwise(c)
    return c


def parse_number(text: Column) -> Column:
    """Double value of a cleaned text, or NULL when it is not a number.

    Reference ``text`` through a column, not a long expression: it is used twice.
    """
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def finite_or_null(value: Column) -> Column:
    """NULL for NaN and infinities (``1e400`` parses to infinity)."""
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def suffix_power(unit_free: Column) -> Column:
    """Power of ten of a trailing " K" (3) or " M" (6), else 0 (after stripping white space)."""
    stripped = strip_unicode(unit_free)
    return F.when(stripped.endswith(" K"), F.lit(3)).when(stripped.endswith(" M"), F.lit(6)).otherwise(F.lit(0))


def drop_scale_suffix(unit_free: Column, power: Column) -> Column:
    stripped = strip_unicode(unit_free)
    return F.when(power != 0, stripped.substr(F.lit(1), F.length(stripped) - F.lit(2))).otherwise(unit_free)


def raised(text: Column, power: Column) -> Column:
    """A cleaned text times a power of ten, written with an exponent.

    The decimal number is thus parsed once, as a whole: "8.36" and 6 give 8360000,
    where 8.36 times a million as doubles falls just short of it.
    """
    own = F.when(text.rlike("[eE]"), F.regexp_extract(text, "[eE](.*)$", 1).try_cast("int")).otherwise(F.lit(0))
    written = F.concat(F.regexp_extract(text, "^[^eE]*", 0), F.lit("E"), (own + power).cast("string"))
    return F.when(power == 0, text).otherwise(written)


def separators_and_units(c: Column) -> Column:
    """Steps 1 to 3 of the cleaning."""
    return _separators_and_units(c)


def finish_cleaning(c: Column, placeholders_to_zero: bool = True) -> Column:
    """Steps 4 to 6 of the cleaning."""
    c = strip_unicode(_suffix_zeros(c))
    if placeholders_to_zero:
        c = F.when(c.isin("-", ""), _lit("0")).otherwise(c)
    return c
