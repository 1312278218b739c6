"""Text-to-number conversions.

Two families exist because the platform has two kinds of consumers:

* *lenient* casts turn bad text into NULL.  They are used when refining raw
  layers (bronze, source tables), where a bad value must not stop the job.
* *strict* casts accept only well-formed text and are paired with a check
  (:func:`strict_failure`) that lets a job stop before it writes anything.

All of them are plain Spark expressions, so they run inside whole-stage
code generation and work with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space (including tabs and line breaks).
_EDGE_SPACE = r"^\s+|\s+$"

# Lenient integer: optional sign, digits, optional fraction (".5" and "5." count).
LENIENT_INT_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)$"
# Lenient double: decimal or exponent notation, or NaN / Infinity words.
LENIENT_DOUBLE_PATTERN = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))$"
# Text that nearly every number is: it converts directly, without the steps for the rarer forms.
_PLAIN_INT = r"\A[0-9]{1,9}\z"
_PLAIN_DOUBLE = r"\A[0-9]{1,15}(?:\.[0-9]{1,15})?\z"
# Strict integer: optional sign and digits, single underscores allowed between digits.
STRICT_INT_PATTERN = r"^[+-]?\d+(_\d+)*$"
# Strict double: as the lenient one, decimal or exponent notation, or nan / inf / infinity in any case.
STRICT_DOUBLE_PATTERN = LENIENT_DOUBLE_PATTERN


def trimmed(c: Column | str) -> Column:
    """Text without leading or trailing white space."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_SPACE, "")


def lenient_int(c: Column | str) -> Column:
    """Integer part of a decimal text, truncated toward zero; NULL when the text is not one.

    ``' 42 '`` gives 42, ``'-31.9'`` gives -31, ``'.5'`` gives 0; exponents, hex,
    underscores, words, empty text and values outside the 32-bit range give NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = trimmed(c)
    # Drop the fraction and put a zero in front of the integer digits so that
    # ".5" and "-.5" still leave a number behind ("0", "-0").
    whole = F.regexp_replace(t, r"^([+-]?)(\d*)(\.\d*)?$", "$10$2")
    other = F.when(t.rlike(LENIENT_INT_PATTERN), whole.try_cast("int"))
    return F.when(c.rlike(_PLAIN_INT), c.try_cast("int")).otherwise(other)


def lenient_double(c: Column | str) -> Column:
    """Double of a decimal or exponent text, NaN or Infinity; NULL for anything else."""
    c = F.col(c) if isinstance(c, str) else c
    t = trimmed(c)
    other = F.when(t.rlike(LENIENT_DOUBLE_PATTERN), t.try_cast("double"))
    return F.when(c.rlike(_PLAIN_DOUBLE), c.try_cast("double")).otherwise(other)


def strict_int_ok(c: Column | str) -> Column:
    """True when the text is an integer, of any size."""
    return F.coalesce(trimmed(c).rlike(STRICT_INT_PATTERN), F.lit(False))


def strict_double_ok(c: Column | str) -> Column:
    """True when the text converts strictly to a double."""
    t = trimmed(c)
    return F.coalesce(t.rlike(STRICT_DOUBLE_PATTERN), F.lit(False))


def strict_int(c: Column | str) -> Column:
    """Integer value of text accepted by :func:`strict_int_ok` (NULL otherwise, and beyond 32 bits)."""
    t = trimmed(c)
    return F.when(strict_int_ok(c), F.regexp_replace(t, "_", "").try_cast("int"))


def strict_double(c: Column | str) -> Column:
    """Double value of text accepted by :func:`strict_double_ok` (NULL otherwise)."""
    t = trimmed(c)
    return F.when(strict_double_ok(c), t.try_cast("double"))


STRICT_CHECKS = {"int": strict_int_ok, "double": strict_double_ok}
STRICT_CASTS = {"int": strict_int, "double": strict_double}
LENIENT_CASTS = {"int": lenient_int, "double": lenient_double}
