"""Text cleaning expressions.

Extracts arrive padded with spaces. Cleaning strips U+0020 only: a leading tab
is data and stays, and no Unicode normalization is applied, so decomposed
accents keep their code points.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing spaces (U+0020 only)."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(" "))


def upper_code(c: Column | str) -> Column:
    """Trim spaces, then upper-case: ' m' becomes 'M', 'o+' becomes 'O+'."""
    return F.upper(trim_spaces(c))


def plain_label(c: Column | str) -> Column:
    """Without spaces and tabs at either end, in lower case, to compare labels of different sources."""
    return F.lower(F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(" \t")))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL when either part is NULL."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)
