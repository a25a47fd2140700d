"""String normalization. Trimming removes leading and trailing spaces (U+0020) only, not tabs or non-breaking spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed_lower(text: Column | str) -> Column:
    return F.lower(F.trim(text))


def trimmed_upper(text: Column | str) -> Column:
    return F.upper(F.trim(text))


def looks_like_email(text: Column) -> Column:
    """Check whether the string contains a '.' anywhere after an '@'."""
    return text.like("%@%.%")


def quoted_name(name: str) -> str:
    """Quote a column or table identifier with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"
