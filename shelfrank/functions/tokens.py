"""Feature tokens in a format shared by catalog attributes and search filters."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, upper


def feature_token(name_col: str, value_col: str) -> Column:
    """Build an uppercase ``NAME-VALUE`` token without trimming whitespace; null if either column is null."""
    return upper(concat(name_col, lit("-"), value_col))
