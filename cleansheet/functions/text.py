"""Text normalisation for comparisons. Stored values are never modified."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def normalise_country(country: str) -> str:
    """Lowercase a country and trim trailing spaces, matching a case-insensitive database collation."""
    return f"lower(rtrim({country}))"


def normalise_name(name: str) -> str:
    """Lowercase and trim a name, and collapse repeated spaces."""
    return f"regexp_replace(lower(trim({name})), '  +', ' ')"


def normalise_nfc(column: str) -> Column:
    """Normalise a string column to Unicode NFC. Uses a pandas UDF because Spark has no built-in equivalent."""
    return pandas_udf(lambda series: series.str.normalize("NFC"), "string")(column)


def extract_leading_count(description: str) -> str:
    """Extract the leading row count from a finding's description, or return null if there is none."""
    return f"CAST(nullif(regexp_extract({description}, '^([0-9]{{1,9}}) ', 1), '') AS BIGINT)"
