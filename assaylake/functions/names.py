"""Name normalization, so that formatting variants of a name compare equal."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: Column) -> Column:
    """Lowercase a name, collapse repeated spaces and trim leading and trailing spaces."""
    return F.trim(F.regexp_replace(F.lower(name), " {2,}", " "))


def normalize_unicode(text: Column) -> Column:
    """Normalize text to Unicode NFC.

    Spark has no built-in for this, so it uses a pandas UDF. Apply it to distinct values only.
    """
    return F.pandas_udf(lambda series: series.str.normalize("NFC"), "string")(text)
