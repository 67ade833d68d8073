"""Naming convention for batch files in the landing folder."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Batch names are <prefix><number><suffix>. The 18-digit limit ensures the number fits in 64 bits.
BATCH_PREFIX = "weather_latest"
BATCH_SUFFIX = ".json"
_BATCH_PATTERN = (
    rf"\A{re.escape(BATCH_PREFIX)}([0-9]{{1,18}}){re.escape(BATCH_SUFFIX)}\z"
)


def batch_name(number: int | str) -> str:
    return f"{BATCH_PREFIX}{number}{BATCH_SUFFIX}"


def batch_number(file_name: Column | str) -> Column:
    """Extract the batch number from a file name, or return null if the name does not match."""
    return F.regexp_extract(file_name, _BATCH_PATTERN, 1).try_cast("long")
