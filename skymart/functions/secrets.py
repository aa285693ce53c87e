"""Mask API keys, which leak into error messages and error pages as part of the request URL."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK = "***"


def mask_message(message: Column) -> Column:
    """Mask everything after `appid=` up to whitespace, `&` or the end of the string."""
    return F.regexp_replace(message, r"appid=[^\s&]+", f"appid={MASK}")


def mask_body(body: Column) -> Column:
    """Mask API keys in JSON or HTML, leaving the surrounding quotes and tags intact."""
    return F.regexp_replace(body, r'appid=[^\s&"\\<]+', f"appid={MASK}")
