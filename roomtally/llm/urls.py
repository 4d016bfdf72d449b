"""Extract the host and path from a URL. Both are empty if the URL is null or has no ``://``."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)
