"""URL parsing and normalization. Inputs are free text, so ``parse_url`` would reject too many."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    substr,
    trim,
    when,
)

from pinglake.functions.columns import ColumnOrName, as_column, ascii_lower

_SCHEME_AND_AUTHORITY = r"\A[^/?#]*://[^/?#]*"
_WITH_DEFAULT_PORT = r"(?s)\A(?:(http://.*):80|(https://.*):443)\z"


def extract_host(url: ColumnOrName = "url") -> Column:
    """Return the lowercase host without scheme or port, or null if the URL has no scheme."""
    url = as_column(url)
    return when(
        url.contains("://"), ascii_lower(regexp_extract(url, r"://([^/:?#]*)", 1))
    )


def canonical_url(url: ColumnOrName = "url") -> Column:
    """Trim a URL, lowercase its scheme and authority, and drop default ports and trailing slashes."""
    trimmed = trim(url)
    origin = regexp_extract(trimmed, _SCHEME_AND_AUTHORITY, 0)
    remainder = rtrim(substr(trimmed, length(origin) + 1), lit("/"))
    return concat(
        regexp_replace(ascii_lower(origin), _WITH_DEFAULT_PORT, "$1$2"), remainder
    )
