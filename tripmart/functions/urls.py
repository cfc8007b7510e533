"""Extract components from URLs in web logs.

These functions split strings instead of using a URL parser, so they also handle URLs that are
malformed or have no scheme. Matching is case-sensitive, and values are not decoded or trimmed.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.identifiers import as_column

# Schemes are stripped in this order, wherever they occur in a URL.
WEB_SCHEMES = ("http://", "https://")
REFERRER_SCHEMES = ("android-app://", *WEB_SCHEMES)


def url_host(url: Column | str) -> Column:
    """Extract the host and any port: the text before the first '/' or '?' after stripping the scheme."""
    return _before(_before(_strip_schemes(url, REFERRER_SCHEMES), "/"), "?")


def url_path(url: Column | str) -> Column:
    """Extract the path, excluding the leading '/' and the query string.

    If no '/' follows the scheme, a URL with a query string has an empty path, and a bare host is returned as is.
    """
    stripped_url = _strip_schemes(url, WEB_SCHEMES)
    path_and_query = F.try_element_at(F.split(stripped_url, "/", 2), F.lit(2))
    return F.coalesce(
        _before(path_and_query, "?"),
        F.when(stripped_url.contains("?"), "").otherwise(stripped_url),
    )


def url_parameter(url: Column | str, name: str) -> Column:
    """Return the parameter value after the first `name=`, or null if it is missing or empty.

    The name is matched as a substring, so 'source' also matches 'utm_source='.
    """
    after_name = F.split_part(as_column(url), F.lit(f"{name}="), F.lit(2))
    return F.nullif(_before(after_name, "&"), F.lit(""))


def _strip_schemes(url: Column | str, schemes: Sequence[str]) -> Column:
    stripped_url = as_column(url)
    for scheme in schemes:
        stripped_url = F.replace(stripped_url, F.lit(scheme))
    return stripped_url


def _before(text: Column, delimiter: str) -> Column:
    return F.substring_index(text, delimiter, 1)
