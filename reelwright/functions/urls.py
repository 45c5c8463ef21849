"""Request URI parsing. Unlike ``parse_url``, these functions tolerate malformed client input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    url_decode,
)


def url_path(uri: Column | str) -> Column:
    """Return the URI without its query string."""
    return substring_index(uri, "?", 1)


def percent_decode(text: Column) -> Column:
    """URL-decode as UTF-8, treating ``+`` as a space. A percent sign not followed by two hex digits is preserved."""
    return url_decode(regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"))


def url_parameter(uri: Column | str, name: str) -> Column:
    """Return the decoded value of the first query parameter called ``name``, or null if it is missing."""
    params = split(regexp_extract(uri, r"(?s)\?(.*)", 1), "&")
    first_match = get(
        F.filter(
            params, lambda param: percent_decode(substring_index(param, "=", 1)) == name
        ),
        0,
    )
    return percent_decode(regexp_extract(first_match, "(?s)=(.*)", 1))
