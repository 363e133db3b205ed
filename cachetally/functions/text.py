"""String expressions for extracting domains and media types and normalising case."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures a URL's scheme (group 1) and authority (group 2), based on RFC 3986, appendix B.
_URL_PREFIX_PATTERN = r"^(?:([^:/?#]+):)?(?://([^/?#]*))?"

# Authorities that identify no host. The log stores the scheme instead.
_BLANK_AUTHORITIES = ("", "0")


def extract_domain(url: Column | str) -> Column:
    """Extract the URL's authority, falling back to its scheme and then to null.

    Port, user info and case are preserved. A CONNECT target such as `host:443` has no authority
    and is parsed as the scheme `host`. Spark's `parse_url` would return null for it.
    """
    scheme = F.regexp_extract(url, _URL_PREFIX_PATTERN, 1)
    authority = F.regexp_extract(url, _URL_PREFIX_PATTERN, 2)
    return F.when(
        authority.isin(*_BLANK_AUTHORITIES), F.nullif(scheme, F.lit(""))
    ).otherwise(authority)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def media_type(mime_type: Column | str) -> Column:
    """Extract the lowercase top-level media type, such as 'image' for `IMAGE/png`."""
    return ascii_lower(F.substring_index(mime_type, "/", 1))
