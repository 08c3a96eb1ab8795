"""URL parsing helpers. URLs are unvalidated text, so these never fail on a malformed URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, regexp_extract


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host, from the first `://` to `/`, `?`, `#` or `:`; empty if absent."""
    return lower(regexp_extract(url, r"://([^/?#:]*)", 1))


def extract_section(url: Column | str) -> Column:
    """Extract the host and first path segment, such as `www.site.example/docs`."""
    return concat(extract_host(url), regexp_extract(url, r"://[^/?#]*(/[^/?#]*)?", 1))


def is_in_domain(url: Column | str, domain: str) -> Column:
    """Check whether the URL's host is `domain` or one of its subdomains."""
    if not domain:
        raise ValueError("the domain must not be empty")
    return concat(lit("."), extract_host(url)).endswith(f".{domain.lower()}")
