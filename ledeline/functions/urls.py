"""Expressions for cleaning and parsing harvested URLs.

These use regexes because real pages contain URLs with spaces, pipes and line breaks, which Spark's ``parse_url`` rejects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    substring_index,
    trim,
    when,
)

# Placeholder for URLs without a host.
BAD_HOST = "BAD URL"

# Hrefs that do not point to a web page: mailto links, script calls and one recurring markup error.
NON_WEB_PREFIXES = ("mailto:", "javascript")
MALFORMED_MARKUP_PREFIX = "<A HREF="

# Misspellings of "http://" that are repaired.
SCHEME_TYPOS = ("hhttp://", "tp://", "p://")

_CONTROLS_AND_SPACE = "".join(map(chr, range(0x21)))
_WEB_HOST_PATTERN = (
    r"^[\x00-\x20]*+(?i:https?|ftp)://"
    r"(?:[^/?#@]*+@)?"  # user
    r"(\[[^\]/?#@]*+\]|(?:[^/?#:@\x00-\x20]++|[\x00-\x20]++(?!\z))*+)"  # IPv6 address, or hostname without trailing whitespace
    r"(?::[0-9]*+)?"  # port
    r"(?:[/?#]|[\x00-\x20]*+\z)"
)
_AUTHORITY_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//([^/?#]*)"


def is_web_url(url: Column) -> Column:
    """Return false for null and for hrefs dropped during cleaning. Case-sensitive and evaluated before trimming."""
    is_valid = url.isNotNull() & (url != MALFORMED_MARKUP_PREFIX)
    for prefix in NON_WEB_PREFIXES:
        is_valid &= ~url.startswith(prefix)
    return is_valid


def has_scheme_typo(url: Column) -> Column:
    """Return whether the URL starts with a known misspelling of ``http://``."""
    has_typo = lit(False)
    for typo in SCHEME_TYPOS:
        has_typo |= url.startswith(typo)
    return has_typo


def repair_url(url: Column) -> Column:
    """Rewrite a misspelt scheme to ``http://``, then trim surrounding spaces."""
    corrected_url = regexp_replace(url, "^[a-z]+", "http")
    return trim(when(has_scheme_typo(url), corrected_url).otherwise(url))


def extract_hosts(url: Column) -> Column:
    """Return an array with the raw host of an http, https or ftp URL, without user or port; empty for other URLs."""
    return regexp_extract_all(url, lit(_WEB_HOST_PATTERN), 1)


def url_host(url: Column) -> Column:
    """Return the URL's lowercased host, or ``BAD_HOST``."""
    return coalesce(lower(get(extract_hosts(url), 0)), lit(BAD_HOST))


def url_authority(url: Column) -> Column:
    """Return the lowercased authority of any URL, including user and port; empty if it has none."""
    return lower(regexp_extract(url, _AUTHORITY_PATTERN, 1))


def article_key(url: Column, host: Column) -> Column:
    """Canonicalize an article URL: strip scheme, ``www.``, port, trailing slash, fragment and tracking parameters."""
    address = substring_index(btrim(url, lit(_CONTROLS_AND_SPACE)), "#", 1)
    path = rtrim(regexp_extract(address, r"^[^/]*//[^/?]*([^?]*)", 1), lit("/"))
    params = split(regexp_extract(address, r"(?s)\?(.*)", 1), "&")
    query = array_join(
        F.filter(params, lambda param: (param != "") & ~param.startswith("utm_")), "&"
    )
    return concat_ws(
        "?", concat(regexp_replace(host, r"^www\.", ""), path), nullif(query, lit(""))
    )
