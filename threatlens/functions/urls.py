"""URL splitting as native string expressions.

These follow one fixed URL-splitting convention, quirks included, rather than
a standards-compliant parser (``parse_url`` disagrees with it on scheme-less
URLs, host case and default paths):

* ``hostname``: drop one leading ``http://`` or ``https://`` (any case), take the
  text before the first ``/``, drop everything through its first ``@``, keep the
  longest prefix of ASCII letters, digits, ``_``, ``.`` and ``-``, lower-case it.
* ``path``: from the first ``/`` up to the next ``?`` or ``#``; ``/`` when there
  is no slash.
* ``tidy``: an exact-match key: everything through the first ``://`` goes, one
  trailing slash goes, the host part is cleaned as above and the rest (query
  and fragment included) is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_CHARS = "A-Za-z0-9_.-"


def strip_web_scheme(url: Column) -> Column:
    return F.regexp_replace(url, r"^(?i)https?://", "")


def clean_host(part: Column) -> Column:
    """Drop through the first '@', cut at the first character outside the host set, lower-case."""
    after_user = F.regexp_replace(part, r"^[^@]*@", "")
    return F.lower(F.regexp_extract(after_user, f"^[{_HOST_CHARS}]*", 0))


def url_hostname(url: Column) -> Column:
    rest = strip_web_scheme(url)
    return clean_host(F.substring_index(rest, "/", 1))


def url_path(url: Column) -> Column:
    rest = strip_web_scheme(url)
    return F.when(F.instr(rest, "/") > 0, F.regexp_extract(rest, r"^[^/]*(/[^?#]*)", 1)).otherwise(F.lit("/"))


def tidy_url(url: Column) -> Column:
    """Exact-match key of a URL; '' for an empty or null URL."""
    no_scheme = F.regexp_replace(url, r"(?s)^.*?://", "")
    trimmed = F.regexp_replace(no_scheme, r"/\z", "")
    host = clean_host(F.substring_index(trimmed, "/", 1))
    path = F.regexp_extract(trimmed, r"(?s)^[^/]*(/.*)\z", 1)
    return F.when(url.isNull() | (url == ""), F.lit("")).otherwise(F.concat(host, path))
