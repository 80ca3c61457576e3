"""Column functions for pattern matching over text.

All functions return Spark ``Column`` expressions built from the JVM regex
engine (``rlike``, ``regexp_extract``, ``regexp_extract_all``,
``regexp_replace``), so they run inside whole-stage code generation with no
Python worker. Patterns use Java regex syntax; ``\\d``, ``\\w`` and ``\\s``
are ASCII classes there.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# e-mail rule: word characters and dots, '@', the same, a dot, word characters
EMAIL_RULE = r"^[A-Za-z0-9_.]+@[A-Za-z0-9_.]+\.[A-Za-z0-9_]+$"
# an e-mail address inside free text; the host part ends in a letter
EMAIL_IN_TEXT = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]*[A-Za-z]"
# http(s) scheme plus host, or a host starting with www. that is not part of a path
URL_IN_TEXT = r"https?://[A-Za-z0-9.-]+|(?<!/)www\.[A-Za-z0-9.-]+"
# the three ten-digit phone forms, each outside any longer digit run
PHONE_FORMS = (
    r"(?<!\d)(?:\((\d{3})\) ?(\d{3})-(\d{4})|(\d{3})-(\d{3})-(\d{4})|(\d{3})(\d{3})(\d{4}))(?!\d)"
)
PHONE_TEMPLATE = "($1$4$7) $2$5$8-$3$6$9"
# a paired element <t>...</t> with the shortest inner text
PAIRED_TAG = r"(?s)<(\w+)>(.*?)</\1>"
# an opening or closing tag made of ASCII letters
SIMPLE_TAG = r"</?[A-Za-z]+>"
# special characters of the password rule
PASSWORD_SPECIALS = "@$!%*?&"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def detect(text: Column | str, pattern: str) -> Column:
    """True when the text contains a match; null text gives null.

    A ``$`` at the end of the pattern matches at the end of the text only, not
    before a last line break.
    """
    escaped = len(pattern) - len(pattern.rstrip("$").rstrip("\\")) - 1
    if pattern.endswith("$") and escaped % 2 == 0:
        pattern = pattern[:-1] + r"\z"
    return _c(text).rlike(pattern)


def extract_all(text: Column | str, pattern: str) -> Column:
    """Every non-overlapping whole match (group 0), left to right."""
    return F.regexp_extract_all(_c(text), F.lit(pattern), 0)


def first_match(text: Column | str, pattern: str, on_miss: str = "empty") -> Column:
    """Leftmost match; '' (on_miss='empty') or null (on_miss='null') if none."""
    m = F.regexp_extract(_c(text), pattern, 0)
    if on_miss == "null":
        return F.when(_c(text).rlike(pattern), m)
    return m


def match_groups(text: Column | str, pattern: str) -> Column:
    """[whole match, group 1, ...] of the first match, null when none.

    A capture group that took no part in the match comes back as null, one that
    matched empty text as ''.
    """

    def group(i: int) -> Column:
        # a back-reference fails after a group that took no part, and matches after an empty one
        took_part = F.regexp_instr(_c(text), F.lit(f"(?:{pattern})\\{i}")) == F.regexp_instr(_c(text), F.lit(pattern))
        found = F.regexp_extract(_c(text), pattern, i)
        return F.when((found != "") | took_part, found)

    groups = [group(i) for i in range(1, re.compile(pattern).groups + 1)]
    return F.when(_c(text).rlike(pattern), F.array(F.regexp_extract(_c(text), pattern, 0), *groups))


def replace_paired_tags(text: Column | str) -> Column:
    """Each <t>inner</t> (same t) becomes [inner]; other markup is left."""
    return F.regexp_replace(_c(text), PAIRED_TAG, "[$2]")


def is_valid_email(text: Column | str) -> Column:
    return F.lower(_c(text)).rlike(EMAIL_RULE)


def format_phone(text: Column | str) -> Column:
    """Rewrite the three ten-digit forms as '(ddd) ddd-dddd'; idempotent."""
    return F.regexp_replace(_c(text), PHONE_FORMS, PHONE_TEMPLATE)


def first_phone(text: Column | str) -> Column:
    """First phone number of the three forms, normalised; null if none."""
    m = F.regexp_extract(_c(text), PHONE_FORMS, 0)
    return F.when(_c(text).rlike(PHONE_FORMS), F.regexp_replace(m, PHONE_FORMS, PHONE_TEMPLATE))


def strip_trailing_dots(col: Column) -> Column:
    return F.regexp_replace(col, r"\.+$", "")


def collapse_ws(col: Column | str) -> Column:
    """Runs of white space become one space; ends trimmed."""
    return F.trim(F.regexp_replace(_c(col), r"\s+", " "))


def domain_email_pattern(domain: str) -> str:
    """Addresses at exactly ``domain`` (case-insensitive), no sub-domains."""
    return r"(?i)[A-Za-z0-9._%+-]+@" + re.escape(domain).replace("\\-", "-") + r"(?![A-Za-z0-9-]|\.[A-Za-z])"


def password_is_strong(candidate: Column | str) -> Column:
    c = _c(candidate)
    specials = re.escape(PASSWORD_SPECIALS)
    return (
        (F.length(c) >= 8)
        & c.rlike("[A-Z]")
        & c.rlike("[a-z]")
        & c.rlike("[0-9]")
        & c.rlike(f"[{specials}]")
        & c.rlike(f"^[A-Za-z0-9{specials}]+$")
    )
