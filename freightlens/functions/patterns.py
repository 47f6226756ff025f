"""Regular expressions the analysis depends on, in Java regex syntax.

``(?U)`` makes ``\\d``, ``\\s``, ``\\w`` and ``\\b`` Unicode-aware, matching the
behaviour the identifier rules were written for. Each identifier pattern runs
on its own and the matches are unioned: the patterns overlap, so merging them
into one alternation would lose matches.
"""

from __future__ import annotations

# Shipment identifier patterns on upper-cased text: (pattern, capture group).
# The ``{prefixes}`` slot takes the house load-id prefixes, e.g. "HMK|L".
IDENTIFIER_PATTERNS: tuple[tuple[str, int], ...] = (
    (r"\b\d{8,12}\b", 0),
    (r"\b[A-Z]{2,4}-?\d{6,10}\b", 0),
    (r"(?:REF(?:ERENCE)?)[:\s#]*([A-Z0-9]{6,12})", 1),
    (r"(?:LOAD|LID)[:\s#]*([A-Z0-9]{6,12})", 1),
    (r"(?:ORDER|ORD)[:\s#]*([A-Z0-9]{6,12})", 1),
    (r"(?:SHIPMENT|SHIP)[:\s#]*([A-Z0-9]{6,12})", 1),
    (r"\b(?:{prefixes})[:\-\s]?([A-Z0-9]+)\b", 1),
    (r"\b(\d{6,7})\b", 1),
    (r"#\s*(\d{6,12})\b", 1),
)
# The six-to-seven digit pattern (eighth above) is used on subjects only.
SUBJECT_ONLY_PATTERN = 7

# Literals a match of a pattern must contain (by pattern index): a text without
# any of them cannot match, so the regex is skipped for it.
PATTERN_LITERALS = {2: ("REF",), 3: ("LOAD", "LID"), 4: ("ORD",), 5: ("SHIP",), 8: ("#",)}

# A mail address anywhere in a text (the "|" inside the last class is literal).
ADDRESS = r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b"

# Mail header lines inside quoted reply chains.
HEADER_NAMES = ("From", "To", "Sent", "Date", "Subject", "Cc", "Bcc")

# Disclaimer spans, removed in this order; each needs a closing CR/LF run.
DISCLAIMERS = (
    r"This email.*?confidential.*?intended recipient.*?[\r\n]+",
    r"CONFIDENTIALITY NOTICE:.*?[\r\n]+",
    r"This message.*?confidential.*?[\r\n]+",
    r"If you are not the intended recipient.*?[\r\n]+",
    r"Please consider the environment before printing this email.*?[\r\n]+",
)

# Markup.
COMMENT_CLOSED = r"(?s)<!--.*?-->"
DROPPED_ELEMENTS_CLOSED = r"(?is)<(head|script|style)\b[^>]*>.*?</\1\s*>"
ANY_TAG = r"<[^>]*>"
FALLBACK_TAG = r"<[^>]+>"
WHITESPACE_RUN = r"(?U)\s{2,}|[^\S ]"

# A JSON array of strings or nulls, and nothing else.
_JSON_ENTRY = r'(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|null)'
JSON_STRING_ARRAY = rf"(?s)^\s*+\[\s*+(?:{_JSON_ENTRY}\s*+(?:,\s*+{_JSON_ENTRY}\s*+)*+)?+\]\s*+$"
