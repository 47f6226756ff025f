"""Column functions over mail text: cleaning, identifiers, addresses, lists.

Everything here returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage code generation. The one exception is HTML entity decoding
(:func:`decode_entities`), an Arrow-batched pandas UDF around the standard
library's HTML5 entity table, because Spark has no built-in that turns
``&eacute;`` or ``&#233;`` into a character.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.functions import patterns as P

_MAX_LEN = 2**31 - 1


# --------------------------------------------------------------------------
# Addresses and domains


def domain_of(c: Column) -> Column:
    """Text after the first '@', case kept; the whole text when there is none."""
    return c.substr(F.instr(c, "@") + 1, F.lit(_MAX_LEN))


def home_flag(domain: Column, home_domain: str) -> Column:
    """1 when the lower-cased domain equals the home domain exactly, else 0."""
    return F.when(F.lower(domain) == F.lit(home_domain.lower()), 1).otherwise(0).cast("int")


def address_matches(c: Column) -> Column:
    """Every mail address found in a text; [] for null."""
    return F.coalesce(F.regexp_extract_all(c, F.lit("(?U)" + P.ADDRESS), 0), F.array().cast("array<string>"))


def external_addresses(entries: Column, home_domain: str) -> Column:
    """Addresses found in an array of entries, lower-cased, home addresses dropped.

    Entries that become equal after lower-casing stay separate occurrences.
    """
    found = F.flatten(F.transform(F.coalesce(entries, F.array().cast("array<string>")), address_matches))
    lowered = F.transform(found, F.lower)
    suffix = "@" + home_domain.lower()
    return F.filter(lowered, lambda a: ~a.endswith(suffix))


def first_external_address(text: Column, home_domain: str) -> Column:
    """The first address in a text, lower-cased, unless it is a home address; else null."""
    first = F.lower(F.try_element_at(address_matches(text), F.lit(1)))
    return F.when(~first.endswith("@" + home_domain.lower()), first)


def has_external_recipient(entries: Column, home_domain: str) -> Column:
    """True when some entry's trimmed, lower-cased domain is non-empty and not home."""
    home = home_domain.lower()

    def external(x: Column) -> Column:
        d = F.lower(F.trim(domain_of(x)))
        return (d != F.lit("")) & (d != F.lit(home))

    return F.coalesce(F.exists(entries, external), F.lit(False))


# --------------------------------------------------------------------------
# Body cleaning


def strip_newlines(c: Column) -> Column:
    """Null becomes ''; every LF is deleted with nothing inserted."""
    return F.regexp_replace(F.coalesce(c, F.lit("")), "\n", "")


def remove_markup(c: Column) -> Column:
    """Delete comments and head/script/style elements; every other tag becomes one space."""
    no_comments = F.regexp_replace(c, P.COMMENT_CLOSED, "")
    no_blocks = F.regexp_replace(no_comments, P.DROPPED_ELEMENTS_CLOSED, "")
    return F.regexp_replace(no_blocks, P.ANY_TAG, " ")


def _entity_decoder():
    # Built in a closure so the function ships to Python workers by value and
    # needs nothing but the standard library there.
    def decode(s: pd.Series) -> pd.Series:
        import html as _html

        return s.map(lambda x: _html.unescape(x) if "&" in x else x, na_action="ignore")

    return F.pandas_udf(decode, T.StringType())


def decode_entities(c: Column) -> Column:
    """Decode named and numeric HTML entities (HTML5 rules) in Arrow batches."""
    return _entity_decoder()(c)


def html_to_text(c: Column) -> Column:
    """Markup removed (comments, head/script/style elements, tags) and entities decoded; null is ''.

    Only texts with an ampersand are sent to Python.
    """
    raw = F.coalesce(c, F.lit(""))
    return F.coalesce(decode_entities(F.when(F.contains(raw, F.lit("&")), remove_markup(raw))), remove_markup(raw))


def strip_headers(c: Column) -> Column:
    """Delete the text of each line (between CR/LF) that begins with a mail header name."""
    names = "|".join(P.HEADER_NAMES)
    return F.regexp_replace(c, rf"(?i)(?:^|(?<=[\r\n]))(?:{names}):[^\r\n]*", "")


def strip_disclaimers(c: Column) -> Column:
    """Remove disclaimer spans in order; each must be closed by a CR/LF run.

    Texts without any CR or LF cannot hold a closed span, so the lazy patterns
    are only run where one exists.
    """

    def stripped(text: Column) -> Column:
        out = text
        for pat in P.DISCLAIMERS:
            out = F.regexp_replace(out, "(?is)" + pat, "")
        return F.when(text.rlike("[\r\n]"), out).otherwise(text)

    # The one-element array has ``c`` computed once for the test and the result.
    return F.transform(F.array(c), stripped)[0]


def collapse_whitespace(c: Column) -> Column:
    """Each run of Unicode white space (no-break space included) becomes one space; trimmed."""
    return F.trim(F.regexp_replace(c, P.WHITESPACE_RUN, " "))


def strip_tags(c: Column) -> Column:
    """Fallback cleaning: tags become a space, then white space is collapsed.

    Script text, comment text and entities are left as they are.
    """
    return collapse_whitespace(F.regexp_replace(F.coalesce(c, F.lit("")), P.FALLBACK_TAG, " "))


def clean_body(c: Column, keep_newlines: bool = False) -> Column:
    """Raw body to plain text: newlines, markup, entities, headers, disclaimers, spaces."""
    text = F.coalesce(c, F.lit("")) if keep_newlines else strip_newlines(c)
    text = strip_disclaimers(strip_headers(html_to_text(text)))
    return collapse_whitespace(text)


# --------------------------------------------------------------------------
# Identifiers


def identifier_patterns(prefixes: tuple[str, ...]) -> list[tuple[str, int, tuple[str, ...]]]:
    """(pattern, group, required literals) for each identifier pattern."""
    alt = "|".join(prefixes)
    return [
        ("(?U)" + p.replace("{prefixes}", alt), g, P.PATTERN_LITERALS.get(i, ()))
        for i, (p, g) in enumerate(P.IDENTIFIER_PATTERNS)
    ]


def _extract_all(upper_text: Column, pats: list[tuple[str, int, tuple[str, ...]]]) -> Column:
    parts = []
    for p, g, literals in pats:
        found = F.regexp_extract_all(upper_text, F.lit(p), g)
        if literals:
            present = None
            for lit in literals:
                test = F.instr(upper_text, lit) > 0
                present = test if present is None else present | test
            found = F.when(present, found).otherwise(F.array().cast("array<string>"))
        parts.append(found)
    return F.array_sort(F.array_distinct(F.concat(*parts)))


def subject_identifiers(c: Column, prefixes: tuple[str, ...] = ("HMK", "L")) -> Column:
    """Sorted distinct identifier candidates of a subject; [] for null."""
    return _extract_all(F.upper(F.coalesce(c, F.lit(""))), identifier_patterns(prefixes))


def body_identifiers(clean: Column, prefixes: tuple[str, ...] = ("HMK", "L"), limit: int = 20) -> Column:
    """Identifier candidates of a cleaned body.

    Same patterns as the subject except the six-to-seven digit one; tokens of
    one character or only letters are dropped; the ``limit`` smallest (by code
    point) are kept.
    """
    pats = [p for i, p in enumerate(identifier_patterns(prefixes)) if i != P.SUBJECT_ONLY_PATTERN]
    ids = _extract_all(F.upper(F.coalesce(clean, F.lit(""))), pats)
    kept = F.filter(ids, lambda t: (F.length(t) > 1) & ~t.rlike(r"^\p{L}+$"))
    return F.slice(kept, 1, limit)


# --------------------------------------------------------------------------
# Lists, keys and scores


def parse_list(c: Column) -> Column:
    """List text to an array: a JSON array of strings parses, any other text is a one-element list.

    The array must be the whole text; its entries are strings or null.
    """
    parsed = F.when(c.rlike(P.JSON_STRING_ARRAY), F.from_json(c, "array<string>"))
    return F.when(c.isNull(), F.lit(None).cast("array<string>")).otherwise(
        F.coalesce(parsed, F.array(c))
    )


def party_set_key(c: Column, empty: str = "NO_PARTYCODE") -> Column:
    """Sorted customer codes joined with ',' or a marker for a null/empty list."""
    return F.when(F.coalesce(F.size(c), F.lit(0)) <= 0, F.lit(empty)).otherwise(
        F.array_join(F.array_sort(c), ",")
    )


def half_even_pct(count: Column, total: Column) -> Column:
    """Percentage with two decimals: 10000*count/total rounded half-to-even, / 100.

    Integer arithmetic, so ties are exact and independent of float rounding.
    """
    x = count.cast("long") * F.lit(10000)
    t = total.cast("long")
    r = F.pmod(x, t)
    q = ((x - r) / t).cast("long")
    up = F.when(r * 2 > t, 1).when((r * 2 == t) & (F.pmod(q, F.lit(2)) == 1), 1).otherwise(0)
    return (q + up) / F.lit(100.0)


def confidence_score(top_pct: Column, total: Column) -> Column:
    """(top_pct / 100) * min(total / 100, 1) * 100, in 0..100."""
    return top_pct / F.lit(100.0) * F.least(total / F.lit(100.0), F.lit(1.0)) * F.lit(100.0)


def nulls_last(*cols: Column) -> list[Column]:
    """Sort-key fields that order nulls after every value (for min/max over structs)."""
    out: list[Column] = []
    for c in cols:
        out.extend([c.isNull(), c])
    return out
