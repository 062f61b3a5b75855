"""Column expressions for cleaning free text, with Python ``str``/``re`` semantics.

Each helper maps a ``Column`` to a ``Column`` and runs inside the JVM as built-in
expressions (regular expressions, ``translate``, higher-order array functions), so a
projection that uses them stays in whole-stage code generation and never ships rows
to Python. The DataFrame-level jobs in :mod:`cleanstar.operators.text_jobs` put each
stage in its own projection to keep the plan small.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cleanstar.functions.patterns import DIGIT, END, SPACE, WORD, WORD_END, WORD_START

# Bare catalogue codes: six or more digits and an optional letter.
CODE_RE = rf"^{DIGIT}{{6,}}[a-z]?{END}"
# Line breaks and tabs, each replaced by one space (CRLF counts as one break).
LINE_BREAK_RE = r"\r\n|\n|\r|\t"
# Dates such as 12/6/2022 or 1-2-24; ISO dates do not match.
DATE_RE = rf"{WORD_START}{DIGIT}{{1,2}}[-/]{DIGIT}{{1,2}}[-/]{DIGIT}{{2,4}}{WORD_END}"
# Equipment codes such as ca-101.
EQUIPMENT_RE = rf"{WORD_START}[a-z]{{2}}-{DIGIT}{{1,3}}{WORD_END}"
# Work-order numbers such as m1234567.
ORDER_RE = rf"{WORD_START}[mr]{DIGIT}{{7}}{WORD_END}"
# One leading quantity, then one leading dash.
LEADING_QTY_RE = rf"^[{SPACE}]*-?{DIGIT}+[{SPACE}]+"
LEADING_DASH_RE = rf"^-[{SPACE}]*"
# Bare numbers and measures such as 500km.
NUMERIC_RE = rf"^-?{DIGIT}+k?m?{END}"
# Anything that is not a word character, whitespace or a hyphen.
PUNCT_RE = rf"[^{WORD}{SPACE}-]"
SPACE_RUN_RE = rf"[{SPACE}]+"
# Two lone letters such as "a b".
TWO_LETTERS_RE = rf"^[a-z][{SPACE}]+[a-z]{END}"
STRIP_RE = rf"^[{SPACE}]+|[{SPACE}]+{END}"

# Accented letters folded before matching, and their replacements.
ACCENTED = "áéíóúñ"
FOLDED = "aeioun"

# Shortest concept accepted as a term.
MIN_TERM_LENGTH = 3


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, like ``str.strip()``."""
    return F.regexp_replace(c, STRIP_RE, "")


def blank_to_null(c: Column) -> Column:
    """Strip whitespace and turn the empty result into NULL; case is kept."""
    return F.nullif(strip(c), F.lit(""))


def reject_if(c: Column, cond: Column) -> Column:
    """NULL where ``cond`` holds, else the value unchanged."""
    return F.when(cond, F.lit(None).cast("string")).otherwise(c)


def lower_strip(c: Column) -> Column:
    """NULL for NULL or '' input, else the lowercased, stripped text."""
    s = c.cast("string")
    return F.when(s != "", strip(F.lower(s)))


def is_code(c: Column) -> Column:
    return c.rlike(CODE_RE)


def flatten_lines(c: Column) -> Column:
    return F.regexp_replace(c, LINE_BREAK_RE, " ")


def remove_dates(c: Column) -> Column:
    return F.regexp_replace(c, DATE_RE, "")


def remove_equipment_codes(c: Column) -> Column:
    return F.regexp_replace(c, EQUIPMENT_RE, "")


def remove_order_numbers(c: Column) -> Column:
    return F.regexp_replace(c, ORDER_RE, "")


def strip_leading(c: Column) -> Column:
    """Delete one leading quantity and then one dash at position 0."""
    return F.regexp_replace(F.regexp_replace(c, LEADING_QTY_RE, ""), LEADING_DASH_RE, "")


def is_numeric(c: Column) -> Column:
    return strip(c).rlike(NUMERIC_RE)


def fold_accents(c: Column) -> Column:
    return F.translate(c, ACCENTED, FOLDED)


def squash_punctuation(c: Column) -> Column:
    """Punctuation to spaces, whitespace runs to one space, then strip."""
    return strip(F.regexp_replace(F.regexp_replace(c, PUNCT_RE, " "), SPACE_RUN_RE, " "))


def is_short(c: Column) -> Column:
    return (F.length(c) < 3) | c.rlike(TWO_LETTERS_RE)


def tokens(c: Column) -> Column:
    """Split normalized text on single spaces."""
    return F.split(c, " ")


def expand_tokens(c: Column, mapping: Mapping[str, str]) -> Column:
    """Replace each token found in ``mapping`` by its expansion, in one pass."""
    if not mapping:
        return c
    lookup = F.create_map(*[F.lit(x) for k in sorted(mapping) for x in (k, mapping[k])])
    return F.array_join(
        F.transform(tokens(c), lambda t: F.coalesce(F.try_element_at(lookup, t), t)), " "
    )


def first_term(c: Column, vocabulary: Iterable[str]) -> Column:
    """The leftmost token that is a vocabulary term of 3+ characters, else NULL."""
    terms = sorted(set(vocabulary))
    if not terms:
        return F.lit(None).cast("string")
    hit = F.get(F.filter(tokens(c), lambda t: t.isin(terms)), 0)
    return F.when(F.length(hit) >= MIN_TERM_LENGTH, hit)


def embedded_matches(c: Column, pattern: str) -> Column:
    """All matches of ``pattern`` in ``c``, left to right."""
    return F.regexp_extract_all(c, F.lit(pattern), F.lit(0))


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")
