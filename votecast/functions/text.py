"""Text expressions on post bodies.

Every function maps Columns to a Column and is built from Spark's own string and regex functions,
so the work stays in the JVM and inside whole-stage code generation. Patterns are Java regular
expressions written as Python raw strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.split() and `\s` see it: Unicode White_Space plus the four
# information separators U+001C-U+001F. Java's plain `\s` is ASCII-only, so spell it out.
WS_CLASS = r"\p{IsWhite_Space}\x{1C}-\x{1F}"
WS_RUN = f"[{WS_CLASS}]+"
NON_WS_RUN = f"[^{WS_CLASS}]+"

# A fenced code block: three backticks to the next three backticks, across lines, non-greedy.
CODE_FENCE = r"(?s)```.*?```"
# A link with a lower-case scheme followed by non-whitespace.
URL = rf"https?://[^{WS_CLASS}]+"
# The light cleaning of the hashed-feature job treats only ASCII as whitespace.
ASCII_WS_RUN = r"[ \t\n\r\f\x{0B}]+"
URL_ASCII = r"https?://[^ \t\n\r\f\x{0B}]+"
# Emoji block used by the emoji flag: U+1F300 to U+1FAFF (U+2728 and other symbols are outside).
EMOJI = r"[\x{1F300}-\x{1FAFF}]"
# Characters that separate hashed-feature tokens: anything but ASCII letters, digits, underscore.
NON_ASCII_WORD_RUN = r"[^a-zA-Z0-9_]+"
# Word tokens of the TF-IDF word block: runs of two or more Unicode word characters.
WORD_TOKEN = r"[\p{L}\p{N}_]{2,}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_code_blocks(text) -> Column:
    """Replace each fenced block (```...```, across lines) with a space; an unclosed fence stays."""
    return F.regexp_replace(_col(text), CODE_FENCE, " ")


def strip_urls(text) -> Column:
    """Replace each http:// or https:// link (lower-case scheme) and its non-whitespace tail with a space."""
    return F.regexp_replace(_col(text), URL, " ")


def normalize_whitespace(text) -> Column:
    """Collapse runs of Unicode whitespace to one space and trim the ends."""
    return F.trim(F.regexp_replace(_col(text), WS_RUN, " "))


def clean_text(text, lowercase: bool = True) -> Column:
    """Model-ready text: null to empty, then code blocks, links, whitespace and case, in that order.

    Links are removed before lower-casing, so an upper-case ``HTTP://`` scheme survives as
    ``http://``. The result has no leading, trailing or doubled space, and cleaning twice changes
    nothing.
    """
    out = normalize_whitespace(strip_urls(strip_code_blocks(F.coalesce(_col(text), F.lit("")))))
    return F.lower(out) if lowercase else out


def clean_text_light(text) -> Column:
    """Light cleaning of the hashed-feature job: drop links, collapse ASCII whitespace.

    Case, code fences, edge spaces, non-ASCII spaces and nulls are kept.
    """
    return F.regexp_replace(F.regexp_replace(_col(text), URL_ASCII, " "), ASCII_WS_RUN, " ")


def text_length(text) -> Column:
    """Length in Unicode code points."""
    return F.length(_col(text)).cast("int")


def token_count(text) -> Column:
    """Number of maximal runs of non-whitespace; 0 for empty text."""
    return F.regexp_count(F.coalesce(_col(text), F.lit("")), F.lit(NON_WS_RUN)).cast("int")


def contains_flag(text, needle: str) -> Column:
    """1 if the text contains ``needle`` (case-sensitive), else 0."""
    return F.coalesce(_col(text), F.lit("")).contains(needle).cast("int")


def emoji_flag(text) -> Column:
    """1 if any code point lies in U+1F300-U+1FAFF, else 0."""
    return F.coalesce(_col(text), F.lit("")).rlike(EMOJI).cast("int")


def _ratio(count: Column, text: Column) -> Column:
    return count.cast("double") / F.greatest(F.length(text), F.lit(1)).cast("double")


def caps_ratio(text) -> Column:
    """Characters with the Unicode Uppercase property over ``max(length, 1)``."""
    t = F.coalesce(_col(text), F.lit(""))
    return _ratio(F.regexp_count(t, F.lit(r"\p{IsUppercase}")), t)


def digit_ratio(text) -> Column:
    """Decimal digits (general category Nd) over ``max(length, 1)``."""
    t = F.coalesce(_col(text), F.lit(""))
    return _ratio(F.regexp_count(t, F.lit(r"\p{Nd}")), t)


# Vowels of the syllable estimate, in either case.
_VOWEL_RUN = r"[aeiouyAEIOUY]+"
# A word (run of letters) with no vowel at all still counts as one syllable.
_VOWELLESS_WORD = r"(?<!\p{L})[\p{L}&&[^aeiouyAEIOUY]]+(?!\p{L})"


def readability(text) -> Column:
    """Flesch reading ease: ``206.835 - 1.015 * words/sentences - 84.6 * syllables/words``.

    Words are runs of Unicode letters; sentences are runs of ``.``, ``!`` or ``?`` (at least one);
    a word's syllables are its vowel groups, at least one. Text without words scores 0.
    Every vowel group lies inside a word, so the syllable total is the number of vowel groups plus
    the number of vowel-less words.
    """
    t = F.coalesce(_col(text), F.lit(""))
    words = F.regexp_count(t, F.lit(r"\p{L}+")).cast("double")
    sentences = F.greatest(F.regexp_count(t, F.lit(r"[.!?]+")), F.lit(1)).cast("double")
    syllables = (
        F.regexp_count(t, F.lit(_VOWEL_RUN)) + F.regexp_count(t, F.lit(_VOWELLESS_WORD))
    ).cast("double")
    score = F.lit(206.835) - F.lit(1.015) * (words / sentences) - F.lit(84.6) * (
        syllables / F.when(words > 0, words)
    )
    return F.when(words > 0, score).otherwise(F.lit(0.0))


def regex_tokens(text) -> Column:
    """Hashed-feature tokens: lower-case, split at runs of non-ASCII-word characters, keep 2+ chars.

    Accented letters split words (``café`` gives ``caf``); null or empty text gives an empty array.
    """
    pieces = F.split(F.lower(F.coalesce(_col(text), F.lit(""))), NON_ASCII_WORD_RUN)
    return F.filter(pieces, lambda p: F.length(p) >= 2)


def adjacent_pairs(tokens) -> Column:
    """Each adjacent pair of an array of strings joined by one space; empty for fewer than 2."""
    arr = _col(tokens)
    n = F.size(arr)
    return F.when(
        n >= 2,
        F.zip_with(
            F.slice(arr, 1, n - 1),
            F.slice(arr, 2, n - 1),
            lambda a, b: F.concat(a, F.lit(" "), b),
        ),
    ).otherwise(F.array().cast("array<string>"))


def word_tokens(clean) -> Column:
    """Words of the TF-IDF word block: runs of 2+ word characters (letters, digits, underscore)."""
    return F.regexp_extract_all(F.coalesce(_col(clean), F.lit("")), F.lit(f"({WORD_TOKEN})"), 1)


def char_ngrams(clean, n: int) -> Column:
    """Every substring of ``n`` consecutive code points, in order, spaces included.

    A lookahead captures each window; the trailing ``.`` advances by one whole code point, so
    characters outside the Basic Multilingual Plane (emoji) are never split in half.
    """
    return F.regexp_extract_all(
        F.coalesce(_col(clean), F.lit("")), F.lit(f"(?s)(?=(.{{{n}}}))."), 1
    )
