"""Column expressions for listing text.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loopstock.schemas import MONEY

# Characters removed from both ends of every text field: space, tab, CR, LF.
EDGE_WHITESPACE = " \t\r\n"

# An asking price: optional currency sign, optional minus, digits with
# thousands commas or plain digits, and at most two decimals.  Group 1 is the
# amount.  "1.299,00" and "96,02" do not match, so they are never misread.
PRICE_PATTERN = r"^[$€£]?(-?(?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]{1,2})?)$"

# A scrape time as the crawler writes it (local clock, whole seconds).
SCRAPE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Candidate product code in an upper-cased title: up to four letters, an
# optional hyphen and letter, a digit, then 2-11 letters or digits, bounded by
# non-word characters on both sides.
SKU_CODE_PATTERN = r"\b[A-Z]{1,4}-?[A-Z]?[0-9][A-Z0-9]{2,11}\b"

# Runs of characters that are neither letters nor numbers separate tokens.
NON_TOKEN_RUN = r"[^\p{L}\p{N}]+"


def _java_anchored(pattern: str) -> str:
    """Java's ``$`` also matches before a final line terminator; ``\\z`` does not."""
    return pattern[:-1] + r"\z" if pattern.endswith("$") else pattern


def clean_text(col: Column) -> Column:
    """Trim space, tab, CR and LF from both ends; an empty result becomes null."""
    trimmed = F.btrim(col, F.lit(EDGE_WHITESPACE))
    return F.when(trimmed == F.lit(""), F.lit(None).cast("string")).otherwise(trimmed)


def is_blank(col: Column) -> Column:
    """Non-null text that is empty once its edge whitespace is removed."""
    return col.isNotNull() & (F.btrim(col, F.lit(EDGE_WHITESPACE)) == F.lit(""))


def parse_price(text: Column) -> Column:
    """The amount of a cleaned price text as DECIMAL(12,2), or null if it is not a plain amount."""
    pattern = _java_anchored(PRICE_PATTERN)
    amount = F.regexp_replace(F.regexp_extract(text, pattern, 1), ",", "")
    return F.when(text.rlike(pattern), amount.try_cast(MONEY))


def parse_scrape_time(text: Column) -> Column:
    """A cleaned ``yyyy-MM-dd HH:mm:ss`` text as TIMESTAMP_NTZ; other forms give null."""
    return F.when(
        text.rlike(_java_anchored(SCRAPE_TIME_PATTERN)), text.try_cast("timestamp_ntz")
    )


def listing_key(url: Column) -> Column:
    """The listing URL cut before its first ``?`` or ``#``."""
    return F.when(url.isNotNull(), F.regexp_extract(url, r"^[^?#]*", 0))


def normalise_title(text: Column) -> Column:
    """Lower-case, replace each run of non-letters/non-numbers by one space, trim."""
    return F.trim(F.regexp_replace(F.lower(text), NON_TOKEN_RUN, " "))


def token_sequence(text: Column) -> Column:
    """All tokens of a text in order, repeats kept; empty array for no tokens."""
    return F.filter(F.split(normalise_title(text), " "), lambda t: t != F.lit(""))


def distinct_tokens(text: Column) -> Column:
    """Tokens of a text, each once, in order of first appearance."""
    return F.array_distinct(token_sequence(text))


def sku_normal_form(sku: Column) -> Column:
    """Upper-cased code with hyphens removed, as codes in titles are compared."""
    return F.regexp_replace(F.upper(sku), "-", "")


def code_matches(title: Column) -> Column:
    """All non-overlapping product-code matches of the upper-cased title, left to right.

    ``\\b`` is spelled as look-arounds over ASCII word characters so the
    boundaries do not depend on the JVM's Unicode rules.
    """
    ascii_word = "[A-Za-z0-9_]"
    body = SKU_CODE_PATTERN[2:-2]
    pattern = f"(?<!{ascii_word}){body}(?!{ascii_word})"
    return F.regexp_extract_all(F.upper(title), F.lit(pattern), 0)


def form_encode(text: Column) -> Column:
    """``application/x-www-form-urlencoded`` value of a text.

    UTF-8 bytes; letters, digits and ``- _ . ~`` stay; a space becomes ``+``;
    every other byte becomes ``%`` and two upper-case hex digits.  Spark's
    ``url_encode`` leaves ``*`` alone and escapes ``~``, so both are fixed.
    """
    encoded = F.url_encode(text)
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def condition_grade(condition: Column) -> Column:
    """One of six grades for a free-text condition; the first rule that matches wins."""
    c = F.lower(condition)
    word = r"(?<![\p{L}\p{N}_])%s(?![\p{L}\p{N}_])"
    return (
        F.when(c.isNull(), F.lit("unknown"))
        .when(c.contains("parts") | c.contains("not working"), F.lit("for_parts"))
        .when(c.contains("refurb") | c.contains("renewed"), F.lit("refurbished"))
        .when(c.contains("open box"), F.lit("open_box"))
        .when(
            c.rlike(word % "used") | c.contains("pre-owned") | c.contains("like new"),
            F.lit("used"),
        )
        .when(c.rlike(word % "new"), F.lit("new"))
        .otherwise(F.lit("unknown"))
    )


CONDITION_GRADES = ["new", "open_box", "refurbished", "used", "for_parts", "unknown"]
