"""String rules of the parts pages, as Spark column expressions.

All of them stay inside whole-stage code generation; none runs Python.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """The whitespace rule of page text.

    Deletes every LF, tab and CR (they are removed, not turned into spaces),
    collapses runs of two or more spaces into one and trims spaces at both
    ends. Non-breaking and other Unicode spaces are kept. Null stays null.
    Cleaning twice equals cleaning once.
    """
    no_breaks = F.translate(_col(c), "\n\t\r", "")
    return F.trim(F.regexp_replace(no_breaks, " {2,}", " "))


def parse_count(c) -> Column:
    """Count labels such as ``(1,234 Items)``: delete parentheses, keep the text
    before the first space, delete commas; digits only give the number, all
    else gives null (``( 12)``, ``(— Items)``, ``1.5``)."""
    head = F.substring_index(F.translate(_col(c), "()", ""), " ", 1)
    digits = F.replace(head, F.lit(","), F.lit(""))
    return F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("bigint"))


# An optionally signed decimal with an optional exponent, and nothing else.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def coerce_price(c) -> Column:
    """A price text read as a double when the whole text is a plain number
    (``0.52``, ``.5``, ``5.``, ``1e3``); null for ``$0.52``, ``1,234.5``, ``''``,
    ``nan``, ``inf``, ``1_000``, ``1.5d``, ``0x1p3`` or padded text."""
    text = _col(c)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def parse_plain_quantity(c) -> Column:
    """Offer quantities such as ``1,500`` or `` 2,500 ``: after trimming spaces,
    digits with optional comma thousands separators; ``5K+`` gives null."""
    text = F.trim(_col(c))
    ok = text.rlike(r"^([0-9]{1,3}(,[0-9]{3})+|[0-9]+)\z")
    return F.when(ok, F.replace(text, F.lit(","), F.lit("")).try_cast("bigint"))


def percent_encode(c) -> Column:
    """Percent-encode UTF-8 bytes, keeping only ``A-Z a-z 0-9 - _ . ~``.

    Spark's ``url_encode`` is form encoding: it writes a space as ``+``, keeps
    ``*`` and encodes ``~``. A literal ``+`` is encoded as ``%2B`` first, so
    every ``+`` left in its output stands for a space.
    """
    enc = F.url_encode(_col(c))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


@cache
def _unfolded() -> tuple[str, str]:
    """Lower-case characters that case folding still changes to one other, and what they become."""
    changed = [c for c in map(chr, range(0x80, 0xD800)) if c == c.lower() != c.casefold() and len(c.casefold()) == 1]
    return "".join(changed), "".join(c.casefold() for c in changed)


def fold_name(c) -> Column:
    """Registry name folding: trim spaces, collapse inner space runs, fold case."""
    lower = F.lower(F.trim(F.regexp_replace(_col(c), " {2,}", " ")))
    return F.translate(lower, *_unfolded())
