"""Comparing people's names that are typed differently from report to report."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def _accented() -> tuple[str, str]:
    """Lower-case Latin letters with an accent, and the plain letters under them."""
    letters = [chr(c) for c in range(0xC0, 0x250) if chr(c).islower()]
    pairs = [(x, unicodedata.normalize("NFD", x)[0]) for x in letters]
    pairs = [(x, plain) for x, plain in pairs if plain != x and plain.isascii()]
    return "".join(x for x, _ in pairs), "".join(plain for _, plain in pairs)


def name_words(name: Column | str) -> Column:
    """The distinct words of a name, sorted, without case and accents; none for null."""
    name = F.col(name) if isinstance(name, str) else name
    plain = F.regexp_replace(F.translate(F.lower(name), *_accented()), r"\p{M}", "")
    words = F.array_sort(F.array_distinct(F.split(plain, r"\s+")))
    return F.coalesce(F.array_remove(words, ""), F.array().cast("array<string>"))


def digits(text: Column | str) -> Column:
    """The digits of a document number; null when there are none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.nullif(F.regexp_replace(text, "[^0-9]", ""), F.lit(""))
