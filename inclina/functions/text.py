"""Sentence splitting for text in which every character has a word-position (BMES) tag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, split, transform

# Punctuation that ends a sentence, followed by a tag: beginning, end, middle or single.
TAGGED_PUNCTUATION = "[，。！？、‘’“”]/[bems]"

# The lookbehind ensures each whitespace run is tried only once, so matching takes linear time.
_OUTER_SPACE = r"(?U)\A\s+|(?<!\s)\s++\z"


def split_sentences(text: Column | str, delimiter: str = TAGGED_PUNCTUATION) -> Column:
    """Split ``text`` on the ``delimiter`` regex."""
    return split(text, delimiter)


def strip_each(strings: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace from each array element."""
    return transform(strings, lambda s: regexp_replace(s, _OUTER_SPACE, ""))


def drop_blank(strings: Column | str) -> Column:
    """Keep only the array elements that contain a non-whitespace character."""
    return F.filter(strings, lambda s: s.rlike(r"(?U)\S"))
