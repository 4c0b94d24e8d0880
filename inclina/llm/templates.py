"""Convert texts to token templates by replacing numbers, names and units with typed slots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from inclina.llm.tables import TEXT

# Slot type codes. Literal tokens in a template are represented by their hashes.
NUMBER, NAME, UNIT = 1, 2, 3

_UNIT_SYMBOLS = "$ € £ ¥ %".split()
_NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
    "sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety "
    "hundred thousand million billion dozen"
).split()
_NUMBER_WORD = rf"(?i:{'|'.join(_NUMBER_WORDS)})(?![\p{{L}}\p{{M}}])"
# Matches a number with its separators, a currency or percent sign, an ideograph or kana, a
# multi-word number, or a word.
_TOKEN = (
    r"[0-9]++(?:[.,/:][0-9]++)*+|[$€£¥%]|[\u3041-\u9fff]"
    rf"|{_NUMBER_WORD}(?:[ -]{_NUMBER_WORD}){{1,12}}+"
    r"|[a-zA-Z[\p{L}\p{M}&&[^\u3041-\u9fff]]]++"
)
# Units of length, mass, volume, time and money, grouped by whether the plural adds an "s".
_PLURALIZABLE_UNITS = (
    "millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre "
    "gram kilogram ton tonne ounce pound lb milliliter liter litre cup pint quart gallon "
    "second minute hour day week month year cent dollar euro degree"
).split()
_OTHER_UNITS = (
    "mm cm m km inch inches foot feet ft mg g kg oz ml l s min h mph percent".split()
)
_UNITS = [
    *_PLURALIZABLE_UNITS,
    *(f"{unit}s" for unit in _PLURALIZABLE_UNITS),
    *_OTHER_UNITS,
]
# Common English, German, French and Spanish sentence starters, excluded from name detection.
_SENTENCE_STARTERS = (
    "after an and are as at be but by each find for from he her his how if in is it of on she that "
    "the then there they this to was we what when where which who why with you "
    "das der die ein eine es sie und wenn wie "
    "de des elle et il la le les quel si un une "
    "el en las los que una"
).split()


def is_slot(symbol: Column) -> Column:
    """Return whether a template symbol is a slot rather than a literal token."""
    return symbol.between(NUMBER, UNIT)


def with_templates(df: DataFrame, key_col: str) -> DataFrame:
    """Return ``key_col``, the text's lowercase ``tokens`` and a ``template`` of the same length.

    Numbers are digits or English number words. Units are currency or percent signs, or unit words
    following a number. Names are any other capitalized words except common sentence starters.
    Capitalization is a weak signal, so each text produces two rows, one with name slots and one
    without, distinguished by the ``names`` flag.
    """
    raw_tokens = regexp_extract_all(coalesce(TEXT, lit("")), lit(_TOKEN), 0)

    def encode_token(token: Column, index: Column) -> Column:
        is_unit = token.isin(_UNIT_SYMBOLS) | _is_number(get("tokens", index - 1))
        return (
            when(_is_number(token), NUMBER)
            .when(token.isin(_UNIT_SYMBOLS + _UNITS) & is_unit, UNIT)
            .otherwise(xxhash64(token))
        )

    def mask_name(symbol: Column, word: Column) -> Column:
        is_capitalized = ~word.between("a", "{") & word.rlike(r"^\p{Lu}\p{Ll}")
        is_name = (
            is_capitalized & ~is_slot(symbol) & ~lower(word).isin(_SENTENCE_STARTERS)
        )
        return when(is_name, NAME).otherwise(symbol)

    variants = (
        struct(lit(has_name_slots).alias("names"), col(column).alias("template"))
        for has_name_slots, column in ((False, "caseless"), (True, "named"))
    )
    return (
        df.select(key_col, raw_tokens.alias("written"))
        .withColumn("tokens", transform("written", lambda token: lower(token)))
        .withColumn("caseless", transform("tokens", encode_token))
        .withColumn("named", zip_with("caseless", "written", mask_name))
        .select(key_col, "tokens", inline(array(*variants)))
    )


def _is_number(token: Column) -> Column:
    is_multiword = token.contains(" ") | token.contains("-")
    return token.between("0", ":") | token.isin(_NUMBER_WORDS) | is_multiword
