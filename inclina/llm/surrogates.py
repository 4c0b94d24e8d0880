"""Pseudonymize PII with surrogate values of the same type, gender, script and format.

A secret key defines a cyclic permutation of all values of a format, using a Feistel network with
cycle walking (Black and Rogaway, 2002). Each value maps to its successor in the cycle. As a result,
no value maps to itself, distinct values get distinct surrogates, and the mapping is consistent
across documents, without a lookup table or a shuffle.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, conv, isnotnull, sha2, substring, when

from inclina.llm.batches import (
    KeepColumns,
    to_list_array,
    lengths_to_offsets,
    map_texts,
)
from inclina.llm.birth_dates import format_date_like
from inclina.llm.entities import GIVEN_NAMES, PiiDetector, Entity, Mention
from inclina.llm.tables import DOC_ID, TEXT

KEY_SETTING = "spark.inclina.surrogates.secret"

_RESULT_SCHEMA = (
    f"{TEXT} string, replacements array<struct<kind string, start long, length long>>"
)
_REPLACEMENT_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("length", pa.int64())]
)
_FEISTEL_STEPS = 10
_SYMBOLS_PER_CYCLE = 64


def replace_personal_data(
    docs: DataFrame,
    key: bytes,
    keep: KeepColumns = (DOC_ID,),
    given_names: Sequence[Sequence[str]] = GIVEN_NAMES,
) -> DataFrame:
    """Return the ``keep`` columns, pseudonymized ``text`` and ``replacements`` for each row.

    Replaces names, dates of birth, street, email and IP addresses, phone, card, social security and
    bank account numbers, and credentials. Valid check digits remain valid, and dates stay in the
    same decade. Each replacement records its ``kind`` and its zero-based ``start`` and ``length``
    in characters of the output text, but never the original value. Anyone with the ``key`` can
    reverse the replacements.

    Null, empty and PII-free texts are unchanged. The ``keep`` columns pass through unchanged,
    including nulls and duplicates; other columns are ignored.
    """
    if not key:
        raise ValueError("Surrogates need a secret key")
    detector = PiiDetector(given_names)

    def pseudonymize_batch(texts: pa.Array) -> list[pa.Array]:
        candidate_mask = pc.match_substring_regex(texts, detector.cue)
        results = [
            pseudonymize_text(text, detector, key)
            for text in texts.filter(candidate_mask).to_pylist()
        ]
        counts = np.zeros(len(texts), np.int64)
        counts[np.flatnonzero(candidate_mask)] = [len(spans) for _, spans in results]
        replacements = pa.array(
            chain.from_iterable(spans for _, spans in results), _REPLACEMENT_TYPE
        )
        rewritten = pa.array([text for text, _ in results], texts.type)
        return [
            pc.replace_with_mask(texts, candidate_mask, rewritten),
            to_list_array(replacements, lengths_to_offsets(counts)),
        ]

    result_df = map_texts(
        docs,
        pseudonymize_batch,
        _RESULT_SCHEMA,
        [*keep, isnotnull(TEXT).alias("_has_text")],
    )
    return result_df.withColumn(TEXT, when(col("_has_text"), col(TEXT))).drop(
        "_has_text"
    )


def get_session_key(docs: DataFrame) -> bytes:
    """Return the key from ``spark.inclina.surrogates.secret``, or a digest of ``docs`` if unset.

    Computing the digest requires every original text, so it is as secret as the corpus itself.
    Configure a key to get consistent surrogates across corpora.
    """
    if secret := docs.sparkSession.conf.get(KEY_SETTING, None):
        return secret.encode()
    digest = sha2(concat_ws(" ", col(DOC_ID).cast("string"), TEXT), 256).alias("digest")
    digest_parts = (
        conv(substring("digest", pos, 16), 16, 10) for pos in (1, 17, 33, 49)
    )
    sums = (
        docs.select(digest)
        .agg(*(F.sum(part.cast("decimal(38)")) for part in digest_parts))
        .first()
    )
    return hashlib.sha256(" ".join(map(str, sums)).encode()).digest()


def pseudonymize_text(
    text: str, detector: PiiDetector, key: bytes
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and the kind, start and length of each replacement."""
    mentions = detector.mentions(text)
    surrogates = _assign_surrogates(
        dict.fromkeys(mention.entity for mention in mentions), key
    )
    parts, spans, read_pos, write_pos = [], [], 0, 0
    for mention in mentions:
        replacement = _format_surrogate(
            text, mention, surrogates[mention.entity].symbols
        )
        write_pos += mention.start - read_pos
        parts += [text[read_pos : mention.start], replacement]
        spans.append((mention.entity.kind, write_pos, len(replacement)))
        read_pos = mention.end
        write_pos = write_pos + len(replacement)
    return "".join([*parts, text[read_pos:]]), spans


def _assign_surrogates(entities: Iterable[Entity], key: bytes) -> dict[Entity, Entity]:
    """Assign a surrogate to each entity in a text, resolving collisions.

    A candidate that occurs in the text or is already assigned is skipped for the next in the cycle.
    If the text uses more than half of a format's domain, too few unused values remain, so the
    permutation is applied directly and may reuse values from the text.
    """
    reserved = set(entities)
    counts_by_format = Counter(entity[:2] for entity in reserved)
    surrogates = {}
    for entity in entities:
        domain_size = math.prod(map(len, entity.alphabets[:_SYMBOLS_PER_CYCLE]))
        allow_reuse = 2 * counts_by_format[entity[:2]] > domain_size
        candidates = (_advance_in_cycle(entity, steps, key) for steps in count(1))
        surrogates[entity] = next(
            candidate
            for candidate in candidates
            if allow_reuse or candidate not in reserved
        )
        reserved.add(surrogates[entity])
    return surrogates


def _advance_in_cycle(entity: Entity, steps: int, key: bytes) -> Entity:
    """Return the entity ``steps`` positions ahead in the cycle.

    Long values are processed in chunks, with each chunk used to derive the key for the next.
    """
    symbols, context = [], entity.kind
    for start in range(0, len(entity.symbols), _SYMBOLS_PER_CYCLE):
        chunk = slice(start, start + _SYMBOLS_PER_CYCLE)
        alphabets, number = entity.alphabets[chunk], 0
        for alphabet, symbol in zip(alphabets[::-1], entity.symbols[chunk][::-1]):
            number = number * len(alphabet) + alphabet.index(symbol)
        format_signature = "".join(alphabet[0] for alphabet in alphabets)
        key = hashlib.sha3_256(key + f" {context} {format_signature}".encode()).digest()
        number = _KeyedCycle(key, math.prod(map(len, alphabets))).after(number, steps)
        for alphabet in alphabets:
            number, index = divmod(number, len(alphabet))
            symbols.append(alphabet[index])
        context = "".join(entity.symbols[chunk])
    return entity._replace(symbols=tuple(symbols))


class _KeyedCycle:
    """A keyed pseudorandom cyclic permutation of ``range(size)``."""

    def __init__(self, key: bytes, size: int):
        self._key = key
        self._size = size
        self._side = math.isqrt(size - 1) + 1

    def after(self, number: int, steps: int) -> int:
        pos = self._walk(number, range(_FEISTEL_STEPS), 1)
        return self._walk((pos + steps) % self._size, range(_FEISTEL_STEPS)[::-1], -1)

    def _walk(self, number: int, rounds: range, sign: int) -> int:
        num_bytes = self._side.bit_length() // 8 + 9
        while True:
            halves = list(divmod(number, self._side))
            for round_index in rounds:
                seed = (
                    self._key
                    + bytes([round_index])
                    + halves[round_index % 2].to_bytes(num_bytes)
                )
                round_output = int.from_bytes(hashlib.shake_256(seed).digest(num_bytes))
                halves[1 - round_index % 2] = (
                    halves[1 - round_index % 2] + sign * round_output
                ) % self._side
            number = halves[0] * self._side + halves[1]
            if number < self._size:
                return number


def _format_surrogate(text: str, mention: Mention, symbols: Sequence[str]) -> str:
    """Format ``symbols`` with the mention's case and punctuation, and adjust any check digits."""
    if mention.entity.kind == "birth_date":
        _, month, day = (text[start:end] for start, end in mention.places)
        symbols = format_date_like(symbols[0], month, day)
    parts, read_pos = [], mention.start
    for (start, end), symbol in sorted(zip(mention.places, symbols)):
        old = text[start:end]
        cased = (
            symbol.upper()
            if old.isupper()
            else symbol.title() if old[0].isupper() else symbol
        )
        parts += [text[read_pos:start], cased]
        read_pos = end
    old = text[mention.start : mention.end]
    new = "".join(parts) + text[read_pos : mention.end]
    if mention.entity.kind == "card":
        return new[:-1] + str((int(new[-1]) + _luhn_sum(old) - _luhn_sum(new)) % 10)
    if mention.entity.kind == "iban":
        check_digits = (
            int(new[2:4]) + _iban_number(old) - _iban_number(new) - 2
        ) % 97 + 2
        return f"{new[:2]}{check_digits:02}{new[4:]}"
    return new


def _luhn_sum(card: str) -> int:
    digits = [int(char) for char in reversed(card) if char.isdigit()]
    return sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])


def _iban_number(iban: str) -> int:
    return int(
        "".join(str(int(char, 36)) for char in iban[4:] + iban[:4] if char != " ")
    )
