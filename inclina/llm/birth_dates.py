"""Parse dates of birth in common formats and write surrogate dates in the same format."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress
from datetime import date
from functools import cache
from typing import NamedTuple

import regex

# Phrases that precede a date of birth, in English, German, French and Spanish.
_BIRTH_DATE_CUES = (
    "born|born on|date of birth|birth ?date|birthday|dob|geboren am|geburtsdatum"
    "|née? le|date de naissance|nacid[oa] el|fecha de nacimiento"
)
_MONTHS = (
    "january february march april may june july august september october november december"
).split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]

_YEAR = "(?P<year>(?:19|20)[0-9]{2})"
_MONTH = "(?P<month>[0-9]{1,2})"
_DAY = "(?P<day>[0-9]{1,2})"
_NAMED_MONTH = f"(?P<month>{'|'.join(_MONTHS + _SHORT_MONTHS)})"
_DATE_FORMATS = (
    f"{_YEAR}[./-]{_MONTH}[./-]{_DAY}",
    f"{_DAY}[.-]{_MONTH}[.-]{_YEAR}",
    f"{_MONTH}/{_DAY}/{_YEAR}",
    f"{_DAY} {_NAMED_MONTH} {_YEAR}",
    f"{_NAMED_MONTH} {_DAY},? {_YEAR}",
)
_BIRTH_DATE_PATTERN = regex.compile(
    rf"\b(?:{_BIRTH_DATE_CUES}):? \K(?:{'|'.join(_DATE_FORMATS)})(?![0-9])",
    regex.IGNORECASE,
)


class BirthDate(NamedTuple):
    """A parsed date and the character spans of its year, month and day in the source text."""

    day: date
    places: list[tuple[int, int]]


def find_birth_dates(text: str, start: int, stop: int) -> Iterator[BirthDate]:
    """Yield valid dates in ``text[start:stop]`` that follow a birth date cue, ignoring others.

    Year-last dates are read month-first with slashes and day-first with dots or dashes. Month and
    day are swapped if the date would otherwise be invalid.
    """
    for match in _BIRTH_DATE_PATTERN.finditer(text, start, stop):
        for fields in (("year", "month", "day"), ("year", "day", "month")):
            if parsed_date := _parse_date(*match.group(*fields)):
                yield BirthDate(parsed_date, list(map(match.span, fields)))
                break


@cache
def days_of_decade(decade: int) -> tuple[str, ...]:
    """Return all ISO dates in a decade, as surrogate candidates that keep an age plausible."""
    start, end = (date(10 * d, 1, 1).toordinal() for d in (decade, decade + 1))
    return tuple(date.fromordinal(ordinal).isoformat() for ordinal in range(start, end))


def format_date_like(iso_date: str, month: str, day: str) -> list[str]:
    """Return the year, month and day of ``iso_date``, formatted like ``month`` and ``day``."""
    parsed = date.fromisoformat(iso_date)
    if month.isdigit():
        width = 2 if "0" in (month[0], day[0]) else min(len(month), len(day))
        return [str(parsed.year), f"{parsed.month:0{width}}", f"{parsed.day:0{width}}"]
    names = _MONTHS if month.lower() in _MONTHS else _SHORT_MONTHS
    return [
        str(parsed.year),
        names[parsed.month - 1],
        f"{parsed.day:0{2 if day[0] == '0' else 1}}",
    ]


def _parse_date(year: str, month: str, day: str) -> date | None:
    with suppress(ValueError):
        month_number = (
            int(month)
            if month.isdigit()
            else 1 + _SHORT_MONTHS.index(month[:3].lower())
        )
        return date(int(year), month_number, int(day))
    return None
