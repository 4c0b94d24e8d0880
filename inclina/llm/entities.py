"""Detect personal data (PII) in text and describe the format that a replacement must preserve.

An entity is a sequence of *symbols*, each drawn from an *alphabet* of interchangeable values, such
as digits, Cyrillic vowels or female given names.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from operator import attrgetter
from typing import NamedTuple

import regex

from inclina.llm.birth_dates import find_birth_dates, days_of_decade

# Common given names, with one pool per script and gender.
GIVEN_NAMES = tuple(
    tuple(pool.split())
    for pool in (
        "Alice Anna Barbara Camille Carmen Claire Elizabeth Emily Emma Greta Hannah Heidi Isabel "
        "Jane Jennifer Jessica Julia Karen Laura Linda Lucia Margaret Maria Marie Mary Monika "
        "Olivia Patricia Sabine Sarah Sofia Sophie Susan Ursula",
        "Antonio Bob Carlos Charles Daniel David Diego Francisco George Hans Jacques James Javier "
        "John Jorge Joseph Juan Klaus Louis Lukas Matthew Michael Miguel Pablo Paul Peter Philippe "
        "Pierre Richard Robert Stefan Thomas William Wolfgang",
        "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
        "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος",
    )
)

# Honorifics that precede a name, in English, German, French, Spanish and Russian.
_TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra Г-н Г-жа"
# Self-introduction phrases in the same languages.
_INTRODUCTIONS = (
    "my name is|mein name ist|ich heiße|je m['’]appelle|me llamo|меня зовут"
)
# Name particles, which are not replaced.
_PARTICLES = "al|bin|da|de|del|den|der|di|du|la|le|van|von|zu"
# Words that often follow a name but are not part of it, even when capitalized in a headline.
_FUNCTION_WORDS = (
    "and|at|for|from|had|has|in|is|of|on|said|that|the|to|was|with|und|ist|et|est"
)
# Common Chinese surnames, and the honorifics that follow a name.
_HAN_SURNAMES = "王李张刘陈杨黄赵吴周徐孙朱胡郭林"
_HAN_TITLES = "先生|女士|小姐"
# Suffixes that mark gender in Slavic and Greek surnames and patronymics.
_GENDERED_ENDING = regex.compile(
    "(?<=..)(?:ova|eva|ov|ev|ska|ski|ова|ева|ина|ская|ский|ов|ев|ин|овна|евна|ович|евич|ου|ος|ης)$",
    regex.IGNORECASE,
)

# Street types in English, German, French and Spanish.
_STREETS = {
    "en": "Street|St|Road|Rd|Avenue|Ave|Boulevard|Blvd|Lane|Terrace",
    "de": r"straße|strasse|str\.|gasse|allee|platz",
    "fr": "rue|avenue|boulevard|chemin|impasse|quai",
    "es": "calle|avenida|paseo|plaza",
}

# Digits, then the vowels and consonants of the Latin, Cyrillic and Greek scripts.
_DIGITS = "0123456789"
_CHARACTER_CLASSES = (
    _DIGITS,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "çñćčłńřśšźżž",
    "аеёиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
_HEX_LETTERS = "abcdef"
_OCTETS = [
    tuple(map(str, range(*bounds))) for bounds in ((0, 10), (10, 100), (100, 256))
]

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX_GROUPS = r"[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})"
_SECRET_NAMES = "token|secret|passw(?:or)?d|(?:api|access|secret|private)[_-]?key"

# Each named group is the part of an entity that gets replaced. Earlier patterns take precedence.
_STRUCTURED_PII = regex.compile(
    "|".join(
        (
            r"(?<![\w.%+-])(?P<email>[\w.%+-]++@[\w-]+(?:\.[\w-]+)*)\.\p{L}{2,}",
            rf"""(?i:{_SECRET_NAMES})["']? ?[=:] ?["'](?P<secret>[^\s"']{{6,}}+)""",
            rf"(?i:{_SECRET_NAMES}) ?[=:] ?(?=[\w+/-]*\d)(?P<secret>[\w+/-]{{8,}}+)(?![\w.]*@)",
            r"\b(?:AKIA|ASIA)(?P<secret>[0-9A-Z]{16})\b",
            r"\b(?i:gh[pousr]_|sk-|xox[abp]-)(?P<secret>[\w-]{20,})",
            r"\b[A-Z]{2}[0-9]{2}(?P<iban>(?: ?[0-9A-Z]{4})(?: ?[0-9]{4}){2,6}(?: ?[0-9]{1,3})?)\b",
            rf"(?<![0-9]\.?)(?a:(?P<ipv4>{_OCTET}(?:\.{_OCTET}){{3}}))(?!\.?[0-9])",
            rf"(?<![\w:])(?P<ipv6>{_HEX_GROUPS}{{7}}|(?=\w{{4}}:){_HEX_GROUPS}{{0,5}}::"
            rf"{_HEX_GROUPS}{{0,5}})(?![\w:])",
            r"(?<![\w-])(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
            r"\+[0-9]{1,3}[ .-]?(?P<phone>\(?[0-9](?:[ .()-]{0,2}[0-9]){6,11})(?![0-9]|\.[0-9])",
            r"(?<!\w)(?P<phone>(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})(?![0-9])",
            r"(?<![0-9][.,]?)[0-9](?P<card>[0-9]{11,17}|[0-9]{3}(?:[ -][0-9]{4}){2}[ -][0-9]{3}"
            r"|[0-9]{3}[ -][0-9]{6}[ -][0-9]{4})[0-9](?![0-9])",
            rf"(?P<han_name>[{_HAN_SURNAMES}]\p{{Han}}{{0,2}}?)(?:{_HAN_TITLES})",
        )
    )
)
_CAPITALIZED = r"(?:\p{Lu}['’])?(?:\p{Lu}\p{Ll}++)++\b"
_ALL_CAPITALS = r"(?:\p{Lu}['’])?\p{Lu}{2,}\b"
_NAME_WORD = regex.compile(rf"\b(?:{_CAPITALIZED}|{_ALL_CAPITALS})")

_HOUSE_NUMBER = r"(?P<address>[1-9][0-9]{0,4})[a-zA-Z]?\b"
_STREET_WORD = rf"(?P<address>{_CAPITALIZED})"
_STREET_NAME = (
    rf"(?:(?:{_PARTICLES}|des) ){{0,2}}{_STREET_WORD}(?:[ -]{_STREET_WORD}){{0,2}}"
)
_ADDRESS = regex.compile(
    rf"\b(?:{_HOUSE_NUMBER} {_STREET_NAME} (?:{_STREETS['en']})\b"
    rf"|(?P<address>\p{{Lu}}\p{{Ll}}{{2,30}})(?:{_STREETS['de']}) {_HOUSE_NUMBER}"
    rf"|{_HOUSE_NUMBER},? (?i:{_STREETS['fr']}) {_STREET_NAME}"
    rf"|(?i:{_STREETS['es']}) {_STREET_NAME},? {_HOUSE_NUMBER})"
)

# Entities never span lines, and all but person names match _PII_HINT, so most lines can be skipped.
_LINE = regex.compile(".+")
_PII_HINT = regex.compile(f"[0-9@:=_-]|AKIA|ASIA|{_HAN_TITLES}")


class Entity(NamedTuple):
    """The normalized value shared by all its mentions, regardless of case and punctuation."""

    kind: str
    alphabets: tuple[Sequence[str], ...]
    symbols: tuple[str, ...]


class Mention(NamedTuple):
    """A text span, its entity, and the span of each of the entity's symbols."""

    start: int
    end: int
    entity: Entity
    places: Sequence[tuple[int, int]]


class PiiDetector:
    """Detects addresses, numbers and secrets by pattern, and birth dates and names by context.

    A person's name is signalled by a title, an introduction phrase or a known given name. It may
    continue with initials, particles and up to two more words, or one if written in all caps.
    """

    def __init__(self, given_names: Sequence[Sequence[str]] = GIVEN_NAMES):
        pools = [tuple(name.lower() for name in pool) for pool in given_names]
        self._pool_of = {name: pool for pool in pools for name in pool}
        if len(self._pool_of) < sum(map(len, pools)) or min(map(len, pools)) < 2:
            raise ValueError("Each pool needs two or more names that no other pool has")
        names = "|".join(regex.escape(name) for pool in given_names for name in pool)
        titles = f"(?:{'|'.join(_TITLES.split())})"
        prefix = rf"(?:{titles}\.? ){{1,4}}|(?<=\b(?i:{_INTRODUCTIONS}) )"
        capitalized = _build_full_name_pattern(prefix, names, _CAPITALIZED, 2)
        all_caps = _build_full_name_pattern(
            rf"{titles.upper()}\. ", names.upper(), _ALL_CAPITALS, 1
        )
        self._person = regex.compile(rf"(?=\p{{Lu}})\b(?:{capitalized}|{all_caps})")
        # An RE2 prefilter that matches every text with a mention and quickly rules out most texts.
        self.cue = (
            f"[0-9@]|[A-Fa-f]::?[A-Fa-f]|(?i:{_SECRET_NAMES}|gh[pousr]_|sk-|xox[abp]-)|AKIA|ASIA"
            rf"|{_HAN_TITLES}|(?:{titles}\.?|{titles.upper()}\.|(?i:{_INTRODUCTIONS})) "
            f"|(?:{names}|{names.upper()})[ -]"
        )

    def mentions(self, text: str) -> list[Mention]:
        """Return all mentions in text order. If two overlap, keep the one that starts first."""
        line_spans = [
            line.span() for line in _LINE.finditer(text) if _PII_HINT.search(line[0])
        ]
        candidates = (
            find(text, *span)
            for span in line_spans
            for find in (
                _find_structured_mentions,
                _find_address_mentions,
                _find_birth_date_mentions,
            )
        )
        accepted, end = [], 0
        for mention in sorted(
            chain(*candidates, self._people(text)), key=attrgetter("start")
        ):
            if mention.start >= end and mention.places:
                accepted.append(mention)
                end = mention.end
        return accepted

    def _people(self, text: str) -> Iterator[Mention]:
        """Yield a mention for every occurrence of any part of a full or titled name in the text."""
        name_parts = {
            part.lower()
            for name in self._person.finditer(text)
            for part in name.captures("part")
        }
        for word in _NAME_WORD.finditer(text) if name_parts else ():
            if (name := word[0].lower()) not in name_parts:
                continue
            if name in self._pool_of:
                entity = Entity("given_name", (self._pool_of[name],), (name,))
                yield Mention(*word.span(), entity, [word.span()])
            else:
                stem_length = len(_GENDERED_ENDING.sub("", word[0]))
                spans = _characters(word.start(), word.start() + stem_length)
                yield _build_mention(
                    "surname", word, spans, map(_get_character_class, word[0])
                )


def _build_full_name_pattern(
    prefix: str, given_names: str, word: str, max_words: int
) -> str:
    """Build a regex that captures each word of a name as ``part``, splitting hyphenated words."""
    excluded = "|".join([_FUNCTION_WORDS, *_TITLES.split()])
    part = rf"(?!(?i:{excluded})\b)(?P<part>{word})(?:-(?P<part>{word}))*"
    segment = rf"(?:\p{{Lu}}\. ?){{0,3}}(?:(?i:{_PARTICLES}) ){{0,2}}{part}"
    given_name = f"(?:(?P<part>{given_names})[ -])"
    name_start = f"(?:(?:{prefix}){given_name}{{0,3}}|{given_name}{{1,3}})"
    return f"{name_start}{segment}(?: {segment}){{0,{max_words - 1}}}"


def _find_structured_mentions(text: str, begin: int, stop: int) -> Iterator[Mention]:
    for match in _STRUCTURED_PII.finditer(text, begin, stop):
        kind = match.lastgroup
        value, spans = match[kind], _characters(*match.span(kind))
        if kind == "ipv4":
            spans = [
                octet.span()
                for octet in regex.finditer("[0-9]+", text, 0, *match.span(kind))
            ]
            alphabets = [_OCTETS[end - start - 1] for start, end in spans]
        elif kind in ("secret", "ipv6") and regex.fullmatch("[0-9A-Fa-f:]+", value):
            alphabets = [
                _HEX_LETTERS if char.isalpha() else _get_character_class(char)
                for char in value
            ]
        elif kind == "han_name":
            alphabets = [_HAN_SURNAMES, *map(_get_character_class, value[1:])]
        else:
            alphabets = map(_get_character_class, value)
        yield _build_mention(kind, match, spans, alphabets)


def _find_address_mentions(text: str, begin: int, stop: int) -> Iterator[Mention]:
    """Find house numbers and street names. Replacements keep the street type and avoid a leading 0."""
    for match in _ADDRESS.finditer(text, begin, stop):
        spans = [
            char_span
            for span in match.spans("address")
            for char_span in _characters(*span)
        ]
        alphabets = (
            _get_character_class(text[start]).removeprefix(
                "0" if start in match.starts("address") else ""
            )
            for start, _ in spans
        )
        yield _build_mention("address", match, spans, alphabets)


def _find_birth_date_mentions(text: str, begin: int, stop: int) -> Iterator[Mention]:
    """Find birth dates. Each is one symbol, so it maps to the same valid date in every format."""
    for birth_date, spans in find_birth_dates(text, begin, stop):
        entity = Entity(
            "birth_date",
            (days_of_decade(birth_date.year // 10),),
            (birth_date.isoformat(),),
        )
        yield Mention(min(spans)[0], max(spans)[1], entity, spans)


def _characters(start: int, end: int) -> Iterator[tuple[int, int]]:
    return zip(range(start, end), range(start + 1, end + 1))


def _build_mention(
    kind: str,
    match: regex.Match,
    spans: Iterable[tuple[int, int]],
    alphabets: Iterable[Sequence[str]],
) -> Mention:
    """Build a mention. Spans without an alphabet are punctuation and are not replaced."""
    replaceable = [
        (span, alphabet) for span, alphabet in zip(spans, alphabets) if alphabet
    ]
    spans, alphabets = zip(*replaceable) if replaceable else ((), ())
    symbols = tuple(match.string[start:end].lower() for start, end in spans)
    return Mention(*match.span(), Entity(kind, alphabets, symbols), spans)


def _get_character_class(character: str) -> str:
    """Return a predefined class or, for other scripts, nearby code points of the same type."""
    lower = character.lower()
    if len(lower) != 1 or not lower.isalnum():
        return ""
    for alphabet in _CHARACTER_CLASSES:
        if lower in alphabet:
            return alphabet

    def get_properties(char: str) -> tuple:
        return (
            unicodedata.category(char),
            unicodedata.name(char, "")[:4],
            len(char.upper()),
        )

    block = map(chr, range(ord(lower) & ~63, (ord(lower) | 63) + 1))
    return "".join(
        char for char in block if get_properties(char) == get_properties(lower)
    )
