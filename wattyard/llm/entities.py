"""Detect personally identifiable information (PII) and credentials in text.

Mentions of an entity share one normalised ``value`` regardless of spacing or case. Names are
matched word by word, so "Mary Smith", "Mrs Smith" and a later "Smith" resolve to the same person.
A name is detected only if it has a title, an introductory phrase or a known given name.
"""

import ipaddress
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import regex

from wattyard.llm.names import (
    FUNCTION_WORDS,
    GREETINGS,
    HAN_CHARACTERS,
    HAN_TITLES,
    INTRODUCTIONS,
    PARTICLES,
    SURNAME,
    TITLES,
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_LETTER = r"\p{Latin}\p{Cyrillic}\p{Greek}"
_ASSIGNMENT = r"""["']?[ ]?[=:][ ]?["']?"""
_URL_USER = r"://[^\s:/@]{0,64}:"
_PASSWORD = r"[A-Za-z0-9_+/!#$%&*?@^~=-]"
_DOTTED_PARTS = r"(?:\.[A-Za-z0-9_-]{8,})*"
_PHONE_LABEL = r"\b(?i:call|fax|mobile|phone|tel|telefon|telephone)\.?:?[ ]"

# Well-known prefixes of access keys and web tokens. They are always excluded from the match.
_TOKEN_PREFIX = (
    r"\b(?:AKIA|gh[oprsu]_|sk-|xox[abp]-|eyJ)(?=[A-Za-z0-9][A-Za-z0-9_-]{15})"
)

# Entity kind -> (cheap prefilter that every match satisfies, full pattern), in precedence order.
PATTERNS = {
    "secret": (
        r"[=:]|AKIA|gh._|sk-|xox.-|eyJ|Bearer|KEY-",
        rf"""{_TOKEN_PREFIX}\K[A-Za-z0-9_-]+{_DOTTED_PARTS}
            | (?:(?i:token|secret|(?:api|access|secret)[_-]?key){_ASSIGNMENT}|Bearer[ ](?=\S{{20}}))
                \K(?!{_TOKEN_PREFIX}|[a-z]+\b)[A-Za-z0-9_+/-]{{8,}}{_DOTTED_PARTS}
            | (?i:password|passwd){_ASSIGNMENT}
                \K(?!{_TOKEN_PREFIX}|[a-z]+[!?]?(?!{_PASSWORD})){_PASSWORD}{{8,}}
            | {_URL_USER}\K(?!{_TOKEN_PREFIX})[[!-~]--[/@]]{{1,128}}(?=@)
            | PRIVATE[ ]KEY-----\r?\n\K[A-Za-z0-9+/=]{{16,}}(?:\r?\n[A-Za-z0-9+/=]+(?=[\r\n]))*""",
    ),
    "email": (
        "@",
        rf"""(?<![{_LETTER}\d_]|{_URL_USER})[{_LETTER}\d_][{_LETTER}\d_.+-]{{0,63}}
            @(?:[{_LETTER}\d-]{{1,63}}\.){{1,8}}[{_LETTER}]{{2,24}}""",
    ),
    "iban": (
        r"[A-Z]\d\d",
        r"\b[A-Z]{2}\d\d(?:[ ]?[A-Z\d]{4}){3,7}(?:[ ]?[A-Z\d]{1,3})?\b",
    ),
    "card": (
        r"\d{4}",
        r"(?<![\d+]|\d[.-])(?:\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5}))(?!\d)",
    ),
    "ssn": (r"\d-", r"(?<![\d-])\d{3}-\d\d-\d{4}(?!-?\d)"),
    "ipv4": (r"\d\.\d", rf"(?<!\d\.?){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"),
    "ipv6": (
        ":",
        r"(?i)(?<![\w:])[0-9a-f]{4}(?::[0-9a-f]{0,4}){1,6}:[0-9a-f]{1,4}(?![\w:])",
    ),
    "mac": (
        r"[:-]..[:-]",
        r"(?i)(?<![\w:-])[0-9a-f]{2}([:-])(?:[0-9a-f]{2}\1){4}[0-9a-f]{2}(?![:-]?\w)",
    ),
    "phone": (
        r"\d\d",
        rf"""(?<!\d)(?:
              (?:\+?1[ .-]?)?(?:\(\d{{3}}\)[ ]?|\d{{3}}[.-])\d{{3}}[ .-]\d{{4}}
            | \+\d(?:[ .-]?\(?\d\)?){{6,13}}[ .-]?\d
            | 1[3-9]\d{{9}}
            | \d(?<={_PHONE_LABEL}\d)(?:[ /]?\d){{8,11}}
        )(?!\d)""",
    ),
}

# Number of trailing digits that identify a phone number, ignoring country code and trunk prefix.
PHONE_DIGITS = 9

# Maximum words in a name, counted from its last confirmed start. Hyphenated parts count as one.
MAX_NAME_WORDS = 3

_PREFILTER_PATTERN = regex.compile(r"[0-9@=:_-]")
_PREFILTER_WORDS = ("AKIA", "eyJ", "Bearer")
_RULES = {
    kind: [
        regex.compile(part.replace(r"\d", "[0-9]"), regex.VERBOSE | regex.V1)
        for part in parts
    ]
    for kind, parts in PATTERNS.items()
}
_CAPITALISED = regex.compile(r"\p{Lu}(?<!\p{L}.)\p{L}+")
_INTRODUCTION = regex.compile(r"(?i)\b\L<phrases> ", phrases=INTRODUCTIONS)
# Text allowed between the capitalised words of a name: initials, particles, and O' or d'.
_NAME_SEPARATOR = regex.compile(
    r" (?:\p{Lu}\. ?){0,3}(?:\L<particles> ){0,2}(?:[ODd]['’])?", particles=PARTICLES
)
_NAME_STOPWORDS = FUNCTION_WORDS | TITLES.keys()
_HAN_NAME = regex.compile(
    rf"([{HAN_CHARACTERS[SURNAME]}])(\p{{Han}}{{0,2}}?)({'|'.join(HAN_TITLES)})"
)


class Mention(NamedTuple):
    """The character span of an entity. For names, ``sort`` is the type: female, male or surname."""

    start: int
    end: int
    kind: str
    value: str
    sort: str = ""


def find_mentions(text: str, given_names: Mapping[str, str]) -> list[Mention]:
    """Return mentions in text order, resolving overlaps by earliest start, then longest span."""
    candidates = [
        *_find_identifiers(text),
        *_find_capitalised_names(text, given_names),
        *_find_han_names(text),
    ]
    mentions, last_end = [], 0
    for mention in sorted(
        candidates, key=lambda mention: (mention.start, -mention.end)
    ):
        if mention.start >= last_end:
            mentions.append(mention)
            last_end = mention.end
    return mentions


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_identifiers(text: str) -> Iterator[Mention]:
    if not (
        _PREFILTER_PATTERN.search(text)
        or any(word in text for word in _PREFILTER_WORDS)
    ):
        return
    for kind, (prefilter, pattern) in _RULES.items():
        for match in pattern.finditer(text) if prefilter.search(text) else ():
            if value := _value(kind, match[0]):
                yield Mention(*match.span(), kind, value)


def _value(kind: str, raw: str) -> str | None:
    """Normalise a match to its canonical form, or return ``None`` if it fails validation."""
    normalised = "".join(filter(str.isalnum, raw)).lower()
    match kind:
        case "secret":
            return raw if normalised else None
        case "iban":
            return normalised if iban_remainder(normalised) == 1 else None
        case "card":
            # Accept 16 digits even if the Luhn check fails: a mistyped number is still sensitive.
            return (
                normalised
                if len(normalised) == 16 or luhn_remainder(normalised) == 0
                else None
            )
        case "ssn" | "phone":
            return normalised[-PHONE_DIGITS:]
        case "mac":
            return normalised
        case "ipv4":
            return ".".join(str(int(octet)) for octet in raw.split("."))
        case "ipv6":
            try:
                return ipaddress.IPv6Address(raw).exploded
            except ValueError:
                return None
    return raw.lower()


def _find_capitalised_names(
    text: str, given_names: Mapping[str, str]
) -> Iterator[Mention]:
    """Yield every capitalised occurrence of a word that is part of a name anywhere in the text."""
    name_types = _find_name_parts(text, given_names)
    for word in _CAPITALISED.finditer(text) if name_types else ():
        if (value := word[0].lower()) in name_types:
            yield Mention(*word.span(), "name", value, name_types[value])


def _find_name_parts(text: str, given_names: Mapping[str, str]) -> dict[str, str]:
    """Map each lowercased word of the names in the text to its name type."""
    words = [word.lower() for word in _CAPITALISED.findall(text)]
    intro_ends = _offsets_after_introductions(text)
    if not intro_ends and all(
        lexicon.keys().isdisjoint(words) for lexicon in (TITLES, given_names)
    ):
        return {}
    matches = list(_CAPITALISED.finditer(text))
    # The empty sentinel is the gap after the last word and, at index -1, before the first.
    gaps = [
        text[match.end() : next_match.start()]
        for match, next_match in pairwise(matches)
    ] + [""]
    name_types, words_left = {}, 0
    for i, word in enumerate(words):
        prev_word, gap = words[i - 1], gaps[i - 1]
        has_next_part = (
            _NAME_SEPARATOR.fullmatch(gaps[i]) and words[i + 1] not in _NAME_STOPWORDS
        )
        has_title = prev_word in TITLES and _NAME_SEPARATOR.fullmatch(
            gap.removeprefix(".")
        )
        is_given_name = word in given_names and (
            has_next_part or (prev_word in GREETINGS and gap == " ")
        )
        if word in _NAME_STOPWORDS:
            words_left = 0
        elif has_title or is_given_name or matches[i].start() in intro_ends:
            words_left = MAX_NAME_WORDS
        elif gap != "-":
            words_left = words_left - 1 if _NAME_SEPARATOR.fullmatch(gap) else 0
        if words_left > 0:
            type_from_title = TITLES[prev_word] if has_title and has_next_part else None
            name_types.setdefault(
                word, given_names.get(word) or type_from_title or SURNAME
            )
    return name_types


def _offsets_after_introductions(text: str) -> set[int]:
    """Return the start offsets of words that follow an introductory phrase."""
    lowered = text.lower()
    if not any(phrase in lowered for phrase in INTRODUCTIONS):
        return set()
    return {match.end() for match in _INTRODUCTION.finditer(text)}


def _find_han_names(text: str) -> Iterator[Mention]:
    """Yield Han-script names followed by a title, and all other occurrences of those full names."""
    if not any(title in text for title in HAN_TITLES):
        return
    full_names = {}
    for match in _HAN_NAME.finditer(text):
        yield Mention(*match.span(1), "name", match[1], SURNAME)
        if match[2]:
            full_names[match[1] + match[2]] = HAN_TITLES[match[3]]
    for match in (
        regex.finditer(r"\L<names>", text, names=full_names) if full_names else ()
    ):
        (start, end), name = match.span(), match[0]
        yield Mention(start, start + 1, "name", name[0], SURNAME)
        yield Mention(start + 1, end, "name", name[1:], full_names[name])
