"""Generate surrogate values that preserve an entity's kind, format, script and gender.

Each surrogate is drawn from an RNG seeded with an HMAC of the entity, so it is deterministic across
tasks and runs, and cannot be linked to the entity without the key.
"""

import hmac
import string
import unicodedata
from ipaddress import IPv6Address
from random import Random

from wattyard.llm.entities import iban_remainder, luhn_remainder
from wattyard.llm.names import GENDERED_ENDINGS, HAN_CHARACTERS, SCRIPTS, SURNAME

# After this many collisions, assume the format's value space is exhausted and add a character.
ATTEMPTS_PER_LENGTH = 16

_COMPACT_KINDS = {"card", "iban", "mac", "phone", "ssn"}


def propose_surrogate(
    key: bytes, kind: str, value: str, name_type: str, attempt: int
) -> str:
    """Generate a candidate surrogate for ``value``. Each ``attempt`` draws a new candidate."""
    rng = _create_keyed_rng(key, kind, value, attempt)
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    extra_digits = "".join(rng.choices(string.digits, k=extra_length))
    match kind:
        case "name":
            return _generate_name(rng, value, name_type, attempt)
        case "email":
            local_part, domain = value.split("@")
            domain_name, tld = domain.rsplit(".", 1)
            # Seed by domain alone so that addresses on the same domain share a surrogate domain.
            domain_name = _randomize_characters(
                _create_keyed_rng(key, "site", domain), domain_name
            )
            return f"{_randomize_characters(rng, local_part)}{extra_digits}@{domain_name}.{tld}"
        case "card":
            body = value[0] + _randomize_characters(rng, value[1:-1]) + extra_digits
            return body + str((luhn_remainder(value) - luhn_remainder(body + "0")) % 10)
        case "iban":
            country = value[:2]
            account = _randomize_characters(rng, value[4:]) + extra_digits
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
            )
        case "ipv4":
            octet_ranges = (
                {1: (1, 10), 2: (10, 100), 3: (100, 224)} if not extra_length else {}
            )
            octets = (
                rng.randrange(*octet_ranges.get(len(octet), (256,)))
                for octet in value.split(".")
            )
            return ".".join(map(str, octets)) + extra_digits[1:]
        case "ipv6":
            # Preserve leading zeros so that any abbreviation of the address fits its surrogate.
            upper_bounds = (
                16 ** (4 if extra_length else len(group.lstrip("0")))
                for group in value.split(":")
            )
            return ":".join(
                f"{rng.randrange(bound // 16, bound):04x}" for bound in upper_bounds
            )
        case "mac" | "secret":
            return _generate_token(rng, value) + extra_digits
    return _randomize_characters(rng, value) + extra_digits


def match_format(mention: str, kind: str, surrogate: str) -> str:
    """Format ``surrogate`` with the separators and casing of the ``mention`` it replaces."""
    if kind in _COMPACT_KINDS:
        # Fill from the right to preserve a phone number's country code.
        remaining = list(surrogate if mention.islower() else surrogate.upper())
        formatted = []
        for character in reversed(mention):
            formatted.append(
                remaining.pop() if character.isalnum() and remaining else character
            )
        return "".join([*remaining, *reversed(formatted)])
    if kind == "secret":
        return surrogate
    if kind == "ipv4":
        octets = zip(mention.split("."), surrogate.split("."))
        return ".".join(
            new.zfill(len(old)) if old[0] == "0" else new for old, new in octets
        )
    if kind == "ipv6":
        surrogate = _match_ipv6_abbreviation(mention, surrogate)
    if mention.isupper():
        return surrogate.upper()
    return surrogate.capitalize() if mention[0].isupper() else surrogate


def _match_ipv6_abbreviation(mention: str, address: str) -> str:
    """Abbreviate a full IPv6 address like ``mention``, provided the omitted digits are zeros."""
    old_groups = mention.split(":")
    new_groups = address.split(":")
    if "" in old_groups:
        gap = old_groups.index("")
        del new_groups[gap : gap + len(new_groups) - len(old_groups)]
    shortened = ":".join(
        new[4 - len(old) :] for old, new in zip(old_groups, new_groups)
    )
    return shortened if IPv6Address(shortened) == IPv6Address(address) else address


def _create_keyed_rng(key: bytes, *parts: object) -> Random:
    return Random(hmac.digest(key, "\0".join(map(str, parts)).encode(), "sha256"))


def _script_name(character: str) -> str:
    return unicodedata.name(character, "UNNAMED").split()[0]


def _randomize_characters(rng: Random, text: str) -> str:
    """Replace each digit, vowel and consonant with a random one of the same class and script."""

    def replace(character: str) -> str:
        if not character.isalpha():
            return rng.choice(string.digits) if character.isdigit() else character
        script = SCRIPTS.get(_script_name(character), SCRIPTS["LATIN"])
        is_vowel = unicodedata.normalize("NFD", character)[0] in script.vowels
        return rng.choice(script.vowels if is_vowel else script.consonants)

    return "".join(map(replace, text))


def _generate_token(rng: Random, value: str) -> str:
    """Randomize the alphanumerics in ``value`` using the smallest matching standard alphabet."""
    used_characters = set(filter(str.isalnum, value))
    digits = string.digits
    letter_sets = ("", "abcdef", "ABCDEF", string.ascii_uppercase, string.ascii_letters)
    alphabet = next(
        digits + letters
        for letters in letter_sets
        if used_characters <= set(digits + letters)
    )
    return "".join(
        rng.choice(alphabet) if old in used_characters else old for old in value
    )


def _generate_name(rng: Random, value: str, name_type: str, attempt: int) -> str:
    """Try real given names first, then increasingly long synthetic names with a matching ending."""
    if _script_name(value[0]) == "CJK":
        return "".join(
            rng.choices(HAN_CHARACTERS[name_type], k=len(value) + attempt // 4)
        )
    script = SCRIPTS.get(_script_name(value[0]), SCRIPTS["LATIN"])
    if name_type != SURNAME and attempt < 2:
        return rng.choice(script.given_names[name_type].split())
    matched_endings = [
        ending
        for ending in GENDERED_ENDINGS
        if name_type == SURNAME and value.endswith(ending)
    ]
    letter_sets = [script.consonants, script.vowels] * (
        1 + (name_type == SURNAME) + attempt // 4
    )
    endings = matched_endings[:1] or script.endings[name_type].split()
    return "".join(map(rng.choice, [*letter_sets, script.consonants, endings]))
