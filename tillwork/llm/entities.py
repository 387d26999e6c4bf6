"""PII entity types: detection patterns, normalization and surrogate generation.

A *mention* is a span of text. Its *value* is the normalized form shared by all mentions of one
entity, such as a phone number's digits without separators. Only built-in expressions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwork.llm.lexicon import GIVEN_NAMES, NAME_PARTICLES, HONORIFICS

GIVEN_NAME = "given_name"

_WORD_START = r"(?<![\p{LC}\d])"
_WORD_END = r"(?![\p{LC}\d])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_EMAIL = (
    r"[\p{LC}\d][\p{LC}\p{M}\d._%+-]{0,127}+@(?:[\p{LC}\d-]{1,63}+\.){1,8}\p{LC}{2,24}"
)
_IBAN = r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d[A-Z\d]{0,2})?" + _WORD_END
_IP = rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)"
# Global, unique local and link-local IPv6 addresses, in full or with "::" for groups of zeros.
_HEXTET = "[0-9a-f]{1,4}+"
_IPV6 = (
    rf"(?i:(?:[23][0-9a-f]{{3}}|f[cd][0-9a-f]{{2}}|fe80)(?!(?::+{_HEXTET}){{8}})"
    rf"(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})(?!:*\w|\.\d))"
)
_SSN = r"(?<!\d-)\d{3}-\d\d-\d{4}(?!-?\d)"
_CARD = r"(?<!\d\.)[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})(?!\d)"
_PHONE = (
    r"(?:(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
    r"|\+[1-9]\d{0,2}(?:[ -]?\(\d{1,4}\))?(?:[ -]?\d){7,12})(?!\d)"
)
_KNOWN_NAMES = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_GIVEN_NAME_PATTERN = f"(?:{_KNOWN_NAMES}){_WORD_END}"
_TITLE = rf"(?:{'|'.join(HONORIFICS)}){_WORD_END}\.?"
_FAMILY_NAME_PATTERN = (
    rf"(?!{_TITLE})(?:\p{{Lu}}['’])?\p{{Lu}}\p{{Ll}}\p{{LC}}*+(?:-\p{{Lu}}\p{{LC}}++)?"
)
# A family name following a title or another name, with optional leading initials and particle.
_NEXT_NAME_PATTERN = rf"(?: (?:\p{{Lu}}\.){{1,3}}){{0,3}}(?: (?:{'|'.join(NAME_PARTICLES)}))? {_FAMILY_NAME_PATTERN}"
# PII that is detectable without context. The lookaheads let most words skip most alternatives.
_STANDALONE_PII_PATTERN = (
    rf"{_EMAIL}|{_IPV6}|(?=[\d+(])(?:{_IP}|{_SSN}|{_CARD}|{_PHONE})"
    rf"|(?=\p{{Lu}})(?:{_IBAN}|{_GIVEN_NAME_PATTERN})"
)
_COUNTRY_CODE = r"^(?:\+\d{1,3}(?=\D)|\+[17]|\+\d\d|1(?=(?:\D*\d){10}$))"

# Per script: consonants, vowels, feminine family name suffixes, and suffixes for surrogate names.
_SCRIPTS = {
    "Latin": (
        "bdfghklmnprstv",
        "aeiou",
        "ova|eva|ska",
        ["nova"],
        ["son", "ner", "ton", "rez"],
    ),
    "Cyrillic": (
        "бвгдзклмнпрст",
        "аеиоу",
        "ова|ева|ина|ая",
        ["кина", "нова"],
        ["кин", "нов"],
    ),
    "Greek": ("βγδκλμνπρστ", "αεηιο", "ου|η", ["πούλου", "νίδου"], ["πουλος", "νίδης"]),
}
_ATTEMPTS_PER_SIZE = 4


@dataclass(frozen=True)
class KeyedRandom:
    """Keyed pseudorandom generator for one attempt at generating an entity's surrogate."""

    seed: Column
    attempt: int

    @property
    def growth(self) -> int:
        """How much to extend the original format after repeated collisions."""
        return self.attempt // _ATTEMPTS_PER_SIZE

    def roll(self, counter: Column, bound: Column | int) -> Column:
        return F.pmod(F.xxhash64(self.seed, counter), bound).cast("int")

    def pick(self, counter: Column, choices: Sequence[str]) -> Column:
        return F.get(
            F.split(F.lit(" ".join(choices)), " "), self.roll(counter, len(choices))
        )

    def scramble(self, text: Column) -> Column:
        """Randomize digits and letters, preserving the script and all other characters."""

        def replace_char(char: Column, position: Column) -> Column:
            replacement = F.when(char.rlike(r"\d"), self.pick(position, digits))
            for script, (consonants, vowels, *_) in _SCRIPTS.items():
                replacement = replacement.when(
                    F.contains(F.lit(vowels), char), self.pick(position, vowels)
                )
                replacement = replacement.when(
                    char.rlike(rf"\p{{Is{script}}}"), self.pick(position, consonants)
                )
            replacement = replacement.when(
                char.rlike(r"\p{L}"), self.pick(position, ascii_lowercase)
            )
            return replacement.otherwise(char)

        return F.array_join(F.transform(F.split(text, ""), replace_char), "")


@dataclass(frozen=True)
class EntityType:
    """A PII type. ``value`` is null for a mention that fails its checksum, which is left unchanged.

    ``invent`` generates a surrogate of the same type, and ``render`` formats it like the mention.
    """

    pattern: str
    value: Callable[[Column], Column]
    invent: Callable[[Column, KeyedRandom], Column] | None
    render: Callable[[Column, Column, Column], Column]


def may_contain_pii(text: Column) -> Column:
    """Return whether the text contains anything that looks like PII; false for null."""
    pattern = rf"{_WORD_START}(?:{_STANDALONE_PII_PATTERN}|(?=\p{{Lu}}){_TITLE}{_NEXT_NAME_PATTERN})"
    return F.coalesce(text.rlike(pattern), F.lit(False))


def extract_personal_names(text: Column) -> Column:
    """Extract the words of each name that starts with a title or a known given name.

    Each word is returned in its original case and in uppercase. Longer forms precede their prefixes.
    """
    full_name = rf"(?=\p{{Lu}}){_WORD_START}(?:{_TITLE}|{_GIVEN_NAME_PATTERN})(?:{_NEXT_NAME_PATTERN}){{1,2}}"
    phrases = F.array_join(F.regexp_extract_all(text, F.lit(full_name), 0), " ")
    words = F.regexp_extract_all(phrases, F.lit(rf"(?<!\S){_FAMILY_NAME_PATTERN}"), 0)
    variants = F.flatten(F.transform(words, lambda word: F.array(word, F.upper(word))))
    return F.sort_array(F.array_distinct(variants), asc=False)


def build_mention_pattern(names: Column) -> Column:
    """Build a regex for all mentions, including bare ``names`` from ``extract_personal_names``."""
    alternatives = F.array_join(F.array_append(names, "(?!)"), "|")
    prefix = rf"{_WORD_START}(?:{_STANDALONE_PII_PATTERN}|(?=\p{{Lu}})(?:"
    suffix = f"){_WORD_END})"
    return F.concat(F.lit(prefix), alternatives, F.lit(suffix))


def _extract_digits(mention: Column) -> Column:
    return F.regexp_replace(mention, r"\D", "")


def _luhn_remainder(number: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, digits, "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(number), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value) % 10


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.concat(F.substring(iban, 5, 34), F.substring(iban, 1, 4))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)


def _normalize_card(mention: Column) -> Column:
    return F.when(
        _luhn_remainder(_extract_digits(mention)) == 0, _extract_digits(mention)
    )


def _normalize_iban(mention: Column) -> Column:
    compact = F.lower(F.replace(mention, F.lit(" ")))
    return F.when(_iban_remainder(compact) == 1, compact)


def _normalize_phone(mention: Column) -> Column:
    return _extract_digits(F.regexp_replace(mention, _COUNTRY_CODE, ""))


def _normalize_ipv6(mention: Column) -> Column:
    """Expand the address to all eight groups, in lowercase and without leading zeros."""
    zero_groups = F.repeat(F.lit(":0"), 8 - F.regexp_count(mention, F.lit("[^:]+")))
    expanded = F.replace(
        F.lower(mention), F.lit("::"), F.concat(zero_groups, F.lit(":"))
    )
    return F.regexp_replace(expanded, r":0+(?=\w)", ":")


def _generate_number(value: Column, rng: KeyedRandom) -> Column:
    return rng.scramble(F.concat(value, F.lit("0" * rng.growth)))


def _generate_email(value: Column, rng: KeyedRandom) -> Column:
    padded = F.replace(value, F.lit("@"), F.lit("00" * rng.growth + "@"))
    tld = F.substring_index(value, ".", -1)
    return F.concat(rng.scramble(F.regexp_replace(padded, r"[^.]+$", "")), tld)


def _generate_card(value: Column, rng: KeyedRandom) -> Column:
    account = rng.scramble(F.substring(value, 2, F.length(value) - 2))
    payload = F.concat(F.substring(value, 1, 1), account)
    return F.concat(
        payload,
        F.pmod(-_luhn_remainder(F.concat(payload, F.lit("0"))), 10).cast("string"),
    )


def _generate_iban(value: Column, rng: KeyedRandom) -> Column:
    country = F.substring(value, 1, 2)
    account = rng.scramble(F.substring(value, 5, 34))
    check_digits = 98 - _iban_remainder(F.concat(country, F.lit("00"), account))
    return F.format_string("%s%02d%s", country, check_digits, account)


def _generate_ip(value: Column, rng: KeyedRandom) -> Column:
    def generate_octet(original: Column, position: Column) -> Column:
        if rng.growth:
            return rng.roll(position, 256).cast("string")
        width = F.length(original)
        min_value, range_size = (
            F.element_at(F.lit(n), width) for n in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + rng.roll(position, range_size)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), generate_octet), ".")


def _generate_ipv6(value: Column, rng: KeyedRandom) -> Column:
    """Generate an address, keeping the first (scope) group and, without ``growth``, zero groups."""

    def generate_group(original: Column, position: Column) -> Column:
        width = F.lit(4) if rng.growth else F.length(original)
        min_value = F.pow(16, width - 1).cast("int")
        replacement = F.lower(F.hex(min_value + rng.roll(position, 15 * min_value)))
        is_preserved = (
            position == 0 if rng.growth else (position == 0) | (original == "0")
        )
        return F.when(is_preserved, original).otherwise(replacement)

    return F.array_join(F.transform(F.split(value, ":"), generate_group), ":")


def _generate_family_name(value: Column, rng: KeyedRandom) -> Column:
    num_syllables = (
        F.greatest(F.lit(2), (F.length(value) / 2).cast("int") - 1) + rng.growth
    )

    def generate_for_script(script: str) -> Column:
        consonants, vowels, feminine_pattern, feminine_suffixes, default_suffixes = (
            _SCRIPTS[script]
        )
        stem = rng.scramble(F.repeat(F.lit(consonants[0] + vowels[0]), num_syllables))
        suffix = F.when(
            value.rlike(f"(?:{feminine_pattern})$"),
            rng.pick(F.lit(-1), feminine_suffixes),
        )
        return F.concat(stem, suffix.otherwise(rng.pick(F.lit(-1), default_suffixes)))

    candidates = (
        F.when(value.rlike(rf"^\p{{Is{name}}}"), generate_for_script(name))
        for name in _SCRIPTS
    )
    return F.coalesce(*candidates, generate_for_script("Latin"))


def _match_case(mention: Column, value: Column, surrogate: Column) -> Column:
    first_char = F.substring(mention, 1, 1)
    cased = F.when(mention == F.upper(mention), F.upper(surrogate))
    return cased.when(
        first_char != F.lower(first_char), _capitalize(surrogate)
    ).otherwise(surrogate)


def _capitalize(word: Column) -> Column:
    return F.overlay(word, F.upper(F.substring(word, 1, 1)), 1, 1)


def _match_format(mention: Column, value: Column, surrogate: Column) -> Column:
    """Replace the value with the surrogate, preserving separators and any leading country code."""
    # Each token is one letter or digit plus its preceding separators.
    tokens = F.regexp_extract_all(mention, F.lit(r"\W*\w"), 0)
    prefix_length = F.size(tokens) - F.length(value)

    def replace_token(token: Column, position: Column) -> Column:
        char = F.substring(surrogate, position - prefix_length + 1, 1)
        return F.when(position < prefix_length, token).otherwise(
            F.overlay(token, char, F.length(token))
        )

    overflow = F.substr(surrogate, F.length(value) + 1)
    return F.upper(
        F.concat(F.array_join(F.transform(tokens, replace_token), ""), overflow)
    )


def _match_ipv6_format(mention: Column, value: Column, surrogate: Column) -> Column:
    """Match the mention's zero padding and compression, unless the surrogate no longer fits."""
    mention_groups = F.split(mention, ":")
    surrogate_groups = F.split(surrogate, ":")

    def format_group(original: Column, position: Column) -> Column:
        offset = F.when(position < F.array_position(mention_groups, ""), 0).otherwise(
            8 - F.size(mention_groups)
        )
        return F.lpad(
            F.get(surrogate_groups, position + offset), F.length(original), "0"
        )

    is_same_length = F.length(surrogate) == F.length(value)
    address = F.when(
        is_same_length, F.array_join(F.transform(mention_groups, format_group), ":")
    ).otherwise(surrogate)
    return F.when(mention == F.lower(mention), address).otherwise(F.upper(address))


# Order matters: a mention gets the first type whose pattern fully matches it.
ENTITY_TYPES = {
    "email": EntityType(_EMAIL, F.lower, _generate_email, _match_case),
    "ip_address": EntityType(_IP, F.lower, _generate_ip, _match_case),
    "ipv6_address": EntityType(
        _IPV6, _normalize_ipv6, _generate_ipv6, _match_ipv6_format
    ),
    "social_security": EntityType(
        _SSN, _extract_digits, _generate_number, _match_format
    ),
    "card": EntityType(_CARD, _normalize_card, _generate_card, _match_format),
    "phone": EntityType(_PHONE, _normalize_phone, _generate_number, _match_format),
    "iban": EntityType(_IBAN, _normalize_iban, _generate_iban, _match_format),
    GIVEN_NAME: EntityType(
        f"{_KNOWN_NAMES}|{_KNOWN_NAMES.upper()}", F.lower, None, _match_case
    ),
    "family_name": EntityType(
        r"[\p{LC}\p{M}'’-]+", F.lower, _generate_family_name, _match_case
    ),
}
