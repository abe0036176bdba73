"""Column expressions that generate type- and format-preserving surrogates for PII entities."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    conv,
    initcap,
    left,
    lit,
    lower,
    lpad,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    repeat,
    reverse,
    sha2,
    split,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from starlens.llm.key_ranges import array_literal
from starlens.llm.pii_entities import GIVEN_NAMES, allows_separators


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


DIGITS = _char_range("0", "9")
HEX_DIGITS = DIGITS + _char_range("a", "f")

# Replacement alphabet for each regex character class. The first matching class is used.
ALPHABETS = {
    r"\d": DIGITS,
    "[aeiou]": "aeiou",
    r"\p{IsCyrillic}": _char_range("а", "щ"),
    r"\p{IsGreek}": _char_range("α", "ρ"),
    r"\p{IsArabic}": _char_range("ت", "غ"),
    r"\p{IsHebrew}": _char_range("א", "ת"),
    r"\p{IsDevanagari}": _char_range("क", "न"),
    r"\p{IsHiragana}": _char_range("か", "も"),
    r"\p{IsKatakana}": _char_range("カ", "モ"),
    r"\p{IsHangul}": _char_range("가", "갿"),
    r"\p{IsHan}": _char_range("一", "丿"),
    r"\p{Lu}": _char_range("A", "Z"),
    r"\p{L}": "bcdfghjklmnpqrstvwxyz",
}

# Synthetic names are consonant-vowel syllables plus a suffix for the name type (given or family).
SYLLABLE_LETTERS = {
    "Latin": ("bdfgklmnprstv", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδκλμνπρστ", "αειο"),
}
NAME_ENDINGS = {
    "Latin": {"female": "na lia ra", "male": "ro nus mon", "family": "son ner ley man"},
    "Cyrillic": {
        "female": "на лия",
        "male": "мир слав",
        "family": "нов рев",
        "her family": "нова",
    },
    "Greek": {
        "female": "νία ρίνη",
        "male": "νός ρής",
        "family": "λάκης",
        "her family": "λάκη",
    },
}
FEMININE_FAMILY_NAME_PATTERN = r"(?:[оеё]ва|ина|ая|[\p{IsGreek}&&[^ς]])$"


def hmac_sha256(key: str, message: Column) -> Column:
    """Compute the HMAC-SHA-256 of `message` as a hex string."""
    key_bytes = key.encode()
    padded_key = (
        hashlib.sha256(key_bytes).digest() if len(key_bytes) > 64 else key_bytes
    ).ljust(64, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, inner_hash), 256)


def generate_candidate(
    entity_type: Column, entity: Column, gender: Column, seed: Column, extra_length: int
) -> Column:
    """Generate a surrogate from the secret `seed`, adding `extra_length` characters or syllables."""
    sampler = _SeededSampler(seed)
    length = F.length(entity) + extra_length
    padding = sampler.digits(lit(extra_length))
    address, tld = (regexp_extract(entity, r"^(.*)(\..*)$", group) for group in (1, 2))
    card_payload = concat(substring(entity, 1, 1), sampler.digits(length - 2))
    candidates = {
        "name": sampler.name(entity, gender, extra_length),
        "email": concat(padding, sampler.like(address, ALPHABETS), tld),
        "phone": concat(
            sampler.letter(_char_range("2", "9"), "lead"), sampler.digits(length - 1)
        ),
        "ssn": concat(sampler.letter("1234578", "lead"), sampler.digits(length - 1)),
        "card": _let(
            card_payload, lambda digits: concat(digits, _luhn_check_digit(digits))
        ),
        "iban": _let(
            concat(sampler.like(substr(entity, lit(5)), ALPHABETS), padding),
            lambda account: _build_iban(substring(entity, 1, 2), account),
        ),
        "ipv4": (
            sampler.ipv4(entity, any_width=extra_length > 0)
            if extra_length < 2
            else sampler.ipv6()
        ),
        "ipv6": (
            sampler.like(entity, {"[0-9a-f]": HEX_DIGITS})
            if extra_length == 0
            else sampler.ipv6()
        ),
    }
    hex_secret = when(
        entity.rlike("^[0-9a-f]+$"),
        sampler.like(entity, {r"\d": DIGITS, ".": "abcdef"}),
    )
    secret = concat(hex_secret.otherwise(sampler.like(entity, ALPHABETS)), padding)
    return coalesce(
        *(
            when(entity_type == type_name, candidate)
            for type_name, candidate in candidates.items()
        ),
        secret,
    )


def apply_original_format(
    entity_type: Column, original: Column, surrogate: Column
) -> Column:
    """Apply the separators and letter case of the original mention to a surrogate."""

    def substitute_char(character: Column, index: Column) -> Column:
        position = regexp_count(left(original, index + 1), lit(r"\p{Alnum}"))
        replacement = when(
            character.rlike(r"\p{Alnum}"), substr(surrogate, position, lit(1))
        )
        return replacement.otherwise(character)

    extra_chars = substr(surrogate, regexp_count(original, lit(r"\p{Alnum}")) + 1)
    return (
        when(
            allows_separators(entity_type),
            concat(_map_characters(original, substitute_char), extra_chars),
        )
        .when(
            ~entity_type.isin("email", "ipv6") | (original == lower(original)),
            surrogate,
        )
        .when(original == upper(original), upper(surrogate))
        .otherwise(initcap(surrogate))
    )


class _SeededSampler:
    """Deterministic pseudorandom sampler that hashes a seed with a per-draw salt."""

    def __init__(self, seed: Column):
        self._seed = seed

    def below(self, limit: Column | int, *salt) -> Column:
        return pmod(xxhash64(self._seed, *map(lit, salt)), lit(limit)).cast("int")

    def letter(self, alphabet: str, *salt) -> Column:
        return substr(lit(alphabet), self.below(len(alphabet), *salt) + 1, lit(1))

    def word(self, words: Sequence[str], *salt) -> Column:
        return array_literal(words, "string")[self.below(len(words), *salt)]

    def digits(self, count: Column) -> Column:
        return _map_characters(
            repeat(lit("0"), count), lambda _, i: self.letter(DIGITS, i, 0)
        )

    def like(self, value: Column, alphabets: dict[str, str]) -> Column:
        def replace_char(character: Column, index: Column) -> Column:
            cases = [
                when(character.rlike(char_class), self.letter(alphabet, index))
                for char_class, alphabet in alphabets.items()
            ]
            return coalesce(*cases, character)

        return _map_characters(value, replace_char)

    def ipv4(self, address: Column, any_width: bool) -> Column:
        def replace_octet(octet: Column, index: Column) -> Column:
            if any_width:
                return 1 + self.below(254, index)
            width_index = F.length(octet) - 1
            return lit([1, 10, 100])[width_index] + self.below(
                lit([9, 90, 155])[width_index], index
            )

        octets = transform(split(address, r"\."), replace_octet)
        return array_join(octets.cast("array<string>"), ".")

    def ipv6(self) -> Column:
        return concat(lit("2001:db8"), self.like(lit(":0000" * 6), {"0": HEX_DIGITS}))

    def name(self, name: Column, gender: Column, extra_syllables: int) -> Column:
        """Generate a name in the same script: a given name if gender is known, else a family name."""
        family_name_type = when(
            name.rlike(FEMININE_FAMILY_NAME_PATTERN), "her family"
        ).otherwise("family")
        name_type = coalesce(gender, family_name_type)
        cases = []
        for script in ("Cyrillic", "Greek", "Latin"):
            matches_script = (
                lit(True) if script == "Latin" else name.rlike(rf"\p{{Is{script}}}")
            )
            alphabets = SYLLABLE_LETTERS[script] * (2 + extra_syllables)
            stem = concat(
                *(self.letter(alphabet, i) for i, alphabet in enumerate(alphabets))
            )
            for ending_type, endings in NAME_ENDINGS[script].items():
                candidate = initcap(concat(stem, self.word(endings.split(), "ending")))
                if given_names := GIVEN_NAMES.get((script, ending_type)):
                    candidate = when(
                        self.below(4, "made") > 0, self.word(given_names)
                    ).otherwise(candidate)
                cases.append(
                    when(matches_script & (name_type == ending_type), candidate)
                )
        return coalesce(*cases)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it repeatedly."""
    return transform(array(value), body)[0]


def _map_characters(value: Column, func: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(_split_characters(value), func), "")


def _split_characters(value: Column) -> Column:
    return regexp_extract_all(value, lit("."), 0)


def _luhn_check_digit(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        doubled = translate(digit, DIGITS, "0246813579")
        return when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    weighted_digits = transform(_split_characters(reverse(digits)), apply_weight)
    return pmod(
        -aggregate(weighted_digits, lit(0), lambda acc, x: acc + x), lit(10)
    ).cast("string")


def _build_iban(country: Column, account: Column) -> Column:
    def update_mod97(acc: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (acc * when(value < 10, 10).otherwise(100) + value) % 97

    remainder = aggregate(
        _split_characters(concat(account, country, lit("00"))), lit(0), update_mod97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)
