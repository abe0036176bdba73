"""PII detection in text, and normalization of mentions that refer to the same entity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

# Common given names that are not also ordinary words, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amanda Anna Barbara Camille Carmen Charlotte Claire Claudia Elena
        Elizabeth Emily Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Katharina Laura
        Linda Lisa Lucía Margaret Maria María Marie Mary Monika Nancy Nathalie Olivia Patricia Priya
        Sabine Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Alejandro Andreas Andrew Anthony Antonio Carlos Charles Christopher
        Daniel David Diego François George Hans Jacques James Javier John José Joseph Juan Jürgen
        Kevin Klaus Luis Manuel Matthew Michael Miguel Mohammed Nicolas Paul Peter Philippe Pierre
        Richard Robert Stefan Steven Thomas William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}

# Honorifics that indicate the next word is a name.
FEMALE_TITLES = "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta госпожа κυρία".split()
MALE_TITLES = "Mr Herr Herrn Monsieur Señor Sr господин κύριος".split()
NEUTRAL_TITLES = "Dr Prof".split()

_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_TITLE_PATTERN = "|".join(FEMALE_TITLES + MALE_TITLES + NEUTRAL_TITLES)
_NAME_PATTERN = (
    r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}[\p{Ll}\p{M}]{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"
)
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET_PATTERN = r"\p{XDigit}{1,4}"
_HEXTET_SEQUENCE_PATTERN = rf"{_HEXTET_PATTERN}(?::{_HEXTET_PATTERN}){{0,5}}"
_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"

# Entities detectable by format alone. The first matching pattern determines the entity type.
ENTITY_PATTERNS = {
    "email": (
        r"[\p{L}\p{N}_][\p{L}\p{M}\p{N}._%+-]{0,255}+"
        r"@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
    ),
    "ipv4": rf"(?<!\d\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.\d)",
    "ipv6": rf"(?:{_HEXTET_PATTERN}:){{7}}{_HEXTET_PATTERN}|(?=[a-fA-F]{{0,3}}\d){_HEXTET_SEQUENCE_PATTERN}::{_HEXTET_SEQUENCE_PATTERN}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "card": r"(?<!\d\.)\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "iban": r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+[1-9]\d{0,2}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}"
        r"|0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{3,4} ?\d{3,4}"
    ),
}

# Secrets either have a vendor prefix or are assigned to a keyword such as "token".
SECRET_PREFIX_PATTERN = r"AKIA|gh[pousr]_|xox[abps]-|sk_live_|sk_test_|sk-"
_PREFIXED_SECRET_PATTERN = (
    rf"(?:{SECRET_PREFIX_PATTERN})(?=[\w-]{{0,64}}[\dA-Z])[\w-]{{16,}}+"
)
_ASSIGNED_SECRET_PATTERN = (
    r"""(?<=[:="'] ?)(?<=(?i:token|secret|password|passwd|[ _-]key|apikey)["']? ?[:=] ?["']?)"""
    r"(?=[\w+/-]{0,64}\d|\p{XDigit}{16})[\w+/-]{8,}+"
)

# Matches a given name, the word after one, or up to two words after a title. Group 1 captures the
# title when the match is the first of two words, which makes it a given name of the title's gender.
_NAME_IN_CONTEXT_PATTERN = (
    rf"(?=\p{{Lu}}[\p{{Ll}}'’])(?:(?:{_GIVEN_NAME_PATTERN})(?!-\p{{Lu}})"
    rf"|(?<=[\p{{Ll}}.] )(?:(?<=\b({_TITLE_PATTERN})\.? ){_NAME_PATTERN}(?= {_NAME_PATTERN})"
    rf"|(?<=\b(?:{_TITLE_PATTERN})\.? ){_NAME_PATTERN}"
    rf"|(?<=\p{{Ll}} |\p{{Lu}}\. )(?<=\b(?:{_GIVEN_NAME_PATTERN}) (?:\p{{Lu}}\. )?"
    rf"|\b(?:{_TITLE_PATTERN})\.? \p{{Lu}}\p{{Ll}}{{1,15}} ){_NAME_PATTERN}))"
)


def mention_pattern(text: Column | None = None) -> Column:
    """Build the regex that matches a PII mention.

    If `text` is given, the regex also matches standalone words detected as names elsewhere in that
    text, such as the second "Okafor" in "Dr. Okafor came. Okafor left."
    """
    alternatives = "|".join(
        [
            *ENTITY_PATTERNS.values(),
            _PREFIXED_SECRET_PATTERN,
            _ASSIGNED_SECRET_PATTERN,
            _NAME_IN_CONTEXT_PATTERN,
        ]
    )
    # Most words are lowercase and followed by a space, so reject those before trying any pattern.
    pattern_prefix = rf"{_WORD_START}(?!\p{{Ll}}*+[.,]?\s)(?:{alternatives}"
    base_pattern = lit(f"{pattern_prefix}){_WORD_END}")
    if text is None:
        return base_pattern
    mentions = array_distinct(regexp_extract_all(text, base_pattern, 0))
    names = F.filter(mentions, lambda mention: mention.rlike(f"^{_NAME_PATTERN}$"))
    return concat(concat_ws("|", lit(pattern_prefix), names), lit(f"){_WORD_END}"))


def classify_mention(mention: Column) -> Column:
    entity_type = when(mention.rlike(f"^{_NAME_PATTERN}$"), "name")
    for type_name, pattern in ENTITY_PATTERNS.items():
        entity_type = entity_type.when(mention.rlike(f"^(?:{pattern})$"), type_name)
    return entity_type.otherwise("secret")


def extract_type_prefix(entity_type: Column, mention: Column) -> Column:
    """Extract the non-identifying dialling or vendor prefix, which is preserved on replacement."""
    dialling_prefix = r"^(?:\+(?:\d{1,3}(?=\D)|[17]|\d\d))?\D*0?"
    return (
        when(entity_type == "phone", regexp_extract(mention, dialling_prefix, 0))
        .when(
            entity_type == "secret",
            regexp_extract(mention, f"^(?:{SECRET_PREFIX_PATTERN})", 0),
        )
        .otherwise("")
    )


def normalize_entity(entity_type: Column, value: Column) -> Column:
    """Return the canonical form of `value`, a mention with its type prefix already removed."""
    return (
        when(allows_separators(entity_type), regexp_replace(value, r"\P{Alnum}", ""))
        .when(entity_type.isin("email", "ipv6"), lower(value))
        .otherwise(value)
    )


def allows_separators(entity_type: Column) -> Column:
    """Return whether values of this type may be formatted with spaces or punctuation."""
    return entity_type.isin("phone", "card", "ssn", "iban")


def infer_gender(mention: Column, title: Column) -> Column:
    """Infer a given name's gender from `GIVEN_NAMES`, then from its title. Null if unknown."""
    female_names, male_names = (
        [
            name
            for (_, name_gender), names in GIVEN_NAMES.items()
            if name_gender == gender
            for name in names
        ]
        for gender in ("female", "male")
    )
    return (
        when(mention.rlike(f"^(?:{'|'.join(female_names)})$"), "female")
        .when(mention.rlike(f"^(?:{'|'.join(male_names)})$"), "male")
        .when(title.isin(FEMALE_TITLES), "female")
        .when(title.isin(MALE_TITLES), "male")
    )
