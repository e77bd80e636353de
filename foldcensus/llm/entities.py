"""Detect personally identifiable information (PII) in text with regular expressions.

A *mention* is one occurrence of an entity. It consists of a preserved prefix (``lead``, e.g. a
label or country code), a ``body`` to be replaced, and a preserved suffix (``tail``, e.g. a
top-level domain or gendered surname ending). Mentions refer to the same entity if they have the
same kind and *identity*, which is the body with case and formatting normalised.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    format_string,
    inline,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    reverse,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

# Common given names that are not also ordinary words, by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Catherine Claudia Elizabeth Emily Emma Gabriele Isabel "
        "Jane Jennifer Jessica Julia Laura Linda Lucía Margaret Maria María Marie Mary Monika "
        "Nathalie Olivia Patricia Sabine Sarah Sophie Susan Ursula"
    ).split(),
    ("Latin", "male"): (
        "Andreas Antonio Carlos Charles Daniel David François George Hans Jacques James Javier "
        "Jean John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel Nicolas Paul "
        "Peter Pierre Richard Robert Stefan Thomas William Wolfgang"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]

# Honorifics, and the gendered suffixes of Slavic and Greek surnames.
_TITLE = r"(?:(?:Mrs|Mr|Ms|Dr|Prof|Mme|Sra|Sr)\.?|Miss|Herr|Frau|Madame|Monsieur|Señora|Señor)"
SURNAME_ENDING = r"(?:(?:ов|ев|ин)а?|ский|ская|sk[ia]|ος|ης|ας|ου)"

# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    23: "AE|IL",
    24: "CZ|ES|PK|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    29: "BR|EG|UA",
    31: "MT",
}
# English street suffixes.
_STREET = "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St|Terrace"

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_NAME_WORD = r"(?:Mac|Mc|O')?\p{Lu}\p{Ll}{1,40}+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}+"
_IBAN = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
# A public IPv6 address, in full or with "::" zero compression.
_IPV6 = (
    rf"(?<![0-9A-Fa-f]{{4}}:)[23][0-9A-Fa-f]{{3}}(?:(?::{_HEXTET}){{7}}"
    rf"|(?::{_HEXTET}){{1,5}}::{_HEXTET}(?::{_HEXTET}){{0,4}})(?!:[0-9A-Fa-f])"
)


class EntityPattern(NamedTuple):
    kind: str
    lead: str
    body: str
    tail: str = ""


_WORD_PATTERNS = [
    EntityPattern(
        "email",
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+){0,8}",
        r"\.\p{L}{2,24}",
    ),
    EntityPattern(
        "secret",
        r"""(?i:token|secret|password|api[_-]?key)["']? ?[=:] ?["']?""",
        r"(?=[A-Za-z_+/-]{0,255}+\d)[\w+/-]{8,4096}+",
    ),
    EntityPattern("secret", "AKIA|gh[pousr]_", "[A-Za-z0-9]{16,64}+"),
    EntityPattern("iban", "", rf"(?=[A-Z][A-Z]\d)(?:{_IBAN})"),
]
_NUMBER_PATTERNS = [
    EntityPattern(
        "card",
        "",
        r"(?:4\d|5[1-5]|2[2-7]|3[47]|6[0245])\d\d(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
    ),
    EntityPattern("ip_address", "", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityPattern("ip_address", "", _IPV6),
    EntityPattern("national_id", "", r"\d{3}-\d\d-\d{4}"),
    EntityPattern(
        "phone", r"(?:\+1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
    ),
    EntityPattern(
        "phone",
        r"\+(?:\d{1,3}[ .-]|[17]|\d\d)",
        r"(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}",
    ),
    EntityPattern(
        "street_address",
        "",
        rf"[1-9]\d{{0,4}}[A-Za-z]?(?: {_NAME_WORD}){{1,3}}",
        f" (?:{_STREET})",
    ),
]
_NAME_PATTERNS = [
    EntityPattern("given_name", "", "|".join(ALL_GIVEN_NAMES)),
    EntityPattern("surname", "", r"[\p{L}']{2,}?", f"{SURNAME_ENDING}?"),
]


def _build_alternation(patterns: list[EntityPattern]) -> str:
    return "|".join(
        "".join(f"(?:{part})" for part in pattern[1:] if part) for pattern in patterns
    )


_VALUE = rf"(?=[\d+(])(?:{_build_alternation(_NUMBER_PATTERNS)})(?!@)|{_build_alternation(_WORD_PATTERNS)}"
# A person's name follows a title, or is a known given name followed by at least one more name.
_PERSON = (
    rf"(?=\p{{Lu}})(?:(?:{_TITLE} ){{1,3}}+|(?=(?:{'|'.join(ALL_GIVEN_NAMES)})[ -]{_NAME_WORD}))"
    rf"({_NAME_WORD}(?:[ -]{_NAME_WORD}){{0,2}})"
)
_ENTITY = f"{_START}(?:{_VALUE}|{_PERSON}){_END}"
# Any entity that starts with a lowercase ASCII letter contains one of these markers.
_INFIX_MARKER = r"""@|[=:] ?["']?[\w+/-]{8}|_[A-Za-z0-9]{16}"""
# Skip lowercase letters and spaces, which make up most text, with one comparison each.
_PREFILTER = f"[^a-z ](?<=(?={_INFIX_MARKER}|{_ENTITY}).)"


def may_contain_entities(text: Column) -> Column:
    return coalesce(text.rlike(_PREFILTER) & text.rlike(_ENTITY), lit(False))


def mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches all mentions in ``text``.

    Each word of a detected name matches anywhere in the same text, so detecting "Anna Novak" also
    makes a standalone "Novak" a mention.
    """
    full_names = regexp_extract_all(text, lit(_START + _PERSON + _END), 1)
    name_tokens = array_distinct(
        flatten(transform(full_names, lambda name: split(name, "[ -]")))
    )
    return format_string(
        f"{_START}(?:%s){_END}", concat_ws("|", lit(_VALUE), name_tokens)
    )


def classify_mentions(mentions: DataFrame) -> DataFrame:
    """Add ``kind``, ``lead``, ``body``, ``tail`` and ``identity`` to each ``mention``.

    Card numbers and IBANs that fail checksum validation are dropped as false positives.
    """
    mention = col("mention")

    def parse_mention(pattern: EntityPattern) -> Column:
        regex = f"^({pattern.lead})({pattern.body})({pattern.tail})$"
        groups = [
            regexp_extract(mention, regex, i).alias(EntityPattern._fields[i])
            for i in (1, 2, 3)
        ]
        return when(
            mention.rlike(regex), struct(lit(pattern.kind).alias("kind"), *groups)
        )

    first_match = coalesce(
        *map(parse_mention, _NUMBER_PATTERNS + _WORD_PATTERNS + _NAME_PATTERNS)
    )
    kind, body = col("kind"), lower("body")
    identity = (
        when(
            kind.isin("card", "iban", "national_id", "phone"),
            regexp_replace(body, r"\W", ""),
        )
        .when((kind == "ip_address") & body.contains(":"), _expand_ipv6(body))
        .otherwise(body)
    )
    is_valid = (
        when(kind == "card", luhn_sum(col("identity")) == 0)
        .when(kind == "iban", iban_remainder(col("identity")) == 1)
        .otherwise(True)
    )
    classified = mentions.select("*", inline(array(first_match))).withColumn(
        "identity", identity
    )
    return classified.filter(kind.isNotNull() & is_valid)


def _expand_ipv6(address: Column) -> Column:
    """Expand an IPv6 address to all eight groups and strip leading zeros from each."""
    n_omitted = 8 - regexp_count(address, lit(_HEXTET))
    zeros = concat(lit(":"), repeat(lit("0:"), n_omitted))
    return regexp_replace(replace(address, lit("::"), zeros), r"\b0+(?=\w)", "")


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum of an IBAN without spaces. A valid IBAN returns 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).try_cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(iban, lit(5)), substring(iban, 1, 4))
    return aggregate(split(rotated, ""), lit(0), update_remainder)


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn checksum modulo 10. A valid card number returns 0."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.try_cast("int") * (position % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10
