"""PII entity types and their rules for detection, normalization and pseudonymization.

A mention's *identity* is its normalized, format-independent value, such as the digits of a phone
number. A surrogate is generated per identity and rendered in the format of each mention.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    least,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    reverse,
    size,
    split,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from curbledger.llm.names import CHARACTER_CLASSES, GENDERED_ENDINGS, SCRIPT_LETTERS
from curbledger.llm.spans import let

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_COUNTRY_CODE = r"^(?:\+(?:\d{1,3}(?=\D)|[17]|\d\d))?"
_TOP_LEVEL_DOMAIN = r"\.[^.]+$"
_GENDERED_SUFFIX = f"(?iu)(?<=..)(?:{'|'.join(GENDERED_ENDINGS)})$"
_HEXTET = r"(?::\p{XDigit}{1,4})"
_SIGNIFICANT_HEX = r"(?!0)\p{XDigit}+"

# Maps each IBAN length to the European country codes that use it.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    31: "MT",
}


@dataclass(frozen=True)
class EntityType:
    """A PII type with its detection pattern and pseudonymization functions.

    ``identity(mention)`` normalizes a mention, ``draw(identity, seed)`` generates a surrogate, and
    ``render(mention, surrogate)`` formats the surrogate to match the mention.
    """

    name: str
    pattern: str
    identity: Callable[[Column], Column]
    draw: Callable[[Column, Column], Column]
    render: Callable[[Column, Column], Column]


def _randomize_preserving_format(identity: Column, seed: Column) -> Column:
    """Randomize each letter and digit within its character class, falling back to its script."""

    def replace_char(character: Column, index: Column) -> Column:
        by_class = [
            when(lit(charset).contains(character), charset)
            for charset in CHARACTER_CLASSES
        ]
        by_script = [
            when(character.rlike(pattern), charset)
            for pattern, charset in SCRIPT_LETTERS.items()
        ]

        def sample_char(charset: Column) -> Column:
            offset = pmod(xxhash64(seed, index), length(charset)).cast("int")
            return charset.substr(offset + 1, lit(1))

        return let(coalesce(*by_class, *by_script, character), sample_char)

    return array_join(transform(split(identity, ""), replace_char), "")


def match_case(mention: Column, word: Column) -> Column:
    """Uppercase ``word`` where ``mention`` is uppercase. Extra characters follow its last one."""

    def apply_case(mention_chars: Column) -> Column:
        def match_char_case(letter: Column, index: Column) -> Column:
            is_upper = mention_chars[least(index, size(mention_chars) - 1)].rlike(
                r"\p{Lu}"
            )
            return when(is_upper, upper(letter)).otherwise(letter)

        return array_join(transform(split(word, ""), match_char_case), "")

    return let(split(mention, ""), apply_case)


def _replace_matches(mention: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` in ``mention`` with the next item of ``replacements``."""
    parts = zip_with(
        split(mention, pattern), replacements, lambda a, b: concat_ws("", a, b)
    )
    return array_join(parts, "")


def _make_text_entity_type(name: str, pattern: str, suffix_pattern: str) -> EntityType:
    """Build a case-insensitive entity type that preserves any match of ``suffix_pattern``."""

    def normalize(mention: Column) -> Column:
        return lower(regexp_replace(mention, suffix_pattern, ""))

    def render(mention: Column, surrogate: Column) -> Column:
        return concat(
            match_case(mention, surrogate), regexp_extract(mention, suffix_pattern, 0)
        )

    return EntityType(name, pattern, normalize, _randomize_preserving_format, render)


def _make_numeric_entity_type(
    name: str, pattern: str, generate_surrogate: Callable, prefix_pattern: str = "^"
) -> EntityType:
    """Build an entity type identified by the digits after ``prefix_pattern``, preserving the rest."""

    def normalize(mention: Column) -> Column:
        return regexp_replace(regexp_replace(mention, prefix_pattern, ""), r"\D", "")

    def render(mention: Column, surrogate: Column) -> Column:
        body = _replace_matches(
            regexp_replace(mention, prefix_pattern, ""), r"\d", split(surrogate, "")
        )
        return concat(regexp_extract(mention, prefix_pattern, 0), body)

    return EntityType(
        name, rf"(?:{pattern})(?![\p{{L}}\d])", normalize, generate_surrogate, render
    )


def _generate_card_number(identity: Column, seed: Column) -> Column:
    """Generate a card number that preserves the original's network digit and Luhn validity."""

    def luhn_sum(number: Column) -> Column:
        def luhn_term(digit: Column, index: Column) -> Column:
            doubled = translate(digit, "0123456789", "0246813579")
            return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

        terms = transform(split(reverse(number), ""), luhn_term)
        return aggregate(terms, lit(0), lambda acc, x: acc + x)

    def append_check_digit(payload: Column) -> Column:
        checksum_diff = luhn_sum(identity) - luhn_sum(concat(payload, lit("0")))
        return concat(payload, pmod(checksum_diff, 10).cast("string"))

    middle_digits = identity.substr(lit(2), length(identity) - 2)
    return let(
        concat(
            identity.substr(1, 1), _randomize_preserving_format(middle_digits, seed)
        ),
        append_check_digit,
    )


def _generate_ipv4_address(identity: Column, seed: Column) -> Column:
    """Generate an IPv4 address in which each octet keeps its digit count and stays below 256."""

    def randomize_octet(octet: Column, index: Column) -> Column:
        num_digits = length(octet)
        low = F.pow(10, num_digits - 1).cast("long")
        high = when(num_digits == 3, 256).otherwise(10 * low)
        return (low + pmod(xxhash64(seed, index), high - low)).cast("string")

    return array_join(transform(split(identity, r"\."), randomize_octet), ".")


def _make_ipv6_entity_type() -> EntityType:
    """Build the entity type for IPv6 hosts in the global and local ranges.

    Surrogates preserve the first hextet and any leading zeros.
    """
    pattern = (
        r"(?i:[23]\p{XDigit}{3}|f[cd]\p{XDigit}{2}|fe80)(?!(?::\p{XDigit}*+){7}:\p{XDigit})"
        rf"(?:{_HEXTET}{{7}}|{_HEXTET}{{0,5}}:{_HEXTET}{{1,6}})"
        r"(?<!:0{1,4})(?![\p{L}\d]|\.\d|:\p{XDigit})"
    )

    def normalize(mention: Column) -> Column:
        expanded_colons = repeat(lit(":"), 9 - regexp_count(mention, lit(":")))
        return regexp_replace(
            replace(lower(mention), lit("::"), expanded_colons), ":0+", ":"
        )

    def generate_surrogate(identity: Column, seed: Column) -> Column:
        def randomize_hextet(hextet: Column, index: Column) -> Column:
            low = F.pow(16, length(hextet) - 1).cast("long")
            new_hextet = lower(F.hex(low + pmod(xxhash64(seed, index), 15 * low)))
            return when((index == 0) | (hextet == ""), hextet).otherwise(new_hextet)

        return array_join(transform(split(identity, ":"), randomize_hextet), ":")

    def render(mention: Column, surrogate: Column) -> Column:
        hextets = regexp_extract_all(surrogate, lit(_SIGNIFICANT_HEX), 0)
        address = _replace_matches(mention, _SIGNIFICANT_HEX, hextets)
        return when(mention.rlike("[A-F]"), upper(address)).otherwise(address)

    return EntityType("ipv6_address", pattern, normalize, generate_surrogate, render)


def _make_iban_entity_type() -> EntityType:
    """Build the IBAN entity type. Surrogates preserve the country code and checksum validity."""
    country_patterns = (
        rf"(?:{codes})\d\d(?: ?[A-Z\d]){{{n - 4}}}"
        for n, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
    )
    pattern = rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(country_patterns)})(?![\p{{L}}\d])"

    def normalize(mention: Column) -> Column:
        return lower(translate(mention, " ", ""))

    def mod97(number: Column) -> Column:
        def update_remainder(acc: Column, character: Column) -> Column:
            return concat(acc.cast("string"), conv(character, 36, 10)).cast("int") % 97

        return aggregate(split(number, ""), lit(0), update_remainder)

    def generate_surrogate(identity: Column, seed: Column) -> Column:
        country = identity.substr(1, 2)
        account = substr(identity, lit(5))
        target_remainder = mod97(concat(account, identity.substr(1, 4)))

        def build_iban(new_account: Column) -> Column:
            check_digits = 2 + pmod(
                target_remainder - mod97(concat(new_account, country, lit("02"))), 97
            )
            return concat(
                country, lpad(check_digits.cast("string"), 2, "0"), new_account
            )

        return let(_randomize_preserving_format(account, seed), build_iban)

    def render(mention: Column, surrogate: Column) -> Column:
        return _replace_matches(mention, r"\S", split(upper(surrogate), ""))

    return EntityType("iban", pattern, normalize, generate_surrogate, render)


SURNAME = _make_text_entity_type(
    "surname",
    r"\p{Lu}\p{L}*+(?:['’-]\p{Lu}\p{L}++){0,3}(?<=\p{L}{2})",
    _GENDERED_SUFFIX,
)

# Patterns only match where no letter or digit precedes. The first matching pattern takes priority.
REGEX_ENTITY_TYPES = (
    _make_text_entity_type(
        "email",
        r"(?<![._+-])[\p{L}\d._+-]++@(?:[\p{L}\d-]++\.){1,16}\p{L}{2,}+",
        _TOP_LEVEL_DOMAIN,
    ),
    EntityType(
        "ip_address",
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
        lambda mention: mention,
        _generate_ipv4_address,
        lambda mention, surrogate: surrogate,
    ),
    _make_ipv6_entity_type(),
    _make_iban_entity_type(),
    _make_numeric_entity_type(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _generate_card_number,
    ),
    _make_numeric_entity_type("ssn", r"\d{3}-\d\d-\d{4}", _randomize_preserving_format),
    _make_numeric_entity_type(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ .()-]{0,2}\d){7,14}",
        _randomize_preserving_format,
        _COUNTRY_CODE,
    ),
)
