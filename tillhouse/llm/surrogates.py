"""Generate format-preserving surrogate values using built-in Spark expressions.

Surrogates are derived from a keyed hash of the original value, so a guess at it cannot be verified without the key.
"""

import hashlib
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    conv,
    floor,
    format_string,
    initcap,
    length,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    repeat,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from tillhouse.llm import entities
from tillhouse.llm.corpus import let
from tillhouse.llm.entities import ALPHANUMERIC, Script

# Number of attempts that use the list of given names before falling back to a synthetic name.
NAME_LIST_ATTEMPTS = 7

# Number of collisions between increases in surrogate length, so formats with few possible values are never exhausted.
ATTEMPTS_PER_LENGTH = 16


def hmac_sha256(key: str, message: Column) -> Column:
    """Compute HMAC-SHA256 as specified in RFC 2104."""
    key_bytes = key.encode()
    padded_key = (
        hashlib.sha256(key_bytes).digest() if len(key_bytes) > 64 else key_bytes
    ).ljust(64, b"\0")
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = unhex(
            sha2(concat(lit(bytes(byte ^ pad for byte in padded_key)), digest), 256)
        )
    return digest


def generate_surrogate(
    entity_type: Column,
    value: Column,
    seed: Column,
    attempt: Column,
    scripts: Sequence[Script],
) -> Column:
    """Generate a surrogate in the same format as an entity's canonical value.

    Names keep their gender and script. Other values keep their length, punctuation and character classes. Cards keep
    their network digit and Luhn remainder, IBANs their country and validity, and emails their top-level domain.
    """
    extra_length = floor(attempt / ATTEMPTS_PER_LENGTH).cast("int")
    prefix_length = (
        when(entity_type == entities.CARD, 1)
        .when(entity_type == entities.IBAN, 4)
        .otherwise(0)
    )
    tld = when(
        entity_type == entities.EMAIL, regexp_extract(value, r"\.[^.]+$", 0)
    ).otherwise("")
    body = value.substr(prefix_length + 1, length(value) - prefix_length - length(tld))

    def build_surrogate(randomized_body: Column) -> Column:
        return (
            when(
                entity_type == entities.CARD,
                _generate_card_number(value, randomized_body),
            )
            .when(
                entity_type == entities.IBAN,
                _build_iban(value.substr(1, 2), randomized_body),
            )
            .otherwise(concat(randomized_body, tld))
        )

    name = _dispatch_by_script(
        value,
        scripts,
        lambda script: _generate_name(
            script, entity_type, value, seed, attempt, extra_length
        ),
    )
    return (
        when(entity_type.isin(*entities.NAMES), name)
        .when(
            entity_type == entities.IP, _generate_ip_address(value, seed, extra_length)
        )
        .otherwise(
            let(
                _randomize_characters(
                    concat(repeat(lit("0"), extra_length), body), seed, scripts
                ),
                build_surrogate,
            )
        )
    )


def apply_mention_format(
    entity_type: Column, mention: Column, surrogate: Column
) -> Column:
    """Format a surrogate to match the case, spacing and punctuation of the original mention."""

    def substitute_chars(surrogate_chars: Column) -> Column:
        extra_length = size(surrogate_chars) - regexp_count(
            mention, lit(f"[{ALPHANUMERIC}]")
        )

        def append_char(state: Column, char: Column) -> Column:
            replacement = when(
                char == lower(char), surrogate_chars[state.used]
            ).otherwise(upper(surrogate_chars[state.used]))
            replaced = make_state(concat(state.text, replacement), state.used + 1)
            copied = make_state(concat(state.text, char), state.used)
            return when(char.rlike(f"[{ALPHANUMERIC}]"), replaced).otherwise(copied)

        initial_state = make_state(
            array_join(F.slice(surrogate_chars, 1, extra_length), ""), extra_length
        )
        return aggregate(_split_characters(mention), initial_state, append_char).text

    def make_state(text: Column, num_consumed: Column) -> Column:
        return struct(text.alias("text"), num_consumed.alias("used"))

    formatted = let(
        regexp_extract_all(surrogate, lit(f"[{ALPHANUMERIC}]"), 0), substitute_chars
    )
    is_name = entity_type.isin(*entities.NAMES)
    return (
        when(is_name, initcap(surrogate))
        .when(entity_type == entities.IP, surrogate)
        .otherwise(formatted)
    )


def _seeded_index(
    seed: Column, position: Column | int, num_choices: Column | int
) -> Column:
    return pmod(xxhash64(seed, lit(position)), lit(num_choices)).cast("int")


def _seeded_choice(
    seed: Column, position: Column | int, choices: Sequence[str]
) -> Column:
    return split(lit(" ".join(choices)), " ")[
        _seeded_index(seed, position, len(choices))
    ]


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _dispatch_by_script(
    text: Column, scripts: Sequence[Script], build_expr: Callable[[Script], Column]
) -> Column:
    """Apply `build_expr` to the script of the text's first character, defaulting to `scripts[0]` if it isn't listed."""
    branches = (
        when(text.rlike(rf"^\p{{Is{script.name}}}"), build_expr(script))
        for script in scripts[1:]
    )
    return coalesce(*branches, build_expr(scripts[0]))


def _randomize_characters(
    text: Column, seed: Column, scripts: Sequence[Script]
) -> Column:
    """Replace each digit, hexadecimal letter, vowel and consonant with a pseudorandom character of the same class."""

    def randomize_char(
        is_hexadecimal: Column, char: Column, position: Column
    ) -> Column:
        def choose_letter(script: Script) -> Column:
            vowel = _seeded_choice(seed, position, script.vowels)
            consonant = _seeded_choice(seed, position, script.consonants)
            return when(lit(script.vowels).contains(char), vowel).otherwise(consonant)

        return (
            when(char.between("0", "9"), _seeded_choice(seed, position, string.digits))
            .when(is_hexadecimal, _seeded_choice(seed, position, "abcdef"))
            .when(
                char.rlike(r"\p{LC}"), _dispatch_by_script(char, scripts, choose_letter)
            )
            .otherwise(char)
        )

    def randomize_text(is_hexadecimal: Column) -> Column:
        return array_join(
            transform(
                _split_characters(text),
                lambda char, position: randomize_char(is_hexadecimal, char, position),
            ),
            "",
        )

    return let(text.rlike("^[0-9a-f]+$"), randomize_text)


def _generate_name(
    script: Script,
    entity_type: Column,
    value: Column,
    seed: Column,
    attempt: Column,
    extra_length: Column,
) -> Column:
    def choose_word(words: str) -> Column:
        return _seeded_choice(seed, -1, words.lower().split(" "))

    def generate_syllable(position: Column) -> Column:
        return concat(
            _seeded_choice(seed, 2 * position, script.consonants),
            _seeded_choice(seed, 2 * position + 1, script.vowels),
        )

    is_female = entity_type == entities.FEMALE_NAME
    is_male = entity_type == entities.MALE_NAME
    listed_name = when(is_female, choose_word(script.female_names)).when(
        is_male, choose_word(script.male_names)
    )
    ending = (
        when(is_female, choose_word(script.female_endings))
        .when(is_male, choose_word(script.male_endings))
        .when(
            lit(script.feminine_marks).contains(value.substr(-1, 1)),
            choose_word(script.feminine_family_endings),
        )
        .otherwise(choose_word(script.family_endings))
    )
    synthetic_name = concat(
        array_join(
            transform(sequence(lit(0), extra_length + 1), generate_syllable), ""
        ),
        ending,
    )
    return coalesce(when(attempt < NAME_LIST_ATTEMPTS, listed_name), synthetic_name)


def _generate_ip_address(value: Column, seed: Column, extra_length: Column) -> Column:
    """Generate an IP address that preserves each octet's digit count, or uses any octets after too many collisions."""

    def generate_octet(original_octet: Column, position: Column) -> Column:
        return (
            when(extra_length > 0, _seeded_index(seed, position, 256))
            .when(length(original_octet) == 1, 1 + _seeded_index(seed, position, 9))
            .when(length(original_octet) == 2, 10 + _seeded_index(seed, position, 90))
            .otherwise(100 + _seeded_index(seed, position, 155))
        )

    return array_join(
        transform(split(value, r"\."), generate_octet).cast("array<string>"), "."
    )


def _generate_card_number(value: Column, randomized_body: Column) -> Column:
    def luhn_sum(number: Column) -> Column:
        def weight_digit(digit: Column, position: Column) -> Column:
            return (
                when(position % 2 == 1, translate(digit, string.digits, "0246813579"))
                .otherwise(digit)
                .cast("int")
            )

        return aggregate(
            transform(_split_characters(reverse(number)), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )

    payload = concat(value.substr(1, 1), substr(randomized_body, lit(2)))
    check_digit = pmod(luhn_sum(value) - luhn_sum(concat(payload, lit("0"))), lit(10))
    return concat(payload, check_digit.cast("string"))


def _build_iban(country_code: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        _split_characters(concat(account, country_code, lit("00"))),
        lit(0),
        update_remainder,
    )
    return concat(country_code, format_string("%02d", 98 - remainder), account)
