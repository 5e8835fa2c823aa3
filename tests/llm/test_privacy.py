"""All names, addresses, numbers and credentials in this module are synthetic test data."""

import hmac
import re

import pytest
import regex
from pyspark.sql.functions import lit

from tests.helpers import get_physical_plan
from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_by_doc_id, random_words
from tillhouse.llm.entities import SCRIPTS
from tillhouse.llm.privacy import replace_personal_data
from tillhouse.llm.surrogates import hmac_sha256

LATIN, CYRILLIC, GREEK = SCRIPTS

STRUCTURED_PII_CASES = {
    "email": "Jo.Doe7@mail.example.org",
    "email in capitals": "JO.DOE7@MAIL.EXAMPLE.ORG",
    "cyrillic email": "почта@пример.рф",
    "phone": "+1 (017) 555-0142",
    "phone regrouped": "017.555.0142",
    "foreign phone": "+49 30 1234567",
    "card": "4111111111111111",
    "card regrouped": "4111 1111 1111 1111",
    "iban": "GB82 WEST 1234 5698 7654 32",
    "national id": "078-05-1120",
    "ip": "192.0.2.17",
    "secret": 'token = "00ff00ff00ff00ff00ff"',
    "prefixed secret": "ghp_MadeUp0MadeUp0MadeUp0",
}
PERSON_NAME_CASES = {
    "full name": "Anna Schmidt",
    "given name": "Anna",
    "titled": "Mrs. Schmidt",
    "titled in full": "Dr Anna Schmidt",
    "unlisted": "Mr Zebulon O'Hare",
    "cyrillic woman": "Ольга Петрова",
    "cyrillic man": "Иван Петров",
    "greek man": "Γεώργιος Παπαδάκης",
}
TEXTS_WITHOUT_PII = [
    *EDGE_CASE_TEXTS,
    "Version 2.0.1.7.9 of 2026-08-01 costs 3.14159265358979 in Annapolis; token: missing, a@b",
]


def to_character_classes(text):
    for pattern, symbol in ((r"\p{Lu}", "A"), (r"\p{Ll}", "a"), (r"\d", "9")):
        text = regex.sub(pattern, symbol, text)
    return text


def matches_gender(name, known_names, endings):
    return name in known_names.split() or name.endswith(tuple(endings.split()))


@pytest.fixture(scope="module")
def rewritten(application):
    texts = [
        *(
            f"«{value}», 联系{value}!"
            for value in (STRUCTURED_PII_CASES | PERSON_NAME_CASES).values()
        ),
        *TEXTS_WITHOUT_PII,
    ]
    return replace_personal_data(documents(application, texts), "first key")


@pytest.fixture(scope="module")
def surrogate(rewritten):
    """Map each case to its surrogate. Both occurrences must match and the surrounding text must be unchanged."""
    pairs = zip(
        STRUCTURED_PII_CASES | PERSON_NAME_CASES, collect_by_doc_id(rewritten, "text")
    )
    return {case: re.fullmatch(r"«(.*)», 联系\1!", text)[1] for case, text in pairs}


def test_texts_without_pii_are_unchanged_and_plan_has_no_python_udfs(rewritten):
    rows = collect_by_doc_id(rewritten, "text", "n_replaced")
    assert rows[-len(TEXTS_WITHOUT_PII) :] == [(text, 0) for text in TEXTS_WITHOUT_PII]
    assert {count for _, count in rows[: -len(TEXTS_WITHOUT_PII)]} == {2}
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(rewritten))


@pytest.mark.parametrize("case", STRUCTURED_PII_CASES)
def test_surrogate_changes_value_and_preserves_format(surrogate, case):
    assert surrogate[case] != STRUCTURED_PII_CASES[case]
    assert to_character_classes(surrogate[case]) == to_character_classes(
        STRUCTURED_PII_CASES[case]
    )


def test_surrogates_are_valid_values_of_their_type(surrogate):
    digits = [int(digit) for digit in reversed(surrogate["card"])]
    assert (
        digits[-1] == 4
        and (
            sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
        )
        % 10
        == 0
    )
    iban = surrogate["iban"].replace(" ", "")
    assert (
        iban.startswith("GB")
        and int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert all(int(octet) < 256 for octet in surrogate["ip"].split("."))
    assert re.fullmatch('token = "[0-9a-f]{20}"', surrogate["secret"])
    assert re.fullmatch("[а-я]+@[а-я]+[.]рф", surrogate["cyrillic email"])
    assert surrogate["email"].endswith(".org") and surrogate[
        "foreign phone"
    ].startswith("+49 ")


def test_entity_variants_map_to_same_surrogate(surrogate):
    assert surrogate["email in capitals"] == surrogate["email"].upper()
    assert surrogate["card regrouped"].replace(" ", "") == surrogate["card"]
    assert re.findall(r"\d+", surrogate["phone"]) == [
        "1",
        *surrogate["phone regrouped"].split("."),
    ]
    given_name, surname = surrogate["full name"].split()
    assert (surrogate["given name"], surrogate["titled"]) == (
        given_name,
        f"Mrs. {surname}",
    )
    assert surrogate["titled in full"] == f"Dr {given_name} {surname}"


def test_name_surrogates_preserve_gender_and_script(surrogate):
    assert all(
        set(surrogate[case].split()) & set(PERSON_NAME_CASES[case].split())
        <= {"Mrs.", "Dr", "Mr"}
        for case in PERSON_NAME_CASES
    )
    assert matches_gender(
        surrogate["given name"], LATIN.female_names, LATIN.female_endings
    )
    assert matches_gender(
        surrogate["unlisted"].split()[1], LATIN.male_names, LATIN.male_endings
    )
    assert matches_gender(
        surrogate["cyrillic woman"].split()[0],
        CYRILLIC.female_names,
        CYRILLIC.female_endings,
    )
    assert matches_gender(
        surrogate["greek man"].split()[0], GREEK.male_names, GREEK.male_endings
    )
    assert re.fullmatch("[А-Я][а-я]+ [А-Я][а-я]+а", surrogate["cyrillic woman"])
    assert re.fullmatch("[А-Я][а-я]+ [А-Я][а-я]+[вн]", surrogate["cyrillic man"])
    assert surrogate["greek man"].endswith("ς")


def test_standalone_name_reuses_surrogate_of_full_name_in_same_document(spark):
    template = "{1} won. {0} {1} thanked Mr {2} {3}; {2} and {3}'s friends from Schmidtburg cheered «{1}»"
    texts = [
        template.format("Anna", "Schmidt", "Zebulon", "Quill"),
        "Иван Петров пришёл. Петров сел.",
        "Schmidt Street",
    ]
    rows = collect_by_doc_id(
        replace_personal_data(documents(spark, texts), "key"), "text", "n_replaced"
    )

    names = re.search(r"won\. (\w+) (\w+) thanked Mr (\w+) (\w+);", rows[0][0]).groups()
    assert rows[0] == (template.format(*names), 6) and not {
        "Anna",
        "Schmidt",
        "Zebulon",
        "Quill",
    } & set(names)
    assert re.fullmatch(r"\w+ (?!Петров)(\w+) пришёл\. \1 сел\.", rows[1][0])
    assert rows[2] == ("Schmidt Street", 0)


def test_common_word_is_not_detected_as_standalone_name(spark):
    texts = [
        "Paul And His Dog. And then, cats and dogs.",
        "Anna Schmidt, schmidt@example.org: ask Schmidt",
    ]
    headline, signature = collect_by_doc_id(
        replace_personal_data(documents(spark, texts), "key"), "text"
    )
    assert headline.endswith(" His Dog. And then, cats and dogs.")
    assert "schmidt" not in signature.lower()


def test_long_name_list_is_replaced_consistently_without_persisting_originals(spark):
    surnames = sorted({f"{word.title()}x" for word in random_words("register", 3000)})
    text = "\n".join(f"Anna {surname}, known as {surname}" for surname in surnames)
    result = replace_personal_data(documents(spark, [text]), "key")

    replaced = {
        re.fullmatch(r"\w+ (\w+), known as \1", line)[1]
        for line in result.first().text.split("\n")
    }
    assert len(replaced) == len(surnames) and not replaced & set(surnames)
    assert surnames[0] not in str(spark.read.parquet(*result.inputFiles()).collect())


def test_surrogates_are_deterministic_per_key(spark, surrogate):
    docs = documents(spark, [STRUCTURED_PII_CASES["card"]])
    assert collect_by_doc_id(replace_personal_data(docs, "first key"), "text") == [
        surrogate["card"]
    ]
    assert collect_by_doc_id(replace_personal_data(docs, "second key"), "text") != [
        surrogate["card"]
    ]


@pytest.mark.parametrize("key", ["short", "long " * 20])
def test_hmac_sha256_matches_standard_library(spark, key):
    (digest,) = spark.range(1).select(hmac_sha256(key, lit("é"))).first()
    assert digest == hmac.digest(key.encode(), "é".encode(), "sha256")


def test_surrogate_collisions_are_resolved_and_hot_entity_maps_to_one_surrogate(
    spark, as_if_large
):
    # IP addresses with four single-digit octets have fewer than 7,000 possible surrogates.
    originals = [".".join(str(number)) for number in range(1111, 2111)]
    replaced = collect_by_doc_id(
        replace_personal_data(documents(spark, originals + originals[:1] * 500), "key"),
        "text",
    )

    assert len(set(replaced)) == len(originals) and not set(replaced) & set(originals)
    assert set(replaced[len(originals) :]) == {replaced[0]}
    assert {to_character_classes(address) for address in replaced} == {"9.9.9.9"}
