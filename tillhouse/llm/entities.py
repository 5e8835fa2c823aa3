"""Finding personal data and secrets in text, with built-in regular expressions."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    when,
)

EMAIL = "email"
PHONE = "phone"
CARD = "card"
IBAN = "iban"
NATIONAL_ID = "national_id"
IP = "ip"
SECRET = "secret"
FEMALE_NAME, MALE_NAME, FAMILY_NAME = NAMES = "female_name", "male_name", "family_name"

# Cased letters and digits. Scripts that are written without spaces are left out, so an entity may touch their words.
ALPHANUMERIC = r"\p{LC}0-9"


class Script(NamedTuple):
    """A Unicode script, its common given names, and the letters and endings from which new names are coined.

    Names and endings are separated by spaces. Family names that end in one of `feminine_marks` are feminine.
    """

    name: str
    consonants: str
    vowels: str
    female_names: str
    male_names: str
    female_endings: str
    male_endings: str
    family_endings: str
    feminine_family_endings: str = ""
    feminine_marks: str = ""


SCRIPTS = (
    Script(
        "Latin",
        consonants="bcdfghjklmnprstvz",
        vowels="aeiou",
        female_names="Alice Anna Barbara Camille Carmen Claire Elizabeth Emily Emma Hannah Isabel Jane Jennifer Julia"
        " Laura Linda Lucia Maria Marie Mary Monika Olivia Patricia Sarah Sofia Sophie Susan Ursula",
        male_names="Andreas Antonio Carlos Daniel David Diego George Hans Jacques James Javier John Joseph Juan Klaus"
        " Louis Luis Michael Miguel Nicolas Pablo Paul Peter Pierre Richard Robert Stefan Thomas William",
        female_endings="la na ria ssa",
        male_endings="do n rd s",
        family_endings="ley mann rez son ton",
    ),
    Script(
        "Cyrillic",
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        female_names="Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
        male_names="Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        female_endings="лия на ра",
        male_endings="дим мир слав",
        family_endings="лев нов рин",
        feminine_family_endings="лева нова рина",
        feminine_marks="ая",
    ),
    Script(
        "Greek",
        consonants="βγδκλμνπρτ",
        vowels="αειο",
        female_names="Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
        male_names="Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
        female_endings="λία νίκη ρίνα",
        male_endings="λάος νίκος τέλης",
        family_endings="δάκης πούλος",
        feminine_family_endings="δάκη πούλου",
        feminine_marks="αάηήυύ",
    ),
)

_FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|[Гг]оспожа|[Κκ]υρία"
_MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|[Гг]осподин|[Κκ]ύριος"
_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}\p{LC}{0,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_COUNTRY_CODE = r"\+(?:[17]|\d\d)"

CAPITALISED_WORD = f"(?<![{ALPHANUMERIC}]){_NAME}(?![{ALPHANUMERIC}])"

# A rule is a sequence of (kind, pattern). Parts without a kind give context, and stay as they are.
Rule = tuple[tuple[str | None, str], ...]

FORMAT_RULES: tuple[Rule, ...] = (
    (
        (
            EMAIL,
            rf"[{ALPHANUMERIC}][{ALPHANUMERIC}._%+-]{{0,63}}+@(?:[{ALPHANUMERIC}-]++\.){{1,8}}\p{{LC}}{{2,24}}",
        ),
    ),
    (
        (None, r"""(?i:api[_-]?key|password|secret|token)["']? ?[=:] ?["']?"""),
        (SECRET, r"(?=[A-Za-z_+/-]*+\d)[\w+/-]{8,}+"),
    ),
    ((None, "AKIA|ghp_|sk-|xox[bp]-"), (SECRET, r"[\w-]{16,}+")),
    ((IBAN, r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?"),),
)
NUMBER_RULES: tuple[Rule, ...] = (
    ((CARD, r"(?<!\d\.)\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"),),
    ((NATIONAL_ID, r"\d{3}-\d\d-\d{4}"),),
    ((IP, rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),),
    ((None, r"(?:\+1[ .-]?)?"), (PHONE, r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}")),
    ((None, _COUNTRY_CODE), (PHONE, r"(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12}")),
)


class Detector:
    """Finds the mentions of entities. Where rules compete, the leftmost match wins, and then the first rule.

    A person is found by a given name that `scripts` lists, or by a title. `bare_names` finds their other mentions.
    """

    def __init__(self, scripts: Sequence[Script] = SCRIPTS):
        # Rules are grouped by how they can begin, so that most are skipped at most words.
        groups = {
            r"[\p{LC}\d]": FORMAT_RULES,
            r"[\d(+]": NUMBER_RULES,
            r"[\p{LC}&&[^a-z]]": _build_name_rules(scripts),
        }
        self._rules = [rule for rules in groups.values() for rule in rules]
        either = "|".join(
            f"(?={opener})(?:{'|'.join(map(_pattern, rules))})"
            for opener, rules in groups.items()
        )
        self._pattern = f"(?<![{ALPHANUMERIC}])(?:{either})(?![{ALPHANUMERIC}])"

    def mentions(self, text: Column) -> Column:
        return regexp_extract_all(text, lit(self._pattern), 0)

    def gaps(self, text: Column) -> Column:
        """The text before, between and after the mentions."""
        return split(text, self._pattern)

    def parts(self, mention: Column) -> Column:
        """A mention as an array of (kind, written), which give it back when joined."""

        def if_matched(rule: Rule) -> Column:
            whole = f"^{_pattern(rule, capture=True)}$"
            kinds = [lit(kind).cast("string").alias("kind") for kind, _ in rule]
            texts = [
                regexp_extract(mention, whole, part + 1).alias("written")
                for part in range(len(rule))
            ]
            return when(mention.rlike(whole), array(*map(struct, kinds, texts)))

        return coalesce(*map(if_matched, self._rules))


def identity(kind: Column, written: Column) -> Column:
    """What makes two mentions the same entity: case doesn't count, nor does the grouping of a number."""
    is_number = kind.isin(PHONE, CARD, IBAN, NATIONAL_ID)
    return lower(
        when(is_number, regexp_replace(written, f"[^{ALPHANUMERIC}]", "")).otherwise(
            written
        )
    )


def _build_name_rules(scripts: Sequence[Script]) -> tuple[Rule, ...]:
    female = "|".join(
        re.escape(name) for script in scripts for name in script.female_names.split()
    )
    male = "|".join(
        re.escape(name) for script in scripts for name in script.male_names.split()
    )
    family = (None, " "), (FAMILY_NAME, _NAME)
    any_title = rf"(?:{_FEMALE_TITLES}|{_MALE_TITLES}|Dr|Prof)\.? (?!(?:{female}|{male})(?!\p{{LC}}))"
    return (
        ((FEMALE_NAME, female), *family),
        ((MALE_NAME, male), *family),
        ((FEMALE_NAME, female),),
        ((MALE_NAME, male),),
        ((None, rf"(?:{_FEMALE_TITLES})\.? "), (FEMALE_NAME, _NAME), *family),
        ((None, rf"(?:{_MALE_TITLES})\.? "), (MALE_NAME, _NAME), *family),
        ((None, any_title), (FAMILY_NAME, _NAME), *family),
        ((None, any_title), (FAMILY_NAME, _NAME)),
    )


def _pattern(rule: Rule, capture: bool = False) -> str:
    return "".join(f"({'' if capture else '?:'}{part})" for _, part in rule)
