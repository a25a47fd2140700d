"""Regex patterns, name lists and alphabets that `pii` uses to detect and replace personal data."""

from __future__ import annotations

from typing import NamedTuple

# Common given names by script and gender. A name is replaced by another from the same list.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel Jane Jennifer "
        "Jessica Julia Karen Katharina Laura Linda Lisa Lucía Maria María Marie Mary Monika Nathalie Olivia "
        "Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Andreas Antonio Carlos Charles Daniel David Diego François George Hans Jacques James Javier John "
        "José Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel Mohammed Nicolas Paul Pedro Peter Philippe "
        "Pierre Richard Robert Stefan Thomas William Wolfgang"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Γιάννης Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Srta Señor Señora".split()
# Surname suffixes that indicate gender and are therefore preserved during replacement.
GENDERED_ENDINGS = "ов ова ев ева ин ина ский ская ος ου ski ska ov ova".split()

# A character is replaced by one from the first alphabet whose pattern it matches; unmatched characters are unchanged.
ALPHABETS = {
    "[0-9]": "0123456789",
    "[aeiouà-åè-ïò-öù-ü]": "aeiou",
    "[a-z]": "bcdfghjklmnprstvz",
    "[аеёиоуыэюяі]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхчш",
    "[αεηιουωάέήίόύώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδζθκλμνπρστφχ",
    r"\p{IsArabic}": "ابتجحدرزسشعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסעפקרשת",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗",
    r"\p{IsHangul}": "김이박최정강조윤장임한오서신권황",
    r"\p{L}": "bcdfghjklmnprstvz",
}

BEFORE = r"(?<![\p{L}\p{N}])"
AFTER = r"(?![\p{L}\p{N}])"
GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)

_SURNAME_PATTERN = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}+?"
_GENDERED_ENDING_PATTERN = f"(?:{'|'.join(GENDERED_ENDINGS)})?"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_NAME_PATTERN = r"(?i:password|passwd|passwort|pwd|secret|token|(?:api|access|secret|private)[_-]?key)[\"']?"
_SECRET_VALUE_PATTERN = r"[^\s\"',;]{5,511}[\p{L}\d]"
_HEXTET_PATTERN = r"\p{XDigit}{1,4}"


class EntityFormat(NamedTuple):
    """One format of an entity `kind`: patterns for its `core` and the preserved prefix (`lead`) and suffix (`tail`).

    `opening` matches the first character and is used as a lookahead to skip most words quickly.
    """

    kind: str
    opening: str
    lead: str
    core: str
    tail: str = ""

    @property
    def within_text(self) -> str:
        return f"(?={self.opening})(?:{self.lead})(?:{self.core})(?:{self.tail})"

    @property
    def in_three_groups(self) -> str:
        return f"^({self.lead})({self.core})({self.tail})$"


ENTITY_FORMATS = (
    EntityFormat(
        "email",
        r"[\p{L}\d]",
        "",
        r"[\p{L}\d._%+-]{1,64}+@(?:[\p{L}\d-]{1,63}+\.){1,8}",
        r"\p{L}{2,24}",
    ),
    EntityFormat("secret", "A", "AKIA|ASIA", r"[A-Z\d]{16}"),
    EntityFormat("secret", "[gsx]", "gh[pousr]_|sk-|xox[abp]-", r"[\w-]{16,512}"),
    EntityFormat(
        "secret",
        "[pPsStTaA]",
        _SECRET_NAME_PATTERN + " ?= ?[\"']?",
        _SECRET_VALUE_PATTERN,
    ),
    # These keywords can also precede a colon in prose, so require a digit in the value to avoid false positives.
    EntityFormat(
        "secret",
        "[pPsStTaA]",
        _SECRET_NAME_PATTERN + " ?: ?[\"']?",
        r"(?=\S{0,511}\d)" + _SECRET_VALUE_PATTERN,
    ),
    EntityFormat(
        "iban",
        "[A-Z]",
        "[A-Z]{2}",
        r"\d\d ?[A-Z\d]{4} ?\d{4}(?: ?[A-Z\d]{4}){1,5}(?: ?\d{1,3})?",
    ),
    EntityFormat(
        "card", "[2-6]", "", r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}"
    ),
    EntityFormat("ssn", r"\d", "", r"\d{3}-\d\d-\d{4}"),
    EntityFormat(
        "ipv4",
        r"\d",
        r"(?<!\d\.)",
        rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}",
        r"(?!\.\d)",
    ),
    EntityFormat(
        "ipv6",
        r"\p{XDigit}",
        "",
        f"(?:{_HEXTET_PATTERN}:){{7}}{_HEXTET_PATTERN}|(?:{_HEXTET_PATTERN}:){{2,6}}(?::{_HEXTET_PATTERN}){{1,5}}",
    ),
    EntityFormat(
        "phone",
        r"[+(\d]",
        r"(?:\+?1[ .-]?)?",
        r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
    ),
    EntityFormat(
        "phone",
        r"\+",
        r"\+(?:[17]|\d\d|\d{3}(?=[ .-]))[ .-]?(?:\(0\) ?)?",
        r"\d(?:[ .-]?\d){6,11}",
    ),
    EntityFormat(
        "name",
        r"\p{Lu}",
        rf"(?=\p{{L}}++\.? \p{{Lu}})(?:(?:{'|'.join(TITLES)})\.? (?:(?:{GIVEN_NAME_PATTERN}) )?|(?:{GIVEN_NAME_PATTERN}) )",
        f"{_SURNAME_PATTERN}(?:[ -]{_SURNAME_PATTERN})?",
        _GENDERED_ENDING_PATTERN,
    ),
)
# A standalone given name or surname, treated as PII only if it also appears in a full name in the same document.
STANDALONE_NAME_FORMAT = EntityFormat(
    "name",
    r"\p{Lu}",
    f"(?:(?:{GIVEN_NAME_PATTERN})$)?",
    f"(?:{_SURNAME_PATTERN}(?:-{_SURNAME_PATTERN})?)?",
    _GENDERED_ENDING_PATTERN,
)
