"""Reference data for detecting common personal names and generating plausible surrogates."""

from collections.abc import Mapping
from dataclasses import dataclass

FEMALE = "female"
MALE = "male"
SURNAME = "surname"


@dataclass(frozen=True)
class Script:
    """A writing system's letters, common given names, and name suffixes by name type."""

    vowels: str
    consonants: str
    given_names: Mapping[str, str]
    endings: Mapping[str, str]


SCRIPTS = {
    "LATIN": Script(
        "aeiou",
        "bdfgklmnprstv",
        {
            FEMALE: """alice anna barbara camille carmen claire elena elizabeth emily emma isabel
                jane jennifer jessica julia karen laura linda lucía margaret maria maría marie mary
                monika olivia patricia sabine sarah sophie susan ursula""",
            MALE: """andreas antonio bob carlos charles daniel david françois george hans jacques
                james javier john josé joseph juan jürgen klaus luis michael miguel paul peter
                pierre richard robert stefan thomas william wolfgang""",
        },
        {
            FEMALE: "a ia ina ella ette",
            MALE: "o us an ert im",
            SURNAME: "son er ez ard ini",
        },
    ),
    "CYRILLIC": Script(
        "аеиоу",
        "бвгдзклмнпрст",
        {
            FEMALE: "анна екатерина елена ирина мария наталья ольга татьяна",
            MALE: "александр алексей андрей владимир дмитрий иван михаил сергей",
        },
        {FEMALE: "а ия ина", MALE: "ий ан имир", SURNAME: "енко ук ич"},
    ),
    "GREEK": Script(
        "αεηιο",
        "βγδκλμνπρτ",
        {FEMALE: "ελένη κατερίνα μαρία σοφία", MALE: "γιάννης γιώργος δημήτρης νίκος"},
        {FEMALE: "α η", MALE: "ος ης", SURNAME: "ογλου"},
    ),
}

# Titles that precede a name, mapped to the gender they imply, if any.
TITLES = {
    **dict.fromkeys(
        "mrs ms miss frau mme mlle madame sra señora госпожа κυρία".split(), FEMALE
    ),
    **dict.fromkeys("mr herr monsieur sr señor господин κύριος".split(), MALE),
    **dict.fromkeys("dr prof".split()),
}

# Context cues: an introduction can precede any name, and a greeting a standalone given name.
INTRODUCTIONS = (
    "my name is",
    "mein name ist",
    "ich heiße",
    "m'appelle",
    "me llamo",
    "меня зовут",
)
GREETINGS = frozenset(
    "dear hello hi thanks hallo liebe lieber bonjour cher chère hola".split()
)

# Lower-case particles that can appear within a name.
PARTICLES = tuple("bin da de del den der di du la le van von".split())

# Stop words that are capitalised in headings and at the start of sentences but are not names.
FUNCTION_WORDS = frozenset(
    """and are as at but by for from had has in is it of on or said says she that the then they this
    was we were when who with""".split()
)

# Russian and Greek surname suffixes that indicate gender.
GENDERED_ENDINGS = tuple("ова ева ина ская ов ев ин ский ου ος ης".split())

# Chinese names: common surnames, given-name characters, and the titles that follow a name.
HAN_CHARACTERS = {
    SURNAME: "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗",
    FEMALE: "芳娜敏静丽娟霞婷",
    MALE: "伟强磊军勇杰涛刚",
}
HAN_TITLES = {"先生": MALE, "女士": FEMALE, "小姐": FEMALE}

GIVEN_NAMES = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given_names.items()
    for name in names.split()
}
