"""Synthetic training passages for the PII detection model. All names and numbers are fictitious.

Entities and hard negatives are embedded in random filler text, so that the model learns formats
and context cues rather than the vocabulary of any one language.
"""

from __future__ import annotations

import random
import re
import string

from salesmart.llm.pii_patterns import Span, passes_luhn

# Template syntax: # is a digit, % a digit from 2 to 9, ^ an uppercase letter, w a word,
# W a capitalised word, b an integer up to 255, B an integer above 255, h a hexadecimal digest,
# and {x|y} a choice between literals.
_MONTH = "{January|February|March|April|May|June|July|August|September|October|November|December}"
_STREET = "{Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Way|Court|Place}"
_DOMAIN = "{com|org|net|de|fr|es|io|edu}"
_DATES = (
    "19##-0%-1#",
    "1#/0%/19##",
    "1#.0%.19##",
    f"% {_MONTH} 19##",
    f"{_MONTH} 1#, 19##",
)
_CARDS = (
    "%###############",
    "%### #### #### ####",
    "%###-####-####-####",
    "3### ###### #####",
)

# Maps each entity type to its context prefixes and value templates.
_ENTITIES = {
    "email": (
        ("", "", "", "Email: ", "write to "),
        (
            f"w@w.{_DOMAIN}",
            f"w.w@w.{_DOMAIN}",
            f"W.W@w-w.{_DOMAIN}",
            f"w{{.|_|-|}}##@w{{|1|2}}.w.{_DOMAIN}",
            f"w at w dot {_DOMAIN}",
            f"w dot w at w dot {_DOMAIN}",
            f"w {{[at]|(at)}} w {{[dot]|(dot)}} {_DOMAIN}",
            f"w{{[at]|(at)| [at] | (at) | @ }}w.{_DOMAIN}",
        ),
    ),
    "ip": (("", "", "IP ", "from "), ("b.b.b.b", "b.b.b.b", "b[.]b[.]b[.]b")),
    "card": (("", "", "card ", "Visa "), _CARDS),
    "phone": (
        ("", "", "call ", "Tel: ", "Phone: "),
        (
            "+# (###) ###-####",
            "+## ## #### ####",
            "+## ### #######",
            "(###) ###-####",
            "%##-###-####",
            "%##.###.####",
            "0## #### ####",
            "0# ## ## ## ##",
        ),
    ),
    "person": (
        (
            "Mr. ",
            "Mrs. ",
            "Ms. ",
            "Dr. ",
            "Prof. ",
            "Mr ",
            "Mrs ",
            "Ms ",
            "Dr ",
            "Herr ",
            "Frau ",
        )
        + ("Mme ", "Sr. ", "Sra. ", "my name is ", "Name: "),
        ("W", "W W", "W W", "W ^. W", "W W-W"),
    ),
    "address": (
        ("", "lives at ", "Address: "),
        (f"b W {_STREET}", f"B W {_STREET}", f"b W W {_STREET}"),
    ),
    "national_id": (("", "SSN ", "SSN: "), ("%##-##-####",)),
    "iban": (
        ("", "IBAN ", "IBAN: "),
        (
            "^^## #### #### #### #### ##",
            "^^####################",
            "^^## ^^^^ #### #### #### ##",
        ),
    ),
    "birth_date": (("born ", "born on ", "DOB: ", "date of birth: "), _DATES),
}

_HARD_NEGATIVES = (
    *_DATES,
    *("b", "B", "b.", "b b", "19##", "19##-20##", "%.#", "%.##.#"),
    *("B.B.b.b", "b.b.B.b", "b.b.b.b.b"),
    *(
        "{Version|version|release|Chapter|page|Table} %{|.0|.1}",
        "^^ ^^-^^ %.#",
        "W W W, W %.#",
    ),
    *("{$|€|}%##.##", "%,###,###", "1#:##", "1#:##:##", "b{%| km| kg}", "B W", "b W W"),
    *(
        "{order|invoice|ticket|No.} ######",
        "##########",
        "ISBN 978-#-###-#####-#",
        'w = "h"',
        "h",
    ),
    *(
        "W W",
        "W W W",
        f"w.{_DOMAIN}",
        "@w",
        "w at w",
        "at W W",
        "{on|since|until} 20##-0%-1#",
    ),
    *("{is|was|by} W", "w: W", "w. W", "{the name is} w"),
    # Short sentences, headings and lists where a capitalised word could be mistaken for an honorific.
    *("W. W", "W. W W", "W. W W. W W", "W. W. W. W", "W W. W W. W", "w. W W", "W: W W"),
)
_ONSETS = ("", *"bcdfghklmnprstv")
_RHYMES = ("a", "en", "i", "or", "é")
_SYLLABLES = [onset + rhyme for onset in _ONSETS for rhyme in _RHYMES]
_COMMON_WORDS = (
    "the",
    "is",
    "at",
    "on",
    "to",
    "from",
    "of",
    "and",
    "a",
    "de",
    "la",
    "der",
    "st",
)


def generate_synthetic_passages(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate short passages, each paired with its labelled PII spans."""
    rng = random.Random(seed)
    return [_generate_passage(rng) for _ in range(count)]


def _generate_passage(rng: random.Random) -> tuple[str, list[Span]]:
    text, spans = _generate_filler(rng, 0), []
    for _ in range(rng.randint(1, 2)):
        if rng.random() < 0.55:
            entity_type = rng.choice([*_ENTITIES, "email", "phone", "person", "person"])
            prefixes, templates = _ENTITIES[entity_type]
            text += rng.choice(prefixes)
            value = (
                _generate_card_number(rng, True)
                if entity_type == "card"
                else _fill_template(rng.choice(templates), rng)
            )
            spans.append(Span(entity_type, len(text), len(text) + len(value)))
        elif rng.random() < 0.15:
            value = _generate_card_number(rng, False)
        else:
            value = _fill_template(rng.choice(_HARD_NEGATIVES), rng)
        text += value + rng.choice((" ", " ", " ", ". ", ", ", ".\n", "!! ", " | "))
        text += _generate_filler(rng, 1, capitals=not text[-2].isalnum())
    return text if rng.random() < 0.8 or not spans else text[: spans[-1].end], spans


def _generate_filler(rng: random.Random, min_words: int, capitals: bool = True) -> str:
    words = []
    for _ in range(rng.randint(min_words, 3)):
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.4 else _word(rng)
        if (capitals or words) and rng.random() < 0.25:
            word = rng.choice((word.title(), word.title(), word.upper()))
        noise = rng.choice("!#$%&*-=?") * rng.randint(1, 3)
        words.append(f"{word}{rng.choice(('',) * 12 + ('.', ',', noise))} ")
    return "".join(words)


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))


def _generate_card_number(rng: random.Random, luhn_valid: bool) -> str:
    template = rng.choice(_CARDS)
    while True:
        number = _fill_template(template, rng)
        if passes_luhn(re.sub("[ -]", "", number)) == luhn_valid:
            return number


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: rng.choice(string.digits[2:]),
        "^": lambda: rng.choice(string.ascii_uppercase),
        "w": lambda: _word(rng),
        "W": lambda: _word(rng).title(),
        "b": lambda: str(rng.randint(0, rng.choice((9, 99, 255, 255)))),
        "B": lambda: str(rng.randint(256, rng.choice((999, 9999)))),
        "h": lambda: rng.choice((str.lower, str.upper))(rng.randbytes(10).hex()),
    }

    def expand_placeholder(match: re.Match) -> str:
        return rng.choice(match[1].split("|")) if match[1] else generators[match[0]]()

    return re.sub(
        r"\{(.+?)\}|[#%^]|(?<![A-Za-z])[wWbBh](?![A-Za-z])",
        expand_placeholder,
        template,
    )
