"""Text normalization that reverses filter evasion such as homoglyphs and leetspeak."""

from __future__ import annotations

import re
import unicodedata

# Maps Cyrillic and Greek homoglyphs to the Latin letters they resemble.
_HOMOGLYPHS = str.maketrans(
    "авекмнорстухѕіјԁԛԝαβεζηικμνορτυχ",
    "abekmhopctyxsijdqwabezhikmnoptyx",
)
# Maps leetspeak digits and symbols to the letters they represent.
_LEET_SUBSTITUTIONS = bytes.maketrans(
    b"0134578@$!",
    b"oieastbasi",
)
# Maps ambiguous characters, which resemble two letters, to the alternate letter.
_ALTERNATE_SUBSTITUTIONS = str.maketrans(
    "1ημνυ",
    "lnuvu",
)
_LEET_SYMBOLS = "@$!"
_INVISIBLE_CATEGORIES = ("Mn", "Me", "Cf")
# Matches standalone numbers, and a word's trailing symbols or leading exclamation marks.
_NON_LEET_PATTERN = re.compile(
    rb"[0-9](?<= .)[0-9]*+(?= )|[@$!](?<![@$!].)[@$!]*+(?= )|!(?<= .)!*+"
)
# Matches a maximal run of ambiguous characters adjacent to a Latin letter.
_AMBIGUOUS_CHARS_PATTERN = re.compile(
    r"[1ημνυ](?<![1ημνυ].)(?:(?<=[A-Za-z].)[1ημνυ]*+|[1ημνυ]*+(?=[A-Za-z]))"
)
# Matches the Unicode name of a Latin letter variant: stroked, dotless, boxed or small capital.
_LATIN_VARIANT = re.compile(r"LATIN .*?LETTER (?:\w+ )*?([A-Z])(?: WITH .*)?$")


class _CharacterFoldingTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        decomposed = (
            unicodedata.normalize("NFKD", chr(code_point))
            .casefold()
            .translate(_HOMOGLYPHS)
        )
        self[code_point] = "".join(
            char if char.isalnum() or char in _LEET_SYMBOLS else " "
            for char in map(_get_base_letter, decomposed)
            if unicodedata.category(char) not in _INVISIBLE_CATEGORIES
        )
        return self[code_point]


_FOLDING_TABLE = _CharacterFoldingTable()


def fold(text: str) -> str:
    """Normalize text to lowercase words, with a single space before and after each.

    Strips accents and invisible characters, maps styled letters and homoglyphs to plain Latin
    letters, and decodes leetspeak digits and symbols inside words.
    """
    normalized = _NON_LEET_PATTERN.sub(
        b" ", f" {text.translate(_FOLDING_TABLE)} ".encode()
    )
    return b" ".join(
        [b"", *normalized.translate(_LEET_SUBSTITUTIONS).split(), b""]
    ).decode()


def normalize_text_variants(text: str) -> list[str]:
    """Return the folded text, plus an alternate variant if a word such as "ki11" is ambiguous.

    Word offsets are identical in both variants.
    """
    alternate = _AMBIGUOUS_CHARS_PATTERN.sub(
        lambda match: match[0].translate(_ALTERNATE_SUBSTITUTIONS), text
    )
    return [fold(text)] if alternate == text else [fold(text), fold(alternate)]


def _get_base_letter(character: str) -> str:
    match = _LATIN_VARIANT.search(unicodedata.name(character, ""))
    return match[1].lower() if match else character
