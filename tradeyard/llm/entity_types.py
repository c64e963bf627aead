"""PII entity types: how each is detected, normalized, pseudonymized and formatted.

A surrogate is generated from a *shape*: a template in which each key of ``ALPHABETS`` is a
placeholder for a random character and everything else is literal. A shape reveals only the format.
"""

from __future__ import annotations

import hmac
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    initcap,
    length,
    lit,
    lower,
    overlay,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    reverse,
    rpad,
    size,
    split,
    str_to_map,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
)

from tradeyard.llm.columns import let

ALPHABETS = {
    "D": "0123456789",
    "N": "23456789",
    "H": "0123456789abcdef",
    "C": "bdfghjklmnprstvz",
    "V": "aeiou",
    "K": "бвгдзклмнпрстфх",
    "A": "аеиоу",
    "G": "βγδζθκλμνπρτφχ",
    "E": "αειου",
}
# Common given names by script and gender. Each name is replaced by another from the same list.
GIVEN_NAMES = {
    ("latin", "female"): """
        Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Hannah Ingrid
        Isabel Jane Jennifer Julia Karen Laura Linda Maria Marie Mary Mette Olivia Sarah Sofia Susan
    """,
    ("latin", "male"): """
        Andreas Antonio Carlos Charles Daniel David George Hans Henrik Jacques James Javier John
        José Joseph Juan Klaus Lars Louis Michael Miguel Paul Peter Pierre Richard Robert Thomas
        William
    """,
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("greek", "female"): "Αικατερίνη Άννα Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    (
        "greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}
_TITLE_PATTERN = (
    r"(?:(?:Mrs?|Ms|Dr|Prof|Sra?)\.? |(?:Miss|Herr|Frau|Madame|Monsieur|Señora?) )"
)
# Maps feminine surname suffixes to their masculine forms.
_GENDERED_SUFFIXES = {
    "ова": "ов",
    "ева": "ев",
    "ина": "ин",
    "ская": "ский",
    "οπούλου": "όπουλος",
    "άκη": "άκης",
    "ίδου": "ίδης",
}
# Maps street type abbreviations and spelling variants to their canonical forms.
_STREET_SPELLINGS = {
    "ave": "avenue",
    "blvd": "boulevard",
    "rd": "road",
    "st": "street",
    "str.": "straße",
    "strasse": "straße",
}
WORD_START = r"(?<![\p{L}\p{N}_])"
_NUMBER_END = r"(?![\w@]|[.-]\d)"


class EntityType:
    """Base class for PII types. By default, an entity is a number with all its digits replaced.

    ``pattern`` detects mentions in a text. If it depends on the preceding context, ``form`` is the
    pattern that matches a mention in isolation.
    """

    def __init__(self, name: str, pattern: str, form: str | None = None) -> None:
        self.name = name
        self.pattern = pattern
        self.form = form or pattern

    def is_genuine(self, identity: Column) -> Column:
        """Return whether a match passes validation that a regex cannot do, such as a checksum."""
        return lit(True)

    def identity(self, mention: Column) -> Column:
        """Normalize a mention to the canonical form shared by all mentions of the entity."""
        return _extract_digits(mention)

    def shape(self, identity: Column) -> Column:
        """Return the format template for the surrogate."""
        return repeat(lit("D"), length(identity))

    def widened(self, shape: Column, attempt: Column) -> Column:
        """Return the shape for a retry, with a larger value space if the format allows it."""
        return shape

    def completed(self, filled_shape: Column) -> Column:
        """Convert a filled shape to a valid identity, for example by adding check digits."""
        return filled_shape

    def written_like(self, mention: Column, surrogate: Column) -> Column:
        """Format the surrogate identity to match the original mention."""
        return _overlay_surrogate(mention, surrogate, "[0-9]")


class Email(EntityType):
    """An email address. Surrogates keep the local part's format, with a reserved example domain."""

    def __init__(self) -> None:
        local_char = r"[\p{L}\p{N}._%+-]"
        label = r"[\p{L}\p{N}-]{1,63}+"
        super().__init__(
            "email", rf"{local_char}{{1,64}}+@(?:{label}\.){{1,8}}\p{{L}}{{2,24}}+"
        )

    def identity(self, mention: Column) -> Column:
        return lower(mention)

    def shape(self, identity: Column) -> Column:
        local_part = substring_index(identity, "@", 1)
        char_classes = {
            "V": "[aeiou]",
            "A": "[аеёиоуыэюя]",
            "K": r"\p{IsCyrillic}",
            "E": "[αεηιουω]",
            "G": r"\p{IsGreek}",
            "D": r"\p{N}",
            "C": r"[\p{L}&&[^A-Z]]",
        }
        for placeholder, char_class in char_classes.items():
            local_part = regexp_replace(local_part, char_class, placeholder)
        return concat(local_part, lit("@CVCVCVCV.example.org"))

    def written_like(self, mention: Column, surrogate: Column) -> Column:
        return _match_case(mention, surrogate)


class Phone(EntityType):
    """A phone number. Surrogates keep the country or trunk prefix and the punctuation."""

    def __init__(self) -> None:
        international = r"\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12}"
        north_american = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        with_trunk = r"0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{3,4} ?\d{3,4}"
        formats = "|".join([north_american, international, with_trunk])
        super().__init__("phone", f"(?:{formats}){_NUMBER_END}")

    def identity(self, mention: Column) -> Column:
        return _extract_digits(
            regexp_replace(mention, r"^(?:\+(?:[17]|\d\d)(?: ?\(0\))?|1\D|0)", "")
        )

    def shape(self, identity: Column) -> Column:
        return rpad(lit("NDDN"), length(identity), "D")


class Card(EntityType):
    """A Luhn-valid card number. Surrogates are also valid and keep the major industry digit."""

    def __init__(self) -> None:
        grouped = r"\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{4,5}"
        super().__init__(
            "card", rf"(?<!\d[.,])[2-6](?:\d{{12,18}}|{grouped}){_NUMBER_END}"
        )

    def is_genuine(self, identity: Column) -> Column:
        return _luhn_remainder(identity) == 0

    def shape(self, identity: Column) -> Column:
        return rpad(substring(identity, 1, 1), length(identity) - 1, "D")

    def completed(self, filled_shape: Column) -> Column:
        check_digit = (10 - _luhn_remainder(concat(filled_shape, lit("0")))) % 10
        return concat(filled_shape, check_digit.cast("string"))


class Iban(EntityType):
    """An IBAN that passes the mod-97 check. Surrogates also pass it and keep the country code."""

    def __init__(self) -> None:
        account = r"[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?"
        super().__init__("iban", rf"[A-Z]{{2}}\d\d(?:{account})(?!\w)")

    def is_genuine(self, identity: Column) -> Column:
        return _iban_remainder(identity) == 1

    def identity(self, mention: Column) -> Column:
        return lower(replace(mention, lit(" ")))

    def shape(self, identity: Column) -> Column:
        account = regexp_replace(substring(identity, 5, 34), "[0-9]", "D")
        country = substring(identity, 1, 2)
        return concat(country, lit("00"), regexp_replace(account, "[a-z]", "C"))

    def completed(self, filled_shape: Column) -> Column:
        return overlay(
            filled_shape, format_string("%02d", 98 - _iban_remainder(filled_shape)), 3
        )

    def written_like(self, mention: Column, surrogate: Column) -> Column:
        return _overlay_surrogate(mention, upper(surrogate), "[A-Z0-9]")


class Ipv4(EntityType):
    """An IPv4 address. Surrogates are unicast addresses."""

    def __init__(self) -> None:
        octet = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
        super().__init__("ipv4", rf"(?<!\d\.){octet}(?:\.{octet}){{3}}(?!\w|\.\d)")

    def identity(self, mention: Column) -> Column:
        return regexp_replace(mention, r"\b0+(?=\d)", "")

    def shape(self, identity: Column) -> Column:
        return lit("HHHHHHHH")

    def completed(self, filled_shape: Column) -> Column:
        first_octet, *other_octets = (
            conv(substring(filled_shape, pos, 2), 16, 10).cast("int")
            for pos in (1, 3, 5, 7)
        )
        return format_string("%d.%d.%d.%d", first_octet % 223 + 1, *other_octets)

    def written_like(self, mention: Column, surrogate: Column) -> Column:
        return surrogate


class Ipv6(EntityType):
    """An IPv6 address. Surrogates are in the range reserved for documentation."""

    def __init__(self) -> None:
        group = r"\p{XDigit}{1,4}"
        compressed = rf"(?::{group}){{0,6}}:(?::{group}){{1,6}}"
        pattern = rf"[23fF]\p{{XDigit}}{{3}}(?:(?::{group}){{7}}|{compressed})(?![\w:])"
        super().__init__("ipv6", pattern)

    def identity(self, mention: Column) -> Column:
        missing_groups = 9 - size(split(mention, ":"))
        zeros = concat(repeat(lit(":0"), missing_groups), lit(":"))
        return regexp_replace(replace(lower(mention), lit("::"), zeros), r"\b0+\B", "")

    def shape(self, identity: Column) -> Column:
        return lit("2001:db8" + ":NHHH" * 6)

    def written_like(self, mention: Column, surrogate: Column) -> Column:
        return surrogate


class Mac(EntityType):
    """A MAC address. Surrogates are locally administered, so they do not identify a vendor."""

    def __init__(self) -> None:
        octet = r"\p{XDigit}{2}"
        address = f"{octet}(?:(?::{octet}){{5}}|(?:-{octet}){{5}})"
        super().__init__(
            "mac", rf"{address}(?<!\b{octet}[:-].{{17}})(?!\w|[:-]{octet})"
        )

    def identity(self, mention: Column) -> Column:
        return lower(translate(mention, ":-", ""))

    def shape(self, identity: Column) -> Column:
        return lit("02" + "H" * 10)

    def written_like(self, mention: Column, surrogate: Column) -> Column:
        return _overlay_surrogate(
            mention, _match_case(mention, surrogate), r"\p{XDigit}"
        )


class Street(EntityType):
    """A street address with a house number, in English or German/Nordic order.

    Surrogates keep the street type as written and the number of words and digits. The identity
    ends with the canonical street type: "12 Mill St" becomes ``12 mill *|street``.
    """

    def __init__(self) -> None:
        word, number = r"\p{Lu}\p{Ll}{1,30}", r"\d{1,5}+"
        type_words = "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St"
        type_suffixes = r"gade|gasse|gatan|straat|straße|strasse|str\.|vej|weg"
        formats = f"{number} (?:{word}+ ){{1,3}}(?:{type_words})|{word}(?:{type_suffixes}) {number}"
        super().__init__("street", rf"(?:{formats})(?![\p{{L}}\p{{N}}@]|[.-]\d)")
        self._kind = rf"(?i:{type_words}|{type_suffixes})(?=(?: \d+)?$)"

    def identity(self, mention: Column) -> Column:
        street_type = lower(regexp_extract(mention, self._kind, 0))
        address = lower(regexp_replace(mention, self._kind, "*"))
        return concat_ws(
            "|",
            address,
            coalesce(_to_map_literal(_STREET_SPELLINGS)[street_type], street_type),
        )

    def shape(self, identity: Column) -> Column:
        address = substring_index(identity, "|", 1)
        for pattern, placeholders in {
            r"\p{L}+": "CVCVCV",
            r"\b\d": "N",
            r"\d": "D",
        }.items():
            address = regexp_replace(address, pattern, placeholders)
        return concat(address, lit("|"), substring_index(identity, "|", -1))

    def written_like(self, mention: Column, surrogate: Column) -> Column:
        address = initcap(substring_index(surrogate, "|", 1))
        return replace(address, lit("*"), regexp_extract(mention, self._kind, 0))


class Person(EntityType):
    """A surname preceded by a title or a known given name.

    The surname is the entity, so "Anna Berg" and "Dr. Berg" share a surrogate, which keeps the
    script and any gendered suffix. Each given name maps to the next one in a keyed permutation of
    its list, which preserves gender and script and avoids collisions. In "Dr. Kim Berg" the given
    name is unknown, so each of the two words is a separate entity with its own surrogate.
    """

    # Matches any word that could be a standalone name.
    short_form = (
        WORD_START
        + r"(?:O')?\p{Lu}\p{L}{1,33}+(?:-\p{Lu}\p{L}{1,30}+)?(?![\p{L}\p{N}@])"
    )

    def __init__(self, key: bytes, given_names: Mapping[tuple[str, str], str]) -> None:
        self._successors = {}
        for names in given_names.values():
            shuffled = sorted(
                names.split(),
                key=lambda name: hmac.digest(key, name.encode(), "sha256"),
            )
            self._successors |= dict(zip(shuffled, shuffled[1:] + shuffled[:1]))
        self._given = f"(?:(?:{'|'.join(sorted(self._successors))}) )"
        word = r"(?:Mc|Mac|O')?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?(?![\p{L}\p{N}@])"
        # \G anchors at the end of the previous match, so the long lookbehind is rarely evaluated.
        within_name = rf"(?<=\G )(?<=(?:{_TITLE_PATTERN}|{self._given})\p{{Lu}}[\p{{L}}'-]{{1,65}} )"
        prefix = f"{_TITLE_PATTERN}?{self._given}{{1,2}}|{_TITLE_PATTERN}"
        pattern = rf"(?=\p{{Lu}})(?:{prefix}|{within_name}){word}"
        super().__init__("person", pattern, form=f"(?:{prefix})?{word}")

    def identity(self, mention: Column) -> Column:
        surname = lower(
            regexp_replace(mention, f"^{_TITLE_PATTERN}?{self._given}*", "")
        )
        for feminine, masculine in _GENDERED_SUFFIXES.items():
            surname = regexp_replace(surname, f"{feminine}$", masculine)
        return surname

    def shape(self, identity: Column) -> Column:
        stem = (
            when(identity.rlike(r"^\p{IsCyrillic}"), "KAKAKAK")
            .when(identity.rlike(r"^\p{IsGreek}"), "GEGEGEG")
            .otherwise("CVCVCVC")
        )
        suffixes = "|".join(_GENDERED_SUFFIXES.values())
        return concat(stem, regexp_extract(identity, f"({suffixes})$", 1))

    def widened(self, shape: Column, attempt: Column) -> Column:
        return concat(repeat(substring(shape, 1, 2), (attempt / 2).cast("int")), shape)

    def written_like(self, mention: Column, surrogate: Column) -> Column:
        given_name_map = _to_map_literal(self._successors)
        prefix_words = split(
            regexp_extract(mention, f"^{_TITLE_PATTERN}?{self._given}*", 0), " "
        )
        mapped_words = transform(
            prefix_words, lambda word: coalesce(given_name_map[word], word)
        )
        surname = surrogate
        for feminine, masculine in _GENDERED_SUFFIXES.items():
            suffix = when(mention.endswith(feminine), feminine).otherwise(masculine)
            surname = regexp_replace(surname, lit(f"{masculine}$"), suffix)
        return concat(array_join(mapped_words, " "), initcap(surname))

    def renamed(self, word: Column, old_words: Column, new_words: Column) -> Column:
        """Replace a standalone word consistently with the first full name that contains it.

        Other known given names are remapped too, since they could collide with a surrogate.
        """
        replacement = get(
            new_words, array_position(old_words, lower(word)).cast("int") - 1
        )
        return coalesce(
            _match_case(word, replacement),
            _to_map_literal(self._successors)[word],
            word,
        )


def entity_types(
    key: bytes, given_names: Mapping[tuple[str, str], str]
) -> list[EntityType]:
    """Return all entity types, in order of precedence for matches at the same position."""
    # US Social Security numbers, and Danish CPR numbers in two formats.
    id_formats = r"\d{3}-\d\d-\d{4}|\d{6}-\d{4}|\d\d-\d\d-\d\d-\d{4}"
    national_id = EntityType("national_id", f"(?:{id_formats}){_NUMBER_END}")
    structured_types = [
        Email(),
        Iban(),
        Ipv6(),
        Mac(),
        Ipv4(),
        Card(),
        national_id,
        Phone(),
    ]
    return [*structured_types, Street(), Person(key, given_names)]


def _to_map_literal(mapping: Mapping[str, str]) -> Column:
    return str_to_map(lit(",".join(f"{key}:{value}" for key, value in mapping.items())))


def _match_case(mention: Column, surrogate: Column) -> Column:
    return when(mention == upper(mention), upper(surrogate)).otherwise(surrogate)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _overlay_surrogate(mention: Column, surrogate: Column, char_class: str) -> Column:
    """Overwrite the mention's last characters that match ``char_class`` with the surrogate."""

    def replace_char(char: Column, index: Column) -> Column:
        from_end = regexp_count(substr(mention, index + 1), lit(char_class))
        should_replace = char.rlike(char_class) & (from_end <= length(surrogate))
        return when(should_replace, substr(surrogate, -from_end, lit(1))).otherwise(
            char
        )

    return array_join(transform(split(mention, ""), replace_char), "")


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).try_cast("int")

    values = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).try_cast("int")
        return let(
            value, lambda x: (remainder * when(x < 10, 10).otherwise(100) + x) % 97
        )

    rotated = concat(substring(iban, 5, 34), substring(iban, 1, 4))
    return aggregate(split(rotated, ""), lit(0), update_remainder)
