"""Test PII pseudonymization with surrogates. All names, addresses and numbers are synthetic."""

import ipaddress
import re

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    read_column_by_doc_id,
)
from tests.support import get_physical_plan
from tradeyard.errors import DataQualityError
from tradeyard.llm import surrogates
from tradeyard.llm.entity_types import GIVEN_NAMES, EntityType
from tradeyard.llm.queries import surrogate_texts
from tradeyard.llm.surrogates import SECRET_CONFIG_KEY, pseudonymize_pii
from tradeyard.runtime.session import session_settings

# Maps each PII mention to its entity type and the regex that its surrogate must match.
FORMATS = {
    "jo.81@mail.example.com": ("email", r"[a-z]{2}\.\d\d@[a-z]+\.example\.org"),
    "иван@example.com": ("email", r"[а-я]{4}@[a-z]+\.example\.org"),
    "+1 (202) 555-0143": ("phone", r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}"),
    "+45 12 34 56 78": ("phone", r"\+45( \d\d){4}"),
    "01 99 00 12 34": ("phone", r"0\d( \d\d){4}"),
    "192.0.2.17": ("ipv4", r"\d+(\.\d+){3}"),
    "2001:db8::17": ("ipv6", r"2001:db8(:[0-9a-f]{4}){6}"),
    "4111 1111 1111 1111": ("card", r"4\d{3}( \d{4}){3}"),
    "GB82 WEST 1234 5698 7654 32": ("iban", r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d"),
    "000-12-3456": ("national_id", r"\d{3}-\d\d-\d{4}"),
    "00:00:5E:00:53:AF": ("mac", r"02(:[0-9A-F]{2}){5}"),
    "221 Old Mill Road": ("street", r"[1-9]\d\d [A-Z][a-z]+ [A-Z][a-z]+ Road"),
    "Musterstraße 12": ("street", r"[A-Z][a-z]+straße [1-9]\d"),
    "Dr. Anna Berg": ("person", r"Dr\. [A-Z][a-z]+ [A-Z][a-z]+"),
    "Ольга Смирнова": ("person", r"[А-Я][а-я]+ [А-Я][а-я]+ова"),
    "Νίκος Παπαδόπουλος": ("person", r"\w+ [Α-Ω][α-ω]+όπουλος"),
}


def pseudonymize_texts(spark, texts, key="a key for tests"):
    return collect_by_doc_id(
        pseudonymize_pii(make_documents_df(spark, texts), key=key), "text"
    )


def extract_digits(text):
    return re.sub(r"\D", "", text)


@pytest.fixture
def three_digit_codes(monkeypatch):
    """Patch in a single entity type with a small value space to force surrogate collisions."""
    monkeypatch.setattr(
        surrogates, "entity_types", lambda *_: [EntityType("code", r"#\d{3}")]
    )


def test_surrogates_preserve_entity_type_and_format_and_pass_validation(spark):
    result_df = pseudonymize_pii(
        make_documents_df(spark, [f"😀 ({mention})." for mention in FORMATS]), key="k"
    )
    surrogate_by_type = {}
    rows = collect_by_doc_id(result_df, "text", "entity_kinds")
    for (original, (entity_type, pattern)), (text, detected_types) in zip(
        FORMATS.items(), rows
    ):
        assert (
            detected_types == [entity_type]
            and original not in text
            and re.fullmatch(rf"😀 \({pattern}\)\.", text)
        ), text
        surrogate_by_type[entity_type] = text[3:-2]
    assert ipaddress.ip_address(surrogate_by_type["ipv4"]) and ipaddress.ip_address(
        surrogate_by_type["ipv6"]
    )
    luhn_terms = [
        int(digit) * (2 - i % 2)
        for i, digit in enumerate(extract_digits(surrogate_by_type["card"]))
    ]
    assert sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0
    iban = surrogate_by_type["iban"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_entity_variants_share_a_surrogate_and_names_preserve_gender(spark):
    texts = [
        "Jo@Example.com|+1 (202) 555-0143|4111-1111-1111-1111|Anna Berg|Иван Смирнов|2001:db8::1",
        "jo@example.com|202.555.0143|4111111111111111|Mr Berg|Ольга Смирнова|2001:DB8:0:0:0:0:0:01",
        "Peter Berg|Anna Lund",
    ]
    first, second, third = (
        text.split("|") for text in pseudonymize_texts(spark, texts)
    )
    assert first[0] == second[0] and first[5] == second[5]
    assert (
        extract_digits(first[1]) == "1" + extract_digits(second[1])
        and extract_digits(first[2]) == second[2]
    )
    anna, mr_berg, ivan, olga, peter, other_anna = (
        name.split() for name in (first[3], second[3], first[4], second[4], *third)
    )
    assert (
        anna[1] == mr_berg[1] == peter[1] != other_anna[1] and olga[1] == ivan[1] + "а"
    )
    assert (
        anna[0] == other_anna[0] != "Anna"
        and anna[0] in GIVEN_NAMES["latin", "female"].split()
    )
    assert peter[0] in GIVEN_NAMES["latin", "male"].split()
    assert olga[0] in GIVEN_NAMES["cyrillic", "female"].split()


def test_partial_name_resolves_to_full_name_in_same_document(spark):
    story = "Berg came. Anna Berg met Peter. Anna's dog bit BERG near Bergen, said Berg"
    texts = [
        story,
        "Иван Смирнов ушёл. Смирнов спал",
        "Berg and Anna are only words here",
    ]
    english, russian, unrelated = pseudonymize_texts(spark, texts)
    pattern = (
        r"(\w+) came\. (\w+) \1 met (\w+)\. \2's dog bit (\w+) near Bergen, said \1"
    )
    berg, anna, peter, uppercase_berg = re.fullmatch(pattern, english).groups()
    assert (
        berg != "Berg"
        and anna != "Anna"
        and peter != "Peter"
        and uppercase_berg == berg.upper()
    )
    assert (
        re.fullmatch(r"\w+ (\w+) ушёл\. \1 спал", russian) and "Смирнов" not in russian
    )
    assert unrelated == texts[2]


def test_each_name_token_gets_its_own_surrogate(spark):
    texts = [
        "Dr. Kim Berg",
        "Dr. Lee Berg",
        "Mr Berg",
        "Anna Kim Berg",
        "jo@example.com Berg",
    ]
    kim, lee, mr_berg, anna, unrelated = (
        text.split() for text in pseudonymize_texts(spark, texts)
    )
    assert kim[2] == lee[2] == mr_berg[1] == anna[2] != "Berg" == unrelated[1]
    assert anna[1] == kim[1] and len({"Kim", "Lee", kim[1], lee[1], kim[2]}) == 5


def test_token_can_be_both_given_name_and_surname(spark):
    (text,) = pseudonymize_texts(spark, ["Anna Thomas, Thomas Berg, Thomas"])
    assert re.fullmatch(r"\w+ (\w+), \w+ \w+, \1", text) and "Thomas" not in text


def test_street_and_mac_address_variants_share_a_surrogate(spark):
    texts = [
        "12 Mill Street|Musterstraße 7|00:00:5e:00:53:af",
        "12 Mill St|Musterstr. 7|00-00-5E-00-53-AF",
        "12 Mill Road|Musterweg 7|00:00:5e:00:53:b0",
    ]
    first, second, unrelated = (
        text.split("|") for text in pseudonymize_texts(spark, texts)
    )
    assert (
        first[0] == second[0] + "reet"
        and first[1].replace("straße", "str.") == second[1]
    )
    assert first[2] == second[2].lower().replace("-", ":")
    assert not set(first) & {*unrelated, *texts[0].split("|")}


def test_texts_without_pii_are_unchanged(spark):
    lookalikes = (
        "4111111111111112 1.2.3.4.5 300.1.1.1 Version 2.0 2021-07-03 12:30:45 Anna sang"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        lookalikes,
        "GB00WEST12345698765432",
        "a." * 20_000,
        "1 " * 20_000,
    ]
    assert pseudonymize_texts(spark, texts) == texts


def test_long_text_is_fully_pseudonymized(spark):
    (text,) = pseudonymize_texts(spark, ["4111111111111112 192.0.2.1, " * 3000 + "end"])
    assert (
        "192.0.2.1," not in text
        and len(set(text.split())) == 3
        and len(text.split()) == 6001
    )


def test_surrogates_are_deterministic_per_secret_key(spark):
    (first,) = pseudonymize_texts(spark, ["192.0.2.1"], "one")
    with session_settings(spark, {SECRET_CONFIG_KEY: "one"}):
        assert pseudonymize_texts(spark, ["other text", "192.0.2.1"], None)[1] == first
    assert (
        pseudonymize_texts(spark, ["192.0.2.1"], None)
        == pseudonymize_texts(spark, ["192.0.2.1"], None)
        != [first]
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_collisions_are_resolved_across_the_corpus(
    spark, three_digit_codes, broadcast_limit
):
    codes = [f"#{number:03d}" for number in range(80)]
    texts = [*codes, " ".join(codes), " ".join(codes), "none", None]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        *single_codes, combined, duplicate, no_pii_text, null_text = pseudonymize_texts(
            spark, texts
        )
    assert len(set(single_codes)) == len(codes) and not set(single_codes) & set(codes)
    assert combined == duplicate == " ".join(single_codes) and (
        no_pii_text,
        null_text,
    ) == ("none", None)


def test_raises_when_surrogate_values_are_exhausted(
    spark, three_digit_codes, monkeypatch
):
    monkeypatch.setattr(surrogates, "MOST_ATTEMPTS", 2)
    with pytest.raises(DataQualityError, match="1000 entities"):
        pseudonymize_texts(spark, [f"#{number:03d}" for number in range(1000)])


def test_report_replaces_sample_pii_without_python_udfs(spark, sample_dir):
    pii_pattern = re.compile(r"\S+@\S+\.com|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+")
    texts = list(read_column_by_doc_id(sample_dir, "documents", "text").values())
    report_df = surrogate_texts(spark, sample_dir)
    rows = collect_by_doc_id(report_df, "text", "n_replaced")
    assert sum(count for _, count in rows) > 0
    for original, (pseudonymized, count) in zip(texts, rows, strict=True):
        assert not any(
            mention in pseudonymized for mention in pii_pattern.findall(original)
        )
        assert (pseudonymized == original) == (count == 0) and (
            count == 0 or re.search(r"\d", original)
        )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange hash", get_physical_plan(report_df)
    )
