"""All names, addresses, numbers and credentials in this module are synthetic test data."""

import ipaddress
import re

import pytest

from foldcensus.llm import queries
from foldcensus.llm.entities import GIVEN_NAMES, may_contain_entities
from foldcensus.llm.surrogates import replace_entities
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table_rows

SECRET = b"made up for the tests"
TEXTS = [
    "Anna Novak met Mr. Weiss. Later Novak and Anna left.",
    "Ms Novak|Ольга Петрова|Иван Петров|Νικόλαος Παππάς",
    "jo.77@mail.example.org|JO.77@MAIL.EXAMPLE.ORG|jo.78@mail.example.org",
    "+1 (202) 555-0143|202.555.0143|+49 30 1234567|123-45-6789",
    "4111111111111111|4111 1111 1111 1111|4111111111111112|192.0.2.17",
    'api_key = "00ff00ff00ff00ff00ff"',
    "Version 1.2.3.4.5 of the General Public License, 2021, costs 1234567890123456.",
    None,
    "",
    generate_text(100_000, 1) + " jo.77@mail.example.org",
]
ROWS = [*enumerate(TEXTS), (None, TEXTS[2]), (None, TEXTS[2])]


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


def passes_luhn(number):
    return (
        sum(sum(divmod(int(d) << i % 2, 10)) for i, d in enumerate(reversed(number)))
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def rewritten(spark):
    return replace_entities(
        with_conflicting_columns(make_documents_df(spark, ROWS)), SECRET
    ).collect()


@pytest.fixture(scope="module")
def texts(rewritten):
    return {row.doc_id: row.text for row in rewritten}


def test_names_preserve_gender_script_and_coreference(texts):
    match = re.fullmatch(
        r"(\w+) (\w{5}) met Mr\. (\w{5})\. Later \2 and \1 left\.", texts[0]
    )
    given_name, surname, other_surname = match.groups()
    assert given_name in GIVEN_NAMES["Latin", "female"] and given_name != "Anna"
    assert len({surname, other_surname, "Novak", "Weiss"}) == 4 and surname.istitle()
    titled_name, cyrillic_female, cyrillic_male, greek_male = (
        name.split() for name in texts[1].split("|")
    )
    assert titled_name == ["Ms", surname]
    assert (
        cyrillic_female[0] in GIVEN_NAMES["Cyrillic", "female"]
        and cyrillic_female[1] == cyrillic_male[1] + "а"
    )
    assert (
        cyrillic_male[0] in GIVEN_NAMES["Cyrillic", "male"]
        and cyrillic_male[1] != "Петров"
    )
    assert re.fullmatch("[А-Я][а-я]{3}ов", cyrillic_male[1])
    assert greek_male[0] in GIVEN_NAMES["Greek", "male"] and re.fullmatch(
        "[Α-Ω][ά-ω]{5}", greek_male[1]
    )


def test_values_preserve_format_and_coreference(texts):
    assert [shape(texts[i]) for i in (2, 3, 5)] == [shape(TEXTS[i]) for i in (2, 3, 5)]
    for i in (2, 3, 5):
        assert not set(texts[i].split("|")) & set(TEXTS[i].split("|"))
    email, uppercase_email, similar_email = texts[2].split("|")
    assert email == uppercase_email.lower() != similar_email and email.endswith(".org")
    assert texts[9] == TEXTS[9].replace("jo.77@mail.example.org", email)
    full_phone, dotted_phone, german_phone, _ = (
        re.sub(r"\D", "", number) for number in texts[3].split("|")
    )
    assert (
        full_phone == "1" + dotted_phone
        and dotted_phone[0] > "1"
        and german_phone.startswith("49")
    )
    card, spaced_card, invalid_card, ip_address = texts[4].split("|")
    assert card == spaced_card.replace(" ", "") != "4111111111111111"
    assert (
        card.startswith("4")
        and passes_luhn(card)
        and invalid_card == "4111111111111112"
    )
    assert ipaddress.IPv4Address(ip_address) != ipaddress.IPv4Address("192.0.2.17")
    assert re.fullmatch('api_key = "[0-9a-f]{20}"', texts[5])


def test_ibans_and_addresses_preserve_validity_and_coreference(spark):
    originals = [
        "DE89 3704 0044 0532 0130 00|DE89370400440532013000|GB82 WEST 1234 5698 7654 32",
        "Pay to ES91 2100 0418 4502 0005 1332 EUR 20.",
        "2001:db8::8:17|2001:0DB8:0:0:0:0:0008:0017|2001:db8::8:18",
        "At 12 Quill Lane, not 14 Quill Lane but 12 Quill Lane or 221b Old Mill Road.",
        "DE89 3704 0044 0532 0130 01 at 2021:10:30, std::map, 12 Angry Geese in 3 Streets",
    ]
    replaced = dict(
        replace_entities(make_documents_df(spark, originals), SECRET)
        .select("doc_id", "text")
        .collect()
    )
    assert [shape(replaced[i]) for i in (0, 1, 3)] == [
        shape(originals[i]) for i in (0, 1, 3)
    ]
    spaced_iban, compact_iban, british_iban = replaced[0].replace(" ", "").split("|")
    spanish_iban = re.fullmatch(r"Pay to (.*) EUR 20\.", replaced[1])[1].replace(
        " ", ""
    )
    assert spaced_iban == compact_iban
    for country, iban in {
        "DE": compact_iban,
        "GB": british_iban,
        "ES": spanish_iban,
    }.items():
        assert iban.startswith(country) and iban not in "".join(originals).replace(
            " ", ""
        )
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    compressed_ip, expanded_ip, adjacent_ip = map(
        ipaddress.IPv6Address, replaced[2].split("|")
    )
    assert (
        adjacent_ip
        != compressed_ip
        == expanded_ip
        != ipaddress.IPv6Address("2001:db8::8:17")
    )
    street_match = re.fullmatch(
        r"At (.*) Lane, not (.*) Lane but \1 Lane or [1-9].* Road\.", replaced[3]
    )
    assert street_match[1] != street_match[2] and not re.search(
        "Quill|Old Mill", replaced[3]
    )
    assert replaced[4] == originals[4]


def test_prefilter_matches_each_entity_format_in_isolation(spark):
    values = (
        f"jo@example.org|token: abcdefg1|password=abcdefg1|ghp_{'a' * 16}|AKIA{'A' * 16}|"
        "DE89370400440532013000|4111111111111111|192.0.2.17|2001:db8::1|123-45-6789|"
        "(202) 555-0143|+49 30 1234567|12 Quill Lane|Mr Weiss|Ольга Петрова"
    ).split("|")
    docs_df = make_documents_df(
        spark, values + [f"see {value} for more" for value in values]
    )
    assert docs_df.filter(~may_contain_entities(docs_df["text"])).collect() == []


def test_handles_edge_cases_and_empty_input(spark, rewritten, texts):
    assert len(rewritten) == len(ROWS) and {row.serial for row in rewritten} == {
        "extra"
    }
    assert [texts[i] for i in (6, 7, 8, None)] == [*TEXTS[6:9], texts[2]]
    counts = {row.doc_id: row.n_replaced for row in rewritten}
    assert [counts[i] for i in range(len(TEXTS))] == [5, 7, 3, 4, 3, 1, 0, 0, 0, 1]
    assert replace_entities(make_documents_df(spark, []), SECRET).collect() == []


def test_surrogates_are_deterministic_per_secret(spark, texts):
    docs_df = make_documents_df(spark, [TEXTS[2]])
    assert replace_entities(docs_df, SECRET).first().text == texts[2]
    assert replace_entities(docs_df, b"another").first().text != texts[2]


def test_surrogates_do_not_collide_in_small_value_space(spark):
    surnames = [consonant + vowel for consonant in "BCDFGHJKL" for vowel in "aeiou"]
    rows = replace_entities(
        make_documents_df(spark, [f"Mr {name}" for name in surnames]), SECRET
    ).collect()
    surrogates = {row.text.removeprefix("Mr ") for row in rows}
    assert len(surrogates) == len(surnames) and not surrogates & set(surnames)


def test_replaces_only_pii_in_sample(spark, sample_dir):
    pii_pattern = re.compile(
        r'\S+@\S+|\(\d{3}\) \d+-\d+|\d+(?:\.\d+){3}|"\w{40}"|\b[2-6]\d{15}\b'
    )
    rows = collect_by_id(queries.pseudonymised_texts(spark, sample_dir))
    for doc in read_table_rows(sample_dir, "documents"):
        pii_values = pii_pattern.findall(doc["text"])
        text = rows[doc["doc_id"]].text
        assert pii_values or text == doc["text"]
        for value in pii_values:
            if value.isdigit() and not passes_luhn(value):
                assert value in text
            elif not value.isdigit() or value[0] == "4":
                assert value not in text
