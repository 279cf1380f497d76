import ipaddress
import re
from collections import defaultdict

import pytest

from curbledger import storage
from curbledger.llm.names import GIVEN_NAMES
from curbledger.llm.queries import pseudonymized_documents
from curbledger.llm.surrogates import replace_personal_data
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_df,
    sort_rows,
    read_sample_rows,
    with_clashing_columns,
)

# The key and all names, numbers and addresses in this file are fake test data.
KEY = "not a real key"
TEXTS = {
    "email": "😀 Write to zoë.17@mail.example.com, or ZOË.17@MAIL.EXAMPLE.COM.",
    "phone": "Call +1 (702) 555-0742 or 702.555.0742 or +49 30 1234567.",
    "card": "Pay with 4111111111111111, 4111 1111 1111 1111 or 5500000000000005.",
    "numbers": "From 10.4.200.7 with 078-05-1120.",
    "hosts": "Ping 2001:db8::8a2e:7334, [2001:0DB8:0:0:0:0000:8A2E:7334]:443 or fe80::1: all up.",
    "accounts": "GB82 WEST 1234 5698 7654 32 EUR, GB82WEST12345698765432, DE00370400440532013000.",
    "code": "At 12:30:45 face::add(a[2000::]) gave 2001:db8::/32, 2001:0:0:0:0:0:0:0, DE89 3704.",
    "people": "Mary Smith met Dr. John Smith. SMITH and Mary left; a smith stayed.",
    "elsewhere": "Mr Smith wrote from zoë.17@mail.example.com to Anna O'Neil-Weber.",
    "scripts": "Анна Иванова, Иван Иванов, Ελένη Παπαδάκη",
    "clean": "Version 1.2.3.4.5 of 2024-03-01, Apache License, 999.1.1.1, Emma Emma Emma, a@b.",
    "long": "10.4.200.7 and " * 3000,
    "blob": "Qm9v+A7/" * 100_000,
}


def rewrite_texts(spark, texts, key=KEY):
    """Return the pseudonymized text and its (kind, surrogate) pairs for each input text."""
    rows = sorted(
        replace_personal_data(make_df(spark, enumerate(texts)), key).collect()
    )
    return [
        (r.text, [(kind, r.text[start:end]) for kind, start, end in r.replaced])
        for r in rows
    ]


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10
        == 0
    )


def passes_mod_97(iban):
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


@pytest.fixture(scope="module")
def results(spark):
    return dict(zip(TEXTS, rewrite_texts(spark, TEXTS.values())))


@pytest.fixture(scope="module")
def surrogates(results):
    return {
        name: [value for _, value in replacements]
        for name, (_, replacements) in results.items()
    }


def test_email_surrogates_are_consistent_and_preserve_format_and_case(
    results, surrogates
):
    lower, upper = surrogates["email"]
    assert (
        re.fullmatch(r"\w{3}\.\d\d@[a-z]{4}\.[a-z]{7}\.com", lower)
        and "example" not in lower
    )
    assert (
        results["email"][0] == f"😀 Write to {lower}, or {lower.upper()}."
        and upper.isupper()
    )
    assert surrogates["elsewhere"][1] == lower


def test_numeric_surrogates_preserve_format_and_validity(results, surrogates):
    us_phone, dotted_phone, german_phone = surrogates["phone"]
    assert (
        re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", us_phone) and "0742" not in us_phone
    )
    assert dotted_phone == ".".join(re.findall(r"\d+", us_phone)[1:])
    assert (
        re.fullmatch(r"\+49 \d\d \d{7}", german_phone)
        and german_phone not in TEXTS["phone"]
    )
    card, spaced_card, invalid_card = surrogates["card"]
    assert (
        card != "4111111111111111"
        and card[0] == "4"
        and spaced_card.split(" ")[1] == card[4:8]
    )
    assert passes_luhn(card) and not passes_luhn(invalid_card)
    ip_address, ssn = surrogates["numbers"]
    assert [kind for kind, _ in results["numbers"][1]] == ["ip_address", "ssn"]
    assert re.fullmatch(r"\d\d\.\d\.\d{3}\.\d", str(ipaddress.IPv4Address(ip_address)))
    assert (
        re.fullmatch(r"\d{3}-\d\d-\d{4}", ssn)
        and surrogates["long"] == [ip_address] * 3000
    )


def test_ipv6_surrogates_are_consistent_across_notations(results, surrogates):
    compressed, expanded, link_local = surrogates["hosts"]
    assert (
        results["hosts"][0]
        == f"Ping {compressed}, [{expanded}]:443 or {link_local}: all up."
    )
    assert (
        re.fullmatch(r"2001:\w{3}::\w{4}:\w{4}", compressed)
        and compressed not in TEXTS["hosts"]
    )
    assert re.fullmatch(r"2001:0[\dA-F]{3}:0:0:0:0000(:[\dA-F]{4}){2}", expanded)
    assert ipaddress.IPv6Address(compressed) == ipaddress.IPv6Address(expanded)
    assert re.fullmatch("fe80::[2-9a-f]", link_local)


def test_iban_surrogates_preserve_country_grouping_and_validity(results, surrogates):
    spaced_iban, iban, invalid_iban = surrogates["accounts"]
    assert results["accounts"][0] == f"{spaced_iban} EUR, {iban}, {invalid_iban}."
    assert re.fullmatch(r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d", spaced_iban)
    assert spaced_iban.replace(" ", "") == iban and iban not in TEXTS["accounts"]
    assert (
        re.fullmatch(r"DE\d{20}", invalid_iban)
        and invalid_iban[4:] not in TEXTS["accounts"]
    )
    assert passes_mod_97(iban) and not passes_mod_97(invalid_iban)


def test_name_surrogates_preserve_gender_script_and_coreference(results, surrogates):
    female_name, surname, male_name, *_ = surrogates["people"]
    assert (
        female_name in GIVEN_NAMES["Latin", "female"].split() and female_name != "Mary"
    )
    assert male_name in GIVEN_NAMES["Latin", "male"].split() and male_name != "John"
    assert re.fullmatch("[A-Z][a-z][aeiou][a-z]{2}", surname) and surname != "Smith"
    assert results["people"][0] == (
        f"{female_name} {surname} met Dr. {male_name} {surname}. "
        f"{surname.upper()} and {female_name} left; a smith stayed."
    )
    assert surrogates["elsewhere"][0] == surname
    assert re.fullmatch("[A-Z]'[A-Z][a-z]{3}-[A-Z][a-z]{4}", surrogates["elsewhere"][3])
    (
        ru_female_name,
        ru_female_surname,
        ru_male_name,
        ru_male_surname,
        greek_name,
        greek_surname,
    ) = surrogates["scripts"]
    assert (
        ru_female_name in GIVEN_NAMES["Cyrillic", "female"]
        and ru_male_name in GIVEN_NAMES["Cyrillic", "male"]
    )
    assert (
        re.fullmatch("[А-Я][а-я]{3}ов", ru_male_surname)
        and ru_female_surname == f"{ru_male_surname}а"
        and ru_male_surname != "Иванов"
    )
    assert greek_name in GIVEN_NAMES["Greek", "female"] and re.fullmatch(
        "[Α-Ω][ά-ώ]{7}", greek_surname
    )


@pytest.mark.parametrize("name", ["clean", "code", "blob"])
def test_text_without_personal_data_is_unchanged(results, name):
    assert results[name] == (TEXTS[name], [])


def test_surrogates_are_deterministic_per_key(spark, results):
    assert rewrite_texts(spark, [TEXTS["phone"]]) == [results["phone"]]
    assert rewrite_texts(spark, [TEXTS["phone"]], "another key") != [results["phone"]]


def test_surrogates_do_not_collide_when_value_space_is_dense_or_exhausted(spark):
    ipv4_addresses = [".".join(f"{number:04}") for number in range(3000)]
    surnames = [first + second for first in "AEIOU" for second in "aeiou"]
    ipv6_addresses = [f"fe80::{number:x}" for number in range(1, 16)]
    texts = [*ipv4_addresses, *ipv6_addresses, *(f"Mr {name}" for name in surnames)]
    actual = [value for _, [(_, value)] in rewrite_texts(spark, texts)]
    assert len(set(actual)) == len(texts) and not set(actual) & {
        *ipv4_addresses,
        *ipv6_addresses,
        *surnames,
    }
    assert sum(len(value) == 7 for value in actual) > 2900


def test_edge_case_rows_and_extra_columns_pass_through(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "at 10.0.0.1"),
        (7, "at 10.0.0.1"),
        (7, "at 10.0.0.1"),
    ]
    docs_df = with_clashing_columns(make_df(spark, rows))
    existing_entries = storage.find(spark, storage.get_shared_root(spark), "*")
    result_df = replace_personal_data(docs_df)
    assert (
        len(storage.find(spark, storage.get_shared_root(spark), "*"))
        == len(existing_entries) + 1
    )
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    actual = result_df.select("doc_id", "text", "pieces", "replaced").collect()
    [new_text] = {row.text for row in actual if row.replaced}
    assert new_text != "at 10.0.0.1" and {row.pieces for row in actual} == {"extra"}
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, new_text),
        (7, new_text),
        (7, new_text),
    ]
    assert sort_rows(row[:2] for row in actual) == sort_rows(expected)
    assert replace_personal_data(make_df(spark, [])).collect() == []


def test_query_replaces_all_personal_data_one_to_one_and_preserves_other_text(
    spark, sample_dir
):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|\d+\.\d+\.\d+\.\d+"
    )
    result_df = pseudonymized_documents(spark, sample_dir)
    surrogate_map = defaultdict(set)
    assert_no_python_udfs(result_df)
    new_texts = dict(result_df.select("doc_id", "text").collect())
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        assert pii_pattern.split(text) == pii_pattern.split(new_texts[doc_id])
        for original, surrogate in zip(
            pii_pattern.findall(text), pii_pattern.findall(new_texts[doc_id])
        ):
            surrogate_map[original.lower()].add(surrogate.lower())
    used = set.union(*surrogate_map.values())
    assert sum(map(len, surrogate_map.values())) == len(surrogate_map) == len(
        used
    ) and not used & set(surrogate_map)
