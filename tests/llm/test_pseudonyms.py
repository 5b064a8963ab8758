"""Test PII pseudonymization round trips. All numbers, addresses and keys are synthetic."""

import re

import pytest

from marketmart.llm.feistel import KeyedPermutation
from marketmart.llm.personal_formats import find_replacements
from marketmart.llm.pseudonyms import pseudonym_report, pseudonymize, restore
from marketmart.llm.queries import pseudonymized_texts
from tests.llm.corpus import EDGE_CASE_ROWS, make_document, documents, read_sample_rows
from tests.support import assert_same_rows, collect_rows, get_sample_folder

KEY = b"test key"
VALUES = {
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "+1 (017) 555-7713": "phone",
    "017.555.7713": "phone",
    "+44 20 7946 0958": "phone",
    "078-05-1120": "social_security",
    "192.0.2.44": "ip_address",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "29/02/1984": "date",
    "Jo.é_07@mail.example.com": "email",
}
NON_PII_VALUES = [
    *[
        "4111111111111112",
        "0.4111111111111111",
        "x4111111111111111",
        "DE88 3704 0044 0532 0130 00",
    ],
    *["666-05-1120", "192.0.2.256", "1.2.3.4.5", "1983-02-29", "version 2.0.", "12345"],
    *["a@b", "+12"],
]


def get_pseudonyms(text: str, key: bytes = KEY, inverse: bool = False) -> list[str]:
    return [
        pseudonym
        for _, pseudonym in find_replacements(text, KeyedPermutation(key, inverse))
    ]


def shape(value: str) -> str:
    return re.sub(
        r"[^\W\d_]", lambda m: "A" if m[0].isupper() else "a", re.sub(r"\d", "9", value)
    )


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[0::2] + [(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[d] for d in digits[1::2]])
        % 10
        == 0
    )


@pytest.mark.parametrize("size", [2, 3, 10, 26, 101, 1000])
def test_permutation_is_invertible_and_has_no_fixed_points(size):
    permuted = [KeyedPermutation(KEY).number(value, size, "t") for value in range(size)]
    restored = [
        KeyedPermutation(KEY, inverse=True).number(output, size, "t")
        for output in permuted
    ]
    assert sorted(permuted) == restored == list(range(size))
    assert all(output != value for value, output in enumerate(permuted))


@pytest.mark.parametrize("value", VALUES)
def test_pseudonym_is_different_valid_value_with_same_format(value):
    pseudonyms_by_key = {
        key: get_pseudonyms(f"see {value}.", key)
        for key in (b"%d" % n for n in range(40))
    }
    for key, (pseudonym,) in pseudonyms_by_key.items():
        assert pseudonym != value and shape(pseudonym) == shape(value)
        assert get_pseudonyms(pseudonym, key, inverse=True) == [value]
    assert len({pseudonym for (pseudonym,) in pseudonyms_by_key.values()}) > 35


def test_pseudonyms_are_consistent_across_formats():
    def get_normalized_pseudonyms(text: str) -> set[str]:
        return {
            re.sub(r"\D", "", pseudonym)[-10:] for pseudonym in get_pseudonyms(text)
        }

    assert len(get_normalized_pseudonyms("4111111111111111, 4111 1111 1111 1111")) == 1
    assert (
        len(get_normalized_pseudonyms("+1 (017) 555-7713, 017-555-7713, +10175557713"))
        == 1
    )
    iso_date, dotted_date, long_date = get_pseudonyms(
        "1984-02-29T10:00, 29.2.1984, February 29, 1984"
    )
    assert iso_date.split("-") == dotted_date.split(".")[::-1]
    assert long_date.endswith(f" {int(iso_date[8:])}, {iso_date[:4]}")


@pytest.mark.parametrize("text", NON_PII_VALUES)
def test_ignores_values_that_fail_validation(text):
    assert get_pseudonyms(text) == []


def test_documents_round_trip_through_pseudonymization(spark):
    rows = [
        *EDGE_CASE_ROWS,
        make_document(8, f"📦 1 May 2020 and {' or '.join(VALUES)}"),
    ]
    input_df = documents(spark, rows)
    pseudonymized_df = pseudonymize(input_df, KEY)
    (changed_row,) = set(pseudonymized_df.collect()) - set(input_df.collect())
    assert changed_row.n_chars == len(changed_row.text) and not any(
        v in changed_row.text for v in VALUES
    )
    assert_same_rows(
        collect_rows(restore(pseudonymized_df, KEY)), collect_rows(input_df)
    )

    (report,) = pseudonym_report(input_df, KEY).filter("n_replaced > 0").collect()
    assert [span.kind for span in report.spans] == ["date", *VALUES.values()]
    assert [report.text[s.start : s.end] for s in report.spans] == get_pseudonyms(
        rows[-1]["text"]
    )
    assert pseudonymize(documents(spark, []), KEY).collect() == []


def test_modifies_only_sample_documents_containing_pii(spark):
    pii_pattern = re.compile(
        r"\b\d{16}\b|\w[\w.]*@[\w.]+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    result_df = pseudonymized_texts(spark, get_sample_folder("sf0.01"))
    output_texts = dict(collect_rows(result_df.select("doc_id", "text")))
    for row in read_sample_rows("documents"):
        pii_values = [
            v
            for v in pii_pattern.findall(row["text"])
            if not v.isdigit() or passes_luhn(v)
        ]
        assert (output_texts[row["doc_id"]] != row["text"]) == bool(pii_values)
        assert not any(value in output_texts[row["doc_id"]] for value in pii_values)
