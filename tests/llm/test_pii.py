"""PII pseudonymization tests. All numbers, addresses, credentials and keys are synthetic."""

import ipaddress
import re
from datetime import date, datetime

import pytest

from plantflow.llm.feistel import FeistelCipher
from plantflow.llm.pii import pseudonymize, pseudonymize_text
from plantflow.llm.queries import (
    PSEUDONYM_KEY_CONF,
    get_pseudonym_key,
    pseudonymized_documents,
)
from plantflow.session import session_settings
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    generate_prose,
    stored_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, physical_plan, create_dataframe

KEY = b"made-up key"
CARD = "4111111111111111"
VALUES = {
    CARD: "card",
    "4111 1111 1111 1111": "card",
    "4111.1111.1111.1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "219-09-9999": "ssn",
    "+1 (212) 555-0142": "phone",
    "212.555.0142": "phone",
    "+44 20 7946 0958": "phone",
    "203.0.113.42": "ip_address",
    "1987-06-05": "date",
    "1987.06.05": "date",
    "06/05/87": "date",
    "25/12/1999": "date",
    "05.06.1987": "date",
    "ann.lee_7@mail3.example.com": "email",
    "zoé@example.org": "email",
}


def pseudonym(text: str, key: bytes = KEY) -> str:
    return pseudonymize_text(text, FeistelCipher(key))[0]


def shape(text: str) -> list[str]:
    return [
        (
            "9"
            if char.isdigit()
            else "A" if char.isupper() else "a" if char.islower() else char
        )
        for char in text
    ]


def digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_cipher_permutes_range_without_fixed_points(size):
    outputs = [FeistelCipher(KEY).permute(value, size, "test") for value in range(size)]
    assert sorted(outputs) == list(range(size)) and all(
        output != value for value, output in enumerate(outputs)
    )


@pytest.mark.parametrize("value", VALUES)
def test_pseudonym_preserves_format_and_depends_on_key(value):
    text, spans = pseudonymize_text(
        f"Née 😀\n({value}), or {value}.", FeistelCipher(KEY)
    )
    pseudonymized = pseudonym(value)
    assert text == f"Née 😀\n({pseudonymized}), or {pseudonymized}."
    assert [(pii_type, text[start:end]) for pii_type, start, end in spans] == [
        (VALUES[value], pseudonymized)
    ] * 2
    assert (
        shape(pseudonymized) == shape(value)
        and len({value, pseudonymized, pseudonym(value, b"another")}) == 3
    )


@pytest.mark.parametrize("gap", [" ", ",", ";", "\t", ",7,"])
def test_adjacent_values_are_pseudonymized_independently(gap):
    for first in VALUES:
        for second in VALUES:
            assert pseudonym(first + gap + second) == pseudonym(
                first
            ) + gap + pseudonym(second)


@pytest.mark.parametrize(
    ("first", "mark", "second"),
    [
        ("1984-03-03", "/", "1985-04-04"),
        ("1984/03/03", "-", "1985/04/04"),
        ("05.06.1987", "-", "07.06.1987"),
        ("3 March 1984", "-", "4 April 1985"),
        ("212-555-0142", "/", "212-555-0143"),
    ],
)
def test_both_range_endpoints_are_pseudonymized(first, mark, second):
    pseudonymized = pseudonym(first + mark + second)
    assert (
        pseudonymized == pseudonym(first) + mark + pseudonym(second)
        and first not in pseudonymized
        and second not in pseudonymized
    )


def test_iban_match_excludes_trailing_uppercase_words():
    iban = "BE68 5390 0754 7034"
    assert (
        pseudonym(f"{iban} BANK EUR")
        == f"{pseudonym(iban)} BANK EUR"
        != f"{iban} BANK EUR"
    )


def test_ipv6_pseudonym_is_valid_and_consistent_across_formats():
    address = ipaddress.ip_address("2001:db8:85a3::8a2e:370:7334")
    variants = (address.compressed, address.exploded, address.compressed.upper())
    (pseudonymized,) = {
        ipaddress.ip_address(pseudonym(variant)) for variant in variants
    }
    assert pseudonymized != address and all(
        len(pseudonym(variant)) == len(variant) for variant in variants
    )
    assert len({pseudonym(str(address + offset)) for offset in range(300)}) == 300


@pytest.mark.parametrize(
    ("written", "expected"),
    [
        ("1984-09-01", "2038-04-19"),
        ("September 1st, 1984", "April 19th, 2038"),
        ("1st of September 1984", "19th of April 2038"),
        ("Sept. 1, 1984", "Apr. 19, 2038"),
        ("01-SEP-1984", "19-APR-2038"),
        ("1 september 1984", "19 april 2038"),
        ("1er septembre 1984", "19 avril 2038"),
        ("1. September 1984", "19. April 2038"),
        ("1 de septiembre de 1984", "19 de abril de 2038"),
    ],
)
def test_date_pseudonym_is_consistent_across_languages_and_formats(written, expected):
    assert pseudonym(written) == expected


def test_pseudonyms_are_valid_values():
    card_digits = [int(digit) for digit in reversed(pseudonym(CARD))]
    assert (
        sum(card_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[1::2])
    ) % 10 == 0
    iban = pseudonym("GB82 WEST 1234 5698 7654 32").replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    addresses = {
        ipaddress.ip_address(pseudonym(f"203.0.113.{host}")) for host in range(256)
    }
    dates = {
        date.fromisoformat(pseudonym(str(date.fromordinal(730_000 + offset))))
        for offset in range(400)
    }
    assert (len(addresses), len(dates)) == (256, 400)


def test_phone_pseudonym_follows_north_american_numbering_plan():
    numbers = {pseudonym(f"({area_code}) 555-0142") for area_code in range(200, 1000)}
    assert len(numbers) == 800 and all(
        re.fullmatch(r"\([2-9]\d\d\) [2-9]\d\d-\d{4}", number) for number in numbers
    )
    assert re.fullmatch(r"\([01]\d\d\) (?!555-0142).*", pseudonym("(123) 555-0142"))


@pytest.mark.parametrize(
    ("plain", "label", "written", "shared_digits"),
    [
        ("+44 20 7946 0958", "", "+44 (0)20 7946 0958", 10),
        ("+44 20 7946 0958", "Tel.: ", "020 7946 0958", 10),
        ("+44 20 7946 0958", "FAX ", "0044 20 7946 0958", 12),
        ("+33 1 99 00 12 34", "Téléphone : ", "01 99 00 12 34", 9),
        ("+34 600 000 123", "móvil ", "600 00 01 23", 9),
        ("212-555-0142", "Call me at ", "212 555 0142", 10),
        ("212-555-0142", '"phone": "', "2125550142", 10),
        ("219-09-9999", "SSN ", "219099999", 9),
        ("219-09-9999", "My social security number is ", "219 09 9999", 9),
    ],
)
def test_loosely_formatted_number_is_detected_by_label_and_pseudonymized_consistently(
    plain, label, written, shared_digits
):
    pseudonymized = pseudonym(label + written)
    assert pseudonymized.startswith(label) and shape(pseudonymized) == shape(
        label + written
    )
    assert written not in pseudonymized and digits(pseudonymized).endswith(
        digits(pseudonym(plain))[-shared_digits:]
    )
    assert not label or pseudonym(f"Order {written}") == f"Order {written}"


def test_detects_grouped_19_digit_card_and_excludes_security_code():
    assert (
        digits(pseudonym("6205 5000 0000 0000 004"))
        == pseudonym("6205500000000000004")
        != "6205500000000000004"
    )
    grouped_card = "4111 1111 1111 1111"
    assert all(
        pseudonym(f"{grouped_card} {cvv}") == f"{pseudonym(grouped_card)} {cvv}"
        for cvv in range(120, 130)
    )


def test_mac_pseudonym_preserves_vendor_prefix_and_is_consistent_across_formats():
    pseudonymized = pseudonym("00:00:5e:00:53:af")
    assert re.fullmatch(r"00:00:5e(?!:00:53:af)(:[\da-f]{2}){3}", pseudonymized)
    assert pseudonym("00-00-5E-00-53-AF") == pseudonymized.upper().replace(":", "-")


def test_two_digit_year_dates_map_to_distinct_valid_dates():
    date_strings = [
        date.fromordinal(730_000 + offset).strftime("%m/%d/%y") for offset in range(400)
    ]
    assert (
        len(
            {
                datetime.strptime(pseudonym(date_string), "%m/%d/%y")
                for date_string in date_strings
            }
        )
        == 400
    )


def test_pseudonyms_are_consistent_across_formats():
    assert digits(pseudonym("4111-1111-1111-1111")) == pseudonym(CARD)
    assert digits(pseudonym("+1 (212) 555-0142")) == "1" + digits(
        pseudonym("212-555-0142")
    )
    assert pseudonym("Ann@Example.com").lower() == pseudonym("ann@example.com")
    assert (
        pseudonym("ann@example.com").partition("@")[2]
        == pseudonym("bob@example.com").partition("@")[2]
    )
    date_formats = ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %b %Y")
    assert (
        len(
            {
                datetime.strptime(pseudonym(date(1987, 6, 15).strftime(fmt)), fmt)
                for fmt in date_formats
            }
        )
        == 1
    )


@pytest.mark.parametrize(
    ("frame", "secret"),
    [
        ('token = "{}"', "9233a8ecf7c5b09fe5949719b6b82bc4"),
        ("password={} next", "Tr0ub4dor&3"),
        ("password={} next", "correcthorse"),
        ("AKIA{}", "MADEUPMADEUPMADE"),
        ("API_KEY: {}", "x1" * 400),
    ],
)
def test_replaces_credential_and_preserves_its_label(frame, secret):
    text, [(pii_type, start, end)] = pseudonymize_text(
        frame.format(secret), FeistelCipher(KEY)
    )
    assert pii_type == "secret" and end - start == len(secret)
    assert text == frame.format(text[start:end]) and secret not in text


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112 fails its checksum, as does GB83 WEST 1234 5698 7654 32.",
        "0000 0000 0000 0000 and 666-12-3456 are never issued.",
        "999.1.1.1 and 1.2.3.4.5 are no addresses, and 2023-02-29 is no day.",
        "Licensed under the Apache License, Version 2.0. It cost 1,234,567.89 in 2019, or 3.4111111111111111 each.",
        "At 12:30:45, in 2020:12:30, 3 plants 1984 and Chapter 3, 1984 and items[2000::2] name nobody.",
        "A token: something small. The secret: patience.",
        "Call 911, recall 2125550142 items, split them 40/30/30 and phone 000 000 0000.",
    ],
)
def test_text_without_valid_pii_is_unchanged(text):
    assert pseudonymize_text(text, FeistelCipher(KEY)) == (text, [])


@pytest.mark.parametrize(
    "unit", ["1", "a", "a.", "1 ", "1-", "@", "+4", "token=", "2001:", "AB12 ", "tel 0"]
)
def test_detects_pii_at_end_of_long_repetitive_line(unit):
    assert pseudonym(unit * 30_000 + f" and {CARD}").endswith(pseudonym(CARD))


def test_pseudonyms_are_consistent_across_documents_and_non_pii_text_is_unchanged(
    spark,
):
    long_text = generate_prose(1, 200_000)
    pseudonymized_df = pseudonymize(
        documents(
            spark, [None, "", "plain", f"Pay {CARD}", f"{long_text} {CARD}"]
        ).repartition(3),
        KEY,
    )
    assert collect_by_doc_id(pseudonymized_df, "text") == [
        None,
        "",
        "plain",
        f"Pay {pseudonym(CARD)}",
        f"{long_text} {pseudonym(CARD)}",
    ]
    assert collect_by_doc_id(pseudonymized_df, "pii_spans")[:4] == [
        [],
        [],
        [],
        [("card", 4, 20)],
    ]


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    docs_df = with_clashing_columns(
        create_dataframe(spark, "doc_id long, text string", [(None, CARD)] * 2),
        "result",
        "original",
    )
    pseudonymized_df = pseudonymize(docs_df, KEY)
    assert_same_rows(
        pseudonymized_df.drop("pii_spans"), [(None, pseudonym(CARD), *["mine"] * 5)] * 2
    )
    assert pseudonymize(docs_df.limit(0), KEY).collect() == []


def test_warns_on_missing_key_and_rejects_empty_key(spark):
    with pytest.warns(UserWarning, match=PSEUDONYM_KEY_CONF):
        get_pseudonym_key(spark)
    with pytest.raises(ValueError, match="key"):
        pseudonymize(documents(spark, []), b"")


def test_only_pii_changes_in_sample_corpus(spark, medium_folder):
    with session_settings(spark, {PSEUDONYM_KEY_CONF: KEY.decode()}):
        pseudonymized_df = pseudonymized_documents(spark, medium_folder)
    assert physical_plan(pseudonymized_df).count(") ArrowEvalPython") == 1
    original_texts = {row["doc_id"]: row["text"] for row in stored_rows(medium_folder)}
    obvious_pii_pattern = re.compile(
        r"\S+@\S+\.com|\(\d{3}\) 555-\d{4}|(?:\d+\.){3}\d+|[0-9a-f]{40}"
    )
    result_rows = pseudonymized_df.collect()
    assert (
        len(result_rows) == len(original_texts)
        and sum(row.n_pii for row in result_rows) > 50
    )
    for row in result_rows:
        original, restored = original_texts[row.doc_id], row.text
        assert not any(
            value in row.text for value in obvious_pii_pattern.findall(original)
        )
        for _, start, end in row.pii_spans:
            restored = restored[:start] + original[start:end] + restored[end:]
        assert restored == original
