"""Tests that PII surrogates preserve entity type, format, coreference and uniqueness.

All names, addresses, numbers and credentials in this file are synthetic test data.
"""

import ipaddress
import re

import pytest

from tests.llm import corpora
from tests.support import collect_rows, collect_sorted_tuples
from wattyard.llm import queries
from wattyard.llm.entities import find_mentions, iban_remainder, luhn_remainder
from wattyard.llm.names import FEMALE, GIVEN_NAMES, HAN_CHARACTERS, MALE, SURNAME
from wattyard.llm.pii import assign_surrogates, replace_personal_data
from wattyard.llm.surrogates import propose_surrogate, match_format

KEY = b"a key made up for the tests"


def found(text: str) -> list[tuple[str, str]]:
    mentions = find_mentions(text, GIVEN_NAMES)
    return [(m.sort or m.kind, text[m.start : m.end]) for m in mentions]


def shape(text: str) -> str:
    return re.sub(r"[^\W_]", "x", text)


@pytest.mark.parametrize(
    ("kind", "before", "written"),
    [
        ("email", "mail: ", "zoë.o-hara+7@mail.example.org"),
        ("phone", "call ", "+1 (202) 555-0142"),
        ("phone", "call ", "+49 30 5550 1234"),
        ("phone", "电话", "13800138000"),
        ("card", "card ", "4111 1111 1111 1111"),
        ("card", "card ", "4111111111111112"),
        ("iban", "to ", "DE89 3704 0044 0532 0130 00"),
        ("ssn", "no. ", "078-05-1120"),
        ("ipv4", "host ", "192.0.2.17"),
        ("ipv6", "host ", "2001:db8::8a2e:7334"),
        ("secret", 'token = "', "0123456789abcdef0123"),
        ("secret", "id AKIA", "MADEUPMADEUPMADE"),
        ("secret", "access_key=", "MadeUp/0123456789+abc"),
        ("secret", "password: ", "made!Up&4tests#1"),
        ("secret", "Bearer ", "0MadeUp0123456789MadeUp"),
        ("secret", "token=eyJ", "MadeUpHeader012345.MadeUpClaims.MadeUp_signature"),
        ("phone", "Tel.: ", "020 7946 0958"),
        ("ipv4", "host ", "192.000.002.017"),
        ("ipv6", "host ", "2001:0DB8:0:0:0:0:00:1"),
        ("mac", "device ", "00:00:5E:00:53:AF"),
        ("mac", "device ", "00-00-5e-00-53-af"),
    ],
)
def test_detects_identifier_and_generates_surrogate_of_same_kind(kind, before, written):
    (mention,) = find_mentions(f"{before}{written}.", GIVEN_NAMES)

    surrogate = match_format(
        written, kind, propose_surrogate(KEY, kind, mention.value, "", 0)
    )

    assert found(f"{before}{written}.") == [(kind, written)]
    assert found(f"{before}{surrogate}.") == [(kind, surrogate)]
    assert surrogate != written and shape(surrogate) == shape(written)


def test_surrogates_have_valid_check_digits_and_ip_ranges():
    for attempt in range(16):
        assert (
            luhn_remainder(
                propose_surrogate(KEY, "card", "4111111111111111", "", attempt)
            )
            == 0
        )
        assert (
            iban_remainder(
                propose_surrogate(KEY, "iban", "de89370400440532013000", "", attempt)
            )
            == 1
        )
        assert ipaddress.ip_address(
            propose_surrogate(KEY, "ipv4", "255.0.20.255", "", 2 * attempt)
        )


def test_pii_like_text_yields_no_false_positives():
    text = (
        "Apache License, Version 2.0. On 2024-01-15 at 12:30:45, build 1.2.3.4.5 cost 1234567.89;"
        " the password: something, std::vector, @home, ISBN 9780306406158. Ask Paul about it."
        " Bearer Certificates, https://example.org:8080/a@b, call 2024-01-15 12 times. Hello World!"
        " Wrong password: forgotten? Peter The Great, my name is unknown, 100 200 3000 units."
    )

    assert found(text) == []


def test_names_detected_by_title_or_given_name_are_matched_throughout_text():
    assert found("Mary Smith met Mr. Zeb Brown-Lee. Later Smith left.") == [
        (FEMALE, "Mary"),
        (SURNAME, "Smith"),
        (MALE, "Zeb"),
        (SURNAME, "Brown"),
        (SURNAME, "Lee"),
        (SURNAME, "Smith"),
    ]
    assert found("王芳女士来了，王芳走了") == [(SURNAME, "王"), (FEMALE, "芳")] * 2


@pytest.mark.parametrize(
    ("text", "parts"),
    [
        ("Mary J. Smith and Dr. A. B. Jones", "Mary Smith Jones"),
        ("Peter van der Berg met Sarah O'Brien", "Peter Berg Sarah Brien"),
        ("John Quincy Doe spoke. Doe left.", "John Quincy Doe Doe"),
        ("Dear John, ask Miss Jones", "John Jones"),
        ("My name is Priya Raman. Call me Priya.", "Priya Raman Priya"),
        ("Mary Smith And The Sea. The End", "Mary Smith"),
        ("Smith thanked the Dr", ""),
        ("my name is ", ""),
    ],
)
def test_detects_exact_name_boundaries(text, parts):
    assert [mention_text for _, mention_text in found(text)] == parts.split()


def test_detects_credentials_in_urls_and_key_files():
    key_body = "MadeUp0123456789MadeUp+/\nMadeUp=="

    assert found("db://app:m4de.up@db.example.org/x") == [("secret", "m4de.up")]
    assert found("cache://:m4de-up@localhost") == [("secret", "m4de-up")]
    assert found(f"PRIVATE KEY-----\n{key_body}\n-----END") == [("secret", key_body)]


@pytest.mark.parametrize("attempt", [0, 1, 16])
@pytest.mark.parametrize(
    "spellings",
    [
        "2001:db8::1 2001:0DB8:0:0:0:0:0:1 2001:db8:0::0:0001",
        "192.0.2.7 192.000.002.007",
    ],
)
def test_equivalent_ip_notations_map_to_same_surrogate(spellings, attempt):
    ((kind, value),) = {
        (m.kind, m.value) for m in find_mentions(spellings, GIVEN_NAMES)
    }
    surrogate = propose_surrogate(KEY, kind, value, "", attempt)

    formatted = [
        match_format(address, kind, surrogate) for address in spellings.split()
    ]

    parsed_values = [m.value for m in find_mentions(" ".join(formatted), GIVEN_NAMES)]
    assert parsed_values == [surrogate] * len(formatted)


def test_token_is_same_entity_with_or_without_label():
    token = "ghp_MadeUp0123456789MadeUp"
    text = f"{token} token={token} Bearer {token} password: {token} https://me:{token}@localhost"

    assert found(text) == [("secret", token.removeprefix("ghp_"))] * 5


def test_name_surrogates_preserve_gender_and_script():
    for name in ("mary", "john", "ольга", "иван", "ελένη"):
        surrogate = propose_surrogate(KEY, "name", name, GIVEN_NAMES[name], 0)
        assert GIVEN_NAMES[surrogate] == GIVEN_NAMES[name]
        assert ord(surrogate[0]) >> 8 == ord(name[0]) >> 8
    assert re.fullmatch(
        "[а-я]+ова", propose_surrogate(KEY, "name", "петрова", SURNAME, 0)
    )
    assert propose_surrogate(KEY, "name", "芳", FEMALE, 0) in HAN_CHARACTERS[FEMALE]


def test_surrogates_are_consistent_across_documents_and_formats(spark, small_batches):
    texts = [
        "Mary Smith|ann@example.org|4111 1111 1111 1111|+1 (202) 555-0142",
        "Mrs Smith|ANN@EXAMPLE.ORG|4111111111111111|202-555-0142",
    ]

    def pseudonymize(key: bytes) -> list[list[str]]:
        result_df = replace_personal_data(
            corpora.documents_from_texts(spark, texts), key
        )
        return [
            text.split("|")
            for _, text in collect_sorted_tuples(result_df, "doc_id", "text")
        ]

    first, second = pseudonymize(KEY)

    assert not set(first) & set(texts[0].split("|"))
    assert second[:3] == [
        f"Mrs {first[0].split()[1]}",
        first[1].upper(),
        first[2].replace(" ", ""),
    ]
    assert re.sub(r"\D", "", first[3]) == "1" + second[3].replace("-", "")
    assert pseudonymize(KEY) == [first, second] != pseudonymize(b"another made-up key")


def test_surrogates_are_unique_and_exclude_real_values_when_value_space_is_exhausted(
    spark,
):
    values = [f"{number:02}" for number in range(70)]
    rows = [("ssn", value, "") for value in values * 2]
    mentions_df = spark.createDataFrame(rows, ["kind", "value", "sort"])

    surrogate_by_value = dict(
        collect_sorted_tuples(assign_surrogates(mentions_df, KEY), "value", "surrogate")
    )

    assert list(surrogate_by_value) == values
    assert len(set(surrogate_by_value.values()) - set(values)) == len(values)
    assert (
        25
        <= sum(len(surrogate) == 2 for surrogate in surrogate_by_value.values())
        <= 30
    )


def test_query_replaces_all_identifiers_and_preserves_other_text(spark, medium_dir):
    originals = corpora.texts_by_id(medium_dir)
    pii_pattern = re.compile(
        r"\S+@\S+|\d+\.\d+\.\d+\.\d+|\) 555-\d{4}|[0-9a-fA-F]{16,}"
    )

    rows = collect_rows(queries.surrogate_texts(spark, medium_dir))

    assert len(rows) == len(originals)
    for row in rows:
        original = originals[row["doc_id"]]
        identifiers = pii_pattern.findall(original)
        assert not any(identifier in row["text"] for identifier in identifiers)
        assert (row["n_entities"], shape(row["text"])) == (
            len(identifiers),
            shape(original),
        )
        assert identifiers or row["text"] == original


def test_handles_edge_case_rows(spark):
    pii_rows = [(None, "at 192.0.2.1")] * 2 + [
        (1, corpora.prose(9, 30_000) + " at 192.0.2.1")
    ]
    docs_df = corpora.documents(spark, corpora.edge_case_rows() + pii_rows)

    rows = corpora.collect_checking_passthrough(
        replace_personal_data(corpora.with_clashing_columns(docs_df, "n_entities"), KEY)
    )

    clean_texts = [row["text"] for row in rows if row["n_entities"] == 0]
    addresses = [
        row["text"].split()[-1] for row in rows if row["entity_kinds"] == ["ipv4"]
    ]
    assert sorted(clean_texts, key=str) == sorted(
        (row[1] for row in corpora.edge_case_rows()), key=str
    )
    assert addresses == [addresses[0]] * 3 and addresses[0] != "192.0.2.1"
    assert replace_personal_data(corpora.documents(spark, []), KEY).collect() == []
