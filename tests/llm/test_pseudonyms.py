import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from detframe.llm.pseudonyms import Feistel, luhn_digit, pseudonymise, pseudonymise_documents

CIPHER = Feistel("a key for tests")
# Values made up for the tests, with valid check digits where their kind has some.
PERSONAL = [
    "4111 1111 1111 1111",
    "5500000000000004",
    "+1 (243) 555-5526",
    "(243) 555-5526",
    "anna.77@mail3.example.com",
    "161.17.88.162",
    "DE89 3704 0044 0532 0130 00",
    "219-09-9999",
    "1987-02-28",
    "31/12/1999",
    "12/31/1999",
]
OTHER = ["4111111111111112", "300.1.2.3", "2023-02-30", "000-12-3456", "3.14159", "version 1.2.3", "GB00 WEST 1234 5698 7654 32"]


@pytest.mark.parametrize("value", PERSONAL)
def test_personal_values_change_within_their_format_and_back(value):
    text = f"Write to {value}, or not."
    changed, count = pseudonymise(text, CIPHER)
    assert count == 1
    assert value not in changed
    assert pseudonymise(changed, CIPHER, back=True) == (text, 1)
    assert pseudonymise(f"{value} again", CIPHER)[0].split(" again")[0] in changed
    if "@" not in value and "." not in value:
        assert re.sub(r"\d", "0", changed) == re.sub(r"\d", "0", text)


@pytest.mark.parametrize("value", OTHER)
def test_values_that_are_not_valid_stay(value):
    assert pseudonymise(f"see {value} there", CIPHER) == (f"see {value} there", 0)


# Made-up values with other numbers beside them.
@pytest.mark.parametrize(
    ("value", "text"),
    [
        ("4111 1111 1111 1111", "{} 123"),
        ("4111 1111 1111 1111", "{} 12/26"),
        ("4111-1111-1111-1111", "{} 12/26 123"),
        ("4111111111111111", "{} 123"),
        ("41111111 11111111", "{} 123"),
        ("3782 822463 10005", "{} 1234"),
        ("4111 1111 1111 1111", "2 {}"),
        ("BE68 5390 0754 7034", "{} 1234 EUR"),
        ("4111 1111 1111 1111", "XX12 {}"),
        ("+1 243 555 5526", "{} 1234 5678"),
        ("2024-03-15", "{}T10:22"),
        ("3.5.1987", "{}"),
        ("3/11/1987", "{}"),
        ("2024-3-15", "{}"),
    ],
)
def test_values_beside_other_numbers_change_and_back(value, text):
    for key in range(40):
        cipher = Feistel(str(key))
        changed, count = pseudonymise(text.format(value), cipher)
        assert count == 1
        assert value not in changed
        assert re.sub(r"\d", "0", changed) == re.sub(r"\d", "0", text.format(value))
        assert pseudonymise(changed, cipher, back=True) == (text.format(value), 1)


def test_a_security_code_does_not_change_the_pseudonym():
    alone = pseudonymise("4111 1111 1111 1111", CIPHER)[0]
    assert {pseudonymise(f"4111 1111 1111 1111 {code}", CIPHER)[0] for code in range(100, 1000)} == {
        f"{alone} {code}" for code in range(100, 1000)
    }


@settings(max_examples=200, deadline=None)
@given(st.integers(2, 10**20), st.data())
def test_permutation_has_an_inverse_and_no_fixed_point(size, data):
    value = data.draw(st.integers(0, size - 1))
    found = CIPHER.permute(value, size, "test")
    assert 0 <= found < size
    assert found != value
    assert CIPHER.permute(found, size, "test", back=True) == value


def test_permutation_of_a_small_range_is_complete():
    assert sorted(CIPHER.permute(i, 97, "small") for i in range(97)) == list(range(97))


def test_card_stays_valid():
    digits = pseudonymise("4111111111111111", CIPHER)[0]
    assert luhn_digit(digits[:-1]) == digits[-1]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (None, "219-09-9999", 5), (3, "9 " * 100_000, 5)], "doc_id long, text string, n_values int")
    found = {r["doc_id"]: (r["text"], r["n_values"]) for r in pseudonymise_documents(docs, "k").collect()}
    assert found[1] == (None, 0)
    assert found[2] == ("", 0)
    assert found[3] == ("9 " * 100_000, 0)
    assert found[None][1] == 1
    assert pseudonymise_documents(docs.limit(0), "k").count() == 0


def test_one_value_has_one_pseudonym_however_it_is_written():
    # Made-up values.
    phones = ["+1 243 555 5526", "+1 (243) 555-5526", "+12435555526", "(243) 555-5526", "243.555.5526", "+1-243-555-5526"]
    abroad = ["+44 20 7946 0958", "+442079460958", "+44 2079 460958"]
    for key in range(20):
        cipher = Feistel(str(key))
        for values in (phones, abroad):
            found = [pseudonymise(value, cipher)[0] for value in values]
            assert len({re.sub(r"\D", "", text)[-9:] for text in found}) == 1
            assert [re.sub(r"\d", "0", text) for text in found] == [re.sub(r"\d", "0", value) for value in values]
            assert [pseudonymise(text, cipher, back=True)[0] for text in found] == values
        year, month, day = map(int, pseudonymise("2024-03-15", cipher)[0].split("-"))
        assert pseudonymise("15/03/2024", cipher)[0] == f"{day:02d}/{month:02d}/{year}"
        assert pseudonymise("3/15/2024", cipher)[0] == f"{month}/{day}/{year}"
        assert pseudonymise("15.3.2024", cipher)[0] == f"{day}.{month}.{year}"
