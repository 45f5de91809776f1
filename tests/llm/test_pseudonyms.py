import random

from staylens.llm.pseudonyms import permute, pseudonymize, pseudonymize_texts

KEY = b"made up for the tests"
# Invented personal data in valid formats.
TEXT = ("Mail bosbt.42@mail8.example.com or call +1 (728) 555-9785 from 70.123.182.155. Card 4111 1111 1111 1111, "
        "again 4111111111111111; born 1984-02-29, seen 31/12/1999 and 12/31/1999, number 123-45-6789.")


def test_permutation_is_one_to_one():
    for size in (1, 2, 7, 1000):
        image = [permute(v, size, KEY, "t") for v in range(size)]
        assert sorted(image) == list(range(size))
        assert [permute(v, size, KEY, "t", undo=True) for v in image] == list(range(size))


def test_values_keep_their_format_and_link():
    new, counts = pseudonymize(TEXT, KEY)
    assert counts == {"email": 1, "phone": 1, "address": 1, "card": 2, "date": 3, "social": 1}
    assert pseudonymize(new, KEY)[1] == counts  # all replacements are valid values of the same kind
    assert pseudonymize(new, KEY, undo=True)[0] == TEXT
    assert pseudonymize(TEXT, b"another key")[0] != new
    for old in ("bosbt", "728", "70.123", "4111", "1984-02-29", "31/12/1999", "123-45"):
        assert old not in new
    cards = new.split("Card ")[1].split("; ")[0].split(", again ")
    assert cards[0].replace(" ", "") == cards[1]


def test_cards_beside_other_digits():
    # Well-known test numbers, not real cards.
    one, amex, plain = "4111 1111 1111 1111", "3782 822463 10005", "5555555555554444"
    for text, n in ((f"{plain} 12/27", 1), (f"{one} 737", 1), (f"{one} {plain}", 2), (f"{one} {one} {amex} 1234", 3),
                    (f"{plain} 12-05-2027", 1), (f"{one} 728-555-9785", 1), (f"no. 12 {amex} 09/28 {one}", 2),
                    ("41 11 11 11 11 11 11 11", 1)):
        new, counts = pseudonymize(text, KEY)
        assert counts["card"] == n and not any(c in new for c in (one, amex, plain)), text
        assert pseudonymize(new, KEY, undo=True) == (text, counts)
    alone = pseudonymize(one, KEY)[0]
    assert all(pseudonymize(one + rest, KEY)[0] == alone + rest for rest in (" 737", " 12/27", " 1234", " 12 27 737"))


def test_any_digit_groups_can_be_restored():
    rng = random.Random(5)
    for _ in range(3000):  # made-up digits in groups that only cards have; some pass as cards
        text = "".join("".join(rng.choices("0123456789", k=rng.choice((1, 4, 4, 4, 5, 6, 16)))) + rng.choice("  -/")
                       for _ in range(rng.randint(3, 14)))
        new, counts = pseudonymize(text, KEY)
        assert pseudonymize(new, KEY, undo=True) == (text, counts)


def test_values_outside_the_usual_ranges():
    # Invented numbers and addresses.
    values = ["+1 (017) 555-7713", "(728) 155-9785", "000-000-0000", "240.12.3.4", "255.255.255.255", "0.1.2.3"]
    text = "; ".join(values)
    new, counts = pseudonymize(text, KEY)
    assert counts == {"phone": 3, "address": 3} and not any(v in new for v in values)
    assert [len(v) for v in new.split("; ")[:3]] == [len(v) for v in values[:3]]
    assert pseudonymize(new, KEY, undo=True) == (text, counts)


def test_clean_texts_and_odd_rows(spark):
    clean = "Version 4.0. of 2024, page 12-13; 4111111111111112, 2023-02-30, 999.1.1.1, 1.2.3.4.5 and a @ b."
    rows = [(1, None), (None, ""), (2, clean), (2, TEXT), (2, TEXT)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_card string").coalesce(1)
    found = pseudonymize_texts(docs, "made up").collect()
    assert [(r.doc_id, r.text) for r in found[:3]] == rows[:3]
    assert [r.n_replaced for r in found] == [0, 0, 0, 9, 9] and found[3].text == found[4].text
    assert pseudonymize_texts(docs.limit(0), "made up").collect() == []
