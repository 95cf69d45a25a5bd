import re

from pyspark.sql import functions as F

from postlens.llm import pseudonyms


def test_feistel_is_a_permutation(spark):
    for left, right in ((189, 773), (10, 100), (7, 1)):
        numbers = spark.range(left * right).select(pseudonyms.feistel(F.col("id"), left, right, "x", "key").alias("n"))
        assert numbers.agg(F.countDistinct("n"), F.min("n"), F.max("n")).first()[:] == (left * right, 0, left * right - 1)


def test_values_keep_format_validity_and_links(spark):
    # All personal values here are made up for the test.
    text = ("Card 4111 1111 1111 1111, 4111111111111111; not 4111111111111112. Call +1 (988) 555-2485 from 70.214.118.188, "
            "not 300.1.1.1, on 2021-02-28, not 2021-02-30: some.one@mail.example.com\n")
    docs = spark.createDataFrame([(1, text, "a"), (2, "4111-1111-1111-1111", "b"), (3, None, None), (None, "", None),
                                  (4, "nothing here 12 34", None), (5, text * 300, None), (1, text, "a")],
                                 "doc_id long, text string, found string")
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    new = rows[1].text
    assert rows[1].n_replaced == 6 and rows[5].n_replaced == 1800 and rows[5].text == new * 300
    spaced, plain = re.search(r"Card (\d{4} \d{4} \d{4} \d{4}), (\d{16});", new).groups()
    assert spaced.replace(" ", "") == plain == rows[2].text.replace("-", "") != "4111111111111111"
    assert sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(plain[::-1])) % 10 == 0
    assert re.search(r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4} from", new) and "555-2485" not in new
    for kept in ("4111111111111112", "300.1.1.1", "2021-02-30"):
        assert kept in new
    for gone in ("70.214.118.188", "2021-02-28", "some.one@"):
        assert gone not in new
    assert rows[3].text is None and rows[None].text == "" and rows[4].text == "nothing here 12 34"
    assert pseudonyms.pseudonymise(docs.limit(0)).count() == 0
    assert pseudonyms.pseudonymise(docs, "other").first().text != new


def test_telephone_numbers_of_every_area_code(spark):
    # All numbers here are made up for the test.
    numbers = ["+1 (017) 555-7713", "+1 (988) 055-2485", "+1 (100) 155-0000", "+1 (988) 555-2485", "+1 017-555-7713"]
    docs = spark.createDataFrame(list(enumerate(numbers)), "doc_id long, text string")
    new = [r.text for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()]
    assert all(a != b and re.sub(r"\d", "0", a) == re.sub(r"\d", "0", b) for a, b in zip(numbers, new))
    assert re.sub(r"\D", "", new[0]) == re.sub(r"\D", "", new[4])
    assert re.fullmatch(r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}", new[3])


def test_cards_beside_other_numbers(spark):
    # All card numbers, codes and addresses here are made up for the test.
    plain, spaced = "4111111111111111", "4111 1111 1111 1111"
    around = [("", ""), ("", " 97.51.17.173"), ("", " 2021-02-28"), ("", " 7@mail.example.com"), ("12 ", " 34 56"), ("", " 5 3rd"),
              *(("", f" {n}") for n in range(100, 130)), *((f"{n} ", "") for n in range(100, 130))]
    texts = [a + card + b for card in (plain, spaced) for a, b in around]
    texts += [f"{plain} 5500000000000004", f"{spaced} 5500 0000 0000 0004 12", "41 11 11 11 11 11 11 11 123", "1 2 " * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()
    new = [r.text for r in rows]
    for start, card in ((0, plain), (len(around), spaced)):
        for (a, b), text in zip(around, new[start:]):
            assert text.startswith(a + new[start]) and card not in text
            if "." in b or "-" in b:
                assert b not in text
            else:
                assert text == a + new[start] + b
    assert new[-4].startswith(new[0] + " ") and "5500000000000004" not in new[-4] and rows[-4].n_replaced == 2
    assert new[-3].startswith(new[len(around)] + " ") and new[-3].endswith(" 12") and rows[-3].n_replaced == 2
    assert new[-2] != texts[-2] and len(new[-1]) == len(texts[-1])
