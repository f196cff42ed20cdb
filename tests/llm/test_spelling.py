import random

from flightmart.llm.spelling import variant_report
from tests.llm.brute import spelling_variants


def _texts():
    """Made-up misspellings: chains of words, each a few times as frequent as the next."""
    r = random.Random(8)
    texts = []
    for _ in range(60):
        word = "".join(r.choice("aé") for _ in range(r.randrange(5, 9)))
        for k in range(5):
            texts.append(" ".join([word] * r.choice([5, 6, 30, 160, 900])))
            at = r.randrange(len(word) + 1)
            word = word[:at] + r.choice(["", "a", "b"]) + word[at + r.randrange(2):]
    return texts


def _rows(spark, texts):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    return sorted(tuple(r) for r in variant_report(docs).collect())


def test_variants_equal_brute_force(spark):
    texts = _texts()
    want = spelling_variants(texts)
    assert len({row[2] for row in want}) < len(want) and max(row[4] for row in want) > 3
    assert _rows(spark, texts) == want


def test_doubled_letters_count_once(spark):
    texts = ["Balloon " * 50, "baloon " * 5, "ballloon " * 5, None, "", "short " * 9, "balloom\n" * 4]
    assert _rows(spark, texts) == [("ballloon", "balloon", "balloon", 5, 1, 50), ("balloon", None, "balloon", 50, 2, None),
                                   ("baloon", "balloon", "balloon", 5, 1, 50)]


def test_no_words(spark):
    assert _rows(spark, [None, "a b c"]) == []
