import random

from flightmart.llm.fingerprints import LONGEST, boundaries, contained, containment, fingerprint, fingerprint_of


def test_chunks_survive_shifts():
    r = random.Random(8)
    text = "".join(r.choice("abcdefghij klmnop") for _ in range(6000))
    own = fingerprint_of(text)
    assert contained(own, fingerprint_of("new start " + text)) > 0.97
    assert 0.4 < contained(own, fingerprint_of(text[:3000] + text[:3000][::-1])) < 0.6
    ends = boundaries(text.encode())
    assert ends[-1] == 6000 and all(0 < b - a <= LONGEST for a, b in zip([0, *ends], ends))


def test_columns_and_odd_texts(spark):
    rows = spark.createDataFrame([(None, ""), ("", "x"), ("a", "a"), ("é" * 9000, "é")], "a string, b string")
    got = rows.select(fingerprint("a").alias("x"), fingerprint("b").alias("y")).select("x", "y", containment("x", "y").alias("c"))
    assert [r.c for r in got.collect()] == [1.0, 0.0, 1.0, 0.0] and got.first().x == ""
