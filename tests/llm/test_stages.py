"""The pipeline's stages on a small made-up corpus."""

import random

import corpus_pipeline
from flightmart.llm import stages
from tests.llm.brute import runs


def test_stages_keep_clean_documents(spark, workdir):
    r = random.Random(6)
    word = lambda: "".join(r.choice("bcdfglmnrst") + r.choice("aeiou") for _ in range(3))
    text = lambda n: " ".join(word() for _ in range(n))
    docs = [(i, text(60), f"s{i % 3}", 0) for i in range(200)]
    docs = [(i, t + " rude" * 6 if i % 5 == 1 else t, s, n) for i, t, s, n in docs]
    item = text(20)
    near = docs[10][1].split()
    near[30] = "changed"
    docs += [(300, docs[10][1], "s0", 0), (301, " ".join(near), "s0", 0), (302, f"x {item} y", None, 0), (303, None, None, 0),
             (304, text(20) + " password=abcdefgh12", "s1", 0), (10, text(60), "s1", 0), (None, text(60), "s1", 0), (305, "", "s1", 0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, n_chars long")
    spark.createDataFrame([(i, int(i % 5 == 1)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    ids = lambda df: sorted((x.doc_id for x in df.collect()), key=str)

    clean = stages.drop_toxic(spark, table, workdir)
    assert clean.columns == table.columns and ids(clean) == sorted((d[0] for d in docs if " rude rude" not in (d[1] or "")), key=str)
    single = stages.drop_near_duplicates(spark, clean, workdir)
    left = ids(single)
    assert single.columns == table.columns and len(left) == clean.count() - 2
    assert len({10, 300, 301} & set(left)) + left.count(10) >= 2 and {303, 305, None} <= set(left)
    fair = stages.drop_contaminated(spark, single, workdir)
    assert ids(fair) == [i for i in left if i != 302]
    blank = stages.blank_secrets(spark, fair, workdir)
    assert blank.count() == fair.count() and blank.columns == table.columns
    assert blank.where("doc_id = 304").first().text.endswith(" [secret]")
    mixed = stages.mix_sources(spark, blank, workdir)
    assert mixed.columns == [*table.columns, "taken"]
    texts = {(x.doc_id, x.text) for x in blank.collect()}
    taken = mixed.collect()
    assert taken and all(0 < x.taken <= 3 * len(runs(x.text)) and (x.doc_id, x.text) in texts for x in taken)
    assert abs(sum(x.taken for x in taken) - sum(len(runs(t)) for _, t in texts)) <= len(texts)
    assert {"s0", "s1", "s2", None} >= {x.source for x in taken} > {"s1", "s2"}

    table.write.parquet(f"{workdir}/documents.parquet")
    whole = corpus_pipeline.run(spark, workdir)
    kept = {x.doc_id for x in whole.collect()}
    assert whole.columns == mixed.columns and kept and not kept & {1, 6, 302, 303, 305}
    for stage in (stages.drop_near_duplicates, stages.drop_contaminated, stages.blank_secrets, stages.mix_sources, stages.drop_toxic):
        assert stage(spark, table.limit(0), workdir).count() == 0
