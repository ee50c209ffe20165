"""All stages in a row, on documents made up for the test."""

import random

import corpus_pipeline


def sentence(rng, words):
    return " ".join(f"w{rng.randrange(300)}" for _ in range(words))


def test_stages_keep_clean_documents_and_act_on_the_others(spark, scratch):
    rng = random.Random(3)
    texts = {i: sentence(rng, 80) for i in range(40)}
    texts[50] = texts[0].replace(texts[0].split()[40], "changed")  # near copy
    question = sentence(rng, 20)
    texts[51] = f"{sentence(rng, 40)} {question} {sentence(rng, 40)}"
    passage = sentence(rng, 60)
    for i in (52, 53):
        texts[i] = f"{sentence(rng, 200)} {passage} {sentence(rng, 200)}"
    texts[54] = f"{sentence(rng, 20)} awful idiot {sentence(rng, 20)} idiot awful"
    for i in range(100, 500):  # labelled examples, every other one toxic
        texts[i] = sentence(rng, 40) + " idiot awful awful idiot" * (i % 2)
    rows = [*texts.items(), (55, None), (56, ""), (None, sentence(rng, 30)), (1, texts[1])]
    docs = spark.createDataFrame([(d, t, len(t or "")) for d, t in rows], "doc_id long, text string, n_chars int")
    labels = [(i, i % 2) for i in range(100, 500)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.columns
        docs = stage(spark, docs, scratch).checkpoint()
        assert docs.columns == before
        seen.append({r.doc_id: r.text for r in docs.collect()})
    toxic, near, repeats, leaks = seen
    assert 54 not in toxic and not any(i in toxic for i in range(101, 500, 2))
    clean = {*range(40), *range(100, 500, 2), 52, 53, None}
    assert set(toxic) >= clean | {50, 51}
    assert 50 not in near and set(near) >= clean | {51}
    assert all(passage not in repeats[i] and texts[i][:500] in repeats[i] for i in (52, 53))
    assert 51 not in leaks and set(leaks) >= clean
    assert corpus_pipeline.STAGES[-1][1](spark, docs, scratch).select("doc_id").distinct().count() == len(leaks)


def test_contaminated_rows_go_whatever_their_id(spark, scratch):
    rng = random.Random(4)
    question = sentence(rng, 20)
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    leaked, clean = f"{sentence(rng, 9)} {question}", sentence(rng, 30)
    docs = spark.createDataFrame([(None, leaked), (1, leaked), (1, clean), (None, clean), (2, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, scratch).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [(1, clean), (None, clean), (2, None)]))


def test_one_row_stays_of_each_group_whatever_its_ids(spark, scratch):
    rng = random.Random(5)
    text, other, nameless = sentence(rng, 80), sentence(rng, 50), sentence(rng, 60)
    near = text.replace(f" {text.split()[40]} ", " changed ", 1)
    rows = [(7, near), (3, text), (3, text), (None, text), (None, near), (None, nameless), (None, nameless), (8, other), (1, None), (2, ""), (2, "")]
    docs = spark.createDataFrame([(d, t, 0, 1) for d, t in rows], "doc_id long, text string, code int, component int")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, scratch).collect()]
    assert sorted(map(repr, kept)) == sorted(map(repr, [(3, text), (None, nameless), (8, other), (1, None), (2, "")]))


def test_columns_named_like_new_ones_stay(spark, scratch):
    rng = random.Random(6)
    names = ["whole", "partial", "_key", "_text", "kept", "n_bytes", "toxicity", "grade", "severity"]
    spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q", sentence(rng, 20))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(i, sentence(rng, 40), *range(len(names))) for i in (1, 3)] + [(2, "awful idiot " * 9, *range(len(names)))]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long, text string", *(f"{n} int" for n in names)]))
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns
        assert all(tuple(r)[2:] == tuple(range(len(names))) for r in kept.collect())
    assert corpus_pipeline.drop_toxic(spark, docs, scratch).columns == docs.columns
