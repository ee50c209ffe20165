import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from keyflow.llm.token_totals import TokenTotals, count_tokens

SCHEMA = "doc_id int, source string, lang string, tokenizer string, change string, tokens long, old_tokens long"


def test_totals_equal_the_documents_that_remain(spark, scratch):
    rng, live, store = random.Random(8), {}, TokenTotals(spark, f"{scratch}/totals")
    assert store.totals().count() == 0
    for batch in range(4):
        rows = []
        for i in range(batch * 50, batch * 50 + 50):
            live[i] = [rng.choice(["a", None]), rng.choice(["en", "de"]), "v1", rng.randrange(9)]
            rows.append((i, *live[i][:3], "insert", live[i][3], None))
        for i in rng.sample(sorted(live), 10):
            rows.append((i, *live[i][:3], "revise", live[i][3] + 5, live[i][3]))
            live[i][3] += 5
        for i in rng.sample(sorted(live), 10):
            rows.append((i, *live[i][:3], "delete", live[i][3], None))
            del live[i]
        changes = spark.createDataFrame(rows, SCHEMA)
        assert store.commit(batch, changes) and not store.commit(batch, changes)
        documents, tokens = Counter(), Counter()
        for *key, n in live.values():
            documents[tuple(key)] += 1
            tokens[tuple(key)] += n
        assert {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in store.totals().collect()} == {k: (documents[k], tokens[k]) for k in documents}


def test_failed_batch_can_be_sent_again(spark, scratch):
    store = TokenTotals(spark, f"{scratch}/totals")
    with pytest.raises(Exception, match="not a kind of change"):
        store.commit(1, spark.createDataFrame([(1, "a", "en", "v1", "lost", 3, None)], SCHEMA))
    assert store.totals().count() == 0
    assert store.commit(1, spark.createDataFrame([(1, "a", "en", "v1", "insert", None, None)], SCHEMA))
    assert store.totals().first().documents == 1


def test_counts_equal_the_public_tokenizer(spark):
    public = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["", "One two,  three.\n\nÜber 12", "x" * 5000, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "tokens int, text string").withColumnRenamed("tokens", "doc_id")
    assert {r.doc_id: r.tokens for r in count_tokens(docs, "byte_bpe_50k").collect()} == {i: len(public.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
