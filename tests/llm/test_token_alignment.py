import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from keyflow.llm import token_alignment


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def letters_to_bytes():
    """The printable characters that stand for bytes in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def expected(text, tokenizers):
    """Groups as lists of ids, found by comparing the end of every token."""
    if not text:
        return []
    first, second = tokenizers
    to_byte = letters_to_bytes()
    a = [(i, bytes(to_byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
        return []
    groups, end_a, end_b, left, right = [], 0, 0, [], []
    a, b = a[::-1], b[::-1]
    while a or b:
        if end_a <= end_b:
            i, x = a.pop()
            left.append(i)
            end_a += len(x)
        else:
            i, x = b.pop()
            right.append(i)
            end_b += len(x)
        if end_a == end_b:
            groups.append((left, right))
            left, right = [], []
    return groups


def test_alignment_equals_token_by_token_comparison(spark, tokenizers):
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "\r\n", "\xa0", "I'll", "don't", "word", " straße", ",", ".", "12", "é", "日本", "🙂", "\x00", "<s>", "<|endoftext|>", "<0x41>", "tokenization"]
    texts = [None, "", " ", "a▁b", "a ", "word " * 5000] + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 15))) for _ in range(600)]
    texts += texts[10:20]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    groups = [expected(t, tokenizers) for t in texts]
    counts = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)

    aligned = token_alignment.align_tokens(docs).cache()
    written = {r.doc_id: r.groups for r in aligned.collect()}
    weighed = {r.doc_id: r for r in token_alignment.weigh_links(aligned.drop("groups")).collect()}
    assert len(weighed) == len(texts)
    for i, g in enumerate(groups):
        assert written[i] == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g), repr(texts[i])
        row, ends = weighed[i], [(a[-1], b[-1]) for a, b in g]
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g))
        assert row.n_links == len(g) and row.count_sum == sum(counts[e] for e in ends)
        assert row.n_best == sum(counts[e] == best[e[1]] for e in ends)


def test_digests_of_stored_documents(spark, tokenizers, scratch):
    texts = ["One and two.", None, "", "Zwei  Wörter\n"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for row in token_alignment.tokenizer_alignment(spark, scratch).collect():
        groups = expected(texts[row.doc_id], tokenizers)
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert row.n_groups == row.n_links == len(groups)
        assert row.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if groups else "")


def test_no_documents(spark):
    aligned = token_alignment.align_tokens(spark.createDataFrame([], "doc_id string, text string"))
    assert token_alignment.weigh_links(aligned.drop("groups")).count() == 0
