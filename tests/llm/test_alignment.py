"""Token alignment against a plain count over all pairs of tokens, on made-up and odd texts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyspark.llm import alignment


def _texts():
    """Made-up texts: nulls, copies, odd spaces and signs, marks that one tokenizer changes."""
    rng = random.Random(8)
    odd = [None, "", " ", "  two  spaces ", "<s>x</s><|endoftext|>", "▁changed", "a▁b", "　é👍\n\n\t!!", "\x00\x01", "ab" * 5000]
    words = "the of Running naïve 1234 x.y, (done) it's zzzqqq".split()
    return odd + [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(60)] + ["the the of"] * 25


def _plain(texts):
    """Each text's row, by comparing all A tokens with all B tokens."""
    known = alignment.read_vocabularies()
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    found = []
    for text in texts:
        spans = []
        for ids, table in ((a_model.encode(" " + (text or ""), add_special_tokens=False).ids, known.a_bytes), (known.pieces.encode(text or ""), known.b_bytes)):
            ends = np.cumsum([len(table[i]) for i in ids]).tolist()
            same = b"".join(table[i] for i in ids) == b" " + (text or "").encode()
            spans.append(list(zip(ids, [0, *ends], ends)) if same else None)
        found.append(spans if text and None not in spans else ([], []))
    links = [[(a, b) for a, i, j in left for b, k, m in right if i < m and k < j] for left, right in found]
    counts = Counter(pair for own in links for pair in set(own))
    top = Counter()
    for (a, _), n in counts.items():
        top[a] = max(top[a], n)
    rows = []
    for (left, right), own in zip(found, links):
        common = sorted({j for _, _, j in left} & {j for _, _, j in right})
        groups = [[",".join(str(t) for t, _, j in side if low < j <= high) for side in (left, right)] for low, high in zip([0, *common], common)]
        written = ";".join("|".join(group) for group in groups)
        rows.append((
            len(left), len(right), len(common), len(own), sum(counts[p] == top[p[0]] for p in own), sum(counts[p] for p in own),
            hashlib.sha256(written.encode()).hexdigest() if written else "",
        ))
    return rows


@pytest.mark.parametrize("digits,fan_in,block", [(64, 256, None), (3, 2, 7)])
def test_rows_match_a_plain_count(spark, monkeypatch, digits, fan_in, block):
    texts = [text for text in _texts() if len(text or "") < 2000]
    docs = spark.createDataFrame([(i // 2 if i else None, text, "x") for i, text in enumerate(texts)], "doc_id int, text string, block string")
    if block:  # many small blocks: one for each row
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
        docs = docs.repartition(block)
    try:
        got = alignment.align_documents(docs, alignment.read_vocabularies(), digits, fan_in).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = Counter((i // 2 if i else None, *row) for i, row in enumerate(_plain(texts)))
    assert Counter(map(tuple, got)) == want


def test_long_text_and_no_text(spark):
    known = alignment.read_vocabularies()
    text = "lines of words, " * 200_000
    docs = spark.createDataFrame([("a", text), ("b", "ab" * 5000)], "doc_id string, text string")
    rows = {r.doc_id: r for r in alignment.align_documents(docs, known).collect()}
    assert rows["a"].n_links == rows["a"].count_sum >= rows["a"].n_best > 0
    assert alignment.align_documents(docs.limit(0), known).collect() == []


def test_runs_merge_like_counters():
    rng = np.random.default_rng(0)
    runs = [np.unique(rng.integers(0, 50, 30), return_counts=True) for _ in range(5)]
    want = sum((Counter(dict(zip(pairs.tolist(), counts.tolist()))) for pairs, counts in runs), Counter())
    pairs, counts = alignment.merge_runs(runs)
    assert dict(zip(pairs.tolist(), counts.tolist())) == want and (np.diff(pairs) > 0).all()
