"""Blocks of documents: cut by bytes, in order of ids."""

from collections import defaultdict

from tallyspark.llm import blocks


def test_blocks_are_cut_by_bytes(spark):
    # Made-up sizes: long texts have neighbouring ids, one is longer than a block, two ids repeat.
    sizes = {i: 2000 if 300 <= i < 340 else 30_000 if i == 500 else i % 50 for i in range(-200, 800)}
    rows = [(i, "x" * size) for i, size in sizes.items()] + [(7, "again"), (310, "y" * 900), (8, None), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    placed, count = blocks.in_blocks(docs, 10_000)
    filled, ids = defaultdict(int), defaultdict(set)
    got = placed.collect()
    for row in got:
        filled[row.block] += len(row.text or b"")
        ids[row.block].add(row.doc_id)
    assert len(got) == len(rows) and abs(count - sum(filled.values()) / 10_000) <= 1
    assert all(size < 20_000 or 500 in ids[block] for block, size in filled.items())
    ids[max(ids)].remove(None)
    ordered = [ids[block] for block in sorted(ids)]
    assert len(ordered) > 5 and all(max(a) < min(b) for a, b in zip(ordered, ordered[1:], strict=False))


def test_blocks_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    placed, count = blocks.in_blocks(docs, 10)
    assert placed.count() == 0 and count == 1
