"""Label propagation from any start: fewer cut links, shards never over their capacity."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from tallyframe.llm import sharding


def test_scattered_copies_gather_within_quotas(spark):
    r, start = random.Random(9), Counter()
    sizes = {text: 2 + text % 5 for text in range(120)} | {999: 150}  # made-up texts and their numbers of copies
    for text, copies in sizes.items():
        start.update((text, r.randrange(8)) for _ in range(copies))
    capacity = [100] * 8
    blocks = spark.createDataFrame([(t, s, n) for (t, s), n in start.items()], "text_key long, shard int, n long")
    end = {(b.text_key, b.shard): b.n for b in sharding.propagate(blocks, capacity).collect()}
    copies, load, where = Counter(), Counter(), defaultdict(set)
    for (text, shard), n in end.items():
        copies[text] += n
        load[shard] += n
        where[text].add(shard)
    assert copies == sizes and max(load.values()) <= 100
    assert sum(len(s) == 1 for s in where.values()) >= 110 and len(where[999]) <= 3


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.shard(docs).collect() == []


def test_repeated_rows_count_each(spark):
    docs = spark.createDataFrame([(1, "a")] * 3 + [(None, None), (2, "b")], "doc_id long, text string")
    rows = sharding.shard(docs, shards=2).collect()
    assert sorted(Counter(r.shard for r in rows).values()) == [2, 3]
    assert len({(r.shard, r.slot) for r in rows}) == 5
