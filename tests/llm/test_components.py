"""Connected components against a plain-Python search."""

from __future__ import annotations

import random

from tallyspark.llm.components import components


def test_components_of_chains_stars_and_repeated_links(spark):
    pick = random.Random(3)
    chain = [(i, i + 1) for i in range(1, 20)]
    star = [(100, i) for i in range(101, 120)]
    loose = [(pick.randrange(200, 240), pick.randrange(200, 240)) for _ in range(30)]
    links = [*chain, *star, *loose, *star, (5, 5), (2, 1)]
    want = {node: node for link in links for node in link if link[0] != link[1]}
    for _ in want:
        for a, b in links:
            if a != b:
                want[a] = want[b] = min(want[a], want[b])
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(want)
    assert {row.id: row.component for row in found} == want
