import random

import numpy as np

from fleetlens.llm.components import connected_components, joined_up


def test_contraction_equals_one_pass_at_any_share(spark):
    mixed = random.Random(2)
    links = [(k, k + 1) for k in range(100, 260)] + [(mixed.randrange(1000, 1400), mixed.randrange(1000, 1400)) for _ in range(180)]
    links += [(5, 5), (7, 5), (7, 5)]
    mixed.shuffle(links)
    table = spark.createDataFrame(links, "a long, b long")
    want = joined_up(*np.array(links).T)
    for share in (1_000_000, 40):
        assert {r["node"]: r["component"] for r in connected_components(table, share).collect()} == want


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
