from __future__ import annotations

import random

from giftledger.operators.components import connected_components


def test_long_chain_and_stars_give_whole_components(spark):
    chain = [(i, i + 1) for i in range(150)]
    star = [(1000, i) for i in range(1001, 1040)] + [(1039, 1040)]
    links = chain + star + [(7, 7), (None, 3)]
    random.Random(1).shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(151)} | {i: 1000 for i in range(1000, 1041)}


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
