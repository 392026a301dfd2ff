"""Connected components against a plain union of sets."""

import random

from revshift.operators.components import connected_components


def reachable(links):
    groups = {}
    for a, b in links:
        if a is None or b is None or a == b:
            continue
        merged = groups.get(a, {a}) | groups.get(b, {b})
        for x in merged:
            groups[x] = merged
    return {x: min(g) for x, g in groups.items()}


def test_components_match_union_of_sets(spark):
    draw = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, x) for x in range(200, 260)]
    links = chain + star + [(draw.randrange(300, 420), draw.randrange(300, 420)) for _ in range(70)]
    links += [(1, 1), (None, 5), (6, None), links[0], links[0][::-1]]
    draw.shuffle(links)
    got = connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == reachable(links)


def test_no_links_give_no_rows(spark):
    assert connected_components(spark.createDataFrame([], "x string, y string"), "x", "y").count() == 0
