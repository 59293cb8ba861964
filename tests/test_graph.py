"""Connected components and hierarchy positions against plain walks, on rows built for the test."""

import random

from scrubline.operators.graph import connected_components, hierarchy_positions


def groups_of(df):
    groups = {}
    for row in df.collect():
        groups.setdefault(row["component"], set()).add(row["node"])
    assert all(name in group for name, group in groups.items())
    return sorted(map(sorted, groups.values()))


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, -i) for i in range(1, 30)]
    links = [*chain, *star, (1000, 1001), (1001, 1000), (5, 5), (None, 100), (7, None)]
    random.Random(3).shuffle(links)
    want = sorted([list(range(100, 141)), sorted([7, *(-i for i in range(1, 30))]), [1000, 1001]])
    assert groups_of(connected_components(spark.createDataFrame(links, "a bigint, b bigint"))) == want
    named = spark.createDataFrame([("x", "ß"), ("ß", "y"), ("q", "q")], "a string, b string")
    assert groups_of(connected_components(named)) == [["x", "y", "ß"]]
    assert connected_components(named.limit(0)).count() == 0


def test_positions_in_a_hierarchy_with_a_long_line_and_loops(spark):
    rng = random.Random(11)
    parents = {i: i - 1 if i % 400 else None for i in range(800)}
    parents |= {i: rng.randrange(i) for i in range(800, 1000)}
    parents |= {2000: 2001, 2001: 2002, 2002: 2000, 2003: 2001, 3000: None}
    want = {i: [None, None, 0] for i in parents}
    for i in parents:
        path, at = [], i
        while parents[at] is not None and at not in path:
            path.append(at)
            at = parents[at]
        want[i][:2] = [at, len(path)] if parents[at] is None else [None, None]
        for above in path[1:] + [at] if path and parents[at] is None else []:
            want[above][2] += 1
    found = hierarchy_positions(spark.createDataFrame([*parents.items()], "id bigint, parent bigint")).collect()
    assert len(found) == len(parents)
    for row in found:
        top, level, below = want[row["id"]]
        assert row[1:] == (top, level, below if top is not None else None), row
