"""The smallest item that each one reaches, against plain reachability."""

import random

import numpy as np

from scrubline.llm.components import local_roots


def test_roots_of_random_links():
    rng = random.Random(3)
    for size in (1, 2, 50):
        links = [(rng.randrange(size), rng.randrange(size)) for _ in range(size // 2)]
        want = list(range(size))
        for _ in range(size):
            for a, b in links:
                want[a] = want[b] = min(want[a], want[b])
        a, b = (np.array([link[i] for link in links], dtype=np.int64) for i in (0, 1))
        assert local_roots(size, a, b).tolist() == want
