"""Links found inside one task, reduced to a few that connect the same items."""

from __future__ import annotations

import numpy as np


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest item that each of ``size`` items reaches over the links ``a[i]``-``b[i]``.

    A task uses it to hand on one link per item instead of every pair it found.
    """
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        while (root != root[root]).any():
            root = root[root]
        if (root == before).all():
            return root
