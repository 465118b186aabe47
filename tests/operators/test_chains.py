import random
from collections import Counter

import pytest

from rowmill.operators.chains import NODES_PER_TASK, resolve_chain_roots
from rowmill.plans.reuse import create_report_df
from tests.support.compare import assert_rows


def walk_to_root(parents, node):
    for depth in range(len(parents)):
        if parents[node] not in parents:
            return "rooted" if parents[node] is None else "orphaned", node, depth
        node = parents[node]
    return "ring", None, None


@pytest.mark.parametrize("nodes_per_task", [NODES_PER_TASK, 20])
def test_chains_stars_and_cycles_match_reference_traversal(spark, nodes_per_task):
    rng = random.Random(1)
    parents = {
        **{f"chain{n}": f"chain{n - 1}" if n else None for n in range(130)},
        **{f"star{n}": "chain5" for n in range(300)},
        **{f"ring{n}": f"ring{(n + 1) % 8}" for n in range(8)},
        **{f"any{n}": f"any{rng.randrange(210)}" for n in range(200)},
    }
    traversals = {node: walk_to_root(parents, node) for node in parents}
    tree_sizes = Counter(root for _, root, _ in traversals.values() if root)
    edges_df = create_report_df(spark, parents.items(), "node string, parent string")
    expected = [
        (node, *traversal, tree_sizes.get(traversal[1]))
        for node, traversal in traversals.items()
    ]
    assert_rows(resolve_chain_roots(edges_df, nodes_per_task), *expected)
