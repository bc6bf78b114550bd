import hashlib
import itertools

import pytest

from tallyworks.llm.linking import find_connected_components
from tests.support import rows, table


@pytest.mark.parametrize("chunk_links", [150, 1_000_000])
def test_labels_chain_star_and_pair_components_with_min_node(spark, chunk_links):
    nodes = [hashlib.sha256(bytes(n)).hexdigest() for n in range(700)]
    chain = nodes[:250]
    star = nodes[250:600]
    pairs = list(zip(nodes[600::2], nodes[601::2]))
    edges = [
        *itertools.pairwise(chain),
        *[(leaf, star[0]) for leaf in star],
        *pairs,
        *pairs,
    ]
    result = find_connected_components(
        table(spark, "left string, right string", edges), chunk_links
    )
    assert sorted(rows(result)) == sorted(
        (node, min(group)) for group in (chain, star, *pairs) for node in group
    )
