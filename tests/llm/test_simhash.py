"""Tests for the tiled SimHash search and connected components on dense clusters and long chains."""

import random
from collections import defaultdict

import pytest

from tallygrid.llm.components import connected_components
from tallygrid.llm.simhash import close_links
from tests.comparison import frame, rows
from tests.llm import brute_force


def make_clustered_fingerprints() -> set[int]:
    """Generate three clusters of fingerprints; only six bits vary in the last cluster."""
    rng, fingerprints = random.Random(0), set()
    bits_by_center = {
        0: range(64),
        rng.getrandbits(64): range(64),
        2**64 - 1: range(0, 24, 4),
    }
    for center, bits in bits_by_center.items():
        for _ in range(150):
            fingerprints.add(
                center ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(5)))
            )
    return {value - 2**64 * (value >= 2**63) for value in fingerprints}


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_close_links_yield_same_components_as_all_pairs_search(
    tight, side_by_side, radius
):
    def check(radius):
        fingerprints = make_clustered_fingerprints()
        edges = rows(
            close_links(frame(tight, "fingerprint long", zip(fingerprints)), radius)
        )
        expected = brute_force.near_duplicate_components(fingerprints, radius)
        assert brute_force.components(fingerprints, edges) == expected

    side_by_side(check)


def test_connected_components_on_path_and_star_graphs(roomy):
    path = random.Random(1).sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((1000, leaf) for leaf in range(500, 900))]
    nodes_by_component = defaultdict(list)
    for node, component in rows(
        connected_components(frame(roomy, "node long, other long", edges))
    ):
        nodes_by_component[component].append(node)
    assert list(nodes_by_component.values()) == [
        list(range(200)),
        [*range(500, 900), 1000],
    ]
