import random
from collections import defaultdict

from tests.llm.support import reference_components
from winnowfit.llm.components import connected_components
from winnowfit.sources.frames import create_small_dataframe


def test_components_match_union_find_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(60)] + [
        (1000, leaf) for leaf in range(1001, 1400)
    ]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(120)]
    ignored_edges = [(5000, 5000), (5001, None), (None, None), edges[0], edges[1][::-1]]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        create_small_dataframe(spark, edges + ignored_edges, "a long, b long")
    ).collect():
        nodes_by_component[component].append(node)

    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, set(expected.values()))
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_empty_edge_list_returns_no_rows(spark):
    components_df = connected_components(
        create_small_dataframe(spark, [], "a string, b string")
    )
    assert components_df.columns == ["node", "component"] and components_df.isEmpty()
