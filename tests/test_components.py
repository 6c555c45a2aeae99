"""Tests for connected components on skewed graphs, where a few nodes have most of the edges."""

from skypass.operators import components


def test_hub_with_edges_split_across_tasks_stays_in_one_component(spark, monkeypatch):
    monkeypatch.setattr(components, "_EDGES_PER_TILE", 50)
    hub_edges = [
        (hub, hub + leaf) for hub in (1000, 2000, 3000) for leaf in range(1, 400)
    ]
    edges_df = spark.createDataFrame(
        [*hub_edges, (5, 1000), (1399, 2399), (7, 7)], "a bigint, b bigint"
    )
    expected = {
        node: 5 if hub < 3000 else 3000
        for hub, leaf in hub_edges
        for node in (hub, leaf)
        if node != 3000
    }
    assert sorted(
        components.connected_components(edges_df, "a", "b").collect()
    ) == sorted(expected.items())
