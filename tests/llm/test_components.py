"""Tests for connected components across partitions."""

from subtally.llm.components import find_min_id_components
from subtally.operators import graphs


def test_contracts_small_graph_until_no_edges_remain(spark, monkeypatch):
    original_contract = graphs._contract
    edge_counts = []

    def contract_and_count(edges, seed):
        result = original_contract(edges, seed)
        edge_counts.append(result[0].count())
        return result

    monkeypatch.setattr(graphs, "_contract", contract_and_count)
    chains_df = (
        spark.range(40).where("id != 19").selectExpr("id as one", "id + 1 as other")
    )
    self_loop_df = spark.range(99, 100).selectExpr("id as one", "id as other")
    actual = sorted(
        map(tuple, find_min_id_components(chains_df.union(self_loop_df)).collect())
    )

    assert actual == [(node, 0 if node < 20 else 20) for node in range(41)] + [(99, 99)]
    assert edge_counts[-1:] == [0]
