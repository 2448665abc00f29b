"""Connected components of link tables."""

from settlekit.llm.components import connected_components


def test_planned_sizes_do_not_multiply_from_round_to_round(spark):
    # Neighbours in a long chain of spread ids need many rounds to meet.
    ids = [i * 7919 % 4001 for i in range(4001)]
    placed = connected_components(spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long"))
    assert {(r.node, r.component) for r in placed.collect()} == {(i, 0) for i in ids}
