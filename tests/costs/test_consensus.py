"""Cost of computing consensus values for header fields."""

from chartloom.queries.cases import header_consensus


def test_extra_rounds_add_no_sorts(spark, site, cost_of):
    one_round_cost = cost_of(lambda: header_consensus(spark, site, rounds=1))
    ten_round_cost = cost_of(lambda: header_consensus(spark, site, rounds=10))
    assert len(ten_round_cost.of("sortTime")) == len(one_round_cost.of("sortTime"))
