from fieldledger.operators import dimensions


def test_chains_follow_every_hop_and_detect_loops(spark):
    # Made-up numbers: a loop 1 -> 2 -> 1, a chain 3 -> 4 -> 5 -> 6 and a plain change 7 -> 8.
    cw = spark.createDataFrame([("1", "2"), ("2", "1"), ("3", "4"), ("4", "5"), ("5", "6"), ("7", "8")],
                               "old_number string, new_payment_number string")
    out = {r.old_number: (r.final_number, r.hops, r.cyclic) for r in dimensions.follow_chains(cw).collect()}
    assert out == {"1": (None, None, True), "2": (None, None, True), "3": ("6", 3, False), "4": ("6", 2, False),
                   "5": ("6", 1, False), "7": ("8", 1, False)}


def test_connected_groups_take_the_smallest_number(spark):
    nodes = spark.createDataFrame([(n,) for n in (10, 3, 7, 8, 5, 1)], "node bigint")
    edges = spark.createDataFrame([(10, 3), (7, 10), (8, 5)], "src bigint, dst bigint")
    out = dict(dimensions.connected_groups(nodes, edges).collect())
    assert out == {10: 3, 3: 3, 7: 3, 8: 5, 5: 5, 1: 1}


def test_a_long_chain_is_one_group(spark):
    # 200 numbers in a chain, in an order that jumps up and down.
    chain = [n * 77 % 211 for n in range(1, 201)]
    nodes = spark.createDataFrame([(n,) for n in chain], "node bigint")
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src bigint, dst bigint")
    assert {r.label for r in dimensions.connected_groups(nodes, edges).collect()} == {min(chain)}
