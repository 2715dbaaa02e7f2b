import random

from gearwatch.llm.conversation_trie import BLOCK_TURNS, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict) -> dict:
    """The trie's nodes by smallest member and depth, from every prefix of every conversation."""
    members, children = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for prefix in members:
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)
    leaves, saved, out = {}, {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        below = children.get(prefix, [])
        leaves[prefix] = sum(leaves[c] for c in below) or 1
        own = (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        saved[prefix] = own + sum(saved[c] for c in below)
        parent = min(members[prefix[:-1]]) if prefix else None
        out[min(members[prefix]), len(prefix)] = (parent, len(members[prefix]), len(below), leaves[prefix], saved[prefix])
    return out


def trie_of(spark, conversations: dict):
    rows = [(c, i * 3, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes, ends = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), ids)
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars) for r in nodes.collect()}
    assert nodes.count() == len(found)
    return found, {r.conv_id: r.depth for r in ends.collect()}


def test_nodes_equal_those_of_a_plain_trie(spark):
    # Made-up turns: few different ones, so that conversations part at every place inside and between blocks.
    draw = random.Random(3)
    turns = [(role, "x" * n) for role in ("user", "assistant") for n in range(3)]
    conversations = {0: [], 7: [turns[0]] * 40}
    for c in range(1, 7):
        conversations[c] = [turns[0]] * (c * 4)
    for c in range(8, 120):
        start = conversations[draw.randrange(c)]
        conversations[c] = start[: draw.randint(0, len(start))] + [draw.choice(turns) for _ in range(draw.choice([0, 0, 1, 2, BLOCK_TURNS, 19]))]
    found, ends = trie_of(spark, conversations)
    assert found == plain_trie(conversations)
    assert ends == {c: len(t) for c, t in conversations.items()}


def test_one_path_shared_by_all(spark):
    conversations = {c: [("user", "hello"), ("assistant", "hi there")] for c in range(300)}
    found, _ = trie_of(spark, conversations)
    assert found == {(0, 0): (None, 300, 1, 1, 299 * 13), (0, 1): (0, 300, 1, 1, 299 * 13), (0, 2): (0, 300, 0, 1, 299 * 8)}


def test_nulls_repeated_rows_and_no_rows(spark):
    rows = [(1, None, None, "a"), (1, 0, "user", None), (2, None, "", "a"), (2, 0, "user", ""), (2, 0, "user", ""), (None, 1, None, None)]
    nodes, ends = conversation_trie(spark.createDataFrame(rows, SCHEMA))
    assert {r.conv_id: r.depth for r in ends.collect()} == {1: 2, 2: 3}
    assert {(r.depth, r.n_convs) for r in nodes.collect()} == {(0, 2), (1, 2), (2, 2), (3, 1)}
    assert conversation_trie(spark.createDataFrame([], SCHEMA))[0].count() == 0


def test_only_silent_conversations(spark):
    assert trie_of(spark, {4: [], 9: []}) == ({(4, 0): (None, 2, 0, 1, 0)}, {4: 0, 9: 0})
