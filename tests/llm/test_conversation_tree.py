import hashlib
import random
from collections import Counter, defaultdict

from loginpulse.llm.conversation_tree import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(rows, more=()):
    turns = {conv: [] for conv in more}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        turns.setdefault(conv, []).append((role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(turns):
        said = tuple(turns[conv])
        ends[said].append(str(conv))
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, tokens = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            tokens[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return {
        (convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], tokens[node],
         hashlib.sha256(",".join(ends[node]).encode()).hexdigest())
        for node, convs in members.items()
    }


def tree(spark, rows, more=()):
    conversations = spark.createDataFrame([(conv,) for conv in more], "conv_id long") if more else None
    found = [tuple(row) for row in conversation_tree(spark.createDataFrame(rows, SCHEMA), conversations).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_nulls_gaps_turnless_and_equal_conversations(spark):
    # chat turns made up for the test
    rows = [
        (1, None, "user", "hi"), (1, 5, None, "a"), (2, 0, "user", "hi"), (2, 9, "", "a"), (3, 0, "user", "hi"), (3, 1, "bot", None),
        (4, 0, "bot", "hi"), (-7, 0, "user", "hi"), (12, 0, "user", "hé"), (12, 1, "user", "hi"),
    ]
    assert tree(spark, rows, more=(1, 50, 51)) == brute_force(rows, more=(1, 50, 51))
    assert tree(spark, rows + [(None, 0, "user", "hi")]) == brute_force(rows)
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_random_branches_a_very_long_conversation_and_a_common_opening(spark):
    rnd = random.Random(2)
    rows = [(conv, turn, "user", rnd.choice("ab") * rnd.randint(1, 2)) for conv in range(300) for turn in range(rnd.randint(1, 6))]
    rows += [(conv, turn, "user", f"t{min(turn, stop)}") for conv, stop in ((1000, 900), (1001, 60)) for turn in range(100)]
    rows += [(conv, 0, "user", "the same") for conv in range(2000, 2600)]
    assert tree(spark, rows) == brute_force(rows)
