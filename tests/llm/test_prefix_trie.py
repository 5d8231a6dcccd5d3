"""The conversation trie against one built from all prefixes; all turns are made up for the test."""

import hashlib
import random

import pytest

from cardwatch.llm import prefix_trie


def by_hand(conversations):
    """The same rows from dictionaries of every prefix."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = set()
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        childless = [m for m in below if not any(len(o) == len(m) + 1 and o[: len(m)] == m for o in below)]
        out.add((
            min(convs),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(convs),
            sum(len(m) == len(node) + 1 for m in below),
            len(childless),
            sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return out


@pytest.fixture(params=[3, 10_000])
def batch_rows(spark, request):
    """Rows in an Arrow batch: few, so that most prefixes reach over block edges, or all."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, old)


def test_equals_all_prefixes(spark, batch_rows):
    rng = random.Random(5)
    conversations = {}
    for conv in range(-20, 130):
        n = rng.choice([1, 1, 2, 3, 4, 9])
        conversations[conv] = [(rng.choice(["user", "user", "bot"]), rng.choice(["", "é", "hi there"])) for _ in range(n)]
    conversations |= {c: conversations[5] for c in range(200, 260)}  # many equal ones
    rows = [(c, i, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "no id", "x"))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    found = prefix_trie.prefix_trie(prefix_trie.conversation_turns(table)).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == by_hand(conversations)


def test_order_of_turns_and_empty_conversations(spark):
    rows = [(1, 2, "b", "2"), (1, None, "a", "0"), (2, 1, "a", "0"), (2, 5, "b", "2"), (2, 5, "b", "2"), (2, 5, "a", "long " * 9000)]
    turns = prefix_trie.conversation_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    turnless = spark.createDataFrame([(7, [])], turns.schema)
    found = {(r.conv_id, r.depth): r for r in prefix_trie.prefix_trie(turns.union(turnless)).collect()}
    assert found[1, 0].n_convs == 3 and found[1, 0].n_leaves == 2 and found[1, 0].saved_tokens == 1
    assert found[1, 0].ends_sha256 == hashlib.sha256(b"7").hexdigest()
    assert found[1, 1].n_convs == 2 and found[2, 4].n_children == 0 and len(found) == 6
    assert prefix_trie.prefix_trie(turnless).count() == 1
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
