"""Conversation trie against brute force, on made-up chat turns."""

import hashlib
import random

from encinar.llm.conversation_trie import conversation_trie


def brute_force(conversations):
    members, ends = {}, {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        listed = ",".join(map(str, sorted(ends.get(node, []))))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                     len(leaves), saved, hashlib.sha256(listed.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_openings_chains_and_odd_turns(spark):
    rng = random.Random(4)
    conversations = {c: [("user", rng.choice(["hi", "so what"])) for _ in range(rng.randint(1, 6))] for c in range(40)}
    conversations[70_000] = [("user", f"turn {i}") for i in range(45)]  # one long chain
    conversations[70_001] = conversations[70_000][:30] + [("assistant", "")]
    rows = [(c, t, role, text, 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    conversations[90] = [("", ""), ("", "a"), ("user", "a"), ("user", "a")]
    rows += [(90, 5, "user", "a", 1), (90, 5, "user", "a", 2), (90, 5, None, "a", 1), (90, None, "", None, 1), (None, 1, "user", "lost", 1)]
    conversations[91] = []
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    found = conversation_trie(turns, spark.createDataFrame([(91,), (90,), (None,)], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(conversations)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie(none).collect() == []


def test_long_chains_need_few_jobs(spark):
    """Made-up turns: each conversation leaves the one before it a turn later."""
    conversations = {c: [("user", f"so {i}") for i in range(c)] + [("assistant", f"end {c}")] for c in range(60)}
    rows = [(c, t, role, text) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    spark.sparkContext.setJobGroup("long chains", "")
    found = sorted(map(tuple, conversation_trie(turns).collect()), key=str)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("long chains")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found == brute_force(conversations)
    assert len(jobs) < 150
