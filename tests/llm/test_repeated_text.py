"""Suffix sorting and removal of repeated passages, against brute force on made-up texts."""

import random

import numpy as np
import pytest

from encinar.llm import repeated_text
from encinar.llm.suffix_sort import repeated_places, sorted_suffixes


def test_suffixes_and_shared_prefixes():
    rng = random.Random(1)
    for _ in range(300):
        letters = range(97, 97 + rng.choice([1, 2, 3, 26]))
        strings = [bytes(rng.choices(letters, k=rng.choice([0, 1, 5, 40]))) for _ in range(rng.randint(1, 5))]
        strings.append(strings[0] * 3)
        text = np.array([x for i, s in enumerate(strings) for x in [*(b + len(strings) for b in s), i]], np.int32)
        # A budget of one byte sends every queue to disk; no memory for reduced texts makes them recurse.
        found = list(sorted_suffixes(text, len(strings), 7, budget=rng.choice([1, 1 << 20]), in_memory=rng.choice([0, 1 << 20])))
        order = np.concatenate([places for places, _ in found]).tolist()
        shared = np.concatenate([lengths for _, lengths in found]).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:].tolist())[::-1]
        for a, b, length in zip(order, order[1:], shared[1:]):
            same = next((k for k in range(7) if text[a:][k:k + 1].tolist() != text[b:][k:k + 1].tolist()), 7)
            assert length == same
    assert not repeated_places([], 3).any()


def brute_force(texts, length):
    texts = [(t or "").encode() for t in texts]
    places = {}
    for k, t in enumerate(texts):
        for i in range(len(t) - length + 1):
            places.setdefault(t[i:i + length], []).append((k, i))
    covered = [np.zeros(len(t), bool) for t in texts]
    for found in places.values():
        for k, i in found if len(found) > 1 else ():
            covered[k][i:i + length] = True
    return [(len(t), bytes(np.frombuffer(t, np.uint8)[~c])) for t, c in zip(texts, covered)]


@pytest.mark.parametrize("crowd", [4_000, 2])
def test_repeated_passages_go(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    monkeypatch.setattr(repeated_text, "_PIECE", 3_000)
    rng = random.Random(2)

    def prose(n):
        return "".join(rng.choices("abcdé ñ\n", k=n))

    passage, long = prose(90), prose(9_000)
    texts = [None, "", "short", "a" * 500, passage, passage, prose(300), long, prose(50) + long[4_000:5_000] + prose(50),
             "xy" * 100 + prose(70)] + [prose(30) + passage + prose(30) for _ in range(12)]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    found = repeated_text.remove_repeats(rows, length=40).orderBy("doc_id").collect()
    assert [(r.n_bytes, bytes(r.kept)) for r in found] == brute_force(texts, 40)
    assert all(r.n_bytes - len(r.kept) == sum(s["to"] - s["from"] for s in r.removed) for r in found)


def test_no_documents(spark):
    none = spark.createDataFrame([], "text string, more int")
    assert repeated_text.remove_repeats(none).collect() == []
