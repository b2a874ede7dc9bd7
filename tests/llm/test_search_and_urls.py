"""The partitioned vector search on grouped vectors, and URL verdicts against plain text search."""

import random

import numpy as np
import pytest

from encinar.llm import neighbours, url_filter


def test_grouped_vectors_are_found_in_few_partitions(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(120, 24))
    vectors = centres[rng.integers(0, 120, 6_000)] + 0.25 * rng.normal(size=(6_000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "_id long, _vector array<double>")
    router = neighbours.fit_router(table)
    found = neighbours.nearest_vectors(table, table.filter("_id % 20 = 0"), router).collect()

    queries = np.arange(0, len(vectors), 20)
    nearness = vectors[queries] @ vectors.T
    nearness[np.arange(len(queries)), queries] = -np.inf
    exact = {(int(q), int(v)) for q, row in zip(queries, np.argsort(-nearness, axis=1)[:, :20]) for v in row}
    assert len(exact & {(r.query_id, r.vec_id) for r in found}) >= 0.95 * len(exact)

    logits = router.logits(vectors)
    rows = np.bincount(logits.argmax(axis=1), minlength=logits.shape[1])
    asked = np.argsort(-logits[queries], axis=1)[:, :router.probes]
    assert rows[asked].sum(axis=1).mean() < len(vectors) / 4


def test_url_verdicts_match_plain_search(spark):
    rng = random.Random(6)
    weights = {"sex": 1.0, "free": 0.5, "free-win": 0.25, "win": 0.25, "bet": 0.4, "bets": 0.3, "año": 0.7, "a": 0.1}
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("allow", "org/fr/")]
    parts = [*weights, "SEX", "Free", "x", "1", "-", "/", ".", "?", "é", "en/", "fr/", " "]
    urls = [f"http://{rng.choice(['a.org', 'Example.NET', 'planet', 'b.com'])}/" + "".join(rng.choices(parts, k=rng.randint(0, 9)))
            for _ in range(1_500)]
    urls += [None, "", "no scheme free win bet", "://", "http://net", "http://x.com/" + "free/" * 20_000]

    def expected(url):
        host, path = url_filter.split_url(url)
        fitting = [(len(rule), verdict) for verdict, rule in rules
                   if f".{host}".endswith("." + rule.split("/", 1)[0]) and path.startswith("/" + rule.split("/", 1)[1])]
        if fitting:
            return max(fitting)[1]
        text, total = (url or "").lower(), 0.0
        for term, weight in weights.items():
            places = [i for i in range(len(text)) if text.startswith(term, i)]
            total += weight * any(not text[:i][-1:].isalpha() and not text[i + len(term):][:1].isalpha() for i in places)
        return "block" if round(total, 6) >= 1 else "allow"

    # Repeated, empty and weightless terms change nothing.
    odd = [("FREE ", 0.1), ("", 5.0), (None, 5.0), ("x", 0.0), ("x", None), ("x", float("nan")), ("x", -1.0)]
    table = spark.createDataFrame([*weights.items(), *odd], "term string, weight double")
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "id long, url string, verdict string")
    found = {r.id: r.verdict for r in url_filter.judge_urls(pages, rules, vocabulary=table).collect()}
    assert found == {i: expected(u) for i, u in enumerate(urls)}
    assert {"block", "allow"} == set(found.values())
    with pytest.raises(ValueError):
        url_filter.read_vocabulary(table, max_terms=3)
    assert url_filter.judge_urls(pages, vocabulary=table.limit(0)).filter("verdict = 'block'").count() == 0
