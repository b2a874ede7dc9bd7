"""Corpus operators against brute force, exact round trips and held-out accuracy on small made-up rows."""

import io
import os
import random
import re
import warnings
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from encinar.llm import (language_id, mixing, neighbours, preferences, quality, queries, sentencepiece, simhash, toxicity,
                         url_filter, warc)
from encinar.llm.text_batches import text_bytes

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up odd texts: NULL, empty, white space, no letters, repeats, other scripts, one long word.
ODD = [None, "", " \n\t", "12 34", "a", "é ß\n\né ß", "one two three " * 20, "x" * 5000, "漢字 かな", "a  b ▁ c ", "\nline\nline\n"]


def texts(spark, values, **more):
    rows = [(i, t, "clash") for i, t in enumerate(values)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def sentence(rng, syllables, n=40):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    rng, sounds = random.Random(1), {"aa": ["tha", "ing", "er"], "bb": ["ción", "que", "os"]}
    rows = [(i, sentence(rng, sounds[k]), k) for i in range(60) for k in sounds]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [sentence(rng, sounds[k], 12) for k in ("aa", "bb") for _ in range(20)]
    found = language_id.identify_languages(texts(spark, new + ODD), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found[:40]] == ["aa"] * 20 + ["bb"] * 20
    assert [r.lang_pred for r in found[40:44]] == ["und"] * 4 and all(0 <= r.score <= 1 for r in found)
    none = language_id.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language_id.identify_languages(texts(spark, ODD), none).collect()} == {"und"}


def test_suffix_automaton_knows_exactly_the_substrings():
    text = [1, 2, 1, 2, 2, 1, 3]
    nexts = language_id.suffix_automaton(text)

    def knows(part):
        state = 0
        for c in part:
            if c not in nexts[state]:
                return False
            state = nexts[state][c]
        return True

    parts = {tuple(text[i:j]) for i in range(7) for j in range(i + 1, 8)}
    assert all(map(knows, parts)) and not any(knows(p + (3,)) for p in parts if p + (3,) not in parts)


def brute_counts(text):
    text = text or ""
    words, places = WORDS.findall(text), {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_rule_counts_and_verdicts(spark):
    rng = random.Random(2)
    good = [sentence(rng, ["tha", "ing", "er", "ou", "st"], 60) for _ in range(200)]
    junk = [" ".join(w + "%%%" for w in t.split()) for t in good[:40]]
    rows = good + junk + ODD
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(240)], "doc_id long, quality int")
    forest = quality.fit_quality(texts(spark, rows), labels)
    found = quality.judge_quality(texts(spark, rows), forest).orderBy("doc_id").collect()
    assert [tuple(r[c] for c in quality.COUNTS) for r in found] == [brute_counts(t) for t in rows]
    assert sum(r.kept for r in found[:200]) >= 198 and not any(r.kept for r in found[200:240])


def test_quality_learns_from_every_labelled_row(spark):
    """A good kind of text counts however few rows have it and wherever they stand among many."""
    rng = random.Random(6)
    plain = [sentence(rng, ["tha", "ing", "er", "ou", "st"], 25) for _ in range(50)]
    tables = [" ".join("| " + w for w in t.split()) for t in plain]
    hashed = [r.id for r in spark.range(9_000).orderBy(F.xxhash64("id")).collect()]
    rare = set(hashed[-300:])
    rows = [(tables if i in rare else plain)[i % 50] for i in range(9_000)]
    labels = spark.range(9_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    # One bad row, made up of symbols, so that the range of symbols goes beyond the tables'.
    labels = labels.unionByName(spark.createDataFrame([(9_000, 0)], "doc_id long, quality int"))
    documents = texts(spark, rows + ["#%% " * 3 + " ".join(f"$%{i}&*" for i in range(40))])
    verdicts = quality.judge_quality(documents, quality.fit_quality(documents, labels))
    kept = {r.doc_id for r in verdicts.filter("kept").select("doc_id").collect()}
    assert len(kept) >= 9_000 - 18 and 9_000 not in kept  # 18 rows are the share that may be lost


def test_toxicity_of_unseen_texts(spark):
    rng, sounds = random.Random(3), ["tha", "ing", "er", "ou", "st"]
    rows = []
    for i in range(300):
        words = sentence(rng, sounds).split()
        if i % 4 == 0:  # made-up insults
            words[5] = words[20] = rng.choice(["zogglo", "zoggle", "prakk"])
        rows.append(" ".join(words))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    machine = toxicity.fit_toxicity(texts(spark, rows), labels)
    found = toxicity.score_toxicity(texts(spark, rows + ODD), machine).orderBy("doc_id").collect()
    assert all((r.score >= 0.3) == (i % 4 == 0) for i, r in enumerate(found[:300]))
    assert all(0 <= r.score < 0.3 for r in found[300:])


def brute_fingerprint(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORDS.findall(words)
    parts = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    ones = Counter(b for p in parts for h in [xxhash.xxh64_intdigest(p.encode(), 42)] for b in range(64) if h >> b & 1)
    return sum(1 << b for b in range(64) if 2 * ones[b] > len(parts))


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(4)
    base = sentence(rng, ["Tha", "ing", "er", "ou", "st"], 300).split()
    rows = ODD + [" ".join(base)] * 3
    for i in range(60):
        changed = list(base)
        changed[rng.randrange(300)] = f"w{i}"
        rows.append(" ".join(changed))
    rows += [sentence(rng, ["a", "b", "c"], 5) for _ in range(20)]
    prints = [brute_fingerprint(t) for t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    found = simhash.near_duplicate_groups(texts(spark, rows)).orderBy("doc_id").collect()
    assert [r.fingerprint & (1 << 64) - 1 for r in found] == prints
    assert [r.component_id for r in found] == group


def test_one_near_copy_stays_whatever_the_ids(spark):
    rng = random.Random(8)
    a, b, c = (sentence(rng, ["tha", "ing", "er", "ou", "st"]) for _ in range(3))
    rows = [(None, a), (None, a), (7, b), (7, b), (None, b), (9, c), (7, c), (None, c)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, documents, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(None, a), (7, b), (7, c)])


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_fuller_buckets_link_the_same_groups(spark, distance):
    rng = random.Random(distance)
    values = {0} | {sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for _ in range(150)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash.link_fingerprints(spark.createDataFrame(signed, "fingerprint long"), distance).collect()

    def components(pairs):
        root = {v[0]: v[0] for v in signed}
        for _ in signed:
            before = dict(root)
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
            if root == before:
                return root

    mask = (1 << 64) - 1
    near = [(a, b) for (a,) in signed for (b,) in signed if a < b and ((a ^ b) & mask).bit_count() <= distance]
    assert components([(r.a, r.b) for r in links]) == components(near)


@pytest.mark.parametrize("kind", ["BPE", "UNIGRAM"])
def test_pieces_restore_texts_and_are_those_of_the_model(spark, scratch, kind):
    import sentencepiece as library
    from sentencepiece import sentencepiece_model_pb2
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    if kind == "UNIGRAM":  # the same pieces, searched as a unigram model
        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        proto.trainer_spec.model_type = 1
        path = os.path.join(scratch, "unigram.model")
        with open(path, "wb") as file:
            file.write(proto.SerializeToString())
    model = sentencepiece.load_pieces(path)
    rows = ODD + ["Hello world  again", " lead", "Ünïcode straße déjà vu 12345"]
    coded = sentencepiece.encode_texts(texts(spark, rows), model)
    found = sentencepiece.decode_pieces(coded, model).orderBy("doc_id").collect()
    assert [r.decoded for r in found] == [t and t.replace("▁", " ") for t in rows]

    theirs = library.SentencePieceProcessor(model_file=path)
    score = {i: s for s, i in model.scores.values()}
    for row in found:
        if row.text is not None and kind == "BPE":
            assert row.piece_ids == theirs.encode(row.text)
        elif row.text is not None:
            assert sum(score.get(i, 0) for i in row.piece_ids) == sum(score.get(i, 0) for i in theirs.encode(row.text))


def test_nearest_vectors_match_brute_force_for_one_partition(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 8))
    vectors[100:200] = vectors[0]  # a large group of copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [])]
    usable = neighbours.usable_vectors(spark.createDataFrame(rows + odd, "id long, v array<double>"), "id", "v")
    router = neighbours.PartitionRouter(np.zeros((9, 1)), 1)
    found = neighbours.nearest_vectors(usable, usable.filter("_id % 20 = 0"), router, 5).collect()
    for q in range(0, 300, 20):
        exact = sorted((-(vectors[q] * v).sum(), i) for i, v in enumerate(vectors) if i != q)[:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == [i for _, i in exact]


def test_archives_are_read_alike_in_any_split(spark, scratch):
    rows = [("urn:1", "http://a/", "same", None), ("urn:2", None, "same", "urn:1"), ("urn:3", "http://b/", None, None),
            ("urn:4", "http://c/", "\x1f é" * 3000, None)]
    files = warc.write_archives(spark.createDataFrame(rows, "record_id string, uri string, payload string, refers_to string"),
                                f"file://{scratch}/warc")
    for split in (7, 64, 1 << 20):
        found = {r.record_id: r for r in warc.read_archives(files, split_bytes=split).collect()}
        assert len(found) == 4 and found["urn:2"].refers_to == "urn:1" and found["urn:2"].payload_bytes == 4
        assert found["urn:2"].payload_digest == found["urn:1"].payload_digest == warc.payload_digest(b"same")
        assert bytes(found["urn:4"].payload).decode() == rows[3][2] and found["urn:3"].payload_bytes == 0


def test_false_magic_numbers_start_no_record():
    record = warc.pack_record("urn:1", "u", b"x", "D", None)
    data = b"junk" + warc.MAGIC + b"more" + record + warc.MAGIC + record
    assert len(list(warc.records_in(io.BytesIO(data), 0, len(data)))) == 2


def test_urls():
    rules = url_filter.HostRules([("block", "net/"), ("allow", "example.net/en/")])
    assert rules.longest("www.example.net", "/en/1") == ("example.net/en/", "allow")
    assert rules.longest("planet", "/") == (None, None)
    words = url_filter.UrlVocabulary({"sex": 1.0, "free": 0.5, "win": 0.5})
    assert [words.rejects(u) for u in ("x://sex.org", "x://essex.org", "x://free.free", "x://free-win", None)] == [
        True, False, False, True, False]
    assert url_filter.split_url("HTTP://A.Example?x#y") == ("a.example", "") and url_filter.split_url("a/b") == ("", "")


def test_preference_pairs(spark):
    schema = "pair_id long, turn long, role string, text string"
    # Made-up chat turns.
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 1, "assistant", "Hello"), (2, 0, "user", None)]
    rejected = [(1, 0, "user", "Hi"), (1, 1, "assistant", "No"), (None, 0, "user", "x")]
    found = preferences.format_preferences(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema))
    one, two = found.orderBy("pair_id").collect()
    assert one.prompt == "<|user|>\nHi<|end|>\n" and one.rejected == "<|assistant|>\nNo<|end|>\n"
    span = one.chosen_learned[0]
    assert one.chosen[span.start:span.end] == "Hello<|end|>\n" and len(one.chosen_learned) == 1
    assert (two.prompt, two.prompt_turns, two.rejected) == ("", 0, "")


def test_raked_weights_meet_their_targets(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice("aaab"), rng.choice(["x", "x", None]), rng.randint(1, 50)) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_tokens long")
    found = mixing.mix_documents(documents, dimensions=("source", "lang"), exponent=0.5, share=0.3).collect()
    for dimension in ("source", "lang"):
        have, want = Counter(), Counter()
        for r in found:
            have[r[dimension]] += r.n_tokens
            want[r[dimension]] += r.n_tokens * r.probability
        goal = {k: v ** 0.5 / sum(x ** 0.5 for x in have.values()) for k, v in have.items()}
        assert all(abs(want[k] / sum(want.values()) - goal[k]) < 0.01 for k in have)
    empty = spark.createDataFrame([], documents.schema)
    assert mixing.mix_documents(empty, dimensions=("source", "lang")).count() == 0


def test_raking_goes_on_until_targets_are_met_and_reports_others(spark):
    # Every source is nearly all in one language, so each round moves little.
    rows = [(0, "a", "x", 9990), (1, "a", "y", 10), (2, "b", "x", 10), (3, "b", "y", 9990), (4, "c", "y", 100)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_tokens long")

    def shares(**goals):
        targets = {d: spark.createDataFrame(list(g.items()), f"{d} string, share double") for d, g in goals.items()}
        found = mixing.mix_documents(documents, dimensions=("source", "lang"), share=0.01, targets=targets).collect()
        whole = sum(r.n_tokens * r.probability for r in found)
        return {v: sum(r.n_tokens * r.probability for r in found if v in (r.source, r.lang)) / whole for v in "abcxy"}

    met = {"source": {"a": 0.55, "b": 0.445, "c": 0.005}, "lang": {"x": 0.5, "y": 0.5}}
    with warnings.catch_warnings():
        warnings.filterwarnings("error", ".*cannot be met")
        found = shares(**met)
    assert all(abs(found[v] / s - 1) < 0.01 for goal in met.values() for v, s in goal.items())
    with pytest.warns(UserWarning, match="cannot be met"):  # all of c is in y
        shares(source={"a": 0.1, "b": 0.1, "c": 0.8}, lang={"x": 0.5, "y": 0.5})


@pytest.mark.parametrize("share", [0.6, 0.95])
def test_rare_values_get_their_target_weights(spark, share):
    rows = [(0, "a", "x", 9000), (1, "a", "y", 900), (2, "b", "x", 500), (3, "b", "y", 20), (4, "c", "x", 30), (5, "c", "y", 70)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_tokens long")
    sizes = {"source": {"a": 9900, "b": 520, "c": 100}, "lang": {"x": 9530, "y": 990}}
    targets = {d: spark.createDataFrame([(k, v ** 0.85) for k, v in s.items()], f"{d} string, share double") for d, s in sizes.items()}
    found = mixing.mix_documents(documents, dimensions=("source", "lang"), share=share, targets=targets).collect()
    whole = sum(r.n_tokens * r.probability for r in found)
    assert max(r.probability for r in found) <= 1 and whole <= 1.01 * share * 10520
    for dimension in ("source", "lang"):
        have, want = Counter(), Counter()
        for r in found:
            have[r[dimension]] += r.n_tokens
            want[r[dimension]] += r.n_tokens * r.probability
        goal = {k: v ** 0.85 / sum(x ** 0.85 for x in have.values()) for k, v in have.items()}
        assert all(abs(want[k] / whole / goal[k] - 1) < 0.011 for k in have)


def test_one_tiny_source_does_not_shrink_the_mix(spark):
    rows = [(i, f"s{i % 5}", "en" if i % 3 else "fr", i % 4, 100) for i in range(1_000)]

    def kept(more):
        found = mixing.mix_documents(spark.createDataFrame(
            rows + more, "doc_id long, source string, lang string, topic int, n_tokens long")).toPandas()
        return (found.probability * found.n_tokens).sum() / found.n_tokens.sum()

    assert kept([]) == pytest.approx(0.6, abs=1e-6)
    assert kept([(5_000, "tiny", "en", 0, 1)]) == pytest.approx(0.6, rel=0.01)
    assert kept([(5_000, "tiny", "other", 9, 100)]) == pytest.approx(0.6, rel=0.01)


def test_goals_beyond_the_supply_are_shared_out():
    sizes = np.array([9_900.0, 520.0, 100.0])
    tempered = sizes ** 0.85 / (sizes ** 0.85).sum() * sizes.sum()
    goals = mixing.reachable_goals(tempered, sizes, 0.6)
    assert goals.sum() == pytest.approx(sizes.sum()) and (0.6 * goals <= sizes * (1 + 1e-9)).all()
    assert goals[2] == pytest.approx(100 / 0.6)  # kept whole
    assert goals[1] / goals[0] == pytest.approx(tempered[1] / tempered[0])  # within reach, so in proportion


def test_topic_centres_come_from_all_documents(spark):
    documents = spark.createDataFrame([("one two",)] * 30 + [("three four five",)] * 50 + [(None,), ("",)], "text string")
    start = mixing.TopicModel(np.eye(2, 256) * 0.5 + 0.01, np.zeros((1, 256)))
    model = mixing.refine_topics(documents, start, rounds=1)
    profiles, _ = mixing.word_profiles(*text_bytes(pa.array(["one two", "three four five"])))
    nearest = (profiles @ start.coarse.T).argmax(axis=1)
    for k in set(nearest):
        middle = (profiles * np.array([[30], [50]]))[nearest == k].sum(axis=0)
        assert np.allclose(model.coarse[k], middle / np.linalg.norm(middle))


def test_terms_that_are_toxic_only_together():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnopqrst", k=rng.randint(3, 9))) for _ in range(3_000)]

    def text(*terms):
        return " ".join(rng.sample([*rng.choices(words, k=30), *terms], 30 + len(terms)))

    # Made-up terms: "vermin" stands for an insult, "grouply" and "leavenow" are harmless alone.
    rows = [(text("vermin"), 1) for _ in range(300)] + [(text("grouply", "leavenow"), 1) for _ in range(30)]
    rows += [(text(t), 0) for t in ("grouply", "leavenow") for _ in range(100)]
    rows += [(text(), 0) for _ in range(3_000 - len(rows))]

    def batch(values):
        return text_bytes(pa.array(values))

    terms, counts, sizes = toxicity._counted_terms(*batch([t for t, _ in rows]))
    machine = toxicity.train([(np.asarray(t.values).view(np.uint64), np.asarray(c.values), int(n))
                              for t, c, n in zip(terms, counts, sizes)], np.array([y for _, y in rows], float))
    together = machine.scores(*batch([text("grouply", "leavenow") for _ in range(60)]))
    alone = machine.scores(*batch([text(t) for t in ("grouply", "leavenow") for _ in range(60)]))
    assert (together >= 0.3).mean() > 0.8 and (alone >= 0.3).mean() < 0.05


def test_pages_without_or_with_repeated_ids_are_archived_once(spark, scratch):
    rows = [(3, "a"), (1, "a"), (None, "a"), (2, "b"), (2, "a"), (4, None), (5, ""), (None, None)]
    spark.createDataFrame([(i, "http://x", h) for i, h in rows], "page_id long, url string, html string") \
        .write.parquet(f"{scratch}/pages.parquet")
    found = queries.archived_pages(spark, scratch).collect()
    got = Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found)
    assert got == Counter([(1, 1, "response", None), (3, 1, "revisit", 1), (None, 1, "response", None), (2, 1, "response", None),
                           (2, 1, "revisit", 1), (4, 0, "response", None), (5, 0, "revisit", 4), (None, 0, "response", None)])


def test_ranges_of_an_archive_are_read_by_many_tasks(spark, scratch):
    pages = spark.range(60).select(F.col("id").cast("string").alias("record_id"), F.lit("u").alias("uri"),
                                   F.repeat(F.sha2(F.col("id").cast("string"), 256), 50).alias("payload"),
                                   F.lit(None).cast("string").alias("refers_to")).coalesce(1)
    found = warc.read_archives(warc.write_archives(pages, f"{scratch}/archives"), split_bytes=800)
    tasks = {r.task for r in found.select(F.spark_partition_id().alias("task")).collect()}
    assert found.count() == 60 and len(tasks) > 5
