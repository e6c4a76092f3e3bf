"""Each corpus operator against a brute-force version, another library or held-out rows.

All texts, vectors and pages here are made up for the tests.
"""

import hashlib
import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import regex
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tablescout.llm import (byte_bpe, components, domain_lm, mixing, quality_model, quality_rules,
                            sharding, simhash, token_counts, url_filter, vector_links)

ODD_TEXTS = ["", " ", "a", "\n\n", "a  b", "A b\tc\x0bd", "é 漢字 🙂\u00a0x", "x" * 30_000, "la " * 9_000, "it's  12½ #!\r\n"]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=("s1",)):
    rows = [(i, t, None, sources[i % len(sources)], None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, a null text, a null id and a repeated row, with columns named like results."""
    rows = [(i, t) for i, t in enumerate([*ODD_TEXTS, None, "a b c d"])] + [(None, "a b c d"), (2, "a"), (None, None)]
    clashing = ["slot", "Shard", "kept", "p_quality", "expected_grade", "n_tokens", "target_loss", "component_id"]
    return spark.createDataFrame([(i, t, "en", "s", 1, *["old"] * len(clashing)) for i, t in rows],
                                 DOCS + "".join(f", {c} string" for c in clashing))


# Sharding

def test_shards_share_the_table_evenly_and_keep_it_when_one_leaves():
    names = [f"shard {i}" for i in range(40)]
    full = sharding.lookup_table(names, 4_099)
    assert set(np.bincount(full)) == {4_099 // 40, 4_099 // 40 + 1}
    less = sharding.lookup_table(names[:7] + names[8:], 4_099)
    stayed = (less + (less >= 7) == full)[full != 7]
    assert stayed.mean() > 0.95


def test_every_row_is_placed_and_equal_keys_share_a_shard(spark, odd_docs):
    rows = sharding.place(odd_docs, ["a", "b", "c"], slots=11).collect()
    assert len(rows) == odd_docs.count() and {r["shard"] for r in rows} <= {"a", "b", "c"}
    assert len({r["shard"] for r in rows if r["doc_id"] == 2}) == 1
    assert sharding.place(odd_docs.limit(0), ["a"], slots=11).count() == 0
    with pytest.raises(ValueError):
        sharding.lookup_table(["a"], 10)


# Token counts

PIECES = [("▁", -3.0), ("▁a", -2.0), ("a", -2.5), ("b", -2.5), ("ab", -5.0), ("▁ab", -4.5), ("ba", -5.0), ("aba", -7.5), ("é", -4.0),
          ("▁▁", -3.5), ("▁▁▁▁", -7.0)]


def test_token_counts_equal_a_unigram_tokenizer_with_ties(spark):
    bytes_ = [(f"<0x{i:02X}>", -7.5) for i in range(256)]
    other = Tokenizer(models.Unigram([("<unk>", 0.0), *bytes_, *PIECES], 0, True))
    other.pre_tokenizer = pre_tokenizers.Metaspace(split=False)
    draw = random.Random(1)
    texts = ODD_TEXTS + ["".join(draw.choice(["a", "b", "é", " ", "▁", "漢", "\n"]) for _ in range(draw.randint(0, 14))) for _ in range(500)]
    got = documents(spark, texts).select("doc_id", token_counts.token_count(F.col("text"), PIECES).alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in got} == {i: len(other.encode(t).ids) for i, t in enumerate(texts)}


def test_token_counts_of_nulls_and_without_pieces(spark, odd_docs):
    rows = odd_docs.select("text", token_counts.token_count(F.col("text"), PIECES).alias("n")).collect()
    assert all(r["n"] == 0 for r in rows if not r["text"])
    assert token_counts.PieceCounter([]).text_tokens("é") == len("▁é".encode())


# Byte-level BPE

@pytest.fixture(scope="module")
def codec():
    return byte_bpe.Codec(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))


def test_perfect_hash_gives_each_key_a_slot_of_its_own():
    keys = [str(i).encode() for i in range(5_000)]
    assert sorted(byte_bpe.PerfectHash(keys).slots(keys)) == list(range(5_000))


def test_bpe_ids_equal_the_library_and_decode_to_the_text(spark, codec):
    other = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(codec.tokens)}, special_tokens={})
    draw = random.Random(2)
    parts = [" ", "  ", "\n", "\t", "\x85", "a", "the", " of", "thatthe", "'s", "é", "漢字", "12", "½", "!!", "🙂", "\r\n", "<|endoftext|>"]
    texts = ODD_TEXTS + ["".join(draw.choice(parts) for _ in range(draw.randint(0, 12))) for _ in range(1_000)]
    coded = documents(spark, texts + [None]).withColumn("ids", byte_bpe.encode(F.col("text"), codec))
    rows = coded.select("doc_id", "ids", byte_bpe.decode(F.col("ids"), codec).alias("back")).collect()
    for r in rows:
        text = (texts + [""])[r["doc_id"]]
        assert np.frombuffer(r["ids"], "<u4").tolist() == other.encode_ordinary(text)
        assert bytes(r["back"]) == text.encode()


# Quality classifier

def rated(seed, n):
    """Made-up texts: grade 0 is full of symbols, grade 1 has an abusive word in it, grade 2 neither."""
    draw = random.Random(seed)
    texts, grades = [], []
    for _ in range(n):
        words = ["".join(draw.choice("aeinorst") for _ in range(draw.randint(2, 7))) for _ in range(60)]
        g = draw.choice([0, 1, 2, 2])
        if g == 0:
            words = [w + "%%%" for w in words]
        if g == 1:
            words[draw.randrange(60)] = "nitwit" + draw.choice("aeiou")
        texts.append(" ".join(words))
        grades.append(g)
    return texts, grades


def test_classifier_grades_held_out_texts(spark):
    texts, grades = rated(1, 1_500)
    ratings = spark.createDataFrame([(i, g) for i, g in enumerate(grades[:1_000])] + [(None, 1), (3, None)], "doc_id long, grade int")
    docs = documents(spark, texts)
    model = quality_model.fit_grades(docs, ratings, 3)
    assert (np.diff(model.cuts) >= 0).all()
    rows = quality_model.grade(docs.where("doc_id >= 1000"), model).collect()
    right = [(r["p_top"] >= 0.5) == (grades[r["doc_id"]] == 2) for r in rows]
    assert sum(right) / len(right) > 0.95
    mean = {g: np.mean([r["expected_grade"] for r in rows if grades[r["doc_id"]] == g]) for g in range(3)}
    assert mean[0] < mean[1] < mean[2]


def test_classifier_tells_how_often_a_longer_stem_occurs():
    draw = random.Random(5)

    def ending():
        return "".join(draw.choice("aeinorst") for _ in range(6))

    def made_up(frequent):
        n = draw.randint(4, 6) if frequent else draw.randint(0, 1)
        words = ["réeux" + ending() for _ in range(n)] + ["réend" + ending() for _ in range(6 - n)]
        return " ".join(words + [ending() for _ in range(194)])

    grades = np.array([draw.randrange(2) for _ in range(900)])
    rows = [quality_model.features(made_up(g == 0)) for g in grades]
    model = quality_model.train(rows[:600], grades[:600], 2)
    right = [(model.above(r)[0] >= 0.5) == (g == 1) for r, g in zip(rows[600:], grades[600:])]
    assert sum(right) / len(right) > 0.95


def test_classifier_without_ratings_rejects_nothing(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, grade int")
    rows = quality_model.grade(odd_docs, quality_model.fit_grades(odd_docs, none, 3)).collect()
    assert len(rows) == odd_docs.count() and all(r["p_top"] > 0.99 for r in rows)


# SimHash

def slow_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = regex.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_groups(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_fingerprints_and_groups_equal_brute_force(spark):
    draw = random.Random(3)
    texts = list(ODD_TEXTS)
    for _ in range(60):
        words = [draw.choice("Alpha beta GAMMA delta Éta zeta".split()) + str(draw.randrange(50)) for _ in range(draw.choice([2, 40, 300]))]
        texts.append(" ".join(words))
        for _ in range(draw.randrange(6)):
            words[draw.randrange(len(words))] = "new"
            texts.append(" ".join(words))
    prints = [slow_fingerprint(t) for t in texts]
    n = len(texts)
    linked = [(a, b) for a in range(n) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert any(prints[a] != prints[b] for a, b in linked)
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in rows} == dict(enumerate(prints))
    assert {r["doc_id"]: r["component_id"] for r in rows} == slow_groups(range(n), linked)


@pytest.mark.parametrize("bits", [0, 1, 2, 3, 4])
def test_all_fingerprints_within_reach_are_linked(spark, bits):
    draw = random.Random(bits)
    prints = {draw.getrandbits(64)}
    while len(prints) < 150:
        p = draw.choice(sorted(prints))
        for b in draw.sample(range(64), draw.randint(1, 5)):
            p ^= 1 << b
        prints.add(p)
    prints = sorted(prints)
    classes = spark.createDataFrame([(p - 2**64 * (p >> 63), i) for i, p in enumerate(prints)], "fp long, rep long")
    got = {tuple(sorted(r)) for r in simhash.fingerprint_links(classes, bits).collect()}
    assert got == {(a, b) for b in range(150) for a in range(b) if (prints[a] ^ prints[b]).bit_count() <= bits}


def test_one_document_of_each_group_stays(spark, odd_docs):
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(2) == 1 and ids.count(None) == 2 and 0 in ids and 1 not in ids
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7), (None, 5)]
    got = components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {tuple(r) for r in got} == {(i, 1) for i in range(2, 61)} | {(101, 100)}


# Quality rules

def slow_measures(text):
    words = regex.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if regex.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(regex.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_measures_equal_their_definitions(spark):
    draw = random.Random(4)
    texts = ODD_TEXTS + ["".join(draw.choice(["a", "b", " ", " ", "\n", "%", "é", "\u00a0"]) for _ in range(draw.randint(0, 90))) for _ in range(400)]
    rows = documents(spark, texts + [None]).select("doc_id", quality_rules.measure(F.col("text")).alias("m")).collect()
    for r in rows:
        assert tuple(r["m"])[:5] == slow_measures((texts + [None])[r["doc_id"]])


def test_rule_accuracies_are_found_without_labels():
    draw = np.random.default_rng(5)
    good = draw.random(20_000) < 0.8
    accuracy = np.array([0.95, 0.9, 0.85, 0.6])
    right = draw.random((20_000, 4)) < accuracy
    given = np.where(right == good[:, None], 1, -1) * (draw.random((20_000, 4)) < 0.8)
    patterns, counts = np.unique(given, axis=0, return_counts=True)
    model = quality_rules.estimate(patterns, counts.astype(float), list("abcd"))
    strength = [model.weights[r][1] - model.weights[r][0] for r in "abcd"]
    assert strength == sorted(strength, reverse=True)
    assert abs(1 / (1 + math.exp(-model.prior)) - 0.8) < 0.05


def test_rule_estimation_tells_when_it_does_not_settle():
    patterns, counts = np.array([[1, 1], [1, -1], [-1, 1], [-1, -1]]), np.array([50.0, 9.0, 5.0, 20.0])
    quality_rules.estimate(patterns, counts, ["a", "b"])
    with pytest.raises(RuntimeError):
        quality_rules.estimate(patterns, counts, ["a", "b"], most_rounds=2)


def test_rules_keep_prose_and_reject_junk(spark):
    texts, grades = rated(6, 400)
    docs = documents(spark, texts + ["too short", None]).withColumn("m", quality_rules.measure(F.col("text")))
    rows = quality_rules.judge(docs, F.col("m"), quality_rules.fit_votes(docs, F.col("m"))).collect()
    kept = {r["doc_id"]: r["kept"] for r in rows}
    assert all(kept[i] == (g > 0) for i, g in enumerate(grades)) and not kept[400] and not kept[401]
    empty = docs.limit(0)
    assert quality_rules.judge(empty, F.col("m"), quality_rules.fit_votes(empty, F.col("m"))).count() == 0


# Mixing

def test_targets_stop_at_the_limit_and_reshare_the_rest():
    found = mixing.targets([10, 100, 1000], [5, 2, 1], 1.5, 2.0)
    assert found[:2] == [20, 200] and math.isclose(sum(found), 1.5 * 1110)
    assert mixing.targets([], [], 1.5, 2.0) == [] and mixing.targets([0, 0], [1, 1], 1.5, 2.0) == [0, 0]


def test_splitting_keeps_quotas_and_rooms():
    quotas, rooms = np.array([50, 7, 0, 143]), np.array([40, 40, 40, 40, 40])
    dealt = mixing.split_quotas(quotas, rooms, np.random.default_rng(1))
    assert (dealt.sum(axis=0) == quotas).all() and (dealt.sum(axis=1) == rooms).all() and (dealt >= 0).all()


def test_mix_meets_targets_and_repeats_itself(spark):
    draw = random.Random(7)
    sources = [None, "b", "a", "a", "a", "a", "ü"]
    docs = documents(spark, ["w " * draw.randint(0, 60) for _ in range(3_000)], sources)
    plan = {r["doc_id"]: r for r in mixing.mix_report(docs, (5, 2, 1), shard_words=20_000).collect()}
    sizes = Counter()
    for i, r in plan.items():
        sizes[sources[i % 7]] += r["size"]
    want = dict(zip(["a", "b", "ü", None], mixing.targets([sizes[s] for s in ("a", "b", "ü", None)], [5, 2, 1, 5], 1.5, 2.0)))
    taken = Counter()
    for i, r in plan.items():
        assert r["source_size"] == sizes[sources[i % 7]] and math.isclose(r["target"], want[sources[i % 7]])
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[sources[i % 7]] += r["taken"]
    assert all(abs(taken[s] - want[s]) <= 60 for s in want)
    mixed = mixing.mix(docs, (5, 2, 1), shard_words=20_000)
    assert mixed.columns == docs.columns
    first = [r["doc_id"] for r in mixed.collect()]
    copies = Counter(first)
    assert all(copies[i] * r["size"] == r["taken"] for i, r in plan.items())
    stands = {i: r["first_row"] for i, r in plan.items() if r["first_row"] is not None}
    assert sorted(stands, key=stands.get) == list(dict.fromkeys(first))
    again = mixing.mix(docs.repartition(5), (5, 2, 1), shard_words=20_000)
    assert [r["doc_id"] for r in again.collect()] == first
    assert first != sorted(first)
    shard = F.floor(F.spark_partition_id() / 8)
    words = [r["n"] for r in mixed.groupBy(shard).agg(F.sum(F.length("text") / 2).alias("n")).collect()]
    assert len(words) > 3 and max(words) < 1.5 * min(words)


def test_mix_of_odd_and_empty_tables(spark, odd_docs):
    assert mixing.mix_report(odd_docs, (5, 2, 1)).count() == odd_docs.count()
    assert mixing.mix(odd_docs, (5, 2, 1)).columns == odd_docs.columns
    assert mixing.mix(odd_docs.limit(0), (5, 2, 1)).count() == 0
    assert mixing.mix_report(odd_docs.limit(0), (5, 2, 1)).count() == 0


# Language-model scoring

def test_losses_equal_a_plain_bigram_model(spark):
    target, background = ["a b a b", "a c"], ["c c b", "b a", None, ""]
    as_texts = lambda texts: spark.createDataFrame([(t,) for t in texts], "text string")
    found = domain_lm.fit_models(as_texts(target), as_texts(background), min_count=4, smoothing=3.0)
    signed = lambda w: xxhash.xxh64_intdigest(w) - (xxhash.xxh64_intdigest(w) >> 63 << 64)
    assert found.words.tolist() == sorted(map(signed, (b"a", b"b")))  # of a, b (4 each) and c (3)
    runs = [["^", *(w if w in "ab" else "?" for w in t.split())] for t in target]
    pairs, single = Counter(p for r in runs for p in zip(r, r[1:])), Counter(w for r in runs for w in r[1:])
    before = Counter(w for r in runs for w in r[:-1])

    def loss(u, w):
        own = (single[w] + 1) / (sum(single.values()) + 3)
        return -math.log((pairs[u, w] + 3 * own) / (before[u] + 3))

    row = domain_lm.score(as_texts(["A b x"]), found).first()
    assert row["n_tokens"] == 3
    assert math.isclose(row["target_loss"], (loss("^", "a") + loss("a", "b") + loss("b", "?")) / 3, rel_tol=1e-5)
    assert math.isclose(row["loss_difference"], row["target_loss"] - row["background_loss"], abs_tol=1e-9)


def test_rarer_words_of_a_domain_count_in_a_large_vocabulary(spark):
    common = " ".join(f"w{i}" for i in range(3_000))
    texts = [common] * 12 + ["rudder keel"] * 6 + ["stove ladle"] * 6
    docs = documents(spark, texts)
    found = domain_lm.fit_models(docs.where("doc_id < 18"), docs)
    got = {r["doc_id"]: r["loss_difference"] for r in domain_lm.score(docs.where("doc_id in (12, 18)"), found).collect()}
    assert len(found.words) == 3_004 and got[12] < 0 < got[18]


def test_a_text_does_not_know_itself_by_heart(spark):
    draw = random.Random(2)
    others = [" ".join(draw.choice("abcdefgh") for _ in range(60)) for _ in range(80)]
    own = "a b own words own words own words own words own words a b c d e f g h h g"
    docs = documents(spark, [own, *others])
    loss = lambda background, **how: domain_lm.score(docs.where("doc_id = 0"), domain_lm.fit_models(docs.where("doc_id < 0"), background), **how).first()["background_loss"]
    by_heart, fair, apart = loss(docs), loss(docs, in_background=True), loss(docs.where("doc_id > 0"))
    assert by_heart < 0.8 * apart and fair >= apart - 0.02
    assert fair < 1.2 * apart


def test_scores_tell_domains_apart_and_take_odd_rows(spark, odd_docs):
    draw = random.Random(8)
    make = lambda words: [" ".join(draw.choice(words) for _ in range(30)) for _ in range(80)]
    talk, prose = make("you me hi yes no".split()), make("the of hence yes no".split())
    docs = documents(spark, talk + prose)
    found = domain_lm.fit_models(docs.where("doc_id < 40"), docs)
    rows = domain_lm.score(docs.where("doc_id >= 40"), found).collect()
    assert all((r["loss_difference"] < 0) == (r["doc_id"] < 80) for r in rows)
    odd = domain_lm.score(odd_docs, found).collect()
    assert len(odd) == odd_docs.count() and all(r["target_loss"] is None for r in odd if not r["n_tokens"])
    assert domain_lm.score(docs, domain_lm.fit_models(docs.limit(0), docs.limit(0))).count() == 160


# Vectors

def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK", 40)
    monkeypatch.setattr(vector_links, "LEAF", 8)
    draw = np.random.default_rng(9)
    middles = draw.normal(size=(30, 12))
    vectors = [(middles[i % 30] + draw.normal(size=12) * draw.choice([0.05, 0.12, 1.0])).astype(np.float32).tolist() for i in range(400)]
    vectors[50:60] = [vectors[50]] * 10
    vectors += [[0.0] * 12, None, [], [float("nan")] * 12, [None, *[1.0] * 11], [float("inf")] * 12, [1.0, 2.0]]
    labels = [int(i) for i in draw.integers(0, 3, len(vectors))]
    labels[5] = None
    rows = spark.createDataFrame([(i, v, k) for i, (v, k) in enumerate(zip(vectors, labels))], "vec_id long, embedding array<float>, label int")
    whole = [i for i, v in enumerate(vectors[:400]) if labels[i] is not None]
    units = np.array([np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in whole])
    close = units @ units.T >= 0.98
    linked = [(a, b) for i, a in enumerate(whole) for j, b in enumerate(whole[:i]) if close[i, j] and labels[a] == labels[b]]
    counts, group = Counter(x for pair in linked for x in pair), slow_groups(range(len(vectors)), linked)
    got = {r["vec_id"]: r for r in vector_links.link_vectors(rows, 0.98).collect()}
    assert len(linked) > 50
    assert {i: (r["n_links"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (counts[i], group[i], group[i] == i) for i in range(len(vectors))}
    assert vector_links.link_vectors(rows.limit(0), 0.98).count() == 0


def test_vectors_without_ids_link_but_name_no_group(spark):
    rows = [(None, [1.0, 0.0], 1), (None, [1.0, 0.01], 1), (7, [1.0, 0.02], 1), (9, [1.0, 0.0], 1), (None, [0.0, 1.0], 1), (None, None, 1), (3, None, 1)]
    got = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 0.98).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (None, 3, 7, False), (None, 3, 7, False), (7, 3, 7, True), (9, 3, 7, False), (None, 0, None, False), (None, 0, None, False), (3, 0, 3, True)], key=str)


# Addresses

RULES = [("com/", "allow"), ("bad.com/en/", "block"), ("www.bad.com/en/", "allow"), ("spam.net/", "block")]
PAGES = "page_id long, url string, html string, verdict string"


def test_distrust_reaches_hosts_many_links_away(spark):
    pages = [(i, f"http://h{i}.org/", f'<a href="http://h{i + 1}.org/">', None) for i in range(20)] + [(20, "http://h20.org/x", "", None), (21, "http://far.org/", "", None)]
    rows = url_filter.judge_urls(spark.createDataFrame(pages, PAGES), [("h20.org/x", "block")]).collect()
    assert {r["page_id"] for r in rows if r["verdict"] == "allow"} == {21}


def test_addresses_are_cut_and_the_longest_rule_wins(spark):
    cases = {
        "http://WWW.Bad.com/en/x?y#z": ("www.bad.com", "/en/x", "www.bad.com/en/", "allow"),
        "https://a.bad.com/en/": ("a.bad.com", "/en/", "bad.com/en/", "block"),
        "x://notbad.com/en/?u=http://spam.net/": ("notbad.com", "/en/", "com/", "allow"),
        "http://bad.com": ("bad.com", "", None, "allow"), "http://spam.net?a": ("spam.net", "", None, "allow"),
        "http://É.org/É#": ("É.org", "/É", None, "allow"), "spam.net/": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, None, "old") for i, u in enumerate(cases)], PAGES)
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, RULES).collect()}
    assert got == cases


def test_distrust_follows_links_backwards_and_trust_forwards(spark):
    link = "<a class=x href='http://{}/p'>go</a>".format
    pages = spark.createDataFrame([
        (1, "http://farm.org/", link("SPAM.net") + link("farm.org"), None), (2, "http://spam.net/", link("victim.org"), None),
        (3, "http://good.com/", link("victim.org") + link("friend.org"), None), (4, "http://victim.org/", "", None),
        (5, "http://friend.org/", None, None), (6, "http://boss.org/", link("farm.org"), None), (7, "http://lone.org/", "", None)], PAGES)
    got = {r["host"]: r["verdict"] for r in url_filter.judge_urls(pages, RULES).collect()}
    assert got == {"farm.org": "block", "spam.net": "block", "boss.org": "block", "good.com": "allow",
                   "victim.org": "allow", "friend.org": "allow", "lone.org": "allow"}


def test_pages_without_a_rule_follow_the_judged_pages_of_their_host(spark):
    rules = [("shop.net/es/", "block"), ("news.net/es/", "block"), ("news.net/en/", "allow")]
    urls = ["http://shop.net/es/1", *(f"http://shop.net/fr/{i}" for i in range(4)),
            "http://news.net/es/1", "http://news.net/en/1", "http://news.net/en/2", "http://news.net/fr/1"]
    pages = spark.createDataFrame([(i, u, None, None) for i, u in enumerate(urls)], PAGES)
    got = {r["url"]: r["verdict"] for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {u: "block" if "shop" in u or u == "http://news.net/es/1" else "allow" for u in urls}


def test_distrust_reaches_subdomains_past_a_domain_without_pages(spark):
    urls = ["http://shop.net/es/1", "http://a.b.shop.net/fr/1", "http://a.b.other.net/fr/1"]
    pages = spark.createDataFrame([(i, u, None, None) for i, u in enumerate(urls)], PAGES)
    got = [r["verdict"] for r in url_filter.judge_urls(pages, [("shop.net/es/", "block")]).orderBy("page_id").collect()]
    assert got == ["block", "block", "allow"]


def test_standing_equals_a_plain_power_iteration(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "STILL", 1e-5)
    links = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c")]
    rank = seeds = {"a": 0.15 / 2, "d": 0.15 / 2}
    for _ in range(200):
        step = Counter(seeds)
        for u, v in links:
            step[v] += 0.85 * rank.get(u, 0) / sum(x == u for x, _ in links)
        rank = dict(step)
    got = url_filter.spread(spark.createDataFrame(links, "source string, target string"),
                            spark.createDataFrame([("a", "allow"), ("d", "allow")], "host string, verdict string")).collect()
    assert {r["host"]: pytest.approx(r["trust"], abs=3e-5) for r in got} == rank


def test_sha256_of_packed_ids_matches_plain_packing(spark, codec):
    row = documents(spark, ["the cat"]).select(F.sha2(byte_bpe.encode(F.col("text"), codec), 256).alias("h")).first()
    ids = [codec.tokens.index(b"the"), codec.tokens.index(b" cat")]
    assert row["h"] == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()


def test_choosing_telling_cells_holds_no_second_copy_of_all_features():
    cells = np.arange(0, 400_000, 2, dtype=np.int32)
    rows, grades = [cells, cells + 1] * 100, np.array([0, 1] * 100)
    tracemalloc.start()
    telling = quality_model.telling_cells(rows, grades, 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert telling[:400_000].all() and not telling[400_000:].any()
    assert peak < 100 * cells.nbytes
