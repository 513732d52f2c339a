"""Conversation repair, source divergence and language scores against brute force, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from momentum_spark.llm import conversation_repair as repair
from momentum_spark.llm import divergence, perfect_hash
from momentum_spark.llm import language_model as lm
from momentum_spark.llm.conversation_repair import conversation_reports, repair_conversations, repaired_turns
from momentum_spark.llm.divergence import source_divergence
from momentum_spark.llm.language_model import fit_language_model, language_scores, word_counts
from momentum_spark.llm.perfect_hash import build_vocabulary

TURNS = "conv_id long, turn long, role string, text string, digest string"
DOCS = "doc_id long, text string, lang string, source string, score string"


def cheapest(turns: str) -> tuple[int, str]:
    """The cheapest edits by trying all of them up to a growing cost."""
    found: list[tuple[int, str]] = []

    def go(i: int, state: int, cost: int, edits: str, most: int) -> None:
        if cost > most:
            return
        if i == len(turns) and state in repair.SOUND:
            found.append((cost, edits))
        for (before, role), after in repair.NEXT_STATE.items():
            if before == state and role != "s":
                go(i, after, cost + 2, edits + "I", most)
        if i < len(turns):
            go(i + 1, state, cost + 3, edits + "D", most)
            for (before, role), after in repair.NEXT_STATE.items():
                if before == state and turns[i] != "-":
                    left = int(turns[i].isupper())
                    if role == turns[i].lower():
                        go(i + 1, after, cost + left, edits + "K", most)
                    if role != "s":
                        go(i + 1, after, cost + 2 + left, edits + "R", most)

    most = 0
    while not found:
        go(0, 0, 0, "", most)
        most += 1
    return min(found)


@pytest.mark.parametrize("stretch", [1, 2, 32])
def test_repairs_are_the_cheapest(stretch, monkeypatch):
    monkeypatch.setattr(repair, "STRETCH", stretch)
    roles = {"s": "system", "u": "user", "a": "assistant", "x": "tool", "-": "user"}
    rng = random.Random(stretch)
    for _ in range(150):
        turns = "".join(rng.choice("suauauaUAS-x") for _ in range(rng.randrange(6)))
        faults = ["blank" if t == "-" else "truncated" if t.isupper() else None for t in turns]
        rows = [(1, n, roles[t.lower()], "text", f) for n, (t, f) in enumerate(zip(turns, faults))]
        edited = list(repaired_turns(iter(rows)))
        assert (sum(r[-1] for r in edited), "".join(r[2] for r in edited)) == cheapest(turns)
        assert re.fullmatch("(s?(ua)+)?", "".join(r[3][0] for r in edited if r[2] != "D"))


def test_conversation_reports(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello?", "x"), (1, 1, "user", "Hello?", "x"), (1, 4, "assistant", "Hi", "x"),
        (2, None, None, None, "x"), (2, 3, "user", " \n", "x"),
        (3, 0, "assistant", "Well.", "x"), (None, 0, "user", "Lost.", "x"),
    ]  # made-up chat turns
    got = {r["conv_id"]: r for r in conversation_reports(spark.createDataFrame(rows, TURNS)).collect()}
    assert got.keys() == {1, 2, 3}
    assert tuple(got[1])[1:8] == (2, 0, 1, 1, 1, 4, "KKDK")
    assert got[1]["repaired_sha256"] == hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Hi").hexdigest()
    assert tuple(got[2])[1:8] == (0, 2, 0, 0, 1, 6, "DD") and got[2]["repaired_sha256"] == hashlib.sha256().hexdigest()
    assert tuple(got[3])[1:8] == (0, 0, 0, 0, 0, 2, "IK")
    turns = repair_conversations(spark.createDataFrame(rows, TURNS)).where("conv_id = 3").collect()
    assert [(r["edit"], r["role"], r["text"]) for r in turns] == [("I", "user", ""), ("K", "assistant", "Well.")]
    assert conversation_reports(spark.createDataFrame([], TURNS)).count() == 0


def _encoded(words: list[str]):
    data = [w.encode() for w in words]
    ends = np.cumsum([len(d) for d in data])
    return np.frombuffer(b"".join(data), np.uint8), ends - [len(d) for d in data], ends


@pytest.mark.parametrize("bits", [64, 6])
def test_perfect_hashes_know_their_keys_only(spark, monkeypatch, bits):
    """Also with hashes so short that many keys share theirs."""
    keys = [f"wört{n}" for n in range(300)] + ["a" * 40, "a" * 41]
    shards = [(keys, None)]
    if bits == 64:
        vocabulary = build_vocabulary(spark.createDataFrame([(k,) for k in keys], "key string"), len(keys))
    else:
        full = perfect_hash.hashes
        monkeypatch.setattr(perfect_hash, "hashes", lambda *a: full(*a) >> np.uint64(64 - bits) << np.uint64(64 - bits))
        table = perfect_hash.pa.table({"key": keys, "shard": perfect_hash.pa.array([0] * len(keys), perfect_hash.pa.int32())})
        built = perfect_hash._build(table).to_pylist()[0]
        shards = [(built["keys"], np.array(built["pilots"]))]
        vocabulary = perfect_hash.Vocabulary(shards)
    slots = vocabulary.slots(*_encoded(keys))
    assert sorted(slots.tolist()) == list(range(len(keys)))
    assert [vocabulary.keys[s].as_py() for s in slots.tolist()] == keys
    assert (vocabulary.slots(*_encoded([f"other{n}" for n in range(500)] + ["a" * 39])) == -1).all()


@pytest.mark.parametrize("most", [1 << 20, 3])
def test_source_divergence_matches_brute_force(spark, most):
    """Also with more terms than may be broadcast."""
    rng = random.Random(5)
    rows = [(n, " ".join(rng.choice("Über the THE cat dog-house end x1y".split()[: 3 + n % 5]) for _ in range(20)), "ab"[n % 2], f"s{n % 3}", "x") for n in range(60)]
    rows += [(60, None, None, None, None), (61, "", None, "s1", None), rows[0]]
    counts, seen = {}, {}
    for _, text, lang, source, _ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
        seen.setdefault(lang or "", Counter()).update(set(terms))
    expected = set()
    for lang, found in seen.items():
        kept = [t for t, n in found.items() if n >= 10]
        of = {s: c for (l, s), c in counts.items() if l == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}
        shares, usual = {s: share(c) for s, c in of.items()}, share(sum(of.values(), Counter()))
        for s in of:
            pairs = sorted((-sum(abs(shares[s][t] - shares[o][t]) for t in kept), o) for o in of if o != s)
            typical = sorted((usual[t] - shares[s][t], t.encode()) for t in kept if of[s][t] and shares[s][t] > usual[t])[:2]
            expected |= {(lang, s, "pair", o, -v, n) for n, (v, o) in enumerate(pairs, 1)}
            expected |= {(lang, s, "term", t.decode(), -v, n) for n, (v, t) in enumerate(typical, 1)}
    got = source_divergence(spark.createDataFrame(rows, DOCS), least=10, top=2, most=most).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_a_task_sends_each_term_once_per_language():
    """However many texts and sources of the language use it."""
    rows = [("a", f"s{n % 3}", "the cat the end"[: 7 + n]) for n in range(9)] + [("b", "s0", "The cat"), ("b", "s1", "")]
    batches = [pa.RecordBatch.from_pylist([dict(zip(("lang", "source", "text"), r)) for r in part]) for part in (rows[:4], rows[4:])]
    sent = [tuple(r.values()) for b in divergence._documents(iter(batches)) for r in b.to_pylist()]
    seen = Counter((lang, term) for lang, _, text in rows for term in set(text.lower().split()))
    assert sorted(sent) == sorted((*k, n) for k, n in seen.items())


def test_language_scores(spark):
    rng = random.Random(3)
    words = {lang: [lang + a + b for a in "aeiou" for b in "lnrst"] for lang in "pq"}
    texts = [" ".join(rng.choice(words["pq"[n % 2]]) for _ in range(60)) for n in range(300)]
    rows = [(n, t, None, None, "own") for n, t in enumerate(texts)] + [(300, None, None, None, "own"), (301, "Unseen\tPAL", None, None, "own")]
    docs = spark.createDataFrame(rows, DOCS)
    held_out = F.col("doc_id") % 5 == 1
    got = {r["doc_id"]: r for r in language_scores(docs, held_out).collect()}
    learned = Counter(w for n, t, *_ in rows if n % 5 != 1 for w in [*(t or "").lower().split(), "\n"])
    total = sum(learned.values())
    for n, text, *_ in rows:
        found = [*(text or "").lower().split(), "\n"]
        base = sum(math.log10((learned[w] + 1) / (total + len(learned) + 1)) for w in found)
        assert got[n]["base_score"] == pytest.approx(base) and got[n]["train_tokens"] == total
        assert (got[n]["n_tokens"], got[n]["n_known"]) == (len(found), sum(w in learned for w in found))
    # Words of the two made-up languages never mix, which only a model that looks back can tell.
    assert all(got[n]["score"] > got[n]["base_score"] for n in range(300) if n % 5 == 1)


def test_probabilities_of_all_classes_add_up(spark):
    texts = spark.createDataFrame([("one two three two one",)] * 20, "text string")
    model = fit_language_model(texts, word_counts(texts))
    every = np.arange(len(model.sizes))
    alone = [model.log_probabilities(np.array([model.classes[0], c]), np.array([0, 0]))[1] for c in every]
    assert np.exp(alone).sum() == pytest.approx(1, abs=1e-4)


def _model(rng: np.random.Generator, spread: float) -> lm.LanguageModel:
    n = lm.ENDINGS + lm.SINGLES
    weights = rng.normal(0, spread, 2 * n * lm.WIDTH + lm.BEFORE * lm.WIDTH + n).astype(np.float32)
    return lm.LanguageModel(np.arange(1), np.arange(1), np.arange(1), np.ones(n), 1, 1, weights)


@pytest.mark.parametrize("spread", [0.3, 3])
def test_class_probabilities_match_plain_arithmetic(spread):
    """Also with scores too large for the exponentials of short floats."""
    rng = np.random.default_rng(1)
    model = _model(rng, spread)
    classes, rows = rng.integers(0, len(model.sizes), 1200), np.repeat([0, 1, 2], 400)
    vectors, scales, after, bias = (p.astype(float) for p in model.parts())
    scores = (vectors[model.before(classes, rows)] * scales).sum(axis=1) @ after.T + bias
    top = scores.max(axis=1)
    expected = scores[np.arange(1200), classes] - top - np.log(np.exp(scores - top[:, None]).sum(axis=1))
    assert model.log_probabilities(classes, rows) == pytest.approx(expected, rel=1e-4, abs=1e-3)


def test_a_training_step_follows_the_slope():
    """Each weight moves by the slope that plain loops over words and places give."""
    rng = np.random.default_rng(2)
    model = _model(rng, 0.3)
    n = len(model.sizes)
    classes, context, noise = rng.integers(0, 9, 50), rng.integers(0, 9, (50, lm.BEFORE)), rng.integers(0, 9, lm.NOISE)
    usual = np.full(n, -1, np.float32)
    vectors, scales, after, bias = (p.astype(float) for p in model.parts())
    slopes = [np.zeros_like(p) for p in (vectors, scales, after, bias)]
    for c, near in zip(classes, context):
        guess, back = sum(vectors[w] * s for w, s in zip(near, scales)), np.zeros(lm.WIDTH)
        for target, wanted in [(c, 1), *((w, 0) for w in noise)]:
            error = 1 / (1 + np.exp(-(guess @ after[target] + bias[target] - usual[target]))) - wanted
            slopes[2][target] += error * guess
            slopes[3][target] += error
            back += error * after[target]
        for k, w in enumerate(near):
            slopes[0][w] += back * scales[k]
            slopes[1][k] += back * vectors[w]
    speed, weights = np.zeros(len(model.weights), np.float32), model.weights.copy()
    lm._learn(model, weights, speed, classes, context, noise, usual)
    assert np.sqrt(speed) == pytest.approx(np.abs(np.concatenate([p.ravel() for p in slopes])) / 50, rel=1e-3, abs=1e-5)
    assert (np.sign(model.weights - weights) == np.sign(np.concatenate([p.ravel() for p in slopes])))[speed > 1e-6].all()
