"""Text operators against brute force, round trips and held-out accuracy, on rows made up for these tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from momentum_spark.llm import near_duplicates, neighbours
from momentum_spark.llm import web_archives as warc
from momentum_spark.llm.components import components
from momentum_spark.llm.fingerprints import GRAM, WINDOW, edit_likeness, fingerprint, winnow
from momentum_spark.llm.licence_rules import RULES, SENTENCES
from momentum_spark.llm.licences import ANY_KNOWN, find_licences
from momentum_spark.llm.line_dedup import aligned_passages, patience_matches, remove_repeated_lines
from momentum_spark.llm import mixing
from momentum_spark.llm.mixing import sampling_weights, text_form, text_topic, word_count
from momentum_spark.llm.near_duplicates import dart_signatures, keep_first_of_class, near_duplicate_classes
from momentum_spark.llm.neighbours import nearest_vectors
from momentum_spark.llm.packing import choose_boundaries, length_in_bytes, pack
from momentum_spark.llm.quality import fit_quality, quality_score
from momentum_spark.llm.token_counts import TOKENIZER, count_tokens

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "n r s t l m".split()]


def prose(seed: int, words: int) -> str:
    """Made-up text: ten words a line."""
    rng = random.Random(seed)
    found = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(words)]
    return "\n".join(" ".join(found[i : i + 10]) for i in range(0, words, 10))


def documents(spark, texts: dict[int | None, str | None]):
    return spark.createDataFrame([(i, t, None, "s", None) for i, t in texts.items()], DOCS).withColumn("digest", F.lit("own"))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, repeated, very long and nearly equal texts, a repeated row and a row without an id."""
    base = prose(1, 300)
    near = base.replace(base.split()[150], "changed", 1)
    texts = {1: base, 2: near, 3: prose(2, 300), 4: None, 5: "", 6: "one", 7: base, 8: prose(3, 60_000), None: prose(4, 50)}
    rows = documents(spark, texts)
    return rows.union(rows.filter("doc_id = 3")).cache()


def empty(spark):
    return documents(spark, {1: "x"}).filter("doc_id > 1")


def test_dart_signatures_estimate_weighted_similarity():
    items = np.arange(1, 1001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    elements = np.concatenate([items[:900], items[100:]])
    weights = np.concatenate([np.full(900, 2.5), np.full(900, 1.2)])
    a, b = dart_signatures(elements, weights, np.repeat([0, 1], 900), 2, 4000)
    assert (a == b).mean() == pytest.approx(800 * 1.2 / (900 * 2.5 + 100 * 1.2), abs=0.03)


def test_near_duplicates_match_brute_force(spark):
    texts = {i: prose(i // 4, 120) for i in range(60)}
    for i in texts:  # each of four copies has other words changed
        parts = re.split(r"(\s)", texts[i])
        for k in range(i % 4 * 2):
            parts[(i * 31 + k * 74) % 120 * 2] = f"new{i}{k}"
        texts[i] = "".join(parts)
    sets = {i: {tuple(w[j : j + 5]) for j in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in texts.items())}
    expected = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                old, new = sorted((expected[i], expected[j]), reverse=True)
                expected = {k: new if c == old else c for k, c in expected.items()}
    assert {r[0]: r[1] for r in near_duplicate_classes(documents(spark, texts)).collect()} == expected


def test_texts_just_too_different_are_not_compared(spark, monkeypatch):
    words = prose(31, 150).split()  # made-up text
    texts = {0: " ".join(words)}
    for i in range(1, 80):  # odd ones form one class; the others are 0.70 to 0.77 like its members
        own = list(words)
        for k in range(1 if i % 2 else 4):
            own[(i % 7 + k * 29) % 150] = f"new{i}x{k}"
        texts[i] = " ".join(own)
    compared = []
    confirmed = near_duplicates._confirmed
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda pairs, sets: compared.append(pairs.count()) or confirmed(pairs, sets))
    sets = {i: {tuple(w[j : j + 5]) for j in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in texts.items())}
    linked = {i: [j for j in texts if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in texts}
    expected = {i: i for i in texts}
    for _ in texts:
        expected = {i: min(expected[j] for j in linked[i]) for i in texts}
    assert {r[0]: r[1] for r in near_duplicate_classes(documents(spark, texts)).collect()} == expected
    assert compared[-1] <= len(texts)


def test_near_duplicates_of_odd_rows(spark, odd):
    found = near_duplicate_classes(odd).collect()
    assert len(found) == odd.count()
    assert dict(map(tuple, found)) == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6, 7: 1, 8: 8, None: None}
    kept = keep_first_of_class(odd)
    assert kept.columns == odd.columns and sorted(r[0] or 0 for r in kept.select("doc_id").collect()) == [0, 1, 3, 3, 4, 6, 8]
    assert near_duplicate_classes(empty(spark)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(40).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(90, 91)], "a long, b long"))
    assert {r["label"] for r in components(edges).collect()} == {0, 90}


def test_patience_and_repeated_passages(spark, odd):
    assert patience_matches([1, 2, 3, 9, 9, 6], [7, 1, 2, 8, 9, 9, 6]) == [(0, 1), (1, 2), (3, 4), (4, 5), (5, 6)]
    passage, short = prose(7, 60), prose(8, 40)
    texts = {1: f"{prose(9, 20)}\n{passage}\n{short}", 2: f"{short}\nown line\n{passage}\nend", 3: prose(10, 80)}
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert got == {1: (texts[1], 0), 2: (f"{short}\nown line\nend", 6), 3: (texts[3], 0)}
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(odd).collect()}
    assert got[7] == "" and got[4] is None and got[5] == "" and got[1] == prose(1, 300)
    assert remove_repeated_lines(empty(spark)).count() == 0


def left_of(spark, texts: dict[int, str]) -> dict[int, str]:
    return {r["doc_id"]: r["text"] for r in remove_repeated_lines(documents(spark, texts)).collect()}


def test_repeated_passage_within_lines(spark):
    passage = prose(11, 50).replace("\n", " ")  # made-up text
    texts = {1: f"one {passage} two", 2: f"Other start {passage} other end.\n\nNext", 3: f"a\n\nb {passage}\nc", 4: passage[passage.index(" ") + 1 :]}
    assert left_of(spark, texts) == {1: texts[1], 2: "Other start other end.\n\nNext", 3: "a\n\nb\nc", 4: texts[4]}


def test_passage_whose_lines_have_other_first_holders(spark):
    passage = prose(12, 60)  # made-up text
    texts = {i: f"own {i}\n{line}" for i, line in enumerate(passage.split("\n"))} | {7: f"seven\n{passage}", 8: f"eight\n{passage}\nend"}
    assert left_of(spark, texts) == texts | {8: "eight\nend"}


def test_passages_repeated_or_swapped(spark):
    a, b, c = (prose(seed, 60) for seed in (13, 14, 15))  # made-up text
    texts = {1: f"{a}\nmid\n{a}", 2: f"two\n{a}\nend", 3: f"x\n{a}\ny\n{a}\nz", 4: f"{b}\nbetween\n{c}", 5: f"{c}\nother\n{b}"}
    assert left_of(spark, texts) == {1: texts[1], 2: "two\nend", 3: "x\ny\nz", 4: texts[4], 5: "other"}


def test_filters_on_passages_run_no_python_twice(spark, capsys):
    docs = documents(spark, {1: prose(16, 60), 2: f"two\n{prose(16, 60)}"})  # made-up text
    for found, rows in [(aligned_passages(docs), 1), (remove_repeated_lines(docs).filter("removed_lines = 0"), 1)]:
        capsys.readouterr()
        found.explain()
        assert capsys.readouterr().out.count("ArrowEvalPython") == 1
        assert found.count() == rows


def test_winnowing_matches_its_definition():
    text = prose(1, 200)
    hashes, places = winnow(text)
    alone = [winnow(text[i : i + GRAM])[0][0] for i in range(len(text) - GRAM + 1)]
    kept = {max(range(i, i + WINDOW), key=lambda k: (-int(alone[k]), k)) for i in range(len(alone) - WINDOW + 1)}
    assert sorted(kept) == list(places) and [alone[k] for k in sorted(kept)] == list(hashes)
    other = prose(2, 50) + text[300 : 300 + GRAM + WINDOW - 1] + prose(3, 50)
    assert set(hashes) & set(winnow(other)[0])


def test_edited_texts(spark, odd):
    texts = {1: "abcdef", 5000: "xy", 9000: "12345"}  # ids in several ranges
    got = {r["doc_id"]: r["edited_sha256"] for r in edit_likeness(documents(spark, texts)).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got == {9000: digest("123xy"), 5000: digest("xa"), 1: digest("abc123")}
    rows = {r["doc_id"]: r for r in edit_likeness(odd).collect()}
    assert rows[1]["fingerprint"] == rows[7]["fingerprint"] and rows[4]["fingerprint"] == "" and len(rows) == 8
    assert edit_likeness(empty(spark)).count() == 0


def test_licences(spark, odd):
    assert all(re.search(ANY_KNOWN, s) for forms in SENTENCES.values() for s in forms)
    full = " ".join(SENTENCES[i][0] for i in ("mit-grant", "mit-notice", "mit-warranty", "mit-liability"))
    texts = {1: f"Hello\nMIT License\n\nCopyright 2020 Nobody\n\n{full}", 2: "so\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License.", 3: "No license."}
    got = sorted((r["doc_id"], r["licence"], r["sentences"]) for r in find_licences(documents(spark, texts)).collect())
    assert got == [(1, "MIT", 5), (2, "CC-BY-NC-4.0", 1), (2, "MIT", 1)]
    texts = {n: "\n\n".join(SENTENCES[i][0] for i in names) for n, (_, names) in enumerate(RULES)}
    found = {(r["doc_id"], r["licence"]) for r in find_licences(documents(spark, texts)).collect()}
    assert {(n, licence) for n, (licence, _) in enumerate(RULES)} <= found
    assert find_licences(odd).count() == find_licences(empty(spark)).count() == 0


def test_more_licences_and_tag_lines(spark):
    names = ["lgpl-grant-2.1", "lgpl-grant-3", "agpl-grant-3", "epl-2-name", "cc0-waiver", "unlicense-grant"]
    texts = {i: f"Some tool\n\n{SENTENCES[name][0]}\n\nEnd" for i, name in enumerate(names)}
    texts |= {6: "// SPDX-License-Identifier: MIT\n#include <a>", 7: "/* x\n * SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */\nint a;"}
    texts |= {8: "The SPDX-License-Identifier: line is missing here", 9: "# SPDX-License-Identifier: Zlib"}
    got = {r["doc_id"]: r["licence"] for r in find_licences(documents(spark, texts)).collect()}
    known = ["LGPL-2.1-or-later", "LGPL-3.0-or-later", "AGPL-3.0-or-later", "EPL-2.0", "CC0-1.0", "Unlicense"]
    assert got == dict(enumerate([*known, "MIT", "(GPL-2.0-only WITH Linux-syscall-note) OR MIT"])) | {9: "Zlib"}


def test_boundaries_are_optimal():
    rng = np.random.default_rng(1)
    longest, counts = np.cumsum(rng.integers(1, 9, 9)), rng.integers(1, 9, 9)

    def cost(ends):
        return sum(counts[a + 1 : b + 1].sum() * longest[b] for a, b in zip([-1, *ends], ends))

    every = [[a, b, 8] for a in range(7) for b in range(a + 1, 8)]
    assert cost(choose_boundaries(longest, counts, 3)) == min(map(cost, every))


def test_packing(spark, odd):
    rows = pack(odd, length_in_bytes("text"), buckets=3, batch_tokens=5000).collect()
    assert len(rows) == odd.count() and len({(r["batch_id"], r["batch_row"]) for r in rows}) == len(rows)
    for batch in {r["batch_id"] for r in rows}:
        own = [r for r in rows if r["batch_id"] == batch]
        assert len({r["padded_length"] for r in own}) == 1 and all(r["length"] <= r["padded_length"] for r in own)
        assert len(own) == 1 or len(own) * own[0]["padded_length"] <= 5000
    assert pack(empty(spark), length_in_bytes("text")).count() == 0


def test_mixing_meets_targets(spark, odd):
    rows = [(i, "w " * 20, "en" if i % 3 else "de", "big" if i % 10 else "small", 0) for i in range(3000)]
    got = sampling_weights(spark.createDataFrame(rows, DOCS), word_count("text"), F.lit("t"), share=0.3).cache()
    sums = {r["source"]: r["w"] for r in got.groupBy("source").agg(F.sum(F.col("tokens") * F.col("probability")).alias("w")).collect()}
    assert sums["big"] / sums["small"] == pytest.approx(3, rel=0.02)  # 9 to 1, smoothed by a square root
    assert got.filter("sampled").count() == pytest.approx(900, abs=100)
    mixed = sampling_weights(odd, word_count("text"), text_form("text"))
    assert mixed.count() == odd.count() and mixed.filter("probability is null").count() == 0
    assert sampling_weights(empty(spark), word_count("text"), text_form("text")).count() == 0


def test_many_mixing_cells_are_fitted_alike(spark, monkeypatch):
    cells = spark.createDataFrame([(f"s{i % 7}", f"l{i % 3}", 10 + i * i) for i in range(21)], "source string, lang string, tokens long")
    targets = {c: mixing.smoothed_targets(cells, c) for c in ("source", "lang")}
    in_one_task = sorted(mixing.rake(cells, targets).collect())
    monkeypatch.setattr(mixing, "FEW_CELLS", 5)
    spread = sorted(mixing.rake(cells, targets).collect())
    assert [r[:3] for r in spread] == [r[:3] for r in in_one_task] and len(spread) == 21
    assert [r["weight"] for r in spread] == pytest.approx([r["weight"] for r in in_one_task])


def test_quality_on_held_out_rows(spark, odd):
    good = {i: prose(i, 60) for i in range(0, 400, 2)}
    bad = {i: " ".join(w + "$$$" for w in prose(i, 60).split()) for i in range(1, 400, 2)}
    docs = documents(spark, good | bad)
    labels = spark.createDataFrame([(i, int(i in good)) for i in range(300)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality_score("text", model)).collect()}
    assert all((scores[i] > 0.5) == (i in good) for i in range(300, 400))
    found = [r[0] for r in odd.select(quality_score("text", model)).collect()]
    assert len(found) == odd.count() and all(0 <= s <= 1 for s in found)
    untrained = fit_quality(empty(spark), labels)
    assert odd.select(quality_score("text", untrained).alias("s")).filter("s != 0.5").count() == 0


def test_token_cache(spark, odd):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    cache = tempfile.mkdtemp(prefix="token-test-") + "/cache"
    model = SentencePieceProcessor(model_file=path)
    rows = odd.select("doc_id", "text").collect()
    expected = sorted(((r[0] or 0, len((r[1] or "").encode()), len(model.encode(r[1] or ""))) for r in rows))
    for _ in range(2):
        got = count_tokens(odd, path, cache).collect()
        assert sorted((r[0] or 0, r[1], r[2]) for r in got) == expected
        assert spark.read.parquet(cache).count() == 7  # different texts, stored once
    assert count_tokens(empty(spark), path, cache).count() == 0


def test_archives_give_pages_back(spark):
    long = prose(1, 30_000)
    pages = [(1, "http://a", "é" * 600), (2, "http://b", "é" * 600), (3, None, None), (4, "http://c\r\nX: y", "tiny"), (5, "http://d", "tiny"), (6, "http://e", long)]
    path = tempfile.mkdtemp(prefix="warc-test-") + "/archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r["record_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert len(long) > 2 * warc.SEGMENT_BYTES and len(got) == 6
    for page, _, html in pages:
        record = got[f"<urn:page:{page}>"]
        payload = (html or "").encode()
        assert record["payload_sha1"] == hashlib.sha1(payload).hexdigest()
        if page == 1:
            assert (record["record_type"], record["refers_to"], record["payload"]) == ("revisit", "<urn:page:2>", None)
        else:
            assert (record["record_type"], bytes(record["payload"])) == ("response", payload)


def test_broken_transfer_coding_gives_no_payload():
    blocks = [warc.HTTP_HEAD + b"5\r\nhel", b"lo\r\n0\r\n\r\n"]
    assert warc.http_payload(blocks) == b"hello"
    assert warc.http_payload(blocks[:1]) is None
    assert base64.b32encode(b"") == b""


def test_nearest_vectors_match_brute_force(spark):
    x = np.random.default_rng(0).normal(size=(900, 16)).astype(np.float32)
    x[100:400] = x[100]  # a third of all rows are one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(901, None), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_vectors(table, F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for q in range(0, 900, 100):
        d = np.sqrt(((x.astype(float) - x[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(900), d)) if i != q][:10]
        own = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["score"] for r in own] == pytest.approx([d[r["vec_id"]] for r in own])
        hits += len({r["vec_id"] for r in own} & set(best))
    assert hits >= 0.9 * 90
    assert nearest_vectors(table.filter("vec_id > 900"), F.lit(True)).count() == 0


def test_vectors_go_to_a_fixed_number_of_blocks(spark, monkeypatch):
    x = np.random.default_rng(1).normal(size=(1600, 16)).astype(np.float32)
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "node long, vector array<float>").cache()
    for rows in (800, 100):  # 2 and 16 blocks
        monkeypatch.setattr(neighbours, "BLOCK_ROWS", rows)
        sizes = [r["count"] for r in neighbours.dealt_vectors(nodes, 1600).groupBy("deal", "block").count().collect()]
        assert sum(sizes) == neighbours.DEALS * 1600 and len(sizes) == neighbours.DEALS * 1600 // rows and max(sizes) <= 2 * rows
    table = nodes.toDF("vec_id", "embedding")
    got = {(r["query_id"], r["vec_id"]) for r in nearest_vectors(table, F.col("vec_id") % 100 == 0).collect()}
    best = {(q, int(i)) for q in range(0, 1600, 100) for i in np.argsort(((x - x[q]) ** 2).sum(1))[1:11]}
    assert len(got & best) >= 0.9 * len(best)


def test_different_texts_under_one_id(spark):
    a, b, c = prose(21, 80), prose(22, 80), prose(23, 80)  # made-up text
    rows = [(1, a), (2, f"{a}\nown end"), (2, b), (2, b), (3, f"three\n{b}"), (4, c), (4, f"{c}\nmore"), (None, a)]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r["doc_id"] or 0, r["text"]) for r in got)
    assert found[:-2] == sorted([(0, a), (1, a), (2, "own end"), (2, b), (2, b), (3, "three")])
    assert {r[1] for r in found[-2:]} in ({c, "more"}, {"", f"{c}\nmore"})


def test_columns_of_the_caller_stay(spark, odd):
    names = ["_id", "_copy", "_tokens", "_topic", "_tag", "_chance", "_passages", "_left", "with.dot"]
    own = odd.withColumns({name: F.lit(name) for name in names})
    labels = spark.createDataFrame([(1, 1), (3, 0)], "doc_id long, quality int")
    assert own.select(quality_score("text", fit_quality(own, labels))).count() == odd.count()
    weighed = sampling_weights(own, F.length("_tokens"), F.col("_topic"))
    for result in (remove_repeated_lines(own), keep_first_of_class(own), pack(own, F.length("_tag")), weighed):
        assert set(own.columns) <= set(result.columns)
        assert result.select(*[f"`{name}`" for name in names]).distinct().collect() == [tuple(names)]
    assert {r["tokens"] for r in weighed.collect()} == {7} and pack(own, F.length("_tag")).filter("length != 4").count() == 0


def test_mixing_meets_given_targets(spark):
    rows = [(i, "w " * 20, ("en", "de", None)[i % 3], "web", 0) for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    got = sampling_weights(docs, word_count("text"), F.lit("t"), share=0.3, targets={"lang": {"en": 3, None: 1}})
    chances = {r["lang"]: r["p"] for r in got.groupBy("lang").agg(F.avg("probability").alias("p")).collect()}
    assert chances == {"en": pytest.approx(0.675), None: pytest.approx(0.225), "de": 0}
    with pytest.raises(ValueError, match="colour"):
        sampling_weights(docs, word_count("text"), F.lit("t"), targets={"colour": {"red": 1}})


def test_topics_come_from_what_a_text_says(spark):
    texts = {  # made-up text
        1: "The DOCTOR saw one patient; the hospital's software failed.",
        2: "Le tribunal et l'avocat: un contrat.",
        3: "court court court court",  # one topical word, however often
        4: "The team met the judge. Match over, said the court.",  # two each: the first topic listed
        5: None,
        6: "",
        7: "a|b|c|d",
        8: "nothing " * 50_000 + "Forschung, Physik",
    }
    got = {r[0]: r[1] for r in documents(spark, texts).select("doc_id", text_topic("text")).collect()}
    assert got == {1: "health", 2: "law", 3: "list", 4: "law", 5: "list", 6: "list", 7: "table", 8: "science"}
    own = documents(spark, {1: "A cat and a dog"}).select(text_topic("text", {"pets": "cat dog", "cars": "wheel"}))
    assert own.first()[0] == "pets"


def test_raking_matches_plain_loops(spark):
    rng = np.random.default_rng(5)
    tokens = rng.integers(1, 1000, (4, 3, 2)).astype(float)
    tokens[0, 0, 0] = 30_000  # one cell holds most of the text
    names = ("source", "lang", "topic")
    cells = spark.createDataFrame([(*map(str, at), int(n)) for at, n in np.ndenumerate(tokens)], "source string, lang string, topic string, tokens long")
    shares = [tokens.sum(axis=tuple({0, 1, 2} - {k})) ** 0.5 for k in range(3)]
    weight = tokens * 0.3
    for _ in range(mixing.ROUNDS):
        old = weight
        for k, share in enumerate(shares):
            goal = share / share.sum() * 0.3 * tokens.sum()
            factor = goal / weight.sum(axis=tuple({0, 1, 2} - {k}))
            weight = np.minimum(tokens, weight * np.expand_dims(factor, tuple({0, 1, 2} - {k})))
        if np.abs(weight - old).sum() <= mixing.TOLERANCE * weight.sum():
            break
    got = mixing.rake(cells, {name: mixing.smoothed_targets(cells, name) for name in names}, 0.3).collect()
    assert {tuple(int(r[n]) for n in names): r["weight"] for r in got} == pytest.approx({at: w for at, w in np.ndenumerate(weight)})


def test_packing_and_mixing_by_token_counts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    docs = documents(spark, {i: prose(i, 20 + i) for i in range(40)})
    counts = count_tokens(docs, path, tempfile.mkdtemp(prefix="token-test-") + "/cache")
    docs = docs.join(counts.select("doc_id", "n_tokens"), "doc_id").cache()
    tokens = {r["doc_id"]: r["n_tokens"] for r in docs.collect()}
    packed = pack(docs, F.col("n_tokens"), buckets=3, batch_tokens=1000).collect()
    assert {r["doc_id"]: r["length"] for r in packed} == tokens and len(packed) == 40
    for batch in {r["batch_id"] for r in packed}:
        own = [r["padded_length"] for r in packed if r["batch_id"] == batch]
        assert sum(own) <= 1000 or len(own) == 1
    assert {r["doc_id"]: r["tokens"] for r in sampling_weights(docs, F.col("n_tokens"), text_topic("text")).collect()} == tokens


def test_likeness_of_edited_and_next_texts(spark):
    # Made-up texts in three ranges of ids; several share an id at the head of a range.
    base = prose(31, 120)
    rows = [(9000, base), (9000, prose(32, 90)), (9000, prose(33, 70)), (5000, base[:400] + prose(34, 40)), (5000, base), (7, prose(35, 60)), (3, ""), (2, None)]
    order = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0], hashlib.md5(r[1].encode()).hexdigest()), reverse=True)

    def alike(a, b):
        a, b = set(winnow(a)[0].tolist()), set(winnow(b)[0].tolist())
        return len(a & b) / len(a | b) if a | b else 1.0

    expected = []
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        expected.append((i, hashlib.sha256(edited.encode()).hexdigest(), alike(text, edited), alike(text, following)))
    got = edit_likeness(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "edited_sha256", "near_edited", "near_next")
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_fingerprint_column_holds_hashes_and_positions(spark, odd):
    for text, found in odd.select("text", fingerprint("text")).collect():
        hashes, places = winnow(text)
        assert [(r["hash"], r["position"]) for r in found] == list(zip(hashes.tolist(), places.tolist()))
