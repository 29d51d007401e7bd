"""Operators on small rows, against brute force, exact round trips or held-out accuracy.

All texts, vectors, addresses and credentials here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from aerolith.llm.credentials import find_credentials, redact
from aerolith.llm.language_model import score_texts
from aerolith.llm.line_frequency import judge_documents
from aerolith.llm.mixture import mix_documents
from aerolith.llm.nearest_vectors import nearest_vectors
from aerolith.llm.queries import URL_RULES
from aerolith.llm.sentencepiece_codec import decode_pieces, encode_pieces
from aerolith.llm.simhash import near_duplicate_groups
from aerolith.llm.toxicity import fit_toxicity, toxicity_score
from aerolith.llm.url_classifier import judge_urls
from aerolith.llm.words import word_fingerprints

WORDS = [a + b for a in "ba ce di fo gu hy".split() for b in "ran lem tip son dux wei kor".split()]
# Columns named like those that the operators use inside.
CLASH = {"id": "x", "text_": "x", "key": "x", "band": "x", "size": "x", "words": "x", "block": "x", "host": "x"}


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, rows, schema="doc_id bigint, text string, source string"):
    return spark.createDataFrame(rows, schema).withColumns({k: F.lit(v) for k, v in CLASH.items()})


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    rows = [(i, prose(rng, rng.randint(1, 150)), f"s{i % 4}") for i in range(60)]
    rows += [(60 + i, rows[3][1], "s0") for i in range(20)]  # copies
    rows += [(80, None, None), (81, "", "s1"), (82, " \n\t ", None), (83, prose(rng, 20_000), "s2"), (84, "É x É x", "s3")]
    return rows


def test_word_fingerprints():
    texts = ["The cat", None, "", "the\tCAT the", "x" * 3_000_000 + " cat"]
    words, bounds = word_fingerprints(pa.array(texts))
    assert bounds.tolist() == [0, 2, 2, 2, 5, 7]
    assert words[0] == words[2] == words[4] and words[1] == words[3] == words[6] and words[0] != words[1]


def test_near_duplicates_equal_all_pairs(spark, corpus):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rng = random.Random(1)
    rows = corpus + [(100 + i, corpus[83][1] + " " + prose(rng, i), "s0") for i in range(30)]
    want = {i: fingerprint(t) for i, t, _ in rows}
    group = {i: i for i in want}
    for _ in want:
        for a in want:
            group[a] = min(group[b] for b in want if (want[a] ^ want[b]).bit_count() <= 3)
    got = near_duplicate_groups(documents(spark, rows)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == want
    assert {r.doc_id: r.component_id for r in got} == group
    assert len({r.component_id for r in got if r.doc_id >= 100}) < 30
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_common_bands_are_cut_again(spark, monkeypatch):
    from aerolith.llm import simhash

    rng = random.Random(2)
    # All share one quarter of their bits; some pairs differ in three others.
    base = [rng.getrandbits(48) << 16 | 7 for _ in range(300)]
    near = [b ^ 1 << 20 ^ 1 << 40 ^ 1 << 60 for b in base[:50]]
    rows = [(b - (b >> 63 << 64),) for b in base + near]
    monkeypatch.setattr(simhash, "_HOT_BAND", 10)
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "f bigint"), 3)
    assert {frozenset((r.a % 2**64, r.b % 2**64)) for r in links.collect()} >= {frozenset(p) for p in zip(base, near)}


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        words, toxic = prose(rng, 60).split(), int(rng.random() < 0.3)
        for bad in rng.sample(["grubble", "snork", "fleeb"], 2) if toxic else []:
            words.insert(rng.randrange(60), bad)
        rows.append((i, " ".join(words), toxic))
    docs = documents(spark, rows, "doc_id bigint, text string, toxic int")
    weights = fit_toxicity(docs.drop("toxic"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    assert 0 < np.count_nonzero(weights) < 500
    scored = docs.where("doc_id >= 400").select("toxic", toxicity_score(F.col("text"), weights).alias("p")).collect()
    assert np.mean([(r.p >= 0.5) == bool(r.toxic) for r in scored]) > 0.97
    odd = spark.createDataFrame([(None,), ("",)], "text string").select(toxicity_score(F.col("text"), weights)).collect()
    assert odd[0][0] == odd[1][0] and 0 <= odd[0][0] < 0.5
    none = fit_toxicity(docs, docs.where("false").select("doc_id", "toxic"))
    assert not none.any()


def test_language_model_equals_counting(spark, corpus):
    got = {r.doc_id: r for r in score_texts(documents(spark, corpus), F.col("doc_id") % 5 != 1, block_tokens=3000).collect()}
    tokens = {i: [w.encode().lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + ["end"] for i, t, _ in corpus}
    words, pairs, states = Counter(), Counter(), Counter()
    for i, t in tokens.items():
        if i % 5 != 1:
            words.update(t)
            pairs.update(zip(["start", *t], t))
            states.update(["start", *t[:-1]])
    n, v = sum(words.values()), len(words)
    for i, t in tokens.items():
        base = model = 0.0
        for before, w in zip(["start", *t], t):
            p = (words[w] + 0.5) / (n + 0.5 * (v + 1))
            base += math.log10(p)
            model += math.log10(0.1 * pairs[before, w] / states[before] + 0.9 * p if states[before] else p)
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.train) == (len(t), sum(w in words for w in t), n, i % 5 != 1)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(model)
    assert score_texts(documents(spark, []), F.lit(True)).count() == 0


def test_credentials(spark):
    texts = [
        'password = "hunter22" and TOKEN:abc', "AKIA" + "Q" * 16 + " AKIA" + "Q" * 15, "0" * 23 + " " + "deadbeef" * 3,
        "token=token:abcdefgh", "user=bob some words pwd=abc12", "user=bob alone", "pwd=abc12 alone", "user=bob\n\npwd=abc12",
        "user=bob" + " far" * 100 + " pwd=abc12", None, "", "é password=geheim1 at https://db.example.org:5432",
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").withColumn("found", find_credentials(F.col("text")))
    got = [[(s.kind, s.start, s.end) for s in r.found] for r in df.orderBy("i").collect()]
    assert got == [
        [("assign", 0, 20)], [("access", 0, 20)], [("hex", 24, 48)], [], [("identifier", 0, 8), ("secret", 20, 29)],
        [], [], [], [], [], [], [("assign", 2, 18), ("endpoint", 22, 49)],
    ]
    clean = [r[0] for r in df.orderBy("i").select(redact(F.col("text"), F.col("found"))).collect()]
    assert clean[4] == "<identifier> some words <secret>" and clean[5] == texts[5] and clean[9] is None


def test_mixture_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randint(1, 60)), f"s{int(rng.random() ** 2 * 5)}") for i in range(900)]
    rows += [(900 + i, prose(rng, 40), None) for i in range(50)] + [(990, None, "s0"), (991, "", "empty"), (5, "twice here", "s1")]
    mixed = mix_documents(documents(spark, rows), [5.0, 2.0, 1.0], share=1.5, dealt_rows=100).collect()
    again = mix_documents(documents(spark, rows), [5.0, 2.0, 1.0], share=1.5, dealt_rows=100).collect()
    assert len(mixed) == len(rows) and sorted(mixed) == sorted(again)
    source = {(i, len((t or "").split())): s for i, t, s in rows}
    size, taken, target = Counter(), Counter(), {}
    for r in mixed:
        s = source[r.doc_id, r.size]
        size[s] += r.size
        taken[s] += r.size * r.copies
        target[s] = r.target
        assert 0 <= r.copies <= 2
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: [5, 2, 1][k % 3] for k, s in enumerate(order)}
    want, full = {}, set()
    while True:
        left = 1.5 * sum(size.values()) - sum(2 * size[s] for s in full)
        want = {s: 2 * size[s] if s in full else left * weight[s] / sum(weight[x] for x in order if x not in full) for s in order}
        over = {s for s in order if want[s] > 2 * size[s]}
        if not over:
            break
        full |= over
    for s in order:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - target[s]) <= 3
    assert mix_documents(documents(spark, []), [1.0]).count() == 0


def test_document_quality_equals_counting(spark):
    rng = random.Random(6)
    notice = "Please accept all of our  cookies before you go on reading this page today thank you very much dear reader of ours"
    rows = [(i, "\n".join([prose(rng, 40), prose(rng, 40), notice.upper() if i % 2 else notice]), "a") for i in range(30)]
    rows += [(30 + i, "\n".join([notice, notice, prose(rng, 12)]), "a") for i in range(5)]  # nothing else to read
    rows += [(40, None, "a"), (41, "", None), (42, "w " * 60 + "\ffluff\x0b\ff\n\f \x0b\n f f", "b"), (43, f"{prose(rng, 60)} #$%|\n\n x\nx\n x", "b"), (44, notice + "\n" + prose(rng, 50), "b")]
    got = {r.doc_id: r for r in judge_documents(documents(spark, rows)).collect()}
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        count = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(3)})
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated, failed)
        assert r.n_lost_words == sum(x.lower().split() == notice.lower().split() for x in lines) * 22 * (i < 40)
        assert r.kept == (not failed and 2 * r.n_lost_words <= len(words))
        assert r.text == (text if text is None or i >= 40 else "\n".join(x for x in text.split("\n") if x.lower().split() != notice.lower().split()))
    assert got[0].kept and got[44].kept and not got[30].kept


def test_nearest_vectors_equal_full_scan(spark):
    rng = np.random.default_rng(7)
    vectors = [(i, rng.normal(size=6).round(2).tolist()) for i in range(300)]
    vectors += [(300 + i, vectors[5][1]) for i in range(60)] + [(5, vectors[5][1])]  # copies and a repeated row
    bad = [(400, None), (401, [0.0] * 6), (402, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (403, [float("nan")] * 6), (404, [float("inf")] * 6), (405, [])]
    df = spark.createDataFrame(vectors + bad, "vec_id bigint, embedding array<double>").withColumn("score", F.lit(1)).withColumn("ids", F.lit(1))
    got = nearest_vectors(df.where("vec_id % 20 = 0"), df, k=7, query_block=5, row_block=40)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    unique = {i: np.array(v) for i, v in vectors}
    assert sorted(found) == sorted(i for i in unique if i % 20 == 0)
    for q in found:
        want = sorted((-round(float(unique[q] @ v), 9), i) for i, v in unique.items() if i != q)[:7]
        assert found[q] == [(i, -s) for s, i in want]
    assert nearest_vectors(df.where("false"), df).count() == 0


def test_url_verdicts(spark):
    rng = random.Random(8)
    urls = [f"http://{'www.' if i % 2 else ''}{rng.choice(WORDS)}.example.org/en/{i}" for i in range(80)]
    urls += [f"https://{rng.choice(WORDS)}.example.com/de/{i}?ref={i}&page=2&x=1" for i in range(80)]
    fixed = {None: ("", "", None), "no scheme": ("", "", None), "http://A.Example.ORG/es/1#x": ("a.example.org", "/es/1", "example.org/es/"),
             "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/"), "http://a.org": ("a.org", "", None), "http://x.com/fr/?/": ("x.com", "/fr/", "com/fr/")}
    rows = list(enumerate([*fixed, *urls, "https://foo.example.net/a/1?ref=2&page=2&x=1"]))
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id bigint, url string").withColumn("label", F.lit(1)), URL_RULES).collect()}
    assert len(got) == len(rows)
    for i, (host, path, rule) in enumerate(fixed.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == (URL_RULES[rule] if rule else got[i].verdict) and got[i].verdict in ("allow", "block")
    assert got[len(rows) - 1].verdict == "block"  # spelled like the blocked ones


def test_pieces_equal_the_library(spark, corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(9)
    texts = [t for _, t, _ in corpus] + ["".join(rng.choice("abcdeinst eé漢1 ,.\n▁😀") for _ in range(rng.randint(0, 60))) for _ in range(500)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    df = df.withColumn("pieces", encode_pieces(spark, F.col("text"), path)).withColumn("back", decode_pieces(spark, F.col("pieces"), path))
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in df.collect():
        assert r.pieces == processor.encode(r.text or "")
        assert r.back == (r.text or "").replace("▁", " ")


def test_unigram_pieces_equal_the_library(tmp_path):
    from sentencepiece import sentencepiece_model_pb2 as pb

    from aerolith.llm.sentencepiece_codec import encode_batches

    # A small unigram vocabulary with made-up scores.
    rng = random.Random(10)
    model = pb.ModelProto()
    model.trainer_spec.model_type = pb.TrainerSpec.UNIGRAM
    model.normalizer_spec.add_dummy_prefix = True
    model.normalizer_spec.remove_extra_whitespaces = False
    for piece, kind in (("<unk>", 2), ("<s>", 3), ("</s>", 3)):
        model.pieces.add(piece=piece, score=0, type=kind)
    pieces = {"▁", *"abcd", *("".join(rng.choice("abcd") for _ in range(rng.randint(2, 4))) for _ in range(60)), "▁ab", "▁cab"}
    for piece in sorted(pieces):
        model.pieces.add(piece=piece, score=-rng.uniform(1, 9), type=1)
    path = str(tmp_path / "unigram.model")
    with open(path, "wb") as f:
        f.write(model.SerializeToString())
    texts = ["".join(rng.choice("abcd x") for _ in range(rng.randint(0, 30))) for _ in range(300)]
    assert next(encode_batches(path, [pa.array(texts)])).to_pylist() == sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
