"""Corpus operators against brute-force versions and the tokenizer library, on small made-up tables."""

from __future__ import annotations

import io
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from equiscope.llm import (
    bpe_codec, lattice, near_copies, packing, quality, repeats, token_counts, top_scores, toxicity, warc,
)
from equiscope.llm.components import connected_components

SCHEMA = "doc_id long, text string, places string, part int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Prose, near copies, shared passages and odd texts; two columns clash with names used inside."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(60, 200))) for _ in range(30)]
    for i in range(12):
        own = texts[i].split()
        own[draw.randrange(len(own))] = "changed"
        texts.append(" ".join(own))
    passage = " ".join(draw.choices(words, k=30))
    texts += [f"{t[:90]}\n{passage} {passage}\tend" for t in texts[:6]] + texts[:4]
    texts += [None, "", " \n ", "one", "two words", "<|endoftext|> X<|endoftext|>", "Ça É 日本語 ½ don't I'LL", "x" * 30000]
    return [(i * 3, t, "p", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_copies(docs, rows, none):
    sets = {}
    for i, text, *_ in rows:
        own = (text or "").encode().lower().split()
        sets[i] = set(zip(*(own[j:] for j in range(4)))) if len(own) >= 4 else {tuple(own)} - {()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r[0]: (r[1], r[2]) for r in near_copies.near_copy_groups(docs, 4, 85).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_copies.near_copy_groups(none, 4, 85).count() == 0


@pytest.mark.parametrize("shard", [250_000, 300])
def test_every_near_copy_counts_as_a_link(spark, monkeypatch, shard):
    """Made-up texts that differ in one to eight words, some of them copied, and a row that comes twice."""
    monkeypatch.setattr(near_copies, "SHARD_SHINGLES", shard)
    texts = []
    for name in "ab":
        words = [f"{name}{i}" for i in range(60)]
        texts += [" ".join([*words, *(f"{name}{i}x{j}" for j in range(1 + i % 8))]) for i in range(12)]
    rows = list(enumerate([*texts, *texts[:3], texts[0], "alone", None]))
    sets = {i: set(zip(*((t or "").split()[j:] for j in range(4)))) or {t} - {None} for i, t in rows}
    expected = {
        a: sum(a != b and bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) for b in sets)
        for a in sets
    }
    assert max(expected.values()) > 10
    found = near_copies.near_copy_groups(spark.createDataFrame([*rows, rows[5]], "doc_id long, text string"), 4, 85)
    found = [(r["doc_id"], r["n_links"]) for r in found.collect()]
    assert sorted(found) == sorted([*expected.items(), (5, expected[5])])


def test_a_repeated_row_stays_once(spark):
    """Made-up rows: one comes twice, and once more with another source."""
    rows = [(1, "some words that come again", "b"), (1, "some words that come again", "a"), (2, "other words", "c")]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, source string")
    assert sorted(map(tuple, corpus_pipeline.keep_one_copy(spark, docs, "").collect())) == rows[1:]


def test_components_of_a_path(spark):
    edges = spark.range(60).selectExpr("id AS a", "id + 1 AS b")
    found = connected_components(edges).collect()
    assert sorted(r["node"] for r in found) == list(range(61)) and {r["component"] for r in found} == {0}


def test_repeated_passages(docs, rows, none):
    words = {i: (t or "").encode().split() for i, t, *_ in rows}
    first = {}
    for i in sorted(words):
        for window in zip(*(words[i][j:] for j in range(13))):
            first.setdefault(window, i)
    joined, cut = repeats.without_repeats(docs, 13)
    found = {r[0]: r[1] for r in joined.select(docs["doc_id"], cut).collect()}
    for i, own in words.items():
        kept = [True] * len(own)
        for s, window in enumerate(zip(*(own[j:] for j in range(13)))):
            if first[window] < i:
                kept[s : s + 13] = [False] * 13
        assert found[i]["text"].encode().split() == [w for w, k in zip(own, kept) if k]
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(own), kept.count(False))
    joined, cut = repeats.without_repeats(none, 13)
    assert joined.select(cut).count() == 0


def test_token_counts_and_cache(spark, docs, rows, none, tmp_path):
    library, cache = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), str(tmp_path / "cache")
    for _ in range(2):
        found = {r[0]: tuple(r[1:]) for r in token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json"), cache).collect()}
        assert found == {
            i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t, *_ in rows
        }
        assert spark.read.parquet(cache).count() == len({t or "" for _, t, *_ in rows})
    assert token_counts.count_tokens(none, tokenizer("byte_bpe_50k.json"), cache).count() == 0


def test_codec_matches_the_library(docs, rows, none):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    found = {r["doc_id"]: r for r in bpe_codec.encode_and_decode(docs, tokenizer("word_bpe_49k.json")).collect()}
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == ids
        assert found[i]["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe_codec.encode_and_decode(none, tokenizer("word_bpe_49k.json")).count() == 0


def test_packing_holds_every_token_once(docs, rows, none):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    pieces = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), 64).collect()
    for i, text, *_ in rows:
        own = sorted((p["start"], p["ids"]) for p in pieces if p["doc_id"] == i)
        ids = np.frombuffer(b"".join(b for _, b in own), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    filled: dict[int, list] = {}
    for p in pieces:
        filled.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for own in filled.values():
        ends = np.cumsum([0, *(n for _, n in sorted(own))])
        assert [o for o, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] in (1, 2, 4, 8, 16, 32, 64)
    assert packing.pack_documents(none, tokenizer("word_bpe_49k.json")).count() == 0


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    path = cells[np.argsort(packing.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_quality_rules(spark, docs, rows, none):
    labels = spark.createDataFrame([(0, 1), (3, 1), (6, 0)], "doc_id long, quality int")
    found = {r[0]: r[1] for r in docs.select("doc_id", quality.rules_for(docs, labels)).collect()}
    assert found[0]["kept"] and not found[rows[-2][0]]["kept"]
    for i, text, *_ in rows:
        own = (text or "").split()
        windows = list(zip(own, own[1:], own[2:]))
        covered = {k for s, w in enumerate(windows) if windows.count(w) > 1 for k in range(s, s + 3)}
        assert (found[i]["n_words"], found[i]["n_repeat_words"]) == (len(own), len(covered))
        assert found[i]["word_chars"] == sum(map(len, own))
    assert none.select(quality.rules_for(none, labels)).count() == 0


def test_toxicity_looks_up_only_words_that_can_have_features(monkeypatch):
    index = {"vile": 0, "vile*": 1, "öde": 2, "rotte*": 3, "rotten": 4}
    texts = ["", "Vile rotten plain words", "villain ode ROTTER ÖDE vileness, vile vile!"]
    seen, features_of = [], toxicity.features_of
    monkeypatch.setattr(toxicity, "features_of", lambda word: seen.append(word) or features_of(word))
    text, feature, value, words = toxicity.telling_counts([t.encode() for t in texts], index)
    assert set(seen) == {"vile", "rotten", "rotter", "öde", "vileness"}
    times = {(1, 0): 1, (1, 1): 1, (1, 3): 1, (1, 4): 1, (2, 0): 2, (2, 1): 3, (2, 2): 1, (2, 3): 1}
    assert dict(zip(zip(text.tolist(), feature.tolist()), np.expm1(value).round().tolist())) == times
    assert words.tolist() == [0, 2, 5]
    assert [len(found) for found in toxicity.telling_counts([b"", b"plain"], {})] == [0, 0, 0, 2]


def test_toxicity_on_held_out_texts(spark, none):
    # Made-up insults among made-up words.
    draw = random.Random(1)
    texts = []
    for i in range(600):
        own = ["".join(draw.choices("abcdef", k=5)) for _ in range(40)]
        for _ in range(draw.randint(1, 8) if i % 3 == 0 else 0):
            own[draw.randrange(40)] = draw.choice(["Idiot,", "moron", "SCUM!"])
        texts.append((i, " ".join(own), int(i % 3 == 0)))
    docs = spark.createDataFrame([*texts, (900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.severity_model(docs, docs.where("doc_id < 300").select("doc_id", "toxic"))
    assert (np.diff(model.bounds) > 0).all()
    severity = toxicity.expected_severity(model)("text")
    judged = docs.where("doc_id >= 300").select("toxic", (severity >= model.toxic_from).alias("found")).collect()
    assert sum(bool(r["toxic"]) == r["found"] for r in judged) >= 0.99 * len(judged)
    assert toxicity.severity_model(none, docs.where("toxic = 0")).features == []


def test_top_scores(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=4).round(1).tolist()) for i in range(300)]
    rows += [(300, None), (301, [1.0, None, 0.0, 0.0]), (302, [float("nan")] * 4), (303, [1.0, 2.0]), (304, rows[0][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found: dict[int, list] = {}
    for r in top_scores.top_matches(vectors, vectors.where("vec_id % 100 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in rows if i not in (300, 301, 302, 303)}
    for query in (0, 100, 200):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:10]
        assert found[query] == [(i, -s) for s, i in best]


def test_scores_of_very_long_vectors(spark):
    """Made-up vectors whose squared length passes a bigint; their scores with short ones don't."""
    rows = [(0, [0.25, 1.0]), (1, [3e6, 0.0]), (2, [-1e13, 1.0]), (3, [2.0, 2.0]), (4, [0.0, -1e300]), (100, [0.5, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = top_scores.top_matches(vectors.where("vec_id != 4"), vectors.where("vec_id % 100 = 0"), 10)
    whole = {i: [int(1024 * x) for x in v] for i, v in rows if i != 4}
    expected = []
    for q in (0, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found.collect())) == expected
    assert top_scores.top_matches(vectors, vectors.where("vec_id = 100"), 1).first()["vec_id"] == 1
    with pytest.raises(Exception, match="exceeds a bigint"):
        top_scores.top_matches(vectors, vectors.where("vec_id = 0"), 10).collect()


def test_no_vectors_to_match(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert top_scores.top_matches(none, none, 10).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", "x" * 200000)]
    made = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = warc.write_archives(made, str(tmp_path / "archives"))
    found = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    assert (found[1]["record_type"], found[1]["refers_to"], found[1]["payload_bytes"]) == ("revisit", 2, 9)
    assert [bytes(found[i]["payload"]).decode() for i in (2, 3, 4)] == ["<p>é</p>", "", "x" * 200000]
    damaged = warc.record(1, None, b"abc", None, "2024-01-01T00:00:00Z")
    with pytest.raises((ValueError, zlib.error)):
        [warc.parse(m) for m in warc.members(io.BytesIO(damaged[:-9]))]
    assert warc.write_archives(made.limit(0), str(tmp_path / "empty")).count() == 0


def test_likelihood_learns_characters_outside_the_vocabulary():
    model = lattice.read_pieces(tokenizer("piece_bpe_32k.model"))
    used = model.expected(["aꙮb", "the"], np.array([5, 2]))
    assert np.allclose(used[list("ꙮ".encode())], 5)
    written = sum(n * len(p) for p, n in zip(model.pieces[256:], used[256:]))
    assert np.isclose(written, 5 * len("▁ab") + 2 * len("▁the"))


def test_likelihood_sums_all_segmentations(docs, rows, none):
    model = lattice.read_pieces(tokenizer("piece_bpe_32k.model"))
    chance = {p: np.exp(g) for p, g in zip(model.pieces[256:], model.logs[256:])}
    for word in ("the", "thtion", "a☃b", "aꙮb"):
        text = lattice.WORD_START + word
        total = [1.0] + [0.0] * len(text)
        for end in range(1, len(text) + 1):
            total[end] = sum(total[s] * chance.get(text[s:end], 0.0) for s in range(end))
            if text[end - 1] not in chance:
                total[end] += total[end - 1] * np.exp(sum(model.logs[b] for b in text[end - 1].encode()))
        assert np.isclose(model.score([word])[0], np.log(total[-1]))
    found = lattice.text_likelihood(docs, docs["doc_id"] % 2 == 0, tokenizer("piece_bpe_32k.model")).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in found} == {i: len((t or "").split()) + 1 for i, t, *_ in rows}
    assert all(np.isfinite(r["score"]) and r["score"] < 0 for r in found)
    assert lattice.text_likelihood(none, none["doc_id"] == 0, tokenizer("piece_bpe_32k.model")).count() == 0


def test_revisits_of_copied_pages(spark, tmp_path):
    """Made-up pages: one with many copies, repeated rows, short ones and one page with two texts."""
    rows = [(i, None, "error " * 20) for i in range(100)] + [(7, None, "error " * 20), (7, "http://b", "own text, also long")]
    rows += [(200, None, "hi"), (201, None, "hi"), (202, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    found = warc.read_archives(warc.write_archives(pages, str(tmp_path / "a"), least_bytes=10), payloads=False).collect()
    assert len(found) == len(rows)
    for r in found:
        revisit = r["payload_bytes"] == 120 and r["page_id"] != 99
        assert (r["record_type"], r["refers_to"]) == (("revisit", 99) if revisit else ("response", None))
    assert sum(r["payload_bytes"] == 2 for r in found) == 2
