"""Packing, language, quality, fingerprints, neighbours and text scores on made-up rows, with plain recomputations."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from gritstone.llm.fingerprints import changed, fingerprinted, likeness
from gritstone.llm.languages import identified, learn_languages, name_languages, predicted_languages
from gritstone.llm.neighbours import nearest
from gritstone.llm.packing import packed, plan, token_ids
from gritstone.llm.quality import learn_ranking, quality_score
from gritstone.llm.scoring import _PLACE, text_scores
from gritstone.llm.words import hash_words, mix, text_bytes
from pyspark.sql import functions as F
from tokenizers import Tokenizer

DOCS = "doc_id long, text string, lang string, score string"


def sentence(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


def test_plan_holds_every_length_and_wastes_little():
    rng = random.Random(2)
    for n in (0, 1, 7, 20000):
        counts = Counter(min(2048, int(rng.lognormvariate(6, 1)) + 1) for _ in range(n))
        kinds, held = plan(counts, 2048), Counter()
        for times, inside in kinds:
            assert times > 0 and sum(inside) <= 2048
            held.update({length: times * k for length, k in Counter(inside).items()})
        assert held == counts
        total = sum(length * k for length, k in counts.items())
        assert n < 100 or sum(times for times, _ in kinds) <= 1.03 * total / 2048


def test_packed_pieces_round_trip(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(4)
    rows = [(i, sentence(rng, ["an", "the", "ré", "ß"], rng.choice([1, 50, 400, 3000])), None, None) for i in range(120)]
    rows += [(500, None, None, None), (501, "", None, None), (None, "a  b\n", None, None), (7, rows[7][1], None, None), (502, "<|endoftext|>", None, None)]
    got, texts = packed(spark.createDataFrame(rows, DOCS), 512).collect(), {r[0]: r[1] or "" for r in rows}
    places, documents = defaultdict(list), defaultdict(set)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].add((r.piece, r.start, r.length, r.ids_crc32))
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 512
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert documents[doc_id] == {(p, s, n, zlib.crc32(ids[s : s + n].tobytes())) for p, s, n, _ in documents[doc_id]}
        assert sum(n for _, _, n, _ in documents[doc_id]) == len(ids)
    assert sum(r.doc_id == 7 for r in got) == 2 * len(documents[7])
    assert packed(spark.createDataFrame([], DOCS)).count() == 0


def test_languages(spark):
    rng = random.Random(6)
    kinds = {"xx": ["ka", "to", "mi"], "yy": ["str", "ung", "é"]}
    rows = [(i, sentence(rng, kinds[k], rng.choice([4, 900])), k, "clash") for i, k in enumerate(["xx", "yy"] * 60)]
    odd = [(900, None, "xx", None), (901, "", None, None), (902, "12 !?", None, None), (None, "KATO MITO", None, None)]
    docs = spark.createDataFrame(rows + odd, DOCS)
    got = {r.doc_id: (r.lang_pred, r.score) for r in predicted_languages(docs, learn_languages(docs.where("doc_id < 40"))).collect()}
    assert all(got[i][0] == k and 0.5 <= got[i][1] <= 1 for i, _, k, _ in rows)
    assert [got[i] for i in (900, 901, 902)] == [("und", 0.0)] * 3 and got[None][0] == "xx"
    assert predicted_languages(docs, learn_languages(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_texts_in_no_learned_language_go(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, ["ka", "to", "mi"], rng.choice([2, 300])), "xx", None) for i in range(60)]
    docs = spark.createDataFrame([*rows, (900, sentence(rng, ["str", "ung", "é"], 300), None, None), (901, "12 !?", None, None)], DOCS)
    assert {r.doc_id for r in identified(docs, learn_languages(docs.where("doc_id < 30"))).collect()} == set(range(60))
    assert {r.doc_id for r in identified(docs, {}).collect()} == {*range(60), 900}


def test_parsers_of_languages_are_given_back():
    references = {lang: sentence(random.Random(lang), syllables, 2000).encode() for lang, syllables in (("aa", ["ba", "do"]), ("bb", ["ke", "lu"]))}
    tracemalloc.start()
    try:
        assert [x.to_pylist()[0]["lang_pred"] for x in name_languages(iter([pa.array(["keluke lulu"]), pa.array(["badoba"])]), references, False)] == ["bb", "aa"]
        left, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert most > 2e6 and left < most / 10


def test_languages_of_many_copies(spark):
    rng = random.Random(7)
    texts = [sentence(rng, ["ka", "to", "mi"], 60) for _ in range(3)]
    rows = [(i, texts[i % 3], "xx", None) for i in range(30000)]
    references = learn_languages(spark.createDataFrame(rows, DOCS), documents=3)
    assert len(references["xx"]) > 600


def test_quality(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, ["an", "the", "or"], 60) if i % 5 else "BUY!! " * rng.randint(3, 60), None, None) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "", None, None)], DOCS)
    ranking = learn_ranking(docs.where("doc_id < 200").withColumn("good", F.col("doc_id") % 5 != 0))
    got = {r.doc_id: r.s for r in docs.select("doc_id", quality_score(F.col("text"), ranking).alias("s")).collect()}
    assert all((got[i] >= 0.3) == bool(i % 5) for i in range(200, 400)) and got[900] == got[901] and all(0 <= s <= 1 for s in got.values())
    nothing = learn_ranking(docs.limit(0).withColumn("good", F.lit(True)))
    assert docs.where(quality_score(F.col("text"), nothing) >= 0.2999).count() == 402


def test_quality_learns_from_every_row(spark):
    """Of 12,000 made-up rows only one, the last, has the other label; its text alone tells what is good."""
    rows = [(i, "spam " * (1 + i % 7), i == 11_999) for i in range(11_999)] + [(11_999, "fine words zzz", True)]
    ranking = learn_ranking(spark.createDataFrame(rows, "doc_id long, text string, good boolean"))
    tried = spark.createDataFrame([("fine words zzz",), ("spam spam",)], "text string")
    assert [r.s >= 0.3 for r in tried.select(quality_score(F.col("text"), ranking).alias("s")).collect()] == [True, False]


def test_fingerprints_add_up(spark):
    rows = [(1, "a b c d\ne f g", None, None), (2, "e f g\na b c d", None, None), (3, "a b c d", None, None), (4, "e f g", None, None), (5, None, None, None), (6, "", None, None), (7, "A b c d\ne f g", None, None)]
    found = fingerprinted(spark.createDataFrame(rows, DOCS), {"text": "print"})
    got = {r.doc_id: r.print for r in found.collect()}
    assert got[1] == got[2] == changed(got[3], got[4], 1) and got[3] == changed(got[1], got[4], -1)
    assert got[5] == got[6] and len(set(got.values())) == 5
    one = found.where("doc_id = 1").select(F.col("print").alias("other"))
    near = {r.doc_id: r.n for r in found.crossJoin(one).select("doc_id", likeness(F.col("print"), F.col("other")).alias("n")).collect()}
    assert near[1] == near[2] == 1 and 0.4 < near[3] < 1 and near[6] == 0


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.standard_normal((60, 8)), 10, axis=0) + 0.3 * rng.standard_normal((600, 8))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (701, [0.0] * 8), (702, [None] * 8), (703, [float("nan")] * 8), (None, [1.0] * 8), (704, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got, hits = defaultdict(list), 0
    for r in nearest(table, table.where("vec_id % 20 = 0"), k=10, cell=50).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
        assert r.rank == len(got[r.query_id]) and abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-9
    for query, found in got.items():
        score = (vectors * vectors[query]).sum(axis=1)
        score[query] = -np.inf
        hits += len(set(found) & set(np.lexsort((np.arange(600), -score))[:10].tolist()))
    assert len(got) == 30 and hits >= 0.9 * 300
    assert nearest(table.limit(0), table).count() == 0


def test_text_scores(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, ["a", "b", "c"], rng.randint(0, 40)), None, None) for i in range(80)] + [(90, None, None, None), (91, "new A\tb", None, None), (91, "new A\tb", None, None)]
    learn = {i: i is not None and i % 4 != 3 for i, *_ in rows}
    tokens = [(i, [*(t or "").lower().split(), None]) for i, t, *_ in rows]
    single, pairs = Counter(), Counter()
    for i, words in tokens:
        if learn[i]:
            single.update(words)
            pairs.update(zip([None, *words], words))
    total, mass = sum(single.values()), sum(single.values()) + 0.5 * (len(single) + 1)
    want = Counter()
    for i, words in tokens:
        base = [(single[w] + 0.5) / mass for w in words]
        step = [0.1 * pairs[h, w] / single[h] + 0.9 * b if single[h] else b for h, w, b in zip([None, *words], words, base)]
        want[i, len(words), sum(single[w] > 0 for w in words), total, round(sum(map(math.log10, base)), 6), round(sum(map(math.log10, step)), 6)] += 1
    docs = spark.createDataFrame(rows, DOCS).withColumn("learn", F.col("doc_id") % 4 != 3)
    got = Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6), round(r.score, 6)) for r in text_scores(docs).collect())
    assert got == want
    assert text_scores(docs.limit(0)).count() == 0


def test_pairs_with_like_keys_keep_their_own_counts(spark):
    names = [f"w{i}" for i in range(2000)]
    words = hash_words(*text_bytes(pa.array(names)))[0]
    keys = mix(words[:, None] * _PLACE[0] + words * _PLACE[1]).ravel() >> np.uint64(28)
    order = np.argsort(keys)
    same = np.flatnonzero(keys[order][1:] == keys[order][:-1])[0]
    (a, b), (c, d) = ([names[k] for k in divmod(int(order[i]), 2000)] for i in (same, same + 1))
    rows = [(1, f"{a} {b}", None, None), (2, c, None, None), (3, d, None, None), (4, f"{c} {d}", None, None)]
    got = {r.doc_id: r for r in text_scores(spark.createDataFrame(rows, DOCS).withColumn("learn", F.col("doc_id") < 4)).collect()}
    # Seven tokens of five kinds were learned, never this pair; the end of a text stands before its first word.
    steps = [0.1 / 3 + 0.9 * 0.15, 0.9 * 0.15, 0.1 + 0.9 * 0.35]
    assert len({a, b, c, d}) == 4 and math.isclose(got[4].score, sum(map(math.log10, steps)))


def test_long_white_space_is_packed():
    """Runs of white space that the fast tokenizer refuses get the ids of the full one."""
    folder = os.environ["TOKENIZER_DIR"]
    text = "One " + " " * 1_000_000 + "letter"
    ids = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert token_ids(text, f"{folder}/byte_bpe_50k.tiktoken").tolist() == ids
