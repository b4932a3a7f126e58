"""The corpus operators against brute force on small rows made up for the tests."""

import gc
import hashlib
import json
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkyard.llm import chat_format, language_id, near_dup, secret_scan, suffix_dedup
from sparkyard.llm.common import BATCH_BYTES, BATCH_SETTING, stored, stores_result_only
from sparkyard.llm.hash_forest import nearest
from sparkyard.llm.metric_search import exact_top_k
from sparkyard.llm.packing import pack_documents
from sparkyard.llm.piece_encoding import PieceModel, piece_model
from sparkyard.llm.token_files import from_planes, to_planes, token_digests, write_token_files
from sparkyard.llm.word_tokens import WordTokens, word_tokens
from sparkyard.session import checkpoint_root, shared_dir, ship_package

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "ru") for b in ("ten", "sal", "vor") for c in ("", "do", "rim")]
ODD = [None, "", " ", "one", "two words", "  a  b ", "é 日本語 🎉", "a\x1cb <|endoftext|> c", "ú x", "don't 'research"]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def texts() -> list[str | None]:
    base = prose(1, 150)
    near = base.replace(" ", "  ", 1).split()
    near[70] = "changed"
    return [*ODD, base, base, " ".join(near), prose(2, 5000), *(prose(s, 60) + " " + prose(9, 60) for s in (3, 4, 5))]


def documents(spark, rows=None):
    """With a column whose name the operators also use inside."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, node string")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_ids(name: str) -> list[np.ndarray]:
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokenizer(name))
    return [np.array([*t.encode(x or "", add_special_tokens=False).ids, 1], "<u4") for x in texts()]


def test_stored_rows_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["n"])

    before = spark.conf.get(BATCH_SETTING)
    rows = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    found = [r.n for r in stored(spark, rows.mapInArrow(sizes, "n bigint"), "test_batches").collect()]
    assert sum(found) > 20_000_000 and max(found) < 1.1 * BATCH_BYTES
    assert spark.conf.get(BATCH_SETTING) == before


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_have_the_tokenizers_own_ids(name):
    got = word_tokens(tokenizer(name)).encode(texts())
    assert got == [ids[:-1].tobytes() for ids in reference_ids(name)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_random_texts_have_the_tokenizers_own_ids(name):
    from tokenizers import Tokenizer

    own, rng = Tokenizer.from_file(tokenizer(name)), np.random.default_rng(4)
    letters = np.array(list("aIi\u0130\u0131éE\u0301\u0307ß漢🎉 \t\n.,()'_-19"))
    rows = ["AL\u0130, VEL\u0130.", "(\u0130)"] + ["".join(rng.choice(letters, n)) for n in rng.integers(1, 30, 3000)]
    got = word_tokens(tokenizer(name)).encode(rows)
    assert got == [np.array(own.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in rows]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_new_words_leave_the_garbage_collector_little_to_do(name):
    encoder, text = WordTokens(tokenizer(name)), " ".join(a + b + c for a in WORDS for b in WORDS for c in WORDS[:30])
    runs = lambda: sum(s["collections"] for s in gc.get_stats())
    gc.collect()
    before = runs()
    encoder.encode([text])
    assert runs() - before <= 5


def stored_folders(spark) -> set[str]:
    top = checkpoint_root(spark).removeprefix("file:") + "/sparkyard"
    return {f"{purpose}/{name}" for purpose in os.listdir(top) for name in os.listdir(f"{top}/{purpose}")}


@pytest.mark.parametrize("operator", [suffix_dedup.without_repeats, near_dup.near_duplicates])
def test_only_results_stay_stored(spark, operator):
    ship_package(spark)
    before = stored_folders(spark)
    found = operator(spark, documents(spark))
    assert len(stored_folders(spark) - before) == 1
    assert found.count() == len(texts())


def test_a_failed_operator_leaves_nothing_stored(spark):
    @stores_result_only
    def failing(spark):
        return stored(spark, spark.range(3), "test_passing").select(F.raise_error(F.lit("made up for the test")))

    kept = stored(spark, spark.range(3), "test_kept")
    with pytest.raises(Exception, match="made up"):
        failing(spark)
    assert not any(f.startswith("test_passing/") for f in stored_folders(spark))
    assert kept.count() == 3


def test_words_in_use_are_merged_once(monkeypatch):
    """However many rare words pass by."""
    monkeypatch.setattr("sparkyard.llm.word_tokens.MAX_PIECES", 300)
    encoder, merged = WordTokens(tokenizer("word_bpe_49k.json")), Counter()

    class Model:
        def tokenize(self, symbols, merge=encoder.model.tokenize):
            merged[symbols] += 1
            return merge(symbols)

    encoder.model = Model()
    for a in "bcdfghjklmnpqrstvwxz":
        encoder.encode([" ".join([*WORDS, *(w + ending for w in WORDS for ending in ",.;"), *(f"{a}u{w}{a}" for w in WORDS)])])
    assert len(merged) == 21 * len(WORDS) and set(merged.values()) == {1}


def test_planes_round_trip():
    for ids in (np.array([], "<u4"), np.array([0, 0], "<u4"), np.arange(70_000, dtype="<u4")):
        assert (from_planes(len(ids), *to_planes(ids)) == ids).all()


@pytest.mark.parametrize("block_ids", [64, 1 << 18])
def test_token_files_read_back(spark, block_ids):
    path = shared_dir(spark, "test_token_files")
    write_token_files(documents(spark), path, tokenizer("word_bpe_49k.json"), block_ids=block_ids)
    got = {r[0]: tuple(r)[1:] for r in token_digests(spark, path).collect()}
    start = 0
    for i, ids in enumerate(reference_ids("word_bpe_49k.json")):
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_each_id_lies_in_one_place_of_full_windows(spark):
    rows = pack_documents(spark, documents(spark), tokenizer("byte_bpe_50k.json")).toPandas()
    for i, ids in enumerate(reference_ids("byte_bpe_50k.json")):
        at = 0
        for r in rows[rows.doc_id == i].sort_values("start").itertuples():
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    full = 0
    for _, s in rows.sort_values("offset").groupby("sequence_id"):
        assert (s.offset == s.length.cumsum() - s.length).all() and s.length.sum() <= s.window.iloc[0]
        full += s.length.sum() == s.window.iloc[0]
    assert full >= rows.sequence_id.nunique() - 1


def test_pieces_equal_the_models_own_merges():
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    model, own = piece_model(path), SentencePieceProcessor(model_file=path)
    rows = [t for t in texts() if t] + ["x" * 500, "internationalization, http://example.com/a?b=1", "   three"]
    for text, ids in zip(rows, model.encode(rows), strict=True):
        ids = np.frombuffer(ids, "<i4").tolist()
        assert ids == own.encode(text) and model.decode(ids) == text


def test_random_texts_have_the_piece_models_own_ids():
    from sentencepiece import SentencePieceProcessor

    path, rng = tokenizer("piece_bpe_32k.model"), np.random.default_rng(5)
    own, letters = SentencePieceProcessor(model_file=path), np.array(list("aeinorst.,'(  -1é漢🎉▁"))
    rows = ["".join(rng.choice(letters, n)) for n in rng.integers(1, 40, 3000)]
    got = piece_model(path).encode(rows)
    assert got == [np.array(own.encode(t), "<i4").tobytes() for t in rows]


def test_words_share_the_merges_of_their_common_part(monkeypatch):
    model, asked = PieceModel(tokenizer("piece_bpe_32k.model")), []
    best = model.best_pieces
    monkeypatch.setattr(model, "best_pieces", lambda words: asked.extend(words) or best(words))
    model.encode(["katenrim; katenrim? katenrim] katenrim"])
    assert [w for w in asked if "katenrim" in w] == ["▁katenrim"]


@pytest.mark.parametrize("block_nodes", [1, 128])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block_nodes):
    monkeypatch.setattr(near_dup, "BLOCK_NODES", block_nodes)
    sets = []
    for t in texts():
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    got = {r[0]: tuple(r)[1:] for r in near_dup.near_duplicates(spark, documents(spark), words=3, percent=85).collect()}
    assert got == {i: (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


@pytest.mark.parametrize("step", [1, 24, 169])
def test_repeated_passages_equal_a_scan_of_all_windows(spark, step):
    common = prose(9, 60)
    rows = [*texts(), *(f"{prose(s, 30 + s)} {common[s % 7:len(common) - s % 11]} {prose(s + 99, 20)}" for s in range(20, 60))]
    data = [(t or "").encode() for t in rows]
    seen = {}
    for d in data:
        for i in range(len(d) - 199):
            seen[d[i:i + 200]] = seen.get(d[i:i + 200], 0) + 1
    docs = documents(spark, rows).selectExpr("doc_id", "text", "'x' as text_key", "1 as spans")
    got = {r.doc_id: r for r in suffix_dedup.without_repeats(spark, docs, step=step).collect()}
    if step == 24:
        nameless = suffix_dedup.without_repeats(spark, docs.withColumn("doc_id", F.lit(None).cast("bigint")))
        assert sorted(bytes(r.kept) for r in nameless.collect()) == sorted(bytes(r.kept) for r in got.values())
    for n, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = True
        assert bytes(got[n].kept) == bytes(b for b, g in zip(d, gone, strict=True) if not g)
        assert got[n].n_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_secrets_are_found_and_masked(spark):
    # All values are made up for the test.
    key = hashlib.sha256(b"made up").hexdigest()[:40]
    rows = [None, "", f'é password = "{key}" ok', "Secret:short token=abcdef1", "AKIA" + "ABCD1234" * 2, "the quick brown fox",
            "/usr/share/documentation/readme-2024-01-05", "Zk3vQ9xLw7Tn2RbY8mHc5PfJ4sDg6VaE1uKi0oXq"]
    docs = documents(spark, rows)
    got = {r.doc_id: r for r in secret_scan.scan(docs, {0: 3.0, 1: 3.0, 2: 3.0}).collect()}
    assert [got[i].spans for i in (0, 1, 5, 6)] == [""] * 4
    assert got[2].spans == f"assign:2:{2 + 12 + 40},hex:14:54"
    assert got[3].spans == "assign:13:26" and got[4].spans == "access:0:20"
    assert got[7].spans == "random:0:40"
    assert got[2].base_sha256 == hashlib.sha256(got[2].spans.encode()).hexdigest()
    clean = {r.doc_id: r.text for r in secret_scan.redacted(docs, {}).collect()}
    assert clean[0] is None and clean[2] == 'é [SECRET]" ok' and clean[5] == rows[5]


def test_languages_of_held_out_texts(spark):
    kinds = {"aa": ["bado", "kelu", "mira"], "bb": ["zwist", "krant", "blorf"]}
    rng = np.random.default_rng(0)
    rows = [(i, " ".join("".join(rng.choice(kinds[k], 2)) for _ in range(40)), k) for i in range(60) for k in kinds]
    train = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(train)
    asked = [(0, "badokelu miramira kelubado"), (1, "zwistkrant blorfblorf"), (2, None), (3, "12 !"), (4, "xqjxq wwvyy qqjhx " * 40)]
    got = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [got[i].lang_pred for i in range(4)] == ["aa", "bb", "und", "und"]
    assert [got[i].accepted for i in range(5)] == [True, True, False, False, False]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_languages_of_few_or_no_labelled_texts(spark):
    schema = "doc_id long, text string, lang string"
    asked = spark.createDataFrame([(1, "bado"), (2, None)], "doc_id long, text string")
    for rows, want in (([], "und"), ([(1, "12", "aa")], "und"), ([(1, "bado kelu", "aa")], "aa"), ([(7, "bado", None)], "und")):
        found = language_id.identify(asked, language_id.train(spark.createDataFrame(rows, schema))).collect()
        assert [r.lang_pred for r in found] == [want, "und"]


@pytest.mark.parametrize("record,turns", [
    ({"messages": [{"role": "user", "content": "\\### <a>"}, {"role": "assistant", "content": "</turn> \\b"}]},
     [("user", "\\### <a>"), ("assistant", "</turn> \\b")]),
    ({"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": None}]}, [("user", "q"), ("assistant", "")]),
    ({"instruction": "do", "input": "this", "output": "done"}, [("user", "do\nthis"), ("assistant", "done")]),
    ({"messages": []}, []),
    ({"messages": [{"role": "user", "content": "a"}, {"role": "assistant"}]}, [("user", "a"), ("assistant", "")]),
    ({"messages": [{"role": "user", "content": 5}]}, None),
    ({"unknown": 1}, None),
])
def test_chats_of_any_layout_read_back(spark, record, turns):
    rows = spark.createDataFrame([(1, json.dumps(record)), (2, None), (3, "{")], "id long, record string")
    got = {r.id: r for r in chat_format.format_chats(rows, "id").collect()}
    assert got[2].chat is None and got[3].chat is None
    if turns is None:
        assert got[1].chat is None
        return
    assert chat_format.read_turns(got[1].chat) == turns
    loss = [chat_format.unescaped(got[1].chat[a:b]) for a, b in zip(got[1].loss_starts, got[1].loss_ends, strict=True)]
    assert loss == [text for role, text in turns if role == "assistant"]


def test_vector_searches(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 8))
    vectors[1000:1100] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3001, None), (3002, [float("nan")] * 8), (3003, [None] * 8), (3004, [0.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = table.filter("vec_id % 100 = 0")
    whole = np.floor(64 * np.vstack([vectors, np.zeros(8)]))
    ids = np.r_[np.arange(3000), 3004]
    exact = {}
    for r in exact_top_k(table, asked).collect():
        exact.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    close = {}
    for r in nearest(table, asked).collect():
        close.setdefault(r.query_id, set()).add(r.vec_id)
    hits = []
    for q in range(0, 3000, 100):
        order = [i for i in np.lexsort((ids, -(whole @ whole[q]))) if ids[i] != q][:20]
        assert [exact[q][k + 1] for k in range(20)] == [(ids[i], whole[i] @ whole[q]) for i in order]
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits.append(len(close[q] & set(np.argsort(-scores, kind="stable")[:20])) / 20)
    assert np.mean(hits) >= 0.9


def test_empty_tables(spark):
    docs = documents(spark).limit(0)
    path = shared_dir(spark, "test_token_files")
    write_token_files(docs, path, tokenizer("word_bpe_49k.json"))
    assert token_digests(spark, path).count() == 0
    assert pack_documents(spark, docs, tokenizer("byte_bpe_50k.json")).count() == 0
    assert near_dup.near_duplicates(spark, docs).count() == 0
    assert suffix_dedup.without_repeats(spark, docs).count() == 0
    assert secret_scan.scan(docs, secret_scan.discovery_limits(docs)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert exact_top_k(vectors, vectors).count() == 0 and nearest(vectors, vectors).count() == 0
