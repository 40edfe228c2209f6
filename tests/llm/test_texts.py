"""Text operators against brute force, the tokenizers library and labelled texts."""

import json
import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roadlens.llm import bpe_codec, language_id, line_dedup, simhash, source_mix, token_counts, toxicity
from roadlens.operators.components import connected_components


def _texts(n=400):
    rng = random.Random(4)
    own = ["", " a", "don't you'll 'street 're'rx", "\n\n\n foo  bar \n x  ", "\t\t b　x", "a" * 3000,
           " <|endoftext|> hi<|endoftext|>", "naïve 日本語 😀 ١٢٣ ΣΑΣ é", "\x1c\x1d a\x85b"]
    return own + ["".join(rng.choice("abtsr ev'l \n.,1 2é😀<|dmAB") for _ in range(rng.randint(1, 60)))
                  for _ in range(n)]


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts, library = _texts(), Tokenizer.from_file(path)
    df = spark.createDataFrame([*enumerate(texts), (-1, None)], "id int, text string")
    got = {r.id: r.n_tokens for r in token_counts.count_tokens(df, path).collect()}
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert got == dict(enumerate(want)) | {-1: 0}


def _counter_and_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return token_counts.TokenCounter(token_counts.PairRanks(json.load(file))), Tokenizer.from_file(path)


@pytest.mark.parametrize("limits", [{"MAX_STATES": 10, "MAX_BYTE_STEPS": 10}, {"BLOCK_CHUNKS": 3}, {}])
def test_counts_don_t_depend_on_chunks_and_memory(monkeypatch, limits):
    """Short chunks, most of them inside runs, whose state maps must be composed."""
    for name, value in {"CHUNK_CHARS": 4, **limits}.items():
        monkeypatch.setattr(token_counts, name, value)
    counter, library = _counter_and_library()
    runs = ["a" * 901, "-" * 700, " " * 500 + "x", "\n" * 333, "'" * 400, "ab" * 450, "don't" * 99, "日本語中文" * 80,
            "internationalisation" * 30, "", "0123456789" * 50]
    texts = [*_texts(200), *runs, *reversed(runs)]
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert counter.count(texts).tolist() == want


def test_many_different_characters_need_little_memory():
    counter, library = _counter_and_library()
    counter.count(_texts(2000))
    text = "".join(map(chr, range(0x4E00, 0x4E00 + 4000)))
    tracemalloc.start()
    count = counter.count([text])[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == len(library.encode(text, add_special_tokens=False).ids)
    assert peak < 50e6


def test_ids_and_decoded_texts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts, library = _texts(), Tokenizer.from_file(path)
    df = spark.createDataFrame([*enumerate(texts), (-1, None)], "id int, text string")
    got = {r.id: r for r in bpe_codec.encode_and_decode(df, path).collect()}
    for i, e in enumerate(library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == e.ids
        assert got[i].decoded == library.decode(e.ids, skip_special_tokens=False)
    assert (bytes(got[-1].token_ids), got[-1].decoded) == (b"", "")


def test_languages_of_unseen_texts(spark):
    words = {"en": "the and of that with from this have were which", "de": "der und die das mit von nicht eine ist auch",
             "fr": "le et les des dans pour que une est avec"}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words[x].split(), k=rng.randint(3, 40))), x)
            for i, x in enumerate(list(words) * 60)]
    df = spark.createDataFrame(rows, "id long, text string, lang string")
    model = language_id.fit(df.where("id % 3 <> 1 or id < 60"), "id")
    found = language_id.identify(df, model)
    assert found.where("lang = lang_pred and not rejected").count() > 0.95 * len(rows)
    odd = spark.createDataFrame([(None,), ("",), ("12 .. 3",)], "text string")
    assert {tuple(r)[1:] for r in language_id.identify(odd, model).collect()} == {("und", 0.0, True)}


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 140)] + [(7, 7), (900, 900)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


@pytest.mark.parametrize("most", [50_000, 20])
def test_near_fingerprints_equal_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(simhash, "MAX_TRIE", most)
    rng = np.random.default_rng(3)
    prints = {0}
    for centre in rng.integers(0, 2 ** 63, 20).tolist():
        for _ in range(20):
            mask = sum({1 << int(b) for b in rng.integers(0, 63, rng.integers(0, 9))})
            prints.add(centre ^ mask)
    order = sorted(prints)
    groups = simhash.LinkedSet(len(order))
    for i, a in enumerate(order):
        for j in range(i):
            if (a ^ order[j]).bit_count() <= 4:
                groups.link(i, j)
    df = spark.createDataFrame([(p,) for p in order], "fp long")
    got = {r.node: r.component for r in connected_components(simhash.near_links(df, 4)).collect()}
    assert [got.get(p, p) for p in order] == [order[groups.root(i)] for i in range(len(order))]


def test_repeated_passages_go_and_the_first_stays(spark):
    rng = random.Random(2)
    sentence = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(9)).capitalize() + "."
    passage = " ".join(sentence() for _ in range(12))
    rows = [(i, f"{sentence()} {sentence()}\n{passage} {sentence()}") for i in range(5)]
    clean = [(i, " ".join(sentence() for _ in range(6))) for i in range(5, 9)]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_chunks(
        spark.createDataFrame(rows + clean, "doc_id long, text string")).collect()}
    assert all(got[i].text == text and not got[i].removed_chunks for i, text in [rows[0], *clean])
    for i, text in rows[1:]:
        assert got[i].removed_chunks and len(got[i].text) < 0.65 * len(text)


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_short_passages_go_whole_from_other_texts(spark):
    rng = random.Random(4)
    sentence = lambda: _words(rng, 10).capitalize() + ". "
    passage = "".join(sentence() for _ in range(5))
    around = [("".join(sentence() for _ in range(i % 4)), "".join(sentence() for _ in range(6))) for i in range(30)]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_chunks(spark.createDataFrame(
        [(i, a + passage + b) for i, (a, b) in enumerate(around)], "doc_id long, text string")).collect()}
    assert got == {i: a + passage * (i == 0) + b for i, (a, b) in enumerate(around)}


def test_the_least_length_is_that_of_the_whole_passage(spark):
    rng = random.Random(5)
    menu = "".join(_words(rng, 2) + "\n" for _ in range(40))
    short = "".join(_words(rng, 2) + "\n" for _ in range(3))
    texts = [f"{_words(rng, 9)}\n{part}{_words(rng, 9)}" for part in [menu] * 3 + [short] * 3]
    got = [r.text for r in line_dedup.remove_repeated_chunks(spark.createDataFrame(
        [*enumerate(texts)], "doc_id long, text string")).orderBy("doc_id").collect()]
    assert got == [texts[0], *(t.replace(menu, "") for t in texts[1:3]), *texts[3:]]


def test_toxic_terms_are_learned_and_misspellings_found():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("aeioulmnrst", k=6))
    texts, toxic = [], []
    for i in range(600):
        words = [word() for _ in range(40)]
        if i % 4 == 0:
            words[5:5] = rng.choices(["blockhead", "dimwit"], k=3)
        texts.append(" ".join(words))
        toxic.append(int(i % 4 == 0))
    model = toxicity.train(texts, toxic)
    assert model.score("you are a blockhead and a dimwit") > 0.5 > model.score("a quiet sentence") == model.score(None)
    trie = toxicity.Trie(["dimwit"], ["block"])
    assert [trie.distance(w) for w in ("dimwit", "dimwt", "dimmwit", "dimvit", "dmvit", "blocks", "blck", "")] == [
        0, 1, 1, 1, 2, 0, 2, 2]


def test_targets_are_shared_by_weight_up_to_the_limit():
    assert source_mix.water_fill([10, 100, 100], [5, 2, 1], 210, 3) == [30, 120, 60]
    assert source_mix.water_fill([], [], 0, 3) == []


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(0, 60), "abc"[min(i % 7, 2)]) for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = source_mix.plan_mix(df, [5.0, 2.0, 1.0]).collect()
    assert len(plan) == 900 and max(len(r.shards) for r in plan) <= 3
    for source in "abc":
        own = [r for r in plan if r["_source"] == source]
        assert abs(sum(r.size * len(r.shards) for r in own) - own[0].target) <= 60
    assert source_mix.mix(df, [5.0, 2.0, 1.0]).count() == sum(len(r.shards) for r in plan)


def test_a_very_large_block_does_not_end_the_draw():
    words = {0: 10_000} | {b: 100 for b in range(1, 31)}
    for seed in range(20):
        drawn, part, rest = source_mix.Source("a", 13_000, 2_050.0, 31, words).draws(np.random.default_rng(seed))
        assert sum(words[b] for _, b in drawn if b != part) == 2_000 and part > 0 and rest == 50


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    rng = random.Random(8)
    a, b, c, d = (_words(rng, 60) for _ in range(4))
    rows = [(None, a), (None, b), (None, b), (1, c), (1, c), (2, c), (None, c), (3, d), (3, d + " ")]
    got = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted((r.text.strip(), r.doc_id) for r in got.collect()) == sorted([(a, None), (b, None), (c, 1), (d, 3)])


def test_large_shards_are_split_without_changing_the_mix(spark, monkeypatch):
    df = spark.createDataFrame([(i, "w " * (i % 50), "ab"[i % 2]) for i in range(400)],
                               "doc_id long, text string, source string")
    taken = []
    for limit in (source_mix.SHARD_WORDS, 1000):
        monkeypatch.setattr(source_mix, "SHARD_WORDS", limit)
        taken.append({r["_key"]: r.shards for r in source_mix.plan_mix(df, [5.0, 2.0]).collect()})
    whole, split = taken
    assert {k: len(v) for k, v in whole.items()} == {k: len(v) for k, v in split.items()}
    assert len({h for v in split.values() for h in v}) > len({h for v in whole.values() for h in v})


def test_odd_rows_have_defined_results(odd_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = language_id.fit(odd_documents, "doc_id")
    scorer = toxicity.fit(odd_documents, odd_documents.select("doc_id", F.lit(None).cast("int").alias("toxic")), "doc_id")
    for rows in (odd_documents, odd_documents.limit(0)):
        n = rows.count()
        assert language_id.identify(rows, model).count() == n
        assert toxicity.score_toxicity(rows, scorer).where("score between 0 and 1").count() == n
        assert bpe_codec.encode_and_decode(rows, path).count() == n
        assert line_dedup.remove_repeated_chunks(rows).exceptAll(rows.withColumn("removed_chunks", F.lit(0))).count() == 0
        assert source_mix.plan_mix(rows, [5.0, 2.0, 1.0]).count() == n
        groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(rows).collect()}
        assert groups == ({0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7} if n else {})


@pytest.mark.parametrize("text", [None, "", "½ ² ① 12", "_ 3", "\n"])
def test_texts_without_letters_have_no_language(text):
    assert language_id.train(["ein Wort", "one word"], ["de", "en"]).predict(text) == ("und", 0.0)


def test_rare_languages_are_learned_within_the_row_limit(spark):
    # Made-up languages: each has a letter of its own.
    rows = [(i, chr(97 + i % 20) * 5, f"l{i % 20}") for i in range(2000)] + [(9999, "zzzz zz", "rare")]
    model = language_id.fit(spark.createDataFrame(rows, "id int, text string, lang string"), "id", max_rows=210)
    assert len(model.languages) == 21 and model.predict("zzzz")[0] == "rare"


def test_further_columns_keep_their_values_whatever_their_names(spark, odd_documents):
    names = ["language", "coded", "own", "turn", "SHARD", "order", "shards", "_key", "_source"]
    df = odd_documents.drop("score").withColumns({n: F.concat(F.lit(n), F.col("doc_id")) for n in names})
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = language_id.train(["the cat is here", "der Hund ist da"] * 20, ["en", "de"] * 20)
    for found in (language_id.identify(df, model), bpe_codec.encode_and_decode(df, vocabulary),
                  simhash.near_duplicates(df), source_mix.mix(df, [1.0])):
        rows = found.select("doc_id", *names).distinct().collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)


def test_rows_that_share_a_key_share_a_fingerprint(spark):
    df = spark.createDataFrame([(1, "one two three four five"), (1, "six seven eight nine ten"), (2, None)],
                               "doc_id long, text string")
    prints = [simhash.near_duplicates(df.where(F.col("text") == t)).first().fingerprint
              for t in ("one two three four five", "six seven eight nine ten")]
    rows = [r.fingerprint for r in simhash.near_duplicates(df).where("doc_id = 1").collect()]
    assert rows == [min(prints)] * 2
