"""Corpus operators against plain models and the tokenizer libraries, on texts made up for the test."""

import itertools
import os
import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from millrace.llm import (attention, decontamination, language_model, near_duplicates, piece_codec, quality,
                          sharding, token_count, token_files, toxicity, url_filter)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ["ka", "lo", "mi", "ru", "té", "so", "Na", "vi"]
ODD = [None, "", "   \n\t", "one", "Ünï  cödé x\n\nx", "a\x00b <|endoftext|> c", "日本語 テスト 😀", "it's 12,5% OK!!"]


def words(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Random texts, near and exact copies of some, odd texts, a very long one and a repeated row."""
    rng = random.Random(4)
    texts = list(ODD)
    for _ in range(25):
        base = words(rng, rng.randint(20, 120))
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 4):
            copy = list(base)
            for at in rng.sample(range(len(copy)), edits):
                copy[at] = "new" + copy[at]
            texts.append("\n".join(copy))
    texts.append(" ".join(words(rng, 20000)))
    rows = [(i, t, "clash", True) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[-3:-2], "doc_id long, text string, id string, kept boolean")
    return dict(enumerate(texts)), df


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shingles(text, n=4):
    found = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} or ({tuple(found)} if found else set())


def test_near_duplicates_equal_all_pairs(corpus):
    texts, df = corpus
    sets = {i: shingles(t) for i, t in texts.items()}
    lowest = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    rows = near_duplicates.near_duplicates(df).collect()
    assert len(rows) == len(texts) + 1 and links
    for r in rows:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), lowest[r.doc_id], lowest[r.doc_id] == r.doc_id)


def test_quality_counts(corpus):
    texts, df = corpus
    for r in quality.repetition_quality(df).collect():
        text = texts[r.doc_id] or ""
        found = WORD.findall(text)
        often = Counter(zip(found, found[1:], found[2:]))
        inside = {j for i, w in enumerate(zip(found, found[1:], found[2:])) if often[w] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(found) < 50 or 100 * len(inside) > 50 * len(found)) and not (r.base_failed and r.kept)


def test_token_counts_equal_the_library(corpus):
    texts, df = corpus
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    for r in token_count.count_tokens(df, tokenizer("word_bpe_49k.json")).collect():
        text = texts[r.doc_id] or ""
        assert (r.n_tokens, r.n_bytes) == (len(library.encode(text, add_special_tokens=False).ids), len(text.encode()))


def test_token_files_round_trip(spark, corpus, tmp_path):
    texts, df = corpus
    library, folder = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), tmp_path.as_uri()
    files = token_files.write_token_files(df.dropDuplicates(["doc_id"]), folder, tokenizer("byte_bpe_50k.json"), 0, rows_per_file=40)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts.items()}
    start = 0
    for r in token_files.read_documents(files, folder, token_files.ids_crc32).orderBy("key").collect():
        assert (r.start, r.n_tokens, r.summary) == (start, len(ids[r.key]), token_files.ids_crc32(np.array(ids[r.key])))
        start += r.n_tokens
    stream = [x for i in sorted(ids) for x in ids[i]]
    first = token_files.TokenFile(folder, files.orderBy("part").first()["name"])
    assert first.sequence(1)[0].tolist() == stream[token_files.SEQUENCE:2 * token_files.SEQUENCE]


def test_very_long_white_space_is_encoded_like_any_other():
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = token_files.Encoder(f.read(), "<u2")
    for text in (" " * 2_000_000, "a" + "\n" * 1_500_000 + "b", "x " * 20_000):
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_pieces_equal_the_library_and_point_at_their_bytes(corpus):
    texts, df = corpus
    library = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    for r in piece_codec.encode_pieces(df, tokenizer("piece_bpe_32k.model")).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode(text) and r.decoded == library.decode(r.ids)
        if r.ids:
            assert r.starts[0] == 0 and r.ends[-1] == len(text.encode()) and r.starts[1:] == r.ends[:-1]


def test_a_new_shard_only_takes_rows_for_itself(corpus):
    rows = sharding.shard_plan(corpus[1], [1.0] * 4).collect()
    assert all(r.grown_shard in (r.shard, 4) for r in rows)
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_shards_follow_their_weights(spark):
    counts = dict(spark.range(20000).select(sharding.shard_of(F.col("id"), [1, 3]).alias("s")).groupBy("s").count().collect())
    assert 0.72 < counts[1] / 20000 < 0.78


def test_misspelt_terms_and_context():
    automaton = toxicity.TermAutomaton(["moron", "scum"], stems=["clow"])
    assert [automaton[w] for w in ("moron", "morron", "mron", "morom", "oron", "scumm", "clowns", "melon", "")] == [2, 1, 1, 1, 0, 0, 2, 0, 0]
    abuse, quote = (toxicity.measures(t, automaton) for t in ("you are a moron", 'he said the word "moron" is old'))
    assert abuse[2] > quote[2] and (abuse[3], quote[3]) == (0, 1) and toxicity.measures("", automaton) == (0, 0, 0, 0)


def test_disguised_terms():
    automaton = toxicity.TermAutomaton(["moron", "idiot", "scum", "trash", "stupid"], usual=["crash"])
    # Spellings made up for the test.
    for text in ("m0ron", "id1ot", "1d10t!", "$tupid", "5cum", "tr@sh", "idoit", "diiot", "noron", "sucm", "you!idiot", "idiot2"):
        assert toxicity.measures(f"what a {text}, really", automaton)[2] > 0, text
    for text in ("crash", "cr4sh", "2024", "mp3", "a1", "melon", "so!", "$100"):
        assert toxicity.measures(f"what a {text}, really", automaton) == (0, 0, 0, 0), text


def test_toxicity_learns_terms_from_labels(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(words(rng, 30) + ["grobnik"] * (i % 5 == 0)), int(i % 5 == 0)) for i in range(200)]
    df = spark.createDataFrame(rows + [(200, None, 0), (201, "", 0)], "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(df.drop("toxic"), df.drop("text"), may_learn=F.col("doc_id") < 150).collect()
    assert all(r.predicted == (r.doc_id % 5 == 0 and r.doc_id < 200) and 0 <= r.score <= 1 for r in found)


def test_leaks_with_other_values(spark):
    question = "Alice has 5 apples and gives Bob 3 of them then how many apples are left for the rest of them"
    texts = ["before " + question + " after", question.replace("Alice", "Carol").replace("5", "71"),
             question.replace("apples and", "pears and"), "nothing of the kind is here at all", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(9, question), (10, None), (11, "too short")], "item_id long, text string")
    rows = {r.doc_id: (r.item_id, r.changed) for r in decontamination.find_leaks(docs, items).collect()}
    assert rows == {0: (9, 0), 1: (9, 2), 2: (9, 0)}


def test_leaks_in_other_letter_case(spark):
    question = "Marie fährt mit Jonas über die Straße nach Köln und zählt dort 12 große Schiffe am Ufer"
    texts = ["so " + question.upper(), question.lower() + " ja", question.title(), question.lower().replace("12", "95")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(9, question)], "item_id long, text string")
    rows = {r.doc_id: (r.share, r.changed) for r in decontamination.find_leaks(docs, items).collect()}
    assert rows == {0: (1, 0), 1: (1, 0), 2: (1, 0), 3: (1, 1)}


def test_leaks_with_values_of_other_width(spark):
    train = "A train travels 60 km in 2 hours and then 90 km in 3 hours so what is its average speed"
    shop = "Alice sells 40 pens to Bob and then Bob sells half of them to Alice so how many has Bob now"
    plain = "which of the two old bridges over the river was built before the great flood"
    half = plain.split()[:7], plain.split()[7:]
    texts = [train.replace("60", "62.5").replace("2 ", "2.5 ").replace("90", "90.5").replace("3 ", "3.5 "),
             "Question: " + shop.replace("Bob", "Carol Ann Lee").replace("40", "1,250"),
             " ".join([*half[0], "very", *half[1]]), shop.replace("Bob", "Dan", 1).replace("to Alice", "to Eve"),
             train.replace("60", "7") + " " + train.replace("60", "1,000.5")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, train), (2, shop), (3, plain)], "item_id long, text string")
    rows = {r.doc_id: (r.item_id, r.share, r.changed) for r in decontamination.find_leaks(docs, items).collect()}
    assert {k: rows[k] for k in (0, 1, 2, 4)} == {0: (1, 1, 4), 1: (2, 1, 2), 2: (3, 1, 0), 4: (1, 1, 1)}


def test_leaks_in_any_script_and_with_other_marks(spark):
    items = {1: "小明有五個蘋果，給了小紅三個，他還剩幾個？", 2: "What is the capital city of France?", 3: "Where did Tom's brother put the old key",
             4: "Сколько яблок осталось у Маши после того как Петя взял себе три", 5: "กรุงเทพเป็นเมืองหลวงของประเทศไทย"}
    texts = {10: (1, "問題：小明有五個蘋果 給了小紅三個 他還剩幾個"), 20: (2, "“What is the capital city of France?”"),
             30: (3, "where did Tom’s brother put the old key"), 40: (4, items[4].replace("Маши", "Оли").replace("Петя", "Юра")),
             41: (4, items[4].upper()), 50: (5, "ถาม" + items[5] + "ใช่ไหม"), 60: (None, "完全不同的一句話，沒有任何題目在裡面。"),
             21: (2, unicodedata.normalize("NFD", "Was “What—is the capital city of France” asked?"))}
    docs = spark.createDataFrame([(i, t, 1) for i, (_, t) in texts.items()] * 2, "doc_id long, text string, item_id int")
    found = decontamination.find_leaks(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted((i, q) for i, (q, _) in texts.items() if q)


def test_leaks_equal_a_plain_search_for_copies(spark):
    rng = random.Random(9)
    letters = ["ab", "Ba", "де", "Ёж", "山", "川", "ü", "7"]
    make = lambda n: [rng.choice(letters) + rng.choice(letters) for _ in range(n)]
    items = {i: " ".join(make(rng.randint(8, 14))) for i in range(40)}
    texts = {i: " ".join([*make(rng.randint(0, 30)), *(items[rng.randrange(40)].split() if i % 2 else []), *make(rng.randint(0, 30))])
             for i in range(100)} | {100: " ".join(make(30_000) + [items[5]])}
    found = decontamination.find_leaks(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                                       spark.createDataFrame(list(items.items()), "item_id long, text string"))
    whole = {(r.doc_id, r.item_id) for r in found.collect() if r.share == 1 and r.changed == 0}
    assert whole >= {(d, i) for d, t in texts.items() for i, q in items.items() if f" {q} " in f" {t} "}


def test_urls_by_rule_and_by_links(spark):
    link = '<a href="https://{}/x">'.format
    pages = [(1, "http://good.com/a", link("Friend.org") * 2), (2, "https://friend.org/b?x", ""), (3, "http://bad.net/es/1", ""),
             (4, "http://farm.org/1#t", link("bad.net")), (5, None, None), (6, "no scheme", ""), (7, "http://good.com", ""),
             (8, "HTTP://WWW.Example.com/en/1", "")]
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: tuple(r)[1:] for r in url_filter.judge_pages(df, rules).collect()}
    assert rows == {1: ("good.com", "/a", "com/", "allow"), 2: ("friend.org", "/b", None, "allow"),
                    3: ("bad.net", "/es/1", "net/es/", "block"), 4: ("farm.org", "/1", None, "block"),
                    5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("good.com", "", None, "allow"),
                    8: ("www.example.com", "/en/1", "www.example.com/en/", "allow")}


def test_attention_gradient_and_windows():
    rng = np.random.default_rng(0)
    pairs = np.unique(rng.integers(0, 2000 * 2000, 9000))
    vocabulary = attention.Vocabulary(2000, pairs // 2000, pairs % 2000, rng.integers(1, 50, len(pairs)), 90)
    every = np.arange(2000)
    for before in (0, 7, 1999):
        after = np.exp(vocabulary.log_after(np.full(2000, before), every))
        assert after.sum() == pytest.approx(1)
        assert np.bincount(vocabulary.classes, after, attention.CLASSES) == pytest.approx(vocabulary.shares[before], rel=1e-4)
    model = attention.Attention(attention.Attention.new().flat.astype(np.float64))
    ids, cuts = rng.integers(0, 2000, 120), np.array([0, 50, 50, 120])
    before, wanted, scored, text = attention.windows(ids, cuts, vocabulary)
    assert np.bincount(text, scored.sum(1), 3).tolist() == [50, 0, 70]
    later = np.append(False, text[1:] == text[:-1])
    assert later.any() and not scored[later, :attention.WINDOW // 2].any()
    real = np.flatnonzero(scored)
    inputs, shares = vocabulary.inputs[before], vocabulary.shares[before.ravel()[real]].astype(np.float64)
    loss = lambda w: -attention.Attention(w).log_gains(inputs, wanted.ravel()[real], shares, real).mean()
    slope = model.gradient(inputs, wanted.ravel()[real], shares, real)
    safe = model._forward(inputs, wanted.ravel()[real], shares, real, safe=True)
    assert safe[-3] - np.log(safe[-1][:, 0]) == pytest.approx(model.log_gains(inputs, wanted.ravel()[real], shares, real))
    for i in np.argsort(-np.abs(slope))[:200:9]:
        step = np.zeros_like(slope)
        step[i] = 1e-5
        assert abs((loss(model.flat + step) - loss(model.flat - step)) / 2e-5 - slope[i]) < 1e-6


def test_attention_learns_from_every_training_text(corpus, monkeypatch):
    texts, df = corpus
    learned = []
    monkeypatch.setattr(language_model, "_learn", lambda chosen, model, vocabulary, start: (
        learned.extend(r.id for r in chosen.collect()), start)[1])
    language_model.score_language(df, tokenizer("piece_bpe_32k.model"), F.col("doc_id") % 3 > 0)
    assert set(learned) == {i for i in texts if i % 3}


def test_scores_do_not_depend_on_which_pairs_are_common(corpus, monkeypatch):
    found = []
    for most in (1_000_000, 40, 0):
        monkeypatch.setattr(language_model, "COMMON_PAIRS", most)
        rows = language_model.score_language(corpus[1], tokenizer("piece_bpe_32k.model"), F.col("doc_id") % 3 > 0).collect()
        found.append({r.doc_id: r.score for r in rows})
    assert found[1] == pytest.approx(found[0], rel=1e-4) and found[2] == pytest.approx(found[0], rel=1e-4)


def test_word_frequency_scores(corpus, monkeypatch):
    texts, df = corpus
    monkeypatch.setattr(language_model, "COMMON_WORDS", 50)
    tokens = {i: [*WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)})), None] for i, t in texts.items()}
    counts = Counter(t for i, ts in tokens.items() if i % 3 for t in ts)
    total, distinct = sum(counts.values()), len(counts)
    rows = language_model.score_language(df.dropDuplicates(["doc_id"]), tokenizer("piece_bpe_32k.model"), F.col("doc_id") % 3 > 0)
    for r in rows.collect():
        own = tokens[r.doc_id]
        expected = sum(np.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(expected) and r.score < 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for found in (near_duplicates.near_duplicates(docs), quality.repetition_quality(docs), sharding.shard_plan(docs, [1, 1]),
                  toxicity.score_toxicity(docs, labels), decontamination.find_leaks(docs, items), url_filter.judge_pages(pages, []),
                  language_model.score_language(docs, tokenizer("piece_bpe_32k.model"), F.lit(True))):
        assert found.count() == 0
