"""Exact copies, filter overlaps and conversation repairs against plain models, on rows made up for the test."""

import random
import re
from collections import defaultdict
from functools import lru_cache
from hashlib import sha256
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from millrace.llm.conversation_repair import SPILL_BYTES, _Repair, repair_conversations
from millrace.llm.exact_duplicates import exact_duplicates, recipes
from millrace.llm.filter_audit import filter_audit
from millrace.llm.quoted_questions import quoted_questions

WHITE = " \t\n\v\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def bare(text):
    return "".join(WORD.findall(text or ""))


@pytest.fixture(scope="module")
def copies(spark):
    """Copies with other white space, texts that differ late or early, odd and very long texts."""
    rng = random.Random(7)
    long = "".join(rng.choices("abcdé語😀,. \n", k=60_000))
    texts = [None, "", " \n\t", "a b", "ab", "a b", "x" * 9000, "x" * 9001, long, long + "!", "!" + long, long.replace(" ", "\n ")]
    texts += [" ".join(rng.choices(["one.", "two,", "three"], k=rng.randint(1, 4))) for _ in range(60)] + ["hot copy"] * 300
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "ab", "clash"), (3, "a b", "clash")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, keep_id string").repartition(5)


def test_exact_duplicates_equal_plain_grouping(copies):
    rows, df = copies
    groups = defaultdict(list)
    for key, text, _ in rows:
        groups[bare(text)].append((-len(text or ""), key is None, key))
    found = exact_duplicates(df).collect()
    assert len(found) == len(rows)
    texts = {(key, sha256(bare(text).encode()).hexdigest()): text for key, text, _ in rows}
    for r in found:
        text = texts[r.doc_id, r.text_sha256]
        first = min(groups[bare(text)])
        assert (r.keep_id, r.group_size) == (first[2], len(groups[bare(text)]))
        assert r.kept == ((-len(text or ""), r.doc_id is None, r.doc_id) == first)


def test_recipes_tell_texts_apart_though_identifiers_collide(copies):
    rows, df = copies
    found = recipes(df.select(F.col("doc_id").alias("id"), "text"), identify=lambda chunk: F.xxhash64(chunk) % 2).collect()
    assert any(r.disputed for r in found)
    assert len({(tuple(r.chunk_ids), tuple(r.disputed)) for r in found}) == len({bare(t) for _, t, _ in rows})


def test_exact_duplicates_of_an_empty_table(copies):
    assert exact_duplicates(copies[1].limit(0)).count() == 0


def plain_audit(rows, labels):
    """Applies the five filters in every order to every row, one after the other."""
    good = {k for k, q, _ in labels if q == 1}
    toxic = {k for k, _, t in labels if t == 1}
    counts = defaultdict(lambda: [0] * 6)
    removals = defaultdict(int)
    for key, text, lang in rows:
        text, lang, words = text or "", lang or "", WORD.findall(text or "")
        fails = "".join(name for name, failed in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": any((t or "") == text and k is not None and (key is None or k < key) for k, t, _ in rows)}.items() if failed)
        for order in map("".join, permutations("ABCDE")):
            at = min(map(order.index, fails), default=5)
            for step, name in enumerate(order):
                count = counts[lang, order, step + 1]
                count[0] += at > step
                count[1] += at == step
                count[2] += name in fails and at < step
                count[3] += fails == name
                count[4] += at == step and key in good
                count[5] += at == step and key in toxic
            if fails:
                removals[lang, order[at]] += 1
    return {k: (*c, removals[k[0], k[1][k[2] - 1]]) for k, c in counts.items()}


def test_filter_audit_equals_applying_every_order(spark):
    rng = random.Random(3)
    texts = [None, "", "all CAPITALS", "5 % off"] + [
        " ".join(f"{rng.choice(['w', 'W'])}{rng.randint(0, rng.choice([40, 4000]))}{rng.choice(['', '', '', '$'])}"
                 for _ in range(rng.randint(90, 130))) for _ in range(25)]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in range(80)] + [(None, "", "en")]
    rows += rows[5:7]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 90, 2)]
    found = filter_audit(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, mask int"),
                         spark.createDataFrame(labels + labels[:3], "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == plain_audit(rows, labels)
    assert len(found) == 3 * 120 * 5


def plain_repair(rows):
    """Counts and the cheapest edits of one conversation by trying all of them from the end."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", r[2] or " "))
    turns = [t for t, *_ in rows if t is not None]
    rows = [(role or " ", text or " ") for _, role, text in rows]
    faults = ["blank" if not text.strip(WHITE) else "duplicate" if row in rows[:i]
              else "truncated" if text.rstrip(WHITE)[-1] not in ".!?" else None for i, row in enumerate(rows) for text in row[1:]]

    @lru_cache(None)
    def best(i, so_far, inserted):
        """Cost, edits and lines after row `i`, where the kept roles so far end with `so_far`."""
        options = []
        if i == len(rows) and so_far in ("", "a"):
            options.append((0, "", ()))
        if inserted < 3:
            role = "assistant" if so_far == "u" else "user"
            cost, edits, lines = best(i, role[0], inserted + 1)
            options.append((cost + 3, "I" + edits, (f"{role}:", *lines)))
        if i < len(rows):
            cost, edits, lines = best(i + 1, so_far, 0)
            options.append((cost + 4, "D" + edits, lines))
            if faults[i] not in ("blank", "duplicate"):
                for letter, role in (("K", rows[i][0]), ("R", "user"), ("R", "assistant")):
                    if so_far + role[0] in ("s", "u", "su", "ua", "au"):
                        cost, edits, lines = best(i + 1, role[0], 0)
                        cost += 3 * (letter == "R") + 3 * (faults[i] == "truncated")
                        options.append((cost, letter + edits, (f"{role}:{rows[i][1]}", *lines)))
        return min(options, default=(10 ** 6, "", ()))

    cost, audit, lines = best(0, "", 0)
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
            cost, audit, sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_equal_the_best_of_all_edits(spark):
    rng = random.Random(11)
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(["system", "user", "user", "assistant", "assistant", None]),
             rng.choice(["Made up.", "Cut off", "Why?\n", "Yes!", "So. And", "", " \n", None, "Größe 語."]))
            for c in range(300) for _ in range(rng.randint(1, 10))] + [(None, 1, "user", "Hi.")]
    found = repair_conversations(spark.createDataFrame([(*r, 1) for r in rows],
                                                       "conv_id long, turn long, role string, text string, id int"))
    own = defaultdict(list)
    for conversation, *row in rows:
        own[conversation].append(tuple(row))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {c: plain_repair(r) for c, r in own.items()}
    assert repair_conversations(found.sparkSession.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_the_way_back_through_a_giant_conversation_is_spilled():
    repair = _Repair()
    pairs = SPILL_BYTES // 4
    repair.add("assistant", "Made up.", "")
    for i in range(pairs):
        repair.add("user", f"{i}?", "")
        repair.add("assistant", f"{i}.", "duplicate" if i == 5 else "")
    lines = ["user:", "assistant:Made up."] + [f"{r}:{i}{m}" for i in range(pairs) for r, m in (("user", "?"), ("assistant", "."))]
    lines[2 + 2 * 5 + 1] = "assistant:"
    cost, audit, digest = repair.finish()
    assert (cost, audit.replace("K", "")) == (10, "IDI")
    assert digest == sha256("\n".join(lines).encode()).hexdigest()


def plain_edits(question, words):
    """Fewest edits from the question to any stretch of the words, by the whole table."""
    row = [0] * (len(words) + 1)
    for i, q in enumerate(question, 1):
        new = [i]
        for j, w in enumerate(words, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (q != w)))
        row = new
    return min(row)


def test_quoted_questions_equal_a_full_alignment(spark):
    rng = random.Random(8)
    pool = ["Abc", "дом", "été", "7", "山", "川", "x1"]
    questions = {i: rng.choices(pool, k=rng.choice([0, 1, 4, 5, 9, 12, 20])) for i in range(30)}
    questions[30] = questions[29]
    texts = {}
    for i in range(120):
        quote = list(questions[rng.randrange(30)])
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(quote))
            quote[at:at + rng.randint(0, 1)] = rng.choices(pool + ["new"], k=rng.randint(0, 1))
        texts[i] = rng.choices(["other", "дом", "山"], k=rng.randint(0, 15)) + quote + rng.choices(["Abc", "7", "o"], k=rng.randint(0, 15))
    marks = lambda words: "".join(w.upper() + rng.choice([" ", "\n", "—", " “", "’ "]) for w in words)
    found = quoted_questions(spark.createDataFrame([(i, marks(t), 1) for i, t in texts.items()] + [(500, None, 1)], "note_id long, text string, edits int"),
                             spark.createDataFrame([(i, " ".join(q)) for i, q in questions.items()], "item_id long, question string"))
    lower = lambda words: [w.lower() for w in words]
    expected = {(t, q, plain_edits(lower(question), lower(words))) for t, words in texts.items() for q, question in questions.items() if question}
    assert {tuple(r) for r in found.collect()} == {(t, q, e) for t, q, e in expected if e <= len(questions[q]) // 5}
