"""Personal data, text quality, source mixture, chat windows and the whole
pipeline against plain versions.  All names, numbers, addresses and chat turns
here are made up for the tests."""

import hashlib
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import chat, mixing, perplexity, pii
from ledgerlens.llm.tokens import Vocabulary, vocabulary_path

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text):
    found = [("email", *m.span()) for m in EMAIL.finditer(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
        total = sum(d if i % 2 == 0 else (2 * d if d < 5 else 2 * d - 9) for i, d in enumerate(reversed(digits)))
        if 14 <= len(digits) <= 19 and total % 10 == 0:
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], pii.KINDS.index(s[0])))


def test_base_spans_equal_plain_patterns():
    chance = random.Random(3)
    signs = [*"0149 .-@+()ab_%é", "4111111111111111", "1.2.3.4", "a@b.co", "+1 (348) 555-4265", "255.", "@b.c"]
    for _ in range(20000):
        text = "".join(chance.choices(signs, k=chance.randint(0, 14)))
        assert [s for s in pii.find_spans(text) if s[0] in pii.BASE_KINDS] == plain_spans(text), text


def test_added_spans_and_long_texts():
    text = 'IBAN: DE89 3704 0044 0532 0130 00, token = "4aee78f0160c35eb54cd" see https://joe:pw@host.example/x or https://host.example'
    assert [text[a:b] for k, a, b in pii.find_spans(text)] == [
        "DE89 3704 0044 0532 0130 00", "4aee78f0160c35eb54cd", "https://joe:pw@host.example", "pw@host.example"]
    assert pii.find_spans("The account of the token error is in the password section.") == []
    assert pii.redact(text, pii.find_spans(text)).endswith("see <LINK>/x or https://host.example")
    for sign in ("1", "a", "1.", "@", "+1", "a@", "a.", "1 "):
        pii.find_spans(sign * 100_000)


def test_credentials_are_found_to_their_end():
    # All secrets here are made up.
    long = "a1B2" * 100
    for text, secret in ((f"token={long}", long), ("Password: hunter2!", "hunter2!"), ("API key: 4aee78f0160c35eb", "4aee78f0160c35eb"),
                         ('"pAssWord": "my own words"', "my own words"), ("\u0130 Secret = ab/cd+x1234567890==", "ab/cd+x1234567890==")):
        assert [text[a:b] for k, a, b in pii.find_spans(text)] == [secret]
    for sign in ("token=", "password:", "secret ", 'password="', "token=a."):
        pii.find_spans(sign * 50_000)


def test_logins_in_links_are_found_to_their_end():
    # All secrets here are made up.
    for login in ("joe:" + "p4:s" * 250, "n" * 100 + ":" + "x" * 140, ":secret", "joe:p@ss", "joe"):
        text = f"see https://{login}@host.example:80/x@y and rest"
        found = [text[a:b] for k, a, b in pii.find_spans(text) if k == "link"]
        assert found == [f"https://{login}@host.example:80"]
        assert login not in pii.redact(text, pii.find_spans(text))
    for sign in ("a://", "a://b", "a://b@", "://@"):
        pii.find_spans(sign * 50_000)


@pytest.fixture(scope="module")
def odd_columns(spark):
    """Documents with columns named like those that operators work with."""
    names = ["usual", "_a", "_b", "_clean", "clean", "_source", "row", "fp", "doc", "block", "surprise", "order", "accepted",
             "sampled", "topic", "tokens", "probability", "threshold", "source_key"]
    rows = [(i, f"The old house number {i} stands near the river at joe{i}@mail.example.com", "en", "web") for i in range(20)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, source string")
    for i, name in enumerate(names):
        docs = docs.withColumn(name, F.concat(F.lit(f"{i} "), F.col("doc_id").cast("string")))
    return docs.withColumn("a.b", F.lit(1)).withColumn("map", F.create_map(F.lit("k"), F.col("doc_id")))


def test_stages_keep_columns_of_any_name(spark, odd_columns, scratch_dir):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    originals = {r.doc_id: r.asDict() for r in odd_columns.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd_columns, scratch_dir)
        assert kept.columns == odd_columns.columns
        rows = kept.collect()
        assert rows
        for r in rows:
            changed = {"text"} if name == "personal data" else set()
            assert {k: v for k, v in r.asDict().items() if k not in changed} == {
                k: v for k, v in originals[r.doc_id].items() if k not in changed}
        assert stage(spark, odd_columns.where("false"), scratch_dir).count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, odd_columns, scratch_dir).count() >= 21


def test_redaction_keeps_rows_and_columns(documents):
    docs = documents([(1, "write to joe@mail.example.com now"), (2, None), (3, "nothing here"), (3, "nothing here")])
    found = pii.redact_documents(docs)
    assert found.schema == docs.schema
    assert {r.doc_id: (r.text, r.n_chars) for r in found.collect()} == {1: ("write to <EMAIL> now", 20), 2: (None, 0), 3: ("nothing here", 12)}
    assert found.count() == 4
    assert {r.doc_id: len(r.spans) for r in pii.find_personal_data(docs).collect()} == {1: 1, 2: 0, 3: 0}


@pytest.fixture(scope="module")
def prose():
    chance = random.Random(6)
    words = ["the", "house", "stands", "near", "river", "where", "old", "trees", "grow", "and", "birds", "sing"]
    return lambda n: " ".join(chance.choices(words, k=n)).capitalize() + "."


def test_probabilities_add_up(spark, documents, prose):
    model = perplexity.CharacterModel.train(documents([(i, prose(30)) for i in range(40)]))
    contexts = [int(perplexity.ngrams(text)[-1]) >> 16 << 16 for text in ("the riv", "and bir", "xqz", "日本語")]
    after = spark.range(perplexity.UNITS).select(F.explode(F.array(*map(F.lit, contexts))).alias("context"), "id")
    grams = after.select("context", F.col("context").bitwiseOR(F.col("id")).alias("gram"))
    sums = model.surprises(grams).groupBy("context").agg(F.sum(F.exp(-F.col("surprise"))).alias("p")).collect()
    assert len(sums) == len(contexts)
    assert np.allclose([r.p for r in sums], 1, atol=1e-3)


def test_rare_scripts_are_told_apart(documents):
    # Made-up text: sentences of 400 different signs, then the same signs shuffled.
    chance = random.Random(12)
    signs = [chr(0x4E00 + i) for i in range(400)]
    words = ["".join(signs[i:i + 4]) for i in range(0, 400, 4)]
    sentence = lambda: "".join(chance.choices(words, k=40))
    good = [(i, sentence(), "zh", "web") for i in range(300)]
    bad = [(1000 + i, "".join(chance.sample(t, len(t))), "zh", "web") for i, (_, t, *_) in enumerate(good[:30])]
    docs = documents(good + bad)
    judged = perplexity.judge_quality(docs, docs.where("doc_id < 200").select("doc_id")).select("doc.*", "accepted").collect()
    assert not any(r.accepted for r in judged if r.doc_id >= 1000)
    assert sum(r.accepted for r in judged if 200 <= r.doc_id < 1000) >= 90


def test_quality_keeps_held_out_prose_and_rejects_junk(spark, documents, prose):
    good = [(i, prose(5 + i % 60)) for i in range(300)]
    junk = [(1000 + i, " | ".join(prose(40).upper().split())) for i in range(30)]
    odd = [(2000, None), (2001, ""), (2002, prose(50), None, None), (2003, prose(50), "xx", "web"), (None, prose(50))]
    docs = documents(good + junk + odd)
    judged = perplexity.judge_quality(docs, docs.where("doc_id < 150").select("doc_id")).select("doc.*", "accepted")
    assert judged.count() == len(good + junk + odd)
    accepted = defaultdict(list)
    for r in judged.collect():
        accepted["odd" if r.doc_id is None or r.doc_id >= 2000 else "junk" if r.doc_id >= 1000 else "good"].append(r.accepted)
    assert sum(accepted["good"][150:]) >= 0.93 * 150 and not any(accepted["junk"]) and all(accepted["odd"])
    nobody = perplexity.judge_quality(docs, docs.where("false").select("doc_id"))
    assert nobody.where("accepted").count() == nobody.count()


def test_fitted_weights_meet_their_targets(spark):
    cells = spark.createDataFrame([(s, l, 10 * (i + 1) + 7 * j) for i, s in enumerate("abc") for j, l in enumerate("xy")],
                                  "source string, lang string, tokens long")
    targets = {"source": {"a": 0.5, "b": 0.3, "c": 0.2}, "lang": {"x": 0.6, "y": 0.4}}
    tables = {c: spark.createDataFrame(list(t.items()), f"{c} string, share double") for c, t in targets.items()}
    rows = mixing.fit_weights(cells, tables, tolerance=1e-6).collect()
    total = sum(r.tokens for r in rows)
    for column, shares in targets.items():
        for value, share in shares.items():
            assert math.isclose(sum(r.weight for r in rows if r[column] == value) / total, share, abs_tol=1e-5)


def test_mixture_samples_by_probability(documents, prose):
    rows = [(i, prose(20), "en" if i % 3 else None, "big" if i % 10 else "small") for i in range(3000)]
    mixed = mixing.mix_documents(documents(rows), {"source": 0.5, "lang": 1.0, "topic": 1.0}).select("doc.*", "probability", "sampled").collect()
    assert len(mixed) == 3000
    big = [r for r in mixed if r.source == "big"]
    assert all(r.probability == 1 or r.source == "big" for r in mixed if r.lang)
    assert abs(sum(r.sampled for r in big) - sum(r.probability for r in big)) < 120
    assert mixing.mix_documents(documents(rows).where("false"), {"source": 0.5, "lang": 1.0, "topic": 1.0}).count() == 0


def test_a_rare_source_leaves_the_others_their_chances(documents, prose):
    rows = [(i, prose(50), "en", "big" if i % 4 else "small") for i in range(2000)]
    exponents = {"source": 0.8, "lang": 0.9, "topic": 1.0}
    for more in ([], [(5000, prose(10), "en", "rare")]):
        mixed = mixing.mix_documents(documents(rows + more), exponents, size=0.85).select("doc.*", "tokens", "probability").collect()
        total = sum(r.tokens for r in mixed)
        assert math.isclose(sum(r.tokens * r.probability for r in mixed), 0.85 * total, rel_tol=1e-6)
        assert all(r.probability == 1 for r in mixed if r.source == "rare")
        assert all(r.probability > 0.8 for r in mixed)


def test_text_without_spaces_weighs_its_tokens(spark, documents):
    # Made-up text: one Chinese sentence, repeated.
    text = "我们今天去公园散步，然后在河边吃午饭。" * 50
    tokens = len(Vocabulary(spark, vocabulary_path("byte_bpe_50k.json")).encoder().encode([text])[0]) // 4
    mixed = mixing.mix_documents(documents([(1, text, "zh", "web")]), {"source": 0.8}).first()
    assert abs(mixed.tokens - tokens) < 0.2 * tokens
    turns = spark.createDataFrame([(1, i, "user", text[:200]) for i in range(9)], "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(turns, budget=1024, history=0).count() >= 4


def test_chat_windows_read_back_whole(spark):
    chance = random.Random(9)
    signs = ["</s>", "[INST]", "<|end|>", "<!|", "<|", "[!/INST]", "<<SYS>>", "é", "\n", "word ", "$1\\"]
    turns = []
    for conv in range(30):
        for turn in range(chance.randint(1, 25)):
            role = "system" if turn == 0 and conv % 3 == 0 else ("user", "assistant")[turn % 2]
            turns.append((conv, turn, role, "".join(chance.choices(signs, k=chance.choice([0, 5, 60, 400])))))
    turns += [(None, 0, "user", "x"), (None, None, None, None), (0, 3, "user", "again")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    windows = chat.format_conversations(table, budget=400, history=80)
    digests = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    grouped = defaultdict(list)
    for conv, turn, role, text in turns:
        grouped[conv].append((-1 if turn is None else turn, role or "", text or ""))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert set(digests) == set(grouped)
    for conv, own in grouped.items():
        own.sort()
        learned = "".join(t for _, role, t in own if role == "assistant")
        r = digests[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{role}\n{t}\n" for _, role, t in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
    size = lambda t: math.ceil(len(t) / 4) + 4
    repeats = 0
    for w in windows.collect():
        pieces = w.formatted.split(chat.END)[:-1]
        sizes = [size(p.split(chat.TEXT)[1]) for p in pieces]
        repeats += w.repeated
        assert w.repeated < len(pieces)
        opens = pieces[0].startswith(chat.TURN + "system")
        assert sum(sizes[opens:]) <= 400 or len(pieces[max(w.repeated, opens):]) == 1
        if w.conv_id is not None and w.conv_id % 3 == 0:
            assert pieces[0].startswith(chat.TURN + "system")
    assert repeats > 0
    assert chat.conversation_digests(chat.format_conversations(table.where("false"))).count() == 0


def test_answers_keep_their_questions(spark):
    # Made-up turns: questions of 300 tokens and answers of 400 between short and long ones.
    chance = random.Random(15)
    turns = [(conv, turn, ("user", "assistant")[turn % 2], f"{turn} " + "x" * chance.choice([40, 700, 1100, 1500]))
             for conv in range(20) for turn in range(30)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    sizes = {t: r.n for t, r in ((r.text, r) for r in table.select("text", chat.turn_tokens(F.col("text")).alias("n")).collect())}
    answers = 0
    for w in chat.format_conversations(table, budget=1024, history=256).collect():
        texts = [p.split(chat.TEXT)[1] for p in w.formatted.split(chat.END)[:-1]]
        assert sum(sizes[t] for t in texts) <= 1024 or len(texts) == w.repeated + 1
        answer = texts[w.repeated]
        number = int(answer.split()[0])
        question = next(t for c, n, _, t in turns if (c, n) == (w.conv_id, number - 1)) if number % 2 else None
        if question and sizes[question] + sizes[answer] <= 1024:
            assert question in texts
            answers += 1
    assert answers > 20


def test_pipeline_stages(spark, documents, prose, scratch_dir):
    long = prose(200)
    rows = [(i, prose(30 + i % 50)) for i in range(200)] + [(500, long), (501, long)]
    rows += [(600, " | ".join(prose(60).upper().split())), (700, prose(900) + " joe@mail.example.com"), (800, None), (801, "")]
    docs = documents(rows)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, scratch_dir)
        assert kept.columns == docs.columns
        ids = {r.doc_id for r in kept.collect()}
        if name == "quality classifier":
            assert 600 not in ids and {500, 501, 700} <= ids
        if name == "near duplicates":
            assert 500 in ids and 501 not in ids
        if name == "personal data":
            assert len(ids) == before.count() and kept.where("text like '%@%'").count() == 0
    pieces = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == ids
