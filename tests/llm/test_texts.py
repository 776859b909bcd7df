"""Operators on texts against plain Python versions of what they compute. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from concord.llm import bpe, decontamination, language, pii, quality, sharding, simhash, spans
from concord.llm.tables import written

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


# --- shards ---

def test_shards_are_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    table = sharding.fill_table(names, 1009)
    counts = np.bincount(table)
    assert counts.max() - counts.min() <= 1
    fewer = sharding.fill_table(names[:-1], 1009)
    kept = sum(names[a] == names[b] for a, b in zip(table, fewer) if names[a] != "s9")
    assert kept > 0.8 * 908
    with pytest.raises(ValueError):
        sharding.fill_table(names, 1000)


def test_placement_keeps_rows_and_columns(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "b", 5), (None, "c", 5), (2, None, 5)], "id int, slot string, shard int")
    rows = sharding.place(df, ["id"], ["x", "y", "z"], 101).collect()
    assert sorted(r.slot or "" for r in rows) == ["", "a", "b", "c"]
    assert len({r.shard for r in rows if r.id == 1}) == 1 and {r.shard for r in rows} <= {"x", "y", "z"}


# --- benchmark passages ---

ITEMS = [("1", "The quick brown fox jumps over the lazy dog and runs home at once"), ("2", "Zwölf Boxkämpfer jagen"),
         ("3", ""), ("4", None), (None, "nobody knows where this one came from but it is long enough"), ("10", "zwölf boxkämpfer JAGEN")]
PASSAGE = "quick brown fox jumps over the LAZY dog, and runs home"
TEXTS = ["Before: " + PASSAGE + " after.", "été — zwölf boxkämpfer; jagen! été", PASSAGE[6:], None, "", "...", "clean text",
         "a " * 5000 + PASSAGE + " b" * 5000, "nobody knows where this one came from but it is long", PASSAGE + " x " + PASSAGE]


def _expected_hits(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    hit, ids = set(), set()
    for item, value in ITEMS:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(value))
        n = min(10, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                ids |= {item} - {None}
    return len(words), len(hit), sorted(ids)


@pytest.mark.parametrize("broadcast_chars", [10_000, 60])
def test_passages_match_a_plain_search(spark, broadcast_chars):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    items = spark.createDataFrame(ITEMS, "item string, body string")
    found = decontamination.find_passages(docs, "text", items, "item", "body", broadcast_chars=broadcast_chars).collect()
    for row in found:
        p = row.passages
        assert (p.n_words, sum(s.words for s in p.spans), p["items"]) == _expected_hits(row.text)


def test_passages_are_cut_and_clean_texts_kept(spark):
    docs = spark.createDataFrame([(0, "é word one two three four five six seven eight nine " + PASSAGE + " end."), (1, PASSAGE), (2, "clean"),
                                  (3, None)], "id int, text string")
    items = spark.createDataFrame(ITEMS, "item string, body string")
    got = {r.id: r.text for r in decontamination.remove_passages(docs, "text", items, "item", "body").collect()}
    assert got == {0: "é word one two three four five six seven eight nine  end.", 2: "clean", 3: None}


# --- near duplicates ---

def test_fingerprints_follow_their_definition():
    for text in ("", "one", "one Two", "a b c d a b c", "é ß x\t\n y " * 40, "w " * 70_000):
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
        want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
        assert simhash.fingerprint(text.encode(), 3) == want


@pytest.mark.parametrize("bucket_rows", [4096, 2])
@pytest.mark.parametrize("radius", [0, 1, 2])
def test_components_match_all_pairs(spark, radius, bucket_rows, monkeypatch):
    rng = np.random.default_rng(radius)
    seeds = rng.integers(0, 2**64, 12, dtype=np.uint64)
    prints = np.unique(np.concatenate([seeds, *[seeds ^ np.uint64((1 << int(a)) | (1 << int(b))) for a, b in rng.integers(0, 64, (8, 2))]]))
    prints = np.concatenate([prints, prints[:5], np.zeros(3, np.uint64)])
    label = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= radius
    for _ in prints:
        label = np.array([label[row].min() for row in near])
    monkeypatch.setattr(simhash.fingerprint_links, "__defaults__", (radius, bucket_rows))
    df = written(spark.createDataFrame([(i, int(v)) for i, v in enumerate(prints.view(np.int64))], "id int, fingerprint bigint"), "test")
    got = {r.id: r.component_id for r in simhash.near_duplicates(df, "id", radius).collect()}
    assert got == dict(enumerate(label.tolist()))


# --- languages ---

def test_code_lengths_are_probabilities_and_tell_languages_apart():
    texts = {"en": [b"the cat and the dog went to the house with the hat " * 30], "es": [b"el gato y los perros de la casa son de las ninas " * 30]}
    model = language.build_model({k: language.count_contexts(v) for k, v in texts.items()})
    for before in (b"the", b"l g", b"zzz", b"\n\n\n"):
        lengths = np.array([model.code_lengths([before + bytes([b])]) - model.code_lengths([before]) for b in range(256)])
        assert np.allclose(np.exp2(-lengths[:, 0]).sum(0), 1, atol=1e-3)
    names, scores = model.classify([b"the dog and the hat", b"la casa y el gato", b""])
    assert names[:2] == ["en", "es"] and all(0 <= s <= 1 for s in scores)


# --- personal data ---

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
# Invented addresses and numbers; the card numbers are common test numbers.
PERSONAL = ["é@b.com a@b.com_x@c.de x@y@z.com a@b a@b.c.d. ..%@-.-", "1.2.3.4.5.6.7.8 0255.1.1.1 256.1.1.1 1.2.3",
            "4111 1111 1111 1111 4111-1111-1111-1111 x 4111111111111111 4111111111111112", "+1 (269) 555-3296 4111111111111111 +1234567",
            "\U0001F600 é 4111111111111111 \U0001F600+49 170 1234567 ", None, "", "a" * 5_000 + "@", "1" * 20_000, "a@" + "b." * 5_000 + "c",
            "no digits", 'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" page 12345678']


def _luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def _valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {"email": lambda: True, "ip": lambda: all(int(x) <= 255 for x in text.split(".")),
            "card": lambda: 14 <= len(digits) <= 19 and _luhn(digits), "phone": lambda: 10 <= len(digits) <= 15}[kind]()


def test_odd_rows_get_a_language_or_none(spark):
    rows = [(1, "the cat sat on the mat", "en", "kept"), (2, "die Katze sitzt auf der Matte", "de", None),
            (3, None, "en", "a"), (4, "", None, "b"), (5, "12 + 34", None, "c"), (5, "the cat", None, "c")] * 20
    df = spark.createDataFrame(rows, "doc_id int, text string, lang string, has_letters string")
    model = language.train(df, "text", "lang")
    found = language.identify(df, "text", model)
    assert {(r.doc_id, r.has_letters, r.lang_pred) for r in found.collect()} == {
        (1, "kept", "en"), (2, None, "de"), (3, "a", "und"), (4, "b", "und"), (5, "c", "und"), (5, "c", "en")}
    assert found.count() == len(rows)
    assert language.identify(df.limit(0), "text", language.train(df.limit(0), "text", "lang")).count() == 0


def test_personal_data_matches_plain_patterns(spark):
    df = spark.createDataFrame(list(enumerate(PERSONAL)), "id int, text string")
    for row in pii.find_personal_data(df, "text").collect():
        want = sorted((m.start(), i, m.end(), k) for i, (k, p) in enumerate(FORMS.items())
                      for m in re.finditer(p, row.text or "") if _valid(k, m.group()))
        base = [(s.start, s.end, s.kind) for s in row.personal_data.base]
        assert base == [(a, b, k) for a, _, b, k in want], row.id
        every = [(s.start, s.end, s.kind) for s in row.personal_data.all]
        assert set(base) <= set(every)


def test_redaction_covers_added_spans(spark):
    df = spark.createDataFrame([(0, PERSONAL[3]), (1, PERSONAL[11]), (2, "clean, in 2024"), (3, None)], "id int, text string")
    got = {r.id: r.text for r in pii.redact(df, "text").collect()}
    assert got[0] == "[phone] [card] [phone]" and "24be" not in got[1] and got[2] == "clean, in 2024" and got[3] is None


def test_dates_and_plain_numbers_are_no_personal_data(spark):
    # Passwords, keys and numbers are made up.
    texts = ["Log in with password=correcthorse today", "shipped 2024-05-17 with order 100234567 and 4111111111111112",
             "SSN: 987-65-4321, since 2023-01-02", "the secret: patience wins. A4 paper, covid19, 2nd, 15kg"] * 3
    texts.append(" ".join(f"{i}.99, 1{i:07d};" for i in range(60_000)))
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {r.id: [r.text[s.start:s.end] for s in r.personal_data.all] for r in pii.find_personal_data(df, "text").collect()}
    assert [found[i] for i in (0, 1, 2, 3, len(texts) - 1)] == [["password=correcthorse"], [], ["987-65-4321"], [], []]


def test_many_overlapping_spans_are_redacted(spark):
    rng = np.random.default_rng(4)
    text = "".join(rng.choice(list("abcé\U0001F600"), 9000))
    starts = np.sort(rng.integers(0, 8990, 1200))
    rows = [(int(a), int(a + rng.integers(1, 9)), f"k{i}") for i, a in enumerate(starts)]
    want, end = "", 0
    for a, b, kind in rows:
        if a >= end:
            want += text[end:a] + f"[{kind}]"
        end = max(end, b)
    df = spark.createDataFrame([(text, rows), (text, []), (None, [])], "text string, s array<struct<start:int,end:int,kind:string>>")
    joined = df.withColumn("s", F.transform(spans.apart(F.col("s")), lambda s: s.withField("replacement", F.format_string("[%s]", s["kind"]))))
    got = [r[0] for r in joined.select(spans.replace_spans(F.col("text"), F.col("s"))).collect()]
    assert got == [want + text[end:], text, None]


def test_votes_outweigh_an_unreliable_labeler():
    # Labelers 0 and 1 agree nearly always; labeler 2 contradicts them half the time.
    counts = {(1, 1, 1): 50, (1, 1, -1): 50, (-1, -1, 1): 50, (-1, -1, -1): 50, (1, -1, 1): 2}
    belief = pii.vote_posteriors(counts)
    assert belief[1, 1, -1] > 0.9 and belief[-1, -1, 1] < 0.1


# --- tokens ---

@pytest.mark.skipif(not os.path.exists(RANKS), reason="no rank file")
def test_long_texts_encode_like_the_library():
    codec = bpe.Codec(bpe.read_ranks(RANKS))
    for text in ("", "abc  def " * 20_000, "x" + " " * 2500 + "abc", " " * 2600, "a\n" + " \n" * 1500 + "\tb", "é" * 90_000,
                 "\x1c" * 3000 + " a", "a" * 70_000 + "  b " + "'s" * 50_000):
        assert codec.encode(text) == codec._encoding.encode_ordinary(text)
        assert codec.decode(codec.encode(text)) == text.encode()
    spaces = " " * 1_000_000 + "b"
    assert hashlib.sha256(codec.decode(codec.encode(spaces))).digest() == hashlib.sha256(spaces.encode()).digest()


# --- quality ---

def test_views_teach_each_other():
    rng = np.random.default_rng(1)
    truth = rng.integers(0, 2, 2000)
    views = tuple((truth[:, None] + rng.normal(0, s, (2000, 3))).astype(np.float32) for s in (0.5, 0.9))
    labels = np.where(np.arange(2000) < 60, truth, -1)
    text, meta, usual = quality.co_train(views, labels)
    odds = text.odds(views[0]) + meta.odds(views[1]) - usual
    assert ((odds > 0) == (truth == 1))[60:].mean() > 0.95


def test_rare_sources_are_learned_from_unlabelled_documents(spark):
    texts = ["A plain sentence about the weather in the hills today", "$$$ ### 777 %%% WIN 999 $$$ @@@"]
    rows = [(texts[i % 2], "web", 1 - i % 2 if i < 200 else None) for i in range(4000)] + [(texts[1], "rare", None)] * 8
    df = spark.createDataFrame(rows, "text string, source string, label int")
    _, meta, _ = quality.train(df, "text", ["source"], "label", sample_rows=200)
    rare, unseen = meta.odds(np.stack([quality.meta_features(f"0={s}") for s in ("rare", "unseen")]))
    assert rare < unseen - 0.01
