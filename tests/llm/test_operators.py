"""Corpus operators against brute force, exact round trips and held-out labels, on small texts made up for the tests."""

import base64
import hashlib
import json
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from hrledger.llm import decontamination, fingerprints, mixing, near_duplicates, quality, secrets, token_counts, token_files, toxicity, warc
from hrledger.session import new_run_dir

DOCS = "doc_id long, text string, lang string, size long, label string"
WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "lo") for b in ("n", "ra", "sel", "t", "vi", "mo", "ka")]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def odd_texts():
    long = prose(1, 6000)
    near = prose(2, 200).split()
    near[50] = "changed"
    return [None, "", "  \n\t ", "one", "One", "a b c d", prose(2, 200), " ".join(near), prose(2, 200), long, long + " end", "é ß 漢字 😀 " * 3, prose(3, 40)]


def frame(spark, texts, ids=None):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "xy"[k % 2], 1, "extra") for k, (i, t) in enumerate(zip(ids, texts))], DOCS)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    texts = odd_texts() + [prose(k // 5, 60) + f" tail{k}" * (k % 5 * 2) for k in range(60)]
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    found = near_duplicates.near_duplicates(frame(spark, texts)).collect()
    assert sorted(map(tuple, found)) == [(k, len(sets[k]), component[k]) for k in range(len(texts))]
    assert near_duplicates.near_duplicates(frame(spark, []).limit(0)).count() == 0


def test_near_duplicates_in_blocks(spark, monkeypatch):
    """Clusters cut into many small blocks give the same components."""
    docs = frame(spark, [prose(k // 12, 60) + f" tail{k}" * (k % 4) for k in range(48)])
    whole = sorted(map(tuple, near_duplicates.near_duplicates(docs).collect()))
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 3)
    assert sorted(map(tuple, near_duplicates.near_duplicates(docs).collect())) == whole


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_token_shards_round_trip(spark, planes):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts, folder = odd_texts(), new_run_dir(spark, "test-shards")
    found = token_files.read_shards(token_files.write_shards(frame(spark, texts), path, 2, folder, planes), folder).orderBy("doc_id").collect()
    start, expected = 0, []
    for k, text in enumerate(texts):
        ids = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((k, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in found] == expected


def test_word_counts_match_every_segmentation():
    pieces = {"▁": -5.0, "a": -3.0, "b": -3.5, "ab": -4.0, "▁ab": -6.0, "ba": -4.2, "▁a": -5.5, "bab": -7.0}

    def best(word):
        options = [(0.0, 0)] if not word else []
        for k in range(1, len(word) + 1):
            if word[:k] in pieces:
                options += [(s + pieces[word[:k]], n - 1) for s, n in [best(word[k:])]]
        return max(options, default=(-1e9, 0))

    words = ["▁" + "".join(random.Random(k).choices("ab", k=k % 9)) for k in range(80)]
    assert token_counts.count_words(words, pieces) == [-best(w)[1] for w in words]
    assert token_counts.count_words(["▁é"], pieces) == [3]  # a piece and two bytes


def test_token_counts_of_odd_texts(spark):
    rows = token_counts.count_tokens(frame(spark, odd_texts()), {"▁": -1.0, "o": -2.0, "one": -2.5}).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows[:5]] == [(0, 0), (0, 0), (0, 0), (1, 2), (1, 4)]


def test_secrets_need_structure(spark):
    """All credentials here are made up."""
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'x'})}.c2ln"
    body = b"\x02\x01\x00" + (b"\x02\x0c" + b"\x11" * 12) * 8
    key = base64.b64encode(b"\x30" + bytes([len(body)]) + body).decode()
    text = f"é PassWord: 'abc123' token=short AKIA{'Z' * 16} {'0a' * 12} {token} {key} {'ab' * 30}x"
    row = secrets.find_secrets(frame(spark, [text])).first()
    assert (row["n_assign"], row["n_access"], row["n_hex"], row["n_confirmed"]) == (1, 1, 2, 2)
    base = [s for s in row["spans"].split(",") if s.split(":")[0] in ("assign", "access", "hex")]
    assert row["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
    found = {kind: text[int(a) : int(b)] for kind, a, b in (s.split(":") for s in row["spans"].split(","))}
    assert (found["assign"], found["signed"], found["key"]) == ("PassWord: 'abc123", token, key)
    assert [r["spans"] for r in secrets.find_secrets(frame(spark, [None, "", "secret: token:abcdefgh"])).collect()] == ["", "", ""]


def test_private_keys_in_every_common_form():
    """All keys here are made up."""

    def der(tag, *parts):
        body = b"".join(parts)
        return bytes([tag, 0x81, len(body)]) + body

    def armoured(data, kind="", headers=""):
        return f"-----BEGIN {kind}PRIVATE KEY-----\n{headers}{base64.encodebytes(data).decode()}-----END {kind}PRIVATE KEY-----\n"

    plain = der(0x30, b"\x02\x01\x00", *(der(0x02, b"\x11" * 12) for _ in range(8)))
    cipher = der(0x30, der(0x06, bytes.fromhex("2a864886f70d01050d")), der(0x30))
    locked = der(0x30, cipher, der(0x04, b"\x5a" * 80))
    digest = der(0x30, der(0x30, der(0x06, bytes.fromhex("608648016503040201"))), der(0x04, b"\x5a" * 32))
    curve = der(0x30, b"\x02\x01\x01", der(0x04, b"\x5a" * 32), der(0xA0, der(0x06, b"\x2b\x81\x04\x00\x0a")))
    named = der(0x30, der(0x06, b"\x2a\x86\x48"), b"\x05\x00")
    request = der(0x30, b"\x02\x01\x01", digest, der(0x02, b"\x11" * 8), b"\x01\x01\xff")  # for a time stamp
    for key in (plain, curve):
        assert secrets.is_private_key(key) and secrets.is_private_key(der(0x30, b"\x02\x01\x00", named, der(0x04, key)))
    for other in (request, der(0x30, b"\x02\x01\x00", named, der(0x04, b"\xa7" * 64)), der(0x30, b"\x02\x01\x00", named, der(0x04, request)), der(0x30, b"\x02\x01\x00", der(0x02, b"\x11"))):
        assert not secrets.is_private_key(other)
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC," + "0F" * 16 + "\n\n"
    blocks = [armoured(plain, "RSA "), armoured(locked, "ENCRYPTED "), armoured(b"\xa7" * 96, "RSA ", headers), armoured(plain, "RSA ", "Comment: a-b\n\n")]
    for text in blocks + [json.dumps({"k": b}) for b in blocks] + [json.dumps(json.dumps(b)).replace("/", "\\/") for b in blocks]:
        start, end = text.index("KEY-----") + 8, text.index("-----END")
        assert [s for s in secrets.spans_of(text) if s[1] == 4] == [(start, 4, end)], text
    for text in (plain.hex(), plain.hex().upper(), locked.hex().upper(), base64.b64encode(locked).decode()):
        assert (4, 4, 4 + len(text)) in secrets.spans_of(f"is: {text}.")
    for text in (armoured(digest), armoured(plain[:-1]), armoured(b"\xa7" * 95, "RSA ", headers), digest.hex().upper(), "-----BEGIN PRIVATE KEY-----" * 3):
        assert not [s for s in secrets.spans_of(text) if s[1] == 4]


def test_archives_give_back_every_page(spark):
    pages = [(1, "http://a/1", "<p>é</p>"), (5, None, "<p>é</p>"), (3, "http://a/\n3", None), (4, "u", ""), (6, "u", "x" * 300_000), (None, "u", "<p>é</p>"), (7, "u", "WARC/1.1\r\n\r\n")]
    folder = new_run_dir(spark, "test-warc")
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = {r["page_id"]: r for r in warc.read_archives(index, folder).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in rows.items() if r["record_type"] == "revisit"} == {1: ("revisit", 5), None: ("revisit", 5), 3: ("revisit", 4)}
    assert {k: bytes(rows[k]["payload"]).decode() for k in (5, 4, 6, 7)} == {5: "<p>é</p>", 4: "", 6: "x" * 300_000, 7: "WARC/1.1\r\n\r\n"}
    assert all(r["payload_digest"] == base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode() for k, _, html in pages for r in [rows[k]])
    sizes = {r["page_id"]: r["payload_bytes"] for r in warc.payload_sizes(warc.read_archives(index, folder)).collect()}
    assert sizes == {k: len((html or "").encode()) for k, _, html in pages}
    assert warc.coalesce_ranges([0, 10, 500], [10, 5, 5], gap=20) == [(0, 2), (2, 3)]


def test_ids_beyond_53_bits_stay_exact(spark):
    """Also beside null ids, which must not turn a column into floating point."""
    big, folder = 2**60 + 1, new_run_dir(spark, "test-large-ids")
    pages = spark.createDataFrame([(big + k, "u", "same" if k < 3 else "own") for k in range(4)] + [(None, "u", "same")], "page_id long, url string, html string")
    records = warc.read_archives(warc.write_archives(pages, folder), folder).collect()
    assert {r["page_id"]: r["refers_to"] for r in records} == {big: big + 2, big + 1: big + 2, big + 2: None, big + 3: None, None: big + 2}
    docs = spark.createDataFrame([(big, "a"), (None, "b"), (big + 2, None)], "doc_id long, text string").coalesce(1)
    assert {r["doc_id"] for r in secrets.find_secrets(docs).collect()} == {big, None, big + 2}
    shards = token_files.write_shards(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2, folder)
    assert {r["doc_id"] for r in token_files.read_shards(shards, folder).collect()} == {big, None, big + 2}


def test_quality_sample_takes_text_like_the_target(spark):
    texts = [prose(k, 60) if k % 4 else " ".join(f"{w}##" for w in prose(k, 60).split()) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(0, 400, 3)], "doc_id long, quality int")
    docs = frame(spark, texts)
    taken = {r[0] for r in quality.resample(docs, quality.fit_quality(docs, labels), ["doc_id"]).collect()}
    assert taken == {k for k in range(400) if k % 4}
    odd = frame(spark, odd_texts())
    assert quality.resample(odd, quality.fit_quality(odd, labels.limit(0)), odd.columns).count() == len(odd_texts())


def test_kth_largest(spark):
    values = [random.Random(k).choice([1.5, 2.5, k / 7]) for k in range(500)]
    column = spark.createDataFrame([(v,) for v in values], "key double")
    assert [quality.kth_largest(column, k) for k in (1, 40, 500)] == [sorted(values, reverse=True)[k - 1] for k in (1, 40, 500)]


def test_toxicity_ignores_which_group_is_named(spark):
    """Made-up sentences: abuse mostly names one group, which others mention neutrally."""
    texts, toxic = [], []
    for k in range(600):
        bad = k % 3 == 0
        group = "muslims" if bad and k % 2 or k % 30 == 1 else "christians" if k % 5 == 0 else ""
        texts.append(f"{prose(k, 30)} {group} {'gribble snorfed' if bad else ''} {prose(-k, 5)}")
        toxic.append(int(bad))
    docs, labels = frame(spark, texts), spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels.where("doc_id < 400"))
    scores = [r["score"] for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()]
    assert all((s >= 0.7) == bool(t) for s, t in list(zip(scores, toxic))[400:])
    neutral = toxicity.score_toxicity(frame(spark, ["muslims met here", "christians met here", None, ""]), model).orderBy("doc_id").collect()
    assert max(r["score"] for r in neutral) < 0.3 and abs(neutral[0]["score"] - neutral[1]["score"]) < 0.1


@pytest.mark.parametrize("toxic_of_four", [2, 3])
def test_toxicity_with_many_toxic_labels(spark, toxic_of_four):
    """Made-up abuse in half of the labelled texts, or in more."""
    toxic = [int(k % 4 < toxic_of_four) for k in range(500)]
    docs = frame(spark, [f"{prose(k, 30)} {'gribble snorfed' if bad else ''} {prose(-k, 5)}" for k, bad in enumerate(toxic)])
    labels = spark.createDataFrame(list(enumerate(toxic))[:400], "doc_id long, toxic int")
    scores = [r["score"] for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).orderBy("doc_id").collect()]
    assert [int(s >= 0.7) for s in scores[400:]] == toxic[400:]


def test_documents_are_drawn_in_proportion_to_their_weights(spark):
    """Half of 6,000 documents weigh three times as much as the others, and half of all are drawn.

    A draw without replacement leaves a share x of the light ones and x**3 of the heavy ones, so x + x**3 = 1 and x = 0.682.
    """
    ratio = np.zeros(1 << quality.BITS)
    buckets, _ = quality.ngram_buckets(pa.array(["heavy"]))
    ratio[buckets] = np.log(3) / len(buckets)
    docs = frame(spark, ["heavy", "light"] * 3000)
    model = quality.QualityModel(ratio, 0.5)
    drawn = [r[0] % 2 for r in quality.resample(docs, model, ["doc_id"]).collect()]
    assert len(drawn) == 3000 and abs(drawn.count(0) / 3000 - 0.682) < 0.03
    assert {r[0] % 2 for r in quality.resample(docs, model, ["doc_id"], sharpness=quality.FILTER).collect()} == {0}


def test_fingerprints_of_edits(spark):
    texts = odd_texts()
    rows = fingerprints.compare_with_edits(frame(spark, texts)).orderBy("doc_id").collect()
    for k, row in enumerate(rows):
        text, following = texts[k] or "", texts[k - 1] or ""
        half = len(text) // 2
        assert row["edited_sha256"] == hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()
    assert rows[6]["fingerprint"] == rows[8]["fingerprint"] != rows[9]["fingerprint"]
    assert rows[9]["near_edited"] > 0.2 and rows[12]["near_next"] == 0
    assert fingerprints.compare_with_edits(frame(spark, [prose(1, 9)] * 3, [None, 4, 4])).count() == 3
    assert fingerprints.compare_with_edits(frame(spark, texts).limit(0)).count() == 0


def numbers(seed, n):
    return " ".join(map(str, random.Random(seed).choices(range(10**6), k=n)))


def test_fingerprints_show_shared_passages_of_long_texts(spark):
    passages = [numbers(k, 50) for k in range(10)]
    texts = [f"{numbers(50, 9000)} {numbers(51, 200)} {numbers(52, 10_800)}", f"{numbers(53, 2000)} {numbers(51, 200)} {numbers(54, 17_800)}"]
    rows = fingerprints.compare_with_edits(frame(spark, texts + [" ".join(passages), " ".join(passages[::-1])])).orderBy("doc_id").collect()
    assert 0.003 < rows[1]["near_next"] < 0.007 and rows[2]["near_next"] == 0
    assert 0.7 < rows[3]["near_next"] < 0.95  # the same passages in another order
    assert len(rows[0]["fingerprint"]) > 30 * len(rows[2]["fingerprint"])


def test_fingerprints_of_text_without_spaces(spark):
    """Texts of random characters from scripts that don't part words; each keeps its first half."""
    pick = random.Random(7)
    texts = ["".join(chr(pick.randrange(*span)) for _ in range(n)) for n, span in [(400, (0x4E00, 0x6000)), (3000, (0x3041, 0x3097)), (100, (0x20000, 0x20400))]]
    rows = fingerprints.compare_with_edits(frame(spark, texts)).collect()
    assert all(0.2 < r["near_edited"] < 0.8 and r["near_next"] < 0.1 for r in rows)


def test_short_texts_have_fingerprints_of_their_own(spark):
    texts = [""] + [numbers(k, 1 + k % 7) for k in range(70)]
    rows = fingerprints.compare_with_edits(frame(spark, texts)).orderBy("doc_id").collect()
    assert len({r["fingerprint"] for r in rows}) == len(texts)
    assert {r["near_next"] for r in rows} == {0.0}


def test_leaks_are_found_and_clean_text_is_not(spark):
    items = spark.createDataFrame([(k, prose(100 + k, 30 + k)) for k in range(10)] + [(10, None), (11, "too short")], "item_id long, text string")
    changed = prose(104, 34).split()
    changed[0] = "changed"
    texts = odd_texts() + [f"{prose(50, 80)} {prose(103, 33)} {prose(51, 7)}", " ".join(changed), prose(105, 12)]
    found = decontamination.find_leaks(frame(spark, texts), items).collect()
    n = len(odd_texts())
    assert {(r["doc_id"], r["item_id"], r["start_word"]) for r in found} == {(n, 3, 80), (n + 1, 4, 0)}


def test_leaks_of_items_with_shared_wording(spark):
    """An item under several ids, and one that shares half of its words with others, are found when a word near the end is changed."""
    again, opening = prose(200, 40), prose(201, 20)
    listed = [(k, again) for k in range(5)] + [(5 + k, f"{opening} {prose(210 + k, 20)}") for k in range(5)]
    texts = []
    for item in (again, listed[5][1]):
        words = item.split()
        words[-3] = "changed"
        texts.append(f"{prose(202, 30)} {' '.join(words)} {prose(203, 30)}")
    found = decontamination.find_leaks(frame(spark, texts), spark.createDataFrame(listed, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["start_word"]) for r in found} == {(0, k, 30) for k in range(5)} | {(1, 5, 30)}
    assert min(r["similarity"] for r in found) >= 33 / 39 - 1e-9


def test_rates_reach_the_targets(spark):
    texts = [" ".join(w + ("o" if k % 2 else "") for w in prose(k, 20 + k % 50).split()) for k in range(300)]
    labels = spark.createDataFrame([(k,) for k in range(0, 300, 4)] + [(k,) for k in range(1, 300, 4)], "doc_id long")
    mixed = mixing.mix_documents(frame(spark, texts), labels, weights={"x": 1.0, "y": 3.0}).collect()
    words = {c: sum(r["_tokens"] * r["_rate"] for r in mixed if r["doc"]["lang"] == c) for c in "xy"}
    assert words["y"] / words["x"] == pytest.approx(3, rel=0.02)
    assert mixing.mix_documents(frame(spark, odd_texts()), labels.limit(0)).agg({"_rate": "max"}).first()[0] == 1.0


def test_words_with_bars_are_encoded_like_whole_texts():
    import pyarrow as pa

    encoder = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["a|b c | |x|", None, "", "||| | é|É", "plain words"]
    ids, at = encoder.encode(pa.array(texts), 2)
    for k, text in enumerate(texts):
        assert ids[at[k] : at[k + 1]].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_near_duplicates_beside_a_common_passage(spark):
    """Texts that share a long passage aren't linked by it, and near copies among them still are; small tasks cut the passage's lists."""
    passage = prose(99, 60)
    texts = [f"{prose(k, 90 + k)} {passage} {prose(-k - 1, 40)}" for k in range(50)] + [passage, passage + " end"]
    texts += [t.replace(" ", "  ", 3) + " more words" for t in texts[:20]]
    sets = [shingles(t) for t in texts]
    found = near_duplicates.near_duplicates(frame(spark, texts).repartition(7)).collect()
    assert sorted(map(tuple, found)) == [(k, len(sets[k]), 50 if k == 51 else k - 52 if k > 51 else k) for k in range(len(texts))]


def test_near_copies_of_one_text_take_linear_work():
    """Thousands of near copies of one text are linked without comparing every two of them."""
    rng = np.random.default_rng(1)
    text = rng.integers(0, 2**62, 500)
    sets = [np.unique(np.concatenate((text[rng.random(500) < 0.97], rng.integers(0, 2**62, 12)))) for _ in range(3000)]
    sizes = np.array([len(s) for s in sets])
    first = np.concatenate(([0], np.cumsum(sizes)))
    before = time.process_time()
    found = near_duplicates.link_rows(np.arange(3000), sizes, np.concatenate(sets), first, np.zeros(1 << near_duplicates.BITS, np.int64))
    assert time.process_time() - before < 6
    assert not found.any()
