"""Corpus operators against plain Python, over small tables with odd rows."""

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roomwatch.llm import (
    decontamination,
    embeddings,
    language_model,
    licenses,
    near_duplicates,
    packing,
    personal_data,
    token_archive,
    toxicity,
    web_archive,
)
from roomwatch.llm.tokens import WordEncoder, default_tokenizer

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
RANDOM = np.random.default_rng(3)
PLAIN = [" ".join(f"w{i}" for i in RANDOM.integers(0, 400, 120)) for _ in range(12)]
ODD = [None, "", "   ", "one", "Two words", "İstanbul K é \U0001f600 MIT  License", "x" * 30000, "a " * 5000]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def documents(spark, texts, **extra):
    """Rows with clashing names of other columns, since tables bring their own."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return docs.withColumns({name: F.lit(1) for name in ("key", "id", "score", "label", "start", *extra)})


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer folder")
    return default_tokenizer()


def groups(pairs, ids):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {i: root(i) for i in ids}


def test_licenses(spark):
    notice = licenses.NOTICES["bsd"].split()
    texts = [*ODD, "The Apache License, and the apache license; GNU General Public License.", "apache public license mit",
             " ".join(["see", *notice[:8], "inserted", *notice[8:]]), *PLAIN]
    found = {r.doc_id: r for r in licenses.find_licenses(documents(spark, [*texts, texts[8]])).collect()}
    assert len(found) == len(texts) + 1
    for i, text in enumerate(texts):
        w = words(text)
        places = [(at, label) for phrase, label in licenses.PHRASES.items() for p in [phrase.split()]
                  for at in range(len(w)) if w[at:at + len(p)] == p]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(w), len(places))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert set(row.base_labels) == {label for _, label in places}
    assert found[len(ODD) + 2].labels == ["bsd"] and not found[len(ODD) + 1].labels


def test_personal_data_matches_plain_patterns(spark):
    # Made-up addresses and numbers.
    texts = [*ODD, "a@b.com.x_y@c.de z@q.r.s ..@a.b @@x@y.z x@y", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4", "1" * 20000,
             "\U0001f600 4111 1111 1111 1111, 4111-1111-1111-1112 +1 (323) 555-9830-", "+1+2 345 678 9012 ) +44 20 7946 0958."]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in value.split(".")),
                "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]

    for row in personal_data.find_personal_data(documents(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        expected = sorted((m.start(), k, m.end()) for k, kind in enumerate(personal_data.KINDS)
                          if kind != "email" or len(text) < 20000 for m in re.finditer(plain[kind], text) if valid(kind, m.group()))
        assert [tuple(s) for s in row.base] == expected


def test_contexts_teach_new_identifiers(spark):
    # Made-up numbers.
    texts = [f"please call me +1 (323) 555-{i:04}" for i in range(1000, 1020)]
    texts += ["please call me 323-555-7777 today", "room with number 323-555-7778 today"]
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert [tuple(s) for s in found[20].learned] == [(15, 3, 27)] and not found[21].learned
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(documents(spark, [*texts, None])).collect()}
    assert masked[20] == "please call me <phone> today" and masked[21] == texts[21] and masked[22] is None


def test_benchmark_passages(spark):
    items = [" ".join(f"w{i}" for i in RANDOM.integers(0, 400, 30)) for _ in range(5)] + ["Short item", "", None, "a a a a a a a a a a a"]
    parts = [i.split() for i in items[:5]]
    texts = [*ODD, *PLAIN, " ".join([*PLAIN[0].split()[:40], *parts[0][3:13], *PLAIN[1].split()[:9], *parts[1][:9]]),
             " ".join([*parts[2], *parts[3][5:25], "short", "ITEM", "x"]), "w w w " * 50 + items[4].upper()]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    windows = {}
    for i, item in enumerate(items):
        w = words(item)
        for at in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[at:at + 10]), set()).add(str(i))
    found = decontamination.find_benchmark_passages(documents(spark, texts), benchmark).collect()
    assert len(found) == len(texts)
    for row in found:
        w, hit, names = words(texts[row.doc_id]), set(), set()
        for length in {len(x) for x in windows}:
            for at in range(len(w) - length + 1):
                if own := windows.get(tuple(w[at:at + length])):
                    hit.update(range(at, at + length))
                    names |= own
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(names))
    empty = decontamination.find_benchmark_passages(documents(spark, texts), benchmark.limit(0))
    assert empty.agg(F.sum("n_hit"), F.count("*")).first() == (0, len(texts))


def test_near_duplicates(spark):
    texts = [*ODD, "ONE"]
    for text in PLAIN:
        parts = text.split()
        for changes in (0, 1, 2, 3, 5):
            for _ in range(3):
                new = list(parts)
                for at in RANDOM.integers(0, len(new), changes):
                    new[at] = "changed"
                texts.append(" ".join(new))
    texts += [" ".join(f"k{i}" for i in range(n)) for n in range(1, 40)]
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    linked = [(a, b) for a in range(len(texts)) for b in range(a) if sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = groups(linked, range(len(texts)))
    found = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), expected[i]) for i, s in enumerate(sets)}


def test_embeddings(spark):
    centres = RANDOM.normal(size=(12, 40))
    vectors = [c + RANDOM.normal(size=40) * s for c in centres for s in (0, 0.1, 0.3, 0.4, 0.5, 0.5)]
    vectors += [vectors[0] * 3, vectors[1]]
    rows = [v.tolist() for v in vectors] + [None, [], [0.0] * 40, [float("nan")] * 40, [None] * 40, [1.0, 2.0], [2.0, 4.0]]
    units = [np.array(v) / np.linalg.norm(v) for v in vectors]
    linked = [(a, b) for a in range(len(units)) for b in range(a) if units[a] @ units[b] >= 0.9] + [(len(rows) - 1, len(rows) - 2)]
    expected = groups(linked, range(len(rows)))
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>").withColumn("id", F.lit(0))
    for tile in (embeddings.TILE, 4):
        found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.linked_vectors(table, tile=tile).collect()}
        assert found == {i: (sum(i in pair for pair in linked), expected[i]) for i in range(len(rows))}


def test_archives_round_trip(spark, scratch):
    # A page that quotes an archive must not end its record early.
    same = "<p>copy</p>" * 20
    pages = [same, "short", None, same, "WARC/1.1\r\n\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5, same, "short", "é" * 60]
    table = spark.createDataFrame([(i, f"http://x/{i}\r\nForged: yes", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    web_archive.write_archives(table, f"{scratch}/warc")
    found = {int(r.page_id): r for r in web_archive.read_archives(spark, f"{scratch}/warc").collect()}
    for i, page in enumerate(pages):
        payload = (page or "").encode()
        row = found[i]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", "0") if i in (3, 5) else ("response", None))
        assert row.payload is None if i in (3, 5) else bytes(row.payload) == payload


def test_word_encoder_equals_tokenizer(tokenizer):
    from tokenizers import Tokenizer
    texts = [*[t or "" for t in ODD], "a  b   c \n d\n\n e \n\n", " lead", "trail ", "tab\t x　 y  z", "<|endoftext|> a <|endoftext|>b",
             "it's  ok\r\n  - list\n\n    code"]
    plain = Tokenizer.from_file(tokenizer)
    encoder = WordEncoder(tokenizer, cached_words=3)
    for _ in range(2):
        assert [x.tolist() for x in encoder.encode(texts)] == [[*plain.encode(t, add_special_tokens=False).ids, 0] for t in texts]


def test_packing_keeps_every_id_once(spark, tokenizer):
    texts = [*ODD, *PLAIN, *PLAIN]
    pieces = packing.pack_documents(documents(spark, texts).repartition(3), tokenizer, length=64, open_windows=3).collect()
    expected = WordEncoder(tokenizer).encode(texts)
    for i, ids in enumerate(expected):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(bytes(p["ids"]) for p in own) == ids.tobytes() and {p.doc_tokens for p in own} == {len(ids)}
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert sequences.get(p.sequence_id, 0) == p.offset
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in sequences.values())


def test_token_files_round_trip(spark, tokenizer, scratch):
    texts = [*PLAIN, *ODD]
    token_archive.write_token_files(documents(spark, texts), f"{scratch}/tokens", tokenizer)
    found = sorted(token_archive.read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r.doc_id)
    start = 0
    for row, ids in zip(found, WordEncoder(tokenizer).encode(texts), strict=True):
        assert (row.start, row.n_tokens, zlib.crc32(row["ids"])) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_damaged_block_is_noticed():
    segment = bytearray(token_archive.encode_segment([1], [np.arange(9000) % 700]) + b"\n")
    assert len(segment) < 18000
    segment[-40] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(token_archive.decode_segments(bytes(segment)))


def test_scattered_ids_cost_what_their_counts_say():
    ids = np.random.default_rng(3).choice(np.arange(16) * 3001 + 7, 90_000)
    segment = token_archive.encode_segment([None, 5], [ids[:50], ids[50:]])
    assert 8 * len(segment) < 4.5 * len(ids)
    (none, start), (five, rest) = token_archive.decode_segments(segment + b"\n")
    assert (none, five) == (None, 5) and np.concatenate([start, rest]).tolist() == ids.tolist()


def test_toxicity_learns_pairs_of_terms(spark):
    # Made-up words: only "grob" together with "leute" is toxic.
    filler = [" ".join(RANDOM.choice(PLAIN[0].split(), 3)) for _ in range(800)]
    texts = [f"{t} {'grob' if i % 2 else ''} {'leute' if i % 4 > 1 else ''}" for i, t in enumerate(filler)]
    labels = spark.createDataFrame([(i, int(i % 4 == 3)) for i in range(600)] + [(None, 1), (601, None)], "doc_id long, toxic int")
    docs = documents(spark, [*texts, None, ""])
    model = toxicity.train(docs, labels)
    found = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    right = sum((found[i] >= 0.5) == (i % 4 == 3) for i in range(600, 800))
    assert right >= 190 and found[800] == found[801] < 0.5
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and 550 < kept.count() < 650
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == 802


def test_language_model(spark, scratch):
    texts = [*PLAIN, *PLAIN[:6], "a b a b a b a c", *ODD]
    model = language_model.train(documents(spark, texts), f"{scratch}/model")
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    assert model.tokens == sum(map(len, tokens)) and model.words == len({w for t in tokens for w in t})
    found = {r.doc_id: r for r in language_model.score(documents(spark, [*texts, "never seen"]), model).collect()}
    counts = {}
    for w in (w for t in tokens for w in t):
        counts[w] = counts.get(w, 0) + 1
    for i, t in enumerate(tokens):
        base = sum(np.log10((counts[w] + 1) / (model.tokens + model.words + 1)) for w in t)
        assert found[i].n_tokens == found[i].n_known == len(t) and found[i].base_score == pytest.approx(base)
        assert found[i].score < 0
    assert found[len(texts)].n_known == 1 and np.isfinite(found[len(texts)].score)
    # After "b" the known words and one unknown share all probability.
    known = sorted({w.decode() for t in tokens for w in t if w})
    rows = language_model.score(documents(spark, [f"b {w}" for w in [*known, "zzz"]] + ["b"]), model).orderBy("doc_id").collect()
    start = {r.doc_id: r.score for r in language_model.score(documents(spark, known), model).collect()}
    assert len(start) == len(known)
    assert all(np.isfinite(r.score) for r in rows)
    assert language_model.train(documents(spark, texts).limit(0), f"{scratch}/none").tokens == 0


def test_word_pairs_seen_once_count(spark, scratch):
    model = language_model.train(documents(spark, ["a b", "c d"]), f"{scratch}/model")
    seen, unseen = (r.score for r in language_model.score(documents(spark, ["a b", "a d"]), model).orderBy("doc_id").collect())
    # By hand: all discounts of single pairs are a half; "b" and "d" have a sixth each before their context counts.
    assert seen == pytest.approx(np.log10(1 / 3 * 7 / 12 * 5 / 8))
    assert unseen == pytest.approx(np.log10(1 / 3 * 1 / 12 * 5 / 8))


def test_isolated_borderline_pairs_are_linked(spark):
    # Each pair shares exactly four fifths of its shingles, and no text is like those of other pairs.
    texts = []
    for pair in range(900):
        size = (10, 15, 20)[pair % 3]
        parts = [f"p{pair}w{i}" for i in range(size + 4)]
        texts += [" ".join(parts), " ".join(parts[:len(parts) - size // 5])]
    found = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert [r.doc_id for r in found if r.component_id != r.doc_id // 2 * 2] == []


def test_short_near_copies_are_linked(spark):
    # Five to fourteen words; the second text of each pair lacks as many shingles as it may, or has another last word.
    texts = []
    for pair in range(600):
        parts = [f"s{pair}w{i}" for i in range(5 + pair % 10)]
        shingles = len(parts) - 4
        other = parts[:len(parts) - shingles // 5] if shingles > 4 else parts
        if shingles >= 9 and pair % 20 < 10:
            other = [*parts[:-1], "other"]
        texts += [" ".join(parts), " ".join(other)]
    found = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert [r.doc_id for r in found if r.component_id != r.doc_id // 2 * 2] == []


@pytest.mark.parametrize("words", [10, 14, 24, 40])
def test_unrelated_short_texts_share_no_large_key(words):
    texts = pa.array([" ".join(f"u{text}w{i}" for i in range(words)) for text in range(8000)])
    signed = near_duplicates._signed(near_duplicates.WORDS, near_duplicates.SIMILARITY)
    keys = np.concatenate([b.column(0).to_numpy() for b in signed(iter([pa.record_batch([texts], ["text"])]))])
    assert np.unique(keys, return_counts=True)[1].max() < 20


def test_near_copies_of_unnamed_and_equally_named_texts(spark):
    near = [" ".join([*text.split()[:-3], "other", "last", "words"]) for text in PLAIN]
    rows = [(None, PLAIN[0]), (7, near[0]), (5, PLAIN[1]), (5, PLAIN[2]), (3, near[1]), (4, near[2]), (None, PLAIN[3]), (None, near[3])]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (0, 7), (3, 3), (4, 4), (5, 3), (5, 4), (7, 7)]


def test_pipeline_keeps_one_row_of_each_group_and_all_clean_rows(spark, scratch):
    near = " ".join([*PLAIN[0].split()[:-1], "other"])
    rows = [(None, PLAIN[0]), (1, near), (None, PLAIN[1]), (2, PLAIN[2]), (2, PLAIN[2]), (1, PLAIN[3]), (None, PLAIN[4]), (None, PLAIN[4]),
            (3, PLAIN[5]), (3, near), (4, ""), (4, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_copy(spark, docs, scratch)
    expected = [(1, near), (None, PLAIN[1]), (2, PLAIN[2]), (1, PLAIN[3]), (None, PLAIN[4]), (3, PLAIN[5]), (4, ""), (4, ""), (None, None)]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, expected))
    spark.createDataFrame([(1, PLAIN[1])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = corpus_pipeline.keep_uncontaminated(spark, docs, scratch)
    assert sorted(map(str, map(tuple, clean.collect()))) == sorted(str(r) for r in rows if r[1] != PLAIN[1])
