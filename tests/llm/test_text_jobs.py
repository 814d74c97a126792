"""Text jobs on small made-up rows, compared with plain re-computations."""

import hashlib
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from pitchside.llm import (
    decontamination,
    language_id,
    license_scan,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    repeated_text,
    toxicity,
    web_archive,
)
from pitchside.llm.suffix_order import suffix_ranks

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _text string, word int, window int"


def words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary texts, copies and odd rows: nulls, empty texts, a repeated row, one very long text, clashing columns."""
    base = words(120, 1)
    near = base.split()
    near[60] = "changed"
    texts = [
        (1, base), (2, " ".join(near)), (3, base), (3, base), (4, words(90, 2)), (5, None), (6, ""), (7, " \n\t "),
        (None, words(50, 3)), (8, "x"), (9, "é" * 150 + " " + words(30_000, 4)), (10, "ab " * 300),
        (11, words(40, 5) + "\n" + base + "\n" + words(40, 6)),
    ]
    rows = [(i, t, "en" if i != 4 else None, None, None, "clash", 1, 2) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def by_text(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_suffix_ranks_against_sorted_suffixes():
    rng = np.random.default_rng(1)
    for _ in range(300):
        text = rng.integers(1, rng.integers(2, 5), rng.integers(0, 30))
        want = np.argsort(sorted(range(len(text)), key=lambda i: text[i:].tolist())) if len(text) else []
        assert suffix_ranks(text).tolist() == list(want)


@pytest.mark.parametrize("crowded", [repeated_text.CROWDED, 0])
def test_repeated_text_against_counting_every_window(docs, monkeypatch, crowded):
    monkeypatch.setattr(repeated_text, "CROWDED", crowded)
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.select("doc_id", "text").collect()]
    size = repeated_text.LENGTH
    seen = Counter(t[a:a + size] for _, t in rows for a in range(len(t) - size + 1))
    want = []
    for doc_id, text in rows:
        gone = np.zeros(len(text), bool)
        for a in range(len(text) - size + 1):
            if seen[text[a:a + size]] > 1:
                gone[a:a + size] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        spans = int((np.diff(np.concatenate([[False], gone]).astype(int)) == 1).sum())
        want.append((doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    assert by_text(repeated_text.remove_repeated_text(docs).drop("kept")) == sorted(want, key=repr)


def test_a_passage_in_many_texts_never_meets_in_one_block(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "CROWDED", 20)
    monkeypatch.setattr(repeated_text, "suffix_ranks", lambda text: pytest.fail("block too large") if len(text) > 12_000 else suffix_ranks(text))
    passage = words(60, 20)[:230]
    docs = spark.createDataFrame([(i, f"{words(40, 100 + i)}|{passage}|{words(40, 900 + i)}") for i in range(300)], "doc_id long, text string")
    found = repeated_text.remove_repeated_text(docs.coalesce(1)).collect()
    assert len(found) == 300 and all(passage.encode() not in r.kept and 230 <= r.n_removed <= 232 + 6 for r in found)


def test_texts_are_fetched_once_for_crowded_and_other_passages(spark, monkeypatch):
    fetched, fetch = [], repeated_text._asked_of
    monkeypatch.setattr(repeated_text, "CROWDED", 20)
    monkeypatch.setattr(repeated_text, "_asked_of", lambda *given: fetched.append(1) or fetch(*given))
    common, rare = words(60, 20)[:230], words(60, 21)[:230]
    texts = [f"{words(40, 100 + i)}|{rare if i < 2 else common}|{words(40, 900 + i)}" for i in range(60)]
    found = repeated_text.remove_repeated_text(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(fetched) == 1
    assert all((rare if r.doc_id < 2 else common).encode() not in r.kept and r.n_removed >= 230 for r in found)


def test_near_duplicates_against_all_pairs(docs):
    rows = docs.select("doc_id", "text").collect()
    sets = []
    for row in rows:
        w = (row.text or "").lower().split()
        sets.append({tuple(w[a:a + 2]) for a in range(max(len(w) - 1, 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    want = []
    for i, row in enumerate(rows):
        first = min((r.doc_id for r, g in zip(rows, group, strict=True) if g == group[i] and r.doc_id is not None), default=None)
        want.append((row.doc_id, len(sets[i]), first, row.doc_id == first))
    found = near_duplicates.find_near_duplicates(docs, shingle_words=2).drop("text_key")
    assert by_text(found) == sorted(want, key=repr)


def test_one_document_of_each_group_stays(docs):
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert Counter(ids) == Counter([1, 4, 5, 6, 7, None, 8, 9, 10, 11])


def test_changed_names_and_numbers_are_still_a_leak(spark):
    item = "Then Tom had 12 apples and gave Mary 5 kg of them before Tom left the market at noon"
    docs = spark.createDataFrame(
        [
            (1, "so " + item.replace("Tom", "Jim").replace("12", "40").replace("5 kg", "7kg") + " again"),
            (2, item.replace("before Tom", "before Zed")),  # one name became two: another question
            (3, words(80, 7)), (4, None), (5, ""),
        ],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, "too short")], "item_id long, text string")
    leaks = decontamination.find_leaks(docs, benchmark)
    assert [(r.doc_id, r.item_id) for r in leaks.collect()] == [(1, 9)]
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()) == [2, 3, 4, 5]


def test_leaks_with_other_capitals_and_line_breaks(spark):
    german = "Der Bauer hat im Garten viele Birnen und seine Frau legt jeden Tag einen Korb voll Pflaumen dazu"
    starts = "Tom has 3 apples. Ann has 5 more of them. Tom eats 2. Ann sells all the others to her friends"
    docs = spark.createDataFrame(
        [
            (1, german.lower()), (2, german.replace(" ", "\n")), (3, german.replace(" Frau", "\n\nFrau").replace("Birnen", " Kirschen")),
            (4, starts.replace("Tom", "Jim").replace("Ann", "Eve").replace("3", "7")), (5, starts.lower()), (6, words(60, 30)),
        ],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame([(1, german), (2, starts)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert set(found) == {(1, 1), (2, 1), (3, 1), (4, 2), (5, 2)}
    assert all(r.n_windows == r.item_windows for r in found.values())


def test_leaks_of_parts_and_short_questions(spark):
    long_item, short_item = words(250, 40), "Why do cats purr at night"
    part = " ".join(long_item.split()[70:170])
    docs = spark.createDataFrame(
        [
            (1, words(60, 41) + " " + part + " " + words(60, 42)), (2, "They ask: why do cats\npurr at night?"), (3, "Why do dogs purr at night?"),
            (4, " ".join(long_item.split()[70:85])), (5, "Yes"), (6, None), (7, words(40_000, 43) + " " + long_item), (8, "why do cats purr at"),
        ],
        "doc_id long, text string",
    ).withColumns({"codes": F.lit(1), "at": F.lit(2), "window": F.lit("clash")})
    benchmark = spark.createDataFrame([(1, long_item), (2, short_item), (3, "Yes"), (4, ""), (1, long_item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.n_windows for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 1): 93, (2, 2): 1, (7, 1): 243}
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark).columns == docs.columns


def test_leaks_equal_a_search_window_by_window(spark):
    """Against plain loops over lower-case texts without numbers, where a template is the text itself."""
    rng = random.Random(5)
    vocabulary = words(60, 44).split()
    items = [" ".join(rng.choices(vocabulary, k=rng.randint(4, 40))) for _ in range(20)]
    texts = []
    for _ in range(150):
        copied = rng.choice(items).split()
        start = rng.randrange(len(copied))
        texts.append(" ".join([*rng.choices(vocabulary, k=rng.randint(0, 30)), *copied[start:start + rng.randint(1, 40)], *rng.choices(vocabulary, k=5)]))
    want = set()
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            w, size = item.split(), min(8, len(item.split()))
            windows = [" ".join(w[a:a + size]) for a in range(len(w) - size + 1)]
            held = sum(f" {x} " in f" {text} " for x in windows)
            if held >= min(0.5 * len(windows), 23):
                want.add((t, i, held))
    found = decontamination.find_leaks(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
    )
    assert {(r.doc_id, r.item_id, r.n_windows) for r in found.collect()} == want and len(want) > 20


def test_license_phrases_and_notices(spark):
    docs = spark.createDataFrame(
        [
            (1, "Licensed under the Apache License, Version 2.0."), (2, "the apache-license and CC BY, mit license"),
            (3, None), (4, "Released under the terms of the MIT License"),
        ],
        "doc_id long, text string",
    )
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert (found[1].labels, found[1].first_word, found[1].n_words, found[1].score) == ("apache,apache-2.0", 3, 8, 1.0)
    assert (found[2].base_labels, found[2].n_base, found[2].first_word, found[2].last_word) == ("apache,cc-by,mit", 3, 1, 6)
    assert tuple(found[3])[1:] == (0, 0, None, None, "", "", 0.0)
    assert found[4].labels == "mit"


def test_notices_need_their_whole_wording(spark):
    labels, texts = zip(*[(label, re.sub(r"[\[\]]", "", t)) for label, t in license_scan.TEMPLATES if "{" not in t])
    cut = [t.rsplit(" ", 1)[0] for t in texts if len(t) > 150]
    by = "Licensed under a Creative Commons Attribution 4.0 International License"
    docs = spark.createDataFrame(list(enumerate([*texts, by, *cut, "x " * 200_000 + by])), "doc_id long, text string")
    rows = sorted(license_scan.scan_licenses(docs).collect())
    for row, label in zip(rows, labels):
        assert label in row.labels.split(",")
    assert rows[len(texts)].labels == rows[-1].labels == "cc-by-4.0"
    assert all(row.score < 1 for row in rows[len(texts) + 1:-1])
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_template_gaps_take_any_words_up_to_their_width():
    notice = license_scan.TokenAutomaton("by {2} for [all] use")
    accepts = lambda text: notice.accepts_at(text.encode().split(), 0)
    assert accepts("by for use") and accepts("by a b for all use")
    assert not accepts("by a b c for use") and not accepts("by a for some use")


def test_quality_counts_and_verdicts(docs):
    model = quality_rules.QualityModel(None, 1.0)
    for row in quality_rules.judge_quality(docs.select("doc_id", "text"), model, keep=("doc_id", "text")).collect():
        text = row.text or ""
        w, lines = text.split(), [x for x in text.split("\n") if x.strip()]
        windows = Counter(tuple(w[a:a + 8]) for a in range(len(w) - 7))
        repeated = {a + k for a in range(len(w) - 7) if windows[tuple(w[a:a + 8])] > 1 for k in range(8)}
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)))
        assert row.n_repeat_words == len(repeated)
        assert row.kept == (not row.base_failed) == (len(w) >= 20 and 100 * len(repeated) <= 30 * len(w))


def test_isolation_forest_rejects_outliers():
    rng = np.random.default_rng(3)
    rows = np.concatenate([rng.normal(0, 1, (400, 3)), rng.normal(9, 1, (20, 3))])
    good = np.arange(420) < 400
    scores = quality_rules.IsolationForest.fit(rows).anomaly(rows)
    rejected = scores > quality_rules.calibrate(scores, good)
    assert rejected[~good].mean() > 0.9 and rejected[good].mean() < 0.02


def test_every_labelled_document_fits_the_quality_model(spark):
    # Made-up texts: each good one has its own share of capitals, the bad ones are full of signs.
    texts = [" ".join([*["Word"] * (k % 7), *words(60, k).split()]) for k in range(300)] + ["#$ " + "a%b& c|d " * 3 + words(30, k) for k in range(12)]
    copies = spark.range(40).withColumnRenamed("id", "copy")
    docs = spark.createDataFrame([(k, t, int(k < 300)) for k, t in enumerate(texts)], "id long, text string, quality int")
    docs = docs.crossJoin(copies).selectExpr("id * 40 + copy AS doc_id", "text", "quality")
    model = quality_rules.fit_quality_model(docs, docs)
    stats = np.array([quality_rules.text_counts(t.encode())[1] for t in texts])
    whole = quality_rules.IsolationForest.fit(np.repeat(stats, 40, axis=0))
    assert np.array_equal(model.forest.cut, whole.cut) and np.array_equal(model.forest.length, whole.length)
    assert model.threshold == quality_rules.calibrate(whole.anomaly(stats), np.arange(312) < 300)


def test_archive_gives_back_every_page(spark, tmp_path):
    page = "<p>" + "same " * 40 + "ü</p>"
    rows = [(3, "u3", page), (1, "u1\r\nX: y", page), (2, None, page), (4, "u4", "tiny"), (5, "u5", "tiny"), (6, "u6", None), (None, "n", page)]
    web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == 3
    found = {r.page_id: r for r in web_archive.read_archive(spark, str(tmp_path / "a")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None),
        6: ("response", None), None: ("response", None),
    }
    for page_id, _, html in rows:
        assert bytes(found[page_id].payload) == (html or "").encode()
    assert bytes(found[4].record).endswith(b"Content-Length: 4\r\n\r\ntiny\r\n\r\n")


def test_language_of_new_texts(spark):
    sample = {"xx": " " + words(400, 8), "yy": " " + words(400, 9).translate(str.maketrans("abcdefghijklmnop", "qrstuvwxyzäöüßéè"))}
    docs = spark.createDataFrame([(1, words(30, 10)), (2, "qrst uvwx zäö üßé"), (3, None), (4, "12 !"), (5, "½ ² Ⅷ")], "doc_id long, text string")
    found = {r.doc_id: r for r in language_id.identify_languages(docs, sample).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, 5)] == ["xx", "yy", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_a_language_of_long_texts_only_is_learned(spark):
    docs = spark.createDataFrame([(k, words(9000, k), "long") for k in range(6)] + [(9, None, "null")], "doc_id long, text string, lang string")
    assert {lang: len(text) > 10_000 for lang, text in language_id.sample_texts(docs).items()} == {"long": True}


def test_phrases_are_longest_matches():
    automaton = language_id.SuffixAutomaton("banana band")
    assert automaton.phrases("banana") == 1 and automaton.phrases("nanaband") == 2 and automaton.phrases("xnx") == 3


def test_toxicity_on_held_out_texts():
    rng = random.Random(12)
    def text(toxic):  # invented insults among invented words
        found = words(60, rng.random()).split()
        return [w.encode() for w in (found + ["vilewort", "scumleaf"] * 3 if toxic else found)]
    marks = np.arange(400) % 2 == 0
    texts = [text(m) for m in marks]
    vocabulary = sorted({w for t in texts[:200] for w in t})
    model = toxicity.kneser_ney(texts[:200], marks[:200], vocabulary, np.full(len(vocabulary) + 1, 1 / (len(vocabulary) + 1)))
    model.curve = toxicity.fit_curve(model.features(texts[200:300]), marks[200:300])
    scores = model.score([*texts[300:], []])
    assert ((scores[:-1] >= toxicity.TOXIC_FROM) == marks[300:]).mean() > 0.95
    assert 0 <= scores[-1] < toxicity.TOXIC_FROM


@pytest.mark.parametrize(
    ("text", "found"),
    [  # invented people and numbers
        ("Mail a.b@c.example.com or +1 (974) 555-3436.", ["email", "phone"]),
        ("1.2.3.4 but not 1.2.3.999; 4111-1111-1111-1111", ["ip", "card"]),
        ("jane [at] host [dot] example [dot] com", ["email"]),
        ("jоhn@exаmple.com", ["email"]),
        ("call plus four nine one seven zero one two three four five six", ["phone"]),
        ("call plus 49 one seven zero 123 four five six.", ["phone"]),
        ("host one nine two dot one six eight dot one dot one", ["ip"]),
        ("anna at posten dot se", ["email"]), ("rows 10, 20, one, 30 and two", []),
        ("look at the dot product", []), ("", []),
    ],
)
def test_personal_data(text, found):
    base, spans = personal_data.find_personal_data(text)
    assert [personal_data.KINDS[k] for _, _, k in spans] == found
    assert set(base) <= set(spans)


def test_masking_keeps_other_columns(docs):
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert personal_data.mask("write to x@y.org now") == "write to <EMAIL> now"


@pytest.mark.parametrize("address", ["alex\u0430nder@example.com", "john [dot] smith@example.com"])  # invented people
def test_masking_covers_the_disguised_part_of_an_address(address):
    assert personal_data.mask(f"write to {address} now") == "write to <EMAIL> now"


def test_packing_is_gapless_and_whole(docs):
    encode = packing.Tokenizer(packing.ranks_path()).encode
    pieces = packing.pack_documents(docs.filter("doc_id != 3"), packing.ranks_path()).collect()
    texts = {r.doc_id: encode(r.text or "") + [packing.END_TOKEN] for r in docs.collect()}
    for doc_id in {p.doc_id for p in pieces}:
        at = 0
        for k, p in enumerate(sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.piece)):
            ids = np.array(texts[doc_id][at:at + p.length], "<u4")
            assert (p.piece, p.start, p.ids_crc32) == (k, at, zlib.crc32(ids.tobytes()))
            at += p.length
        assert at == len(texts[doc_id])
    for sequence in {p.sequence_id for p in pieces}:
        end = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= packing.SEQUENCE_TOKENS


def test_token_ids_equal_those_of_the_vocabulary():
    whole = tokenizers.Tokenizer.from_file(packing.ranks_path().replace(".tiktoken", ".json"))
    ours = packing.Tokenizer(packing.ranks_path())
    rng = random.Random(21)
    parts = ["x", "word", "it's", "12", "é", "--", " ", " ", "\n", "\n", "\t", "\u00a0", "\u3000", "\r\n", "\x1c", "<|endoftext|>"]
    texts = ["x\u00a0y\u00a0z\n\n\nw", "x \u00a0 y\tz", "one two\nthree <|endoftext|> four"]
    for text in texts + ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000)]:
        assert np.frombuffer(ours.ids(text), "u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_jobs_accept_an_empty_table(spark, docs):
    none = docs.limit(0)
    no_labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_rules.judge_quality(none, quality_rules.fit_quality_model(none, no_labels)).count() == 0
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity_model(none, no_labels)).count() == 0
    assert language_id.identify_languages(none, language_id.sample_texts(none)).count() == 0
    assert packing.pack_documents(none, packing.ranks_path()).count() == 0
    assert near_duplicates.find_near_duplicates(none, 5).count() == 0
    assert repeated_text.remove_repeated_text(none).count() == 0


def test_shared_word_counts_cover_every_document(spark):
    docs = spark.createDataFrame([(1, "One two, two"), (2, "TWO three"), (3, None), (4, ""), (5, "two")], "doc_id long, text string")
    shares = toxicity.corpus_shares(docs, [b"one", b"two", b"unseen"])
    # Five words counted once a document, three of them different.
    assert np.allclose(shares * (5 + 0.5 * 4), [0.5, 1.5, 3.5, 0.5])


def test_rare_shingles_bring_all_similar_sets_together(spark):
    rng = random.Random(5)
    common = list(range(60))
    sets = {i: set(rng.sample(common, rng.randint(48, 60))) | {1000 + i * 10 + k for k in range(rng.randint(0, 9))} for i in range(60)}
    shingles = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "set_id long, shingles array<long>")
    grouped = spark.createDataFrame([(i, i % 20) for i in sets], "set_id long, group long")
    found = {tuple(r) for r in near_duplicates.still_possible(grouped, shingles, 80).collect()}
    apart = {(a, b) for a in sets for b in sets if a < b and a % 20 != b % 20}
    similar = {(a, b) for a, b in apart if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert similar and similar <= found <= apart
    assert len(found) < len(apart)


def test_plain_identifiers_equal_their_patterns():
    """Made-up strings of the characters that matter, against the patterns that define addresses."""
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(8)
    for _ in range(20_000):
        text = "".join(rng.choices("ab_-.@ é", k=rng.randint(0, 25)))
        assert [s[:2] for s in personal_data.emails(text)] == [m.span() for m in email.finditer(text)]
        text = "".join(rng.choices("12... x", k=rng.randint(0, 25)))
        assert [m.span() for m in personal_data.IP.finditer(text)] == [m.span() for m in ip.finditer(text)]


@pytest.mark.parametrize("text", ["7" * 1_000_000, "a" * 1_000_000 + " b@c", " " * 1_000_000 + "x dot y", "1." * 500_000, "a@" * 500_000])
def test_personal_data_in_long_runs_takes_linear_time(text):
    began = time.process_time()
    personal_data.find_personal_data(text)
    assert time.process_time() - began < 10
