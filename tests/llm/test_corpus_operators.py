"""Corpus operators against brute force on small rows, odd ones included."""

import collections
import html
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from inningcast.llm.common import merge_components
from inningcast.llm import (decontamination, html_text, license_scan, passages, quality_model, quality_rules,
                            sentencepiece_sampling, shingle_join, token_counts, url_filter)

SCHEMA = "doc_id long, text string, g string, h string, a string"
SPACES = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(n=60, words=90, seed=3):
    """Invented words: originals, copies with changed words, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    rows = []
    for i in range(n):
        base = [word() for _ in range(words + rng.randint(-20, 20))]
        rows.append((i * 3, " ".join(base)))
        for j in range(rng.randint(0, 3)):
            copy = [word() if rng.random() < 0.01 * (j + 1) else w for w in base]
            rows.append((i * 3 + 1000 * (j + 1), " ".join(copy)))
    return rows + [(5001, None), (5002, ""), (5003, " \n"), (5004, "one Two"), (5005, "One two"), (5006, "x " * 3000),
                   rows[0], (None, rows[1][1])]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, size=5):
    w = SPACES.findall((text or "").lower())
    return frozenset(tuple(w[i:i + size]) for i in range(len(w) - size + 1)) if len(w) >= size else frozenset([tuple(w)] if w else [])


def test_shingle_components_match_all_pairs(documents, texts):
    sets = [shingles(t) for _, t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared and 100 * shared >= 80 * (len(a) + len(sets[j]) - shared):
                root[find(i)] = find(j)
    low = {}
    for i, (x, _) in enumerate(texts):
        if x is not None:
            low[find(i)] = min(low.get(find(i), x), x)
    want = sorted((str(x), len(s), low.get(find(i))) for i, ((x, _), s) in enumerate(zip(texts, sets)))
    got = sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in shingle_join.shingle_components(documents).collect())
    assert got == want
    assert len({c for *_, c in want}) < len(want) - 20


def test_token_counts_equal_the_library(documents, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = [(1, "a  b <|endoftext|>  x"), (2, "don't  we'll\r\n\r\n x"), (3, "\n\na  b\n c\t"), (4, None)]
    spark = documents.sparkSession
    frame = spark.createDataFrame(odd + texts, "doc_id long, text string")
    want = sorted((str(i), len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in odd + texts)
    for head_rows in (1_000_000, 10):
        rows = token_counts.count_tokens(frame, path, head_rows=head_rows).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in rows) == want


def test_repeated_passages_and_cuts(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("klmnopqr") for _ in range(6))
    passage = [word() for _ in range(60)]
    changed = [w if i != 30 else "other" for i, w in enumerate(passage)]
    rows = [(1, [word() for _ in range(40)] + passage), (2, passage + [word() for _ in range(30)]),
            (3, [word() for _ in range(25)] + changed + [word() for _ in range(9)]), (4, [word() for _ in range(200)]), (5, passage)]
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in rows] + [(6, None), (None, " ".join(passage))], "doc_id long, text string")
    found = passages.repeated_passages(frame)
    spans = {r.doc_id: (r.start_word, r.end_word, r.source_doc_id) for r in found.collect()}
    assert spans == {2: (0, 60, 1), 3: (25, 85, 1), 5: (0, 60, 1)}
    left = {r.doc_id: r.text for r in passages.cut_passages(frame, found).collect()}
    assert left[2] == " ".join(rows[1][1][60:]) and left[4] == " ".join(rows[3][1])
    assert 5 not in left and set(left) == {1, 2, 3, 4, 6, None}


def made_up_words(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice("klmnopqr") for _ in range(6)) for _ in range(n)]


def passage_spans(spark, rows):
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    found = passages.repeated_passages(frame)
    return frame, found, {(r.doc_id, r.start_word, r.end_word, r.source_doc_id) for r in found.collect()}


def test_passage_of_pieces_that_earlier_texts_hold(spark):
    passage = made_up_words(60, 5)
    rows = [(1, passage[:30] + made_up_words(40, 6)), (2, made_up_words(40, 7) + passage[30:]), (3, passage), (4, passage)]
    assert passage_spans(spark, rows)[2] == {(4, 0, 60, 3)}


def test_every_shared_run_lies_in_a_passage(spark):
    rng = random.Random(8)
    lines = [made_up_words(rng.randint(1, 40), 100 + i) for i in range(12)]
    rows = [(i, [w for _ in range(8) for w in rng.choice(lines)]) for i in range(40)]
    earlier, want = set(), set()
    for i, w in rows:
        held = {tuple(w[k:k + 50]): k for k in range(len(w) - 49)}
        want |= {(i, k + j) for k in range(len(w) - 49) if tuple(w[k:k + 50]) in earlier for j in range(50)}
        earlier |= held.keys()
    got = {(i, k) for i, start, end, _ in passage_spans(spark, rows)[2] for k in range(start, end)}
    assert len(want) > 500 and want <= got


def test_own_words_between_shared_passages_stay(spark):
    top, end, own = made_up_words(100, 11), made_up_words(100, 12), made_up_words(150, 13)
    frame, found, spans = passage_spans(spark, [(1, top + made_up_words(150, 14) + end), (2, top + own + end)])
    assert spans == {(2, 0, 100, 1), (2, 250, 350, 1)}
    assert {r.doc_id: r.text for r in passages.cut_passages(frame, found).collect()}[2] == " ".join(own)


def test_alignment_over_changed_missing_and_added_words():
    a = list(range(100))
    b = a[:20] + [901, 902] + a[20:50] + a[52:70] + [903] + a[71:]
    assert passages.aligned_stretches(np.array(a), np.array(b), [(30, 32, 6)], 50) == [(0, 100, 0, 97)]


def test_lines_said_again_and_again(spark):
    lines = made_up_words(12, 21) * 10
    changed = [w if i % 24 != 12 else f"other{i}" for i, w in enumerate(lines)]
    rows = [(1, made_up_words(30, 22) + lines), (2, made_up_words(20, 23) + lines + made_up_words(20, 24)),
            (3, made_up_words(25, 25) + changed), (4, ["again"] * 90), (5, ["again"] * 70)]
    assert passage_spans(spark, rows)[2] == {(2, 20, 140, 1), (3, 25, 145, 1), (5, 0, 70, 4)}


def test_chains_keep_order_and_split_at_gaps():
    assert passages.chains([1, 11, 21, 400], [5, 15, 25, 2], 16) == [(1, 5, 21, 25), (400, 2, 400, 2)]


def test_contained_items(spark):
    item = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu."
    rows = [(1, "x " * 500 + item.upper() + " y" * 500), (2, item[:25]), (3, None), (1, "other text"), (4, item.replace("zeta", "zzz"))]
    found = decontamination.find_contained(spark.createDataFrame(rows, "doc_id long, text string"),
                                           spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string"))
    assert [(r.doc_id, r.item_id, r.containment) for r in found.collect()] == [(1, 7, 1.0)]


def test_contained_items_match_all_pairs(spark):
    """Made-up texts and items of one to thirty words, compared with every pair."""
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(40)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 4, 5, 6, 12, 30])))) for i in range(40)] + [(99, ""), (98, "?!")]
    docs = []
    for i in range(120):
        held = rng.choice(items)[1].split()
        if len(held) > 8 and rng.random() < 0.5:
            held[rng.randrange(len(held))] = "other"
        docs.append((i, ", ".join(rng.choices(vocabulary, k=rng.randrange(12)) + held + rng.choices(vocabulary, k=rng.randrange(12)))))

    def shingles(text, size):
        w = [x for x in re.split(r"[^a-z0-9]+", text.lower()) if x]
        return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)}

    want = set()
    for item, text in items:
        size = min(5, len(re.findall("[a-z0-9]+", text)))
        grams = shingles(text, size) if size else set()
        want |= {(doc, item) for doc, whole in docs if grams and 100 * len(grams & shingles(whole, size)) >= 80 * len(grams)}
    found = decontamination.find_contained(spark.createDataFrame(docs, "doc_id long, text string"),
                                           spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == sorted(want)


def test_segmenting_a_batch_takes_little_memory():
    class Model:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
            value = f.read()

    draw = random.Random(5)
    texts = [" ".join("".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 9))) for _ in range(150)) for _ in range(1000)]
    ids = pa.array(range(len(texts)), pa.int64())
    batch = pa.RecordBatch.from_arrays([ids, pa.array(texts), ids], ["id", "text", "key"])
    segment = sentencepiece_sampling._segment(Model, 2, 0)
    list(segment([batch.slice(0, 1)]))
    tracemalloc.start()
    try:
        rows = sum(len(found) for found in segment([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 2 * len(texts) and peak < 100e6


def test_sampled_segmentations_decode_to_the_text(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = sentencepiece_sampling.sample_segmentations(documents.filter("doc_id is not null"), path, count=3)
    decoded = sentencepiece_sampling.decode_pieces(rows, path, text_column="decoded").collect()
    want = {i: t or "" for i, t in texts}
    assert {r.doc_id for r in decoded} == {i for i in want if i is not None}
    assert all(r.decoded == want[r.doc_id] for r in decoded)
    by_text = collections.defaultdict(set)
    for r in decoded:
        by_text[r.doc_id, r["sample"]].add(tuple(r.pieces))
    assert all(len(x) == 1 for x in by_text.values())
    assert len({tuple(r.pieces) for r in decoded if r.doc_id == 3}) == 3


def test_encoded_documents_come_with_their_decoded_text(documents, texts):
    rows = sentencepiece_sampling.encode_documents(documents.filter("doc_id < 30")).collect()
    want = {i: t for i, t in texts if i is not None and i < 30}
    assert {r.doc_id: r.text for r in rows} == want and all(r.text == want[r.doc_id] for r in rows)


def test_license_phrases_and_notices(spark):
    rows = [(1, "See the MIT License; the MIT-license."), (2, "GNU general public license"), (3, None), (3, "mit and license"),
            (4, "Redistribution and use in source and also binary forms, with or without modification, are permitted provided "
                "that the following conditions are met")]
    texts, spans = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted((r.id, r.label, r.phrase, r.start) for r in texts.join(spans, "row").collect())
    assert got == [(1, "mit", True, 2), (1, "mit", True, 5), (2, "gpl", True, 1), (4, "bsd", False, 0)]
    assert texts.count() == 5


def test_rule_ledger_matches_plain_counts(documents, texts):
    def measure(t):
        t = t or ""
        w, seen, lines, again = SPACES.findall(t), set(), 0, set()
        runs = collections.Counter(zip(w, w[1:], w[2:]))
        for i in range(len(w) - 2):
            if runs[tuple(w[i:i + 3])] > 1:
                again.update((i, i + 1, i + 2))
        for line in filter(SPACES.search, t.split("\n")):
            lines += line in seen
            seen.add(line)
        return len(w), sum(map(len, w)), lines, len(again)

    ledger = quality_rules.rule_ledger(documents)
    got = sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in ledger.collect())
    assert got == sorted((str(i), *measure(t)) for i, t in texts)
    effects = {r.rule: (r.fails, r.fails_alone) for r in quality_rules.ablation(ledger, quality_rules.BASE_POLICY).collect()}
    assert effects == {"too_few_words": (5, 5), "repeated_words": (1, 1)}


def test_quality_model_tells_held_out_texts_apart(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = [(i, i % 2, " ".join(word() + ("" if i % 2 else "***") for _ in range(150))) for i in range(120)]
    frame = spark.createDataFrame(rows + [(500, 1, None)], "doc_id long, quality int, text string")
    model = quality_model.fit_quality_model(frame.filter("doc_id < 80"))
    scores = {r.doc_id: r.score for r in quality_model.score_quality(frame, model).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 1) for i in range(80, 120)) and 0 <= scores[500] <= 1
    assert quality_model.fit_quality_model(frame.filter("quality = 1")) is None


def test_main_text_of_pages():
    page = ("<html><body><nav><a>Home</a></nav><div class=sidebar>More, here.</div><div class=content><h2>Title &amp; co</h2>"
            "<p>One, two.\n  three<p>Four, five; six.<ul><li>a<li>b</ul></div><div class='comments'><p>Nice. blog!</div></body></html>")
    assert html_text.main_text(page) == "Title & co\nOne, two. three\nFour, five; six.\na\nb"
    assert html_text.main_text(None) == html_text.main_text("<nav>a</nav>") == ""


PROSE = "<p>Long words, here; they go on and on. And more, too.</p>"
PROSE_TEXT = "Long words, here; they go on and on. And more, too."


@pytest.mark.parametrize("page, text", [
    (f"<div class='has-sidebar'><article>{PROSE}</article></div>", PROSE_TEXT),
    (f"<article>{PROSE}</article><div class=ad>Buy, now.</div><article><p>Two.</p></article>", f"{PROSE_TEXT}\nTwo."),
    (f"<article>{PROSE}<p class='related-work'>Seen.</p></article>", f"{PROSE_TEXT}\nSeen."),
    ("<p title=it's>One, two.</p><p>Three's here.</p>", "One, two.\nThree's here."),
    ("<div class=ad>Buy, now. Go.</div><article><h1></h1></article>", ""),
    ("1 < 2 <b>bold", "1 < 2 bold"),
])
def test_main_text_keeps_the_article(page, text):
    assert html_text.main_text(page) == text


def test_tag_path_ratios_choose_the_content():
    page = (f"<body><div><div>Home</div><div>Contact</div></div><div><h2>Title</h2><div>{PROSE * 2}</div></div>"
            "<div>Login</div></body>")
    assert html_text.main_text(page) == f"Title\n{PROSE_TEXT}\n{PROSE_TEXT}"
    assert html_text.main_text(page, threshold=0) == f"Home\nContact\nTitle\n{PROSE_TEXT}\n{PROSE_TEXT}\nLogin"


@pytest.mark.parametrize("piece", ["<a ", "<div>a", "<p class=\"x", "<b>", "<", "<!--", "<script>", "<div></p>", "<li>a"])
def test_broken_pages_take_linear_time(piece):
    start = time.process_time()
    html_text.main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 20


def test_page_texts_equal_the_articles_they_were_made_of(spark):
    """Pages made up for this test: known article blocks between menus, adverts and comments."""
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice(["sun", "rain,", "a&b", "wind.", "été", "x<y"]) for _ in range(n))
    rows, expected = [(-1, None, None), (-2, "u", ""), (-2, "u", "")], {-1: "", -2: ""}
    for i in range(200):
        blocks = [say(rng.randint(1, 60)) for _ in range(rng.randint(1, 8))]
        body = "".join(f"<{t}>{html.escape(b)}{rng.choice(['', f'</{t}>'])}" if t == "p" else f"<{t}>{html.escape(b)}</{t}>"
                       for b in blocks for t in [rng.choice(["p", "h2", "p", "blockquote"])])
        rows.append((i, "u", f"<html><head><title>t</title><script>'<p>'</script></head><nav><a href=/>{say(3)}</a></nav>"
                             f"<div class='ad-slot'>{html.escape(say(30))}</div><article>{body}</article>"
                             f"<div id=comments><p>{html.escape(say(40))}</p></div><footer>{html.escape(say(9))}</footer></html>"))
        expected[i] = "\n".join(blocks)
    pages = spark.createDataFrame([(*row, "extra") for row in rows], "page_id long, url string, html string, text string")
    found = html_text.extract_text(pages).collect()
    assert len(found) == len(rows)
    assert all(r.text == expected[r.page_id] and r.n_chars == len(r.text) for r in found)
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_url_rules_and_learned_verdicts(spark):
    urls = [("http://WWW.Example.com/en/1", "www.example.com/en/"), ("http://m.example.com/en/1", "example.com/en/"),
            ("https://a.net/es/?q", "net/es/"), ("https://b.com/x#y", "com/"), ("no scheme", None), (None, None)]
    urls += [(f"https://{h}{i}.org/p/{i}", None) for i in range(40) for h in ("free-casino-", "garden")]
    frame = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls)], "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.judge_urls(frame, trees=5).collect()}
    assert [rows[i].rule for i in range(len(urls))] == [r for _, r in urls]
    assert [rows[i].verdict for i in range(4)] == ["allow", "block", "block", "allow"]
    assert (rows[0].host, rows[0].path, rows[4].host, rows[5].path) == ("www.example.com", "/en/1", "", "")
    assert all(rows[i].verdict == ("block" if i % 2 == 0 else "allow") for i in range(6, len(urls)))


def test_empty_tables(empty):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    items = empty.select(F.col("doc_id").alias("item_id"), "text")
    for frame in (shingle_join.shingle_components(empty), token_counts.count_tokens(empty, counts), passages.repeated_passages(empty),
                  decontamination.find_contained(empty, items), sentencepiece_sampling.sample_segmentations(empty, model),
                  license_scan.scan_licenses(empty)[1], quality_rules.rule_ledger(empty), quality_model.score_quality(empty, None),
                  url_filter.judge_urls(empty.select("doc_id", F.col("text").alias("url")), "doc_id")):
        assert frame.count() == 0


def test_components_merge_over_later_links(spark):
    def frame(*pairs):
        return spark.createDataFrame(list(pairs), "a long, b long")

    parts = merge_components(None, frame((5, 6), (7, 8), (2, 3)))
    assert merge_components(parts, frame((6, 5), (3, 2))) is parts
    parts = merge_components(parts, frame((6, 8), (1, 7), (10, 11)))
    found = {r.node: r.component for r in parts.collect()}
    assert found == {1: 1, 5: 1, 6: 1, 7: 1, 8: 1, 2: 2, 3: 2, 10: 10, 11: 10}
    assert parts.count() == len(found)
