"""Corpus operators against brute force, exact round trips and reference tokenizers.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lading.llm import archives, common, decontamination, html_text, jaccard_join, jobs, licenses, packing, quality, repeats, sharding, token_counts
from lading.llm.components import component_labels
from lading.llm.jaccard_join import jaccard_components

ODD_TEXTS = [None, "", " \n ", "one", "ONE", "a b c", "x " * 3000, "é\x0bÉ ü", "word " * 40, "word " * 40]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, texts, more="source string, n_shingles string"):
    rows = [(i, t, f"s{i % 3}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {more}")


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    base = [[rnd.choice(vocabulary) for _ in range(rnd.randrange(5, 120))] for _ in range(25)]
    out = list(ODD_TEXTS)
    for _ in range(150):
        words = list(rnd.choice(base))
        for _ in range(rnd.randrange(0, 4)):
            words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("region_shingles", [2_000_000, 800])
def test_jaccard_components_equal_all_pairs(spark, texts, region_shingles):
    sets = []
    for text in texts:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)]
        sets.append({tuple(words[i:i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = jaccard_components(table(spark, texts), region_shingles=region_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_hashes_are_handed_on_in_portions(monkeypatch):
    texts = pa.array([" ".join(f"w{i * 7 + j}" for j in range(200)) for i in range(60)] + [None, ""])

    def found():
        rows = [row for batch in jaccard_join._smallest_hashes(texts, 4, 35, 8) for row in batch.to_pylist()]
        pairs = [(row["range"], *pair) for row in rows for pair in zip(np.frombuffer(row["hashes"], np.uint64), np.frombuffer(row["owners"], np.int64))]
        return sorted(pairs), [sum(len(x) for x in batch["hashes"].to_pylist()) for batch in jaccard_join._smallest_hashes(texts, 4, 35, 8)]

    whole, sizes = found()
    assert len(sizes) == 1 and len(whole) == 60 * 69
    monkeypatch.setattr(jaccard_join, "PORTION_BYTES", 5000)
    parts, portions = found()
    assert parts == whole and len(portions) > 10 and max(portions) < sizes[0] / 10


def test_words_are_forgotten_after_packing():
    ids = packing.TokenIds(os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_BPE))
    before = ids.of("some words to remember")
    assert ids._known
    ids.forget()
    assert not ids._known and ids.of("some words to remember") == before


def test_packing_encodes_portions_without_remembering_words(monkeypatch):
    ids = packing.TokenIds(os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_BPE))
    for text in ("some  words to <|endoftext|> encode", " a b\n c ", ""):
        whole = ids.of(text, packing.SPECIAL_TOKENS, remember=False)
        assert not ids._known and whole == ids.of(text, packing.SPECIAL_TOKENS)
        ids.forget()
    batch = pa.RecordBatch.from_pydict({"id": list(range(50)), "text": ["x" * 100] * 48 + [None, "y" * 900]})
    monkeypatch.setattr(common, "PORTION_BYTES", 500)
    parts = list(common.portions([batch], "text"))
    assert pa.Table.from_batches(parts).combine_chunks().to_pylist() == batch.to_pylist()
    assert max(sum(len(t or "") for t in part["text"].to_pylist()) for part in parts[:-1]) <= 500


def test_batches_of_long_texts_are_bounded_in_bytes(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    docs = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("made up "), 1000).alias("text"))
    got = common.map_batches(docs, sizes, "n long, size long").collect()
    assert sum(r.n for r in got) == 3000 and max(r.size for r in got) < 4_000_000


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    assert {tuple(r) for r in component_labels(links).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


@pytest.mark.parametrize("most", [2000, 3])
def test_repeats_equal_brute_force(spark, most):
    rnd, length = random.Random(3), 40
    parts = [rnd.choice(["ab", "c", "é", "z ", "q"]) for _ in range(4000)]
    passages = ["".join(parts[i:i + 60]) for i in range(0, 300, 60)]
    texts = [None, "", "a" * 200, "a" * 200, "a" * 39, "a" * 41]
    for _ in range(200):
        start = rnd.randrange(300, 3900)
        cut = rnd.choice(passages)[rnd.randrange(20):]
        texts.append("".join(parts[start:start + rnd.randrange(30)]) + cut + "".join(parts[start:start + rnd.randrange(20)]))
    seen = Counter(b[i:i + length] for b in ((t or "").encode() for t in texts) for i in range(len(b) - length + 1))
    want = []
    for data in ((t or "").encode() for t in texts):
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            if seen[data[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want.append((len(data), len(data) - len(kept), int((np.diff(gone.astype(int)) == -1).sum()), hashlib.sha256(kept).hexdigest()))
    cut = repeats.remove_repeats(table(spark, texts), length=length, index_stretches=most)
    got = cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == want


def test_quality_measures_equal_plain_python(spark, texts):
    texts = texts + ["a b c d e f g h i j\n" * 3 + "#x| $", "1 2 3 4 5 6 1 2 3 4 5 7 8 9 10 11 12 13 14 15 16 17 18 19 20 21 22"]
    for row in quality.apply_host_rules(quality.measure(table(spark, texts))).collect():
        words, text = words_of(row.text), row.text or ""
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if words_of(x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_a_failing_host_takes_its_good_texts_along(spark):
    rows = [(i, h, h == "bad" and i % 10 > 0) for h in ("good", "fair", "bad") for i in range(200)] + [(0, None, False)]
    judged = quality.apply_host_rules(spark.createDataFrame(rows, "doc_id long, source string, base_failed boolean"))
    assert {(r.source, r.kept) for r in judged.select("source", "kept").distinct().collect()} == {
        ("good", True), ("fair", True), ("bad", False), (None, True)}


def test_token_ids_and_counts_equal_the_tokenizers(texts):
    from tokenizers import Tokenizer, models
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = packing.tokenizer(os.path.join(folder, jobs.BYTE_BPE))
    odd = ["a   b", " a ", "\n a\n  b", "it's  'll x \t y <|endoftext|>", "a \nb  \n c  d", "　 é　 b", "x <|endoftext|> y  <|endoftext|><|endoftext|>"]
    for special in (packing.SPECIAL_TOKENS, None):
        library.encode_special_tokens = special is None
        for text in [t for t in texts if t] + odd:
            assert np.frombuffer(ids.of(text, special), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    vocabulary = token_counts.read_vocabulary(os.path.join(folder, jobs.PIECES))
    unigram = Tokenizer(models.Unigram([("\0", min(vocabulary.values())), *vocabulary.items()], 0, False))
    counter = token_counts.UnigramCounter(vocabulary)
    for word in {w for t in texts for w in words_of(t)} | {"straightforwardness", "日本語x", "a😀😀b", "㍿"}:
        assert counter.count_word(word) == len(unigram.encode(token_counts.WORD_START + word).ids), word


def test_packing_is_gapless_complete_and_close_to_the_bound(spark, texts):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_BPE)
    rows = packing.pack_texts(table(spark, texts), ranks, size=64).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc, text in enumerate(texts):
        pieces = sorted(by_doc[doc], key=lambda r: r.piece)
        assert b"".join(p.ids for p in pieces) == packing.tokenizer(ranks).of(text or "") + b"\2\0\0\0"
        assert [p.length for p in pieces[1:]] == [64] * (len(pieces) - 1)
    for held in by_sequence.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) <= 1.05 * sum(r.length for r in rows) / 64 + 2


def test_shards_are_even_and_rebalancing_moves_few_slots(spark, texts, scratch):
    records = table(spark, texts).select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("size"))
    rows = sharding.assign_shards(records, scratch + "/map", identity=["doc_id"], size="size", shards=4).collect()
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    sizes = {slot: 10 + slot % 7 for slot in range(1000)}
    before = sharding.balance(sizes, 9)
    after = sharding.balance(sizes, 10, before)
    loads = Counter()
    for slot, shard in after.items():
        loads[shard] += sizes[slot]
    assert max(loads.values()) - min(loads.values()) < 40
    assert sum(before[s] != after[s] for s in sizes) < 150


def test_archives_round_trip(spark, scratch):
    pages = [(3, "http://a.example/x", "<p>é\r\n\r\nb</p>"), (1, "http://b.example/", "<p>é\r\n\r\nb</p>"), (2, None, None), (7, "u", ""), (None, "v", "z")]
    archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch + "/warc")
    rows = {r.page_id: r for r in archives.read_captures(spark, scratch + "/warc").collect()}
    assert len(rows) == 5
    assert {i: r.response.kind for i, r in rows.items()} == {1: "response", 3: "revisit", 2: "response", 7: "revisit", None: "response"}
    assert bytes(rows[1].response.payload).decode() == pages[0][2]
    assert (rows[3].refers_to_page, rows[3].response.payload_bytes) == (1, len(pages[0][2].encode()))
    assert rows[7].response.payload_digest == archives.payload_digest(b"") and rows[1].request.record_id


def test_main_text_keeps_the_article_only():
    page = """<html><head><title>t</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
      <div class="cookie-notice"><p>We use cookies, and more, and more, of them.</p></div>
      <div><h2>Head &amp; tail</h2><p>One, two,\n three<br>four <b>fi</b>ve.<p>Short<script>var a="</p>";</script></p>
      <form><p>Your, name, here</p></form><div id=comments><p>First, comment, ever</p></div></div><footer>(c)</footer>"""
    assert html_text.main_text(page) == "Head & tail\nOne, two, three four five.\nShort"
    assert html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""
    assert html_text.main_text("<article><p>a<p>b</article><p>c") == "a\nb"


def test_main_text_survives_names_and_forms_around_it_and_keeps_short_sections():
    article = "<article><h1>Title</h1><p>One, two, three.</p></article>"
    for around in ('<div class="content has-sidebar">', '<div class="page header-fixed">', "<form>", '<div class="modal">'):
        end = "</form>" if around == "<form>" else "</div>"
        page = f'<body>{around}{article}<div class="sidebar"><p>Other, things, here, and, there</p></div>{end}<p>Imprint</p></body>'
        assert html_text.main_text(page) == "Title\nOne, two, three."
    long = "<p>" + "Words, and more words, " * 20 + "</p>"
    page = f"<body><div><h1>Title</h1></div><div>{long * 3}</div><div>The end.</div><div><a href=/>More</a></div><div class=comments>{long * 9}</div>"
    lines = html_text.main_text(page).split("\n")
    assert (lines[0], len(lines), lines[-1]) == ("Title", 5, "The end.")


def test_leaks_are_found_whole_and_clean_texts_stay(spark, texts):
    items = [(i, " ".join(f"q{i}x{k} the" for k in range(15)) + f"\nanswer number {i}") for i in range(40)] + [(90, None), (91, " ")]
    planted = {len(texts) + k: i for k, i in enumerate(range(0, 40, 7))}
    full = texts + [" ".join(["the filler"] * 50) + " " + items[i][1].upper() + " more" for i in planted.values()]
    docs, benchmark = table(spark, full), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == set(planted.items())
    left = decontamination.drop_leaks(docs, benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(range(len(texts)))
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_licenses_match_in_any_spelling(spark):
    mit = dict(reversed(licenses.KNOWN_TEXTS))["MIT"]
    full = next(t for name, t in licenses.KNOWN_TEXTS if name == "MIT" and len(t) > 100)
    docs = table(spark, ["Copyright (c) 2020 A. Person\n" + full.upper().replace(",", " ,"), "Text.\nreleased under the MIT licence", mit + " not", None, ""])
    got = {(r.doc_id, r.license_id, r.scope, r.line_no) for r in licenses.scan_licenses(docs).collect()}
    assert got == {(0, "MIT", "text", None), (1, "MIT", "line", 2)}


def test_full_licenses_match_under_titles_holders_and_other_line_breaks(spark):
    full = {name: text for name, text in licenses.known_texts() if len(text) > 500}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0", "MIT", "ISC"} <= set(full)
    owner, want, texts = "Copyright 2020 The Example Authors\nAll rights reserved.\n\n", [], []
    for name, text in full.items():
        for width in (60, 70, 76, 79):
            paragraphs = re.split(r"\n\s*\n", text)
            broken = [p if re.search(r"(?i)copyright \(c\)|copyright \[", p) else textwrap.fill(" ".join(p.split()), width) for p in paragraphs]
            texts.append((f"{name} License\n\n" if name in ("MIT", "ISC") else "") + owner + "\n\n".join(broken))
            want.append(name)
    texts.append(full["BSD-3-Clause"].replace("the copyright holder nor", "Example Inc. nor"))
    got = {r.doc_id: r.license_id for r in licenses.scan_licenses(table(spark, texts)).where("scope = 'text'").collect()}
    assert [got.get(i) for i in range(len(texts))] == [*want, "BSD-3-Clause"]


def test_texts_that_share_an_id_stay_unless_they_are_near_duplicates(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(7, a), (7, b), (3, a), (None, c), (None, c), (9, None), (9, "")]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(map(tuple, kept.collect())) == Counter([(3, a), (7, b), (None, c), (9, None), (9, "")])


def test_cut_texts_keep_their_own_replacement_characters(spark):
    # The damaged characters are made up for the test; "é" and "ĩ" share their last byte, "ü" and "ý" their first, so the passage ends inside them.
    passage = "".join(chr(97 + i * i % 23) + str(i) for i in range(200))
    rows = [(1, "a\ufffdb é" + passage + "ü c\ufffd"), (2, "x ĩ" + passage + "ļ y"), (3, "z è" + passage + "ý w")]
    docs = spark.createDataFrame([(*x, 0) for x in rows], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r.text for r in corpus_pipeline.without_repeated_passages(spark, docs, "").collect()}
    assert got == {1: "a\ufffdb  c\ufffd", 2: "x ļ y", 3: "z è w"}


def test_pipeline_stages_chain_and_take_empty_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(root + "/documents.parquet")
    for docs_in in (docs, docs.limit(0)):
        kept = docs_in
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, kept, root)
            assert out.columns == docs.columns
            kept = corpus_pipeline.saved(out, "test-stage")
        packed = corpus_pipeline.STAGES[-1][1](spark, kept, root)
        assert packed.select("doc_id").distinct().count() == kept.count()
