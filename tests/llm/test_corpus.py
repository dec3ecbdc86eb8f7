"""Each operator over small tables with odd rows, against brute force or an exact round trip."""

import hashlib
import itertools
import json
import re
import zlib
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import curriculum, decontaminate, html_wrappers, jaccard_join, language_id, line_dedup, order_minhash, sharding, simple8b, token_files, url_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, begin long, hub long"


def words(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


def changed(text: list[str], seed: int, n: int) -> list[str]:
    text = list(text)
    for k in np.random.default_rng(seed).integers(0, len(text), n):
        text[k] = f"x{seed}{k}"
    return text


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: nulls, blanks, copies, near copies of several degrees, short and long ones, and repeated words."""
    base, long = words(1, 120), words(2, 6000)
    found = [None, None, "", " \n\t ", "one", "One", "one two", "Ä ö", "a  b   c \n d ", "1234 !!", "same " * 500, "same " * 499]
    found += [" ".join(base)] * 3 + [" ".join(changed(base, k, 1 + k % 4)) for k in range(25)]
    found += [" ".join(long), " ".join(changed(long, 3, 90)), " ".join(changed(long, 4, 400))]
    found += [" ".join(words(k, 5 + k)) for k in range(10, 60)] + ["line one x\nline two y\nline three z\nline four\nend " + str(k) for k in range(4)]
    return {3 * k + 1: text for k, text in enumerate(found)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, x, None, f"s{i % 4}" if i % 5 else None, 0, 1, 2) for i, x in texts.items()], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def components(texts, part: int, whole: int, length: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(w[k : k + length]) for k in range(max(1, len(w) - length + 1))} if w else set()
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and x and y and whole * len(x & y) >= part * len(x | y):
                p, q = find(a), find(b)
                root[max(p, q)] = min(p, q)
    return {i: (len(x), find(i)) for i, x in sets.items()}


@pytest.mark.parametrize("part,length", [(90, 3), (80, 5), (80, 1)])
def test_near_duplicate_groups_equal_all_pairs(docs, texts, part, length):
    found = jaccard_join.near_duplicate_groups(docs, jaccard_join.Similarity(part, 100), length).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(texts, part, 100, length)


def test_hot_groups_are_compared_in_blocks(docs, texts, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 500)
    found = jaccard_join.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(texts, 80, 100, 5)


@pytest.mark.parametrize("deletions", [False, True])
def test_similar_sets_share_an_index_key(deletions):
    similar, rng = jaccard_join.Similarity(80, 100), np.random.default_rng(5)
    for n in (12, 40, 300):
        apart = similar.most_apart(2 * n)
        units = apart + 3
        band = jaccard_join.Band(n - n // 5, n, -(-units // 2) if deletions else units, deletions, 2)
        for _ in range(200):
            one = rng.integers(0, 1 << 63, n, np.uint64) * np.uint64(2)
            other = np.concatenate((one[apart // 2 :], rng.integers(0, 1 << 63, apart // 2, np.uint64)))
            assert len(np.intersect1d(jaccard_join.segment_keys(np.sort(one), band), jaccard_join.segment_keys(np.sort(other), band)))


def test_benchmark_matches_equal_a_scan_of_all_windows(spark, docs, texts):
    items = [(1, " ".join(words(1, 120)[20:45])), (2, "TWO, y line"), (10, None), (11, ""), (12, "Ö"), (13, "nowhere to be found"), (1, "one two")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = {}
    for item, text in items:
        w = split(text)
        for k in range(max(0, len(w) - 10) + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(item))
    found = {r.doc_id: r for r in decontaminate.benchmark_matches(docs, benchmark).collect()}
    for i, text in texts.items():
        w, hit, named = split(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    named |= ids
        sha = hashlib.sha256(",".join(sorted(named)).encode()).hexdigest()
        assert tuple(found[i])[1:6] == (len(w), len(hit), len(named), sha, bool(hit))
    clean = decontaminate.without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, r in found.items() if not r.contaminated}


def test_mix_reaches_its_targets(docs, texts):
    rows = curriculum.training_positions(docs).collect()
    source = {i: f"s{i % 4}" if i % 5 else None for i in texts}
    assert sum({source[r.doc_id]: r.target for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    for name in set(source.values()):
        own = [r for r in rows if source[r.doc_id] == name]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert all(r.taken <= 3 * r["size"] and all(0 <= p <= 1 for p in r.positions) for r in rows)
    assert rows == curriculum.training_positions(docs.repartition(7)).collect()
    assert curriculum.training_stream(docs).columns == docs.columns


def test_shards_only_give_to_a_new_one(docs, texts):
    rows = sharding.shard_documents(docs, 5).collect()
    assert len(rows) == len(texts) and all(r.grown_shard in (r.shard, 5) for r in rows)
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)


def test_urls_get_the_longest_rule(spark):
    urls = {
        "https://WWW.Example.com/en/a?b": ("www.example.com/en/", "allow"), "http://m.example.com/en/": ("example.com/en/", "block"),
        "http://example.com/de/": ("com/", "allow"), "http://badexample.com/en/": ("com/", "allow"), "ftp://a.net/fr/x": ("net/fr/", "block"),
        "http://a.net/FR/": (None, "allow"), "http://com": (None, "allow"), "no url": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, 1) for k, u in enumerate(urls)], "page_id long, url string, rule int")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages).collect()}
    assert [found[k] for k in range(len(urls))] == list(urls.values())


def test_languages_of_held_out_texts(spark):
    # Made-up texts from short word lists.
    lists = {"en": "the and of with house water street morning".split(), "de": "der und von mit haus wasser straße morgen".split()}
    rng = np.random.default_rng(3)
    rows = [(k, " ".join(rng.choice(lists[lang], 12)), lang) for k in range(80) for lang in [("en", "de")[k % 2]]]
    rows += [(100, None, "en"), (101, "12 %%", "de"), (102, "", None), (103, "½ ② Ⅷ", None)]
    found = {r.doc_id: r for r in language_id.identify_held_out(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in rows[:80])
    assert all((found[k].lang_pred, found[k].score) == ("und", 0.0) for k in (100, 101, 102, 103))
    assert found[5].held_out == (zlib.crc32(b"5") % 4 == 2)


def test_forward_algorithm_sums_all_segmentations():
    vocabulary = language_id.Vocabulary.of({b" a", b"ab", b" ab", b"b", b"aba"})
    weights = np.random.default_rng(0).random((len(vocabulary.pieces) + 1, 2))
    model = language_id.LanguageModel(["x", "y"], vocabulary, weights)

    @lru_cache(None)
    def total(text: bytes) -> np.ndarray:
        if not text:
            return np.ones(2)
        cut = [(text[:n], text[n:]) for n in range(1, len(text) + 1)]
        known = {b" a", b"ab", b" ab", b"b", b"aba"} | {bytes([b]) for b in range(256)}
        number = lambda p: int(vocabulary.number(language_id.span_hashes(np.frombuffer(p, np.uint8))(np.array([0]), np.array([len(p)])))[0])
        return sum(weights[number(p)] * total(rest) for p, rest in cut if p in known)

    long = bytes(np.random.default_rng(1).choice(np.frombuffer(b"aab", np.uint8), 200))
    words = [b"abab", long, b"ba", b"9", long[:70]]
    scores = language_id.word_scores(words, model)
    for word, score in zip(words, scores, strict=True):
        assert np.allclose(score, np.log(total(b" " + word)) + (len(word) + 1) * np.log(32) if word != b"9" else 0)


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = "<html><body><header>Site</header><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use cookies</div>{}<footer>End</footer></body></html>"
    article = "<article><h1>A &amp; B</h1><p>One\n <b>two</b><p>Three<script>x('<p>')</script></p><div class=comments><p>Nice!</p></div></article>"
    plain = "<div id='content'><p>{0} first text of some length</p><p>{0} second text of some length</p></div>"
    rows = [(1, "http://a.org/1", page.format(article)), (2, None, None), (3, "http://a.org/2", ""), (4, "http://a.org/3", "<p>open")]
    rows += [(k, f"http://b.org/{k}", page.format(plain.format(k))) for k in range(10, 14)]
    found = {r.page_id: r for r in html_wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].text == "A & B\nOne two\nThree" and found[1].n_chars == len(found[1].text)
    assert found[2].text == found[3].text == "" and found[4].text == "open"
    assert found[11].text == "11 first text of some length\n11 second text of some length"
    assert "(<p> # </p>)+" in html_wrappers.inferred([page.format(plain.format(k)) for k in range(3)])["pattern"]


def test_articles_keep_what_only_looks_like_an_aside():
    # Made-up pages.
    article = "<article><p title='a > b' data-x=\"1 > 0\">Hi</p><section id='related-work'>Earlier studies</section><p class='lead share-price'>It rose</p>"
    article += "<p>Press <button>Start</button> for <math><mi>x</mi></math></p><div class='share-buttons'>Tell others</div><div class='related posts'>More</div></article>"
    assert html_wrappers.main_text(article, None) == "Hi\nEarlier studies\nIt rose\nPress Start for x"
    assert html_wrappers.main_text("<article><p title=\"open>One</p><p class=it's>Two</p></article>", None) == "One\nTwo"
    assert html_wrappers.main_text("<article><p " + "a=\"b " * 50_000, None) == "<p " + "a=\"b " * 49_999 + "a=\"b"


def test_wrapper_tells_template_from_text():
    # Made-up pages without marked main text; the notices have no telling names.
    page = "<body><div id=x><p>Always the same words</p></div><div id=y><p>{}</p></div><div id=x><p>{}</p></div></body>"
    pages = [page.format(f"story {k} " * 9, "Printed on paper") for k in range(5)]
    wrapper = json.dumps(html_wrappers.inferred(pages))
    assert html_wrappers.main_text(pages[1], wrapper) == ("story 1 " * 9).strip()
    assert html_wrappers.main_text(page.format("short", "A text of its own"), wrapper) == "short"
    other = "<body><div id=x><p>Always the same words</p></div><div id=z><p>new</p></div></body>"
    assert html_wrappers.main_text(other, wrapper) == "new"
    copies = json.dumps(html_wrappers.inferred(pages[:1] * 5))
    assert ("story 1 " * 9).strip() in html_wrappers.main_text(pages[1], copies)
    assert ("story 0 " * 9).strip() in html_wrappers.main_text(pages[0], copies)


def test_wrapper_rests_on_all_pages_of_a_host(spark):
    # Made-up pages without marked main text. One page in 15 has no notice of its own, and one has another layout.
    page = "<body><div id=x><p>{}</p></div><div id=y><p>{}</p></div></body>"
    said = lambda k: f"notice {k}" if k % 15 == 0 else "Always the same words"
    rows = [(k, f"http://a.org/{k}", page.format(said(k), f"story {k} " * 9)) for k in range(300)]
    rows += [(k + 1000, f"http://a.org/copy/{k}", rows[0][2]) for k in range(300)] + [(2000, "http://a.org/gone", "<p>Gone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    (found,) = html_wrappers.host_wrappers(pages).collect()
    (again,) = html_wrappers.host_wrappers(pages.repartition(5, "page_id")).collect()
    assert found == again
    assert html_wrappers.main_text("<body><div id=x><p>Always the same words</p></div><div id=z><p>new</p></div></body>", found.wrapper) == "new"
    assert {r.text for r in html_wrappers.extract_main_text(pages).where("page_id < 300").collect()} == {(f"story {k} " * 9).strip() for k in range(300)}


@pytest.mark.parametrize("text", ["<main><p>Text</p></main>", "<article><p>Text</p></article>", "<div><p>Text</p></div>"])
@pytest.mark.parametrize("around", ["<body class='no-sidebar'>{}</body>", "<body><form id=f>{}</form></body>", "<body><div class='with-sidebar'>{}</div></body>"])
def test_names_around_the_main_text_do_not_remove_it(text, around):
    rest = "<nav><p>Menu</p></nav>{}<div class=sidebar><p>Ad</p></div><footer>End</footer>"
    assert html_wrappers.main_text(around.format(rest.format(text)), None) == "Text"
    assert html_wrappers.main_text("<body><nav>Menu</nav><div class='cookie-notice'>We use cookies</div></body>", None) == ""


@pytest.mark.parametrize("top", [1, 2, 50_000, 1 << 40, 1 << 63])
def test_packed_integers_come_back(top):
    for n in (0, 1, 255, 256, 257, 3000):
        values = np.random.default_rng(n).integers(0, top, n, np.uint64)
        values[10:200] = 0
        assert (simple8b.decode(*simple8b.encode(values), n) == values).all()


def test_token_files_hold_the_tokenizer_ids(docs, texts):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found, start = {r.doc_id: tuple(r)[1:] for r in token_files.token_round_trip(docs).collect()}, 0
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert found[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_added_tokens_within_texts_keep_their_ids():
    import os

    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, encoder = Tokenizer.from_str(definition), token_files.Encoder(definition)
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    texts = [text.format(token) for token in added for text in ("end {0} next", "{0}", "a b{0}c d", "{0} {0}", "a  {0}  b")]
    assert added
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_of_mixed_pieces_get_the_tokenizer_ids():
    import os

    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, encoder = Tokenizer.from_str(definition), token_files.Encoder(definition)
    pieces = ["a", "Über", "×", "'s", "'", "\n", " ", "\t", ".", "$$", "_", "7", "½", "中", "\u0301", "\u00a0"]
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(pieces, size)) for size in rng.integers(0, 12, 5000)]
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected


def test_each_word_is_encoded_once(monkeypatch):
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    asked, encoded = [], encoder.encoded
    monkeypatch.setattr(encoder, "encoded", lambda words: asked.extend(words) or encoded(words))
    # More words than fit into the memory as Python objects.
    words = [f"w{n}" for n in range(450_000)]
    once = encoder.encode([" ".join(["", *words])])
    assert encoder.encode([" ".join(["", *words])]) == once
    assert encoder.encode([" ".join(["", *reversed(words)])] * 2)[1] != once[0]
    assert sorted(asked) == sorted(["", *words])


def test_repeated_passages_keep_their_first_place(docs, texts):
    found = {r.doc_id: r for r in line_dedup.without_repeated_passages(docs).collect()}
    assert len(found) == len(texts)
    last = max(texts)
    assert found[last - 9].text == texts[last - 9] and found[last].n_removed > 1
    assert found[last].text.endswith("end 3") and found[1].text == ""
    for i, r in found.items():
        lines = (texts[i] or "").split("\n")
        assert r.n_lines == len(lines) and r.n_lines - r.n_removed == (len(r.text.split("\n")) if r.n_removed < r.n_lines else 0)


def test_blank_lines_alone_are_no_passage(spark):
    texts = ["one\n\n\ntwo", "three\n\n\nfour", "x\none\n\n\ntwo\ny", " \n \n \nend"]
    found = line_dedup.without_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.text for r in sorted(found)] == [*texts[:2], "x\ny", texts[3]]


def test_repeated_passages_go_whole(spark):
    line = lambda k: f"line {k} of a made-up text"
    rows, expected = [(0, "\n".join(map(line, range(100))))], {}
    for k, size in enumerate([2, 3, 4, 8, 20] * 4, 1):
        shared = [line(x) for x in range(3 * k, 3 * k + size)]
        rows.append((k, "\n".join([f"before {k}", *shared, f"after {k}"])))
        expected[k] = (f"before {k}\nafter {k}", size + 2, size)
    rows += [(50, "same\nsame\nsame"), (51, "x\nsame\nsame\nsame\ny"), (52, f"alone\n{line(5)}\nalone too")]
    expected |= {0: (rows[0][1], 100, 0), 50: (rows[-3][1], 3, 0), 51: ("x\ny", 5, 3), 52: (rows[-1][1], 3, 0)}
    found = line_dedup.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected


def test_repeated_passages_equal_a_direct_search(spark):
    rng = np.random.default_rng(11)
    texts = ["\n".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz "), size)) for size in rng.integers(1, 40, 120)]
    texts += [*texts[:30], *(f"{t}\nlast" for t in texts[30:60]), "B\nC", "A\nB\nC", "x\nA\nB\ny"]
    first, gone = {}, [set() for _ in texts]
    for i, text in enumerate(texts):
        lines = text.split("\n")
        for k, pair in enumerate(itertools.pairwise(lines)):
            place = first.setdefault(pair, (i, k))
            if place not in ((i, k), (i, k - 1)) and pair != (" ", " "):
                gone[i] |= {k, k + 1}
    found = line_dedup.without_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    expected = ["\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone[i]) for i, t in enumerate(texts)]
    blank_runs = re.compile(r"( \n)+ ?")  # Blank lines in the middle of a passage go only if a chunk holds them.
    assert [blank_runs.sub(" ", r.text) for r in sorted(found)] == [blank_runs.sub(" ", t) for t in expected]


def test_chunks_of_lines_resist_shifts(spark):
    lines = [f"made-up line {k}" for k in range(400)]
    rows = [("\n".join(lines),), ("\n".join(["new", *lines[:200], "new", *lines[200:]]),)]
    made = spark.createDataFrame(rows, "text string").select(line_dedup.line_chunks(line_dedup.line_hashes(F.col("text"))).alias("chunks"))
    one, other = ({c["hash"] for c in r.chunks} for r in made.collect())
    assert len(one) > 50 and len(one - other) <= 4


def test_fingerprints_follow_edits(docs, texts):
    rows = {r.doc_id: r for r in order_minhash.fingerprint_edits(docs).collect()}
    ids = sorted(texts)
    for i, after in zip(ids, [*ids[1:], ids[0]], strict=True):
        text, other = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        assert rows[i].edited_sha256 == hashlib.sha256((text[: len(text) - half] + other[:half]).encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1 and (text != other or rows[i].near_next == 1)
    by_text = {}
    assert all(by_text.setdefault(texts[i] or "", rows[i].fingerprint) == rows[i].fingerprint for i in ids)


def test_fingerprints_of_null_and_repeated_ids(spark, tmp_path):
    rows = [(None, "one two three"), (7, "a b c d"), (7, "a b c d"), (7, "e f"), (None, None), (3, "g h i")]
    made = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, row_id int, row string").repartition(2)
    made.write.parquet(str(tmp_path / "docs"))
    for docs in (made, spark.read.parquet(str(tmp_path / "docs"))):
        found = order_minhash.fingerprint_edits(docs).collect()
        assert sorted((r.doc_id or 0, r.n_chars) for r in found) == sorted((i or 0, len(x or "")) for i, x in rows)


def test_short_fingerprints_depend_on_order(spark):
    # Made-up texts of 30 to 100 words, and the same with their halves swapped; the last ones repeat one pair of words.
    rows = [(x := words(k, 30 + k % 70), x[len(x) // 2 :] + x[: len(x) // 2]) for k in range(200)]
    rows = [(" ".join(a), " ".join(b)) for a, b in rows] + [("a b " * 40, "a b " * 41), ("one", "one"), ("one two three", "one two three")]
    made = spark.createDataFrame(rows, "one string, other string").select(*(order_minhash.fingerprint(F.col(c)).alias(c) for c in ("one", "other")))
    found = made.select("*", order_minhash.likeness(F.col("one"), F.col("other")).alias("near")).collect()
    assert all([e[:2] for e in r.one.split(" ")] == [f"{k:02x}" for k in range(64)] for r in found)
    assert 0.35 < np.mean([r.near for r in found[:200]]) < 0.6
    assert 0.5 < found[200].near < 1 and found[201].near == found[202].near == 1


def test_empty_tables(spark, empty):
    benchmark, pages = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([], "page_id long, url string, html string")
    for rows in (
        line_dedup.without_repeated_passages(empty), jaccard_join.near_duplicate_groups(empty), order_minhash.fingerprint_edits(empty),
        decontaminate.benchmark_matches(empty, benchmark), curriculum.training_positions(empty), url_rules.judge_urls(pages),
        language_id.identify_held_out(empty), sharding.shard_documents(empty), html_wrappers.extract_main_text(pages), token_files.token_round_trip(empty),
    ):
        assert rows.count() == 0
