"""Corpus operators against brute force on small tables. All texts, pages and vectors are made up."""

import hashlib
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from keelson.llm import fuzzy_lines, main_text, mixing, neighbours, packing, passages, quality, simhash, token_lengths, tokens, warc
from keelson.session import stage_table

LETTERS = str.maketrans("0123456789", "abcdefghij")
DOCS = "doc_id long, text string, source string, n_chars long, row string, n_words int"


def words(rng, n, vocabulary=400):
    return " ".join(f"word{rng.randrange(vocabulary)}" for _ in range(n))


def made_up_rows():
    """Texts with copies, near copies, shared passages, nulls, repeated rows and clashing column names."""
    rng = random.Random(1)
    texts = [words(rng, rng.randrange(1, 120)) + "\n" + words(rng, 30) for _ in range(40)]
    texts += texts[:5] + [texts[6].replace("word1", "word2", 1), texts[7] + "\n" + texts[8], None, "", " \t\n", "　 x\x0by"]
    texts += [words(rng, 30_000), "same " * 200]
    rows = [(i, t, rng.choice(["a", "b", None]), len(t or ""), "x", 1) for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, texts[2], "a", 5, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def split(text):
    return (text or "").encode().split()


def test_token_lengths(docs, no_docs):
    encoding = tokens.load_encoding(tokens.tokenizer_json())
    lengths = [len(tokens.encode(encoding, r[1])) for r in made_up_rows()]
    report = token_lengths.length_report(token_lengths.length_histogram(docs)).collect()
    assert {r["n_tokens"]: r["documents"] for r in report} == dict(Counter(lengths))
    for r in report:
        assert r["truncated_tokens"] == sum(min(n, r["n_tokens"]) for n in lengths)
        assert r["tokens_over"] == sum(n for n in lengths if n > r["n_tokens"])
    assert token_lengths.length_report(token_lengths.length_histogram(no_docs)).count() == 0


def test_encoding_equals_the_tokenizers_library():
    import os

    from tokenizers import Tokenizer

    own = tokens.load_encoding(tokens.tokenizer_json())
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE))
    for text in ["It's 12 o'clock\n\n  now  ", "a<|endoftext|>b", "é́ 日本  x\x00", *(r[1] for r in made_up_rows()[:50] if r[1])]:
        assert tokens.encode(own, text).tolist() == other.encode(text, add_special_tokens=False).ids


def test_source_targets(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 10), (None, 50), ("e", 0), ("d", 500)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": 200, "b": 1170, "c": 20, None: 100, "e": 0, "d": 1000}
    # Both have 100 words per unit of weight, so the null source comes last in a tie.
    tied = spark.createDataFrame([("a", 500), (None, 200)], "source string, source_size long")
    assert {r["source"]: r["target"] for r in mixing.source_targets(tied).collect()} == {"a": 750, None: 300}


def test_mix_repeats_by_rate(docs, no_docs):
    planned = mixing.plan_mix(docs).select("doc.text", "size", "source_size", "target", "copies").collect()
    assert len(planned) == len(made_up_rows())
    for r in planned:
        assert r["size"] == len(split(r["text"]))
        rate = r["target"] / r["source_size"]
        assert int(rate) <= r["copies"] <= min(int(rate) + 1, 2)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in planned)
    assert mixing.mix_documents(no_docs).count() == 0


def plain_fingerprint(text):
    w = [x.decode() for x in (text or "").encode().lower().split()]
    shingles = [" ".join(w[i : i + 4]) for i in range(max(len(w) - 3, 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs, no_docs):
    got = simhash.group_near_copies(docs).collect()
    prints = [(r[0], plain_fingerprint(r[1])) for r in made_up_rows()]
    assert Counter((r["doc_id"], int(r["fingerprint"], 16)) for r in got) == Counter(prints)
    group = {f: f for _, f in prints}
    for _ in group:
        group = {a: min(group[b] for b in group if (a ^ b).bit_count() <= 4) for a in group}
    first = defaultdict(list)
    for i, f in prints:
        first[group[f]] += [] if i is None else [i]
    for r in got:
        assert r["component_id"] == min(first[group[int(r["fingerprint"], 16)]])
    assert simhash.drop_near_copies(docs).count() == len(first)
    assert simhash.group_near_copies(no_docs).count() == 0


@pytest.mark.parametrize("bucket_rows", [20_000, 8])
def test_close_fingerprints_are_connected_in_large_buckets(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    rng, chain = random.Random(2), [0]
    for _ in range(150):
        value = chain[-1]
        for bit in rng.sample(range(64), 4):
            value ^= 1 << bit
        chain.append(value)
    signed = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(dict.fromkeys(chain))]
    marked = spark.createDataFrame(signed, "fingerprint long, doc_id long")
    assert {r["first"] for r in simhash._group(marked, marked["doc_id"]).collect()} == {0}


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((300, 8)) * rng.uniform(0.5, 2, (300, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (None, [1.0] * 8), (904, [1.0]), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    exact = np.array([r["embedding"] for r in table.where("vec_id < 300").distinct().orderBy("vec_id").collect()])
    got = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=5, candidates=2000).collect()
    hits = 0
    for q in range(0, 300, 20):
        scores = exact @ exact[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert [m[0] for m in mine] == [1, 2, 3, 4, 5] and np.allclose([m[2] for m in mine], scores[[m[1] for m in mine]])
        hits += len({m[1] for m in mine} & set(best))
    assert hits >= 0.9 * 5 * 15 and {r["query_id"] for r in got} == set(range(0, 300, 20))
    assert neighbours.nearest(table.limit(0), table).count() == 0


def test_neighbours_are_found_in_tables_far_larger_than_the_candidates(spark):
    vectors = np.random.default_rng(9).standard_normal((6000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest(table, table.where("vec_id < 50"), k=10, candidates=600).collect()}
    scores = vectors[:50] @ vectors.T
    scores[np.arange(50), np.arange(50)] = -np.inf
    best = {(q, int(i)) for q in range(50) for i in np.argsort(-scores[q])[:10]}
    assert len(got & best) >= 0.9 * len(best)


def test_archives_round_trip(spark):
    big = "".join(chr(33 + random.Random(4).randrange(90)) for _ in range(3000)) * 500
    pages = [(1, "http://x/1", "<p>é"), (2, "http://x/2\r\nX: y", "<p>é"), (0, None, None), (3, "u", ""), (None, "u", "<p>é"), (4, "u", big), (5, "u", "\x1f\x8b\x08" * 50), (5, "u", "\x1f\x8b\x08" * 50)]
    folder = warc.archive_folder(spark)
    listed = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), folder).collect()
    files = spark.createDataFrame(listed, "path string, bytes long")
    for size in (97, 1 << 24):
        got = {(r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["html"]) for r in warc.read_archives(files, folder, size).collect()}
        assert got == {
            (1, "response", None, 5, "<p>é"), (2, "revisit", 1, 5, None), (0, "response", None, 0, ""), (3, "revisit", 0, 0, None),
            (None, "response", None, 5, "<p>é"), (4, "response", None, len(big), big), (5, "response", None, 200, "\x1f\x8b\x08" * 50),
        }


PAGE = """<html><head><title>t</title></head><body><header>Site</header><nav><ul><li>m</ul></nav><div class="cookie-notice">We use</div>
<{0}><h1>Title &amp; more</h1><p>one  two<br>three<p>1 < 2 <a title="a>b">link</a>{1}<script>var t="</p>";</script></{0}>
<div class="x">Call us today</div><section id="comments"><p>nice</section><footer>f</footer>"""


def test_main_text(spark):
    pages = [(i, f"http://Host.example/{i}", PAGE.format("div", f" text {i}")) for i in range(8)]
    pages += [(10, "https://other.example/", PAGE.format("article", "")), (11, None, None), (12, "x", "plain &lt; text")]
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    # The heading is the same on every page of the host, so the tree takes it for furniture.
    assert got[3] == "one two three\n\n1 < 2 link text 3"
    assert got[10] == "Title & more\n\none two three\n\n1 < 2 link"
    assert got[11] == "" and got[12] == "plain < text"


def test_references_to_pages_with_large_ids_are_exact(spark):
    first = (1 << 60) + 1
    pages = [(first, "u", "same"), (first + 2, "u", "same"), (None, "u", "other")]
    folder = warc.archive_folder(spark)
    files = stage_table(warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), folder), "archives")
    got = {(r["page_id"], r["refers_to"]) for r in warc.read_archives(files, folder).collect()}
    assert got == {(first, None), (first + 2, first), (None, None)}
    assert warc.read_archives(files.limit(0), folder).count() == 0


def texts_of(spark, pages):
    rows = [(i, f"http://site.example/{i}", page) for i, page in enumerate(pages)]
    return [r["text"] for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_repeated_boxes_inside_articles_go_but_copies_stay(spark):
    page = "<html><body><article><div class='story'><p>{0}</p></div><div class='x'><p>Call us today</p></div></article></body></html>"
    assert texts_of(spark, [page.format(f"story number {i}") for i in range(8)]) == [f"story number {i}" for i in range(8)]
    assert texts_of(spark, [page.format("one story")] * 9) == ["one story\n\nCall us today"] * 9


def test_copies_of_a_page_leave_the_site_its_text(spark):
    stories = ["the same story"] * 30 + [f"story number {i}" for i in range(6)]
    assert texts_of(spark, [f"<html><body><div><p>{s}</p></div></body></html>" for s in stories]) == stories


def test_names_of_wrappers_remove_no_article():
    for tag in ("article", "div"):
        page = f"<body><div class='layout has-sidebar'><{tag}><p>A story of some length</p></{tag}><div class='sidebar'>Links</div></div></body>"
        assert main_text.main_text(page) == "A story of some length"


def test_repeated_passages(docs, no_docs):
    rows, first = made_up_rows(), {}
    windows = lambda w: [tuple(w[i : i + 13]) for i in range(len(w) - 12)]
    for i, text, *_ in rows:
        for x in windows(split(text)) if i is not None else []:
            first[x] = min(first.get(x, i), i)
    want = []
    for i, text, *_ in rows:
        w = split(text)
        gone = {k + j for k, x in enumerate(windows(w)) if i is not None and first[x] < i for j in range(13)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        want.append((i, len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    assert rows_of(passages.remove_repeated_passages(docs).drop("text")) == sorted(want, key=repr)
    assert passages.remove_repeated_passages(no_docs).count() == 0


def test_packing(docs, no_docs):
    pieces = packing.pack_documents(docs, size=64).toPandas()
    encoding = tokens.load_encoding(tokens.tokenizer_json())
    want = Counter(len(tokens.encode(encoding, r[1])) + 1 for r in made_up_rows())
    assert pieces["length"].sum() == sum(n * c for n, c in want.items())
    for _, s in pieces.groupby("sequence_id"):
        s = s.sort_values("offset")
        assert s["offset"].tolist() == [0, *s["length"].cumsum().tolist()[:-1]]
        assert s["length"].sum() in {1, 2, 4, 8, 16, 32, 64}
    ids = np.array([*tokens.encode(encoding, made_up_rows()[0][1]), 1], "<u4")
    for p in pieces[pieces["doc_id"] == 0].itertuples():
        assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    assert packing.pack_documents(no_docs).count() == 0


def test_hilbert_curve_moves_one_step_at_a_time():
    grid = np.array(np.meshgrid(*[np.arange(8)] * 3)).reshape(3, -1).T
    keys = packing.hilbert_key(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_curve_keys_take_little_memory():
    texts = pd.Series([f"text number {i}" for i in range(10_000)])
    packing.curve_keys(texts[:1])
    tracemalloc.start()
    keys = packing.curve_keys(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16_000_000 and len(keys) == 10_000 and packing.curve_keys(texts[:0]).empty


def test_quality_counts(docs, no_docs):
    got = quality.score_documents(docs).collect()
    assert len(got) == len(made_up_rows()) and quality.score_documents(no_docs).count() == 0
    text = "a b c\na b c\n\n#x a b\nq"
    assert quality.measure_text(text)[:5] == (10, 11, 1, 1, 6)
    assert quality.measure_text(None)[:5] == (0, 0, 0, 0, 0)


def test_common_lines_go_but_copies_stay(spark):
    rng = random.Random(5)
    notice = "subscribe to our daily letter " * 4
    rows = [(i, f"{words(rng, 80, 9999)}\n{notice}", "s") for i in range(30)]
    rows += [(100 + i, "\n".join(["\n".join(f"{words(random.Random(k), 40, 9999)}" for k in range(4))]), "s") for i in range(40)]
    rows += [(200, f"{words(rng, 8)}\n{notice}\n{notice}\n{notice} end", "s"), (201, f"{words(rng, 5, 99)}\n" + f"{notice}\n" * 3 + words(rng, 4), "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"]: r["text"] for r in quality.keep_good_documents(docs).collect()}
    assert {*range(30), *range(100, 140)} <= set(kept) and 201 not in kept
    assert "subscribe" not in kept[0] and kept[100] == rows[30][1]


def test_pages_made_of_shared_lines_are_rejected(spark):
    rng, letters = random.Random(8), str.maketrans("0123456789", "abcdefghij")
    line = lambda n: words(rng, n, 9999).translate(letters)
    template = "\n".join(line(20) for _ in range(5))
    rows = [(i, f"{template}\n{line(8)}", "s") for i in range(30)]
    article = f"{line(150)}\n{template}"
    rows += [(100 + i, article, "s") for i in range(200)]
    kept = quality.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {(r["doc_id"], r["text"]) for r in kept} == {(100 + i, article.split("\n")[0]) for i in range(200)}


def test_repeated_lines(spark, no_docs):
    long = "the quick brown foxes jumped over several lazy animals while everybody watched them quietly from behind another wooden fence"
    many = [" ".join(long.split()[:-1] + [f"fence{i}"]) for i in range(5)]
    rows = [(1, f"{long}\nshort\n\nshort", 7), (2, f"  {long.upper()} \nother", 7), (3, None, 7), (4, "", 7), (None, "short\nx", 7), (5, "\n".join(many), 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long")
    got = {r["doc_id"]: (r["text"], r["row"]) for r in fuzzy_lines.drop_repeated_lines(docs).collect()}
    assert got[1] == (f"{long}\nshort\n", 7) and got[2] == ("other", 7) and got[None] == ("x", 7)
    assert got[3] == (None, 7) and got[4] == ("", 7) and got[5] == ("", 7)
    assert fuzzy_lines.drop_repeated_lines(no_docs).count() == 0


@pytest.mark.parametrize("share, least", [(10, 0.9), (20, 0.97)])
def test_lines_with_few_words_changed_are_linked(spark, share, least):
    rng, lines, sizes = random.Random(6), [], [10, 15, 20, 29, 39, 40, 60, 90, 160, 500]
    for pair in range(100 * len(sizes)):
        line = words(rng, n := sizes[pair // 100], 99_999).translate(LETTERS).split()
        changed = rng.sample(range(n), max(n // share, 1))
        new = ["new" + line[i] if i in changed and i % 2 else line[i] for i in range(n) if i % 2 or i not in changed]
        lines += [(2 * pair, " ".join(line)), (2 * pair + 1, " ".join(new))]
    linked = fuzzy_lines.link_lines(spark.createDataFrame(lines, "line_key long, line string")).collect()
    found = Counter(sizes[r["line_key"] // 200] for r in linked if r["component"] == r["line_key"] - 1)
    assert all(found[n] >= 100 * least for n in sizes), found


def test_long_lines_meet_in_any_of_their_segments(spark):
    """All words that differ have the smallest hashes, so they fill the first segments of the lines."""
    rng, lines = random.Random(11), []
    for pair in range(5):
        line = words(rng, 400, 99_999).translate(LETTERS).split()
        signed = {w: (xxhash.xxh64_intdigest(w, 42) + (1 << 63)) % (1 << 64) for w in line}
        new = [f"new{w}" if signed[w] < 6 << 58 else w for w in line]
        assert 20 < sum(a != b for a, b in zip(line, new)) < 60
        lines += [(2 * pair, " ".join(line)), (2 * pair + 1, " ".join(new))]
    linked = fuzzy_lines.link_lines(spark.createDataFrame(lines, "line_key long, line string")).collect()
    assert {(r["line_key"], r["component"]) for r in linked} == {(i, i - i % 2) for i in range(10)}


def test_short_lines_have_one_bucket_per_segment(spark):
    """Pairs of segments are no buckets of their own where lines meet in one of the two already."""
    rng = random.Random(12)
    lines = [(i, " ".join(f"word{w}".translate(LETTERS) for w in rng.sample(range(10_000, 99_999), 20))) for i in range(100)]
    counts = Counter(r["line_key"] for r in fuzzy_lines._buckets(spark.createDataFrame(lines, "line_key long, line string")).collect())
    assert len(counts) == 100 and max(counts.values()) <= 4


def test_most_lines_with_a_fifth_of_the_words_changed_are_linked(spark):
    rng, lines, sizes = random.Random(13), [], [10, 20, 40, 90, 300]
    for pair in range(100 * len(sizes)):
        line = words(rng, n := sizes[pair // 100], 99_999).translate(LETTERS).split()
        changed = rng.sample(range(n), n // 5)
        lines += [(2 * pair, " ".join(line)), (2 * pair + 1, " ".join(f"new{w}" if i in changed else w for i, w in enumerate(line)))]
    buckets = fuzzy_lines._buckets(spark.createDataFrame(lines, "line_key long, line string")).collect()
    met = defaultdict(set)
    for r in buckets:
        met[r["line_key"]].add(r["bucket"])
    found = Counter(sizes[k // 200] for k in range(0, len(lines), 2) if met[k] & met[k + 1])
    assert all(found[n] >= 65 for n in sizes) and len(buckets) < 13 * len(lines), found


def test_crowded_buckets_form_no_pairs_of_all_lines(spark):
    rng = random.Random(7)
    start = words(rng, 8, 99_999).translate(LETTERS)
    lines = [(i, f"{start} {words(rng, 8, 99_999)}".translate(LETTERS)) for i in range(400)]
    lines += [(1000 + i, f"{start} it all ends with the same eight words {i}") for i in range(400)]
    linked = fuzzy_lines.link_lines(spark.createDataFrame(lines, "line_key long, line string")).collect()
    assert {(r["line_key"], r["component"]) for r in linked} == {(1000 + i, 1000) for i in range(400)}


def crowded_pairs(n):
    """Pairs of similar lines: all lines share twelve words, and those of a pair one more of sixteen."""
    own = iter([f"word{i}".translate(LETTERS) for i in random.Random(10).sample(range(10**6), 7 * n + 12)])
    some = lambda k: " ".join(next(own) for _ in range(k))
    start = some(12)
    return list(enumerate(f"{start} {both} {some(3)}" for both in [some(1) for _ in range(n)] for _ in range(2)))


def test_similar_lines_meet_in_crowded_buckets(spark):
    lines = spark.createDataFrame(crowded_pairs(300), "line_key long, line string")
    buckets = defaultdict(set)
    for r in fuzzy_lines._buckets(lines).collect():
        buckets[r["line_key"]].add(r["bucket"])
    want = {(k + i, k) for k in range(0, 600, 2) if buckets[k] & buckets[k + 1] for i in range(2)}
    linked = fuzzy_lines.link_lines(lines).collect()
    assert len(want) > 200 and {(r["line_key"], r["component"]) for r in linked} == want


def test_pipeline_drops_similar_lines_from_crowded_buckets(spark):
    rows = crowded_pairs(100)
    buckets = defaultdict(set)
    for r in fuzzy_lines._buckets(spark.createDataFrame(rows, "line_key long, line string")).collect():
        buckets[r["line_key"]].add(r["bucket"])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()
    assert {r["doc_id"] for r in left if not r["text"]} == {k + 1 for k in range(0, 200, 2) if buckets[k] & buckets[k + 1]}


def test_lines_of_short_words_or_without_spaces_are_linked(spark):
    lines = ["we are to go up to the old mill house near water", "we are to go on to the old mill house near water"]
    lines += ["今日は天気がいいから散歩に行きます", "今日は天気がいいから散歩に出ます", "ほかの行とはまったく似ていない文章"]
    table = spark.createDataFrame(list(enumerate(lines)), "line_key long, line string")
    assert rows_of(fuzzy_lines.link_lines(table).select("line_key", "component")) == [(0, 0), (1, 0), (2, 2), (3, 2)]


def test_merged_cells_leave_as_soon_as_their_segment_ends():
    """Only one segment is held, so memory does not grow with the number of segments."""
    read = []

    def batches():
        for segment in range(4):
            read.append(segment)
            yield pd.DataFrame({"segment": [segment] * 2, "cells": [np.array([1, 5], np.uint16).tobytes(), np.array([5, 9], np.uint16).tobytes()]})

    merged = {}
    for part in passages._merge_cells(batches()):
        merged |= dict(zip(part["segment"], part["bits"]))
        assert len(merged) >= len(read) - 1
    assert list(merged) == [0, 1, 2, 3]
    assert all(np.flatnonzero(np.unpackbits(np.frombuffer(b, np.uint8))).tolist() == [5] for b in merged.values())


def test_near_copies_go_without_moving_texts(spark):
    rng = random.Random(12)
    texts = [words(rng, 60) for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:5])), "doc_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = simhash.drop_near_copies(docs)
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["doc_id"] for r in left.collect()) == list(range(50))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_pipeline_stages(spark, docs, no_docs):
    for table, filled in ((docs, True), (no_docs, False)):
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, table, "")
            assert name == "packing" or result.columns == table.columns
            table = stage_table(result, "stage")
        assert (table.count() > 0) == filled


def test_passages_shared_within_and_between_batches(spark):
    """Many documents share passages, whether or not they are read in one batch."""
    common = [f"c{i}" for i in range(40)]
    texts = {i: [f"w{i}x{j}" for j in range(i % 5 * 4)] + common[i % 7 :] + [f"v{i}"] + common[: 10 + i % 9] for i in range(60)}
    rows = [(i, " ".join(words)) for i, words in texts.items()]
    first, want = {}, {}
    for i, words in texts.items():
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at : at + 13]), i)
        gone = {at + k for at in range(len(words) - 12) if first[tuple(words[at : at + 13])] < i for k in range(13)}
        want[i] = " ".join(w for k, w in enumerate(words) if k not in gone)
    for partitions in (1, 7):
        table = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
        assert dict(passages.remove_repeated_passages(table).select("doc_id", "text").collect()) == want


@pytest.mark.parametrize("text", ["a" + " " * 1_100_000 + "word", "a\n" + "\n \t" * 40_000, "x" + " " * 60_000 + "<|endoftext|>y"])
def test_long_white_space_keeps_its_ids(text):
    content = tokens.tokenizer_json()
    want = Tokenizer.from_str(content).encode(text, add_special_tokens=False).ids
    assert tokens.encode(tokens.load_encoding(content), text).tolist() == want


def test_broken_pages_are_read_in_linear_time():
    """Markup that never ends; each page would take minutes if time grew with its square."""
    assert main_text.main_text("<p>text</p>" + "<a " * 200_000).startswith("text\n\n<a <a")
    assert main_text.main_text("<div>a" * 20_000) == "\n\n".join("a" * 20_000)
    assert main_text.main_text("<p>text</p><!-- no end <b> " + "x" * 1000) == "text"
    assert main_text.main_text("<p>text</p> more <!-- no end") == "text\n\nmore"
