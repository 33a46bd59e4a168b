"""Near duplicates, benchmark passages, quality rules, URL rules, chats and pages against plain
Python. All texts are made up for the tests."""

import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tremorlake.llm import chat_format, decontamination, near_duplicates, quality_rules, url_filter
from tremorlake.llm.components import connected_components
from tremorlake.llm.html_text import extracted_pages, main_text

SCHEMA = "doc_id long, text string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def random_texts(seed, n):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    base = rng.choices(vocabulary, k=90)
    texts = []
    for i in range(n):
        words = list(base) if i % 3 else rng.choices(vocabulary, k=rng.randint(1, 120))
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    return texts


def linked_groups(rows, size, percent):
    sets = {}
    for doc, text in rows:
        w = WORD.findall((text or "").lower())
        sets[doc] = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    label = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[a] < label[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                    label[b], changed = label[a], True
    return {d: (len(s), label[d]) for d, s in sets.items()}


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    rows = list(enumerate(random_texts(1, 150))) + [(500, None), (501, ""), (502, "Two words"), (503, "two  WORDS"),
                                                   (504, "x " * 30_000)]
    want = linked_groups(rows, 4, 80)
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("key", F.lit("clash")).withColumn("n", F.lit(1))
    for tile in (near_duplicates.TILE_DOCS, 20):  # the second splits the large group into tiles
        monkeypatch.setattr(near_duplicates, "TILE_DOCS", tile)
        monkeypatch.setattr(near_duplicates, "LIST_DOCS", tile)
        got = near_duplicates.near_duplicates(docs, shingle_words=4).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    kept = near_duplicates.without_near_duplicates(docs, shingle_words=4)
    assert kept.columns == docs.columns and kept.count() == len({g for _, g in want.values()})


def test_documents_that_only_share_phrases_are_not_compared(spark):
    # Made-up texts: every one is a row of ten phrases out of 60 with a word of its own between them.
    rng = random.Random(5)
    phrases = [" ".join(f"p{n}w{i}" for i in range(8)) for n in range(60)]
    texts = [" ".join(f"{phrases[p]} own{i}x{p}" for p in rng.sample(range(60), 10)) for i in range(400)]
    texts[7] = texts[3] + " end"
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    classes = near_duplicates._sketched(docs, 5, 64).withColumnRenamed("id", "rep")
    blocks = near_duplicates._blocks(classes, 80, 64)
    assert {r["rep"] for r in blocks.collect()} == {3, 7}


def test_near_duplicates_of_nothing_and_of_null_ids(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    got = near_duplicates.near_duplicates(spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a b")], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (0, 0, True), (1, 1, True)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100}


def benchmark_result(text, items):
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    w, hit, names = find((text or "").lower()), set(), set()
    for name, item in items:
        v = find((item or "").lower())
        size = min(10, len(v))
        windows = {tuple(v[i:i + size]) for i in range(len(v) - size + 1)} if v else set()
        for i in range(len(w) - size + 1):
            if tuple(w[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                names.add(str(name))
    return len(w), len(hit), sorted(names)


@pytest.mark.parametrize("scan_windows", [decontamination.SCAN_WINDOWS, 25])
def test_benchmark_windows_equal_plain_search(spark, scan_windows):
    texts = random_texts(2, 30)
    items = [(1, " ".join(texts[0].split()[:14])), (2, "Short, item!"), (2, texts[5]), (10, "short item"), (4, None), (5, "?")]
    rows = [*enumerate(texts), (90, "a SHORT-item here"), (91, None), (92, ""), (92, ""), (93, texts[0][:60] + " é " + texts[5])]
    docs = spark.createDataFrame(rows, SCHEMA)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.benchmark_hits(docs, bench, scan_windows=scan_windows).collect()
    want = Counter((d, *map(str, benchmark_result(t, items))) for d, t in rows)
    assert Counter((r.doc_id, str(r.n_words), str(r.n_hit), str(list(r["items"]))) for r in got) == want
    clean = {r.doc_id for r in decontamination.without_benchmark(docs, bench).collect()}
    assert clean == {d for d, t in rows if not benchmark_result(t, items)[1]}


def test_rule_counts_and_outliers(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices([f"wo{i}" for i in range(900)], k=rng.randint(60, 300))) for _ in range(300)]
    odd = ["a b c\na b c\n \n\n" * 3, "x\ty\x0bz #$ ## x\ty z", None, "", "é " * 80, "\n".join(texts[:3] + texts[:1]), "# | " * 200]
    junk = " ".join(f"{w}###$$$%%%" for w in texts[0].split())
    rows = [(i, t, "en", None) for i, t in enumerate(texts + odd + [junk])]
    docs = spark.createDataFrame(rows, SCHEMA + ", lang string, source string")
    got = {r.doc_id: r for r in quality_rules.judged_documents(docs).collect()}
    assert len(got) == len(rows)
    for doc, text, *_ in rows:
        w = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(w, w[1:], w[2:]))
        again = {i + k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in range(3)}
        r = got[doc]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(w) < 50 or 2 * len(again) > len(w))
    assert all(got[i].kept for i in range(len(texts))) and not got[len(rows) - 1].kept
    assert quality_rules.judged_documents(docs.limit(0)).count() == 0


def test_rare_sources_are_judged_by_all_documents_of_their_language(spark):
    rng = random.Random(8)
    plain = [" ".join(rng.choices([f"w{i}" for i in range(400)], k=rng.randint(80, 300))) for _ in range(320)]
    junk = " ".join(f"#|{i}|$$%<>" for i in range(200))
    rows = ([(i, t, "en", "web") for i, t in enumerate(plain[:300])] + [(400, junk, "en", "rare"), (401, plain[300], "en", "rare")]
            + [(500, junk, "fr", "lone"), (501, plain[301], "de", "lone")])
    docs = spark.createDataFrame(rows, SCHEMA + ", lang string, source string")
    kept = {r.doc_id: r.kept for r in quality_rules.judged_documents(docs).collect()}
    assert [kept[i] for i in (400, 401, 500, 501)] == [False, True, False, True]


def test_one_more_document_hardly_moves_a_distance(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(400)], k=rng.randint(80, 300))) for _ in range(600)]
    rows = [(i, t, "en", "web" if i < 400 else "other") for i, t in enumerate(texts)]
    odd = (700, " ".join(f"{w}#" for w in texts[0].split()), "en", "other")
    found = []
    for last in (599, 600):  # the source has 199 or 200 documents besides the odd one
        docs = spark.createDataFrame([*rows[:last], odd], SCHEMA + ", lang string, source string")
        found.append(quality_rules.judged_documents(docs).where("doc_id = 700").first().distance)
    assert abs(found[0] / found[1] - 1) < 0.1


def test_url_rules_equal_plain_matching(spark):
    rules = ["allow org/", "block a.org/x/", "allow a.org/x/y", "block a.org/x/y/z", "block com/", "allow b.com/", "block org/x"]
    hosts = ["org", "a.org", "q.a.org", "ba.org", "B.com", "c.com", "a.net", "", "a.org.", "a..org"]
    paths = ["", "/", "/x", "/x/", "/x/y", "/x/yy", "/x/y/z?q", "/x/y/z/1#f", "/ü", "/x\uffff"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme/x", "a://b.com://c", "http://a.org?x/x/"]

    def judge(url):
        if not url or "://" not in url:
            return "", "", None, "allow"
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host, fits = host.lower(), []
        for rule in rules:
            verdict, place = rule.split()
            owner, _, start = place.partition("/")
            if ("." + host).endswith("." + owner) and path.startswith("/" + start):
                fits.append((len(place), place, verdict))
        return host, path, *(max(fits)[1:] if fits else (None, "allow"))

    rows = spark.createDataFrame(list(enumerate(urls)) + [(0, urls[0])], "page_id long, url string")
    got = url_filter.judged_urls(rows, url_filter.rule_table(spark, rules)).collect()
    assert len(got) == len(urls) + 1
    assert {r.page_id: tuple(r[1:]) for r in got} == {i: judge(u) for i, u in enumerate(urls)}
    assert url_filter.judged_urls(rows, url_filter.rule_table(spark, [])).where("verdict = 'allow'").count() == len(got)


def test_chat_layouts_become_the_same_turns(spark):
    records = ['{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}]}',
               '{"conversations":[{"value":"q","from":"human"},{"from":"gpt","value":"a"}]}',
               '{"prompt":"q","completion":"a"}', '{"output":"a","instruction":"q"}', '{"answer":"a","question":"q"}']
    rows = spark.createDataFrame(list(enumerate(records)) + [(9, '{"other":1}'), (10, None)], "id int, json string")
    done = chat_format.formatted_records(rows.select("id", F.parse_json("json").alias("record")), "id")
    texts = {r.id: r.formatted for r in done.collect()}
    assert len({texts[i] for i in range(5)}) == 1 and texts[9] == texts[10] == ""
    turns = done.where("id = 1").select(chat_format.turns_of(F.col("formatted"))).first()[0]
    assert [tuple(t) for t in turns] == [("user", "q"), ("assistant", "a")]


def test_control_strings_are_escaped_reversibly(spark):
    rng = random.Random(4)
    parts = ["<", "|", "\\", "im_end", ">", "[", "INST]", "/INST]", "</s>", "<s>", "<SYS>>", "x", "\n", "<|im_end|>"]
    texts = ["".join(rng.choices(parts, k=8)) for _ in range(400)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("e", chat_format.escaped(F.col("t")))
    for r in rows.withColumn("back", chat_format.restored(F.col("e"))).collect():
        assert r.back == r.t and "<|" not in r.e and "</s>" not in r.e and "[INST]" not in r.e


LONG = "A long sentence of the article, with commas, and enough words to count as running text. " * 3


def test_main_text_leaves_out_page_furniture(spark):
    page = f"""<html><head><title>t</title><script>"</p>"</script></head><body><header><p>{LONG}</header>
      <nav><a href=x>menu</a></nav><div class="layout with-sidebar"><div id="cookie-notice">{LONG}</div>
      <div class="post-content"><h1>Tom &amp; Jerry</h1><p>One,\n  {LONG}<p>Two <b>bold</b>.<br>{LONG}<form>f</form></div>
      <aside>{LONG}</aside><div class="comment-list comments"><p>{LONG}</div></div><footer>{LONG}</footer></body></html>"""
    one = LONG.strip()
    assert main_text(page) == f"Tom & Jerry\n\nOne, {one}\n\nTwo bold. {one}"
    assert [main_text(x) for x in (None, "", "<p>", "plain &lt; text", "<b>" * 3000 + "deep")] == ["", "", "", "plain < text", "deep"]
    pages = spark.createDataFrame([(1, page, "old"), (1, None, None)], "page_id int, html string, text string")
    assert [r.text == "" for r in extracted_pages(pages).collect()] == [False, True]


@pytest.mark.parametrize("holder", ["article", "main", "div class='post'", "div"])
def test_main_text_keeps_short_parts_of_an_article(holder):
    long = "<p>" + "A long section, with many words, and commas. " * 8
    page = f"""<nav><a href=x>Home</a></nav><div><{holder}><header><h1>Title</h1></header><section><h2>First</h2><p>Short.
      </section><section><h2>Second</h2>{long * 9}</section><h2>Third</h2><ul><li>one<li>two</ul><blockquote>Quote
      </blockquote><table><tr><td>cell</table><div class="share">Share</div><h2>References</h2>
      <ol><li><a href=y>Source</a></ol></{holder.split()[0]}></div><footer>Foot</footer>"""
    if holder == "div":
        page = page.replace("<header>", "").replace("</header>", "")
    blocks = main_text(page).split("\n\n")
    assert blocks[:4] == ["Title", "First", "Short.", "Second"] and len(blocks) == 4 + 9 + 7
    assert blocks[-7:] == ["Third", "one", "two", "Quote", "cell", "References", "Source"]


@pytest.mark.parametrize("opening", ['div class="post-12 hentry category-search"', 'div class="category-social"',
                                     'article class="post comments-open"', 'div class="search"'])
def test_main_text_keeps_articles_filed_under_words_for_furniture(opening):
    text = "Quite some running text, made up for the test, that goes on for a while. " * 3
    page = (f'<div class="site-search"><p>Find it</p></div><{opening}><h1>Headline</h1><p>{text}</p><p>{text}</p></{opening.split()[0]}>'
            '<div class="comments"><p>Nice.</p></div>')
    assert main_text(page) == "\n\n".join(["Headline", text.strip(), text.strip()])


@pytest.mark.parametrize("page", ["<a " * 350_000, "<a href='x " * 90_000 + ">", "<div>" * 200_000 + "deep", "<i>" * 100_000 + "</b>" * 200_000 + "deep",
                                  "<div class='a'></span>" * 45_000 + "deep", "<p>" * 300_000])
def test_broken_pages_of_a_megabyte_finish_in_seconds(page):
    start = time.process_time()
    main_text(page)
    assert time.process_time() - start < 20
