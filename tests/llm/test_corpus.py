"""Rules, shards, mixing, page texts and secrets on small made-up rows."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import islice
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from mise.llm import mixing, rules, secret_scan, shards
from mise.llm.main_text import extract_main_text, main_text

CLEAN = " ".join(f"word{i}" for i in range(60))


def test_ledger_measures_and_policies(spark):
    texts = [(1, CLEAN), (2, None), (3, "a b c " * 40), (4, CLEAN.upper()), (5, CLEAN.replace(" ", " # ")), (None, f"{CLEAN}\n{CLEAN}\n\n x")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, ledger int")
    ledger = rules.with_ledger(docs)
    rows = {r.doc_id: r.ledger for r in ledger.collect()}
    assert (rows[1].n_words, rows[1].failures, rows[2].failures) == (60, 0, rules.bits(["few_words"]))
    assert rows[3].n_repeat_words == 120 and rows[3].failures == rules.bits(["repeated_phrases"])
    assert rows[4].failures == rules.bits(["shouting"]) and rows[5].n_symbols == 59
    assert (rows[None].n_dup_lines, rows[None].n_lines, rows[None].n_repeat_words) == (1, 3, 120)
    kept = ledger.where(rules.passes(F.col("ledger.failures"), "2024-1"))
    assert [r.doc_id for r in kept.collect()] == [1]
    lost = {r.rule: (r.rejected, r.rejected_alone) for r in rules.ablation(ledger.select("ledger.failures"), "base").collect()}
    assert lost == {"few_words": (1, 1), "repeated_phrases": (2, 2)}
    assert rules.with_ledger(docs.limit(0)).count() == 0


def test_repeated_words_match_a_plain_count():
    for words in (["a"] * 5, "a b c x a b c".split(), "a b c d b c d a".split(), ["a", "b"], []):
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert rules.repeated_words(words) == len(covered)


def test_shards_are_stable_and_gapless(spark):
    rows = [(i, "é" * (i % 7)) for i in range(5000)] + [(None, None), (1, "again")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, shard int")
    got = shards.assign_shards(docs, [1.0] * 8).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 8, crc32((t or "").encode())) for i, t in rows
    )
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 8
    assert max(map(len, slots.values())) < 1.25 * min(map(len, slots.values()))
    heavy = docs.select(shards.shard_of(F.col("doc_id"), [3.0, 1.0]).alias("s")).groupBy("s").count().collect()
    assert 2.5 < next(r["count"] for r in heavy if r.s == 0) / next(r["count"] for r in heavy if r.s == 1) < 3.6
    assert shards.assign_shards(docs.limit(0), [1.0, 1.0]).count() == 0


@pytest.mark.parametrize(
    "weights",
    [{"a": 5, "b": 3, "c": 2}, {"a": 1, "b": 1e-9}, {str(i): i + 1 for i in range(40)}, {"a": 0.0487, "b": 0.9513}],
)
def test_no_source_strays_a_block_from_its_weight(weights):
    total = sum(map(Fraction, weights.values()))
    shares = [Fraction(w) / total for w in weights.values()]
    done = Counter()
    for turn, (source, block, release, deadline, at) in enumerate(islice(mixing.turns([*weights.values()], [10**6] * len(weights)), 9000)):
        assert (block, at) == (done[source], turn) and release <= turn < deadline
        done[source] += 1
        assert all(abs(done[s] - share * (turn + 1)) < 1 for s, share in enumerate(shares))


def test_many_equal_sources_take_turns(spark):
    # 2,000 sources one after the other, three blocks each
    docs = spark.range(6000).selectExpr("id AS doc_id", "repeat('x', 99) AS text", "string(id div 3) AS source")
    targets = docs.select("source", F.lit(0.1).alias("weight")).distinct()
    plan = sorted(mixing.schedule(docs, targets, block_bytes=100).collect(), key=lambda r: r.turn)
    assert [r.turn for r in plan] == list(range(6000))
    assert all(len({r.source for r in plan[i : i + 2000]}) == 2000 for i in (0, 2000, 4000))


def test_mixture_keeps_every_document(spark):
    rows = [(i, "x" * 99, "big" if i % 3 else "small") for i in range(900)] + [(None, None, None), (5, "y" * 5000, "rare")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, turn int")
    targets = spark.createDataFrame([("big", 0.5), ("small", 0.5)], "source string, weight double")
    plan = mixing.schedule(docs, targets, block_bytes=1000).collect()
    assert len(plan) == len(rows) and all(r.release <= r.turn < r.deadline for r in plan)
    early = Counter(r.source for r in plan if r.turn < 40)
    assert abs(early["big"] - early["small"]) <= 10
    mixed = mixing.mixed(docs, targets, block_bytes=1000)
    assert mixed.columns == docs.columns
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, docs.collect()))
    assert mixing.mixed(docs.limit(0), mixing.natural_weights(docs.limit(0), 0.7)).count() == 0


PARAGRAPHS = [f"Paragraph {i} tells at some length what happened, &amp; why it did." for i in range(4)]


@pytest.mark.parametrize("shell", ["<article>{}</article>", "<div id=content>{}</div>", "<main><section>{}</section></main>"])
def test_page_text_is_the_article_alone(shell):
    body = "<h1>A  title</h1>" + "".join(f"<p>{p}<br>" for p in PARAGRAPHS[:2]) + "".join(f"<div>{p}</div>" for p in PARAGRAPHS[2:])
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies and more of them.</div><form><p>Search</p></form>"
        f"{shell.format(body)}<script>var x='<p>'</script><aside>More</aside>"
        "<section id='comments'><p>I read this with interest, and have much to say about all of it.</p></section>"
        "<footer>&copy; Site"
    )
    want = ["A title", *(p.replace("&amp;", "&") for p in PARAGRAPHS)]
    assert main_text(page).split("\n") == want


@pytest.mark.parametrize(
    "page",
    [
        "<head><title>T</title><body>{}",
        "<body><div><p class=notice>Note{}</div>",
        "<body><ul><li class=menu>Home<li>{}</ul>",
        "<table><tr><td class=menu>Home<td>{}</table>",
        "<div class=content-sidebar-wrap><main>{}</main></div>",
        "<div class='site-content no-sidebar'>{}</div>",
        "<form id=aspnetForm><div>{}</div></form>",
        "<div class='elementor-widget elementor-widget-text-editor'>{}</div>" * 3,
    ],
)
def test_article_outlives_furniture(page):
    text = main_text(page.replace("{}", "".join(f"<p>{p}</p>" for p in PARAGRAPHS)))
    assert text.split("\n") == [p.replace("&amp;", "&") for p in PARAGRAPHS] * page.count("{}")


def test_bare_text_beside_the_best_block_stays():
    lead = "A lead paragraph as bare text, with <b>bold</b> words in it, tells at some length what all of this is about."
    page = f"<body><div>{lead}<br><div>{''.join(f'<p>{p}</p>' for p in PARAGRAPHS)}</div></div><div><a href=x>Home</a> | <a href=y>News</a></div>"
    want = [re.sub("<.*?>", "", lead), *(p.replace("&amp;", "&") for p in PARAGRAPHS)]
    assert main_text(page).split("\n") == want


def test_odd_pages(spark):
    html = [None, "", "plain", "<p>a<b>b<p>c", "<", "</p></div>x", "<nav>only a menu</nav>", "<p>" * 3000 + "deep"]
    pages = spark.createDataFrame([(i, None, h, 1) for i, h in enumerate(html)], "page_id long, url string, html string, n_chars int")
    got = [(r.text, r.n_chars) for r in extract_main_text(pages).orderBy("page_id").collect()]
    texts = ["", "", "plain", "ab\nc", "<", "x", "", "deep"]
    assert got == [(t, len(t)) for t in texts]


def test_forest_tells_credentials_from_look_alikes(spark):
    # All credentials here are made up for the test.
    def finding(i):
        code = f"{crc32(str(i).encode()):08x}{crc32(str(-i).encode()):08x}{crc32(str(i * 7).encode()):08x}"
        secret = i % 2 == 0
        before = ("api key", "token") if secret else ("checksum of", "commit")
        return f"some text here {before[i % 4 // 2]} = '{code}' and more text", "src", code, secret

    rows = [finding(i) for i in range(400)]
    schema = "text string, source string, finding string, is_secret boolean"
    docs = [(i, t) for i, (t, *_) in enumerate(finding(i) for i in range(1000, 1200))] + [(None, None), (1, "no candidate"), (2, "")]
    docs = spark.createDataFrame([(i, t, None, 0.5) for i, t in docs], "doc_id long, text string, source string, probability double")
    got = secret_scan.scan(docs, spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 200
    assert sum(r.is_secret == (r.doc_id % 2 == 0) for r in got) >= 190
    assert secret_scan.scan(docs.limit(0), spark.createDataFrame(rows, schema)).count() == 0


def plain_candidates(text):
    """The candidates of a text, word by word."""
    quotes = "\"'“”‘’"
    found = set()
    for word in re.findall(r"[\w+/.$#%-]+", text):
        word = word.rstrip(".?")
        if len(word) >= 16 and re.fullmatch("[A-Za-z0-9+/_.$#%-]+", word) and re.search("[0-9]|[a-z][A-Z]", word):
            found.add(word)
    given = rf"(?i:password|passwd|pwd|secret|token|key)[{quotes}\])]*\s*[:=]+\s*[{quotes}(\[]*([^\s{quotes}&,;<>()\[\]]+)"
    for value in [*re.findall(given, text), *re.findall(r""":([^\s:@/"']+)@""", text)]:
        found.add(value.rstrip(".?"))
    return found - {""}


def test_candidates_are_found_whatever_is_around_them(spark):
    """Made-up credentials in the places where they turn up."""
    key = "9f86d081884c7d659a2feaa0"
    texts = {
        f"see http://example.org/?token={key}&page=2 now": {key},
        "db://admin:s3cr3t!x@db.example.org": {"s3cr3t!x"},
        "password = hunter2Secret": {"hunter2Secret"},
        f"a key in “{key}” quotes": {key},
        f"is it {key}? or {key[::-1]}.": {key, key[::-1]},
        '{"api_key": "ab", "Password":"p@ss*word~1"}': {"ab", "p@ss*word~1"},
        "the key idea of a secret garden, at 10:30, é": set(),
        "": set(),
    }
    docs = spark.createDataFrame([(t, None) for t in texts], "text string, source string").withColumn("id", F.col("text"))
    got = defaultdict(set)
    for r in secret_scan.candidates(docs).collect():
        got[r.id].add(r.candidate)
    for text, want in texts.items():
        assert got[text] == want == plain_candidates(text)


def test_candidates_equal_a_plain_search(spark):
    from mise.llm import queries
    from tests.conftest import data_dir

    docs = queries.documents(spark, data_dir("sf0.01")).select("doc_id", "text", "source")
    got = defaultdict(set)
    for r in secret_scan.candidates(docs).collect():
        got[r.doc_id].add(r.candidate)
    want = {r.doc_id: found for r in docs.collect() if (found := plain_candidates(r.text))}
    assert got == want and want


def test_names_that_only_contain_a_furniture_word_keep_their_text():
    body = "<p>" + "Plain prose of the article goes on and on. " * 5 + "</p>"
    page = (
        f"<body><article>{body}<section id='social-history'><p>{'How they lived together. ' * 8}</p></section>"
        f"<p class='share-price'>{'The price per share rose again. ' * 8}</p>"
        "<div class='share-links'><a href=x>Post</a> <a href=y>Mail</a></div><div class='notice'>We moved.</div>"
        f"<div class='comments-area'><p>{'I disagree with all of this. ' * 9}</p></div></article></body>"
    )
    text = main_text(page)
    assert "lived together" in text and "rose again" in text
    assert not any(gone in text for gone in ("Mail", "We moved", "disagree"))


def test_unclosed_tags_take_linear_time():
    from time import process_time

    began = process_time()
    assert main_text("<body>" + "<font>a" * 100_000).count("a") == 100_000
    assert process_time() - began < 30
