"""Corpus operators against plain brute-force versions on small made-up texts."""

import random
from collections import Counter
from datetime import datetime, timedelta
from math import log1p
from zlib import crc32

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetscope.llm import languages, leaks, line_rules, mixing, quality_views, repeats, simhash, token_lengths, toxicity, url_lists
from fleetscope.llm.components import connected
from fleetscope.llm.corpus import set_up
from fleetscope.llm.words import hashed_words

WORDS = [a + b for a in "ba ce di fo gu ha ke li mo nu".split() for b in "ra se ti vo zu ma ne pi ko du".split()]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, near copies, shared passages, blanks, a null and one long text."""
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    passage = say(45)
    made = [say(rng.choice([5, 30, 80, 200])) for _ in range(40)]
    made += made[:6] + [t.replace(t.split()[3], "other", 1) for t in made[6:16]]
    made += [f"{say(30)} {passage}\n{say(25)}" for _ in range(5)]
    made += ["", " \n\t ", None, "same " * 90, "Straße,   ça!", say(6000) + " " + passage]
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    set_up(spark)
    rows = [(i, t, "x", i, None) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, packed string, n_words int, others string")


def groups_of(pairs, nodes):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


@pytest.mark.parametrize("compared_per_key", [1000, 1])
def test_near_duplicates_are_all_prints_within_two_bits(docs, texts, compared_per_key):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs, compared_per_key=compared_per_key).collect()}
    prints = {i: simhash.fingerprint(t.encode() if t else None) for i, t in texts.items()}
    near = [(a, b) for a in prints for b in prints if a < b and bin((prints[a] ^ prints[b]) & (2**64 - 1)).count("1") <= 2]
    assert {i: r.fingerprint for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == groups_of(near, prints)


def test_one_row_of_each_group_stays(spark):
    """Made-up rows with repeated and missing ids."""
    rng = random.Random(12)
    a, b, c, d = (" ".join(rng.choice(WORDS) for _ in range(80)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (3, c), (3, d), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (None, b), (3, c), (3, d), (None, None)])


def test_near_links_hold_for_dense_prints(spark):
    prints = [(a << 40) | b for a in (0, 1, 3, 7) for b in (0, 1, 2, 3, 12, 15, 240)]
    rows = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    near = [(a, b) for a in prints for b in prints if a < b and bin(a ^ b).count("1") <= 2]
    for limit in (1000, 2):
        links = [tuple(r) for r in simhash.near_links(rows, limit).collect()]
        assert groups_of(links, prints) == groups_of(near, prints)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    found = connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}


@pytest.mark.parametrize("bucket_strings", [10_000, 2])
def test_words_of_repeated_windows_are_cut(docs, texts, bucket_strings):
    seen, want = set(), {}
    for i, text in texts.items():
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        want[i] = (len(words), len(gone), b" ".join(w for at, w in enumerate(words) if at not in gone).decode())
    found = repeats.cut_repeats(docs, bucket_strings=bucket_strings)
    assert found.columns == ["doc_id", "text", "packed", "others", "n_words", "n_removed", "kept_text"]
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found.collect()} == want


def test_leaks_equal_exact_containment(spark, docs, texts):
    long = texts[len(texts) - 1].split()
    items = [(1, " ".join(long[-30:])), (2, " ".join(long[700:712]).upper() + "!"), (3, "never seen in any text at all"), (4, None), (5, "two words")]
    items += [(1, items[0][1]), (6, " ".join(long[2000:2005]))]
    found = leaks.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"), item_block_bytes=200)
    want = {}
    for item, text in items:
        own = leaks.shingles(text)
        for i, t in texts.items():
            if own and len(own & leaks.shingles(t)) >= 0.8 * len(own):
                want[i, item] = len(own & leaks.shingles(t)) / len(own)
    assert len(want) >= 7
    assert {(r.doc_id, r.item_id): r.containment for r in found.collect()} == want


def test_line_rules(spark):
    good = "\n".join(" ".join(WORDS[i : i + 12]) + "." for i in range(0, 84, 12))
    menu, loud = "Home | News | Sport | Shop | About | Help", "BUY!! NOW!! BEFORE!! IT!! IS!! GONE!!"
    made = {"good": good, "menu line": f"{menu}\n{good}", "loud": "\n".join([loud] * 9), "short": "one two", "blank": " \n", "none": None}
    made["copied"] = f"{good}\n{good}"
    found = {r.doc_id: r for r in line_rules.clean_by_line(spark.createDataFrame(list(made.items()), "doc_id string, text string")).collect()}
    assert {k for k, r in found.items() if r.kept} == {"good", "menu line"}
    assert found["menu line"].clean_text == good and found["none"].clean_text is None
    assert (found["copied"].n_dup_lines, found["copied"].n_repeat_words, found["copied"].base_failed) == (7, 168, True)
    assert (found["loud"].n_words, found["menu line"].n_symbols, found["blank"].word_chars) == (54, 5, 0)


def test_long_prose_on_one_line_is_kept():
    rng = random.Random(8)
    say = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    prose = f"{say(4000)} changed its privacy policy {say(4000)}"
    *_, kept, clean = line_rules.judge(prose)
    assert kept and clean == prose
    assert line_rules.line_fails("Read our privacy policy") and line_rules.line_fails("buy it now " * 400)


def test_languages_of_mixed_and_odd_texts(spark):
    rng = random.Random(1)
    stems = {"aa": ["tan", "tok", "tir"], "bb": ["sul", "sef", "sog"]}
    say = lambda lang, n: " ".join(rng.choice(stems[lang]) + rng.choice(stems[lang]) for _ in range(n))
    known = [(i, say(lang, 60), lang) for i, lang in enumerate(["aa", "bb"] * 10)]
    langs, table = languages.learn_trigrams(spark.createDataFrame(known + [(99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string"))
    asked = [(1, say("aa", 90)), (2, say("aa", 300) + " " + say("bb", 100)), (3, None), (4, "123 !"), (5, ""), (6, "ta")]
    found = {r.doc_id: r for r in languages.predict_languages(spark.createDataFrame(asked, "doc_id long, text string"), langs, table).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, 5)] == ["aa", "aa", "und", "und", "und"]
    assert found[1].score == 1 and 0.7 < found[2].score < 0.8 and len(found[2].languages) == 2


def test_length_histogram_answers_every_limit(spark):
    lengths = [0, 0, 3, 3, 3, 1500, 1501, 9000]
    histogram = token_lengths.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long"))
    for r in histogram.collect():
        longer = [n for n in lengths if n >= r.n_tokens]
        assert (r.documents, r.documents_from, r.tokens_from) == (lengths.count(r.n_tokens), len(longer), sum(longer))
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.quantile == sum(n <= r.n_tokens for n in lengths) / len(lengths)
    cut = {r.limit: (r.documents_cut, r.truncated_tokens) for r in token_lengths.at_limits(histogram, [2, 1500]).collect()}
    assert cut == {m: (sum(n > m for n in lengths), sum(min(n, m) for n in lengths)) for m in (2, 1500)}


def test_captures_are_judged_by_the_list_of_their_day(spark):
    entries = [("bad.example", True, "2024-01-10"), ("bad.example", False, "2024-02-10"), ("bad.example", True, "2024-03-10"),
               ("site.example/ads/", True, "2024-01-01"), (None, True, "2024-01-01"), ("tie.example", True, "2024-01-05"), ("tie.example", False, "2024-01-05")]
    captures = [(1, "http://www.bad.example/x", "2024-01-09"), (2, "https://a.b.BAD.example:80", "2024-01-10"), (3, "http://bad.example", "2024-02-10"),
                (4, "http://notbad.example/", "2024-03-11"), (5, "http://site.example/ads/1?q=/", "2024-05-01"), (6, "http://site.example/adsense", "2024-05-01"),
                (7, None, "2024-05-01"), (8, "http://bad.example", None), (9, "http://tie.example", "2024-01-06"), (2, "https://a.b.BAD.example:80", "2024-01-10")]
    found = url_lists.judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, day string").withColumn("fetched_at", F.to_timestamp("day")),
        spark.createDataFrame(entries, "address string, listed boolean, day string").withColumn("dated", F.to_timestamp("day")),
    ).collect()
    assert sorted(r.page_id for r in found if r.blocked) == [2, 2, 5, 9] and len(found) == len(captures)


def test_rates_bring_domains_to_their_weights(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(WORDS[:40] if i % 4 else WORDS[60:]) for _ in range(50)), "a" if i % 4 else "b") for i in range(200)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", "a")], "doc_id long, text string, domain string")
    found = mixing.mixing_rates(docs, docs, {"a": 1.0, "b": 3.0}).collect()
    total = sum(r.n_tokens for r in found)
    assert len(found) == 202 and min(r.rate for r in found) >= 0
    assert abs(sum(r.n_tokens * r.rate * r.parts["b"] for r in found) / total - 0.75) < 0.01
    assert {r.rate for r in mixing.mixing_rates(docs, docs.limit(0), {"a": 1.0}).collect()} == {1.0}


def test_rates_of_rare_domains_are_solved_to_the_end(spark):
    """Four domains with 97, 2, 0.9 and 0.1 % of the tokens; the rarest is to get a tenth."""
    rows = [(*(float(i == k) for k in range(4)), n) for i, n in enumerate([97_000, 2_000, 900, 100])]
    alike = spark.createDataFrame(rows, "p0 double, p1 double, p2 double, p3 double, tokens long")
    wanted = [0.4, 0.3, 0.2, 0.1]
    rates = [r[0] for r in alike.orderBy("p3", "p2", "p1").select(mixing._fitted_rates(alike, wanted, mixing.STEPS)).collect()]
    for rate, (*_, n), target in zip(rates, rows, wanted):
        share = n / 100_000
        assert rate == pytest.approx((target + mixing.CLOSENESS) / (share + mixing.CLOSENESS), rel=1e-3)
    with pytest.raises(RuntimeError):
        mixing._fitted_rates(alike, wanted, 0)


def test_rare_domains_are_learned_from_all_their_documents(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice(WORDS[60:] if i < 3 else WORDS[:40]) for _ in range(50)), "b" if i < 3 else "a") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    found = mixing.mixing_rates(docs, docs, {"a": 0.9, "b": 0.1}, fit_documents=20).collect()
    assert all(r.parts[rows[r.doc_id][2]] > 0.9 for r in found)
    assert sum(r.rate * r.parts["b"] for r in found) / 600 == pytest.approx(0.1, abs=0.01)


def test_toxic_words_are_found_in_disguise(spark):
    """The labels and the insult, an invented word, are made up for the test."""
    rng = random.Random(3)
    say = lambda n: [rng.choice(WORDS) for _ in range(n)]
    rows = [(i, " ".join(say(40) + ["grobzak"] * (i % 2) * 2 + say(40)), i % 2) for i in range(120)]
    words = toxicity.learn_toxic_words(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    clean = " ".join(say(60))
    asked = [(1, clean + " GR0BZAK! " + clean), (2, clean + " grоbz@k"), (3, clean), (4, None), (5, "agrobzaky " + clean)]
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(asked, "doc_id long, text string"), words).collect()}
    assert found[1] >= 0.3 and found[2] >= 0.3 and max(found[3], found[4], found[5]) < 0.3
    words.exceptions.add("bara grobzak")
    for between in (" ", "\n", ", ", "  - "):
        assert toxicity.density(f"bara{between}grobzak {clean}", words.automaton()) == 0
    with pytest.raises(ValueError):
        toxicity.learn_toxic_words(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), max_terms=0)


def test_quality_views_teach_each_other(spark):
    """Good and bad pages, made up for the test, differ in words and in layout."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(400):
        good = i % 3 > 0
        words = [rng.choice(WORDS[:70] if good else WORDS[50:]) for _ in range(60)]
        rows.append((i, " ".join(words) if good else " | ".join(words), None if i % 9 == 0 else "xx", "s"))
        if i % 4 == 0:
            labels.append((i, int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    views = quality_views.learn_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    found = Counter((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in quality_views.score_quality(docs, views).collect())
    assert found[False] <= 8
    odd = spark.createDataFrame([(1, None, None, None), (2, "", "xx", "new")], docs.schema)
    assert all(0 <= r.score <= 1 for r in quality_views.score_quality(odd, views).collect())


@pytest.mark.parametrize("weights", [{"grob": 5.0, "grob*": 3.0}, {"grob*": 3.0, "grob": 5.0}])
def test_words_and_beginnings_spelled_alike_both_count(weights):
    """The insult is an invented word."""
    listed = toxicity.ToxicWords(weights, set()).automaton()
    found = [toxicity.density(text, listed) for text in ("grob", "grobs", "agrob")]
    assert found == [log1p(5000), log1p(3000), 0]


@pytest.mark.parametrize("pairs", [10, 950, 2000])
def test_capitals_are_counted_in_the_whole_text(pairs):
    half = crc32(b"capitals 5") % quality_views.BUCKETS["page"]
    assert half in quality_views.page_features("aB" * pairs, None, None, 0.0)


@pytest.mark.parametrize("fit_documents, first_unlabelled", [(200, 200), (100, 0)])
def test_all_unlabelled_pages_can_teach(spark, fit_documents, first_unlabelled):
    """Labels that are not learned from leave their pages unlabelled. Pages made up for the test; each has a word of its own, and good and bad ones differ in layout."""
    rng = random.Random(8)
    rows = []
    for i in range(800):
        words = [rng.choice(WORDS) for _ in range(60)] + [f"own{i}"]
        rows.append((i, (" " if i % 2 else " | ").join(words), "xx", "s"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = docs.where("doc_id < 200").selectExpr("doc_id", "doc_id % 2 AS quality")
    odds = quality_views.learn_quality(docs, labels, rounds=1, fit_documents=fit_documents).odds["content"]
    own, _ = hashed_words(pa.array([f"own{i}".encode() for i in range(first_unlabelled, 800)]))
    unseen = Counter(odds.tolist()).most_common(1)[0][0]
    assert sum(odds[int(h) % len(odds)] != unseen for h in own) > 0.9 * len(own)


def test_long_runs_of_blanks_are_counted(spark):
    blanks = "\n" * 1_000_000
    texts = {1: blanks, 2: blanks + "word", 3: "word " + blanks + " word", 4: "word", 5: " word"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.n_tokens for r in token_lengths.count_tokens(docs).collect()}
    encode = token_lengths.encoder(token_lengths.read_vocabulary())
    assert found[4] == len(encode("word")) and found[5] == len(encode(" word"))
    assert found[2] - found[1] in (1, 2) and found[3] - found[1] in (2, 3)
    cut, token_lengths.LONG_BLANKS = token_lengths.LONG_BLANKS, 5
    try:
        for text in ("a" + " " * 9 + "b", "\n" * 7 + "b c", "a" + "\t" * 8, " " * 6, "a \n\n\n\n\n\n b" + " " * 5 + "!"):
            assert token_lengths.count_of(text, encode, encode) == len(encode(text))
    finally:
        token_lengths.LONG_BLANKS = cut


def test_a_text_without_evidence_is_an_even_guess(spark):
    rows = [(1, "ba"), (2, None), (3, "12")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    langs, table = languages.learn_trigrams(spark.createDataFrame([("aa", "bara bara"), ("bb", "cede cede")], "lang string, text string"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in languages.predict_languages(docs, langs, table).collect()}
    assert found == {1: ("aa", 0.5), 2: ("und", 0.0), 3: ("und", 0.0)}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0).withColumns({"lang": F.lit("a"), "source": F.lit("s"), "domain": F.lit("a"), "toxic": F.lit(1), "item_id": F.lit(1)})
    assert simhash.near_duplicates(none).count() == repeats.cut_repeats(none).count() == line_rules.clean_by_line(none).count() == 0
    assert leaks.find_leaks(none, none).count() == mixing.mixing_rates(none, none, {"a": 1.0}).count() == 0
    assert token_lengths.length_histogram(token_lengths.count_tokens(none)).count() == 0
    assert toxicity.score_toxicity(none, toxicity.learn_toxic_words(none)).count() == 0
    assert languages.predict_languages(none, *languages.learn_trigrams(none)).count() == 0
    views = quality_views.learn_quality(none, none.select("doc_id", F.lit(1).alias("quality")))
    assert quality_views.score_quality(none, views).count() == 0


def test_captures_meet_the_list_of_their_time(spark):
    """Made-up hosts, captures and list entries against a plain search through all entries."""
    rng = random.Random(11)
    day = lambda n: datetime(2024, 1, 1) + timedelta(hours=n)
    hosts = ["a.test", "b.a.test", "c.test", "d.test"]
    entries = [(rng.choice([*hosts, "c.test/x"]), rng.random() < 0.6, day(rng.randrange(900))) for _ in range(60)]
    entries += [("a.test", None, day(1)), (None, True, day(1)), ("d.test", True, None)]
    captures = [(i, f"https://{rng.choice(hosts)}/{rng.choice('xy')}/p", day(rng.randrange(1000))) for i in range(300)]
    captures += [captures[0], (900, None, day(5)), (901, "https://a.test/", None), (902, "", day(5))]
    frames = (
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "address string, listed boolean, dated timestamp"),
    )
    found = Counter((r.page_id, r.blocked, r.n_entries, r.address, r.listed_from) for r in url_lists.judge_captures(*frames).collect())

    def plain(page, url, at):
        hits = []
        for address in {a for a, listed, dated in entries if a and url and at}:
            host, _, path = url.removeprefix("https://").partition("/")
            covers = f"{host}/{path}".startswith(address + "/") if "/" in address else f".{host}".endswith("." + address)
            past = [(dated, listed) for a, listed, dated in entries if a == address and None not in (listed, dated) and dated <= at]
            if covers and past and max(past)[1]:
                hits.append((len(address), address, max(past)[0]))
        return (page, bool(hits), len(hits), *(max(hits)[1:] if hits else (None, None)))

    assert found == Counter(plain(*c) for c in captures)
    none = url_lists.judge_captures(frames[0], frames[1].limit(0))
    assert none.where("blocked").count() == 0 and none.count() == len(captures)
    assert url_lists.judge_captures(frames[0].limit(0), frames[1]).count() == 0


def test_joins_of_near_duplicates_build_no_table_on_the_driver(spark):
    """Small files of many rows would be broadcast, which takes a gigabyte for half a gigabyte of text."""
    docs = spark.createDataFrame([(i, f"report {i % 3} of the week") for i in range(9)], "doc_id long, text string")
    prints = simhash.fingerprints(docs).select("fingerprint").distinct()
    for found in (simhash.near_duplicates(docs), simhash.near_links(prints)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
