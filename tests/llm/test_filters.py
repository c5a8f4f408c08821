"""Quality, URL, benchmark and personal-data operators on small rows."""

import hashlib
import os
import re
from collections import Counter

from pyspark.sql import functions as F

from sigtally.llm import pii
from sigtally.llm.decontaminate import LOWER, PLAIN, WORD, find_leaks
from sigtally.llm.pii import replace_personal_data
from sigtally.llm.quality_model import QuadraticDiscriminant, document_features, features
from sigtally.llm.quality_rules import judge_quality
from sigtally.llm.url_filter import judge_urls, page_links


def counts_by_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_match_brute_force(texts, small_docs):
    odd = texts(None, "", "a b c d e " * 3, "x y\nx y\n\n \nx y", "𝒳 é é #|", "a a a a a a", "q" * 5000)
    for docs in (odd, small_docs):
        want = {r.doc_id: counts_by_force(r.text) for r in docs.collect()}
        for r in judge_quality(docs).collect():
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want[r.doc_id]
            assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
            assert not (r.base_failed and r.kept)


def test_quality_rules_tell_held_out_documents_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = judge_quality(spark.read.parquet(f"{folder}/documents.parquet")).join(labels, "doc_id")
    held = rows.where("doc_id % 3 = 1 AND n_words >= 50 AND NOT base_failed")
    kept = {r.quality: r.share for r in held.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.995 and kept[0] < 0.1


def test_quality_model_is_right_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = document_features(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id"])
    rows = rows.join(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality"), "doc_id").cache()
    model = QuadraticDiscriminant.fit(rows.where("doc_id % 3 != 1"), "quality", list(features()))
    held = rows.where("doc_id % 3 = 1").select("quality", (model.score() >= 0.5).cast("int").alias("guess"))
    for quality in (0, 1):
        assert held.where(F.col("quality") == quality).agg(F.avg((F.col("guess") == quality).cast("int"))).first()[0] > 0.97


def test_blocks_spread_over_aliases_but_not_over_allowed_addresses(spark):
    urls = [None, "no scheme", "http://A.bad.net/x", "http://free.org/a", "http://free.org/b", "http://ok.bad.net/en/1", "http://badbad.net/", "http://free.org/a"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    links = spark.createDataFrame([(urls[2], urls[5]), (urls[5], urls[3]), (None, urls[4])], "src string, dst string")
    rules = [("block", "bad.net", "/"), ("allow", "ok.bad.net", "/en/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(rows, links, rules).collect()}
    assert got == {
        0: ("", "", None, "allow"),
        1: ("", "", None, "allow"),
        2: ("a.bad.net", "/x", "bad.net/", "block"),
        3: ("free.org", "/a", None, "block"),
        4: ("free.org", "/b", None, "allow"),
        5: ("ok.bad.net", "/en/1", "ok.bad.net/en/", "allow"),
        6: ("badbad.net", "/", None, "allow"),
        7: ("free.org", "/a", None, "block"),
    }


def test_reads_declared_links(spark):
    html = ['<link href="http://a/1" rel="canonical">', "<META http-equiv=refresh content='0; url=http://b/2'>", '<link rel="icon" href="http://c/">', None]
    pages = spark.createDataFrame([(f"u{i}", h) for i, h in enumerate(html)], "url string, html string")
    assert sorted(map(tuple, page_links(pages).collect())) == [("u0", "http://a/1"), ("u1", "http://b/2")]


def leaks_by_force(text, items):
    words, hit, found = WORD.findall((text or "").translate(LOWER)), set(), set()
    for item, own in items:
        own = WORD.findall((own or "").translate(LOWER))
        for window in {tuple(own[k : k + 10]) for k in range(max(1, len(own) - 9))} if own else ():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def test_leaks_match_brute_force_in_one_part_or_many(spark, texts):
    long = " ".join(f"w{i}" for i in range(25))
    items = [(1, long), (10, "the The the"), (2, None), (3, "..."), (4, "É x"), (4, "É x")]
    docs = texts(None, "", f"a {long[8:80]}, b", "x THE the-the the of", "é x É X", long + " " + long, "w1 w2")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {r.doc_id: leaks_by_force(r.text, items) for r in docs.collect()}
    for part_chars in (1_000_000, 20):
        got = find_leaks(docs, benchmark, part_chars=part_chars).collect()
        assert {r.doc_id: tuple(r)[1:5] for r in got} == want
    assert [[r.text[s.start : s.end] for s in r.spans] for r in find_leaks(docs, benchmark).join(docs, "doc_id").where("doc_id = 3").collect()] == [["THE the-the the"]]


def test_bytes_are_cut_into_the_same_words_as_text():
    text = "".join(f"x{chr(c)}Y {chr(c)} " for c in [*range(0x3100), 0xFEFF, 0x1D4B3])
    assert [word.decode() for word in text.encode().translate(PLAIN).split()] == WORD.findall(text.translate(LOWER))


def test_leaks_are_judged_by_row_for_missing_and_repeated_ids(spark):
    rows = [(None, "é, THE\x00the-the"), (1, "the the\u00a0the"), (1, "The\x1fthe\n\nthe"), (1, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "the the the")], "item_id long, text string")
    for part_chars in (1_000_000, 5):
        got = find_leaks(docs, benchmark, part_chars=part_chars).collect()
        found = sorted((r.doc_id or 0, r.n_words, r.n_hit, r.n_items, [tuple(s) for s in r.spans]) for r in got)
        assert found == [(0, 0, 0, 0, []), (0, 4, 3, 1, [(3, 14)]), (1, 0, 0, 0, []), (1, 2, 0, 0, []), (1, 3, 3, 1, [(0, 12)])]


def test_surrogates_are_consistent_distinct_and_of_the_same_kind(texts):
    # Made-up people, numbers and keys.
    docs = texts(
        "Mail a.b@x.com or A.B@x.com, call +1 (974) 555-3436 / +1 974 555 3436.",
        "Mrs Anna Smith met Mr. Smith; Госпожа Иванова did not.",
        'ip 10.0.0.1, card 4111 1111 1111 1111, token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"',
        None,
        "",
        "nothing on 2024-01-02, 3.14",
        "10.0.0.1 and 10.0.0.2",
    )
    got = [r.text for r in replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    mails, phones = re.findall(r"\S+@[\w.]+", got[0]), [re.sub(r"\D", "", p) for p in re.findall(r"\+1[ ()\d-]+", got[0])]
    assert len(set(mails)) == 1 and "x.com" not in got[0]
    assert len(set(phones)) == 1 and "3436" not in got[0]
    assert re.fullmatch(r"Mrs \w+na (\w+) met Mr\. \1; Госпожа [А-я]+ did not\.", got[1]) and "Smith" not in got[1]
    assert re.fullmatch(r'ip [\d.]+, card \d{4} \d{4} \d{4} \d{4}, token = "[0-9a-f]{40}"', got[2])
    assert got[3:6] == [None, "", "nothing on 2024-01-02, 3.14"]
    one, two = got[6].split(" and ")
    assert one != two and one in got[2] and one != "10.0.0.1"


def test_there_are_enough_names_for_everyone(texts, monkeypatch):
    # Made-up family names; one syllable gives sixteen surrogates at the first attempt.
    monkeypatch.setattr(pii, "SYLLABLE_COUNT", 1)
    letters = "abcdefgh"
    names = [f"Mr Z{a}{b}" for a in letters for b in letters]
    found = [r.text for r in replace_personal_data(texts(*names), "key").collect()]
    assert len(set(found)) == len(names) and not set(found) & set(names)


def test_the_plan_of_surrogates_stays_small(texts):
    """The driver holds the text of every plan that ran."""
    # A made-up name and address.
    plan = replace_personal_data(texts("Mr Smith, a@b.org"), "key")._jdf.queryExecution().toString()
    assert len(plan) < 100_000


def test_a_host_of_very_many_labels_does_no_harm(texts):
    # A made-up address.
    found = replace_personal_data(texts("write to a@b" + ".c" * 50_000), "key").first()
    assert found["n_replaced"] == 1 and "a@b" not in found["text"]


def test_finds_phone_numbers_in_usual_formats_of_each_language(texts):
    # Made-up numbers and key.
    phones = {
        "en": ["+15551234567", "5551234567", "(017)555-7713", "+1 (974) 555-3436", "1-800-555-1234", "+44 20 7946 0958", "+44 (0)20 7946 0958", "020 7946 0958"],
        "fr": ["+33 1 23 45 67 89", "06 12 34 56 78", "06.12.34.56.78", "0612345678"],
        "de": ["+49 30 901820", "030 901820", "030/901820", "0171 1234567"],
        "es": ["+34 612 345 678", "612345678", "91 123 45 67"],
        "ru": ["+7 912 345-67-89", "8 (912) 345-67-89"],
    }
    phones = [phone for of in phones.values() for phone in of]
    others = ["2024-01-02 12:30:00", "01.02.2024 12:30", "3.1415926535", "1700000000", "07/2024 12"]
    key = "sk" + "abcdefgh" * 3
    got = [r.text for r in replace_personal_data(texts(*[f"x {t} y" for t in phones + others], key, "+15551234567, +1 555 123 4567"), "key").orderBy("doc_id").collect()]
    shape = lambda t: re.sub(r"\d", "0", t)
    for phone, new in zip(phones, got):
        assert new != f"x {phone} y" and shape(new) == shape(f"x {phone} y")
        assert sum(a != b for a, b in zip(new, f"x {phone} y")) > 3, phone
    assert got[len(phones) : -2] == [f"x {t} y" for t in others]
    assert got[-2] != key
    assert len({re.sub(r"\D", "", t) for t in got[-1].split(",")}) == 1
