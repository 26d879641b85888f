"""URL rules and lists, and personal data, on made-up addresses and numbers."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from storepulse.llm.bloom import bits_of, block_count, block_of, may_hold, word_of
from storepulse.llm.pii import find_personal_data, hide_personal_data
from storepulse.llm.url_filter import Rule, filter_urls, thin_pages

from .conftest import TEXTS

URLS = ["http://www.Example.org/a/?q=1", "https://example.org/a#x", "https://sub.example.org/b", "http://other.net/a/", "no address", None, "ftp://other.net", "http://notexample.org/b", "HTTP://WWW.OTHER.NET/A"]


def test_rules_come_before_the_list(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    listed = spark.createDataFrame([("https://other.net/a",), ("https://www.example.org/a",), (None,)], "url string")
    found = {x.page_id: (x.rule, x.verdict) for x in filter_urls(pages, listed, [Rule("allow", "example.org"), Rule("block", "example.org", "/b")]).collect()}
    allowed = (None, "allow")
    assert found == {0: ("example.org/", "allow"), 1: ("example.org/", "allow"), 2: ("example.org/b", "block"), 3: (None, "block"), 4: allowed, 5: allowed, 6: allowed, 7: allowed, 8: allowed}
    nothing = filter_urls(pages.limit(0), listed.limit(0), [])
    assert nothing.columns == ["page_id", "host", "path", "rule", "verdict"] and nothing.count() == 0


def test_the_list_decides_where_the_filter_errs(spark, monkeypatch):
    # One bit for each address fills the filter, so it lets nearly every page through to the list.
    monkeypatch.setattr("storepulse.llm.bloom.BITS_PER_ITEM", 1)
    pages = spark.range(1000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://same.example.net/"), "id").alias("url"))
    listed = pages.where("page_id % 5 = 0").select("url")
    blocks = block_count(200)
    hashed = pages.select("page_id", F.xxhash64(F.substring_index("url", "//", -1)).alias("hashed"))
    words = hashed.where("page_id % 5 = 0").groupBy(block_of(F.col("hashed"), blocks).alias("block")).agg(F.bit_or(word_of(bits_of(F.col("hashed")))).alias("word"))
    assert may_hold(hashed, "hashed", words, blocks, "hit").where("hit and page_id % 5 != 0").count() > 100
    found = filter_urls(pages, listed, []).where("verdict = 'block'").collect()
    assert sorted(x.page_id for x in found) == list(range(0, 1000, 5))


def test_thin_pages(spark):
    # Made up for the test.
    pages = [("a", "<ul><li>menu</ul><p>one"), ("b", "<P>one<p class='x'>two"), ("c", None), ("d", "<pre>no paragraph</pre>")]
    assert sorted(x.url for x in thin_pages(spark.createDataFrame(pages, "url string, html string")).collect()) == ["a", "d"]


#: Made up for the test; none belongs to anyone.
PERSONAL = [
    "mail a@b.cc or x@y.z.w@v.u", "1.2.3.4.5.6.7.8 and 999.1.1.1", "card 4111 1111 1111 1111 or 4111 1111 1111 1112", "+1 (555) 123-4567 ) +12",
    "GB82 WEST 1234 5698 7654 32", "ssn 123-45-6789 but 123-45-6789" + " " * 50 + "987-65-4321", "﷐a@b.cc﷑ 😀 q@r.st", "1.1.1.1 " * 2000,
]


def test_personal_data_is_found_and_hidden(spark):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    found = {x.doc_id: [(s.kind, s.start, s.end) for s in x.spans] for x in find_personal_data(docs).collect()}
    assert found[0] == [("email", *m.span()) for m in re.finditer(r"a@b\.cc|x@y\.z\.w", PERSONAL[0])]
    assert found[1] == [("ip", 0, 7), ("ip", 8, 15)]
    assert found[2] == [("card", 5, 24)]
    assert found[3] == [("phone", 0, 17)]
    assert found[4] == [("iban", 0, 27)]
    assert found[5][0] == ("ssn", 4, 15)
    assert found[6] == [("email", 1, 7), ("email", 11, 17)]
    assert found[7] == [("ip", i * 8, i * 8 + 7) for i in range(2000)]
    hidden = {x.doc_id: x.text for x in hide_personal_data(docs).collect()}
    assert hidden[1] == "<ip>.<ip> and 999.1.1.1"
    assert hidden[2] == "card <card> or 4111 1111 1111 1112"


#: Account numbers made up for the test or taken from the format's own examples, and what may follow one.
ACCOUNTS = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "NO9386011117947", "MT84MALT011000012345MTLCAST001S", "FR14 2004 1010 0505 0001 3M02 606"]
FOLLOWING = ["", " Please pay", " BIC COBADEFFXXX", " 20", " 2024 EUR", ", A", "\nDE"]


def test_account_numbers_end_where_their_country_says(spark):
    texts = [(account, f"IBAN {account}{after}") for account in ACCOUNTS for after in FOLLOWING]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = {x.doc_id: [(s.kind, s.start, s.value) for s in x.spans] for x in find_personal_data(docs).collect()}
    assert found == {i: [("iban", 5, account)] for i, (account, _) in enumerate(texts)}
    hidden = {x.doc_id: x.text for x in hide_personal_data(docs).collect()}
    assert hidden == {i: text.replace(account, "<iban>") for i, (account, text) in enumerate(texts)}
    wrong = spark.createDataFrame([(0, "IBAN DE89370400440532013001 Please"), (1, "IBAN DE8937040044053201300 0X")], "doc_id long, text string")
    assert all(x.spans == [] for x in find_personal_data(wrong).collect())


def test_odd_documents_have_no_personal_data(odd_docs, no_docs):
    assert all(x.spans == [] for x in find_personal_data(odd_docs).collect())
    hidden = hide_personal_data(odd_docs)
    assert hidden.columns == odd_docs.columns
    assert sorted((x.doc_id or 0, x.text or "") for x in hidden.collect()) == sorted((i or 0, text or "") for i, text in TEXTS)
    assert find_personal_data(no_docs).count() == 0


def test_hiding_personal_data_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "write to a@b.org", "x", "y")], "doc_id long, text string, Pieces string, pieces_ string")
    assert [tuple(x) for x in hide_personal_data(docs).collect()] == [(1, "write to <email>", "x", "y")]
