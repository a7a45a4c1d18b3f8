"""Urls that no rule decides follow the urls that rules decide at similar paths; all urls are made up."""

from itertools import product

from cardwatch.llm.url_filter import judge_urls


def verdicts(spark, urls, rules):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {urls[r.page_id]: r.verdict for r in judge_urls(pages, rules).collect()}


def test_sections_differ_deep_in_the_path(spark):
    start = "one.com/a/b/c/d/e/f"
    rules = {f"{start}/good/known": "allow", f"{start}/bad/known": "block"}
    known = [f"https://{start}/{name}/known/{i}" for name in ("good", "bad") for i in range(40)]
    asked = {f"https://{start}/good/new": "allow", f"https://{start}/bad/new": "block", f"https://{start}/bad/x/y/z": "block"}
    found = verdicts(spark, [*known, *asked], rules)
    assert {url: found[url] for url in asked} == asked


def test_many_named_sections_stay_apart(spark):
    names = ["".join(pair) for pair in product("abcdefg", repeat=2)]
    labels = {name: ("allow", "block")[i % 2] for i, name in enumerate(names)}
    rules = {f"one.com/{name}/known": label for name, label in labels.items()}
    known = [f"https://one.com/{name}/known/{i}" for name in names for i in range(12)]
    asked = {f"https://one.com/{name}/new": label for name, label in labels.items()}
    found = verdicts(spark, [*known, *asked], rules)
    assert {url: found[url] for url in asked} == asked


def test_no_labels_and_no_rows(spark):
    assert set(verdicts(spark, ["https://a.b/c/d", "https://a.b"], {"x.y/": "block"}).values()) <= {"allow", "block"}
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages).count() == 0
