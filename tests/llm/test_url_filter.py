"""Address rules against a plain reading of them, and the classifier on addresses it has not seen."""

import re

from logsift.llm import url_filter

# Addresses made up for the test.
URLS = [
    "https://www.Example.com/en/a?x=1", "http://blog.example.com/en/b", "http://example.com/fr/c", "http://example.com",
    "ftp://a.net/es/1#top", "http://net/es/", "http://planet/es/", "http://a.org/x", "no scheme/com/", None, "", "://", "x://y://z.com/q",
    "http://" + "long" * 20_000 + ".com/" + "path/" * 20_000, "http://user@b.com:80/en/",
]


def plain(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = [(len(rule), rule, verdict) for verdict, rule in url_filter.CRAWL_RULES
            if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_decide_first(spark):
    table = spark.createDataFrame([(i, u, "kept", 7) for i, u in enumerate([*URLS, URLS[0]])],
                                  "page_id long, url string, row string, prediction int")
    model = url_filter.fit_url_classifier(url_filter.starter_labels(spark))
    got = url_filter.judge_urls(table, url_filter.CRAWL_RULES, model).orderBy("page_id").collect()
    assert got[0].asDict().keys() == {"page_id", "url", "row", "prediction", "host", "path", "rule", "verdict"}
    for r in got:
        host, path, rule, verdict = plain(r.url)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert len(got) == len(URLS) + 1 and {r.prediction for r in got} == {7}
    assert url_filter.judge_urls(table.limit(0), [], model).count() == 0


def test_classifier_on_new_addresses(spark):
    unwanted = ["http://www.casino-night.test/en/1", "https://m.cheap-tablets-pills.test/de/5", "http://adult-films.test/",
                "https://betting-bonus.test/fr/2", "http://spam-pages.test/x", "https://track-ads.test/en/9.html"]
    wanted = ["http://www.oldtown-library.test/en/1", "https://garden-news.test/de/5", "http://theriver.test/history",
              "https://physics-notes.test/fr/2", "http://blog.nation.test/en/9.html", "https://soup-recipes.test/x"]
    table = spark.createDataFrame([(u, i < len(unwanted)) for i, u in enumerate(unwanted + wanted)], "url string, bad boolean")
    model = url_filter.fit_url_classifier(url_filter.starter_labels(spark))
    judged = url_filter.judge_urls(table, [], model)
    assert judged.where("(verdict = 'block') = bad").count() >= 11
    assert judged.where("rule is not null").count() == 0
