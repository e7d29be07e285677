"""Small hand-built logs with known reports, including odd rows (NULLs, repeats, bad JSON)."""

from datetime import datetime, timezone

import pytest

from logsift.plans.clicks import group_likelihood_of, likelihood_summary
from logsift.plans.feedback import status_counts
from logsift.plans.native import ad_slots, image_size_counts
from logsift.operators.tags import tag_impressions
from logsift.sources.datasets import (
    BID_FEEDBACK_DDL, BIDS_FOR_FEEDBACK_DDL, IMP_CLICKS_DDL, NATIVE_REQUESTS_DDL,
)

H = datetime(2024, 6, 20, 15, tzinfo=timezone.utc)


def hour(offset):
    return datetime.fromtimestamp(H.timestamp() + 3600 * offset, tz=timezone.utc)


def imp(ts, url, ua, is_app, app_id, media=1, adv="hats", cpm=100):
    return (ts, (media, adv, cpm, (None, ((url, ua, (is_app, app_id)),))))


def test_click_tags_and_group_likelihood(spark):
    clicks = [
        ("k7", imp(1718897011, "https://news.example/a?b=1", "Android 14", True, "weather", media=3, adv="shoes"),
         [(1718897100, True)], H),
        ("k8", imp(1718897512, "blog.example", "desktop", False, "", media=3, adv="shoes"), [(1718899999, True)], H),
        # Odd rows, all dropped: even media, empty advertiser, NULL advertiser.
        ("k1", imp(1718897512, "http://x.com/", "ua", None, None, media=2), None, H),
        ("k2", imp(1718897512, "http://x.com/", "ua", None, None, adv=""), [], H),
        ("k3", imp(1718897512, "http://x.com/", "ua", None, None, adv=None), [(None, None)], H),
    ]
    df = spark.createDataFrame(clicks, IMP_CLICKS_DDL)
    tagged = tag_impressions(df)
    rows = sorted(tagged.collect(), key=lambda r: r.record_id)
    assert [(r.record_id, r.media_id, r.is_vldclk, r.cost) for r in rows] == [("k7", 3, 1, 0.1), ("k8", 3, 1, 0.1)]
    assert [r.groups[:2] + r.groups[3:] for r in rows] == [
        ["advid:shoes", "mediaid:3", "cost_bin:-1", "appid:weather", "isapp:app"],
        ["advid:shoes", "mediaid:3", "cost_bin:-1", "appid:", "isapp:mobileweb"]]

    scored = group_likelihood_of(tagged)
    got = {r.group: r for r in scored.collect()}
    assert set(got) >= {"advid:shoes", "mediaid:3", "cost_bin:-1", "isapp:app", "isapp:mobileweb"}
    both = got["advid:shoes"]
    assert (both.Nimp, both.sumLabel) == (24690, 2)
    assert both.loglikelihood == pytest.approx(-3.744016, abs=1e-6)
    assert both.loglikelihoodratio == pytest.approx(-2.437204, abs=1e-6)
    one = got["isapp:app"]
    assert one.loglikelihood == pytest.approx(-2.218562, abs=1e-6)
    assert one.loglikelihoodratio == pytest.approx(-1.218602, abs=1e-6)
    assert likelihood_summary(scored).collect()[0].n_groups == len([g for g in got if g is not None])


def conv_row(ts, is_app, convs, media=1, rid="r"):
    mobile = (is_app, "a")
    implog = (ts, (media, None, 10, (None, ((None, None, mobile),))))
    return (rid, implog, convs, H)


def test_feedback_pairs(spark):
    ids = {c: bytes([i]) * 16 for i, c in enumerate("abcdef")}
    bids = [(1, True, (ids[c], "pub", (True,)), H) for c in "abcde"] + [(1, False, (ids["f"], "pub", (True,)), H)]
    fb = [
        (1, (ids["a"], 1, 500, 400, "cr"), H),
        (1, (ids["b"], 79, 0, 0, "cr"), hour(1)),
        (1, (ids["c"], 80, 0, None, "cr"), hour(-1)),
        (1, (ids["c"], 2, 0, 0, "cr"), H),
        (1, (ids["e"], 1, 500, 400, "cr"), hour(2)),
        (1, (ids["f"], 1, 500, 400, "cr"), H),
        (1, None, H),
    ]
    out = status_counts(spark.createDataFrame(bids, BIDS_FOR_FEEDBACK_DDL), spark.createDataFrame(fb, BID_FEEDBACK_DDL))
    got = sorted((r.creative_status_code, r.no_feedback, r.is_EmptyWP, r["count"]) for r in out.collect())
    assert got == sorted([("1", 0, 0, 1), ("79", 0, 1, 1), ("80", 0, 0, 1), ("others", 0, 1, 1), ("others", 1, 0, 2)])


#: Made up for the test: a wanted logo after an optional picture and a sponsor line.
ASSETS = ('[{"id":30,"required":0,"img":{"type":3,"wmin":640,"hmin":320}},{"id":31,"data":{"type":1,"len":12}},'
          '{"id":32,"required":1,"img":{"type":1,"wmin":48,"hmin":36}}]')


def native_row(requests, domain="aaa.com"):
    imps = None if requests is None else [("1", "t", 0.5, "USD", None if r is None else (r,)) for r in requests]
    return (1, True, 20, ("id", ("p", domain, "n"), imps), H)


def test_native_image_sizes(spark):
    doc = '{"ver":"1.1","assets":%s}' % ASSETS
    rows = [native_row([doc])] * 3
    df = spark.createDataFrame(rows, NATIVE_REQUESTS_DDL)
    assert [tuple(r) for r in image_size_counts(ad_slots(df)).collect()] == [("aaa.com", 48, 36, 3)]
    # Made-up odd slots for the test: no required image, two required images (first wins),
    # deliberately truncated JSON, no assets,
    # a wrapped document, a single asset object, a NULL request; empty and NULL imp give none.
    odd = [
        native_row(['{"assets":[{"id":1,"required":0,"img":{"wmin":5,"hmin":5}}]}',
                    '{"assets":[{"required":1,"img":{"wmin":10,"hmin":11}},{"required":1,"img":{"wmin":1,"hmin":1}}]}',
                    '{"assets":[{"required":1,"img":{"wmin":10', '{"x":1}',
                    '{"native":{"assets":[{"required":1,"img":{"wmin":7,"hmin":7}}]}}',
                    '{"assets":{"required":1,"img":{"wmin":12,"hmin":13}}}', None]),
        native_row([]), native_row(None),
    ]
    got = sorted(image_size_counts(ad_slots(spark.createDataFrame(odd, NATIVE_REQUESTS_DDL)), by_site=False)
                 .fillna(-1).collect())
    assert [tuple(r) for r in got] == [(-1, -1, 5), (10, 11, 1), (12, 13, 1)]
