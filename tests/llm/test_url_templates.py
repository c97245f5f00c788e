"""URL parts and rules by plain string code; templates learn from the rules' verdicts."""

import random
import re
from collections import Counter

import pytest

from lendcraft.llm.url_templates import Rule, judge_urls

RULES = [Rule("com", "/", "allow"), Rule("bad.com", "/x/", "block"), Rule("ok.bad.com", "/x/", "allow"), Rule("net", "/ads/", "block")]
URLS = [
    None, "", "no scheme", "http://", "http://A.Com", "HTTP://bad.com/x/1?y#z", "http://ok.bad.com/x/1", "http://sub.BAD.com/x/",
    "http://notbad.com/x/", "http://n.net/ads/1", "http://n.net/news/1", "http://net/ads/", "a://b://c/d", "http://é.com/É", "http://h?x=/y",
    "http://h#/a", "http://h/" + "s/" * 3000,
]


def parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path


def test_parts_and_rules(spark):
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 2)], "page_id long, url string, host string")
    found = judge_urls(df, RULES).collect()
    assert len(found) == 2 * len(URLS)
    for row in found:
        host, path = parts((URLS * 2)[row.id])
        fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        assert (row.host, row.path, row.rule) == (host, path, best and best.host + best.path)
        assert row.verdict == best.verdict if best else row.verdict in ("allow", "block")


def test_templates_follow_their_labels(spark):
    """On a made-up host nearly all pages under /spam/ are blocked by rule; the rest of them follow."""
    urls = [f"http://h.org/spam/{i}/a" for i in range(60)] + [f"http://h.org/good/{i}/a" for i in range(60)]
    rules = [Rule("h.org", f"/spam/{d}", "block") for d in range(1, 6)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(df, rules).where("rule is null").collect()
    assert {(r.path.split("/")[1], r.verdict) for r in found} == {("spam", "block"), ("good", "allow")}


def purities(rows, least_urls=3, least_share=0.01, weight=5, deviations=2):
    """Purity per URL by plain loops; ``rows`` are pairs of URL and verdict (None without a rule)."""
    cut = [(*parts(url), verdict) for url, verdict in rows]
    cut = [(host, [f"{i}/{s}" for i, s in enumerate(path.removeprefix("/").split("/"))], verdict) for host, path, verdict in cut]
    urls = Counter(host for host, _, _ in cut)
    seen = Counter((host, s) for host, segments, _ in cut for s in segments)
    keep = lambda host, s: seen[host, s] >= max(least_urls, least_share * urls[host])
    templates = [(host, *(s if keep(host, s) else "*" for s in segments)) for host, segments, _ in cut]
    labelled, blocked = Counter(), Counter()
    for template, (_, _, verdict) in zip(templates, cut):
        for depth in range(1, len(template) + 1):
            labelled[template[:depth]] += verdict is not None
            blocked[template[:depth]] += verdict == "block"
    overall = (sum(v == "block" for _, _, v in cut) + 0.5) / (len(cut) + 1)
    found = []
    for template in templates:
        share = overall
        for depth in range(1, len(template) + 1):
            n, hits = labelled[template[:depth]], blocked[template[:depth]]
            if n == 0:
                share = overall
            elif abs(hits - n * share) > deviations * (n * share * (1 - share)) ** 0.5 + 0.5:
                share = (hits + weight * share) / (n + weight)
        found.append(share)
    return found


def test_purity_equals_plain_loops(spark):
    """Made-up hosts on which some sections are blocked, others allowed and others without a rule."""
    rng = random.Random(5)
    urls = [
        f"http://{rng.choice(['a.net', 'b.net', 'bad.com', 'c.org'])}/{rng.choice(['ads', 'x', 'new', str(rng.random())])}/{rng.randrange(4)}"
        for _ in range(600)]
    rules = RULES + [Rule("b.net", f"/0.{d}", "block") for d in range(1, 6)]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("id").collect()
    expected = purities([(u, r.verdict if r.rule else None) for u, r in zip(urls, found)])
    assert [r.purity for r in found] == pytest.approx(expected)
    assert all(r.verdict == ("block" if p >= 0.5 else "allow") for r, p in zip(found, expected) if not r.rule)
    assert {r.verdict for r in found if not r.rule} == {"allow", "block"}


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).collect() == []
    assert judge_urls(spark.createDataFrame([(1, "http://a/b")], "page_id long, url string"), []).first().verdict == "allow"
