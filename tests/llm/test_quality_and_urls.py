"""Quality votes on texts held out from fitting, and address verdicts against a
plain version of the rules. All texts and addresses are made up for the tests."""

import random

from fleetgrid.llm import quality
from fleetgrid.llm.queries import ADDRESS_RULES, page_outcomes
from fleetgrid.llm.url_reputation import host_reputation, judge_pages

DOCS = "doc_id long, text string, label string"


def prose(rnd):
    words = [["river", "stone", "walks", "under", "quiet", "green", "hill", "lamp", "train"][rnd.randrange(9)] for _ in range(60)]
    return ". ".join(" ".join(words[i:i + 9]).capitalize() for i in range(0, 60, 9)) + "."


def junk(rnd):
    return " ".join(rnd.choice(["$$$", "BUY BUY BUY", "now!!!", ">>>", "404", "##"]) for _ in range(60))


def test_votes_separate_texts_that_were_held_out(spark):
    rnd = random.Random(5)
    texts = [prose(rnd) if i % 2 else junk(rnd) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(399, None)], "doc_id long, label int")
    model = quality.fit(docs, labels)
    got = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert len(got) == 400 and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.5) == bool(i % 2) for i in range(200, 400))


def test_votes_follow_wording_in_texts_of_one_shape(spark):
    rnd = random.Random(6)
    good, poor = ["river", "stone", "green", "train", "house", "cloud"], ["cheap", "pills", "order", "money", "click", "bonus"]
    shared = ["under", "every", "about", "which", "there", "other"]
    texts = [" ".join(rnd.choice(shared + (good if i % 2 else poor)) for _ in range(60)) + "." for i in range(400)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], DOCS)
    model = quality.fit(docs, spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, label int"))
    got = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert all((got[i] >= 0.5) == bool(i % 2) for i in range(200, 400))


def test_odd_texts_and_missing_labels_get_defined_scores(spark):
    odd = spark.createDataFrame([(1, None, ""), (2, "", ""), (3, "x", ""), (4, "a b " * 500_000, ""), (None, "some text", "")], DOCS)
    nothing = spark.createDataFrame([], "doc_id long, label int")
    assert {r.score for r in quality.score(odd, quality.fit(odd, nothing)).collect()} == {0.5}
    one_kind = spark.createDataFrame([(4, 1)], "doc_id long, label int")
    assert {r.score for r in quality.score(odd, quality.fit(odd, one_kind)).collect()} == {1.0}
    assert quality.score(odd.limit(0), quality.fit(odd, one_kind)).count() == 0
    beside = quality.score(odd, quality.fit(odd, nothing), keep=["text", "label"])
    assert beside.drop("score").exceptAll(odd).isEmpty() and beside.count() == 5


def plain_verdict(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fitting = [rule for rule, _ in ADDRESS_RULES for name, _, start in [rule.partition("/")]
               if (host == name or host.endswith("." + name)) and path.startswith("/" + start)]
    return host, path, max(fitting, key=len, default=None)


def test_rules_match_the_plain_version(spark):
    urls = ["http://Example.COM/en/a?x#y", "https://www.example.com/en/", "https://a.www.example.com/en/b", "http://example.com",
            "http://example.com/", "http://notexample.com/en/x", "http://x.net/es/1", "http://x.net/fr", "http://x.net/fr/?q=/es/",
            "http://com/x", "ftp://site.org#://b", "http://?a/b", "no address", "", None, "a://b://c/d", "http://x.net?/es/",
            "http://x.net/\n/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.org", 0)] * 40 + [("good.org", 1)] * 40 + [("odd.org", None)], "host string, good int")
    got = {r.page_id: r for r in judge_pages(pages, outcomes, ADDRESS_RULES).collect()}
    for i, url in enumerate(urls):
        host, path, rule = plain_verdict(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict in ("allow", "block") if rule is None else got[i].verdict == dict(ADDRESS_RULES)[rule]


def test_reputation_follows_outcomes_and_shrinks_small_hosts(spark):
    pages = spark.createDataFrame([(1, "http://bad.org/"), (2, "http://good.org/"), (3, "http://rare.good.org/")], "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.org", 0)] * 60 + [("good.org", 1)] * 200 + [("rare.good.org", 0)], "host string, good int")
    got = {r.page_id: r for r in judge_pages(pages, outcomes, []).collect()}
    assert (got[1].verdict, got[2].verdict) == ("block", "allow")
    assert got[3].good_share > 0.5  # one bad page says little beside the record of its domain
    none = judge_pages(pages, outcomes.limit(0), [])
    assert none.count() == 3


def plain_reputation(outcomes, levels):
    """Mean of every name by level; ``levels`` gives suffix, domain and host of each host."""
    prior = {(): (sum(g for _, g in outcomes) + 1) / (len(outcomes) + 2)}
    means = []
    for depth in range(3):
        groups = {}
        for host, good in outcomes:
            groups.setdefault(levels[host][:depth + 1], []).append(good)
        above = {name: prior[name[:-1]] for name in groups}
        spread = sum(len(g) * (sum(g) / len(g) - above[name]) ** 2 for name, g in groups.items())
        chance = sum(p * (1 - p) for p in above.values())
        strength = 1000.0
        if spread > chance and len(outcomes) > len(groups):
            between = (spread - chance) / (len(outcomes) - len(groups))
            strength = min(1000.0, max(1.0, chance / len(groups) / between - 1))
        prior = {name: (sum(g) + strength * above[name]) / (len(g) + strength) for name, g in groups.items()}
        means.append({name[-1]: mean for name, mean in prior.items()})
    return means


def test_reputation_matches_the_plain_version(spark):
    levels = {"a.shop.co.uk": ("co.uk", "shop.co.uk", "a.shop.co.uk"), "b.shop.co.uk": ("co.uk", "shop.co.uk", "b.shop.co.uk"),
              "x.or.jp": ("or.jp", "x.or.jp", "x.or.jp"), "y.or.jp": ("or.jp", "y.or.jp", "y.or.jp"),
              "ann.github.io": ("github.io", "ann.github.io", "ann.github.io"), "bob.github.io": ("github.io", "bob.github.io", "bob.github.io"),
              "www.site.com": ("com", "site.com", "www.site.com"), "site.com": ("com", "site.com", "site.com")}
    rnd = random.Random(3)
    share = {host: rnd.random() for host in levels}
    outcomes = [(host, int(rnd.random() < share[host])) for host in levels for _ in range(rnd.randrange(5, 60))]
    known = host_reputation(spark.createDataFrame(outcomes, "host string, good int"))
    for level, expected in zip(("suffix", "domain", "host"), plain_reputation(outcomes, levels)):
        got = {r[level]: r["mean"] for r in known[level].collect()}
        assert got.keys() == expected.keys()
        assert all(abs(got[name] - expected[name]) < 1e-9 for name in expected)


def test_pages_are_judged_by_their_own_text(spark):
    rnd = random.Random(8)
    docs = spark.createDataFrame([(i, prose(rnd) if i % 2 else junk(rnd), "") for i in range(200)], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    page = "<html><style>p {{}}</style><script>$$$ >>> 404</script><body><p>{}</p><!-- BUY --></body></html>"
    rows = [(i, f"http://{'good' if i % 2 else 'poor'}.org/{i}", page.format(prose(rnd) if i % 2 else junk(rnd).replace(">", "")), "clash")
            for i in range(80)] + [(90, "http://none.org/", None, ""), (91, None, "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    outcomes = page_outcomes(pages, docs, labels)
    assert {tuple(r) for r in outcomes.distinct().collect()} == {("good.org", 1), ("poor.org", 0)}
    got = {r.page_id: r.verdict for r in judge_pages(pages, outcomes, []).collect()}
    assert len(got) == 82 and all(got[i] == ("allow" if i % 2 else "block") for i in range(80))
    assert judge_pages(pages.limit(0), outcomes, ADDRESS_RULES).count() == 0
