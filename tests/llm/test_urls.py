from tidewater.llm.queries import URL_RULES
from tidewater.llm.url_labels import labelled_urls
from tidewater.llm.urls import judge_urls


def test_parts_rules_and_model(spark):
    want = {
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2#/x": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.com/fr/a": ("x.com", "/fr/a", "com/fr/", "allow"),
        "http://x.com/de/a": ("x.com", "/de/a", "com/de/", "block"),
        "ftp://casino-bonus.net/spin": ("casino-bonus.net", "/spin", None, "block"),
        "https://city-library.net/opening-hours": ("city-library.net", "/opening-hours", None, "allow"),
        "http://org?a=b://c/d": ("org", "", None, None),
        "no scheme": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
        "http://long.net/" + "ab" * 20_000: ("long.net", "/" + "ab" * 20_000, None, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*want, None])], "page_id long, url string, host string")
    labelled = spark.createDataFrame(labelled_urls(), "url string, block int")
    got = judge_urls(pages, labelled, URL_RULES).collect()
    assert len(got) == len(want) + 1
    for r in got:
        host, path, rule, verdict = list(want.values())[min(r.page_id, 11 if r.page_id == len(want) else r.page_id)]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict or verdict is None and r.verdict in ("allow", "block")
    assert judge_urls(pages.limit(0), labelled, URL_RULES).count() == 0


# Made up for the test: hosts that aren't among the labelled ones, most with further words.
BAD = """porn-tube.net poker-stars.net payday-loans.net replica-watches.net mega-casino-spins.io royalroulette.co sexcams.info
viagra-canada.biz freexxxvideos.net onlinebettingtips.eu lucky-slots-777.info pixel.adserver7.net cheap-backlinks-seo.com
crackedsoftware.info torrent-movies.to nudephotos.net buy-cialis-now.org lotteryjackpots.net adclicknetwork.io hentai-world.tv""".split()
GOOD = """online-bank.net buy-online.net city-library.info museum-of-ships.eu weatherreport.net cheapflights-travel.net
freesoftwareguide.org running-shoes-shop.co.uk family-recipes.info historyofscience.org bestcoffeebeans.net essexcouncil.gov.uk
watches-and-clocks.net student-loan-advice.ac.uk children-hospital.org dailyharbournews.com cardiology-clinic.net
trackandfield-sport.org schooltimetable.eu classicalmusic.net""".split()


def test_new_hosts_of_each_kind(spark):
    pages = [(i, f"https://{host}/start", host in BAD) for i, host in enumerate(BAD + GOOD)]
    labelled = spark.createDataFrame(labelled_urls(), "url string, block int")
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, bad boolean"), labelled, []).collect()
    blocked = {r.host for r in got if r.verdict == "block"}
    assert len(blocked & set(BAD)) >= 18 and len(blocked & set(GOOD)) <= 1, (set(BAD) - blocked, blocked & set(GOOD))
    assert {"porn-tube.net", "poker-stars.net", "payday-loans.net", "replica-watches.net"} <= blocked
    assert not {"online-bank.net", "buy-online.net"} & blocked
