import re

import numpy as np
from pyspark.sql import functions as F

from leadflow.llm.url_filter import RULES, build_cascade, hashed, judge

URLS = [
    None, "", "no scheme", "http://", "http://EXAMPLE.org/es/1", "https://a.b.example.org/en/12?q=/es/", "https://example.org/en/2", "https://notexample.org/es/",
    "ftp://shop.COM/de/x#y", "http://shop.com/fr", "http://com/fr/", "http://x.net/de/", "http://example.org?x://y/z", "a://b://c.org/es/", "http://É.org/\n/x", "http://org", "http://example.org:80/es/",
]


def plain(url):
    """Every rule is tried."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [(h + p, v) for h, p, v in RULES if (host == h or host.endswith(f".{h}")) and path.startswith(p)]
    rule, verdict = max(fits, key=lambda fit: len(fit[0]), default=(None, "allow"))
    return host, path, rule, verdict


def test_rules(spark):
    pages = spark.createDataFrame([(i % 15, url, "x") for i, url in enumerate(URLS * 2)], "page_id long, url string, host string")
    found = sorted(((r.page_id, r.host, r.path, r.rule, r.verdict) for r in judge(pages).collect()), key=str)
    assert found == sorted(((i % 15, *plain(url)) for i, url in enumerate(URLS * 2)), key=str)
    assert judge(pages.limit(0)).count() == 0
    assert {r.verdict for r in judge(pages, rules=[]).collect()} == {"allow"}


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20000).select(F.concat(F.lit("host"), "id").alias("key"))
    listed = universe.where("key LIKE '%7'").unionByName(spark.createDataFrame([("elsewhere",)], "key string"))
    cascade = build_cascade(listed, universe, 20000)
    assert len(cascade.levels) > 2
    keys = hashed(universe).toPandas()
    assert np.array_equal(cascade.holds(keys["first"].to_numpy(), keys["second"].to_numpy()), keys["key"].str.endswith("7"))
