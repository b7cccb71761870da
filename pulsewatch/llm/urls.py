"""Allow or block URLs: fixed rules first, a learned model for the rest.

The model is a logistic regression on hashed character n-grams of host and
path, fitted on a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = {
    "com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block",
}
GRAMS = (3, 4, 5)
SLOTS = 1 << 14
STEPS = 400

#: Made-up addresses of the kinds of sites that a text corpus leaves out, and of ordinary ones.
BLOCKED_URLS = """
http://casino-royal.example/slots  http://online-casino.example/en/12  http://www.best-casino.example/win  http://casino.example/bonus/7
http://free-bets.example/sports  http://sports-bets.example/odds/55  http://www.betting-tips.example/live  http://poker-win.example/en/3
http://win-big.example/jackpot  http://free-spins.example/en/99  http://cheap-pills.example/order  http://pills-online.example/en/8
http://www.cheap-meds.example/pharmacy  http://buy-cheap-viagra.example/  http://ads-track.example/click?id=1  http://track.example/pixel/3
http://ads.example/banner/17  http://www.ad-tracker.example/en/44  http://click-ads.example/redirect  http://xxx-cams.example/live
http://adult-porn.example/videos  http://free-porn.example/en/5  http://payday-loans.example/apply  http://cheap-loans.example/en/21
http://replica-watches.example/sale  http://free-download-crack.example/keygen  http://lottery-win.example/claim  http://get-rich-fast.example/
http://adult-dating.example/en/17  http://www.adult-cams.example/de/40  http://spam-links.example/fr/3  http://link-farm.example/en/2
""".split()
ALLOWED_URLS = """
http://news.example/en/2021/story  http://www.city-library.example/opening-hours  http://blog.garden.example/fr/1203.html  http://museum.example/de/77
http://university.example/courses/12  http://docs.software.example/manual/intro  http://www.weather.example/es/9911/  http://history.example/en/4410
http://recipes.example/en/521.html  http://m.travel.example/fr/3051  http://science.example/articles/88  http://www.theatre.example/programme
http://forum.cycling.example/thread/190  http://encyclopedia.example/en/river  http://blog.teacher.example/de/6001  http://health.example/advice/3
http://music.example/es/7044.html  http://www.football-club.example/en/1999  http://parliament.example/debates/4  http://m.nature.example/en/873
http://poems.example/fr/12/  http://www.school.example/de/5520  http://books.example/en/reviews/31  http://maps.example/en/8080
http://www.mountain-club.example/tours  http://language.example/es/grammar  http://court.example/decisions/2019  http://m.painting.example/fr/640
""".split()


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, matching rule and verdict of every page's url."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, "url", RULES, train(ALLOWED_URLS, BLOCKED_URLS)).drop("url")


def judge_urls(rows: DataFrame, url: str, rules: dict[str, str], weights: np.ndarray) -> DataFrame:
    """``rows`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    A rule like ``example.com/en/`` covers its host with all subdomains, and
    paths that start with its own; the longest wins.  Rules are compiled into
    one expression, so there should be few.  Null urls and those without
    ``://`` have an empty host and path, which the model judges like any
    other.  Columns of these names are replaced.
    """
    rest = F.expr(f"substring(`{url}`, locate('://', `{url}`) + 3)")
    found = F.coalesce(F.contains(F.col(url), F.lit("://")), F.lit(False))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), upper, upper.lower())
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    rule = F.lit(None).cast("string")
    for text in sorted(rules, key=len):  # the last condition put in front is tried first
        site, slash, start = text.partition("/")
        covers = ((F.col("host") == site) | F.endswith("host", F.lit("." + site))) & F.startswith("path", F.lit(slash + start))
        rule = F.when(covers, F.lit(text)).otherwise(rule)
    rule_verdict = F.lit(None).cast("string")
    for text, says in rules.items():
        rule_verdict = F.when(F.col("rule") == text, F.lit(says)).otherwise(rule_verdict)
    verdict = F.coalesce(rule_verdict, F.when(_block_chance(weights)("host", "path") > 0.5, "block").otherwise("allow"))
    return (
        rows.withColumns({"host": F.when(found, host).otherwise(""), "path": F.when(found, path).otherwise("")})
        .withColumn("rule", rule)
        .withColumn("verdict", verdict)
    )


def _block_chance(weights: np.ndarray):
    @F.arrow_udf("double")
    def chance(host: pa.Array, path: pa.Array) -> pa.Array:
        return pa.array(_score(weights, host.to_pylist(), path.to_pylist()))

    return lambda host, path: chance(F.col(host), F.col(path))


def _features(hosts: list[str], paths: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, slot and value of every n-gram; values are scaled so that long urls weigh no more than short ones."""
    rows, slots = [], []
    for part, texts in enumerate((hosts, paths)):
        texts = [f"^{text}$" for text in texts]
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        of = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
        for n in GRAMS:
            count = max(len(codes) - n + 1, 0)
            h = np.full(count, n * 2 + part, np.uint64)
            for k in range(n):
                h = (h ^ codes[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
                h ^= h >> np.uint64(32)
            inside = of[:count] == of[n - 1 : n - 1 + count]
            rows.append(of[:count][inside])
            slots.append((h[inside] % np.uint64(SLOTS)).astype(np.int64))
    row, slot = np.concatenate(rows), np.concatenate(slots)
    size = np.bincount(row, minlength=len(hosts))
    return row, slot, 1 / np.sqrt(size[row])


def _score(weights: np.ndarray, hosts: list[str], paths: list[str]) -> np.ndarray:
    row, slot, value = _features(hosts, paths)
    inner = np.bincount(row, weights[slot] * value, len(hosts)) + weights[-1]
    return 1 / (1 + np.exp(-inner))


def split_url(url: str) -> tuple[str, str]:
    host, slash, path = url.partition("://")[2].partition("/")
    return host.lower(), (slash + path).partition("?")[0].partition("#")[0]


def train(allowed: Iterable[str], blocked: Iterable[str], ridge: float = 1e-3) -> np.ndarray:
    """Weights of the n-gram slots, and the intercept, by gradient descent; the table must fit into memory."""
    labelled = [(split_url(url), 0.0) for url in allowed] + [(split_url(url), 1.0) for url in blocked]
    hosts, paths = [host for (host, _), _ in labelled], [path for (_, path), _ in labelled]
    y = np.array([label for _, label in labelled])
    row, slot, value = _features(hosts, paths)
    weights = np.zeros(SLOTS + 1)
    for _ in range(STEPS if len(y) else 0):
        error = _score(weights, hosts, paths) - y
        slope = np.bincount(slot, error[row] * value, SLOTS + 1) / len(y) + ridge * weights
        slope[-1] = error.mean()
        weights -= 8 * slope
    return weights
