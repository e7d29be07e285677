"""Decide which pages to keep by their address: exact rules first, a small text classifier for the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lengths of the character n-grams, and the number of features they are hashed into.
GRAMS, FEATURES = (3, 4, 5), 1 << 16

#: Rules of the crawl: verdict, then host and start of the path.
CRAWL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

#: Invented addresses of the kinds that a text corpus leaves out: gambling, adult pages, medicine
#: spam, advertising and tracking, link farms, pirated files, fake offers.
UNWANTED = """
royal-casino.test/slots lucky-casino-online.test/poker/bonus www.sports-betting.test/odds best-bets.test/tips
bet-now.test/football jackpot-win.test/spin free-spins.test/slots poker-win.test/play online-lottery.test/win
blog.adult-videos.test/watch m.adult-chat.test/live xxx-tube.test/free sexy-cams.test/girls hot-escorts.test/city
discount-pills.test/order buy-pills-online.test/viagra blog.cheap-meds.test/pharmacy cheap-viagra.test/buy diet-pills.test/offer
ads-server.test/banner adtrack.test/click tracking-pixel.test/p.gif click-ads.test/redirect ad-tracker.test/collect
m.spam-links.test/list link-farm.test/seo seo-spam.test/backlinks farm-links.test/pages free-traffic.test/exchange
warez-download.test/crack torrent-free.test/keygen serial-crack.test/full free-prizes.test/claim payday-loans.test/apply
replica-watches.test/cheap free-gift-cards.test/win get-rich-fast.test/offer cheap-followers.test/buy fake-diploma.test/order
"""
#: Invented addresses of pages with ordinary text.
WANTED = """
daily-news.test/world/2021/report city-library.test/catalogue history-notes.test/articles/rome weather-today.test/forecast
university.test/research/papers green-garden.test/roses/care open-lectures.test/physics/course school-board.test/minutes
recipes-home.test/soup/lentil travel-letters.test/norway/fjords music-review.test/albums/jazz local-museum.test/exhibits
health-service.test/advice/flu city-council.test/meetings science-weekly.test/space/mars book-club.test/reviews/novel
programming-help.test/python/lists river-walks.test/maps bird-watching.test/guide chess-study.test/openings
blog.thetree.test/en/412.html www.ontherun.test/fr/98 m.northern.test/de/77.html notes.interesting.test/es/301
theatre-times.test/plays/season farmers-market.test/vegetables old-bridges.test/engineering ocean-facts.test/whales
family-doctor.test/questions language-course.test/grammar tea-house.test/story astronomy-club.test/telescopes
public-law.test/statutes wikipedia-mirror.test/wiki/Art bicycle-repair.test/chain film-archive.test/1950 quiet-forest.test/walks
"""


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and for text without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    A rule ``host/path`` fits its host and all subdomains of it where the path starts with the
    rule's.  The list becomes a constant of the query, so it suits policies of up to some thousand
    rules and needs no shuffle.  Of rules of equal length the first one listed wins.
    """
    if not rules:
        return F.lit(None).cast("struct<rule:string,verdict:string>")
    ordered = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"), F.lit(rule.partition("/")[0]).alias("host"),
                 F.lit("/" + rule.partition("/")[2]).alias("path"))
        for verdict, rule in sorted(rules, key=lambda r: -len(r[1]))])
    fits = F.filter(ordered, lambda r: ((host == r["host"]) | F.endswith(host, F.concat(F.lit("."), r["host"])))
                    & F.startswith(path, r["path"]))
    first = F.get(fits, 0)
    return F.when(first.isNotNull(), F.struct(first["rule"].alias("rule"), first["verdict"].alias("verdict")))


def _grams(text: Column, mark: str) -> Column:
    """All overlapping character n-grams of a text, each with ``mark`` in front."""
    framed = F.concat(F.lit("^"), text, F.lit("$"))
    grams = F.concat(*[F.regexp_extract_all(framed, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in GRAMS])
    return F.transform(grams, lambda gram: F.concat(F.lit(mark), gram))


def url_grams(url: Column) -> Column:
    """The n-grams of host and path, told apart."""
    host, path = url_parts(url)
    return F.concat(_grams(host, "h"), _grams(path, "p"))


def starter_labels(spark: SparkSession) -> DataFrame:
    """The small labelled table of this module: ``url`` and ``blocked``."""
    lists = spark.range(2).select(F.when(F.col("id") == 1, UNWANTED).otherwise(WANTED).alias("urls"), F.col("id").alias("blocked"))
    return lists.select(F.explode(F.split(F.trim(F.translate("urls", "\n", " ")), " ")).alias("url"), "blocked").select(
        F.concat(F.lit("https://"), "url").alias("url"), "blocked")


def fit_url_classifier(labelled: DataFrame, reg: float = 0.01, cut: float = 0.6) -> PipelineModel:
    """Logistic regression on hashed n-grams of host and path.

    ``labelled`` is a small table of ``url`` and ``blocked`` (0 or 1); other labels are left out.
    It needs at least one row of each label.  A page is blocked when its probability exceeds ``cut``,
    which lies above one half because hosts unlike any labelled one come out near that.
    """
    rows = labelled.where(F.col("blocked").isin(0, 1)).select(
        url_grams(F.col("url")).alias("grams"), F.col("blocked").cast("double").alias("label"))
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50, threshold=cut),
    ]).fit(rows)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], model: PipelineModel) -> DataFrame:
    """Judge every row of ``pages`` by its ``url``.

    Returns the input columns with ``host``, ``path``, ``rule`` (null where the classifier decides)
    and ``verdict`` (``allow`` or ``block``), which replace columns of these names.  Null urls and
    text without ``://`` have an empty host and path and are judged like any other; repeated rows
    are judged alike.
    """
    kept = pages.drop("host", "path", "rule", "verdict")
    scored = model.transform(kept.select(F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row"),
                                         url_grams(F.col("url")).alias("grams")))
    host, path = url_parts(F.col("row.url"))
    found = scored.select("row", "prediction", host.alias("host"), path.alias("path"))
    found = found.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return found.select("row.*", "host", "path", F.col("found.rule").alias("rule"),
                        F.coalesce("found.verdict", guess).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on all ``pages`` by the crawl rules and a classifier trained on the starter labels."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    judged = judge_urls(pages, CRAWL_RULES, fit_url_classifier(starter_labels(spark)))
    return judged.select("page_id", "host", "path", "rule", "verdict")
