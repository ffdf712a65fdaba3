"""URL filter: rules first, then words found inside host names.

Operators state rules for domains and paths; the longest rule that fits a URL
decides. Host names that no rule covers often say what they are about, but run
their words together. A unigram model splits every part of a host into its
likeliest words (Viterbi), and naive Bayes weighs these words and those of the
path. It learns from the URLs themselves: those with a word of the topic list
are examples of unwanted ones, all others of wanted ones, and words that keep
company with the listed ones come to count as well.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.texts import ascii_lower, staged, text_function

#: Domain and path prefix, and the verdict for what lies below.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Words of unwanted topics.
TOPIC_WORDS = ("adult", "ads", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "lottery",
               "malware", "nude", "pills", "poker", "porn", "sex", "slots", "spam", "tracker", "viagra", "xxx")
#: Other words common in host names, so that splits have something to choose from.
HOST_WORDS = ("best", "blog", "book", "buy", "cheap", "club", "com", "daily", "data", "example", "farm", "free",
              "game", "games", "home", "info", "live", "mail", "market", "media", "net", "news", "online", "org",
              "play", "shop", "site", "store", "the", "top", "track", "travel", "web", "win", "world", "www")
#: Letters of the longest word inside a name; no part of a valid host name is longer.
LONGEST_WORD = 63
WORDS = re.compile(r"[a-z]+|[^\W\d_a-z]+")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://`` and for null."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return ascii_lower(part(1)), part(2)


def longest_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule whose domain covers the host and whose path starts the URL's path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, prefix = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(slash + prefix))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


@dataclass
class Splitter:
    """Splits run-together names into the words of the highest joint frequency."""

    costs: dict[str, float]
    unknown: float

    def split(self, name: str) -> list[str]:
        best, back = [0.0], [0]
        for end in range(1, len(name) + 1):
            # An unknown stretch costs more than any word, and more for every letter.
            options = [(best[start] + self.costs.get(name[start:end], self.unknown * (end - start)), start)
                       for start in range(max(0, end - LONGEST_WORD), end)]
            cost, start = min(options)
            best.append(cost)
            back.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[back[end]:end])
            end = back[end]
        return words[::-1]


def _stretches(name: str) -> tuple[list[str]]:
    """Distinct parts of ``name`` that can be words."""
    return (list({name[i:j] for i in range(len(name)) for j in range(i + 2, min(len(name), i + LONGEST_WORD) + 1)}),)


def split_names(hosts: DataFrame) -> DataFrame:
    """``host`` and ``words``, those of all its parts, for distinct hosts.

    The parts are the words to learn from; the URLs of a host don't matter. Parts
    that hold a longer topic word are no words of their own but are split. Each
    distinct part meets the counts of the words inside it in a join, so there
    may be any number of words.
    """
    find = text_function("names array<string>", lambda rows: [(WORDS.findall(h),) for h in rows])
    named = staged(hosts.select("host", F.posexplode(find(F.col("host"))["names"]).alias("at", "name")), "url-names")
    names = staged(named.groupBy("name").count().withColumn("id", F.monotonically_increasing_id()), "url-distinct-names")
    topics = "|".join(w for w in TOPIC_WORDS if len(w) > 3)
    own = names.where(F.col("name").rlike("^[a-z]+$") & F.length("name").between(2, LONGEST_WORD)
                      & ~F.col("name").rlike(topics)).select(F.col("name").alias("word"), "count")
    n_words, most = own.agg(F.sum("count"), F.max("count")).first()
    listed = [*TOPIC_WORDS, *HOST_WORDS]
    boost = 1 + (most or 0)
    total = (n_words or 0) + boost * len(listed)
    usual = {r["word"]: r["count"] for r in own.where(F.col("word").isin(listed)).collect()}
    usual = {w: -log((usual.get(w, 0) + boost) / total) for w in listed}

    stretches = text_function("words array<string>", lambda rows: [_stretches(n) for n in rows])
    inside = (names.select("id", F.explode(stretches(F.col("name"))["words"]).alias("word"))
              .join(own.where(~F.col("word").isin(listed)), "word")
              .groupBy("id").agg(F.collect_list(F.struct("word", "count")).alias("known")))
    split = text_function("words array<string>", lambda rows: [
        (Splitter(usual | {k["word"]: -log(k["count"] / total) for k in r["known"] or ()}, log(total) + 3)
         .split(r["name"]),) for r in rows])
    words = staged(names.join(inside, "id", "left").select(
        "name", split(F.struct("name", "known"))["words"].alias("words")), "url-name-words")
    return (named.join(words, "name").groupBy("host")
            .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("at", "words"))), lambda n: n["words"]))
                 .alias("words")))


def weigh(seen: DataFrame) -> DataFrame:
    """``host``, ``plain`` and ``score`` of distinct URLs, learned from all of them.

    Every word has its own counts, in a table that joins the words of the URLs.
    """
    bad, good = F.expr("sum(if(listed, count, 0))"), F.expr("sum(if(listed, 0, count))")
    counts = staged(seen.select("listed", "count", F.explode("words").alias("word"))
                    .groupBy("word").agg(bad.alias("bad"), good.alias("good")), "url-word-counts")
    n_words, *sums = counts.agg(F.count("*"), F.sum("bad"), F.sum("good")).first()
    smoothed = lambda n, total: F.log((F.col(n) + 1) / F.lit((total or 0.0) + n_words + 1.0))  # one more for unseen words
    # Decimals have the same sum in any order.
    odds = (smoothed("bad", sums[0]) - smoothed("good", sums[1])).cast("decimal(20,12)")
    n_bad, n_good = seen.agg(bad, good).first()
    prior = log(((n_bad or 0) + 1) / ((n_good or 0) + 1))
    added = (seen.select("id", F.explode("words").alias("word")).join(counts.select("word", odds.alias("odds")), "word")
             .groupBy("id").agg(F.sum("odds").cast("double").alias("odds")))
    return seen.join(added, "id", "left").select("host", "plain", F.when(F.col("host") == "", min(0.0, prior))
                                                 .otherwise(prior + F.coalesce("odds", F.lit(0.0))).alias("score"))


def judge(pages: DataFrame, rules: dict[str, str] = RULES, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` (log odds of unwanted).

    The rule's verdict holds where one fits; otherwise a positive score blocks.
    Null URLs and those without ``://`` have an empty host and path and no
    words, and are allowed. Hosts are split once each, however many URLs they
    have.
    """
    host, path = split_url(F.col(url))
    parsed = pages.withColumns({"host": host, "path": path})
    # Paths of one host differ mostly in their numbers, so few distinct ones remain.
    plain = F.regexp_replace("path", "[0-9]+", "0")
    seen = staged(parsed.select("host", plain.alias("plain")).groupBy("host", "plain").count(), "url-seen")
    find = text_function("words array<string>", lambda paths: [(WORDS.findall(p.lower()),) for p in paths])
    words = F.concat(F.coalesce("words", F.array().cast("array<string>")), find(F.col("plain"))["words"])
    seen = seen.join(split_names(seen.select("host").distinct()), "host", "left").withColumn("words", words)
    seen = staged(seen.withColumns({
        "listed": F.arrays_overlap("words", F.array(*map(F.lit, TOPIC_WORDS))),
        "id": F.monotonically_increasing_id()}), "url-words")
    scores = staged(weigh(seen), "url-scores").select(
        F.col("host").alias("_host"), F.col("plain").alias("_plain"), "score")
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    stated = F.lit(None).cast("string")
    for name, verdict in rules.items():
        stated = F.when(F.col("rule") == name, F.lit(verdict)).otherwise(stated)
    return (parsed.join(scores, (F.col("host") == F.col("_host")) & (plain == F.col("_plain")), "left")
            .drop("_host", "_plain").withColumn("rule", rule)
            .withColumn("verdict", F.coalesce(stated, F.when(F.col("score") > 0, "block").otherwise("allow"))))
