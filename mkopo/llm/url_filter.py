"""URL filtering by given host and path rules, and by mined association rules.

Rules that people write decide first: the longest one that fits a URL wins.
For all other URLs, Spark's FP-growth finds which combinations of URL tokens go
with unwanted pages among the labelled ones.  Rules with enough support and
confidence stay, unless a part of their combination says as much.  An inverted
index from each rule's rarest token finds the rules that may match a URL.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mkopo.session import materialize

BLOCKED = "=blocked"
TOGETHER = " + "


def url_host(url: str = "url") -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str = "url") -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def given_rule(rules: Iterable[str], host: str = "host", path: str = "path") -> Column:
    """The longest rule, like ``example.com/en/``, that fits the host or a domain above it and starts the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(set(rules), key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = (F.col(host) == domain) | F.col(host).endswith(f".{domain}")
        found = F.when(fits & F.col(path).startswith(slash + start), F.lit(rule)).otherwise(found)
    return found


def url_tokens(host: str = "host", path: str = "path") -> Column:
    """Distinct tokens of a URL: host labels and their parts, and path parts without plain numbers."""
    labels = F.transform(F.split(F.col(host), r"[.\-]"), lambda t: F.concat(F.lit("host:"), t))
    parts = F.transform(
        F.filter(F.split(F.lower(F.col(path)), r"[^\p{L}\p{N}]+"), lambda t: (t != "") & ~t.rlike(r"^\d+$")),
        lambda t: F.concat(F.lit("path:"), t),
    )
    return F.array_distinct(F.concat(F.filter(labels, lambda t: t != "host:"), parts))


def merge_inseparable(labelled: DataFrame) -> DataFrame:
    """Write tokens that occur in exactly the same URLs as one item, ``a + b``.

    Apart, n such tokens would make 2^n equally frequent combinations.
    ``labelled`` has ``tokens`` and ``unwanted``; the result has ``items`` in place of ``tokens``.
    """
    urls = materialize(labelled.select(F.expr("uuid()").alias("url_id"), "tokens", "unwanted"), "labelled-urls")
    uses = urls.select("url_id", F.explode("tokens").alias("token"))
    # two hashes and a count stand for the set of URLs
    where = [F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("url_id")).alias("a"), F.bit_xor(F.xxhash64("url_id", F.lit(1))).alias("b")]
    merged = uses.groupBy("token").agg(*where).groupBy("n", "a", "b").agg(F.array_sort(F.collect_list("token")).alias("tokens"))
    items = merged.select(F.array_join("tokens", TOGETHER).alias("item"), F.explode("tokens").alias("token"))
    found = uses.join(items, "token").groupBy("url_id").agg(F.collect_set("item").alias("items"))
    return urls.join(found, "url_id", "left").select(F.coalesce("items", F.array().cast("array<string>")).alias("items"), "unwanted")


def mine_block_rules(
    labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.6, longest: int = 3, min_urls: int = 5
) -> list[tuple[tuple[str, ...], float]]:
    """Token combinations that go with unwanted URLs, each with its confidence.

    ``labelled`` has ``tokens`` (array) and ``unwanted`` (boolean).  Support is a
    share of the labelled URLs, so at most ``1 / min_support`` times the
    combinations within one URL can be frequent, whatever the number of URLs.
    No rule rests on fewer than ``min_urls`` URLs, however few are labelled.
    Tokens that always occur together count as one and stay together in a rule,
    so that copies of a long URL do not make all combinations of its parts.
    """
    count = labelled.count()
    if count < min_urls:
        return []
    # half a URL less, so that rounding cannot ask for one more
    min_support = max(min_support, (min_urls - 0.5) / count)
    baskets = merge_inseparable(labelled).select(F.when(F.col("unwanted"), F.array_append("items", BLOCKED)).otherwise(F.col("items")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.filter(
        (F.col("consequent")[0] == BLOCKED) & (F.size("antecedent") <= longest)
    ).select("antecedent", "confidence")
    kept: dict[frozenset[str], float] = {}
    for row in sorted(rules.collect(), key=lambda r: (len(r.antecedent), sorted(r.antecedent))):
        tokens = frozenset(token for item in row.antecedent for token in item.split(TOGETHER))
        if not any(part < tokens and confidence >= row.confidence for part, confidence in kept.items()):
            kept[tokens] = row.confidence
    return [(tuple(sorted(tokens)), confidence) for tokens, confidence in kept.items()]


def matching_rule(urls: DataFrame, rules: list[tuple[tuple[str, ...], float]]) -> Column:
    """The most confident mined rule whose tokens are all in ``tokens``, written with `` + ``; else null."""
    uses: dict[str, int] = defaultdict(int)
    for tokens, _ in rules:
        for token in tokens:
            uses[token] += 1
    index = defaultdict(list)
    for tokens, confidence in rules:
        index[min(tokens, key=lambda t: (uses[t], t))].append((confidence, TOGETHER.join(tokens), frozenset(tokens)))
    shared = urls.sparkSession.sparkContext.broadcast(dict(index))

    @F.pandas_udf("string")
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lists = shared.value
        for batch in batches:
            out = []
            for tokens in batch:
                have = set(tokens)
                fits = [(c, name) for t in have for c, name, needed in lists.get(t, ()) if needed <= have]
                out.append(max(fits)[1] if fits else None)
            yield pd.Series(out, dtype="object")

    return match(F.col("tokens"))


def filter_urls(urls: DataFrame, allow: Iterable[str], block: Iterable[str], labels: DataFrame) -> DataFrame:
    """Judge every URL.

    ``urls`` has ``page_id`` and ``url``; ``labels`` has ``page_id`` and
    ``unwanted`` (boolean).  Other columns are ignored.  Returns one row per
    input row: ``page_id``, ``host``, ``path``, ``rule`` (the given rule, or
    null), ``verdict`` (``allow`` or ``block``) and ``mined_rule``, the
    combination that blocks a URL without a given rule.

    A null URL or one without ``://`` has an empty host and path, which no rule
    fits, and is allowed.  Labels without a value or a page do not count; without
    usable labels nothing is mined.  Repeated rows each get a row.
    """
    allow, block = set(allow), set(block)
    if allow & block:
        raise ValueError(f"rules both allowed and blocked: {sorted(allow & block)}")
    parts = urls.select("page_id", url_host().alias("host"), url_path().alias("path"))
    parts = parts.withColumn("rule", given_rule(allow | block)).withColumn("tokens", url_tokens())
    judged = labels.filter("unwanted IS NOT NULL").groupBy("page_id").agg(F.max("unwanted").alias("unwanted"))
    labelled = parts.join(judged, "page_id").select("tokens", "unwanted")
    mined = matching_rule(parts, mine_block_rules(labelled))
    return parts.withColumn("mined_rule", F.when(F.col("rule").isNull(), mined)).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.when(F.col("rule").isin(sorted(block)) | F.col("mined_rule").isNotNull(), "block").otherwise("allow").alias("verdict"),
        "mined_rule",
    )
