"""URL filters: stated host and path rules, and rules mined from labelled URLs.

A URL is a basket of tokens: the labels of its host and the words of its path.
Frequent baskets of labelled URLs give association rules "these tokens, then
allow" or "then block".  Rules with enough support and confidence judge the
URLs that no stated rule fits, through an index from token to rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def stated_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, null where none fits.

    ``rules`` holds (verdict, rule), a rule being a host and the start of a path,
    as ``example.com/en/``.  It fits its host and all subdomains.
    """
    rule = verdict = F.lit(None).cast("string")
    for what, text in sorted(rules, key=lambda r: len(r[1])):  # the longest comes last and wins
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, what).otherwise(verdict)
    return rule, verdict


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct tokens of a URL: ``h:`` and a host label, ``p:`` and a word of the path; no numbers."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("h:"), x))
    words = F.transform(F.split(F.translate(path, UPPER, LOWER), r"[^\p{L}\p{N}]+"), lambda x: F.concat(F.lit("p:"), x))
    return F.array_distinct(F.filter(F.concat(labels, words), lambda x: ~x.rlike(r"^.:\d*$")))


def labelled_urls(pages: DataFrame, labels: DataFrame, url_col: str = "url", id_col: str = "doc_id") -> DataFrame:
    """``url`` and ``verdict`` of the pages that show a labelled document.

    A page's path ends in the number of its document, as ``/en/17.html``.  A
    document of low quality or a toxic one is to be blocked.  It is allowed only
    if both labels are there and find no fault.
    """
    fault = (F.col("quality") == 0) | (F.col("toxic") == 1)
    verdicts = (labels.select(F.col(id_col).cast("string").alias("_number"), F.when(fault, BLOCK).when(~fault, ALLOW).alias("verdict"))
                .where("verdict is not null"))
    number = F.regexp_extract(url_path(url_col), r"/(\d+)(?:\.\w+)?/?$", 1)
    return (pages.select(F.col(url_col).alias("url"), number.alias("_number"))
            .join(verdicts, "_number").select("url", "verdict"))


def frequent_tokens(baskets: DataFrame, min_support: float, tokens_col: str = "tokens") -> dict[str, str]:
    """The tokens in at least a share ``min_support`` of the baskets, each with a name.

    Tokens that stand in exactly the same baskets have one name.  Mined apart, each
    set of them would be frequent, and the words of one long path would give more
    sets than can be listed.  There are at most ``1 / min_support`` times the tokens
    of a URL, whatever the number of URLs.
    """
    least = min_support * baskets.count()
    where = F.sum(F.xxhash64(tokens_col).cast("decimal(38,0)")).alias("where")  # the sum tells sets of baskets apart
    held = (baskets.withColumn("token", F.explode(tokens_col)).groupBy("token").agg(where, F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least))
    names: dict[tuple, str] = {}
    return {r.token: names.setdefault((r.where, r.n), r.token) for r in sorted(held.collect())}


def named_tokens(tokens: str | Column, names: dict[str, str]) -> Column:
    """The names of a URL's frequent tokens, each once."""
    if not names:
        return F.array().cast("array<string>")
    name = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    return F.array_distinct(F.array_compact(F.transform(tokens, lambda t: F.element_at(name, t))))


def mined_rules(labelled: DataFrame, min_support: float = 0.01, min_confidence: float = 0.9, min_urls: int = 10,
                tokens_col: str = "tokens", label_col: str = "verdict") -> DataFrame:
    """Association rules from token baskets to a verdict: rule_id, tokens, verdict, confidence, support.

    Support is a share of the labelled URLs.  A rule must also hold for
    ``min_urls`` of them: among few URLs, a token seen once would make a rule that
    is always right.  A rule that a shorter one with the same verdict and at least
    its confidence covers says nothing new and is left out.
    """
    tag = F.concat(F.lit("verdict:"), F.col(label_col))
    baskets = labelled.select(F.array_append(tokens_col, tag).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    enough = F.col("support") * baskets.count() > min_urls - 0.5  # the support is a rounded share
    found = (model.associationRules.where(F.col("consequent")[0].startswith("verdict:") & enough)
             .select(F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 9, 100).alias("verdict"),
                     "confidence", "support"))
    found = found.where(~F.exists("tokens", lambda x: x.startswith("verdict:"))).withColumn("rule_id", F.xxhash64("tokens", "verdict"))
    # a rule is looked up by its first token among the tokens of longer ones
    wider = found.select(F.col("tokens")[0].alias("_token"), F.col("tokens").alias("_t"), F.col("verdict").alias("_v"),
                         F.col("confidence").alias("_c"))
    covered = (found.select("rule_id", "tokens", "verdict", "confidence", F.explode("tokens").alias("_token")).join(wider, "_token")
               .where((F.col("verdict") == F.col("_v")) & (F.col("_c") >= F.col("confidence"))
                      & (F.size("_t") < F.size("tokens")) & (F.size(F.array_except("_t", "tokens")) == 0)))
    return found.join(covered.select("rule_id"), "rule_id", "left_anti")


def mined_verdicts(urls: DataFrame, rules: DataFrame, id_col: str, tokens_col: str = "tokens") -> DataFrame:
    """The verdict of the best mined rule for each URL that one fits: id, verdict.

    The index maps a rule's first token to the rule; the other tokens are then
    looked up in the URL.  The rule with the highest confidence wins, then that
    with most tokens, then block before allow.
    """
    index = rules.select(F.col("tokens")[0].alias("_token"), F.col("tokens").alias("_all"),
                         F.col("verdict").alias("_verdict"), "confidence")
    best = F.max(F.struct("confidence", F.size("_all").alias("n"), F.col("_verdict").alias("verdict")))
    return (urls.select(F.col(id_col).alias("_id"), F.col(tokens_col).alias("_own"), F.explode(tokens_col).alias("_token"))
            .join(index, "_token")
            .where(F.size(F.array_except("_all", "_own")) == 0)
            .groupBy("_id").agg(best["verdict"].alias("verdict")))


def judged_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame, min_support: float = 0.01,
                min_confidence: float = 0.9, min_urls: int = 10, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id``, host, path, the stated rule that fits and the verdict for every URL.

    Further rules are mined from ``labelled``, which holds ``url`` and ``verdict``;
    they judge the URLs that no stated rule fits.  A URL that no rule of either
    kind fits is allowed, null URLs among them.
    """
    host, path = url_host(url_col), url_path(url_col)
    rule, verdict = stated_rule(F.col("host"), F.col("path"), rules)
    judged = (pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
              .withColumns({"rule": rule, "verdict": verdict}))
    baskets = materialize(labelled.select(url_tokens(url_host("url"), url_path("url")).alias("tokens"), "verdict"))
    names = frequent_tokens(baskets, min_support)
    mined = mined_rules(baskets.withColumn("tokens", named_tokens("tokens", names)), min_support, min_confidence, min_urls)
    # equal token sets get equal verdicts, so each set is judged once
    left = (judged.where("verdict is null").drop("verdict")
            .withColumn("tokens", F.array_sort(named_tokens(url_tokens(F.col("host"), F.col("path")), names)))
            .withColumn("basket", F.xxhash64("tokens")))
    found = mined_verdicts(left.select("basket", "tokens").dropDuplicates(["basket"]), mined, "basket")
    told = left.join(found, F.col("basket") == F.col("_id"), "left").withColumn("verdict", F.coalesce("verdict", F.lit(ALLOW)))
    columns = [id_col, "host", "path", "rule", "verdict"]
    return judged.where("verdict is not null").select(*columns).unionByName(told.select(*columns))
