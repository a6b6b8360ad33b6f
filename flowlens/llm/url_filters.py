"""URL filter: a fixed rule list, and association rules mined from what it decides.

The fixed rules allow or block a host with its subdomains below a path. The URLs they decide are
labelled examples: FP-growth finds the combinations of host and path words that come with one
verdict often enough (support) and mostly (confidence). Words that stand in exactly the same examples
are one item there, since each of them says as much as all together. The mined rules judge all
other URLs, through an inverted index from words to rules. Where none applies the URL is allowed.

A null URL, or one without ``://``, has an empty host and path and matches no rule. Repeated rows
get equal verdicts, and an empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.storage import map_batches, table, with_fields, written

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Share of the labelled URLs that a mined combination needs. It also bounds how many there are.
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.8
_VERDICT = "verdict="

#: What a mined rule needs, what it says, and how sure it is.
MinedRule = tuple[frozenset[str], str, float]


def parsed(pages: DataFrame) -> DataFrame:
    """``page_id, url, host, path`` with the host's A to Z in lower case."""
    part = lambda k: F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", k)
    return pages.select("page_id", "url", F.translate(part(1), ascii_uppercase, ascii_lowercase).alias("host"),
                        part(2).alias("path"))


def fixed_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        host, slash, path = rule.partition("/")
        fits.append(F.when(F.concat(F.lit("."), "host").endswith("." + host)
                           & F.col("path").startswith(slash + path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_words() -> Column:
    """The distinct words of host and path, marked by where they stand."""
    words = lambda column, mark: F.transform(
        F.filter(F.split(F.lower(column), r"[^\p{L}\p{N}]+"), lambda w: w != ""),
        lambda w: F.concat(F.lit(mark), w))
    return F.array_distinct(F.concat(words("host", "host:"), words("path", "path:")))


def mine_rules(urls: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> tuple[list[MinedRule], dict[str, str]]:
    """Association rules from items to ``verdict``, without those a shorter one implies, and each word's item.

    URLs whose ``verdict`` is null are no examples. Only words frequent enough for a rule have an item; their
    number is at most that of an example's words divided by ``min_support``.
    """
    examples = written(urls.where("verdict IS NOT NULL").select("page_id", "words", "verdict"), "url-examples")
    least = math.ceil(min_support * examples.count())
    # Equal counts and equal sums of two hashes over the examples: the same examples.
    sums = [F.sum(F.pmod(F.xxhash64(F.lit(seed), "page_id", "words"), F.lit(2**31 - 1))) for seed in (1, 2)]
    frequent = examples.select("page_id", "words", F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), *[s.alias(f"sum_{k}") for k, s in enumerate(sums)]).where(F.col("n") >= max(1, least))
    item_of = {word: min(row["together"]) for row in frequent.groupBy("n", "sum_0", "sum_1").agg(
        F.collect_list("word").alias("together")).collect() for word in row["together"]}
    items = frequent.sparkSession.createDataFrame(list(item_of.items()), "word string, item string")
    baskets = examples.withColumn("row", F.monotonically_increasing_id()).select(
        "row", "verdict", F.explode("words").alias("word")).join(F.broadcast(items), "word").groupBy("row", "verdict").agg(
        F.collect_set("item").alias("items")).select(
        F.concat("items", F.array(F.concat(F.lit(_VERDICT), "verdict"))).alias("items"))
    found = (FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
             .where(F.col("consequent")[0].startswith(_VERDICT))
             .select("antecedent", "consequent", "confidence").collect())
    kept: list[MinedRule] = []
    by_verdict: dict[str, dict[frozenset[str], float]] = defaultdict(dict)
    for row in sorted(found, key=lambda r: (len(r["antecedent"]), sorted(r["antecedent"]))):
        words, verdict = frozenset(row["antecedent"]), row["consequent"][0].removeprefix(_VERDICT)
        shorter = by_verdict[verdict]
        if not any(shorter.get(words - {w}, 0) >= row["confidence"] for w in words):
            kept.append((words, verdict, row["confidence"]))
            shorter[words] = row["confidence"]
        else:  # longer combinations are compared with the best shorter one
            shorter[words] = max(shorter.get(words - {w}, 0) for w in words)
    return kept, item_of


def judge_by_words(urls: DataFrame, rules: list[MinedRule], item_of: dict[str, str]) -> DataFrame:
    """Add ``mined_verdict`` and its ``confidence`` (null where no mined rule applies)."""
    index = defaultdict(list)
    for number, (items, _, _) in enumerate(rules):
        for item in items:
            index[item].append(number)
    index = dict(index)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            verdicts, confidences = [], []
            for words in batch.column("words").to_pylist():
                met: dict[int, int] = defaultdict(int)
                for item in {item_of[word] for word in words if word in item_of}:
                    for number in index.get(item, ()):
                        met[number] += 1
                best = max(((rules[n][2], len(rules[n][0]), rules[n][1]) for n, k in met.items()
                            if k == len(rules[n][0])), default=(None, 0, None))
                confidences.append(best[0])
                verdicts.append(best[2])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(verdicts, pa.string()), pa.array(confidences, pa.float64())],
                [*batch.schema.names, "mined_verdict", "confidence"])

    return map_batches(urls, compute, with_fields(urls.schema, mined_verdict="string", confidence="double"))


def filter_urls(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and the ``confidence`` of a mined verdict."""
    rules = RULES if rules is None else rules
    urls = written(parsed(pages).select("page_id", "host", "path", fixed_rule(rules).alias("rule"),
                                        url_words().alias("words")), "urls")
    decided = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decided = F.when(F.col("rule") == rule, verdict).otherwise(decided)
    return judge_by_words(urls, *mine_rules(urls.withColumn("verdict", decided))).select(
        "page_id", "host", "path", "rule",
        F.coalesce(decided, "mined_verdict", F.lit("allow")).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("confidence")).alias("confidence"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return filter_urls(table(spark, tables_dir, "pages"))
