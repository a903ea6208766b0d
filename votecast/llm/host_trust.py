"""Allow or block web pages by rules, and other hosts by what they link to and who links to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from votecast.llm.texts import stored
from votecast.session import read_table

#: Host with its subdomains, beginning of the path, and verdict.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
DAMPING = 0.85
#: Scores are final once a round moves less than this part of what the seeds hold.
TOLERANCE = 1e-6
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"(?i)<a\s[^>]*?href\s*=\s*[\"']?(?:https?:)?//([^/?#\"'\s>]+)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or a URL without ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fitting = [
        F.when(
            ((host == name) | host.endswith(f".{name}")) & path.startswith(prefix),
            F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for name, prefix, verdict in sorted(rules, key=lambda rule: -len(rule[0] + rule[1]))
    ]
    return F.coalesce(*fitting)


def host_links(pages: DataFrame) -> DataFrame:
    """Links between hosts, ``source, target, weight``: from pages' absolute links, and from each host to its parent domain.

    The weights of a host's links sum to 1.
    """
    linked = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), 1))).alias("target"))
    linked = linked.select(F.col("host").alias("source"), F.translate("target", UPPER, LOWER).alias("target"))
    hosts = pages.select("host").distinct()
    labels = F.split("host", r"\.")
    above = hosts.select(
        F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("source")
    ).distinct()
    parents = above.where(F.instr("source", ".") > 0).select("source", F.expr("substring(source, instr(source, '.') + 1)").alias("target"))
    links = linked.unionByName(parents.select("source", "target")).where("source != target and source != '' and target != ''")
    counted = links.groupBy("source", "target").agg(F.count("*").alias("n"))
    totals = counted.groupBy("source").agg(F.sum("n").alias("total"))
    return counted.join(totals, "source").select("source", "target", (F.col("n") / F.col("total")).alias("weight"))


def propagate(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank of trust along links and of distrust against them.

    ``seeds`` has ``host, trust, distrust``. Trust passes from a host to those that it links to; distrust
    passes from a host to those that link to it. Returns ``host, trust, distrust`` of all hosts reached.
    Rounds go on until the scores settle, which damping makes sure of; every fourth is stored and compared.
    """
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), F.lit("distrust").alias("kind"), "weight")
    inward = back.groupBy("source").agg(F.sum("weight").alias("total"))
    back = back.join(inward, "source").withColumn("weight", F.col("weight") / F.col("total")).drop("total")
    edges = stored(links.withColumn("kind", F.lit("trust")).unionByName(back), "links")
    start = seeds.select("host", F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("score")) for k in ("trust", "distrust")])))
    start = stored(start.where("score > 0"), "seeds")
    total = start.agg(F.sum("score")).first()[0] or 0.0

    def advance(ranks: DataFrame) -> DataFrame:
        moved = ranks.withColumnRenamed("host", "source").join(edges, ["source", "kind"]).select(
            F.col("target").alias("host"), "kind", (F.col("score") * F.col("weight") * damping).alias("score"), F.lit(0.0).alias("before")
        )
        again = start.select("host", "kind", (F.col("score") * (1 - damping)).alias("score"), F.lit(0.0).alias("before"))
        before = ranks.select("host", "kind", F.lit(0.0).alias("score"), F.col("score").alias("before"))
        return moved.unionByName(again).unionByName(before).groupBy("host", "kind").agg(F.sum("score").alias("score"), F.sum("before").alias("before"))

    ranks, change = start, total
    while change > tolerance * total:
        for _ in range(4):
            ranks = advance(ranks)
        ranks = stored(ranks, "ranks")
        change = ranks.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0]
    return ranks.groupBy("host").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")]
    )


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """A verdict for every page: its longest fitting rule's, or else its host's.

    A host's share of pages that rules allow seeds its trust, the share that they block its distrust.
    Both spread over links between hosts. A host whose distrust exceeds its trust is blocked; one that
    neither reaches is allowed.

    Returns ``page_id, host, path, rule, verdict, trust, distrust``. Null and odd URLs have an empty host
    and are allowed. Rows that repeat get a verdict each, and other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path"), F.col("html").cast("string"))
    placed = placed.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    share = {"trust": "allow", "distrust": "block"}
    seeds = placed.where("host != ''").groupBy("host").agg(
        *[F.avg(F.coalesce((F.col("found.verdict") == v).cast("double"), F.lit(0.0))).alias(k) for k, v in share.items()]
    )
    scores = propagate(host_links(placed), seeds)
    judged = placed.drop("html").join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    by_host = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", by_host).alias("verdict"), "trust", "distrust",
    )


def verdicts_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages may be used, by URL rules and the company that their hosts keep."""
    return judge_pages(read_table(spark, tables_dir, "pages"))
