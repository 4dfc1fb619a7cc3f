"""Allow or block pages by URL rules and, where no rule fits, by the company their host keeps.

Hosts form a graph: an edge for each link from a page of one host to another host, and one either way
between a host and the parent domain it belongs to. Trust starts at hosts with allowed pages and
follows the edges, as good pages link to good pages. Distrust starts at hosts with blocked pages and
runs against them, as pages that link to bad pages are suspect. Both are personalised PageRank, and a
host is blocked if it gathers more distrust than trust.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.lineage import materialized
from tripline.sources.tables import read_table

# (verdict, host, start of the path)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
DAMPING = 0.85
# Scores have settled when this many rounds raise their sum by less than this share.
ROUNDS = 8
SETTLED = 1e-3
# Hosts are far fewer than pages: their rounds run in one task for this many edges, not in as many as the pages need.
# Edges that fit one task meet their scores there, without a shuffle.
EDGES_PER_TASK = 1_000_000
# A host is blocked if distrust exceeds trust by more than this share of all starting weight.
MARGIN = 0.0
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits, else NULL.

    A rule fits its host and all subdomains, for paths that start with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """``source``, ``target``, ``links`` between different hosts, from ``host`` and ``html``."""
    linked = pages.select(F.col("host").alias("source"),
                          F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("link"))
    target, _ = host_and_path(F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link"))
                              .otherwise(F.col("link")))
    links = linked.select("source", target.alias("target")).groupBy("source", "target").count()
    hosts = pages.select("host").distinct()
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    belongs = hosts.select(F.col("host").alias("source"), parent.alias("target"))
    both_ways = belongs.union(belongs.select("target", "source")).withColumn("count", F.lit(1).cast("long"))
    return (links.union(both_ways).where("source <> target and source <> '' and target <> ''")
            .groupBy("source", "target").agg(F.sum("count").alias("links")))


def host_reputation(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``host``, ``trust``, ``distrust`` when both random walks have settled.

    ``seeds`` gives hosts their starting ``trust`` and ``distrust``. Weight that reaches a host without
    edges ends there. Each round is one join and one sum; hosts with very many edges are summed in part
    before they meet. Rounds go on until they reach no new host, change no host's verdict and hardly add
    to any score, so weight crosses chains of links of any length.
    """
    forward = edges.groupBy(F.col("source").alias("end")).agg(F.sum("links").alias("total"))
    backward = edges.groupBy(F.col("target").alias("end")).agg(F.sum("links").alias("total"))
    none = F.lit(0.0)
    with_links = (edges.join(forward, F.col("source") == F.col("end"))
                  .select(F.col("source").alias("start"), F.col("target").alias("next"),
                          (F.col("links") / F.col("total")).alias("trust_share"), none.alias("distrust_share")))
    against_links = (edges.join(backward, F.col("target") == F.col("end"))
                     .select(F.col("target").alias("start"), F.col("source").alias("next"),
                             none.alias("trust_share"), (F.col("links") / F.col("total")).alias("distrust_share")))
    shares = materialized(with_links.union(against_links).groupBy("start", "next").agg(
        F.sum("trust_share").alias("trust_share"), F.sum("distrust_share").alias("distrust_share")))
    tasks = max(1, -(-shares.count() // EDGES_PER_TASK))
    # Every round reads both tables again, so they are kept in as few files.
    shares = materialized(shares.coalesce(tasks))
    restart = materialized(seeds.select("host", (F.col("trust") * (1 - damping)).alias("trust"),
                                        (F.col("distrust") * (1 - damping)).alias("distrust")).coalesce(tasks))
    reputation, before = restart, None
    while True:
        # Scores start at the restart's weight and only rise, so their sum tells how far they still move.
        reputation = materialized(reputation)
        now = reputation.agg(
            F.count_if(F.col("trust") > 0).alias("trusted"), F.count_if(F.col("distrust") > 0).alias("distrusted"),
            F.bit_xor(F.when(_is_blocked(), F.xxhash64("host"))).alias("blocked"),
            F.coalesce(F.sum(F.col("trust") + F.col("distrust")), none).alias("weight")).first()
        if before is not None and now[:3] == before[:3] and now["weight"] - before["weight"] <= SETTLED * now["weight"]:
            return reputation
        before = now
        for _ in range(ROUNDS):
            passed = shares.coalesce(tasks).join(reputation.coalesce(tasks), F.col("start") == F.col("host")).select(
                F.col("next").alias("host"), (F.col("trust") * F.col("trust_share") * damping).alias("trust"),
                (F.col("distrust") * F.col("distrust_share") * damping).alias("distrust"))
            reputation = passed.union(restart).coalesce(tasks).groupBy("host").agg(
                F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))


def _is_blocked() -> Column:
    return F.col("distrust") - F.col("trust") > MARGIN


def judged_pages(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Pages that no rule fits
    get their host's verdict; hosts that no trust or distrust reaches, and pages without a host, are
    allowed. A NULL ``html`` has no links. Repeated rows are judged alike, and an empty table gives no rows.
    """
    host, path = host_and_path("url")
    placed = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    ruled = placed.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    counted = materialized(ruled.where("host <> ''").groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if(F.col("found.verdict") == "allow").alias("allowed"),
        F.count_if(F.col("found.verdict") == "block").alias("blocked")))
    seeds = counted.where("allowed + blocked > 0").select(
        "host", (F.col("allowed") / F.col("pages")).alias("trust"), (F.col("blocked") / F.col("pages")).alias("distrust"))
    blocked = (host_reputation(host_edges(placed), seeds).where(_is_blocked())
               .select(F.col("host").alias("blocked_host")))
    return (ruled.drop("html").join(blocked, F.col("host") == F.col("blocked_host"), "left")
            .select("page_id", "host", "path", "found.rule",
                    F.coalesce("found.verdict", F.when(F.col("blocked_host").isNotNull(), "block").otherwise("allow"))
                    .alias("verdict")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every stored page."""
    return judged_pages(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
