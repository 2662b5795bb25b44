"""URL filter from curated rules and a tree of path templates learned from them.

Curated rules allow or block a host and a start of the path. They settle only the URLs that
they fit. For the others, the URLs that the rules settled serve as labelled examples. The paths
of each host form a tree of segments. From the root down, segments that vary like article
numbers become wildcards, which joins the branches below them. A branch that differs from what
was known before it by no more than chance is merged with it; any other is judged by its own
share of blocked examples, smoothed. A template is blocked if that share is high in the end.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import ascii_lower, scratch_table, table


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains if the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# Segments below one branch are variable if there are more than this many, and more than this
# share of the URLs that pass there.
MANY_FORMS = 10
VARIABLE_SHARE = 0.2
# Examples that earlier knowledge counts for in a branch's share.
SMOOTHING = 20.0
BLOCK_FROM = 0.5
# Two branches are alike if their shares of blocked examples differ by fewer standard errors.
ALIKE_ERRORS = 2.0
# Levels of the tree; what a longer path has beyond them is its last segment.
DEPTH = 8


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, lower-cased; else empty."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest fitting rule as (rule, verdict), NULL where none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def with_template(urls: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Append ``template``, the segments of ``path`` with ``*`` for variable ones."""
    spark = urls.sparkSession
    rows = urls.withColumns({
        "segments": F.when(F.col("path") == "", F.array().cast("array<string>")).otherwise(
            F.split(F.regexp_replace("path", "^/", ""), "/", depth)),
        "template": F.array().cast("array<string>")})
    deepest = rows.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(deepest):
        segment, goes_on = F.get("segments", F.lit(level)), F.size("segments") > level
        forms = rows.where(goes_on).groupBy("host", "template", segment.alias("segment")).agg(F.count(F.lit(1)).alias("n"))
        variable = forms.groupBy("host", "template").agg(F.count(F.lit(1)).alias("forms"), F.sum("n").alias("n")).where(
            (F.col("forms") > MANY_FORMS) & (F.col("forms") > VARIABLE_SHARE * F.col("n")))
        # Written, so that Spark knows how small the table is.
        path = scratch_table(spark, "variable-segments")
        variable.select("host", "template", F.lit("*").alias("wildcard")).write.parquet(path)
        rows = rows.join(spark.read.parquet(path), ["host", "template"], "left").withColumn("template", F.when(
            goes_on, F.concat("template", F.array(F.coalesce("wildcard", segment)))).otherwise(F.col("template"))).drop("wildcard")
    return rows.drop("segments")


def _nodes(host: Column) -> Column:
    """The branches that lead to a template: (host, start), from the root down."""
    return F.transform(F.sequence(F.lit(0), F.size("template")),
                       lambda k: F.struct(host.alias("host"), F.slice("template", F.lit(1), k).alias("start")))


def judged_templates(rows: DataFrame) -> DataFrame:
    """host, template and the smoothed share of blocked examples, ``purity``.

    ``rows`` holds host, template and verdict (NULL if no rule fits). What is known of a
    template over all hosts comes first, then what is known of its own host.
    """
    leaves = rows.groupBy("host", "template").agg(
        F.count("verdict").alias("n"), F.count(F.when(F.col("verdict") == "block", 1)).alias("blocked"))
    everywhere = F.lit(None).cast("string")
    steps = leaves.select("*", F.posexplode(F.concat(_nodes(everywhere), _nodes(F.col("host")))).alias("step", "node"))
    counts = steps.where("n > 0").groupBy("node").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
    found = steps.select("host", "template", "step", "node").join(
        counts.withColumnRenamed("node", "known"), F.col("node").eqNullSafe(F.col("known")))
    # At most two entries for each level.
    chains = found.groupBy("host", "template").agg(F.array_sort(F.collect_list(F.struct("step", "n", "blocked"))).alias("chain"))

    def refine(known: Column, node: Column) -> Column:
        share = node["blocked"] / node["n"]
        error = F.sqrt(known * (1 - known) / node["n"])
        smoothed = (node["blocked"] + SMOOTHING * known) / (node["n"] + SMOOTHING)
        return F.when(F.abs(share - known) <= ALIKE_ERRORS * error, known).otherwise(smoothed)

    root = F.element_at("chain", 1)
    return chains.select("host", "template", F.aggregate("chain", root["blocked"] / root["n"], refine).alias("purity"))


def judged_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict of every URL.

    A NULL URL or one without ``://`` has an empty host and path and is judged like any
    other. Repeated rows stay, other columns are left out. Without any URL that a rule fits,
    all are allowed.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = with_template(urls.withColumn("found", rule_for(F.col("host"), F.col("path"), rules)))
    # Written, so that Spark can broadcast it if it is small, or else split a template that many URLs share.
    path = scratch_table(pages.sparkSession, "templates")
    judged_templates(urls.select("host", "template", F.col("found.verdict").alias("verdict"))).write.parquet(path)
    purity = pages.sparkSession.read.parquet(path)
    learned = F.when(F.col("purity") >= BLOCK_FROM, "block").otherwise("allow")
    return urls.join(purity, ["host", "template"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", learned).alias("verdict"), "purity")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every row of ``pages``."""
    return judged_urls(table(spark, tables_dir, "pages"))
