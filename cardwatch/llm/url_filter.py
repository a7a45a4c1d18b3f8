"""Allow or block urls: by host and path rules, else by what rules say of similar paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.scratch import Scratch

#: Verdict by rule; a rule is a host and the start of a path.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
MOST_BRANCHES = 32
SECTION_URLS = 4
SMOOTHING = 4.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty if the url is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits; a rule fits its host and all subdomains."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, rule).otherwise(found)
    return found


def path_templates(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Turn the segments of each host's paths into templates, level by level.

    ``nodes`` has ``host``, ``segments`` and the numbers of ``urls`` and of those ``allowed`` and
    ``blocked``. A place under which more than ``MOST_BRANCHES`` different segments follow, with
    fewer than ``SECTION_URLS`` urls each, is variable: they become one ``*``. A template is
    taken further for as long as its urls, on any host, have both labels, however deep that is.
    """
    nodes, level = scratch.keep(nodes.withColumn("template", F.lit(""))), 0
    while True:
        nodes = nodes.withColumn("segment", F.get("segments", F.lit(level)))
        places = nodes.groupBy("host", "template").agg(
            F.approx_count_distinct("segment", 0.02).alias("branches"),
            *(F.sum(name).alias(name) for name in ("urls", "allowed", "blocked")),
        )
        places = scratch.keep(places)
        mixed = places.groupBy("template").agg(*(F.sum(name).alias(name) for name in ("branches", "allowed", "blocked")))
        mixed = mixed.where("branches > 0 and allowed > 0 and blocked > 0").select("template")
        if mixed.isEmpty():
            return nodes.drop("segment")
        variable = (F.col("branches") > MOST_BRANCHES) & (F.col("branches") * SECTION_URLS > F.col("urls"))
        parted = places.join(mixed, "template").select("host", "template", variable.alias("variable"))
        name = F.when(F.col("variable"), F.lit("*")).otherwise(F.col("segment"))
        # null where the place isn't taken further or the path ends
        step = F.when(F.col("variable").isNotNull(), F.concat(F.lit("/"), name))
        step = F.when(F.col("segment").isNotNull(), step)
        nodes = nodes.join(parted, ["host", "template"], "left").withColumn("template", F.concat("template", F.coalesce(step, F.lit(""))))
        # each level reads the one before twice, so it is stored
        nodes, level = scratch.keep(nodes.drop("variable", "segment")), level + 1


def template_verdicts(nodes: DataFrame) -> DataFrame:
    """Judge each template by the purity of its labelled urls.

    The blocked share of a template is smoothed towards that of the same template on all
    hosts, and that towards the share of all urls. Branches of a host whose shares don't
    differ by more than chance are merged and judged by their common share.
    """
    counts = {name: F.sum(name) for name in ("allowed", "blocked")}

    def share(prefix: str, prior: Column) -> Column:
        blocked, allowed = F.col(f"{prefix}blocked"), F.col(f"{prefix}allowed")
        return (blocked + SMOOTHING * prior) / (blocked + allowed + SMOOTHING)

    templates = nodes.groupBy("host", "template").agg(*(total.alias(name) for name, total in counts.items()))
    alike = templates.groupBy("template").agg(*(total.alias(f"all_{name}") for name, total in counts.items()))
    overall = alike.agg(F.sum("all_blocked").alias("b"), F.sum("all_allowed").alias("a")).select(
        ((F.col("b") + 1) / (F.col("b") + F.col("a") + 2)).alias("overall")
    )
    alike = alike.join(F.broadcast(overall)).withColumn("common", share("all_", F.col("overall"))).select("template", "common")
    judged = templates.join(alike, "template").withColumn("own", share("", F.col("common")))
    # branches whose shares round to one step of their own uncertainty are one branch
    labelled = F.col("allowed") + F.col("blocked")
    error = F.sqrt(F.col("own") * (1 - F.col("own")) / (labelled + SMOOTHING)) + 0.05
    merged = Window.partitionBy("host", F.round(F.col("own") / 0.25), F.round(F.log2(error)))
    pooled = (F.sum("blocked").over(merged) + SMOOTHING * F.avg("common").over(merged)) / (
        F.sum(labelled).over(merged) + SMOOTHING
    )
    return judged.select("host", "template", pooled.alias("blocked_share"))


def judge_urls(
    pages: DataFrame, rules: dict[str, str] = RULES, least_purity: float = 0.5, id_column: str = "page_id"
) -> DataFrame:
    """Give each row of ``pages`` (an id and ``url``) its host, path, rule and verdict.

    The longest rule that fits decides. Other urls are judged by their path template:
    urls that rules decide are its labels, and a smoothed blocked share of
    ``least_purity`` or more blocks. ``blocked_share`` is null where a rule decides.
    Null urls and those without ``://`` have an empty host and path.
    """
    host, path = url_parts(F.col("url"))
    split = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    split = split.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    table = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    split = split.withColumn("ruled", table[F.col("rule")])
    # a segment with a digit is variable wherever it stands
    named = F.filter(F.split("path", "/"), lambda x: x != "")
    segments = F.transform(named, lambda x: F.when(x.rlike("[0-9]"), "*").otherwise(x))
    split = split.withColumn("segments", segments)
    nodes = split.groupBy("host", "segments").agg(
        F.count("*").alias("urls"),
        F.count_if(F.col("ruled") == "allow").alias("allowed"),
        F.count_if(F.col("ruled") == "block").alias("blocked"),
    )
    scratch = Scratch(pages.sparkSession, "url-filter")
    nodes = path_templates(nodes, scratch)
    judged = nodes.join(scratch.keep(template_verdicts(nodes)), ["host", "template"]).select("host", "segments", "blocked_share")
    by_method = F.when(F.col("blocked_share") >= least_purity, "block").otherwise("allow")
    return split.join(judged, ["host", "segments"]).select(
        id_column,
        "host",
        "path",
        "rule",
        F.coalesce("ruled", by_method).alias("verdict"),
        F.when(F.col("ruled").isNull(), F.col("blocked_share")).alias("blocked_share"),
    )


def run_judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
