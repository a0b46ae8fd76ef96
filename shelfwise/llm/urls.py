"""URL filter: listed rules first, then templates of each host's paths, learnt from judged URLs.

Sites make most of their addresses from a few templates. The paths of a host form a tree, which is walked from the
root: below each parent, segments that vary become wildcards, and what lies below these is taken together. Then, from
the deepest level up, branches that are judged alike are merged. A template is rejected if too few of its judged URLs
are clean. All steps are DataFrame operations on counts, so a host with very many pages is summed in every task
before its counts meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

#: Host, path and verdict: a rule fits its host and all subdomains where the path starts with the rule's path.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
#: Weight, in judged URLs, and share of clean URLs that a template is taken to have before any is judged.
PRIOR_URLS = 5.0
PRIOR_PURITY = 0.8
LEAST_PURITY = 0.5
#: Standard errors by which two branches may differ and still be merged.
ALIKE = 2.0
#: Segments vary if at least so many below one parent lead to fewer than ``OWN_PATHS`` paths each.
VARIED = 8
OWN_PATHS = 5

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str = "url") -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: str = "url") -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct (length, rule, verdict), or null.

    ``rules`` is a short list that each row is held against, without a join.
    """
    def fits(rule_host: str, rule_path: str) -> Column:
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)

    found = [F.when(fits(rule_host, rule_path), F.struct(
        F.lit(len(rule_host + rule_path)).alias("length"), F.lit(rule_host + rule_path).alias("rule"),
        F.lit(verdict).alias("verdict"))) for rule_host, rule_path, verdict in rules]
    return F.array_max(F.array_compact(F.array(*found)))


def path_template(path: Column) -> Column:
    """The path with a wildcard for each segment that has a digit or over 24 characters; its ending stays."""
    plain = F.regexp_replace(path, r"/+$", "/")
    return F.regexp_replace(plain, r"(?<=/)(?:[^/]*[0-9][^/]*?|[^/]{25,}?)(\.[A-Za-z]{2,5})?(?=/|$)", "*$1")


def _past_shared_segments(forms: DataFrame) -> DataFrame:
    """Move the segments that the rests of all forms of one host and template begin with into the template."""
    # What the first and the last rest in sorted order share, all between them share too.
    parting = F.array_position(F.zip_with("first", "last", lambda a, b: a.eqNullSafe(b)), F.lit(False))
    shared = forms.groupBy("host", "template").agg(F.min("rest").alias("first"), F.max("rest").alias("last")).select(
        "host", "template", F.when(parting > 0, parting - 1).otherwise(F.size("first")).cast("int").alias("shared"))
    return forms.join(shared, ["host", "template"]).select(*[
        {"template": F.concat_ws("/", "template", F.slice("rest", F.lit(1), F.col("shared"))).alias("template"),
         "rest": F.slice("rest", F.col("shared") + 1, F.size("rest")).alias("rest")}.get(name, F.col(name))
        for name in forms.columns])


def learnt_templates(forms: DataFrame) -> DataFrame:
    """Add the column template to ``forms``: host, form (a result of `path_template`), paths (their number) and others.

    The tree of each host is walked level by level. Segments that vary below their parent become wildcards, which
    keep their ending; the next level counts everything below these together. A walk ends where too few forms are
    left for any segment to vary. Segments that all forms below a parent share are passed in one step, so the steps grow
    with the levels at which paths part, not with the length of paths.
    """
    cut = F.split("form", "/")
    walked = stored(forms.withColumns({"template": F.lit(""), "rest": F.slice(cut, 2, F.size(cut))}), "url_tree")
    done, open_ = walked.where("size(rest) = 0"), walked.where("size(rest) > 0")
    while not open_.isEmpty():
        passed = _past_shared_segments(open_)
        ended = passed.where("size(rest) = 0")
        open_ = passed.where("size(rest) > 0").withColumn("segment", F.get("rest", F.lit(0)))
        children = open_.groupBy("host", "template", "segment").agg(
            F.sum("paths").alias("below"), F.count(F.lit(1)).alias("forms"))
        rare = (F.col("below") < OWN_PATHS) & (F.col("segment") != "") & ~F.col("segment").startswith("*")
        parents = children.groupBy("host", "template").agg(
            F.sum("forms").alias("all_forms"), F.count(F.when(rare, True)).alias("rare"))
        nodes = children.join(parents, ["host", "template"]).select(
            "host", "template", "segment", (F.col("all_forms") < VARIED).alias("last"),
            F.when(rare & (parents["rare"] >= VARIED),
                   F.concat(F.lit("*"), F.regexp_extract("segment", r"\.[A-Za-z]{2,5}$", 0)))
            .otherwise(F.col("segment")).alias("name"))
        walked = stored(open_.join(nodes, ["host", "template", "segment"]).select(
            *forms.columns,
            F.concat_ws("/", "template", F.when(F.col("last"), F.col("rest")).otherwise(F.array("name"))).alias("template"),
            F.when(F.col("last"), F.slice("rest", 1, 0)).otherwise(F.slice("rest", 2, F.size("rest"))).alias("rest"))
            .unionByName(ended), "url_tree")
        done, open_ = done.unionByName(walked.where("size(rest) = 0")), walked.where("size(rest) > 0")
    return done.drop("rest")


def _merged_branches(nodes: DataFrame, level: int) -> DataFrame:
    """Give branches that differ at ``level`` only, and are judged alike, one key."""
    pool = F.when(F.size("key") >= level, F.transform("key", lambda x, i: F.when(i == level - 1, "/").otherwise(x)))
    one, all_ = Window.partitionBy("host", "key"), Window.partitionBy("host", "pool")
    own = F.col("own_good") + F.col("own_bad")
    nodes = nodes.withColumns({
        "pool": F.coalesce(pool, "key"), "own_good": F.sum("good").over(one), "own_bad": F.sum("bad").over(one)}).withColumns({
        "own": own, "share": F.when(own > 0, F.col("own_good") / own)})
    known = F.when(F.col("own") > 0, F.col("key"))
    nodes = nodes.withColumns({
        "mean": F.try_divide(F.sum("good").over(all_), F.sum(F.col("good") + F.col("bad")).over(all_)),
        "agree": (F.min(known).over(all_) != F.max(known).over(all_))
        & (F.max("share").over(all_) - F.min("share").over(all_) <= 1 - LEAST_PURITY)})
    error = F.sqrt(F.col("mean") * (1 - F.col("mean")) / F.col("own"))
    target = F.when(F.col("own") > 0, F.when(F.abs(F.col("share") - F.col("mean")) <= ALIKE * error, F.col("pool"))
                    .otherwise(F.col("key")))
    nodes = nodes.withColumn("target", target)
    best = F.max(F.when(F.col("own") > 0, F.struct("own", "target"))).over(all_)
    key = F.coalesce("target", F.when(F.col("agree"), best["target"]), "key")
    return nodes.select("host", "template", "good", "bad", key.alias("key"))


def rejected_templates(judged: DataFrame) -> DataFrame:
    """Templates to reject, from ``judged`` (host, template, good, bad): host, template and purity.

    ``good`` and ``bad`` count judged URLs. At every level, the deepest first, templates of one host that differ in
    that segment only are branches of each other. Those whose share of clean URLs lies within two standard errors of
    that of all branches are merged and judged together. A branch without judged URLs goes with the one that has
    most, if two or more were judged, and alike.
    """
    def purity(good: Column | float, bad: Column) -> Column:
        return (good + F.lit(PRIOR_URLS * PRIOR_PURITY)) / (good + bad + F.lit(PRIOR_URLS))

    nodes = judged.groupBy("host", "template").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    hosts = nodes.groupBy("host").agg(F.sum("bad").alias("bad")).where(purity(F.lit(0), F.col("bad")) < LEAST_PURITY)
    cut = F.split("template", "/")
    nodes = stored(nodes.join(hosts.select("host"), "host", "left_semi").withColumn(
        "key", F.slice(cut, 2, F.size(cut))), "url_branches")
    levels = nodes.select("host", F.size("key").alias("depth"), F.posexplode("key").alias("level", "segment")).groupBy(
        "host", "depth", "level").agg(F.min("segment").alias("a"), F.max("segment").alias("b")).where("a != b").select(
        "level").distinct().collect()  # at most the segments of the longest path
    for level in sorted((r["level"] + 1 for r in levels), reverse=True):
        nodes = stored(_merged_branches(nodes, level), "url_branches")
    one = Window.partitionBy("host", "key")
    return nodes.select("host", "template", purity(F.sum("good").over(one), F.sum("bad").over(one)).alias("purity")).where(
        F.col("purity") < LEAST_PURITY)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
               judged: DataFrame | None = None) -> DataFrame:
    """Add to ``pages`` (with column url): host, path, rule, template, purity and verdict (allow or block).

    The longest rule that fits decides. Where none does, the URL is blocked if its template is rejected. The
    templates learn from the URLs that rules decide and from ``judged`` (url, clean), if given. A null URL, or
    one without ``://``, has an empty host and path and is allowed, as is every template without judged URLs.
    purity is null for templates that are not rejected. Repeated rows are judged one by one; columns of the same
    names are replaced.
    """
    added = ["host", "path", "rule", "template", "purity", "verdict", "listed"]
    split = pages.drop(*added).withColumns({"host": url_host(), "path": url_path()}).withColumn(
        "listed", longest_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "template", path_template(F.col("path")))
    clean = split.select("host", "path", (F.col("listed.verdict") == "allow").alias("clean"))
    if judged is not None:
        clean = clean.unionByName(judged.where("clean is not null").select(
            url_host().alias("host"), url_path().alias("path"), F.col("clean").cast("boolean")))
    paths = clean.groupBy("host", "path").agg(
        F.count(F.when(F.col("clean"), True)).alias("good"), F.count(F.when(~F.col("clean"), True)).alias("bad"))
    forms = learnt_templates(paths.groupBy("host", path_template(F.col("path")).alias("form")).agg(
        F.count(F.lit(1)).alias("paths"), F.sum("good").alias("good"), F.sum("bad").alias("bad")))
    learnt = forms.join(rejected_templates(forms), ["host", "template"], "left").select(
        "host", F.col("form").alias("template"), F.struct("template", "purity").alias("purity"))
    found = split.join(learnt, ["host", "template"], "left")
    verdict = F.coalesce("listed.verdict", F.when(F.col("purity.purity").isNotNull(), "block").otherwise("allow"))
    return found.select(*pages.drop(*added).columns, "host", "path", F.col("listed.rule").alias("rule"),
                        "purity.template", "purity.purity", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the address of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "template")
