"""Filter URLs with rules and a learned tree of path templates, using only built-in functions.

Low-quality pages on a site tend to share a path, such as ``/tag/{n}``. Each host's paths form a
tree, which is expanded from the root to any depth while its branches have enough pages:

* a node's *trunk* follows its deepest path to the first *fork*, a segment at which enough pages
  diverge or end. It takes one iteration at any length, and pages that diverge earlier stop there;
* numbers and ids in a segment become ``{n}`` and ``{id}``, and infrequent segments ``{rare}``;
* branches whose labels don't differ significantly from their largest sibling's merge into ``*``,
  along with their subtrees;
* each node's *purity* (share of good pages) is smoothed towards its parent's, so that a few labels
  cannot block a template and an unlabelled template inherits its verdict.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.llm.tables import Store, stored, temporary_tables
from stallwise.operators.relational import union_all

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ID_PATTERN = r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}"
_COUNT_COLUMNS = ("pages", "labelled", "good")
_NODE_KEYS = ["host", "template"]


class TreeSettings(NamedTuple):
    """Settings for building and scoring path templates."""

    # A template is blocked if its smoothed share of good pages is below this threshold.
    min_purity: float = 0.5
    # Weight of the parent's purity, as a pseudo-count of labelled pages.
    smoothing: float = 10.0
    # Minimum pages for a fork. A segment with fewer pages under one parent is rare.
    min_pages: int = 5
    # Branches merge if their purities are at most this many standard errors apart.
    max_z: float = 2.58


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for :func:`filter_urls` from a short ``(verdict, host, path)`` list."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.tvf.inline(
        rows.cast("array<struct<verdict string, host string, path string>>")
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    labels: DataFrame,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Assign each row of ``pages`` a ``verdict`` of ``allow`` or ``block`` based on its ``url``.

    A rule matches its host and all subdomains by path prefix. The longest matching rule wins, and
    ties go to ``block``. If no rule matches, the page's template decides. Templates are learned
    from all pages and from ``labels`` (``page_id`` and boolean ``good``). The result also includes
    ``page_id``, ``host``, ``path``, ``rule``, ``template`` and ``purity``.

    A URL that is null or lacks ``://`` has an empty host and path; URL length is unlimited. Null
    labels are ignored, conflicting labels count as bad, and without labels all templates pass.
    Duplicate rows and null ids are treated like any other row, other columns are ignored, and
    empty input returns no rows.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    urls = pages.select(
        "page_id",
        F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias("host"),
        path.alias("path"),
    ).withColumn("shape", _path_pattern(F.col("path")))

    with temporary_tables(pages.sparkSession) as store:
        page_labels = store(labels.groupBy("page_id").agg(F.min("good").alias("good")))
        pattern_counts = store(
            urls.join(page_labels, "page_id", "left")
            .groupBy("host", "shape")
            .agg(
                F.count("*").alias("pages"),
                F.count("good").alias("labelled"),
                F.count_if("good").alias("good"),
            )
        )
        templates = stored(_build_template_trees(pattern_counts, settings, store))
        host_rules = stored(
            _rules_per_host(pattern_counts.select("host").distinct(), rules)
        )

    matched_rule = F.get(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["path"])), 0
    )
    learned_verdict = F.when(F.col("purity") < settings.min_purity, "block").otherwise(
        "allow"
    )
    return (
        urls.join(templates, ["host", "shape"])
        .join(host_rules, "host", "left")
        .select(
            "page_id",
            "host",
            "path",
            matched_rule["name"].alias("rule"),
            F.coalesce(matched_rule["verdict"], learned_verdict).alias("verdict"),
            "template",
            "purity",
        )
    )


def _path_pattern(path: Column) -> Column:
    """Replace ids and numbers in a path with placeholders, and escape literal asterisks."""
    for pattern, replacement in (
        (_ID_PATTERN, "{id}"),
        ("[0-9]+", "{n}"),
        (r"\*", "%2A"),
    ):
        path = F.regexp_replace(path, pattern, replacement)
    return path


def _rules_per_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each host and its parent domains, sorted by precedence."""
    name = F.concat("host", "path")
    rule = F.struct(
        (-F.length(name)).alias("shortness"),
        (F.col("verdict") != "block").alias("allows"),
        name.alias("name"),
        "path",
        "verdict",
    )
    rules = rules.dropna(subset=["verdict", "host", "path"])
    max_domain_depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    domains = [
        F.substring_index("host", ".", -depth)
        for depth in range(1, max_domain_depth + 1)
    ]
    return (
        hosts.withColumn("domain", F.explode(F.array_distinct(F.array(*domains))))
        .join(rules.select(F.col("host").alias("domain"), rule.alias("rule")), "domain")
        .groupBy("host")
        .agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    )


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _smoothed_purity(counts: Column, prior: Column, settings: TreeSettings) -> Column:
    weight = settings.smoothing
    return F.coalesce(
        F.try_divide(counts.good + prior * weight, counts.labelled + weight), prior
    )


def _build_template_trees(
    pattern_counts: DataFrame, settings: TreeSettings, store: Store
) -> DataFrame:
    """Build each host's tree and assign every path pattern a ``template`` and ``purity``."""
    corpus_purity = pattern_counts.agg(
        F.try_divide(F.sum("good"), F.sum("labelled"))
    ).first()[0]
    prior = F.lit(1.0 if corpus_purity is None else corpus_purity)
    purity = _smoothed_purity(F.struct("labelled", "good"), prior, settings)
    roots = _sum_counts(pattern_counts, "host").select("host", purity.alias("purity"))
    initial_columns = {"template": F.lit(""), "rest": F.col("shape")}
    pending = pattern_counts.join(store(roots), "host").withColumns(initial_columns)
    resolved = []

    while True:
        resolved.append(pending.filter("rest = ''"))
        pending = pending.filter("rest != ''")
        if pending.isEmpty():
            return union_all(
                df.select("host", "shape", "template", "purity") for df in resolved
            )
        pending = store(_advance_to_next_branch(pending, settings, store))
        resolved.append(pending.filter("segment is null"))
        pending = pending.filter("segment is not null")
        branches = store(_build_branches(pending, settings, store))
        child_columns = F.col("child").alias("template"), F.col("own").alias("purity")
        pending = store(
            pending.join(branches, [*_NODE_KEYS, "segment"]).select(
                *pattern_counts.columns, "rest", *child_columns
            )
        )


def _advance_to_next_branch(
    pending: DataFrame, settings: TreeSettings, store: Store
) -> DataFrame:
    """Advance each pattern along its node's trunk and pop the fork's ``segment`` from ``rest``.

    A pattern that diverges before the fork, or whose node has no fork, ends in ``{rare}`` instead.
    """
    segments = F.split("rest", "/")
    depth = F.size(segments) - 1
    trunks = pending.groupBy(_NODE_KEYS).agg(
        F.max(F.struct(depth, "rest"))["rest"].alias("trunk")
    )
    # Truncate first so that short paths avoid splitting a very long trunk in full.
    trunk = F.split(F.left("trunk", F.length("rest") + 1), "/")
    matches = F.array_append(
        F.zip_with(segments, trunk, lambda a, b: a.eqNullSafe(b)), False
    )
    divergence_index = F.least(F.array_position(matches, False) - 1, depth).cast("int")
    with_divergence = (
        pending.join(store(trunks), _NODE_KEYS)
        .withColumn("leaves_at", divergence_index)
        .drop("trunk")
    )

    forks = store(
        _sum_counts(with_divergence, *_NODE_KEYS, "leaves_at")
        .filter(F.col("pages") >= settings.min_pages)
        .groupBy(_NODE_KEYS)
        .agg(F.min("leaves_at").alias("fork"))
    )
    reaches_fork = F.col("leaves_at") >= F.col("fork")
    trunk_prefix, consumed_prefix = (
        F.expr(f"substring_index(rest, '/', fork + {offset})") for offset in (0, 1)
    )
    updated_columns = {
        "template": F.concat(
            "template", F.when(reaches_fork, trunk_prefix).otherwise("/{rare}")
        ),
        "segment": F.when(reaches_fork, F.get(segments, F.col("fork"))),
        "rest": F.substr("rest", F.length(consumed_prefix) + 1),
    }
    return with_divergence.join(forks, _NODE_KEYS, "left").withColumns(updated_columns)


def _build_branches(
    pending: DataFrame, settings: TreeSettings, store: Store
) -> DataFrame:
    """Map each segment under a node to its ``child`` template and that child's purity (``own``)."""
    branch = F.when(F.col("pages") < settings.min_pages, "{rare}").otherwise(
        F.col("segment")
    )
    segments = store(
        _sum_counts(pending, *_NODE_KEYS, "purity", "segment").withColumn(
            "branch", branch
        )
    )

    counts = F.struct("labelled", "good")
    is_rare = F.col("branch") == "{rare}"
    sibling_counts = store(
        _sum_counts(segments, *_NODE_KEYS, "branch")
        .groupBy(_NODE_KEYS)
        .agg(
            F.max(counts).alias("largest"), F.max(F.when(is_rare, counts)).alias("rare")
        )
    )
    compared = (
        segments.join(sibling_counts, _NODE_KEYS)
        .withColumn("counts", F.when(is_rare, F.col("rare")).otherwise(counts))
        .withColumn(
            "merges",
            _proportions_match(F.col("counts"), F.col("largest"), settings.max_z),
        )
    )
    pooled = F.struct(F.sum("labelled").alias("labelled"), F.sum("good").alias("good"))
    wildcard_counts = store(
        compared.filter("merges")
        .groupBy(*_NODE_KEYS, "merges")
        .agg(F.when(F.min("branch") != F.max("branch"), pooled).alias("star"))
    )
    child_segment = F.when(F.isnull("star"), F.col("branch")).otherwise("*")
    return compared.join(wildcard_counts, [*_NODE_KEYS, "merges"], "left").select(
        *_NODE_KEYS,
        "segment",
        F.concat("template", F.lit("/"), child_segment).alias("child"),
        _smoothed_purity(F.coalesce("star", "counts"), F.col("purity"), settings).alias(
            "own"
        ),
    )


def _proportions_match(left: Column, right: Column, max_z: float) -> Column:
    """Compare label counts with a pooled two-proportion z-test. Null if ``left`` has no labels."""
    pooled = (left.good + right.good) / (left.labelled + right.labelled)
    variance = pooled * (1 - pooled) * (1 / left.labelled + 1 / right.labelled)
    difference = left.good / left.labelled - right.good / right.labelled
    return F.when(left.labelled > 0, difference**2 <= variance * max_z**2)
