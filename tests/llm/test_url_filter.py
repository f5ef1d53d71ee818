"""Tests for URL rules and path templates. All sites are synthetic."""

import random
import re
from collections import Counter, defaultdict
from os.path import commonprefix

from stallwise.llm import queries
from stallwise.llm.queries import URL_RULES
from stallwise.llm.url_filter import filter_urls, create_rule_table
from tests.comparing import assert_rows, rows_of
from tests.llm.corpora import table

PAGES = "page_id long, url string"
LABELS = "page_id long, good boolean"


def reference_rule_match(page_id, url) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matched_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        page_id,
        host,
        path,
        *max(matched_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_job_applies_longest_matching_rule(spark, supplied_dir):
    pages = queries.read_table(spark, supplied_dir, "pages").select("page_id", "url")
    expected = [reference_rule_match(*page) for page in rows_of(pages)]
    result = queries.url_filter(spark, supplied_dir).drop("template", "purity")
    assert_rows(result.drop("verdict"), [row[:4] for row in expected])
    assert_rows(result.filter("rule IS NOT NULL"), [row for row in expected if row[3]])


def test_edge_case_urls_without_labels(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "x://ORG/",
        "http://example.org",
        "a://xorg/",
    ]
    urls += [
        "http://A.Example.ORG/en/12?x=/es/",
        "http://notexample.org/es/",
        "http://É.com/DE/",
    ]
    urls += [
        "http://a.com#/de/",
        "http://a.com:80/de/",
        "r?to=b://a.com/de/://x",
        "a://org./\n",
    ]
    urls += [
        "http://a.net" + "/deep" * 50_000,
        *["http://b.net" + "/deep" * 50_000] * 6,
    ]
    urls += ["http://trap.net" + "/again" * depth for depth in range(300)]
    rows = [*enumerate(urls), (7, urls[7]), (None, "http://example.org/es/")]
    pages = table(spark, rows, PAGES)
    labels = table(spark, [], LABELS)
    result = filter_urls(pages, create_rule_table(spark, URL_RULES), labels)
    assert_rows(
        result.drop("template", "purity"), [reference_rule_match(*row) for row in rows]
    )


def test_low_purity_templates_are_blocked_including_unlabelled_pages(
    spark, as_if_large
):
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    sections = [
        # (URL pattern, page count, labels of the first pages, expected template, expected verdict)
        ("a.net/en/{}", 90, [True] * 57 + [False] * 3, "/*/{n}", "allow"),
        ("a.net/de/{}", 50, [True] * 28 + [False] * 2, "/*/{n}", "allow"),
        ("a.net/tag/{slug}", 50, [False] * 30, "/tag/{rare}", "block"),
        ("a.net/tag/page-{}", 9, [None], "/tag/page-{n}", "block"),
        ("a.net/tag/{:032x}", 9, [], "/tag/{id}", "allow"),
        ("a.net/new/{}.html", 9, [], "/new/{n}.html", "allow"),
        ("b.net/post/{}", 20, [True] * 20, "/post/{n}", "allow"),
        ("b.net/tag/{slug}", 9, [False], "/tag/{rare}", "allow"),
        ("c.net/{slug}", 60, [False] * 40, "/{rare}", "block"),
        ("c.net?{}", 2, [], "", "block"),
    ]
    pages, labels, expected = [], [], []
    for url_pattern, count, section_labels, template, verdict in sections:
        labels += enumerate(section_labels, len(pages))
        for i in range(count):
            expected.append((len(pages), template, verdict))
            url = url_pattern.format(i, slug=str(i).translate(digits_to_letters))
            pages.append((len(pages), f"https://{url}"))
    rules = create_rule_table(spark, [("allow", "a.net", "/tag/0")])
    result = filter_urls(
        table(spark, pages, PAGES), rules, table(spark, labels, LABELS)
    )
    assert_rows(result.select("page_id", "template", "verdict"), expected)


def test_verdict_and_purity_are_independent_of_path_depth(spark):
    sections = [("tag", False)] * 100 + [("post", True)] * 200
    urls = [
        (f"http://depth{depth}.net{'/a' * (depth - 1)}/{section}/{number}", is_good)
        for depth in (3, 7, 30)
        for number, (section, is_good) in enumerate(sections)
    ]
    pages = table(spark, [(i, url) for i, (url, _) in enumerate(urls)], PAGES)
    labels = table(spark, [(i, is_good) for i, (_, is_good) in enumerate(urls)], LABELS)
    result = filter_urls(pages, create_rule_table(spark, []), labels)
    verdicts = ["allow" if is_good else "block" for _, is_good in urls]
    assert_rows(result.select("page_id", "verdict"), enumerate(verdicts))
    assert result.select("verdict", "purity").distinct().count() == 2


def reference_templates(
    pages: list[tuple], template: str, purity: float
) -> list[tuple]:
    """Recursively compute (id, template, purity) for each (id, remaining segments, label) page."""

    def count_labels(group: list[tuple]) -> tuple[int, int]:
        labels = [label for *_, label in group if label is not None]
        return len(labels), sum(labels)

    def is_similar(left: tuple[int, int], right: tuple[int, int]) -> bool:
        pooled = (left[1] + right[1]) / (left[0] + right[0])
        std_error = (pooled * (1 - pooled) * (1 / left[0] + 1 / right[0])) ** 0.5
        return abs(left[1] / left[0] - right[1] / right[0]) <= 2.58 * std_error

    longest_path = max(
        (path for _, path, _ in pages), key=lambda path: (len(path), "/".join(path))
    )
    exit_depths = {
        page_id: min(len(commonprefix([path, longest_path])) + 1, len(path))
        for page_id, path, _ in pages
    }
    split_depth = min(
        (
            depth
            for depth, n in Counter(exit_depths.values()).items()
            if depth and n >= 5
        ),
        default=10**9,
    )
    terminal_ids = [
        page_id for page_id in exit_depths if exit_depths[page_id] < split_depth
    ]
    rows = [
        (page_id, template + "/{rare}" * bool(exit_depths[page_id]), purity)
        for page_id in terminal_ids
    ]

    remaining = [page for page in pages if exit_depths[page[0]] >= split_depth]
    segment_counts = Counter(path[split_depth - 1] for _, path, _ in remaining)
    branches = defaultdict(list)
    for page_id, path, label in remaining:
        name = (
            path[split_depth - 1]
            if segment_counts[path[split_depth - 1]] >= 5
            else "{rare}"
        )
        branches[name].append((page_id, path[split_depth:], label))
    label_counts = {
        name: count_labels(group)
        for name, group in branches.items()
        if count_labels(group)[0]
    }
    mergeable = [
        name
        for name in label_counts
        if is_similar(label_counts[name], max(label_counts.values()))
    ]
    if len(mergeable) > 1:
        branches["*"] = [page for name in mergeable for page in branches.pop(name)]
    for name, group in branches.items():
        num_labelled, num_good = count_labels(group)
        child = "/".join([template, *longest_path[: split_depth - 1], name])
        rows += reference_templates(
            group, child, (num_good + 10 * purity) / (num_labelled + 10)
        )
    return rows


def test_random_site_templates_match_recursive_reference(spark):
    rng, pages = random.Random(0), []
    names = ["a", "b", "spam", "x/y/z", "q", "r", ""]
    weights = [9, 6, 4, 3, 1, 1, 1]
    for page_id in range(900):
        parts = rng.choices(names, weights, k=3)
        path = "/".join(parts[: rng.randint(1, 3)]).split("/")
        is_good = rng.random() < (0.1 if "spam" in path else 0.9)
        pages.append((page_id, path, is_good if page_id % 3 else None))
    urls = table(
        spark,
        [(pid, "/".join(["http://a.net", *path])) for pid, path, _ in pages],
        PAGES,
    )
    labels = [(pid, label) for pid, _, label in pages if label is not None]
    result = filter_urls(
        urls, create_rule_table(spark, []), table(spark, labels, LABELS)
    )
    expected = reference_templates(
        pages, "", sum(label for _, label in labels) / len(labels)
    )
    assert_rows(result.select("page_id", "template", "purity"), expected)


def test_block_rule_takes_precedence_on_equal_length(spark):
    rules = create_rule_table(spark, [("allow", "a.net", ""), ("block", "net", "/x")])
    pages = table(spark, [(1, "http://a.net/x")], PAGES)
    result = filter_urls(pages, rules, table(spark, [(1, True), (1, False)], LABELS))
    assert_rows(result.select("rule", "verdict", "purity"), [("net/x", "block", 0.0)])


def test_empty_tables(spark):
    pages = table(spark, [], PAGES)
    labels = table(spark, [], LABELS)
    assert_rows(filter_urls(pages, create_rule_table(spark, []), labels), [])
