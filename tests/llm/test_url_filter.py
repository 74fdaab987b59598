"""Test URL filter rules and template trees on synthetic URLs."""

from pyspark.sql.functions import col

from matinee.llm.jobs import URL_RULES
from matinee.llm.url_filter import TreeSettings, classify_urls
from matinee.sources.inputs import create_literal_df
from tests.helpers import physical_plan


def collect_verdicts_by_url(spark, rows, *options):
    pages = create_literal_df(spark, rows, "url string, bad boolean").selectExpr(
        "*", "1 as shape", "2 as verdict"
    )
    result_df = classify_urls(pages, col("bad"), *options)
    assert "Python" not in physical_plan(result_df)
    result_rows = result_df.collect()
    assert len(result_rows) == len(rows) and {row.shape for row in result_rows} == {1}
    return {row.url: row for row in result_rows}


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://A.Example.NET/en/x?q=/de/#top": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?next=http://a.org/fr/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://Éplanet/": ("Éplanet", "/", None, "allow"),
        "ftp://org/fr/a\nb": ("org", "/fr/a\nb", "org/fr/", "allow"),
        "x://example.com/de/"
        + "deep/"
        * 5_000: ("example.com", "/de/" + "deep/" * 5_000, "example.com/de/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts = collect_verdicts_by_url(
        spark,
        [(url, None) for url in expected] * 2,
        URL_RULES,
        TreeSettings(max_depth=1),
    )
    assert {
        url: (row.host, row.path, row.rule, row.verdict)
        for url, row in verdicts.items()
    } == expected
    assert max(len(row.template) for row in verdicts.values()) == len("/*/**")


def test_templates_propagate_labels_to_unlabelled_pages(spark):
    names = ["ann", "bob", "cy", "di", "ed", "flo", "gus", "hal", "ida", "jo"]
    rows = [(f"http://shop.test/users/{name}/links", True) for name in names]
    rows += [(f"http://shop.test/users/{name}/posts", False) for name in names]
    rows += [
        (f"http://shop.test/{tag}/{n}", True)
        for tag in ("tag", "label", "topic")
        for n in range(3)
    ]
    rows += [(f"http://shop.test/news/{n}.html", n == 0) for n in range(60)]
    rows += [(f"http://shop.test/forum/{n}", n % 5 < 2) for n in range(60)]
    rows += [("http://tiny.test/only", True)]
    expected = {
        "http://shop.test/users/zed/links": ("/users/*/links", "block"),
        "http://shop.test/users/zed/posts": ("/users/*/posts", "allow"),
        "http://shop.test/topic/77": ("/{label,...}/*", "block"),
        "http://shop.test/news/99.html": ("/news/*.html", "allow"),
        "http://other.test/topic/77": ("/*/*", "allow"),
        "http://tiny.test/next": ("/*", "allow"),
    }
    verdicts = collect_verdicts_by_url(spark, rows + [(url, None) for url in expected])
    assert {
        url: (verdicts[url].template, verdicts[url].verdict) for url in expected
    } == expected
    assert verdicts["http://shop.test/topic/77"].purity == (9 + 2 * 45 / 150) / (9 + 2)
