"""Tests for URL filter rules and URL templates learned from synthetic sites."""

import random
import uuid

from pyspark.sql.functions import col

from lakemirror.frames import create_local_df
from lakemirror.llm import plans
from lakemirror.llm.url_filter import is_readable_html, classify_urls
from tests.builders import evaluate_expression
from tests.llm.corpus import generate_words, load_sample_rows


def _evaluate_urls(spark, pages, rules=()):
    pages_df = create_local_df(spark, pages, "url string, is_good boolean")
    return {
        row.url: row for row in classify_urls(pages_df, rules, keep=["url"]).collect()
    }


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/"),
        "http://a.com?to=http://b.net/es/": ("a.com", "", None),
        "http://a.net:80/es/": ("a.net:80", "/es/", None),
        "x://É.net/fr/a\nb": ("É.net", "/fr/a\nb", "net/fr/"),
        "http://a.org" + "/deep" * 5000: ("a.org", "/deep" * 5000, None),
        "example.com/en/": ("", "", None),
        None: ("", "", None),
    }
    rows_by_url = _evaluate_urls(
        spark, [(url, None) for url in expected], plans.URL_RULES
    )

    assert {
        url: (row.host, row.path, row.rule) for url, row in rows_by_url.items()
    } == expected
    blocked_urls = {url for url, row in rows_by_url.items() if row.verdict == "block"}
    assert blocked_urls == {"http://m.example.com/en/", "x://É.net/fr/a\nb"}


def test_templates_generalise_merge_and_block_low_quality_urls(spark):
    rng = random.Random(1)

    def generate_pages(template, count, good_fraction):
        for i in range(count):
            slug = "_".join(generate_words(rng, 4))
            token = uuid.UUID(int=rng.getrandbits(128))
            url = template.format(n=i, slug=slug, token=token)
            yield f"https://{url}", i < good_fraction * count

    labelled_pages = [
        *generate_pages("site.test/news/{n}/{slug}", 80, 0.9),
        *generate_pages("site.test/blog/{n}/{slug}", 40, 0.9),
        *generate_pages("site.test/news/{n}/print", 20, 0.1),
        *generate_pages("site.test/tag/{slug}", 40, 0.1),
        *generate_pages("site.test/cart/{token}", 30, 0),
        *generate_pages("other.test/tag/{slug}", 100, 0.9),
        *generate_pages("tiny.test/{slug}", 1, 0),
    ]
    unseen_cases = {
        "site.test/blog/999/fresh": ("/news~/{n}/*", "allow"),
        "site.test/blog/999/print": ("/news~/{n}/print", "block"),
        "site.test/tag/fresh": ("/tag/*", "block"),
        f"site.test/cart/{'f' * 32}": ("/cart/{id}", "block"),
        "other.test/tag/fresh": ("/tag/*", "allow"),
        "tiny.test/fresh": ("/*", "allow"),
    }
    rows_by_url = _evaluate_urls(
        spark, [*labelled_pages, *((f"https://{url}", None) for url in unseen_cases)]
    )
    unseen_rows = {url: rows_by_url[f"https://{url}"] for url in unseen_cases}
    assert {
        url: (row.template, row.verdict) for url, row in unseen_rows.items()
    } == unseen_cases


def test_pages_are_labelled_by_their_visible_text(spark):
    labels = {
        "<script>$$$ ||| !!!</script><!-- ### --><p class='A|B'>Plain words &#38; more.</p>": True,
        "<p>BUY NOW OR NEVER</p>": False,
        "<p>win$$$ big###</p>": False,
        "<p></p>": None,
        None: None,
    }
    assert evaluate_expression(spark, labels, is_readable_html(col("value"))) == labels


def test_every_sample_page_is_classified(spark, data_dir):
    result_rows = plans.url_verdicts(spark, data_dir).collect()
    assert sorted(row.page_id for row in result_rows) == sorted(
        load_sample_rows(data_dir, "pages")
    )
    assert {row.verdict for row in result_rows} == {"allow", "block"}
