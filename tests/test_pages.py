from urllib.parse import urljoin

import pandas as pd
import pytest

from quarry.functions.html import parse_page
from quarry.plans import pages


def _py_links(d):
    raw = pd.read_parquet(f"{d}/pages.parquet")
    out = {}
    for r in raw.itertuples():
        p = parse_page(r.html) or {"links": [], "title": None, "h1": None, "lang": None, "items": []}
        out[r.page_id] = (r.url, p)
    return out


def test_parser_on_made_up_page():
    # A made-up page exercising unclosed tags, comments, scripts and entities.
    html = (
        '<html lang="es"><head><title> Uno  &amp; dos </title><script>var s = "<a href=x>no</a>";</script></head>'
        '<body><!-- <a href="c">hidden</a> --><h1>Tí<b>tulo</b></h1><ul><li>a<li>b <ul><li>c</li></ul></li><li>d</ul>'
        '<a href="/x">X  <i>y</i><a href=q>Q</a><a>none</a><p><a href="r?a=1&amp;b=2">R\n</p>'
    )
    p = parse_page(html)
    assert p["lang"] == "es" and p["title"] == "Uno & dos" and p["h1"] == "Título"
    assert [(x["href"], x["text"]) for x in p["links"]] == [("/x", "X y"), ("q", "Q"), ("r?a=1&b=2", "R")]
    assert p["items"] == ["a", "b c", "c", "d"]
    assert parse_page("<p>no links</p>")["links"] == [] and parse_page("<p>x</p>")["title"] is None


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_page_links(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = sorted(
        (pid, i + 1, l["href"], l["text"]) for pid, (_, p) in _py_links(d).items() for i, l in enumerate(p["links"][:10])
    )
    got = sorted(tuple(r) for r in pages.page_links(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_page_fields(spark, request, folder):
    d = request.getfixturevalue(folder)
    py = _py_links(d)
    got = {r.page_id: r for r in pages.page_fields(spark, d).collect()}
    assert set(got) == set(py)
    for pid, (_, p) in py.items():
        r = got[pid]
        assert (r.title, r.h1, r.lang) == (p["title"], p["h1"], p["lang"])
        assert r.n_items == len(p["items"])
        assert r.items == (", ".join(p["items"][:5]) if p["items"] else None)


def test_link_targets(spark, sf):
    py = _py_links(sf)
    by_url = {}
    for pid, (url, p) in py.items():
        by_url.setdefault(url, []).append((pid, p["title"]))
    want = []
    for pid, (url, p) in py.items():
        for i, l in enumerate(p["links"]):
            t = urljoin(url, l["href"])
            for tid, title in by_url.get(t, [(None, None)]):
                want.append((pid, i + 1, t, tid, title))
    got = [tuple(r) for r in pages.link_targets(spark, sf).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert len({(g[0], g[1]) for g in got}) == sum(len(p["links"]) for _, p in py.values())


def test_odd_markup_and_references(spark, tmp_path):
    """Made-up pages: an unknown marked section, an empty list item, a broken address, and two pages with one URL."""
    rows = [
        (1, "http://a.net/x/", "<![foo bar]><li></li><li>a</li><a href='../y'>up</a><a href='http://[bad'>broken</a>"),
        (3, "http://a.net/y", "<title>Second</title>"),
        (2, "http://a.net/y", "<title>First</title>"),
        (4, None, None),
    ]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    fields = {r.page_id: r for r in pages.page_fields(spark, str(tmp_path)).collect()}
    assert (fields[1]["items"], fields[1].n_items) == ("a", 2)
    got = sorted(tuple(r) for r in pages.link_targets(spark, str(tmp_path)).collect())
    assert got == [(1, 1, "http://a.net/y", 2, "First"), (1, 2, None, None, None)]
