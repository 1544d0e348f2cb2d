"""Tests for URL parsing and normalization. All URLs are synthetic."""

from pinglake.functions.urls import canonical_url, extract_host
from tests.rows import collect_rows, table


def test_extract_host_strips_scheme_and_port_and_lowercases_ascii():
    expected = {
        "https://Shop.Example:8443/health": "shop.example",
        "http://shop.example?next=http://other.example": "shop.example",
        "http://ÑANDÚ.example#top": "ÑandÚ.example",
        "file:///health": "",
        "shop.example/health": None,
        None: None,
    }
    assert (
        dict(collect_rows(table("url string", zip(expected)), "url", extract_host()))
        == expected
    )


def test_canonical_url_normalizes_without_changing_the_endpoint():
    expected = {
        " HTTPS://Shop.Example:443/Health// ": "https://shop.example/Health",
        "http://shop.example:80": "http://shop.example",
        "http://shop.example:443/": "http://shop.example:443",
        "http://shop.example:8080/a:80": "http://shop.example:8080/a:80",
        "Shop/?next=HTTP://Other": "Shop/?next=HTTP://Other",
        "": "",
        None: None,
    }
    assert (
        dict(collect_rows(table("url string", zip(expected)), "url", canonical_url()))
        == expected
    )
