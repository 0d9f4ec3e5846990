"""Page reading on small hand-written pages, including broken ones."""

import gc

import pandas as pd

from pricelens.functions import html as reader

LISTING = (
    '<div><table><tr><td class="vp_list_title">skipped<a href="https://compare.example/p/1">'
    ' <b>Acme</b> Cream 40ml </a></td></tr></table>\n'
    '<a title="paskutinis puslapis" href="?page=3">last</a></div>'
)

OFFERS = (
    '<table itemprop="offers"><tbody>\n'
    "<tr><td></td><td></td><td><a onclick=\"clickShop('alpha')\" "
    'href="https://alpha.example/1">12,49 €</a></td></tr>\n'
    "<tr><td></td><td></td><td><a onclick=\"clickShop('bravo')\" "
    'href="https://bravo.example/1">1,00 €</a></td></tr>\n'
    "</tbody></table>"
)

OWN_PRODUCT = (
    '<div class="product-info-main"><div><span><span data-price-amount="11">\n'
    '<span>Now</span><span data-price-amount="9.5"></span></span></span></div></div>'
)

OWN_SEARCH = (
    '<ol><li class="banner"></li><li class="item product product-item"><div><div></div><div>'
    "<div></div>\n<div><span><span><span>Price</span><span data-price-amount=\"7.25\"></span>"
    "</span></span></div></div></div></li></ol>"
)

SKU = ('<table class="t_availability"><tr><th>Code</th></tr><tr><td><a>K1</a></td></tr>'
       "<tr><td><a>K2</a></td></tr></table>")


def test_listing_title_and_pager():
    page = reader.read_listing(LISTING)
    assert page["cells"] == [{"pos": 1, "title": " Acme Cream 40ml ",
                              "url": "https://compare.example/p/1"}]
    assert page["pager_href"] == "?page=3"


def test_listing_cell_without_link_keeps_position():
    page = reader.read_listing(
        '<table><tr><td class="vp_list_title">no link</td>'
        '<td class="vp_list_title"><a href="/p/2"><b>X</b>Y</a></td></tr></table>')
    assert [c["pos"] for c in page["cells"]] == [1, 2]
    assert page["cells"][0]["url"] is None
    assert page["cells"][1]["title"] == "XY"
    assert page["pager_href"] is None


def test_offers_first_row_only():
    offers = reader.read_offers(OFFERS)
    assert len(offers) == 1
    assert offers[0]["onclick"] == "clickShop('alpha')"
    assert offers[0]["price_text"] == "12,49 €"


def test_offers_in_comments_and_truncated_tables_are_ignored():
    html = OFFERS + "<!-- " + OFFERS + " -->" + OFFERS[:120]
    assert len(reader.read_offers(html)) == 1


def test_offers_implied_tbody_and_missing_link():
    html = ('<table itemprop="offers"><tr><td>a<td>b<td>no link</table>'
            '<table itemprop="offers"><tr><td>a<td>b<td><a onclick="x()">3 &euro;</a></table>')
    offers = reader.read_offers(html)
    assert offers[0]["has_link"] is False and offers[0]["price_text"] is None
    assert offers[1]["price_text"] == "3 €" and offers[1]["href"] is None


def test_own_price_selectors_in_order():
    assert reader.read_own_price(OWN_PRODUCT) == {"selector": 1, "raw_price": "9.5"}
    outer = OWN_PRODUCT.replace(' data-price-amount="9.5"', "")
    assert reader.read_own_price(outer) == {"selector": 2, "raw_price": "11"}
    not_numeric = OWN_PRODUCT.replace("9.5", "n/a")
    assert reader.read_own_price(not_numeric) == {"selector": 1, "raw_price": "n/a"}
    assert reader.read_own_price(OWN_SEARCH) == {"selector": 3, "raw_price": "7.25"}
    assert reader.read_own_price("<div>nothing</div>")["selector"] is None


def test_own_price_cut_off_page_has_no_price():
    assert reader.read_own_price(OWN_PRODUCT[:-12])["selector"] is None


def test_sku_second_row_untrimmed():
    assert reader.read_sku(SKU) == "K1"
    assert reader.read_sku(SKU.replace("K1", "k1 \n")) == "k1 \n"
    assert reader.read_sku('<table class="t_availability"><tr><th>Code</th></tr></table>') is None
    assert reader.read_sku(SKU[:60]) is None


def test_sku_rows_inside_tbody_do_not_count():
    html = ('<table class="t_availability"><tbody><tr><th>C</th></tr><tr><td><a>K1</a></td></tr>'
            "</tbody></table>")
    assert reader.read_sku(html) is None


def test_garbage_does_not_fail():
    for junk in ["", "<<<>>>", "<table", "<!-- open comment", "\x00\x01 plain text"]:
        reader.read_page("offers", junk)
        reader.read_page("listing", junk)


def test_pages_are_freed_as_soon_as_they_are_read():
    gc.collect()
    gc.disable()
    try:
        for kind, page in (("listing", LISTING), ("offers", OFFERS), ("own_search", OWN_SEARCH), ("sku_search", SKU)):
            reader.read_page(kind, page)
        assert gc.collect() == 0
    finally:
        gc.enable()


def test_what_was_read_leaves_in_small_parts():
    pages = pd.DataFrame({**{name: range(1001) for name in reader.PASS_THROUGH}, "html": OFFERS}).assign(kind="offers")
    parts = list(reader.read_page_batches([pages]))
    assert max(map(len, parts)) <= reader.PAGES_AT_ONCE < len(pages)
    assert [i for part in parts for i in part["page_id"]] == list(range(1001))
