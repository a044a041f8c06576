"""Page renderers for round-trip tests: rows of the stored tables written back
as pages of the shapes the extractors read. All pages are made up for tests."""

from html import escape

SEARCH_CELL = "MuiTableCell-root MuiTableCell-body jss123"


def search_page(links):
    """links: (text, href, label) triples; label None leaves the count out."""
    cells = []
    for text, href, label in links:
        span = "" if label is None else f"<span><span>{escape(label)}</span></span>"
        cells.append(f'<tr><td class="{SEARCH_CELL}"><a href="{escape(href)}">{escape(text)}</a>'
                     f"{span}</td></tr>")
    return f"<html><body><table><tbody>{''.join(cells)}</tbody></table></body></html>"


def _cell(value):
    if value is None:
        return "<td></td>"
    if "\n" in value:
        divs = "".join(f"<div>{escape(v)}</div>" for v in value.split("\n"))
        return f"<td><span>{divs}</span></td>"
    return f"<td>{escape(value)}</td>"


def listing_page(headers, rows, has_next):
    """rows: dicts with 'attrs' and optional product fields; the 'Product'
    header cell carries the product link when product_id is not None."""
    head = "".join(f"<th>{escape(h)}</th>" for h in headers)
    body = []
    for row in rows:
        tds = []
        for h in headers:
            value = row["attrs"].get(h)
            if h == "Product" and row.get("product_id") is not None:
                link = (f'<a data-product-id="{escape(row["product_id"])}" '
                        f'href="{escape(row["product_url"])}">\n  {escape(row["product_model"])}  </a>'
                        if row["product_id"] != "" else "")
                sheet = (f'<div track-data="ref=1&amp;asset_type=Datasheet"><a href="{escape(row["specs_url"])}"></a></div>'
                         if row.get("specs_url") else "")
                image = (f'<img data-testid="product-image" src="{escape(row["image_url"])}" alt="">'
                         if row.get("image_url") else "")
                name = (f'<div data-testid="product-description">{escape(row["product_name"])}</div>'
                        if row.get("product_name") else "")
                tds.append(f'<td data-atag="tr-product">{sheet}{image}{link}{name}</td>')
            elif h == "Supplier" and row.get("supplier_url") is not None:
                inner = (f'<a href="{escape(row["supplier_url"])}">{escape(value or "")}</a>'
                         if row["supplier_url"] else escape(value or ""))
                tds.append(f'<td data-atag="tr-supplier">{inner}</td>')
            else:
                tds.append(_cell(value))
        body.append(f"<tr>{''.join(tds)}</tr>")
    nxt = '<button title="Next Page"></button>' if has_next else ""
    return (f'<html><body><table class="MuiTable-root" id="data-table-0"><thead><tr>{head}</tr>'
            f"</thead><tbody>{''.join(body)}</tbody></table>"
            f'<div data-testid="pagination-container"><button title="Previous Page"></button>{nxt}</div>'
            f"</body></html>")


def stock_page(offers):
    """offers: (quantity, manufacturer, company, country) tuples, None = element missing."""
    def div(v):
        return "<td></td>" if v is None else f"<td><div>{escape(v)}</div></td>"
    rows = ["<tr><th>Part</th></tr>", "<tr><td>Stock results</td></tr>", "<tr><td></td></tr>"]
    for q, m, c, country in offers:
        flag = "<td></td>" if country is None else \
            f'<td><div><span><img title="{escape(country)}" src="f.png"></span></div></td>'
        rows.append("<tr>" + "<td></td>" * 3 + div(q) + div(m) + "<td></td><td></td>" + flag
                    + "<td></td>" + div(c) + "</tr>")
    return (f'<html><body><form><input type="hidden" name="__VIEWSTATE" value="abc">'
            f'<table id="searchResults"><tbody>{"".join(rows)}</tbody></table></form></body></html>')


def chart_page(part, points):
    """points: (year, zero_based_month, day, searches) with raw text values."""
    recs = ",".join(f'{{\\"Part\\":\\"{part}\\",\\"Date\\":new Date({y}, {m}, {d}, 0, 0, 0, 0),'
                    f'\\"Searches\\":{s}}}' for y, m, d, s in points)
    return f'<html><head><script>var cfg = {{"_dataSource":"[{recs}]","_layout":{{"w":1}}}};</script></head></html>'
