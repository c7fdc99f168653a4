"""A brute-force reading of saved back-office pages with the standard HTML parser.

It builds a small element tree per page and walks it, independently of the
regular expressions the library uses, to state what extraction must return.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = {"img", "input", "br", "meta", "link", "hr"}


class Node:
    def __init__(self, tag, attrs, parent=None):
        self.tag, self.attrs, self.parent, self.children = tag, dict(attrs), parent, []

    def find_all(self, tag=None, pred=None):
        out = []
        for c in self.children:
            if isinstance(c, Node):
                if (tag is None or c.tag == tag) and (pred is None or pred(c)):
                    out.append(c)
                out.extend(c.find_all(tag, pred))
        return out

    def kids(self, tag):
        return [c for c in self.children if isinstance(c, Node) and c.tag == tag]

    def text(self):
        parts = []
        for c in self.children:
            parts.append(c if isinstance(c, str) else c.text())
        return "".join(parts)


class Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("root", {})
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, [(k, v if v is not None else "") for k, v in attrs], self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_endtag(self, tag):
        n = self.cur
        while n is not self.root and n.tag != tag:
            n = n.parent
        if n is not self.root:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(text):
    b = Builder()
    b.feed(text or "")
    return b.root


def clean(s):
    s = (s or "").strip()
    return s or None


def money(s):
    if s is None:
        return None
    t = re.sub(r"[$,]", "", s.strip())
    return t if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t) else None


def order_page(url, text):
    """(reason, header, items, subtotal) of one order page."""
    if not text or "</html>" not in text:
        return "page cut off", None, None, None
    root = parse(text)
    product = root.find_all("div", lambda n: n.attrs.get("id") == "tab-product")
    tables = product[0].find_all("table") if product else []
    bodies = tables[0].find_all("tbody") if tables else []
    if not product or len(bodies) < 2:
        return "missing product block", None, None, None
    order = root.find_all("div", lambda n: n.attrs.get("id") == "tab-order")
    if not order:
        return "missing order block", None, None, None
    cells = order[0].find_all("td")
    header, member = {}, None
    for i in range(0, len(cells) - 1, 2):
        label = clean(cells[i].text())
        if label in header or label is None:
            continue
        header[label] = clean(cells[i + 1].text())
        if label == "會員":
            links = cells[i + 1].find_all("a")
            m = re.search(r"customer_id=(\d+)", links[0].attrs.get("href", "")) if links else None
            member = int(m.group(1)) if m else None
    items = []
    for tr in bodies[0].kids("tr"):
        tds = tr.kids("td")
        link = tr.find_all("a")
        get = lambda k: clean(tds[k - 1].text()) if len(tds) >= k else None
        items.append((False, clean(link[0].text()) if link else None, get(4), get(5), get(6), get(7)))
    if len(tables) > 1:
        for body in tables[1].find_all("tbody"):
            for tr in body.kids("tr"):
                tds = tr.kids("td")
                get = lambda k: clean(tds[k - 1].text()) if len(tds) >= k else None
                items.append((True, get(2), get(3), get(4), "0", "0"))
    sub_tds = bodies[1].kids("tr")[0].kids("td") if bodies[1].kids("tr") else []
    subtotal = clean(sub_tds[3].text()) if len(sub_tds) >= 4 else None
    header["_member"] = member
    return None, header, items, subtotal


def member_page(text):
    """None when the customer block is missing, else the field dict."""
    root = parse(text or "")
    block = root.find_all("div", lambda n: n.attrs.get("id") == "tab-customer")
    if not block:
        return None
    tds = block[0].find_all("td")
    small = tds[0].find_all("small") if tds else []
    if small:
        t = clean(small[0].text()) or ""
        channel, tds = (t[1:len(t) - 3] or None), tds[1:]
    else:
        channel = "First party"
    get = lambda k: tds[k - 1] if len(tds) >= k else None

    def value(k):
        c = get(k)
        inputs = c.find_all("input") if c else []
        return clean(inputs[0].attrs.get("value")) if inputs else None

    tier = get(2)
    sel = [o for o in tier.find_all("option") if "selected" in o.attrs] if tier else []
    sexc = get(10)
    chk = [i for i in sexc.find_all("input") if "checked" in i.attrs] if sexc else []
    join = get(30)
    return {
        "channel": channel, "tier_code": clean(sel[0].attrs.get("value")) if sel else None,
        "tag": value(4), "name": value(6), "email": value(8),
        "sex_code": clean(chk[0].attrs.get("value")) if chk else None,
        "phone": value(12), "line_id": value(14), "birthday": value(16), "fb_account": value(18),
        "join": clean(join.text()) if join else None,
    }


def listing_ids(url, text):
    root = parse(text or "")
    if "route=sale/order&" in url:
        raw = [n.attrs.get("data-order-id", "") for n in root.find_all(
            "tr", lambda n: "order-list-row" in n.attrs.get("class", "").split())]
        kind = "order"
    elif "route=customer/customer&" in url:
        raw = [n.attrs["aria-label"][5:] for n in root.find_all(None, lambda n: "會員編號" in n.attrs.get("aria-label", ""))]
        kind = "member"
    else:
        return None, []
    return kind, [int(v) for v in raw if v.isdigit()]

