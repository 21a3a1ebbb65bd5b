"""Labelled example pages for training the text extractor, put together from common page parts.

All of them are made up. A part is main text or not; where it stands and what it is called varies, as on real
pages, so that the extractor learns from tags, names and text alike.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

#: Element names around parts that are no main text, and words that name such elements.
FURNITURE = {
    "nav": ("menu", "nav", "navigation", "breadcrumb", "toc"),
    "header": ("header", "masthead", "top", "branding"),
    "footer": ("footer", "bottom", "copyright", "legal"),
    "aside": ("sidebar", "related", "widget", "recommended", "side"),
    "form": ("search", "newsletter", "signup", "subscribe", "login"),
    "div": ("ad", "ads", "advert", "banner", "sponsor", "promo", "cookie", "consent", "notice", "popup", "share", "social"),
    "section": ("comments", "comment", "replies", "discussion", "respond"),
}
CONTENT = (("article", ""), ("main", ""), ("div", "content"), ("div", "article"), ("div", "post"), ("section", "entry"), ("div", "story"))
#: What names of furniture are put together with.
PARTS = ("site", "main", "page", "primary", "secondary", "area", "box", "block", "list", "wrapper", "inner", "bar")
WORDS = "a of the stone river market paper light number garden window early plain letter winter music".split()


def _text(pick: random.Random, least: int, most: int) -> str:
    words = " ".join(pick.choices(WORDS, k=pick.randint(least, most)))
    return words.capitalize() + pick.choice([".", ".", ".", "", "?"])


def _furniture(pick: random.Random, tag: str) -> str:
    """A part around the main text: links, short lines or, for comments and adverts, whole sentences."""
    name = pick.choice(FURNITURE[tag])
    if pick.random() < 0.4:
        other = pick.choice([*PARTS, *FURNITURE[tag]])
        name = pick.choice([f"{name}-{other}", f"{other}-{name}", f"{name} {other}"])
    holder = tag if tag in ("div", "section", "form") or pick.random() < 0.6 else "div"
    named = holder in ("div", "section") or pick.random() < 0.5
    mark = f' {pick.choice(["class", "id"])}="{name}"' if named else ""
    links = "".join(f'<li><a href="/x">{_text(pick, 1, 3)}</a></li>' for _ in range(pick.randint(2, 6)))
    lines = "".join(f"<p>{_text(pick, 2, 30)}</p>" for _ in range(pick.randint(1, 3)))
    inner = f"<ul>{links}</ul>" if tag in ("nav", "aside") and pick.random() < 0.8 else pick.choice([lines, _text(pick, 2, 40)])
    field = "<label>Name</label><input><button>Send</button>" if tag == "form" else ""
    return f"<{holder}{mark}>{inner}{field}</{holder}>"


def example_pages(n: int = 400, seed: int = 1) -> Iterator[list[tuple[str, bool]]]:
    """Pages as lists of parts: markup, and whether its text is main text."""
    pick = random.Random(seed)
    for _ in range(n):
        tag, name = pick.choice(CONTENT)
        page = [('<body><div id="page" class="site">' if pick.random() < 0.4 else "<body>", False)]
        page += [(_furniture(pick, t), False) for t in pick.sample(["nav", "header", "div", "aside", "form"], pick.randint(0, 4))]
        page.append((f'<{tag} class="{name}">' if name else f"<{tag}>", False))
        page.append((f"<h1>{_text(pick, 1, 9)}</h1>", True))
        for _ in range(pick.randint(0, 8)):
            body = _text(pick, 1, 80)
            page.append((pick.choice([f"<p>{body}</p>", f"<p>{body}", f"<h2>{body}</h2>", f"<ul><li>{body}</li></ul>", f"{body}<br>"]), True))
            if pick.random() < 0.1:
                page.append((_furniture(pick, pick.choice(["div", "aside", "form"])), False))
        if pick.random() < 0.2:
            page.append((_furniture(pick, "section"), False))
        page.append((f"</{tag}>", False))
        page += [(_furniture(pick, t), False) for t in pick.sample(["section", "div", "aside", "footer", "nav"], pick.randint(0, 4))]
        yield page
