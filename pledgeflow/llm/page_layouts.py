"""Made-up web pages whose main text is known, to train the extraction of articles.

Each page is put together at random from common layouts: how the article and its
surroundings are nested, which tags and class names mark them, and how long they are.
"""

from __future__ import annotations

import random

_SYLLABLES = "ka lo mi ren tu sa vel dor in et ast pu qui ban".split()
_AROUND = [
    ("nav", "menu", "links"), ("ul", "nav-list", "links"), ("div", "navbar", "links"), ("header", "site-header", "links"),
    ("div", "header", "short"), ("footer", "site-footer", "short"), ("footer", "", "short"), ("div", "footer", "links"),
    ("aside", "sidebar", "links"), ("div", "sidebar widget", "prose"), ("aside", "", "prose"), ("div", "ad", "prose"),
    ("div", "ad", "short"), ("div", "advert banner", "short"), ("div", "cookie-notice", "prose"), ("div", "notice", "short"),
    ("form", "newsletter", "short"), ("form", "", "short"), ("section", "comments", "talk"), ("div", "comment-list", "talk"),
    ("div", "related", "links"), ("div", "share social", "links"), ("p", "copyright", "short"),
]
_ARTICLES = [("article", ""), ("article", "post"), ("main", ""), ("div", "content"), ("div", "post-body"), ("div", "entry"), ("section", "story"), ("div", "article")]


class _Writer:
    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        pick = self._random
        words = ["".join(pick.choices(_SYLLABLES, k=pick.randint(1, 4))) for _ in range(pick.randint(least, most))]
        return "".join(word + pick.choice([" ", " ", " ", " ", ", ", ". "]) for word in words).strip().capitalize() + "."

    def element(self, tag: str, name: str, inside: str, kind: str) -> str:
        named = f' {self._random.choice(["class", "id"])}="{name}"' if name else ""
        return f'<{tag}{named} data-kind="{kind}">{inside}</{tag}>'

    def around(self) -> str:
        pick = self._random
        tag, name, kind = pick.choice(_AROUND)
        if kind == "links":
            links = [f'<a href="#">{self.words(1, 3)}</a>' for _ in range(pick.randint(2, 9))]
            inside = "".join(f"<li>{link}</li>" for link in links) if tag != "p" and pick.random() < 0.7 else " | ".join(links)
            inside = f"<ul>{inside}</ul>" if inside.startswith("<li>") and tag != "ul" else inside
        elif kind == "talk":
            inside = "".join(f'<div class="comment"><p>{self.words(4, 60)}</p></div>' for _ in range(pick.randint(1, 6)))
        else:
            inside = self.words(3, 12) if kind == "short" else self.words(8, 60)
            inside = f"<p>{inside}</p>" if tag != "p" and pick.random() < 0.5 else inside
        return self.element(tag, name, inside, "other")

    def article(self) -> str:
        pick = self._random
        parts = [f"<h1>{self.words(1, 9)}</h1>"] if pick.random() < 0.9 else []
        for _ in range(pick.choice([1, 2, 3, 5, 8, 16, 40])):
            kind = pick.random()
            text = self.words(1, 12) if pick.random() < 0.25 else self.words(10, 120)
            if kind < 0.8:
                parts.append(f"<p><b>{text}<br>" if pick.random() < 0.1 else f"<p>{text}</p>")
            elif kind < 0.87:
                parts.append(f"<h2>{self.words(1, 6)}</h2>")
            elif kind < 0.94:
                parts.append("<ul>" + "".join(f"<li>{self.words(2, 20)}</li>" for _ in range(pick.randint(2, 6))) + "</ul>")
            else:
                parts.append(f"<blockquote>{text}</blockquote>")
        if pick.random() < 0.25:
            parts.insert(pick.randint(1, len(parts)), self.around())
        return self.element(*pick.choice(_ARTICLES), "".join(parts), "main")

    def page(self) -> str:
        pick = self._random
        before, after = ("".join(self.around() for _ in range(pick.randint(0, 4))) for _ in range(2))
        body = before + self.article() + after
        for _ in range(pick.randint(0, 2)):
            body = f'<div class="{pick.choice(["wrapper", "page", "container", "layout"])}">{body}</div>'
        return f"<html><head><title>{self.words(2, 6)}</title></head><body>{body}</body></html>"


def labelled_pages(count: int) -> list[str]:
    """Pages in which ``data-kind`` tells main text from other text; it holds for all inside, until the next."""
    return [_Writer(seed).page() for seed in range(count)]
