"""Made-up pages whose main text is known, to learn what page furniture looks like.

Every layout is drawn at random from the ways pages are commonly built. The
words mean nothing; what counts is how elements nest, what they are called and
how text and links are spread over them.
"""

from __future__ import annotations

import random

#: Marks text that belongs to the article; a private-use character that pages don't hold.
MAIN_TEXT = "\ue000"

_FURNITURE = {
    "menu": ("nav ul div", "nav menu navbar navigation breadcrumb topnav tabs"),
    "header": ("header div", "header masthead banner top logo branding"),
    "footer": ("footer div", "footer bottom copyright legal colophon"),
    "sidebar": ("aside div section", "sidebar aside related widget rail recommended trending"),
    "notice": ("div section p", "notice cookie consent alert popup modal gdpr newsletter subscribe paywall"),
    "advert": ("div aside section p", "ad ads advert advertisement sponsor sponsored promo banner"),
    "form": ("form div", "form search login signup contact"),
    "comments": ("section div ol ul", "comments comment replies disqus discussion reply respond"),
    "share": ("div ul", "share social follow tags meta"),
}
_MAIN = "article content post entry story body text main page"


class _Writer:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, count: int, main: bool = False) -> str:
        pick = self.random
        made = ["".join(pick.choices("etaoinshrdlu", k=pick.randint(2, 9))) for _ in range(max(1, count))]
        for place in range(0, len(made), pick.randint(5, 14)):
            made[place] = made[place].title()
            if place:
                made[place - 1] += "."
        return (MAIN_TEXT if main else "") + " ".join(made) + pick.choice([".", ".", ""])

    def name(self, names: str, chance: float) -> str:
        if self.random.random() > chance:
            return ""
        name = self.random.choice(names.split())
        name += self.random.choice(["", "", "-wrap", "-box", "_inner", "-1", " row"])
        return f' {self.random.choice(["class", "class", "id"])}="{name}"'

    def links(self, count: int) -> str:
        return "".join(f'<li><a href="/x">{self.words(self.random.randint(1, 4))}</a></li>' for _ in range(count))

    def furniture(self, kind: str) -> str:
        tags, names = _FURNITURE[kind]
        tag = self.random.choice(tags.split())
        own = tag in ("nav", "header", "footer", "aside", "form")
        size = self.random.randint
        if kind in ("menu", "share"):
            inner = self.links(size(2, 12))
            inner = inner if tag in ("ul", "ol") else f"<ul>{inner}</ul>"
        elif kind == "form":
            inner = f"<label>{self.words(2)}</label><input name=q><button>{self.words(1)}</button>"
        elif kind == "comments":
            item = "li" if tag in ("ol", "ul") else "div"
            inner = "".join(f"<{item}{self.name('comment reply', 0.5)}><p>{self.words(size(3, 60))}</p></{item}>" for _ in range(size(1, 6)))
        elif kind == "sidebar":
            inner = f"<h3>{self.words(2)}</h3>" + (f"<ul>{self.links(size(2, 8))}</ul>" if size(0, 1) else f"<p>{self.words(size(3, 40))}</p>")
        else:
            inner = self.words(size(1, 30))
            inner = f"<p>{inner}</p>" if size(0, 1) and tag != "p" else inner
        return f"<{tag}{self.name(names, 0.4 if own else 1.0)}>{inner}</{tag}>"

    def article(self) -> str:
        size, blocks = self.random.randint, []
        if size(0, 4):
            blocks.append(f"<h1>{self.words(size(1, 12), True)}</h1>")
        for _ in range(self.random.choice([0, 1, 1, 2, 3, 5, 9, 20])):
            text = self.words(self.random.choice([1, 2, 6, 20, 60, 150, 400]), True)
            form = size(0, 15)
            if form == 0:
                blocks.append(f"<h2>{self.words(size(1, 8), True)}</h2>")
            elif form == 1:
                blocks.append("<ul>" + "".join(f"<li>{self.words(size(1, 15), True)}</li>" for _ in range(size(1, 6))) + "</ul>")
            elif form == 2:
                blocks.append(f"<blockquote><p>{text}</p></blockquote>")
            elif form == 3:
                blocks.append(f"<p><b>{text}<br>")
            elif form == 4:
                blocks.append(f'<p>{text} <a href="/y">{self.words(3)}</a> {self.words(5)}</p>')
            elif form == 5:
                blocks.append(f"<table><tr><td>{self.words(2, True)}</td><td>{self.words(2, True)}</td></tr></table>")
            else:
                blocks.append(f"<p>{text}</p>")
        if not blocks:
            blocks = [f"<p>{self.words(size(1, 40), True)}</p>"]
        for kind in ("advert", "share", "comments", "sidebar"):
            if not size(0, 7):
                blocks.insert(size(1, len(blocks)), self.furniture(kind))
        tag = self.random.choice(["article", "article", "main", "div", "section"])
        return f"<{tag}{self.name(_MAIN, 0.3 if tag in ('article', 'main') else 0.9)}>{''.join(blocks)}</{tag}>"

    def page(self) -> str:
        chance = self.random.random
        before = [self.furniture(kind) for kind in ("header", "menu", "notice", "advert", "form", "sidebar") if chance() < 0.45]
        after = [self.furniture(kind) for kind in ("comments", "sidebar", "advert", "share", "notice", "form", "footer") if chance() < 0.4]
        self.random.shuffle(before)
        body = "".join(before) + self.article() + "".join(after)
        for _ in range(self.random.choice([0, 0, 1, 2])):
            body = f"<div{self.name('wrapper container site page layout', 0.7)}>{body}</div>"
        return f"<html><body>{body}</body></html>"


def layout(seed: int) -> str:
    """One page, the same for the same seed."""
    return _Writer(seed).page()
