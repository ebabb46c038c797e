"""Labelled training pages: common page layouts filled with made-up words.

Each page is put together from a layout's parts, so which blocks are its main
text is known.  The layouts vary where the main text stands (``article``,
``main``, or a ``div`` with a telling or no telling name) and what stands
around and inside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SYLLABLES = "an ber cor del en fa gri ho is jo ka lun mer no or pel qui ros sta tur un vel wen yor zi".split()
# Names of containers of the main text; an empty name leaves the class out.
MAIN_NAMES = ("article", "post-content", "entry-content", "article-body", "story", "text", "content", "main-content", "")
# Other parts of a page: opening tag, and how their blocks look.
OTHER_PARTS = (
    ("<nav>", "links"), ('<ul class="menu">', "links"), ('<div class="navigation">', "links"), ('<div class="breadcrumbs">', "links"),
    ("<header>", "short"), ('<div id="header">', "short"), ("<footer>", "small"), ('<div class="footer">', "small"),
    ("<aside>", "text"), ('<div class="sidebar">', "text"), ('<aside class="widget">', "links"),
    ('<div class="ad">', "text"), ('<div class="ads banner">', "short"), ('<div class="advert sponsored promo">', "text"),
    ('<div class="cookie-notice">', "text"), ('<div class="notice consent">', "text"), ('<div role="alert" class="popup">', "text"),
    ('<form class="search">', "short"), ("<form>", "text"), ('<div class="newsletter subscribe">', "short"),
    ('<div id="comments">', "text"), ('<section class="comments">', "text"), ('<div class="comment reply">', "text"),
    ('<div class="related recommended">', "links"), ('<div class="share social">', "links"), ('<div class="author tags meta">', "short"),
)


class _Writer:
    def __init__(self, seed: int) -> None:
        self.draw = np.random.default_rng(seed)

    def pick(self, items):
        return items[int(self.draw.integers(len(items)))]

    def chance(self, share: float) -> bool:
        return bool(self.draw.random() < share)

    def sentence(self, low: int, high: int) -> str:
        words = ["".join(self.pick(SYLLABLES) for _ in range(int(self.draw.integers(1, 4)))) for _ in range(int(self.draw.integers(low, high)))]
        return " ".join(words).capitalize()

    def paragraph(self) -> str:
        """Sentences, or now and then a row of words, shouted words, or one word."""
        if self.chance(0.2):
            words = self.sentence(1, 20).split(" ")
            return self.pick((" | ".join(words), "!! ".join(words).upper(), "$$$ ".join(words), words[0], " ".join(words)))
        return " ".join(self.sentence(1, 16) + "." for _ in range(int(self.draw.integers(1, 7))))

    def part(self) -> str:
        """One of the page's other parts, with its blocks."""
        opening, look = self.pick(OTHER_PARTS)
        tag = opening[1:].split(" ")[0].rstrip(">")
        count = int(self.draw.integers(1, 6))
        if look == "links":
            items = [f'<a href="/{k}">{self.sentence(1, 4)}</a>' for k in range(count)]
            inside = "".join(f"<li>{i}</li>" for i in items)
            inside = inside if tag == "ul" else f"<ul>{inside}</ul>" if self.chance(0.7) else " ".join(items)
        elif look == "short":
            inside = f"<{self.pick(('h2', 'p', 'span'))}>{self.sentence(1, 5)}</p>"
        elif look == "small":
            inside = f"&copy; {self.sentence(1, 3)} &middot; {self.sentence(2, 9)}."
        else:
            inside = self.paragraph() if self.chance(0.5) else "".join(f"<p>{self.paragraph()}</p>" for _ in range(count))
        return f"{opening}{inside}</{tag}>"

    def main(self) -> tuple[str, list[str]]:
        """The main part and the texts of its blocks; other parts may stand inside it."""
        html, texts = [], []
        if self.chance(0.8):
            texts.append(self.sentence(1, 12))
            html.append(f"<h1>{texts[-1]}</h1>")
        for _ in range(int(self.draw.integers(1, 12))):
            if self.chance(0.08):
                html.append(self.part())
            tag = self.pick(("p", "p", "p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td"))
            texts.append(self.paragraph() if tag != "h2" else self.sentence(1, 6))
            before, after = {"li": ("<ul>", "</ul>"), "td": ("<table><tr>", "</tr></table>")}.get(tag, ("", ""))
            html.append(f"{before}<{tag}>{texts[-1]}</{tag}>{after}")
        return "".join(html), texts

    def page(self) -> tuple[str, list[str]]:
        inside, texts = self.main()
        name, tag = self.pick(MAIN_NAMES), self.pick(("article", "article", "main", "div", "section"))
        if tag == "div" and not name:
            name = "content"
        label = f' {self.pick(("class", "id"))}="{name}"' if name and (tag == "div" or self.chance(0.3)) else ""
        before = [self.part() for _ in range(int(self.draw.integers(0, 5)))]
        after = [self.part() for _ in range(int(self.draw.integers(0, 5)))]
        wrapped = f"<{tag}{label}>{inside}</{tag}>"
        if self.chance(0.3):
            wrapped = f'<div class="{self.pick(("wrapper", "container", "page", "row"))}">{wrapped}</div>'
        return f"<html><body>{''.join(before)}{wrapped}{''.join(after)}</body></html>", texts


def labelled_pages(count: int = 400, seed: int = 11) -> Iterator[tuple[str, list[str]]]:
    """``(html, texts of the main blocks)`` of made-up pages."""
    writer = _Writer(seed)
    for _ in range(count):
        yield writer.page()
