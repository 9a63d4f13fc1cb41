"""Generate synthetic training pages in varied layouts from the corpus vocabulary.

Training only on pages whose markup identifies the article would overfit the model to that markup.
Synthetic pages also have a known article, but their components may be identified by semantic tag,
by class name, or not at all.
"""

import random
from collections.abc import Callable, Sequence
from html import escape, unescape

# Maps each page component to its semantic tag and commonly used class names.
PAGE_COMPONENTS = {
    "article": (
        "article",
        ["post", "entry-content", "article-body", "story", "content", "main"],
    ),
    "column": ("main", ["main", "content", "container", "page has-sidebar", "wrapper"]),
    "header": ("header", ["masthead", "site-header", "topbar", "header"]),
    "menu": ("nav", ["menu", "navbar", "breadcrumbs", "main-nav", "pagination"]),
    "sidebar": ("aside", ["sidebar", "widget", "related-posts", "side"]),
    "footer": ("footer", ["footer", "site-footer", "copyright"]),
    "form": ("form", ["newsletter", "subscribe", "search"]),
    "advert": ("", ["ad", "advert", "sponsored-content", "promo", "banner", "share"]),
    "notice": ("", ["cookie-notice", "consent", "alert", "popup"]),
    "comments": ("", ["comments", "comment-list", "replies", "discussion"]),
}


class PageGenerator:
    """Generate one synthetic page, deterministically for a given vocabulary and seed."""

    def __init__(self, vocabulary: Sequence[str], seed: int) -> None:
        self._words = vocabulary
        self._random = random.Random(seed)
        self._style = self._random.choice(["tags", "tags", "names", "names", "bare"])
        self.article_blocks: list[str] = []
        self.html = self._page()

    def _page(self) -> str:
        headline, body = self._article()
        article = headline + body
        if self._random.random() < 0.12:
            article_only = self._random.choice(
                [article, self._part("article", article)]
            )
            return self._random.choice(["", "<body>"]) + article_only
        if self._style != "bare" and self._random.random() < 0.12:
            below_headline = self._part("article", body) + self._maybe(self._sidebar)
            article = self._part("column", f"{headline}<div>{below_headline}</div>")
        elif self._style == "bare" or self._random.random() < 0.88:
            article = self._part("article", article)
        column = article + self._maybe(self._comments) + self._maybe(self._form, 0.2)
        column += self._maybe(self._teasers, 0.2)
        if self._random.random() < 0.5:
            column = self._part("column", self._maybe(self._menu, 0.3) + column)
        middle = [column, self._maybe(self._sidebar), self._maybe(self._advert)]
        self._random.shuffle(middle)
        top = (
            self._maybe(self._notice, 0.3)
            + self._maybe(self._header)
            + self._maybe(self._menu)
        )
        bottom = self._maybe(self._footer, 0.8) + self._maybe(self._notice, 0.2)
        n_wrappers = self._random.randrange(3)
        return f"<body>{top}{'<div>' * n_wrappers}{''.join(middle)}{'</div>' * n_wrappers}{bottom}"

    def _article(self) -> tuple[str, str]:
        """Return the HTML for the article's headline and body."""
        paragraph_tag = self._random.choice(["p", "p", "p", "div"])
        headline = self._maybe(self._headline, 0.85)
        headline = headline or self._maybe(lambda: self._kept("h2", 2, 12))
        if self._style != "bare" and self._random.random() < 0.3:
            tag = "header" if self._style == "tags" else "div"
            class_name = self._random.choice(["", "post-header"])
            headline = f'<{tag} class="{class_name}">{headline}</{tag}>'
        builders = [
            lambda: self._kept(paragraph_tag, 15, 150),
            lambda: self._kept(paragraph_tag, 1, 15),
            lambda: self._kept(self._random.choice(["h2", "h3"]), 1, 8),
            lambda: f"<blockquote>{self._kept('p', 5, 50)}</blockquote>",
            lambda: f"<ul>{self._several(lambda: self._kept('li', 1, 20))}</ul>",
            lambda: f"<table><tr>{self._several(lambda: self._kept('td', 1, 5))}</tr></table>",
            lambda: f"<section>{self._several(lambda: self._kept(paragraph_tag, 5, 90))}</section>",
            lambda: self._advert() if self._style != "bare" else "",
            self._random.choice(
                [self._sidebar, self._comments, self._form, self._footer]
            ),
        ]
        weights = [12, 4, 2, 1, 1, 0.5, 0.5, 1, 0.7 * (self._style != "bare")]
        sampled_builders = self._random.choices(
            builders, weights, k=self._random.randrange(12)
        )
        first_paragraph = self._kept(paragraph_tag, 1, self._random.choice([12, 150]))
        body = [first_paragraph, *(builder() for builder in sampled_builders)]
        if self._random.random() < 0.4:
            class_name = self._random.choice(["", "text", "post-body"]) * (
                self._style != "bare"
            )
            chunk_size = self._random.choice([2, 3, len(body), len(body)])
            chunks = (
                "".join(body[start : start + chunk_size])
                for start in range(0, len(body), chunk_size)
            )
            body = [f'<div class="{class_name}">{chunk}</div>' for chunk in chunks]
        return headline, "".join(body)

    def _headline(self) -> str:
        if self._style == "bare" or self._random.random() < 0.85:
            return self._kept("h1", 2, 12)
        text = self._text(1, 12)
        self.article_blocks.append(unescape(text))
        return f'<h1><a href="/">{text}</a></h1>'

    def _header(self) -> str:
        title = self._block(self._random.choice(["h1", "div", "p"]), 1, 6)
        max_words = 40 if self._style == "bare" else 400
        tagline = self._maybe(
            lambda: self._block("p", 3, self._random.choice([40, max_words]))
        )
        return self._part("header", title + tagline + self._maybe(self._menu))

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _sidebar(self) -> str:
        teaser = self._maybe(lambda: self._block("p", 5, 60))
        return self._part("sidebar", self._block("h3", 1, 3) + teaser + self._links(9))

    def _teasers(self) -> str:
        tag = "article" if self._style == "tags" else "div"

        def build_teaser() -> str:
            title = f'<h3><a href="/">{self._text(2, 9)}</a></h3>'
            return f"<{tag}>{title}{self._block('p', 5, 25)}</{tag}>"

        return f"<div>{self._block('h3', 1, 3)}{self._several(build_teaser)}</div>"

    def _footer(self) -> str:
        text = self._random.choice([self._text(3, 30), self._block("p", 3, 30)])
        return self._part("footer", text + self._maybe(lambda: self._links(2)))

    def _form(self) -> str:
        return self._part(
            "form", f"{self._block('p', 3, 20)}<label>{self._text(1, 3)}</label>"
        )

    def _advert(self) -> str:
        text = self._random.choice([self._text(2, 25), self._block("p", 2, 40)])
        return self._part("advert", text)

    def _notice(self) -> str:
        return self._part("notice", self._block("p", 8, 50))

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "li", "article" if self._style == "tags" else "div"]
        )

        def build_comment() -> str:
            return f"<{tag}>{self._block('div', 1, 4)}{self._block('p', 3, 90)}</{tag}>"

        return self._part(
            "comments", self._block("h3", 1, 3) + self._several(build_comment)
        )

    def _links(self, max_words: int) -> str:
        list_tag, item_tag = self._random.choice([("ul", "li"), ("div", "span")])

        def build_link() -> str:
            return (
                f'<{item_tag}><a href="/">{self._text(1, max_words)}</a></{item_tag}> '
            )

        return f"<{list_tag}>{self._several(build_link)}</{list_tag}>"

    def _part(self, component: str, content: str) -> str:
        tag, class_names = PAGE_COMPONENTS[component]
        if tag and self._style == "tags" and self._random.random() < 0.85:
            return f"<{tag}>{content}</{tag}>"
        use_class = self._style != "bare" and (
            component != "article" or self._random.random() < 0.85
        )
        return f'<div class="{self._random.choice(class_names) * use_class}">{content}</div>'

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._text(min_words, max_words)
        link_text = self._maybe(lambda: self._text(1, 5), 0.2)
        self.article_blocks.append(unescape(f"{text} {link_text}".strip()))
        return f'<{tag}>{text} <a href="/">{link_text}</a></{tag}>'

    def _block(self, tag: str, min_words: int, max_words: int) -> str:
        return f"<{tag}>{self._text(min_words, max_words)}</{tag}>"

    def _text(self, min_words: int, max_words: int) -> str:
        n_words = self._random.randint(min_words, max_words)
        return escape(" ".join(self._random.choices(self._words, k=n_words)))

    def _several(self, builder: Callable[[], str]) -> str:
        return "".join(builder() for _ in range(self._random.randint(1, 5)))

    def _maybe(self, builder: Callable[[], str], probability: float = 0.5) -> str:
        return builder() if self._random.random() < probability else ""
