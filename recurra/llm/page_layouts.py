"""Generate labelled synthetic pages that use common web layouts and random placeholder words.

These pages train the extractor on general web conventions, including those missing from a given crawl's labelled pages.
Each page uses one of three markup styles: semantic tags, descriptive class names, or neither.
"""

from random import Random

from recurra.llm.html_blocks import CONTENT_KEYWORDS, BOILERPLATE_KEYWORDS

# Maps each page section's role to its semantic tag, if HTML has one, and its commonly used class names.
_MARKUP_BY_ROLE = {
    "article": ("article", sorted(CONTENT_KEYWORDS)),
    "header": (
        "header",
        ["masthead", "topbar", "header", "site-header", "top", "head"],
    ),
    "menu": ("nav", ["menu", "nav", "navbar", "breadcrumbs", "links"]),
    "sidebar": ("aside", ["sidebar", "widget", "related-posts", "side"]),
    "advert": (None, ["ad", "advert", "sponsored-content", "promo", "banner"]),
    "notice": (None, ["cookie-notice", "consent", "alert", "modal-body"]),
    "sharing": (None, ["share", "social", "tags"]),
    "form": ("form", ["newsletter", "search", "signup"]),
    "comments": (None, ["comments", "discussion", "replies", "responses"]),
    "footer": ("footer", ["footer", "site-footer", "legal", "bottom"]),
}
_IN_ARTICLE_BOILERPLATE = (
    "advert",
    "advert",
    "sharing",
    "sidebar",
    "form",
    "comments",
    "footer",
)


def generate_synthetic_pages(count: int = 450) -> list[tuple[str, str]]:
    """Return a deterministic list of (HTML, main text) pairs."""
    return [_SyntheticPageBuilder(seed).write() for seed in range(count)]


class _SyntheticPageBuilder:
    def __init__(self, seed: int):
        self._random = Random(seed)
        self._style = ("tags", "names", "tags", "names", "bare")[seed % 5]
        self._main: list[str] = []

    def write(self) -> tuple[str, str]:
        headline = self._prose(1, 9)
        article = self._article(headline)
        content = (
            self._some("sidebar", "advert")
            + article
            + self._some("advert", "sharing", "comments", "sidebar")
        )
        wrappers = ["{}", "{}", "<div>{}</div>", "<table><tr><td>{}</td></tr></table>"]
        wrappers += {
            "tags": ["<main>{}</main>"],
            "names": ['<div id="main">{}</div>'],
            "bare": [],
        }[self._style]
        body = self._some("notice", "header", "menu") + self._random.choice(
            wrappers
        ).format(content)
        title = self._random.choice(
            [headline, f"{headline} | {self._words(1, 2)}", self._words(2, 5)]
        )
        return (
            f"<title>{title}</title><body>{body}{self._some('form', 'footer', 'notice')}",
            "\n".join(self._main),
        )

    def _article(self, headline: str) -> str:
        choice, parts = self._random.choice, []
        if self._random.random() < 0.9:
            heading = self._keep(choice(["h1", "h1", "h2"]), headline)
            parts.append(
                choice([heading, heading, f"<header>{heading}</header>"])
                if self._style == "tags"
                else heading
            )
        paragraph_tag = choice(["p", "p", "p", "div"])
        min_words = 15 if self._style == "bare" else 1
        body = [
            self._keep(
                paragraph_tag, self._prose(min_words, choice([min_words + 3, 90, 90]))
            )
        ]
        for _ in range(choice([0, 1, 3, 5, 8]) + 2 * (self._style == "bare")):
            if self._random.random() < 0.4:
                body.append(self._insert())
            body.append(
                self._keep(
                    paragraph_tag,
                    self._prose(min_words, choice([min_words + 3, 40, 120])),
                )
            )
        if self._random.random() < 0.4:
            body.append(self._insert())
        parts.append(
            choice(["{}", "{}", "<div>{}</div>", "<section>{}</section>"]).format(
                "".join(body)
            )
        )
        return self._wrap("article", "".join(parts))

    def _insert(self) -> str:
        """Generate a block to insert between paragraphs, either main content or boilerplate."""
        kind = self._random.choice(
            [
                "h2",
                "h3",
                "blockquote",
                "pre",
                "ul",
                "ol",
                "table",
                "figure",
                *["furniture"] * 5,
            ]
        )
        if kind == "furniture":
            return (
                ""
                if self._style == "bare"
                else self._some(*self._random.sample(_IN_ARTICLE_BOILERPLATE, 2))
            )
        if kind in ("ul", "ol"):
            return f"<{kind}>{''.join(self._keep('li', self._prose(1, 20)) for _ in range(3))}</{kind}>"
        if kind == "table":
            return f"<table><tr>{''.join(self._keep('td', self._words(1, 4)) for _ in range(3))}</tr></table>"
        if kind == "figure":
            return (
                f"<figure><img>{self._keep('figcaption', self._prose(3, 12))}</figure>"
            )
        return self._keep(kind, self._prose(1, 6 if kind.startswith("h") else 40))

    def _keep(self, tag: str, text: str) -> str:
        """Render an element and record its text as main content, occasionally adding a link or boilerplate marker."""
        random_value = self._random.random()
        text = f"© {text}" if random_value < 0.04 else text
        self._main.append(text)
        link_length = int(
            len(text)
            * self._random.choice([0.1, 0.3, 1 if self._style != "bare" else 0.2])
        ) * (random_value > 0.85)
        return f"<{tag}><a>{text[:link_length]}</a>{text[link_length:]}</{tag}>"

    def _some(self, *roles: str) -> str:
        return "".join(
            self._wrap(role, self._furniture(role))
            for role in roles
            if self._random.random() < 0.5
        )

    def _furniture(self, role: str) -> str:
        choice = self._random.choice
        max_words = 14 if self._style == "bare" else 70
        heading = f"<h3>{self._words(1, 3)}</h3>"
        paragraph = f"<p>{self._prose(4, max_words)}</p>"
        if role == "header":
            return choice(["<h1>{}</h1>", "<a>{}</a>", "<div>{}</div>"]).format(
                self._words(1, 3)
            ) + self._links(2)
        if role in ("menu", "sharing"):
            return self._links(2)
        if role == "sidebar":
            return choice([heading, ""]) + choice(
                [self._links(8), paragraph, paragraph + self._links(8)]
            )
        if role == "advert":
            return choice(
                [
                    self._prose(2, max_words),
                    paragraph,
                    f"<a>{self._prose(3, 12)}</a>",
                    "Advertisement",
                ]
            )
        if role == "notice":
            return choice(["<p>{}</p>", "{}"]).format(
                f"{self._words(1, 4)} cookies {self._prose(3, 20)}"
            )
        if role == "form":
            return (
                choice([heading, paragraph, ""])
                + f"<label>{self._words(1, 4)}</label><input>"
            )
        if role == "comments":
            tag = choice(["div", "li", "article" if self._style == "tags" else "div"])
            posts = (
                f"<{tag}><b>{self._words(1, 2)}</b><p>{self._prose(3, max_words)}</p></{tag}>"
                for _ in range(3)
            )
            return choice([heading, ""]) + "".join(posts)
        return choice([self._links(3), ""]) + choice(
            [paragraph, f"© {self._prose(2, 20)}", f"<p>© {self._words(2, 6)}</p>"]
        )

    def _wrap(self, role: str, inner_html: str) -> str:
        tag, class_names = _MARKUP_BY_ROLE[role]
        if self._style == "bare":
            return self._random.choice(
                ["<div>{}</div>", "<table><tr><td>{}</td></tr></table>"]
            ).format(inner_html)
        if self._style == "tags" and tag:
            tag = (
                "main"
                if tag == "article"
                and "<header>" not in inner_html
                and self._random.random() < 0.25
                else tag
            )
            return f"<{tag}>{inner_html}</{tag}>"
        tag = self._random.choice(
            ["div", "div", "section" if "<" in inner_html else "p"]
        )
        class_names = (
            class_names
            if role == "article"
            else self._random.choice([class_names, sorted(BOILERPLATE_KEYWORDS)])
        )
        return f'<{tag} class="{self._random.choice(class_names)}">{inner_html}</{tag}>'

    def _links(self, max_words: int) -> str:
        links = [
            f"<a>{self._words(1, max_words)}</a>"
            for _ in range(self._random.randint(2, 4))
        ]
        return self._random.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", f"<div>{' | '.join(links)}</div>"]
        )

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + self._random.choice([".", ".", ""])

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"{self._random.getrandbits(20):x}"
            for _ in range(self._random.randint(min_words, max_words))
        )
