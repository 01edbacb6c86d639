"""Generate synthetic labelled pages in common web layouts, filled with random words.

Labels can be inferred for real pages only when they use HTML's `article` and `main` elements.
Synthetic pages cover the rest: sites that identify sections by class name, or not at all.
"""

import random
import string
from collections.abc import Iterator

from moodwire.llm.html_blocks import LABEL_ATTRIBUTE, ZONE_KEYWORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_WRAPPERS = {
    "tags": "<main>{}</main>",
    "names": '<div id="content">{}</div>',
    "none": "{}",
}
_HEADLINE_TEMPLATES = {
    "tags": "<header>{}</header>",
    "names": '<div class="post-header">{}</div>',
}


def generate_labelled_layouts(n_pages: int, seed: int = 0) -> Iterator[str]:
    """Yield `n_pages` labelled HTML pages, deterministically for a given seed."""
    for page_index in range(n_pages):
        yield _SyntheticSite(random.Random(f"{seed}/{page_index}")).page()


class _SyntheticSite:
    """A page generator with a random markup style: semantic tags, class names or neither."""

    def __init__(self, rng: random.Random) -> None:
        self._chance = rng
        self._habit = rng.choice(list(_WRAPPERS))
        self._box = (
            rng.choice(["div"] * 4 + ["td", "center"])
            if self._habit == "none"
            else "div"
        )
        self._uses_articles = self._habit == "tags" and rng.random() < 0.7
        self._vocabulary = [
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
            for _ in range(40)
        ]

    def page(self) -> str:
        article = self._article()
        wrapper = self._chance.choice(["{}", "{}", _WRAPPERS[self._habit]])
        if self._chance.random() < 0.1:
            return article
        # Many sites mark up the article but not the surrounding boilerplate.
        if self._chance.random() < 0.3:
            self._habit = "none"
        top = self._some((0.4, self._notice), (0.6, self._header), (0.9, self._menu))
        before = self._some((0.4, self._advert), (0.2, self._sidebar))
        after = self._some(
            (0.4, self._comments), (0.15, self._form), (0.4, self._sidebar)
        )
        bottom = self._some(
            (0.3, self._advert), (0.9, self._footer), (0.15, self._notice)
        )
        body = top + wrapper.format(before + article + after) + bottom
        container = self._chance.choice(["{}", "{}", "<div>{}</div>"])
        container = "<table><tr>{}</table>" if self._box == "td" else container
        return f'<html><body {LABEL_ATTRIBUTE}="other">{container.format(body)}</body></html>'

    def _article(self) -> str:
        title = self._chance.choice([self._words, self._prose])(1, 14)
        headline = f"<h1>{title}</h1>"
        if headline_outside := self._chance.random() < 0.12:
            headline = headline.replace("<h1", f'<h1 {LABEL_ATTRIBUTE}="main"')
        elif self._habit != "none" and self._chance.random() < 0.25:
            byline = f'<p {LABEL_ATTRIBUTE}="other">{self._words(2, 8)}</p>'
            headline = _HEADLINE_TEMPLATES[self._habit].format(headline + byline)
        elif self._chance.random() < 0.15:
            headline = self._chance.choice(["<h2>{}</h2>", "<div>{}</div>"]).format(
                title
            )
        tag = self._chance.choice(["p", "p", "p", "div"])
        wrapper, paragraph_wrapper = self._chance.choices(
            ["{}", "<div>{}</div>", "<section>{}</section>"], [5, 1, 1], k=2
        )
        parts = [headline * (not headline_outside and self._chance.random() < 0.85)]
        for _ in range(self._chance.choice([1, 1, 2, 3, 5, 8, 12])):
            extras = self._some((0.3, self._insert), (0.08, self._break))
            parts.append(paragraph_wrapper.format(self._paragraph(tag) + extras))
        if self._habit != "none":
            parts.append(
                self._some(
                    (0.15, self._menu), (0.1, self._footer), (0.15, self._comments)
                )
            )
        return headline * headline_outside + self._part(
            "content", wrapper.format("".join(parts)), "main"
        )

    def _paragraph(self, tag: str) -> str:
        generate_text = self._chance.choice([self._prose] * 4 + [self._words])
        text = generate_text(1, self._chance.choice([3, 12, 40, 80, 150]))
        if self._chance.random() < 0.25:
            text = f"{self._words(1, 20)} {self._link(1, 6)} {text}"
        elif self._chance.random() < 0.04:
            text += " cookies"
        return f"<{tag}>{text}</{tag}>"

    def _insert(self) -> str:
        tag = self._chance.choice(
            "h2 h2 h3 h4 blockquote pre ul ol dl table figure".split()
        )
        item_templates = {
            "ul": "<li>{}",
            "ol": "<li>{}",
            "dl": "<dt>{0}<dd>{0}",
            "table": "<tr><th>{0}<td>{0}",
        }
        if tag in item_templates:
            inner = self._several(
                2, 5, lambda: item_templates[tag].format(self._words(1, 12))
            )
        elif tag == "figure":
            inner = f"<img><figcaption>{self._prose(2, 15)}</figcaption>"
        else:
            inner = self._words(1, 9) if tag.startswith("h") else self._prose(4, 50)
        return f"<{tag}>{inner}</{tag}>"

    def _break(self) -> str:
        """Generate boilerplate to embed within an article."""
        if self._habit == "none" or self._chance.random() < 0.3:
            links = self._several(2, 4, lambda: f"<li>{self._link(1, 8)}")
            return f'<ul {LABEL_ATTRIBUTE}="other">{links}</ul>'
        return self._chance.choice(
            [self._advert, self._sidebar, self._form, self._notice]
        )()

    def _menu(self) -> str:
        if self._chance.random() < 0.4:
            return self._part(
                "menu", self._several(2, 8, lambda: f"{self._link(1, 2)} | ")
            )
        entries = self._several(3, 8, lambda: f"<li>{self._link(1, 2)}")
        return self._part("menu", f"<ul>{entries}</ul>")

    def _header(self) -> str:
        tag = self._chance.choice(
            ["div", "p", "h1"] if self._habit != "none" else ["div"]
        )
        site_name = self._chance.choice([self._link, self._words])(1, 3)
        slogan = self._some(
            (0.4, lambda: f"<p>{self._words(3, 9)}</p>"), (0.3, self._menu)
        )
        return self._part("header", f"<{tag}>{site_name}</{tag}>{slogan}")

    def _footer(self) -> str:
        template = self._chance.choice(["© {}", "{} All rights reserved.", "{}"])
        text = self._maybe_wrapped(template.format(self._prose(2, 25)))
        return self._part("footer", self._some((0.3, self._menu)) + text)

    def _sidebar(self) -> str:
        teaser = self._chance.choice(
            ["<li>{}</li>", "<li>{}</li>", "<h3>{}</h3><p>{}</p>"]
        )
        if self._uses_articles and self._chance.random() < 0.3:
            teaser = "<article><h2>{}</h2><p>{}</p></article>"
        entries = self._several(
            2, 5, lambda: teaser.format(self._link(2, 10), self._prose(5, 20))
        )
        title = self._some((0.7, lambda: f"<h3>{self._words(1, 3)}</h3>"))
        max_words = 25 if self._habit == "none" else 90
        about = self._some((0.3, lambda: f"<p>{self._prose(8, max_words)}</p>"))
        return self._part("sidebar", f"{title}{about}<ul>{entries}</ul>")

    def _advert(self) -> str:
        text = self._chance.choice([self._prose, self._link])(3, 20)
        return self._part("advert", self._maybe_wrapped(text))

    def _notice(self) -> str:
        text = f"{self._words(2, 12)} {self._chance.choice(['cookies', ''])} {self._prose(3, 20)}"
        return self._part("notice", self._maybe_wrapped(f"{text} {self._link(1, 2)}"))

    def _form(self) -> str:
        prompt = self._maybe_wrapped(self._prose(2, 20))
        return f'<form {LABEL_ATTRIBUTE}="other">{prompt}<label>{self._words(1, 2)}</label></form>'

    def _comments(self) -> str:
        templates = [
            "<div><b>{}</b><p>{}</p></div>",
            "<div><h4>{}</h4><div>{}</div></div>",
        ]
        if self._habit != "none":
            templates += [
                "<li>{} {}</li>",
                '<article>{}<div class="text"><p>{}</p></div></article>',
            ]
        template = self._chance.choice(templates)
        max_words = 60 if self._habit == "none" else 120
        entries = self._several(
            1, 6, lambda: template.format(self._words(1, 3), self._prose(2, max_words))
        )
        return self._part("comments", f"<h2>{self._words(1, 3)}</h2>{entries}")

    def _part(self, zone: str, inner: str, label: str = "other") -> str:
        tag = self._box
        css_class = self._chance.choice(ZONE_KEYWORDS[zone].split())
        if self._habit == "none":
            css_class = ""
        elif self._habit == "tags" and zone == "content":
            tag = "article" if self._uses_articles else "main"
            css_class = ""
        elif self._habit == "tags" and zone in _SEMANTIC_TAGS:
            tag, css_class = _SEMANTIC_TAGS[zone], ""
        elif self._chance.random() < 0.2:
            tag = "section"
        return f'<{tag} class="{css_class}" {LABEL_ATTRIBUTE}="{label}">{inner}</{tag}>'

    def _some(self, *options: tuple) -> str:
        return "".join(
            generate() for prob, generate in options if self._chance.random() < prob
        )

    def _several(self, min_count: int, max_count: int, generate) -> str:
        return "".join(
            generate() for _ in range(self._chance.randint(min_count, max_count))
        )

    def _maybe_wrapped(self, text: str) -> str:
        return self._chance.choice(["{}", "<p>{}</p>"]).format(text)

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _prose(self, min_words: int, max_words: int) -> str:
        return f"{self._words(min_words, max_words)}."

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._chance.choices(
                self._vocabulary, k=self._chance.randint(min_words, max_words)
            )
        )
