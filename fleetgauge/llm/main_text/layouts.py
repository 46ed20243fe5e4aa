"""Generate synthetic training pages from filler text and common layouts when no labels exist.

The features use only structure and text lengths, not wording, so filler works as well as real text.
"""

import random
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

NUM_SYNTHETIC_PAGES = 1_500

_PARAGRAPH_TEMPLATES = ("<p>{}</p>", "<div>{}</div>", "<div><p>{}</p></div>")

# The tags and class names that sites commonly use for each page component.
_MARKUP = {
    "article": (
        "article article main",
        "content post entry-content story main article-body",
    ),
    "wrapper": ("div section main", "container page wrap row content has-sidebar"),
    "section": ("section div", "text post-body block part"),
    "headline": ("header", "entry-header title"),
    "header": ("header", "header masthead topbar site-header"),
    "menu": ("nav", "menu nav main-menu breadcrumbs pagination"),
    "sidebar": ("aside", "sidebar widget related-posts popular"),
    "footer": ("footer", "footer site-footer copyright legal"),
    "notice": ("", "cookie-notice consent alert modal notice newsletter"),
    "advert": ("", "ad ads advert sponsored promo banner text-ad"),
    "byline": ("", "byline post-meta share tags"),
    "comments": ("", "comments discussion post-comments replies"),
    "comment": ("article li", "comment comment-body reply item"),
}


def composed_pages(
    spark: SparkSession, n_pages: int = NUM_SYNTHETIC_PAGES, seed: int = 0
) -> DataFrame:
    """Generate deterministic synthetic pages with ``html`` and ground-truth ``text`` columns."""

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _LayoutGenerator(f"{seed}:{page_id}").page()
                for page_id in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows)

    return spark.range(n_pages).mapInArrow(generate_batches, "html string, text string")


class _LayoutGenerator:
    def __init__(self, seed: str) -> None:
        self._random = random.Random(seed)
        self._semantic = self._random.choice([0, 0.6, 1])
        self._named = self._random.choice([0, 0.8, 1, 1])
        self._lines: list[str] = []

    def page(self) -> dict[str, str]:
        (render_layout,) = self._random.choices(
            [self._boxes, self._grid, self._plain], [88, 8, 4]
        )
        return {"html": render_layout(), "text": "\n".join(self._lines)}

    def _plain(self) -> str:
        return "<br>".join(self._main(200) for _ in range(self._count(4)))

    def _grid(self) -> str:
        top = self._blurb(6) * self._maybe(0.5)
        bottom = self._blurb(12)
        middle = f"<td>{self._links()}<td>{self._article(loose=0.7)}"
        return f"<table><tr><td>{top}<tr>{middle}<tr><td>{bottom}</table>"

    def _boxes(self) -> str:
        middle = self._some("advert", "menu") + self._article()
        middle += self._some("byline", "sidebar", "advert", "teasers")
        middle += self._some("comments", "form", chance=0.4)
        for _ in range(self._random.choice([0, 0, 1, 1, 2, 3])):
            middle = self._box(
                "wrapper", self._some("sidebar") + middle + self._some("sidebar")
            )
        top = self._some("notice", "header", "menu", "advert", "form", chance=0.5)
        body = (
            top
            + middle
            + self._some("sidebar", "footer", "footer", "notice", chance=0.4)
        )
        body = f"<form>{body}</form>" if self._maybe(0.03) else body
        return self._box("wrapper", body) if self._maybe(0.3) else body

    def _article(self, loose: float = 0.15) -> str:
        title = f"<h1>{self._main(12)}</h1>" if self._maybe(0.85) else ""
        if self._maybe(0.15):
            title = self._box(
                "headline", title + self._some("byline", chance=0.6, marked=True)
            )
        max_words = self._random.choice([3, 30, 150, 400])
        (template,) = self._random.choices(_PARAGRAPH_TEMPLATES, [8, 1, 1])
        if self._maybe(0.3):
            sections = range(self._count(4))
            body = "".join(
                self._box("section", self._blocks(max_words, template))
                for _ in sections
            )
        else:
            body = self._blocks(max_words, template)
        body += self._some(
            "byline", "footer", "comments", "form", chance=0.12, marked=True
        )
        if self._maybe(loose):
            return title + body
        if self._maybe(0.06):
            return title + self._box("article", body)
        return self._box("article", title + body)

    def _blocks(self, max_words: int, template: str) -> str:
        def render_paragraph() -> str:
            return template.format(self._main(max_words))

        def render_items(tag: str) -> str:
            return "".join(
                f"<{tag}>{self._main(12)}</{tag}>" for _ in range(self._count(5))
            )

        rare_block_renderers = [
            lambda: f"<h2>{self._main(8)}</h2>",
            lambda: f"<ul>{render_items('li')}</ul>",
            lambda: f"<table><tr>{render_items('th')}</tr><tr>{render_items('td')}</tr></table>",
            lambda: f"<blockquote>{render_paragraph()}</blockquote>",
            lambda: f"<figure><figcaption>{self._main(15)}</figcaption></figure>",
            lambda: f"{self._main(max_words)}<br>",
            lambda: self._clutter(
                self._random.choice(["advert", "notice"]), marked=True
            ),
            lambda: self._clutter(
                self._random.choice(["advert", "sidebar"]), marked=True
            ),
            lambda: self._clutter("menu"),
        ]
        return "".join(
            (
                self._random.choice(rare_block_renderers)()
                if self._maybe(0.2)
                else render_paragraph()
            )
            for _ in range(self._count(20))
        )

    def _some(
        self, *components: str, chance: float = 0.25, marked: bool = False
    ) -> str:
        return "".join(
            self._clutter(component, marked)
            for component in components
            if self._maybe(chance)
        )

    def _clutter(self, component: str, marked: bool = False) -> str:
        heading = f"<h3>{self._filler(4)}</h3>" if self._maybe(0.4) else ""
        if component == "teasers":
            teaser = f"<h3><a>{self._filler(9)}</a></h3>{self._blurb(40)}"
            return self._box("sidebar", self._box("article", teaser) * self._count(4))
        if component == "form":
            return f"<form>{heading}{self._blurb(15)}</form>"
        if component == "menu":
            inner_html = self._links()
        elif component == "header":
            site_name = (
                f"<h1>{self._filler(4)}</h1>" if self._maybe(0.3) else self._blurb(8)
            )
            inner_html = site_name + self._some("menu", "form", chance=0.5)
        elif component == "comments":
            inner_html = heading + "".join(
                self._comment() for _ in range(self._count(8))
            )
        elif component in ("sidebar", "footer"):
            inner_html = (
                heading
                + self._links() * self._maybe(0.6)
                + self._blurb(80) * self._maybe(0.7)
            )
        else:
            inner_html = self._blurb(
                6 if component == "byline" else 50
            ) + self._links() * self._maybe(0.15)
        return self._box(component, inner_html, marked)

    def _comment(self) -> str:
        body = self._blurb(3) * self._maybe(0.6) + self._blurb(150)
        return self._box("comment", body) if self._maybe(0.8) else body

    def _box(self, component: str, inner_html: str, marked: bool = False) -> str:
        tags, class_names = (options.split() for options in _MARKUP[component])
        tag = (
            self._random.choice(tags) if tags and self._maybe(self._semantic) else "div"
        )
        if not (self._maybe(self._named) or (marked and tag == "div")):
            return f"<{tag}>{inner_html}</{tag}>"
        if tag == "div" and "<" not in inner_html and self._maybe(0.3):
            tag = "p"
        return f'<{tag} class="{self._random.choice(class_names)}">{inner_html}</{tag}>'

    def _links(self) -> str:
        max_words = self._random.choice([2, 2, 12])
        links = [f"<a>{self._filler(max_words)}</a>" for _ in range(self._count(8) + 1)]
        if self._maybe(0.3):
            return " | ".join(links)
        return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"

    def _blurb(self, max_words: int) -> str:
        template = self._random.choice(["{}", "{}", "{}", *_PARAGRAPH_TEMPLATES])
        return template.format(self._filler(max_words))

    def _main(self, max_words: int) -> str:
        line = self._filler(max_words)
        self._lines.append(line)
        link_chars = self._count(min(len(line), 30)) if self._maybe(0.15) else 0
        return f"<a>{line[:link_chars]}</a>{line[link_chars:]}"

    def _filler(self, max_words: int) -> str:
        n_words = max(self._count(max_words), self._count(max_words))
        sizes = (self._random.randint(1, 4) for _ in range(n_words))
        return " ".join(self._random.randbytes(size).hex() for size in sizes)

    def _count(self, max_count: int) -> int:
        """Sample an integer from 1 to ``max_count``, log-uniformly."""
        return int((max_count + 1) ** self._random.random())

    def _maybe(self, chance: float) -> bool:
        return self._random.random() < chance
