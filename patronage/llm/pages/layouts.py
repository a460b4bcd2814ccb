"""Generate synthetic labelled pages in common site layouts, to train a model without hand-labelled data.

The text is placeholder: the model uses only markup and text lengths, never the words.
"""

from __future__ import annotations

from random import Random

from patronage.llm.pages.dom import HINT_WORDS, LABEL_ATTRIBUTE, Hint

_TAG_BY_HINT = {
    Hint.ARTICLE: "article",
    Hint.MAIN: "main",
    Hint.MENU: "nav",
    Hint.HEADER: "header",
    Hint.FOOTER: "footer",
    Hint.SIDEBAR: "aside",
    Hint.FORM: "form",
}


def generate_layout_pages(count: int, seed: int = 0) -> list[str]:
    return [_SyntheticSite(Random(f"{seed}/{index}")).page() for index in range(count)]


class _SyntheticSite:
    """Page generator for a site that marks its sections with semantic tags, class names, a mix of both, or neither."""

    def __init__(self, rng: Random):
        self._random = rng
        self._semantic, self._named = rng.choice(
            [(1, 1), (1, 1), (0.5, 1), (0, 1), (0, 1), (0.6, 0.5), (0, 0)]
        )

    def page(self) -> str:
        column = (
            self._maybe(0.2, self._menu)
            + self._article()
            + self._some(0.4, self._links, self._advert)
        )
        column += self._maybe(0.45, self._comments)
        if self._named == 1 and "<span" not in column and self._chance(0.15):
            # When the article is explicitly marked, adjacent prose is boilerplate even without a class name.
            column += f"<div>{self._several(1, 6, self._paragraph)}</div>"
        column = self._part(Hint.MAIN, column) if self._chance(0.5) else column
        middle = [column, self._maybe(0.6, self._sidebar)][
            :: self._random.choice([1, -1])
        ]
        if self._chance(0.1):
            top_row, bottom_row = (
                self._maybe(0.6, lambda: f"<tr><td>{self._line(1, 25)}</tr>")
                for _ in range(2)
            )
            middle = [
                "<table>",
                top_row,
                "<tr>",
                *(f"<td>{cell}</td>" for cell in middle),
                "</tr>",
                bottom_row,
                "</table>",
            ]
        elif self._chance(0.4):
            middle = [
                f'<div class="{self._random.choice(["row", "wrap", "content-sidebar"])}">',
                *middle,
                "</div>",
            ]

        body = self._some(
            0.6, self._notice, self._header, self._menu, self._advert
        ) + "".join(middle)
        body += self._some(0.3, self._form, self._advert, self._notice) + self._maybe(
            0.9, self._footer
        )
        wrapper = self._random.choices(["body", "div", "form"], [12, 7, 1])[0]
        if self._chance(0.09):
            main_content = self._random.choice(
                [self._article(), self._prose(), self._words(2, 150)]
            )
            body = f'<span {LABEL_ATTRIBUTE}="1">{main_content}</span>'
        elif self._chance(0.04):
            body = (
                self._menu() + self._some(0.5, self._links, self._form) + self._footer()
            )
        return f"<html><{wrapper}>{body}</{wrapper}></html>"

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _maybe(self, probability: float, builder) -> str:
        return builder() if self._chance(probability) else ""

    def _some(self, probability: float, *builders) -> str:
        return "".join(
            self._maybe(probability, builder)
            for builder in self._random.sample(builders, len(builders))
        )

    def _several(self, min_count: int, max_count: int, builder) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            ["lorem"]
            * round(min_words * (max_words / min_words) ** self._random.random())
        )

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a> '

    def _line(self, min_words: int, max_words: int) -> str:
        return self._random.choice(["{}", "<p>{}</p>"]).format(
            self._words(min_words, max_words)
        )

    def _part(
        self,
        hint: Hint,
        inner_html: str,
        *,
        main: bool | None = None,
        marked: bool = False,
    ) -> str:
        tag = self._random.choice(["div", "div", "div", "section"])
        classes = (
            self._random.choice(HINT_WORDS[hint].split())
            if marked or self._chance(self._named)
            else "box"
        )
        if hint in _TAG_BY_HINT and self._chance(self._semantic):
            tag, classes = _TAG_BY_HINT[hint], ""
        elif (
            hint not in (Hint.ARTICLE, Hint.MAIN)
            and classes != "box"
            and self._chance(0.15)
        ):
            classes += self._random.choice(["-content", "-post", "-text"])
        if main and tag == "article" and "<h1>" in inner_html and self._chance(0.15):
            misleading_hint = self._random.choice(
                [Hint.COMMENTS, Hint.SIDEBAR, Hint.ADVERT, Hint.NOTICE, Hint.EXTRAS]
            )
            classes = (
                f"{self._random.choice(HINT_WORDS[misleading_hint].split())}-enabled"
            )
        label = "" if main is None else f' {LABEL_ATTRIBUTE}="{int(main)}"'
        return f'<{tag} class="{classes}"{label}>{inner_html}</{tag}>'

    def _article(self) -> str:
        level = self._random.choice("1111112")
        headline = (
            f"<h{level}>{self._words(1, 14)}</h{level}>" if self._chance(0.92) else ""
        )
        byline = (
            self._part(Hint.EXTRAS, self._words(2, 8), main=False, marked=True)
            if self._chance(0.25)
            else ""
        )
        header = (
            self._part(Hint.HEADER, headline + byline)
            if self._chance(0.2)
            else headline + byline
        )
        prose = (
            self._part(Hint.MAIN, self._prose()) if self._chance(0.3) else self._prose()
        )
        trailer = self._some(
            0.12, self._inset, self._comments, lambda: self._footer(marked=True)
        )
        if self._chance(0.15):
            return f'<div {LABEL_ATTRIBUTE}="1">{header}{self._part(Hint.ARTICLE, prose)}{trailer}</div>'
        if self._named == 1 and self._chance(0.12):
            # No block-level wrapper: the article's paragraphs are siblings of the marked sections around it.
            return f'<span {LABEL_ATTRIBUTE}="1">{header}{prose}</span>{trailer}'
        return self._part(Hint.ARTICLE, header + prose + trailer, main=True)

    def _prose(self) -> str:
        if self._chance(0.06):
            return self._several(1, 6, lambda: self._words(3, 150) + "<br><br>")
        if self._chance(0.06):
            return self._several(2, 8, lambda: f"<div>{self._words(3, 150)}</div>")
        builders = self._random.choices(
            [self._paragraph, self._structure, self._inset],
            [14, 4, 2],
            k=self._length(),
        )
        return self._paragraph() + "".join(builder() for builder in builders)

    def _length(self) -> int:
        return self._random.choice([0, 0, 1, 2, 3, 5, 8, 14])

    def _paragraph(self) -> str:
        if self._chance(0.02):
            return f"<p>{self._link(8)}</p>"
        if self._chance(0.2):
            return f"<p>{self._words(3, 80)} {self._link(5)}{self._words(1, 40)}</p>"
        return f"<p>{self._words(1, 160)}</p>"

    def _structure(self) -> str:
        items = self._several(2, 4, lambda: f"<li>{self._words(1, 30)}</li>")
        rows = self._several(
            1,
            2,
            lambda: f"<tr><td>{self._words(1, 6)}</td><td>{self._words(1, 20)}</td></tr>",
        )
        return self._random.choice(
            [
                *(
                    f"<{tag}>{self._words(1, 10)}</{tag}>{self._paragraph()}"
                    for tag in ("h2", "h2", "h3", "h4")
                ),
                *(f"<{tag}>{items}</{tag}>" for tag in ("ul", "ol")),
                *(
                    f"<{tag}>{self._line(3, 80)}</{tag}>"
                    for tag in ("blockquote", "pre", "div")
                ),
                f"<section><h2>{self._words(1, 8)}</h2>{self._several(1, 3, self._paragraph)}</section>",
                f"<figure><img><figcaption>{self._words(2, 20)}</figcaption></figure>",
                f"<dl><dt>{self._words(1, 3)}</dt><dd>{self._words(3, 30)}</dd></dl>",
                f"<table><thead><tr><th>{self._words(1, 3)}</th></tr></thead><tbody>{rows}</tbody></table>",
            ]
        )

    def _inset(self) -> str:
        """Generate in-article boilerplate that is identifiable only by its tag, class name or links."""
        if self._chance(0.3):
            return self._links()
        hint = self._random.choice(
            [
                Hint.ADVERT,
                Hint.ADVERT,
                Hint.SIDEBAR,
                Hint.FORM,
                Hint.NOTICE,
                Hint.EXTRAS,
            ]
        )
        if self._chance(0.15):
            css_class = self._random.choice(HINT_WORDS[hint].split())
            return (
                f'<p class="{css_class}" {LABEL_ATTRIBUTE}="0">{self._words(1, 40)}</p>'
            )
        return self._part(hint, self._line(1, 60), main=False, marked=True)

    def _link_list(self, max_words: int) -> str:
        if self._chance(0.35):
            return self._several(2, 6, lambda: self._link(max_words))
        return (
            "<ul>"
            + self._several(1, 5, lambda: f"<li>{self._link(max_words)}</li>")
            + "</ul>"
        )

    def _heading(self) -> str:
        return "<h{0}>{1}</h{0}>".format(self._random.choice("234"), self._words(1, 3))

    def _links(self) -> str:
        return self._part(
            Hint.EXTRAS,
            self._maybe(0.5, self._heading) + self._link_list(10),
            main=False,
        )

    def _menu(self) -> str:
        return self._part(Hint.MENU, self._link_list(2))

    def _header(self) -> str:
        site_name = self._random.choice(
            [
                self._link(),
                f"<h1>{self._link()}</h1>",
                f"<h1>{self._words(1, 3)}</h1>",
                "",
            ]
        )
        return self._part(
            Hint.HEADER, site_name + self._line(1, 12) + self._maybe(0.4, self._menu)
        )

    def _footer(self, marked: bool = False) -> str:
        inner_html = self._line(3, 50) + self._maybe(0.4, lambda: self._link_list(2))
        return self._part(Hint.FOOTER, inner_html, main=False, marked=marked)

    def _sidebar(self) -> str:
        about = self._heading() + self._several(1, 2, lambda: self._line(5, 70))
        return self._part(
            Hint.SIDEBAR, self._some(0.6, lambda: about, self._advert) + self._links()
        )

    def _notice(self) -> str:
        return self._part(Hint.NOTICE, self._line(5, 60) + self._maybe(0.5, self._link))

    def _advert(self) -> str:
        return self._part(Hint.ADVERT, self._line(1, 40) + self._maybe(0.3, self._link))

    def _form(self) -> str:
        return self._part(Hint.FORM, self._line(2, 25) + "<input>", marked=True)

    def _comments(self) -> str:
        tag = self._random.choice(["div", "div", "li", "article"])
        css_class = "comment" * self._chance(self._named)
        author = self._random.choice(
            [f"<div>{self._link()}</div>", f"<b>{self._words(1, 2)}</b>", ""]
        )
        entries = self._several(
            1,
            6,
            lambda: f'<{tag} class="{css_class}">{author}<p>{self._words(3, 150)}</p></{tag}>',
        )
        return self._part(
            Hint.COMMENTS,
            self._maybe(0.7, self._heading) + entries,
            main=False,
            marked=not author,
        )
