"""Generate training labels for the block classifier without manual annotation.

Real pages are labelled where their markup identifies a block unambiguously. Their text is also inserted into
synthetic layouts, where every block's label is known. Many layouts omit semantic tags and class names, so the
model learns to use context. Main content and boilerplate share the same source text, so it cannot rely on topic.
"""

from __future__ import annotations

import html
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from random import Random

from cartlens.llm.html_blocks import Block, Page

MAIN, FURNITURE, UNKNOWN = 1, 0, -1
# Class names that carry the ground-truth labels in synthetic layouts. They are never exposed to the model.
_MAIN_MARK = "labelmain"
_FURNITURE_MARK = "labelfurniture"
LABEL_MARKERS = frozenset({f".{_MAIN_MARK}", f".{_FURNITURE_MARK}"})


@dataclass(frozen=True)
class PageSection:
    """The typical tags, class names and stock phrases of a page section."""

    tags: str
    names: str
    phrases: str = ""


ARTICLE = PageSection(
    "article main",
    "article main content post entry story prose main-content post-content entry-content article-body story-body",
)
MENU = PageSection(
    "nav",
    "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar topbar links tags share social",
    "Home|News|About us|Contact|Blog|Shop|Help|Log in|Next|Previous|Share|Skip to content|Privacy policy|Terms",
)
HEADER = PageSection(
    "header",
    "header masthead banner logo brand branding top head hdr tagline",
    "Welcome|Sign in|Menu",
)
FOOTER = PageSection(
    "footer",
    "footer foot ftr copyright legal colophon bottom contentinfo imprint",
    "©|© All rights reserved.|Copyright|Terms of use|Powered by|Imprint ·|Privacy policy",
)
SIDEBAR = PageSection(
    "aside",
    "sidebar side aside widget related recommended recommendations popular trending teaser rail complementary more",
    "Related articles|Most read|You may also like|Popular posts|Read more|Archives|About the author|See also",
)
NOTICE = PageSection(
    "dialog aside",
    "cookie cookies consent gdpr notice alert popup modal overlay paywall disclaimer notification announcement dialog",
    "We use cookies to improve your experience.|This site uses cookies.|By continuing you agree to our privacy policy."
    "|Accept all cookies|Please enable JavaScript|Subscribe to continue reading",
)
ADVERT = PageSection(
    "aside",
    "ad ads adv advert adverts advertisement advertising adslot sponsor sponsored promo promotion banner",
    "Advertisement|Sponsored|Buy now|Special offer|Click here|Limited time only",
)
FORM = PageSection(
    "form",
    "form newsletter subscribe subscription signup login search",
    "Subscribe to our newsletter|Your email address|Sign up|Search|Submit|Send|Name|Password",
)
COMMENTS = PageSection(
    "",
    "comments comment commentlist replies reply discussion responses respond thread feedback reviews reactions cmt",
    "Comments|Reader comments|Leave a reply|Responses|Join the discussion",
)
# Class name tokens that carry no signal on their own, and those commonly used inside an article.
_GENERIC_CLASS_NAMES = "wrapper wrap container row col column inner outer box page site layout grid block section area".split()
_SHARED_CLASS_NAMES = [
    *_GENERIC_CLASS_NAMES,
    *"content body text title list item main post entry article left right user".split(),
]
_TEXT_CLASS_NAMES = "text para paragraph lead intro body section block content".split()
# Page styles: the probabilities that a section gets a semantic tag and a semantic class name.
_STYLES = ((1, 0.3), (1, 0.9), (0.5, 0.8), (0, 1), (0, 1), (0, 0.5), (0, 0), (0, 0))
_LINK_LISTS = (
    *[("<ul>{}</ul>", "<li>{}</li>")] * 3,
    ("{}", "{} | "),
    ("{}", "<p>{}</p>"),
    ("{}", "<div>{}</div>"),
)
_BYLINES = (
    "<div>{} says:</div>",
    "<b>{}</b>",
    "<h4>{}</h4>",
    "<p><a>{}</a> wrote</p>",
    "<cite>{}</cite>",
    "",
)
_CONTROLS = (
    "<label>{}</label><input>",
    "<button>{}</button>",
    "<select><option>{}</select>",
    "<textarea>{}</textarea>",
    "<fieldset><legend>{}</legend></fieldset>",
)
_QUOTE_AND_CODE_BLOCKS = (
    "<blockquote>{}</blockquote>",
    "<blockquote><p>{}</blockquote>",
    "<pre>{}</pre>",
    "<pre><code>{}</code></pre>",
    "<figure><figcaption>{}</figure>",
)

# Tags and class names that identify a block unambiguously.
_BOILERPLATE_CUES = frozenset(
    "nav aside footer dialog .menu .sidebar .footer .ad .advert .cookie .comment .comments".split()
)
_MAIN_CONTENT_CUES = frozenset({"article", "main"})
_TEXT_TAGS = frozenset("p h1 h2 h3 h4 blockquote pre".split())


def label_from_markup(block: Block) -> int:
    """Infer a block's label from its tags and class names.

    Return ``FURNITURE`` for a block under a boilerplate cue and outside any ``article`` or ``main`` element,
    ``MAIN`` for plain text directly inside such an element with no boilerplate cue, and ``UNKNOWN`` otherwise.
    """
    element = block.element.block
    if not block.element.path.isdisjoint(_BOILERPLATE_CUES):
        return FURNITURE if element.path.isdisjoint(_MAIN_CONTENT_CUES) else UNKNOWN
    is_plain_text = element.own <= _TEXT_TAGS and block.link_share < 0.5
    return (
        MAIN
        if is_plain_text and element.parent and element.parent.tag in _MAIN_CONTENT_CUES
        else UNKNOWN
    )


class SyntheticLayoutGenerator:
    """Generates labelled synthetic pages filled with spans sampled from ``words``."""

    def __init__(self, words: list[str], seed: int) -> None:
        self._random = Random(seed)
        self._words = [html.escape(word) for word in words]
        self._nonsense = [
            self._made_up_word() + self._pick(*[""] * 8, ",", ".")
            for _ in range(20_000)
        ]
        self._pool = self._nonsense
        self._tag_chance = 1.0
        self._name_chance = 1.0

    def labelled_page(self) -> tuple[Page, list[int]]:
        page = Page.parse(self.html())
        return page, [
            int(block.element.path & LABEL_MARKERS == {f".{_MAIN_MARK}"})
            for block in page.blocks
        ]

    def html(self) -> str:
        self._pool = (
            self._words
            if len(self._words) > 500 and self._chance(0.8)
            else self._nonsense
        )
        self._tag_chance, self._name_chance = self._pick(*_STYLES)
        trailing_html = self._some(
            {
                self._menu: 0.25,
                self._advert: 0.2,
                self._sidebar: 0.25,
                self._comments: 0.5,
                self._form: 0.25,
            }
        )
        content = (
            self._article(trailing_html)
            if self._chance(0.25)
            else self._article("") + trailing_html
        )
        if self._chance(0.5):
            content = self._box(PageSection("main", ARTICLE.names), content, mark="")
        columns = [
            self._some({self._sidebar: 0.2}),
            content,
            self._some({self._sidebar: 0.5, self._advert: 0.15}),
        ]
        top = self._some(
            {
                self._notice: 0.3,
                self._header: 0.6,
                self._menu: 0.8,
                self._form: 0.15,
                self._advert: 0.4,
            }
        )
        bottom = self._some({self._footer: 0.85, self._notice: 0.2})

        if not self._tag_chance and self._chance(0.25):
            body = self._grid(top, columns, bottom)
        elif self._chance(0.2):
            body = self._wrapped(
                top
                + self._box(
                    PageSection("main", "main content"), "".join(columns), mark=""
                )
                + bottom
            )
        else:
            body = self._wrapped(top + self._wrapped("".join(columns)) + bottom)
        return self._pick(
            *["<html><body>{}"] * 30, "<html><body><form>{}", "<body>{}", "{}"
        ).format(body)

    def _grid(self, top: str, columns: list[str], bottom: str) -> str:
        """Render a table-based layout, whose cells may contain boilerplate without any wrapping markup."""
        if self._chance(0.5):
            top, bottom = self._lines(HEADER, 1, 8) * self._chance(0.6), self._lines(
                FOOTER, 2, 30
            )
            columns = [self._links(2), *columns[1:]]
        rows = [
            f"<tr>{''.join(f'<td>{cell}</td>' for cell in cells)}</tr>"
            for cells in ([top], columns, [bottom])
        ]
        return (
            f"<table>{''.join(rows)}</table>"
            if self._chance(0.7)
            else f"{top}<table>{rows[1]}</table>{bottom}"
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _pick(self, *choices):
        return self._random.choice(choices)

    def _count(self, min_count: int, max_count: int) -> int:
        """Sample a count from a log-uniform distribution, so smaller counts are more likely."""
        return int(min_count * ((max_count + 1) / min_count) ** self._random.random())

    def _many(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(render() for _ in range(self._count(min_count, max_count)))

    def _some(self, probabilities: dict[Callable[[], str], float]) -> str:
        return "".join(
            render()
            for render, probability in probabilities.items()
            if self._chance(probability)
        )

    def _made_up_word(self) -> str:
        return "".join(
            self._random.choices(string.ascii_lowercase, k=self._random.randint(3, 9))
        )

    def _prose(self, min_words: int, max_words: int) -> str:
        """Sample a span of words, usually ending it with a full stop if ``max_words`` exceeds 12."""
        count = self._count(min_words, max_words)
        start = self._random.randrange(len(self._pool) - count)
        return " ".join(self._pool[start : start + count]).rstrip(".,") + "." * (
            max_words > 12 and self._chance(0.85)
        )

    def _phrase(self, section: PageSection, min_words: int, max_words: int) -> str:
        phrase = self._pick(*section.phrases.split("|"))
        return self._pick(
            phrase,
            self._prose(min_words, max_words),
            f"{phrase} {self._prose(min_words, max_words)}",
        )

    def _wrapped(self, inner: str, names: list[str] = _GENERIC_CLASS_NAMES) -> str:
        while self._chance(0.3):
            tag = "section" if self._chance(0.2 * self._tag_chance) else "div"
            inner = f'<{tag} class="{self._pick(*names) if self._chance(self._name_chance) else ""}">{inner}</{tag}>'
        return inner

    def _box(
        self,
        section: PageSection,
        inner: str,
        mark: str = _FURNITURE_MARK,
        tells: bool = False,
    ) -> str:
        """Wrap ``inner`` in a container for ``section``. Setting ``tells`` forces a semantic tag or class name."""
        tag = "section" if self._chance(0.3 * self._tag_chance) else "div"
        class_name = ""
        if section.tags and self._chance(
            self._tag_chance * (0.2 if section in (NOTICE, ADVERT) else 0.95)
        ):
            tag = self._pick(*section.tags.split())
            tells = False
        elif self._chance(0.85 * self._tag_chance):
            tells = True
        neutral_names = (
            _SHARED_CLASS_NAMES if mark == _FURNITURE_MARK else _GENERIC_CLASS_NAMES
        )
        if tells or self._chance(self._name_chance):
            class_name = self._pick(
                *section.names.split()
            ) + f"-{self._pick(*neutral_names)}" * self._chance(0.4)
        return f'<{tag} class="{class_name} {mark}">{self._wrapped(inner, neutral_names)}</{tag}>'

    def _lines(self, section: PageSection, max_lines: int, max_words: int) -> str:
        def make_line() -> str:
            return self._phrase(
                section, 4, max_words
            ) + f" <a>{self._phrase(MENU, 1, 3)}</a>" * self._chance(0.25)

        tag = self._pick("p", "p", "div", "span")
        return (
            make_line()
            if self._chance(0.4)
            else self._many(1, max_lines, lambda: f"<{tag}>{make_line()}</{tag}>")
        )

    def _links(self, max_words: int) -> str:
        wrapper, item = self._pick(*_LINK_LISTS)
        return wrapper.format(
            self._many(
                2, 8, lambda: item.format(f"<a>{self._phrase(MENU, 1, max_words)}</a>")
            )
        )

    def _heading(self, text: str) -> str:
        tag = self._pick("h2", "h2", "h3", "h3", "h4", "h5", "h6")
        return f"<{tag}>{text}</{tag}>"

    def _menu(self) -> str:
        return self._box(MENU, self._links(2))

    def _header(self) -> str:
        title = self._pick("<h1>{}</h1>", "<div>{}</div>", "<a>{}</a>").format(
            self._phrase(HEADER, 1, 4)
        )
        return self._box(
            HEADER,
            title
            + self._lines(HEADER, 1, 16) * self._chance(0.4)
            + self._some({self._menu: 0.5}),
        )

    def _footer(self) -> str:
        return self._box(
            FOOTER, self._links(3) * self._chance(0.4) + self._lines(FOOTER, 3, 50)
        )

    def _notice(self, tells: bool = False) -> str:
        button = (
            f"<button>{self._pick('Accept', 'OK', 'Close', self._prose(1, 2))}</button>"
            * self._chance(0.5)
        )
        return self._box(NOTICE, self._lines(NOTICE, 2, 60) + button, tells=tells)

    def _advert(self, tells: bool = False) -> str:
        text = (
            f"<a>{self._prose(3, 16)}</a>"
            if self._chance(0.25)
            else self._lines(ADVERT, 2, 50)
        )
        return self._box(ADVERT, text, tells=tells)

    def _form(self, tells: bool = False) -> str:
        fields = self._many(
            1, 3, lambda: self._pick(*_CONTROLS).format(self._phrase(FORM, 1, 4))
        )
        return self._box(
            FORM, self._lines(FORM, 1, 30) * self._chance(0.5) + fields, tells=tells
        )

    def _sidebar(self, tells: bool = False) -> str:
        tag = "article" if self._chance(0.3 * self._tag_chance) else "div"

        def make_teaser() -> str:
            return f"<{tag}>{self._heading(f'<a>{self._prose(3, 10)}</a>')}<p>{self._prose(8, 40)}</p></{tag}>"

        def make_widget() -> str:
            make_links = partial(self._links, 10)
            make_text = partial(self._lines, SIDEBAR, 3, 70)
            render = self._pick(
                make_links,
                make_links,
                make_text,
                partial(self._many, 1, 4, make_teaser),
                self._advert,
            )
            return (
                self._heading(self._phrase(SIDEBAR, 1, 3)) * self._chance(0.6)
                + render()
            )

        return self._box(SIDEBAR, self._many(1, 3, make_widget), tells=tells)

    def _comments(self) -> str:
        tag = self._pick(
            "div", "div", "li", "article" if self._tag_chance else "div", "blockquote"
        )
        class_name = (
            self._pick("comment", "comment", "reply", "item", "")
            if self._chance(self._name_chance)
            else ""
        )
        byline = self._pick(*_BYLINES)
        reply = "<a>Reply</a>" * self._chance(0.3)

        def make_comment() -> str:
            text = self._many(1, 2, lambda: f"<p>{self._prose(5, 110)}</p>")
            return f'<{tag} class="{class_name}">{byline.format(self._prose(1, 2))}{text}{reply}</{tag}>'

        comments = self._many(1, 9, make_comment)
        heading = self._heading(self._phrase(COMMENTS, 1, 2)) * self._chance(0.7)
        return self._box(
            COMMENTS, heading + (f"<ol>{comments}</ol>" if tag == "li" else comments)
        )

    def _listing(self) -> str:
        outer, inner = self._pick(
            ("ul", "li"), ("ol", "li"), ("dl", "dd"), ("dl", "dt")
        )
        return f"<{outer}>{self._many(2, 6, lambda: f'<{inner}>{self._prose(1, 25)}</{inner}>')}</{outer}>"

    def _table(self) -> str:
        cell_tag = self._pick("td", "td", "th")
        row_group = self._pick("", "<tbody>", "<thead>")
        rows = self._many(
            1,
            3,
            lambda: "<tr>"
            + self._many(2, 3, lambda: f"<{cell_tag}>{self._prose(1, 8)}"),
        )
        return f"<table>{row_group}{rows}</table>"

    def _set_off(self) -> str:
        return self._pick(*_QUOTE_AND_CODE_BLOCKS).format(self._prose(4, 50))

    def _interruption(self) -> str:
        return self._pick(
            self._advert, self._advert, self._sidebar, self._notice, self._form
        )(tells=True)

    def _text(self) -> str:
        """Render an article body as sections of paragraphs or, occasionally, many short verse-like lines."""
        name = (
            self._pick(*_TEXT_CLASS_NAMES)
            if self._chance(0.2 * self._name_chance)
            else ""
        )
        template = self._pick(
            *[f'<p class="{name}">{{}}</p>'] * 8,
            f'<div class="{name}">{{}}</div>',
            "{}<br><br>",
        )
        extras = {
            self._listing: 0.07,
            self._table: 0.04,
            self._set_off: 0.08,
            self._interruption: 0.08,
        }

        def make_paragraph(text: str) -> str:
            inline_tag = self._pick("b", "i", "em", "strong", "span", "font", "code")
            return template.format(
                f"<{inline_tag}>{text}</{inline_tag}>" if self._chance(0.1) else text
            )

        def make_passage() -> str:
            text = self._prose(
                *self._pick(*[(10, 130)] * 16, *[(1, 13)] * 3, (100, 400))
            )
            link = (
                f" <a>{self._prose(1, 8)}</a> {self._prose(1, 30)}"
                if self._chance(0.2)
                else ""
            )
            return make_paragraph(text + link) + self._some(extras | {self._menu: 0.02})

        def make_section() -> str:
            return self._heading(self._prose(1, 9)) * self._chance(0.3) + self._many(
                1, 5, make_passage
            )

        if self._chance(0.1):
            max_len = self._count(1, 8)
            return self._many(
                1, 60, lambda: make_paragraph(self._prose(1, max_len))
            ) + self._some({make_section: 0.5})
        wrapper = self._pick(*["{}"] * 6, "<section>{}</section>", "<div>{}</div>")
        return self._many(1, 4, lambda: wrapper.format(make_section()))

    def _article(self, tail: str) -> str:
        tag = self._pick("h1", "h1", "h1", "h2")
        class_name = self._pick("title", "headline", "entry-title", "post-title")
        class_name *= self._chance(0.3 * self._name_chance)
        title = (
            f'<{tag} class="{class_name} {_MAIN_MARK}">{self._prose(1, 13)}</{tag}>'
            * self._chance(0.85)
        )
        text = (
            self._box(PageSection("", ARTICLE.names), self._text(), mark="")
            if self._chance(0.25)
            else self._text()
        )
        if self._chance(0.08):
            return title + self._box(ARTICLE, text + tail, _MAIN_MARK)
        if self._chance(0.2):
            title = self._box(
                PageSection("header", "entry-header post-header article-head"),
                title,
                mark="",
            )
        return self._box(
            ARTICLE,
            title + text + self._some({self._footer: 0.1 * self._tag_chance}) + tail,
            _MAIN_MARK,
        )
