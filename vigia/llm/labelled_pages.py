"""Synthetic pages labelled with their main text, used to train the default block classifier.

Each page surrounds an article of random length with boilerplate. Sections are marked by semantic tags, by class
names, partially or not at all. The classifier uses word and link counts rather than content, so the words are filler.
"""

from random import Random

# The opening tag that each layout uses for each page section.
_LAYOUTS = (
    {
        "top": "header",
        "menu": "nav",
        "story": "article",
        "side": "aside",
        "bottom": "footer",
    },
    {
        "top": 'div id="masthead"',
        "menu": 'div class="menu"',
        "story": 'div class="post"',
        "side": 'div id="sidebar"',
    },
    {"story": "main"},
    {"story": 'div id="content"', "menu": "nav"},
    {"menu": "nav", "side": "aside", "bottom": "footer"},
    {},
)
_BOILERPLATE_ELEMENTS = (
    'div class="ad"',
    'div class="cookie-notice"',
    'section id="comments"',
    "form",
    "aside",
)


def _wrap(opening_tag: str, inner_html: str) -> str:
    return f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>"


class _PageGenerator:
    def __init__(self, seed: int):
        self._random = Random(seed)
        self._style = _LAYOUTS[seed % len(_LAYOUTS)]

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{self._random.randrange(10**6)}"
            for _ in range(self._random.randint(min_words, max_words))
        )

    def _links(self, max_words: int) -> str:
        items = (
            _wrap('a href="/"', self._words(1, max_words))
            for _ in range(self._random.randint(3, 6))
        )
        return _wrap("ul", "".join(_wrap("li", item) for item in items))

    def _part(self, section: str, inner_html: str) -> str:
        return _wrap(self._style.get(section, "div"), inner_html)

    def _aside_text(self, section: str) -> str:
        """Generate a boilerplate paragraph, kept short unless markup distinguishes it from the article."""
        return _wrap(
            "p", self._words(2, 60 if {section, "story"} & self._style.keys() else 9)
        )

    def _insert(self) -> str:
        return _wrap(
            self._random.choice(_BOILERPLATE_ELEMENTS), _wrap("p", self._words(1, 70))
        )

    def _paragraph(self, min_words: int, max_words: int) -> tuple[str, str]:
        text = self._words(min_words, max_words)
        if self._random.random() < 0.7:
            return _wrap("p", text), text
        link = self._words(1, 4)
        return _wrap("p", f'{text} <a href="/">{link}</a>'), f"{text} {link}"

    def _sometimes(self, probability: float) -> bool:
        return self._random.random() < probability

    def _article(self) -> list[tuple[str, str]]:
        """Generate an article as (markup, text) pairs. Only explicitly marked articles can consist of very short blocks."""
        headline = self._words(1, 12)
        subheading = self._words(1, 6)
        source = self._words(1, 8)
        headline_html = (
            _wrap('a href="/"', headline) if self._sometimes(0.3) else headline
        )
        is_marked = "story" in self._style
        blocks = [(_wrap("h1", headline_html), headline)] * self._sometimes(0.7)
        for section in range(self._random.randint(1, 4)):
            blocks += [(_wrap("h2", subheading), subheading)] * (section == 2)
            blocks += [(_wrap("p", _wrap('a href="/"', source)), source)] * (
                section == 3 and is_marked
            )
            n_short_paragraphs = self._random.randint(
                0, 4 if is_marked else min(section, 1)
            )
            blocks += [self._paragraph(1, 8) for _ in range(n_short_paragraphs)]
            blocks += [
                self._paragraph(
                    1 if is_marked else 15, self._random.choice([20, 40, 120])
                )
            ]
        return blocks

    def page(self) -> tuple[str, str]:
        markup, texts = map(list, zip(*self._article()))
        markup.insert(
            self._random.randint(1, len(markup)), self._insert() * self._sometimes(0.6)
        )
        above = [
            self._part("top", self._aside_text("top")),
            self._part("menu", self._links(2)),
            self._insert(),
        ]
        below = [
            self._part("side", self._aside_text("side")),
            self._part("side", self._links(8) + self._aside_text("side")),
            self._part("bottom", self._links(3) + self._aside_text("bottom")),
        ]
        before, after = (
            "".join(part for part in parts if self._sometimes(0.6))
            for parts in (above, below)
        )
        article = self._part(
            "story", "".join(markup) + self._links(6) * self._sometimes(0.3)
        )
        return _wrap("html", _wrap("body", before + article + after)), "\n".join(texts)


def generate_labelled_pages(count: int = 300) -> list[tuple[str, str]]:
    """Generate deterministic (HTML, main text) pairs, with one block per line of the main text."""
    return [_PageGenerator(seed).page() for seed in range(count)]
