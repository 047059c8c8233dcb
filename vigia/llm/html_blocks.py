"""Split a web page into a flat list of text blocks with shallow features (based on Kohlschütter et al., 2010)."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading",
    "in_furniture",
    "in_article",
    "beside_article",
)

# Inline tags continue the current block, void tags have no content, and the text of ignored tags is dropped.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark math nobr"
    " picture q rp rt ruby s samp script small source span strike strong style sub sup svg time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements with an optional end tag, mapped to the parents within which a new one implicitly closes the previous one.
_IMPLICIT_CLOSE_SCOPES = {
    "li": {"ul", "ol", "menu"},
    "dd": {"dl"},
    "dt": {"dl"},
    "td": {"tr"},
    "th": {"tr"},
    "tr": {"table"},
}

# Tags and class, id or role keywords that identify boilerplate and article content.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice"
    " pager pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe"
    " toolbar topbar widget".split()
)
_ARTICLE_TAGS = {"article", "main"}
_ARTICLE_WORDS = {"article", "articlebody", "content", "entry", "main", "post", "story"}

# Classes that describe the surrounding layout or the article's topics rather than the element itself.
_INDIRECT_CLASS = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LETTERS = re.compile("[a-z]+")


@dataclass
class _Element:
    """An open element and its flags, including those inherited from its ancestors."""

    tag: str = ""
    unseen: bool = False
    linked: bool = False
    heading: bool = False
    furniture: bool = False
    article: bool = False

    def child(self, tag: str, attributes: dict[str, str]) -> "_Element":
        keywords = set()
        if attributes and tag not in _HEADINGS and tag not in ("html", "body"):
            attribute_text = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            keywords = set(
                _LETTERS.findall(_INDIRECT_CLASS.sub("", attribute_text.lower()))
            )
        boilerplate_markers = (keywords & _BOILERPLATE_WORDS) | (
            {tag} & _BOILERPLATE_TAGS
        )
        # A header inside an article holds its headline, and the main element never inherits the boilerplate flag.
        is_boilerplate = bool(
            boilerplate_markers - {"header"} if self.article else boilerplate_markers
        )
        inherits_boilerplate = (
            self.furniture and tag != "main" and attributes.get("role") != "main"
        )
        hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        return _Element(
            tag,
            self.unseen or tag in _IGNORED_TAGS or bool(hidden),
            self.linked or (tag == "a" and "href" in attributes),
            self.heading or tag in _HEADINGS,
            is_boilerplate or inherits_boilerplate,
            self.article or tag in _ARTICLE_TAGS or bool(keywords & _ARTICLE_WORDS),
        )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[dict] = []
        self._stack = [_Element()]
        self._open = Counter()
        self._pieces = []

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if self._breaks_text(tag):
            self._end_block()
            self._close("p")
        if tag in _IMPLICIT_CLOSE_SCOPES and self._open[tag]:
            scope_tags = _IMPLICIT_CLOSE_SCOPES[tag] | {tag}
            if (
                next(
                    element.tag
                    for element in reversed(self._stack)
                    if element.tag in scope_tags
                )
                == tag
            ):
                self._close(tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._stack.append(
                self._stack[-1].child(
                    tag, {name: value or "" for name, value in attributes}
                )
            )
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._breaks_text(tag):
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pieces.append((data, self._stack[-1]))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` sections as browsers do; the standard parser raises on most of them."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Discard any truncated trailing tag or comment and flush the last block."""
        if re.match("<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _breaks_text(self, tag: str) -> bool:
        """Return whether ``tag`` ends the current block. Tags inside ignored elements, such as icons or buttons, do not."""
        return tag not in _INLINE_TAGS and not (
            self._stack[-1].unseen and any(map(self._open.get, _IGNORED_TAGS))
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements inside it."""
        target_count = self._open[tag] - 1
        while 0 <= target_count < self._open[tag]:
            self._open[self._stack.pop().tag] -= 1

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if words := "".join(data for data, _ in fragments).split():
            non_blank = [
                (len(data.strip()), element)
                for data, element in fragments
                if not data.isspace()
            ]
            link_chars = sum(size for size, element in non_blank if element.linked)
            self.blocks.append(
                {
                    "text": " ".join(words),
                    "words": len(words),
                    "link_density": link_chars / sum(size for size, _ in non_blank),
                    "heading": int(all(element.heading for _, element in non_blank)),
                    "in_furniture": int(
                        all(element.furniture for _, element in non_blank)
                    ),
                    "in_article": int(all(element.article for _, element in non_blank)),
                }
            )


def extract_text_blocks(html: str) -> list[dict]:
    """Return the ``text`` and ``FEATURES`` of every visible block of a page, in document order."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    blocks = parser.blocks
    padding = {"words": 0, "link_density": 0.0}
    has_article = any(
        block["in_article"] and not block["in_furniture"] for block in blocks
    )
    for previous, block, following in zip(
        [padding, *blocks], blocks, [*blocks[1:], padding]
    ):
        block["beside_article"] = int(has_article and not block["in_article"])
        for feature in padding:
            block[f"previous_{feature}"], block[f"next_{feature}"] = (
                previous[feature],
                following[feature],
            )
    return blocks
