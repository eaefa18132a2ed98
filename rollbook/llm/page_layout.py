"""Parse a web page into text blocks within scored containers.

Like a browser, the parser tolerates malformed HTML. It runs in linear time regardless of errors or
nesting depth. Boilerplate (`is_furniture`) is anything marked as a menu, ad, notice or similar.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from string import digits

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART_PATTERN = re.compile("[A-Za-z0-9]+")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Short numbers in a class name or ID (`col-8`) describe the layout; longer ones are page-specific.
_SERIAL_NUMBER_PATTERN = re.compile(r"\d{3,}")

# HTML tags, grouped by how the parser handles them.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe".split()
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr picture "
    "q ruby s samp select small span strike strong sub sup svg time tt u var".split()
)
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_PROSE_TAGS = _HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary table tbody tfoot "
    "th thead tr ul".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(
    _HEADING_TAGS, _HEADING_TAGS
)

# Tags, ARIA roles and words in class names or IDs that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer header label menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# Class name prefixes that describe an element's contents or topic rather than its role.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

# Prose counts fully toward its own container's score and is halved at each ancestor container.
_DECAY = 0.5
# Large enough for an <article> or the headline's container to outrank the body text inside it.
_LANDMARK_BONUS = 2.5
# A list or container with at least this many links and a high link density is treated as a menu.
_MENU_LINKS = 3
_MENU_LINK_SHARE = 0.8


class Element:
    """An HTML element. `step` is its path segment: tag, classes and ID, normalized across pages."""

    def __init__(self, tag: str, attributes: str, parent: "Element | None"):
        self.tag = tag
        self.parent = parent
        self.step = tag
        self.classes = []
        self.block = parent.block if tag in _INLINE_TAGS else self
        self.is_furniture = tag in _BOILERPLATE_TAGS
        self.may_wrap = False
        self.in_code = tag in ("pre", "code") or parent is not None and parent.in_code
        if attributes or tag == "form":
            self._read_attributes(attributes)
        is_inline = tag in _INLINE_TAGS
        self.in_link = (
            tag == "a" and "href" in attributes.lower() or is_inline and parent.in_link
        )
        self.is_muted = is_inline and (self.is_furniture or parent.is_muted)
        self.prose = self.link_text = self.links = self.score = 0
        self.holds_landmark = self.holds_headline = False

    def _read_attributes(self, raw_attrs: str) -> None:
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        self.classes = attrs.get("class", "").split()
        names = [
            name for name in self.classes if not name.startswith(_MODIFIER_PREFIXES)
        ]
        names += attrs.get("id", "").split()
        self.step = ".".join(
            [
                self.tag,
                *sorted({_SERIAL_NUMBER_PATTERN.sub("#", name) for name in names}),
            ]
        )
        self.is_furniture |= (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or attrs.get("role") in _BOILERPLATE_ROLES
            or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
        )
        if not (
            self.is_furniture
            or self.in_code
            or self.tag == "main"
            or self.tag in _HEADING_TAGS
        ):
            self.may_wrap = self.tag == "form" or not _BOILERPLATE_WORDS.isdisjoint(
                _words(names)
            )
            self.is_furniture = self.may_wrap

    def continues_in(self, other: "Element") -> bool:
        """Return whether `other` is a matching sibling that continues this element's content.

        An article may span siblings with the same classes; a generic tag alone is too weak a signal.
        """
        if self.tag == "article" or not (self.classes or self.tag == "section"):
            return False
        is_matching_sibling = (
            other.outer is self.outer and other.classes == self.classes
        )
        return is_matching_sibling and not other.is_furniture

    @property
    def outer(self) -> "Element":
        return self.parent.block

    @property
    def merit(self) -> float:
        num_landmarks = (self.tag == "article") + (
            self.holds_headline and self.parent is not None
        )
        return self.score * _LANDMARK_BONUS**num_landmarks

    @property
    def path(self) -> str:
        steps, element = [], self
        while element.parent is not None:
            steps.append(element.step)
            element = element.outer
        return " ".join(reversed(steps))


class Page:
    """A parsed page: its block-level elements in document order and their text blocks."""

    def __init__(self, html: str):
        self._root = Element("body", "", None)
        self._elements, self._blocks = [self._root], []
        self._open = self._root
        self._open_by_tag = defaultdict(list)
        self._pending = []
        self._read(html)
        self._mark_furniture()
        self._score()

    def best_path(self) -> str | None:
        """Return the path of the most likely article container, or None if there is no prose."""
        best = self._best()
        return best.path if best.score else None

    def main_text(self, paths: list[str]) -> str:
        """Return the text under the first matching path, or else the highest-scoring container."""
        matches = next(filter(None, map(self._find, paths)), None) or [self._best()]
        best = max(
            matches, key=lambda element: (not element.is_furniture, element.merit)
        )
        content = {best, *filter(best.continues_in, matches)}
        headline_scope = content - {self._root}
        for element in self._elements[1:]:
            if element.outer in content and not element.is_furniture:
                content.add(element)
            # The article's own header is also excluded, except for its headline.
            if element.outer in headline_scope and (
                not element.is_furniture or "header" in element.step
            ):
                headline_scope.add(element)
        return "\n".join(
            text
            for block, text in self._blocks
            if block in content or block.tag == "h1" and block in headline_scope
        )

    def _best(self) -> Element:
        candidates = {self._root: None}
        for element in self._elements[1:]:
            if element.outer in candidates and not element.is_furniture:
                candidates[element] = None
        containers = (
            element
            for element in reversed(candidates)
            if element.tag not in _PROSE_TAGS
        )
        return max(containers, key=lambda element: element.merit)

    def _find(self, path: str) -> list[Element]:
        steps = path.split()
        match_depths = {self._root: 0}
        for element in self._elements[1:]:
            depth = match_depths.get(element.outer, len(steps))
            if depth < len(steps) and element.step == steps[depth]:
                match_depths[element] = depth + 1
        return [
            element for element, depth in match_depths.items() if depth == len(steps)
        ]

    def _mark_furniture(self) -> None:
        """Flag menus as boilerplate and unflag main content wrappers with boilerplate-like names."""
        total_prose_length = sum(element.prose for element in self._elements)
        for element in reversed(self._elements[1:]):
            text_length = element.prose + element.link_text
            is_menu_candidate = (
                element.tag in ("ul", "ol") or element.tag not in _PROSE_TAGS
            )
            if element.holds_landmark:
                element.is_furniture &= not (
                    element.may_wrap and 2 * element.prose > total_prose_length
                )
            elif is_menu_candidate and element.links >= _MENU_LINKS:
                element.is_furniture |= (
                    element.link_text >= _MENU_LINK_SHARE * text_length
                )
            parent_block = element.outer
            parent_block.holds_landmark |= element.holds_landmark or element.tag in (
                "h1",
                "main",
            )
            parent_block.prose += element.prose
            if not element.is_furniture:
                parent_block.link_text += element.link_text
                parent_block.links += element.links

    def _score(self) -> None:
        for element in reversed(self._elements[1:]):
            if not element.is_furniture:
                parent_block = element.outer
                parent_block.score += element.score * (
                    1 if element.tag in _PROSE_TAGS else _DECAY
                )
                parent_block.holds_headline |= (
                    element.holds_headline or element.tag == "h1"
                )

    def _read(self, html: str) -> None:
        for text, is_end_tag, tag, attributes in _tokenize_html(html):
            if text and not self._open.is_muted:
                self._add_text(unescape(text))
            if tag in (None, "html", "head", "body"):
                continue
            if tag == "br":
                self._pending.append(" ")
            elif tag == "hr":
                self._end_block()
            elif is_end_tag:
                self._end_element(tag)
            elif tag not in _VOID_TAGS:
                self._start_element(tag, attributes)
        self._end_block()

    def _add_text(self, text: str) -> None:
        self._pending.append(text)
        block = self._open.block
        text_length = len(text.strip())
        if self._open.in_link:
            block.link_text += text_length
            block.links += text_length > 0
        else:
            block.prose += text_length
            block.score += text_length

    def _start_element(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE_TAGS:
            if self._open.is_muted and tag not in _PROSE_TAGS:
                return
            self._end_block()
            while (
                self._open.block.tag == "p"
                or self._open.block.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(self._open.block)
        elif tag == "svg" and attributes.endswith("/"):
            return
        self._open = Element(tag, attributes, self._open)
        self._open_by_tag[tag].append(self._open)
        if tag not in _INLINE_TAGS:
            self._elements.append(self._open)

    def _end_element(self, tag: str) -> None:
        """Handle an end tag. Unmatched tags are ignored, and inline tags never close a block."""
        if open_elements := self._open_by_tag[tag]:
            if tag not in _INLINE_TAGS:
                self._end_block()
            if tag not in _INLINE_TAGS or open_elements[-1].block is self._open.block:
                self._close(open_elements[-1])

    def _close(self, element: Element) -> None:
        while self._open is not element.parent:
            self._open = self._open_by_tag[self._open.tag].pop().parent

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            self._blocks.append((self._open.block, text))
        self._pending.clear()


def _words(names: list[str]) -> Iterator[str]:
    """Yield lowercase words from class names and IDs, skipping generated names such as `c3ad9f`."""
    for part in _NAME_PART_PATTERN.findall(" ".join(names)):
        if part.rstrip(digits).isalpha():
            yield from map(str.lower, _NAME_WORD_PATTERN.findall(part))


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str | None, str]]:
    """Yield each tag with its preceding text, skipping raw text content such as scripts."""
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        slash, name, attributes = match.groups()
        tag = name and name.lower()
        text = html[position : match.start()]
        position = match.end()
        if tag in _RAW_TEXT_END_PATTERNS and not slash:
            tag, position = (
                None,
                _RAW_TEXT_END_PATTERNS[tag].search(html, position).start(),
            )
        yield text, bool(slash), tag, attributes
    yield html[position:], False, None, ""
