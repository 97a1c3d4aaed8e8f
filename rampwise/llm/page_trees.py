"""Parse an HTML page into a tree of container nodes (`branches`) and their text blocks.

A node's ID is a hash of its site and its path from the root. The same part of a site's template
therefore has the same ID on every page, which allows the page trees to be merged.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
import xxhash

_FEATURE = pa.struct([("digest", pa.int32()), ("chars", pa.int32())])
_TREE_NODE = pa.struct(
    [
        ("node", pa.int64()),
        ("parent", pa.int32()),
        ("style", pa.int32()),
        ("trust", pa.float32()),
    ]
    + [("in_article", pa.bool_()), ("features", pa.list_(_FEATURE))]
)
_BLOCK = pa.struct([("branch", pa.int32()), ("text", pa.string())])
PAGE_TREE = pa.struct(
    [("branches", pa.list_(_TREE_NODE)), ("blocks", pa.list_(_BLOCK))]
)

# HTML tags grouped by role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "article center details div dl main ol section table td ul".split()
)
_PARAGRAPH_TAGS = set(
    """address blockquote caption dd dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr
    legend li p pre summary th tr""".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _PARAGRAPH_TAGS
# Open elements that a start tag implicitly closes, unless another block element is in between.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}
_NAMING_ATTRIBUTES = ("id", "class", "role", "itemprop")
# Keywords in those attributes that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo related replies reply respond search share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMBERED_NAME = re.compile(r"(?<![^\s_-])(?=[^\s_-]*\d)[^\s_-]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# HTMLParser fails on marked sections and on very long numeric character references.
_MARKED_SECTION, _ENDLESS_NUMBER = re.compile(r"<!\["), re.compile(r"&#\d{100,};?")


def _digest(text: str) -> int:
    return xxhash.xxh32_intdigest(text.encode()) >> 1


@dataclass(slots=True)
class _TreeNode:
    tag: str
    number: int
    parent: int
    node: int
    label: str = ""
    is_article: bool = False
    marks: frozenset[str] = frozenset()
    children: list[str] = field(default_factory=list)
    namesakes: Counter = field(default_factory=Counter)
    features: dict[int, int] = field(default_factory=dict)
    chars: int = 0
    link_chars: int = 0


class _PageParser(HTMLParser):
    """Parser that collects tree nodes and text blocks, tolerating unclosed and unmatched tags."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self, site: str):
        super().__init__()
        self.branches = [
            _TreeNode("body", 0, -1, xxhash.xxh64_intdigest(site.encode()) >> 1)
        ]
        self.blocks: list[tuple[int, str]] = []
        # Stack of open block elements and ignored elements, as (tag, node, is_ignored).
        self._open = [("", self.branches[0], False)]
        self._open_tags = Counter()
        # Stack depth at which the current link was opened; 0 outside links.
        self._link_depth = 0
        self._text: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1][2]:
            self._end_implied(tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag in ("html", "head", "body"):
            self.handle_endtag("title")
        elif tag not in _VOID_TAGS:
            self._open_element(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                continue

    def handle_data(self, data: str) -> None:
        _, node, is_ignored = self._open[-1]
        if not is_ignored:
            self._text.append(data)
            if self._link_depth:
                node.link_chars += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_block()

    def _open_element(self, tag: str, attrs: dict[str, str]) -> None:
        _, node, is_ignored = self._open[-1]
        is_hidden = (
            "hidden" in attrs
            or "style" in attrs
            and _HIDDEN_STYLE.search(attrs["style"])
        )
        if is_ignored or is_hidden or tag in _IGNORED_TAGS:
            is_ignored = True
        elif tag in _BLOCK_TAGS:
            node.children.append(tag)
            names = " ".join(attrs[key] for key in _NAMING_ATTRIBUTES if key in attrs)
            if tag in _CONTAINER_TAGS or names:
                node = self._new_branch(node, tag, names)
        else:
            if tag == "a" and "href" in attrs:
                self._link_depth = len(self._open)
            return
        self._open.append((tag, node, is_ignored))
        self._open_tags[tag] += 1

    def _new_branch(self, parent: _TreeNode, tag: str, names: str) -> _TreeNode:
        """Add a child node. Its path omits names with digits, as they vary between pages."""
        words = {
            word.lower() for word in _NAME_WORD.findall(_NUMBERED_NAME.sub("", names))
        }
        label = " ".join([tag, *sorted(words)])
        parent.namesakes[label] += 1
        path_segment = f"{label} {parent.namesakes[label]}".encode()
        node_id = xxhash.xxh64_intdigest(path_segment, parent.node) >> 1
        is_article = tag in ("article", "main") or names in ("main", "articleBody")
        markers = frozenset(words & _BOILERPLATE_KEYWORDS | {tag} & _BOILERPLATE_TAGS)
        self.branches.append(
            _TreeNode(
                tag,
                len(self.branches),
                parent.number,
                node_id,
                label,
                is_article,
                markers,
            )
        )
        return self.branches[-1]

    def _end_implied(self, tag: str) -> None:
        self._end_block()
        self.handle_endtag("p")
        while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
            self._close_innermost()

    def _close_innermost(self) -> str:
        tag, _, is_ignored = self._open[-1]
        if tag in _BLOCK_TAGS and not is_ignored:
            self._end_block()
        self._open.pop()
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            node = self._open[-1][1]
            node.features[_digest(text)] = len(text)
            node.chars += len(text)
            self.blocks.append((node.number, text))
        self._text.clear()


def parse_page_tree(html: str, site: str, use_markup: bool = True) -> tuple[list, list]:
    """Parse HTML into a `PAGE_TREE` value, with parents before children and blocks in page order.

    A node's `style` is a hash of its child tags, and its `features` describe its own distinct text
    blocks. Its `trust` is a score from 0 to 1 based on this page alone. It decreases with link
    density and, with `use_markup`, is 0 for nodes that the markup places outside the article.
    """
    parser = _PageParser(site)
    parser.feed(_ENDLESS_NUMBER.sub("\ufffd", _MARKED_SECTION.sub("<!", html)))
    parser.close()
    nodes = parser.branches
    excluded, article_body = (
        _classify_nodes_by_markup(nodes) if use_markup else (set(), set())
    )

    def to_record(node: _TreeNode) -> tuple:
        link_density = min(node.link_chars / max(node.chars, 1), 1)
        trust = 0 if node.number in excluded else 1 - link_density**2
        style = _digest(" ".join(node.children))
        features = list(node.features.items())
        return (
            node.node,
            node.parent,
            style,
            trust,
            node.number in article_body,
            features,
        )

    return list(map(to_record, nodes)), parser.blocks


def _classify_nodes_by_markup(nodes: list[_TreeNode]) -> tuple[set[int], set[int]]:
    """Return the indices of non-article nodes and of article body nodes, based on the markup."""
    non_link_chars = [max(node.chars - node.link_chars, 0) for node in nodes]
    nested_tags = [{"h1", "main", "p"}.intersection(node.children) for node in nodes]
    for node in reversed(nodes[1:]):
        non_link_chars[node.parent] += non_link_chars[node.number]
        nested_tags[node.parent] |= nested_tags[node.number]

    boilerplate = set()
    article = set()
    article_body = set()
    for node in nodes[1:]:
        idx, parent = node.number, node.parent
        is_large = 3 * non_link_chars[idx] > non_link_chars[0]
        # A form, or an element with a name like "with-sidebar", may wrap the article itself.
        is_wrapper = (
            "main" in nested_tags[idx] or is_large and nested_tags[idx] >= {"h1", "p"}
        )
        is_title_header = (
            node.marks == {"header"} and parent in article and "h1" in nested_tags[idx]
        )
        if parent in boilerplate or node.marks and not (is_wrapper or is_title_header):
            boilerplate.add(idx)
        elif (
            parent in article
            or node.is_article
            and (is_large or "h1" in nested_tags[idx])
        ):
            article.add(idx)
            if (
                node.is_article
                or parent in article_body
                and node.tag not in ("div", "section")
            ):
                article_body.add(idx)
    all_indices = set(range(len(nodes)))
    return (
        all_indices
        - (article or _infer_article_nodes(nodes, all_indices - boilerplate)),
        article_body,
    )


def _infer_article_nodes(nodes: list[_TreeNode], candidates: set[int]) -> set[int]:
    """Infer the article's node indices when the markup declares no article.

    The article is rooted at the lowest common ancestor of the title and the longest text. Siblings
    are included if they have several paragraphs, or one paragraph and the same label. If the page
    has no title, all candidates are returned.
    """

    def get_path_to_root(idx: int) -> set[int]:
        path = {idx}
        while idx := max(nodes[idx].parent, 0):
            path.add(idx)
        return path | {0}

    title_indices = [idx for idx in candidates if "h1" in nodes[idx].children]
    longest_idx = max(
        sorted(candidates), key=lambda idx: nodes[idx].chars - nodes[idx].link_chars
    )
    root = nodes[
        max(
            get_path_to_root(longest_idx)
            & get_path_to_root(min(title_indices, default=0))
        )
    ]
    article = {root.number}
    for node in nodes[1:]:
        min_paragraphs = 1 if node.label == root.label else 2
        is_continuation = (
            node.parent == root.parent and node.children.count("p") >= min_paragraphs
        )
        if is_continuation or node.parent in article:
            article.add(node.number)
    return article & candidates
