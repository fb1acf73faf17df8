"""Split a web page into blocks of text and keep those that can be its main text."""

from __future__ import annotations

import re
from html import unescape

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT = frozenset("script style textarea title xmp iframe noembed noframes".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
NEVER_TEXT = frozenset("head nav footer aside form noscript template button select dialog menu object svg canvas audio "
                       "video map datalist".split())
MAIN = frozenset(("article", "main"))
# Elements that an open element of the same kind cannot contain directly.
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                  "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Words in a class or role that mark what surrounds an article.
SURROUNDINGS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|"
    r"newsletter|subscri\w+|nav\w*|menus?|breadcrumbs?|pagination|pager|footer|contentinfo|complementary|sidebar|widgets?|"
    r"related|recommend\w*|shar(?:e|ing)|social|comments?|comment\w*|disqus|repl(?:y|ies)|respond|login|signup|search|"
    r"toolbar|masthead|copyright|tags|author-bio)(?:$|[\s_-])", re.I)
# Whole ids that do so.  Many sites build ids from headings, as in related-work, so one such word is not enough.
SURROUNDING_ID = re.compile(
    r"(?:(?:site|page|main|left|right|top|bottom|primary|secondary|cookie|article|post)[_-]?)?"
    r"(?:ads?|advert\w*|banner|cookies?|consent|gdpr|popup|modal|overlay|newsletter|nav|navbar|navigation|menu|breadcrumbs?|"
    r"pagination|pager|header|footer|sidebar|widgets?|related|comments?|disqus|respond|login|signup|search|toolbar|masthead)"
    r"(?:[_-]?(?:banner|notice|bar|box|wrapper|container|list|area|thread|form|popup|slot|posts|\d+))*", re.I)
COMMENTS_ID = re.compile(r"comments?(?:[_-]?(?:list|area|thread|section))*|respond|disqus_thread", re.I)
# Classes that say what the page around an element has or lacks, such as with-sidebar.
LAYOUT = re.compile(r"(?<!\S)(?:\S+[_-])?(?:with|without|has|no)[_-]\S+", re.I)
PAGE_HEADER = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.I)


def text_blocks(html: str | None) -> list[tuple[str, str]]:
    """The candidate blocks of main text in page order, each with the path of its element.

    White space inside a block becomes one space.  Elements around an article
    (menus, headers, footers, adverts, forms, comments and so on) are left out.
    Outside marked articles, blocks that are mostly links are left out too,
    unless they are a paragraph or heading with a single link.  If marked
    articles hold at least half of the text that is left, only they count;
    otherwise they are teasers beside an article that is not marked.
    """
    html = html or ""
    # Name, path, left out (1 for its class, 2 for what it is), inside an article.
    stack: list[tuple[str, str, int, bool]] = []
    blocks: list[tuple[str, str, bool]] = []
    parts: list[str] = []
    sizes, links, begun = [0, 0], 0, 0  # characters outside and inside links; open links; links in this block

    def finish() -> None:
        nonlocal begun
        text = " ".join("".join(parts).split())
        if text:
            name, path, inside = next(((n, p, m) for n, p, _, m in reversed(stack) if n not in INLINE), ("", "", False))
            if inside or sizes[1] <= sizes[0] or begun <= 1 and (name == "p" or name in HEADINGS):
                blocks.append((path, text, inside))
        parts.clear()
        sizes[:] = [0, 0]
        begun = 0

    def read(text: str) -> None:
        if text and not (stack and stack[-1][2]):
            text = unescape(text)
            parts.append(text)
            sizes[links > 0] += len(text.strip())

    at = 0
    while token := TOKEN.search(html, at):
        read(html[at:token.start()])
        at = token.end()
        name = (token[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            finish()
        elif name == "br":
            parts.append(" ")
        if token[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                links -= sum(e[0] == "a" for e in stack[depth:])
                del stack[depth:]
            continue
        if name in RAW_TEXT:
            end = re.compile(rf"</{re.escape(name)}\s*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in VOID or token[3].endswith("/") and name in ("path", "use"):
            continue
        while name in CLOSED_BY_NEXT and _open_block(stack) in CLOSED_BY_NEXT[name]:
            closed = stack.pop()
            links -= closed[0] == "a"
        _, above, left_out, inside = stack[-1] if stack else ("", "", 0, False)
        marks = {k.lower(): v.strip("\"'") for k, v in reversed(ATTRIBUTE.findall(token[3]))}  # the first of a name counts
        words, own_id = f"{marks.get('class', '')} {marks.get('role', '')}", marks.get("id", "").strip()
        if name == "main" and left_out == 1 and not inside:
            left_out = 0  # what holds the main part is a frame, whatever its class
        if name not in ("html", "body", "main"):
            kind = LAYOUT.sub("", words)
            if name in NEVER_TEXT or "hidden" in marks:
                left_out = 2
            elif SURROUNDINGS.search(kind) or _surrounding_id(name, own_id) or not inside and (name == "header" or PAGE_HEADER.search(kind)):
                left_out = left_out or 1
        inside = inside or name in MAIN
        links += name == "a"
        begun += name == "a"
        label = f"{words} {own_id}".strip().replace("/", "|")
        stack.append((name, f"{above}/{name}.{label}" if label else f"{above}/{name}", left_out, inside))
    read(html[at:])
    finish()
    marked = sum(len(text) for _, text, inside in blocks if inside)
    only_marked = 2 * marked >= sum(len(text) for _, text, _ in blocks)
    return [(path, text) for path, text, inside in blocks if inside or not only_marked or not marked]


def is_heading(path: str) -> bool:
    """Whether the path of a block's element ends at a heading."""
    return path.rpartition("/")[2].partition(".")[0] in HEADINGS


def _surrounding_id(name: str, own_id: str) -> bool:
    """Whether an element's id says that it is not part of an article; headings are never judged by it."""
    if not own_id or name in HEADINGS:
        return False
    return bool((COMMENTS_ID if name == "section" else SURROUNDING_ID).fullmatch(own_id))


def _open_block(stack: list) -> str | None:
    """The innermost open element that is not inline."""
    return next((e[0] for e in reversed(stack) if e[0] not in INLINE), None)
