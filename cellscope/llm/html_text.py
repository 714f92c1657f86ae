"""The main text of web pages, without what surrounds it.

Pages of one site share menus, notices and footers. Each page is therefore compared with the page of the
same host whose path is nearest: their lines are aligned by longest common subsequence, and lines that
both have are deleted. What the markup itself names as an article is never deleted as shared, since copies of an
article are articles, and what it names as navigation, form or comment is never kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from html.parser import HTMLParser
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that hold no running text of the page.
ASIDE = set("head title script style noscript template svg nav footer aside form button select dialog iframe object".split())
# Words in a class or role that mark an element as such, and words that only go with them: an "ad-box" is an advert,
# but "related-work" and "share-price" are topics. Ids name topics as often as parts of the page, so they tell nothing.
ASIDE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer header menu modal "
    "nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsored subscribe toolbar".split()
)
PLAIN_NAMES = set(
    "area article articles bar block bottom box button buttons consent container content form icons inner items left link links list "
    "main outer page panel post posts right section site slot thread top unit widget wrapper".split()
)
MAIN = {"article", "main"}
BLOCKS = set(
    "address article blockquote body caption dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html "
    "li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# HTML lets authors leave out end tags: these start tags end an open element of the kinds named first, unless one of the
# kinds named second lies between.
_PARAGRAPH_ENDS = (
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "nav ol p pre section table ul"
)
_CELLS, _ROWS, _TABLE = {"td", "th"}, {"tr", "td", "th"}, {"table"}
IMPLIED_ENDS = {tag: ({"p"}, {"button", "table", "td", "th", "object"}) for tag in _PARAGRAPH_ENDS.split()} | {
    "li": ({"li", "p"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd", "p"}, {"dl"}), "dd": ({"dt", "dd", "p"}, {"dl"}),
    "td": (_CELLS, _TABLE), "th": (_CELLS, _TABLE), "tr": (_ROWS, _TABLE),
    **{tag: (_ROWS | {"thead", "tbody", "tfoot", "caption"}, _TABLE) for tag in ("thead", "tbody", "tfoot")},
    "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}),
}
HEAD_TAGS = set("base link meta title style script noscript template head".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())


class _Lines(HTMLParser):
    """Collects the blocks of a page as lines, and whether each lies in an article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.held: list[str] = []
        self.open: list[tuple[str, bool, bool]] = [("", False, False)]

    def end_line(self) -> None:
        if line := " ".join("".join(self.held).split()):
            self.lines.append((line, self.open[-1][2]))
        self.held.clear()

    def imply_ends(self, kinds: set[str], walls: set[str]) -> None:
        """Close all open elements of these kinds, with what is in them, up to the nearest wall."""
        cut = len(self.open)
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in walls:
                break
            if self.open[i][0] in kinds:
                cut = i
        if cut < len(self.open):
            self.end_line()
            del self.open[cut:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in HEAD_TAGS:
            self.imply_ends({"head"}, {"noscript", "template"})
        if tag in IMPLIED_ENDS:
            self.imply_ends(*IMPLIED_ENDS[tag])
        if tag in BLOCKS:
            self.end_line()
        if tag in VOID:
            if tag == "br":
                self.held.append(" ")
            return
        _, aside, main = self.open[-1]
        if not aside:
            names = " ".join(v or "" for k, v in attrs if k in ("class", "role")).lower().replace("_", "-")
            named = any(p & ASIDE_NAMES and p <= ASIDE_NAMES | PLAIN_NAMES for p in (set(n.split("-")) for n in names.split()))
            # The header of an article holds its title, that of the page its logo and menu.
            aside = tag in ASIDE or tag == "header" and not main or tag not in ("html", "body", *MAIN) and named
        if aside and not self.open[-1][1]:
            self.end_line()
        self.open.append((tag, aside, main or tag in MAIN))

    def handle_endtag(self, tag: str) -> None:
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), 0)
        if tag in BLOCKS:
            self.end_line()
        if at:
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and not data.isspace():
            self.imply_ends({"head"}, set())
        if not self.open[-1][1]:
            self.held.append(data)


def page_lines(html: str) -> list[tuple[str, bool]]:
    """The text blocks of a page in order, each with whether it lies in an article."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser.lines


def main_text(lines: list[tuple[str, bool]], near: list[tuple[str, bool]]) -> str:
    """The article of a page, or what its neighbour does not share if it marks none."""
    if any(main for _, main in lines):
        lines = [line for line in lines if line[1]]
    own, other = [t for t, main in lines if not main], [t for t, main in near if not main]
    shared: set[int] = set()
    if own and other and own != other:
        for block in SequenceMatcher(None, own, other, autojunk=False).get_matching_blocks():
            shared.update(range(block.a, block.a + block.size))
    loose = [i for i, (_, main) in enumerate(lines) if not main]
    gone = {loose[i] for i in shared}
    return "\n".join(t for i, (t, _) in enumerate(lines) if i not in gone)


@dataclass
class _Alike:
    """Pages of one host that follow one another and have the same lines, and the path of the last one seen."""

    host: str
    lines: list[tuple[str, bool]]
    path: str
    pages: list[tuple]


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page (``page_id, url, html``), as ``page_id, url, text``.

    Pages are sorted by host and path and spread over tasks by ranges, so one large site fills many tasks. A
    page is compared with the nearest one before or after it in that order that has other lines, whichever path is nearer; at
    the edge of a range, with the one it has. A null html gives an empty text. A page without any such neighbour
    has nothing that tells text from surroundings, so it keeps all. Ids may repeat. Other columns are ignored.
    """
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    parts = F.split(address, "/", 2)
    ordered = (
        pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
        .withColumns({"page_host": F.lower(parts[0]), "page_path": F.coalesce(F.get(parts, F.lit(1)), F.lit(""))})
        .repartitionByRange("page_host", "page_path", "page_id")
        .sortWithinPartitions("page_host", "page_path", "page_id")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def settle(group: _Alike, sides: list[_Alike | None]) -> None:
            """Give all pages of the group their text."""
            sides = [s for s in sides if s and s.host == group.host]
            texts = [main_text(group.lines, s.lines) for s in sides] or [main_text(group.lines, [])]
            for page_id, url, path in group.pages:
                near = max(range(len(sides)), key=lambda i: len(commonprefix([sides[i].path, path])), default=0)
                rows.append((page_id, url, texts[near]))

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [(), (), ()]
            rows.clear()
            kinds = (pa.int64(), pa.string(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["page_id", "url", "text"])

        before = group = None
        for arrow in batches:
            for page_id, url, html, host, path in zip(*(c.to_pylist() for c in arrow.columns)):
                lines = page_lines(html)
                if not group or (host, lines) != (group.host, group.lines):
                    after = _Alike(host, lines, path, [])
                    if group:
                        settle(group, [before, after])
                    before, group = group, after
                group.path = path
                group.pages.append((page_id, url, path))
                if len(rows) >= 500:
                    yield batch()
        if group:
            settle(group, [before])
        yield batch()

    return ordered.mapInArrow(run, "page_id long, url string, text string")
