"""The main text of web pages, by a tree-structured model of their elements."""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gainboard.llm.storage import ship_package

# A comment, a tag or a declaration, or the rest of a page that ends within one.
MARKUP = re.compile(r"<!--(?:.*?-->|.*)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)|<[!?/][^>]*(?:>|$)", re.S)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements whose text is never shown as such; the first four hold no markup.
RAW = {"script", "style", "textarea", "title"}
UNSEEN = RAW | {"head", "noscript", "template", "iframe", "object", "svg", "select"}
# Elements that may stand in a head. Anything else ends it, as its closing tag may be left out.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
# Elements that are part of the line of text around them.
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong strike "
             "sub sup time tt u var wbr big acronym nobr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Which open elements an opening tag ends, as long as no other block stands in between.
SIBLINGS = {**{t: {"p"} for t in "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 "
                                 "h4 h5 h6 header hr main nav ol p pre section table ul".split()},
            "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"},
            "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
LENGTHS, SHARES = (1, 40), (0.01, 0.5)


class Page:
    """The block elements of a page in page order, and its text as pieces of blocks."""

    def __init__(self, source: str) -> None:
        self.parents, self.tags, self.names, self.marks = [-1], ["#page"], [()], [""]
        self.length, self.linked = [0], [0]
        self.pieces: list[tuple[int, str]] = []
        self._read(source)

    def _read(self, source: str) -> None:
        open_tags, node, links, at = [("#page", 0)], 0, 0, 0
        unseen = 0
        # Where the open elements of each name stand, and the open blocks: pages
        # may leave thousands open, too many to look through at every tag.
        depths: dict[str, list[int]] = {}
        blocks: list[int] = []

        def close(depth: int) -> None:
            nonlocal node, links, unseen
            for tag, _ in open_tags[depth:]:
                links -= tag == "a"
                unseen -= tag in UNSEEN
                depths[tag].pop()
                if tag not in INLINE:
                    blocks.pop()
            del open_tags[depth:]
            node = open_tags[-1][1]

        while at < len(source):
            found = MARKUP.search(source, at)
            text = source[at:found.start()] if found else source[at:]
            if open_tags[-1][0] == "head" and text.strip():
                close(len(open_tags) - 1)
            if text and not unseen:
                self._add(node, html.unescape(text), links > 0)
            if not found:
                break
            at = found.end()
            tag = (found[2] or "").lower()
            if not tag:
                continue
            if found[1]:
                if depths.get(tag):
                    close(depths[tag][-1])
                    if tag not in INLINE:
                        self._add(node, " ", False)
                continue
            if tag == "body":
                close(depths["head"][0] if depths.get("head") else len(open_tags))
            elif open_tags[-1][0] == "head" and tag not in IN_HEAD:
                close(len(open_tags) - 1)
            while blocks and open_tags[blocks[-1]][0] in SIBLINGS.get(tag, ()):
                close(blocks[-1])
            if tag in VOID:
                if tag in ("br", "hr"):
                    self._add(node, " ", False)
                continue
            if tag in RAW:
                end = re.compile(f"</{tag}", re.I).search(source, at)
                at = end.start() if end else len(source)
            if tag not in INLINE:
                self._add(node, " ", False)
                names = " ".join("".join(m) for m in NAMES.findall(found[3]))
                self.parents.append(node)
                self.tags.append(tag)
                self.names.append(tuple(set(re.findall("[a-z]+", names.lower()))))
                self.marks.append("main" if "data-main" in found[3] else "rest" if "data-rest" in found[3] else "")
                self.length.append(0)
                self.linked.append(0)
                node = len(self.tags) - 1
            links += tag == "a"
            unseen += tag in UNSEEN
            depths.setdefault(tag, []).append(len(open_tags))
            if tag not in INLINE:
                blocks.append(len(open_tags))
            open_tags.append((tag, node))

    def _add(self, node: int, text: str, linked: bool) -> None:
        self.pieces.append((node, text))
        size = len(text.strip())
        self.length[node] += size
        self.linked[node] += size if linked else 0

    def features(self) -> list[list[str]]:
        """What is seen of every block: its tag, names, and how much text and linked text it holds in all."""
        length, linked = self.length[:], self.linked[:]
        for node in range(len(self.tags) - 1, 0, -1):
            length[self.parents[node]] += length[node]
            linked[self.parents[node]] += linked[node]
        return [[f"tag {tag}", f"length {sum(size >= x for x in LENGTHS)}",
                 f"linked {sum(link >= x * size for x in SHARES) if size else 0}", *(f"name {n}" for n in names)]
                for tag, names, size, link in zip(self.tags, self.names, length, linked)]


class MainTextModel:
    """Which blocks of a page hold main text.

    Every block is main text or not. Potentials tie a block to its parent and
    to its features; all are shares counted on labelled pages. Exact marginals
    come from passing messages up the tree and down again.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        steps, seen, totals = Counter(), (Counter(), Counter()), [0, 0]
        for source in pages:
            page, labels = Page(source), [0]
            for node in range(1, len(page.tags)):
                labels.append({"main": 1, "rest": 0}.get(page.marks[node], labels[page.parents[node]]))
                steps[labels[page.parents[node]], labels[node]] += 1
            for label, features in zip(labels, page.features()):
                totals[label] += 1
                seen[label].update(features)
        self.step = [[(steps[above, label] + 1) / (steps[above, 0] + steps[above, 1] + 2) for label in (0, 1)]
                     for above in (0, 1)]
        self.ratios = {feature: ((seen[0][feature] + 0.5) / (totals[0] + 1), (seen[1][feature] + 0.5) / (totals[1] + 1))
                       for feature in seen[0] | seen[1]}

    def marginals(self, page: Page) -> list[float]:
        """The probability of each block to be main text. The page itself is not."""
        count, step = len(page.tags), self.step
        local = []
        for features in page.features():
            rest = main = 1.0
            for feature in features:
                ratio = self.ratios.get(feature)
                if ratio:
                    rest, main = rest * ratio[0], main * ratio[1]
            local.append([rest / (rest + main), main / (rest + main)])
        below, upward = [pair[:] for pair in local], [(1.0, 1.0)] * count
        for node in range(count - 1, 0, -1):
            rest, main = below[node]
            up = (step[0][0] * rest + step[0][1] * main, step[1][0] * rest + step[1][1] * main)
            upward[node] = up
            parent = below[page.parents[node]]
            parent[0], parent[1] = parent[0] * up[0], parent[1] * up[1]
            scale = parent[0] + parent[1]
            parent[0], parent[1] = max(parent[0] / scale, 1e-300), max(parent[1] / scale, 1e-300)
        belief = [(1.0, 0.0)] * count
        for node in range(1, count):
            above, up = belief[page.parents[node]], upward[node]
            # The parent's belief without what this block told it.
            rest, main = above[0] / up[0], above[1] / up[1]
            rest, main = (rest * step[0][0] + main * step[1][0]) * below[node][0], (
                rest * step[0][1] + main * step[1][1]) * below[node][1]
            belief[node] = (rest / (rest + main), main / (rest + main))
        return [main for _, main in belief]

    def main_text(self, source: str | None) -> str:
        """The text of all blocks that are more likely main text than not, blanks made single spaces."""
        if not source:
            return ""
        page = Page(source)
        main = self.marginals(page)
        return " ".join("".join(text if main[node] >= 0.5 else " " for node, text in page.pieces).split())


@functools.lru_cache(maxsize=1)
def default_model() -> MainTextModel:
    """The model of the labelled pages that come with the package."""
    from gainboard.llm.labelled_pages import PAGES
    return MainTextModel(PAGES)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      model: MainTextModel | None = None) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Returns one row per input row. A NULL or empty page, or one without main
    text, has empty text. Pages that break off are read as far as they go.
    Other columns are ignored.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def text_of(sources: pa.Array) -> pa.Array:
        reader = model or default_model()
        return pa.array([reader.main_text(source.as_py()) for source in sources], pa.string())

    read = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), text_of(F.col(html_col)).alias("text"))
    return read.withColumn("n_chars", F.length("text").cast("long"))
