"""Extract the main text of web pages using composite text density.

An element's density is its characters per tag, penalized by its proportion of links. Its *density sum* is the total
density of its children, which peaks where many dense blocks are siblings. The subtree with the highest sum is the
core of the article. The lowest density on the path from the core to the body is the threshold that separates
additional article content from link lists.

A notice or a user comment can be as dense as the article, so elements whose markup identifies them as boilerplate
are excluded from every sum. The search for the core prefers an explicit `<article>`, which is then selected as a
whole, and otherwise elements near the title.
"""

import math
import re
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from normwright.llm.corpus import map_text_batches
from normwright.llm.html_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Page,
    TextRun,
)

# Tags and ARIA roles that never contain the article, and words in a class or id that suggest boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav noscript object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adslot alert aside banner comment commentlist comments consent copyright disqus foot gdpr login "
    "masthead menu modal nav navbar notice pager popup promo rail related replies reply share sharing side signup "
    "social subscribe toolbar topbar widget".split()
)
# Substrings that suggest boilerplate even within a longer word.
BOILERPLATE_STEMS = "adsby advert breadcrumb cookie footer navigation newsletter pagination sidebar sponsor".split()
# Headings that start a user comments section.
COMMENT_HEADINGS = frozenset(
    "comentarios commentaires comments kommentare replies responses".split()
)

_CONTENT, _SUSPECT, _FURNITURE = range(3)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names such as `has-sidebar` or `tag-social` are modifiers and do not identify the element's role.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_GROUPING_TAGS = CONTAINER_TAGS - {"td"} | {"dl", "ol", "ul"}


def main_text(html: Column | str = "html") -> Column:
    """Return a page's article text, one block per line in page order, with entities decoded and whitespace collapsed.

    Null, empty and boilerplate-only pages produce an empty string. Malformed markup is parsed leniently, as in a
    browser, with no limit on length or depth. If subtrees tie on density sum, the first becomes the core.
    """
    return map_text_batches(
        lambda pages: pa.array([extract(page.decode()) for page in pages], pa.string()),
        "string",
        html,
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace `html` with its `main_text` as `text`, overwriting any existing `text`. Keeps all rows and other columns."""
    return pages.withColumn("text", main_text()).drop("html")


def extract(html: str) -> str:
    """Extract the main text of a single page."""
    page = Page(html)
    is_content = DensityStats(page).content()
    lines = groupby(
        (run for run in page.runs if is_content[run.element]), key=lambda run: run.line
    )
    blocks = (" ".join("".join(run.text for run in runs).split()) for _, runs in lines)
    return "\n".join(filter(None, blocks))


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that falls to 0 as the proportion of link text and tags grows."""
    if not chars:
        return 0.0
    tags = tags or 1
    log_base = math.log(
        chars / (chars - link_chars or 1) * link_chars
        + page_link_ratio * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / (link_chars or 1) * tags / (links or 1))
        / math.log(log_base)
    )


class DensityStats:
    """Text density statistics for a page, by element index: `chars`, `link_chars`, `density` and `density_sum`."""

    def __init__(self, page: Page):
        self._elements = elements = page.elements
        direct_chars, direct_link_chars, tag_counts, link_counts = (
            [0] * len(elements) for _ in range(4)
        )
        for run in page.runs:
            n_chars = len(run.text.strip())
            direct_chars[run.element] += n_chars
            direct_link_chars[run.element] += n_chars * run.in_link
        self.chars = direct_chars.copy()
        self.link_chars = direct_link_chars.copy()
        for element in elements[:0:-1]:
            self.chars[element.parent] += self.chars[element.number]
            self.link_chars[element.parent] += self.link_chars[element.number]
            tag_counts[element.parent] += tag_counts[element.number] + 1
            link_counts[element.parent] += link_counts[element.number] + (
                element.tag == "a"
            )

        # Clamp the ratio, since a page without links would give an invalid logarithm base of 1.
        link_ratio = max(self.link_chars[0] / (self.chars[0] or 1), 0.01)
        self.density = [
            composite_density(*counts, link_ratio)
            for counts in zip(self.chars, tag_counts, self.link_chars, link_counts)
        ]
        self._dropped = self._furniture(page.runs)
        # Text directly inside an element counts as an additional child.
        direct_counts = zip(direct_chars, direct_link_chars)
        self.density_sum = [
            composite_density(n_chars, 1, n_link_chars, 0, link_ratio)
            for n_chars, n_link_chars in direct_counts
        ]
        for element in elements[1:]:
            if not self._dropped[element.number]:
                self.density_sum[element.parent] += self.density[element.number]
        self._has_text = [
            count > 0 and not dropped
            for count, dropped in zip(direct_chars, self._dropped)
        ]
        self._has_title = [
            element.tag == "h1" and not dropped
            for element, dropped in zip(elements, self._dropped)
        ]
        for element in elements[:0:-1]:
            self._has_text[element.parent] |= self._has_text[element.number]
            self._has_title[element.parent] |= self._has_title[element.number]

    def content(self) -> list[bool]:
        """Return a mask of the elements whose direct text belongs to the article."""
        is_content = [False] * len(self._elements)
        if not self._has_text[0]:
            return is_content
        path = self._path_to_body(
            max(self._candidates(), key=self.density_sum.__getitem__)
        )
        threshold = min(self.density[element.number] for element in path)
        content_roots = self._parts(path, threshold)
        path_indices = {element.number for element in path}
        for element in self._elements:
            index = element.number
            if (
                index in content_roots or is_content[element.parent]
            ) and not self._dropped[index]:
                is_link_list = (
                    element.tag in _GROUPING_TAGS
                    and self.density[index] < threshold
                    and self._mostly_links(index)
                )
                is_content[index] = index in path_indices or not is_link_list
        return is_content

    def _candidates(self) -> list[int]:
        """Return the indices of the elements with text that could be the article core.

        Prefers elements within `<article>` or `<main>`, then narrows to those within a title's parent if that parent
        has at least a quarter of the highest density sum.
        """
        elements = self._elements
        density_sums = self.density_sum
        in_content = self._inherited(
            [element.tag in ("article", "main") for element in elements]
        )
        indices = [index for index, has_text in enumerate(self._has_text) if has_text]
        indices = [index for index in indices if in_content[index]] or indices
        title_parents = {
            elements[index].parent for index in indices if elements[index].tag == "h1"
        }
        min_sum = max(density_sums[index] for index in indices) / 4
        near_title = self._inherited(
            [
                index in title_parents and density_sums[index] >= min_sum
                for index in range(len(elements))
            ]
        )
        return [index for index in indices if near_title[index]] or indices

    def _parts(self, path: list[Element], threshold: float) -> set[int]:
        """Return the indices of the core's container and any siblings of it or its ancestors that continue the article."""
        if article := next(
            (element for element in path if element.tag == "article"), None
        ):
            return {article.number}
        tags = [element.tag for element in path]
        container_level = next(
            level for level, tag in enumerate(tags) if tag in CONTAINER_TAGS
        )
        core, *ancestors = path[
            container_level : tags.index("main") + 1 if "main" in tags else None
        ]
        child_on_path = {
            parent.number: child for child, parent in zip([core, *ancestors], ancestors)
        }
        siblings = (
            other
            for other in self._elements[1:]
            if child_on_path.get(other.parent, other) is not other
        )
        continuations = (
            other
            for other in siblings
            if self._continues(other, child_on_path[other.parent], core, threshold)
        )
        return {core.number, *(other.number for other in continuations)}

    def _continues(
        self, candidate: Element, sibling: Element, core: Element, threshold: float
    ) -> bool:
        """Return whether `candidate` belongs to the same article as its `sibling`, which contains `core`."""
        index = candidate.number
        density = self.density
        has_title = self._has_title
        if not self._has_text[index] or self._mostly_links(index):
            return False
        if (
            sibling is core
            and candidate.source
            and (candidate.tag, candidate.source) == (core.tag, core.source)
        ):
            return True
        is_dense = density[index] >= max(threshold, density[core.number] / 2)
        if has_title[sibling.number]:
            # A subtree that contains the title is the complete article, unless it only introduces a longer text.
            return (
                is_dense
                and index > core.number
                and self.chars[index] > 1.5 * self.chars[sibling.number]
            )
        if has_title[index] or candidate.tag in HEADING_TAGS and index < core.number:
            return index < core.number
        if candidate.parent and (
            has_title[candidate.parent]
            or candidate.tag not in CONTAINER_TAGS
            or candidate.tag == "section"
        ):
            return (
                is_dense
                or candidate.tag not in CONTAINER_TAGS
                or not self.link_chars[index]
            )
        return is_dense and 2 * self.chars[index] >= self.chars[core.number]

    def _furniture(self, runs: list[TextRun]) -> list[bool]:
        """Return a mask of the elements within boilerplate, exempting suspected ones that wrap the title and most text."""
        elements = self._elements
        in_article = self._inherited([element.tag == "article" for element in elements])
        in_main = self._inherited([element.tag == "main" for element in elements])
        scores = [
            _score_markup(element, in_article[element.parent], in_main[element.parent])
            for element in elements
        ]
        for run in runs:
            block = elements[elements[run.element].block]
            if block.tag == "pre":
                # Syntax highlighters use classes such as `comment`, which do not indicate boilerplate here.
                scores[run.element] = scores[block.number]
            elif (
                block.tag in HEADING_TAGS
                and block.number == block.parent + 1
                and _is_comments_heading(block, run.text)
            ):
                scores[block.parent] = max(scores[block.parent], _SUSPECT)
        inherited_scores = self._inherited(scores)
        landmarks = [
            element.number
            for element in elements
            if element.tag in ("article", "h1", "main")
        ]
        if not any(inherited_scores[index] == _CONTENT for index in landmarks):
            landmark_wrappers = {
                index for index in landmarks if inherited_scores[index] == _SUSPECT
            }
            for element in reversed(elements):
                if element.number in landmark_wrappers:
                    landmark_wrappers.add(element.parent)
                    if 2 * self.chars[element.number] > self.chars[0]:
                        scores[element.number] = _CONTENT
        return [score != _CONTENT for score in self._inherited(scores)]

    def _inherited(self, values: list) -> list:
        """Return, for each element, the maximum of its own value and its ancestors' values."""
        values = values.copy()
        for element in self._elements:
            if values[element.parent] > values[element.number]:
                values[element.number] = values[element.parent]
        return values

    def _path_to_body(self, index: int) -> list[Element]:
        path = [self._elements[index]]
        while path[-1].number:
            path.append(self._elements[path[-1].parent])
        return path

    def _mostly_links(self, index: int) -> bool:
        return 2 * self.link_chars[index] > self.chars[index]


def _score_markup(element: Element, in_article: bool, in_main: bool) -> int:
    """Return an element's boilerplate score from its own tag and attributes. Nested articles count as comments."""
    tag, names = element.tag, ""
    if (
        tag in BOILERPLATE_TAGS
        or tag == "article"
        and in_article
        or tag == "header"
        and not (in_article or in_main)
    ):
        return _FURNITURE
    if element.source:
        attributes = element.attributes()
        hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        if (
            hidden
            or attributes.get("role") in BOILERPLATE_ROLES
            or attributes.get("aria-hidden") == "true"
        ):
            return _FURNITURE
        # Ignore heading ids, which are usually slugs of the heading text.
        names = (
            attributes.get("class", "")
            + " "
            + ("" if tag in HEADING_TAGS else attributes.get("id", ""))
        )
    return (
        _SUSPECT
        if tag == "form"
        or names
        and _has_boilerplate_name(names, in_article or in_main)
        else _CONTENT
    )


def _has_boilerplate_name(names: str, in_content: bool) -> bool:
    names = _DESCRIPTIVE_NAME.sub("", names)
    words = set(map(str.lower, _NAME_WORDS.findall(names)))
    is_page_header = "header" in words and not in_content
    return (
        is_page_header
        or bool(words & BOILERPLATE_WORDS)
        or any(stem in names.lower() for stem in BOILERPLATE_STEMS)
    )


def _is_comments_heading(heading: Element, text: str) -> bool:
    words = _NAME_WORDS.findall(text.lower())
    return (
        heading.parent > 0
        and heading.tag != "h1"
        and len(words) <= 2
        and not COMMENT_HEADINGS.isdisjoint(words)
    )
