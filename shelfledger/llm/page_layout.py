"""Locate a page's main content from its DOM structure, before any block is classified."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence

from shelfledger.llm.page_blocks import Block, Element, Page

# Tags, and keywords in a class, id or role, that commonly indicate boilerplate.
BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "menu", "nav"})
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion disqus foot footer form gdpr login masthead menu modal
    nav navbar navigation newsletter notice notification overlay pager pagination popup promo
    recommended related replies reply respond search share sharing side sidebar signup skip social
    sponsor sponsored subscribe toolbar topbar trending widget""".split()
)
NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that are content fragments rather than content containers.
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
CONTENT_FRAGMENT_TAGS = HEADINGS.union(
    "blockquote dd dl dt figcaption figure header hgroup li ol p pre section ul".split()
)

# An element with the headline and more text than this is main content, regardless of keywords.
MAIN_CONTENT_CHARS = 500

# Score multiplier for text associated with the headline when locating the main content.
HEADLINE_FACTOR = 8


def _count_non_link_chars(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


class Layout:
    """The structural regions of a page.

    in_frame:   the elements marked as boilerplate, such as menus, adverts and comments
    article:    the main content's `article` or `main` element, if any; `in_article` is its subtree
    headline:   the index of the main content's heading block, if any
    densest:    the range of block indices spanned by the container with the most prose
    """

    def __init__(self, page: Page):
        self._page, self._root = page, page.elements[0]
        self.in_frame = self._frame(self._headline(range(len(page.blocks))))
        content_indices = [
            i
            for i, block in enumerate(page.blocks)
            if block.element not in self.in_frame
        ]
        self.headline = self._headline(content_indices)
        self.article = self._declared_article(content_indices)
        self.in_article = self._within({self.article} - {None})
        self.densest = self._densest_span(content_indices)

    def _totals(self, counts: Counter) -> Counter:
        """Roll up per-element counts into subtree totals, in place."""
        for element in reversed(self._page.elements):
            if element in counts and element.parent:
                counts[element.parent] += counts[element]
        return counts

    def _chars(self, blocks: Iterable[Block]) -> Counter:
        counts = Counter()
        for block in blocks:
            counts[block.element] += _count_non_link_chars(block)
        return self._totals(counts)

    def _around(self, block_index: int | None) -> Counter:
        """Return the ancestor elements of the block at `block_index`."""
        return self._totals(
            Counter(
                [] if block_index is None else [self._page.blocks[block_index].element]
            )
        )

    def _within(self, roots: set[Element]) -> set[Element]:
        for element in self._page.elements:
            if element.parent in roots:
                roots.add(element)
        return roots

    def _headline(self, block_indices: Iterable[int]) -> int | None:
        """Return the index of the longest heading found in the title, or else the longest `h1`."""
        scores = {}
        for i in block_indices:
            text, link_density, element, _ = self._page.blocks[i]
            matches_title = element.tag in HEADINGS and text in self._page.title
            if matches_title or element.tag == "h1" and link_density < 1:
                scores[i] = matches_title, len(text)
        return max(scores, key=scores.get, default=None)

    def _frame(self, headline: int | None) -> set[Element]:
        """Find boilerplate, exempting forms or names like "has-sidebar" that wrap main content."""
        elements = self._page.elements
        chars = self._chars(self._page.blocks)
        content_roots = {
            element for element in elements if element.tag in ("article", "main")
        }
        main_ancestors = self._totals(
            Counter(root for root in content_roots if root.tag == "main")
        )
        content_ancestors = self._around(headline) + main_ancestors
        in_content = self._within(content_roots)
        boilerplate = set()
        for element in elements:
            names = " ".join(NAMING_ATTRIBUTE_PATTERN.findall(element.attributes))
            words = {element.tag, *map(str.lower, NAME_WORD_PATTERN.findall(names))}
            is_header = "header" in words and element not in in_content
            has_keyword = is_header or not BOILERPLATE_KEYWORDS.isdisjoint(words)
            has_prose = chars[element] > min(chars[self._root] / 2, MAIN_CONTENT_CHARS)
            is_wrapper = element in content_ancestors and (
                has_prose or element.tag == "article"
            )
            if element.tag in BOILERPLATE_TAGS or element.tag == "header" and is_header:
                boilerplate.add(element)
            elif element.tag != "main" and (
                element.parent in boilerplate or has_keyword and not is_wrapper
            ):
                boilerplate.add(element)
        return boilerplate

    def _declared_article(self, block_indices: Sequence[int]) -> Element | None:
        """Find the `article`, or else `main`, with the headline or at least a third of the text."""
        chars = self._chars(self._page.blocks[i] for i in block_indices)
        headline_ancestors = self._around(self.headline)
        for tag in ("article", "main"):
            scores = {
                element: char_count
                * (HEADLINE_FACTOR if element in headline_ancestors else 1)
                for element, char_count in chars.items()
                if element.tag == tag
            }
            best = max(scores, key=scores.get, default=None)
            if best and (
                best in headline_ancestors or 3 * chars[best] >= chars[self._root]
            ):
                return best
        return None

    def _containers(self) -> dict[Element, Element]:
        """Map each element to its content container.

        Siblings of the same kind with one block each count as paragraphs, regardless of their tag.
        """
        elements = self._page.elements
        block_counts = self._totals(
            Counter(block.element for block in self._page.blocks)
        )
        sibling_counts = Counter(element.kind for element in block_counts)
        multi_block_kinds = {
            element.kind for element, count in block_counts.items() if count > 1
        }
        containers = {self._root: self._root}
        for element in elements[1:]:
            is_paragraph = (
                sibling_counts[element.kind] > 1
                and element.kind not in multi_block_kinds
            )
            is_fragment = element.tag in CONTENT_FRAGMENT_TAGS or is_paragraph
            containers[element] = containers[element.parent] if is_fragment else element
        return containers

    def _densest_span(self, block_indices: Sequence[int]) -> range:
        blocks = self._page.blocks
        containers = self._containers()
        scores = Counter()
        block_containers = {i: containers[blocks[i].element] for i in block_indices}
        for i, container in block_containers.items():
            scores[container] += (
                0 if i == self.headline else _count_non_link_chars(blocks[i])
            )
        if self.headline is not None:
            next_index = next(
                (i for i in block_indices if i > self.headline), self.headline
            )
            scores[block_containers[next_index]] *= HEADLINE_FACTOR
        best = max(scores, key=scores.get, default=None)
        best_indices = [
            i for i, container in block_containers.items() if container is best
        ]
        return (
            range(best_indices[0], best_indices[-1] + 1) if best_indices else range(0)
        )
