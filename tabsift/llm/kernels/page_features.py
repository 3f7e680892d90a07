"""Features for classifying a page's text blocks as article content or boilerplate."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from tabsift.llm.kernels.html_blocks import Block, Element

# Tags, and words in class names, ids and ARIA roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "menu", "nav"})
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog discussion foot footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply respond search share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset({"article", "content", "entry", "main", "post", "story"})
_NOTICE_PATTERN = re.compile(
    "©|all rights reserved|cookies|privacy policy|advertisement|sponsored|subscribe|sign in|log in"
)

# Classes such as "has-sidebar" or "tag-social" describe the article, not the element's role.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:has|no|with|without|is|tag|category)[-_]\S*"
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_TEXT_TAGS = _HEADINGS | {"p", "pre", "blockquote", "li"}
_MAX_NOTICE_CHARS = 300


class Features(NamedTuple):
    """The feature vector of a block. The first three features come from semantic markup, which many pages lack."""

    furniture: float
    in_article: float
    beside_article: float
    in_densest: float
    linked: float
    length: float
    title: float
    heading: float
    paragraph: float
    sentence: float
    notice: float
    constant: float = 1.0


N_MARKUP_FEATURES = 3


class _ElementContext(NamedTuple):
    furniture: bool = False
    in_header: bool = False
    # Confidence that the element is inside the article: 1 for a class name, 2 for <main>, 3 for <article>.
    landmark: int = 0
    text_element: Element | None = None


def extract_block_features(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> list[Features]:
    """Return the features of every block on a page."""
    non_link_chars = [len(block.text) * (1 - block.link_share) for block in blocks]
    contexts = _build_element_contexts(
        elements,
        _subtree_sums(
            elements, [(block.element, n) for block, n in zip(blocks, non_link_chars)]
        ),
    )
    block_contexts = [contexts[block.element.number] for block in blocks]
    containers = [
        ctx.text_element or block.element for block, ctx in zip(blocks, block_contexts)
    ]
    boilerplate_mask = [
        ctx.furniture
        or (ctx.in_header and not (ctx.landmark and container.tag in _HEADINGS))
        for ctx, container in zip(block_contexts, containers)
    ]
    max_landmark = max(
        (
            ctx.landmark
            for ctx, n, is_boilerplate in zip(
                block_contexts, non_link_chars, boilerplate_mask
            )
            if n and not is_boilerplate
        ),
        default=0,
    )
    densest_mask = _densest_subtree_mask(
        elements,
        [
            (container, n)
            for container, n, is_boilerplate in zip(
                containers, non_link_chars, boilerplate_mask
            )
            if not is_boilerplate
        ],
    )
    features = []
    for block, ctx, container, is_boilerplate in zip(
        blocks, block_contexts, containers, boilerplate_mask
    ):
        link_penalty = 0.0 if container.tag == "h1" else block.link_share**2
        content_weight = 0.0 if is_boilerplate else 1 - link_penalty
        features.append(
            Features(
                furniture=is_boilerplate,
                in_article=content_weight
                * (0 < max_landmark == ctx.landmark)
                * max_landmark
                / 3,
                beside_article=(ctx.landmark < max_landmark) * max_landmark / 3,
                in_densest=content_weight * densest_mask[block.element.number],
                linked=link_penalty,
                length=min(1.0, math.log1p(block.text.count(" ")) / 4),
                title=container.tag == "h1",
                heading=container.tag in _HEADINGS,
                paragraph=container.tag == "p",
                sentence=block.text[-1] in ".!?…。",
                notice=len(block.text) < _MAX_NOTICE_CHARS
                and bool(_NOTICE_PATTERN.search(block.text.lower())),
            )
        )
    return features


def _subtree_sums(
    elements: Sequence[Element], values: Sequence[tuple[Element, float]]
) -> list[float]:
    sums = [0.0] * len(elements)
    for element, value in values:
        sums[element.number] += value
    for element in reversed(elements[1:]):
        sums[element.parent.number] += sums[element.number]
    return sums


def _build_element_contexts(
    elements: Sequence[Element], non_link_chars: Sequence[float]
) -> list[_ElementContext]:
    title_counts = _subtree_sums(
        elements,
        [(element, 1) for element in elements if element.tag in ("h1", "main")],
    )
    text_ratios = [n_chars / max(non_link_chars[0], 1) for n_chars in non_link_chars]
    # If a large <article> contains the title, treat the other articles as teasers or comments.
    has_main_article = any(
        el.tag == "article" and title_counts[el.number] and text_ratios[el.number] > 0.2
        for el in elements
    )
    contexts = [_ElementContext()]
    for element in elements[1:]:
        parent_ctx = contexts[element.parent.number]
        tag = element.tag
        words = _tokenize_element_names(element)
        # A form or layout element that contains the title and most of the text is a wrapper, not boilerplate.
        text_ratio = text_ratios[element.number]
        has_title = bool(title_counts[element.number])
        is_wrapper = (
            text_ratio > 0.5
            if has_title
            else text_ratio > 0.95 and not title_counts[0] and tag == "form"
        )
        own_landmark = (
            3
            if tag == "article"
            else 2 if tag == "main" else int(not _ARTICLE_WORDS.isdisjoint(words))
        )
        is_header = tag == "header" or ("header" in words and not is_wrapper)
        has_boilerplate_hint = (
            tag == "form" or not _BOILERPLATE_WORDS.isdisjoint(words)
        ) and not is_wrapper
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or has_boilerplate_hint
            or (tag == "article" and has_main_article and not has_title)
        )
        contexts.append(
            _ElementContext(
                parent_ctx.furniture or is_boilerplate,
                parent_ctx.in_header or is_header,
                (
                    parent_ctx.landmark
                    if is_header
                    else max(parent_ctx.landmark, own_landmark)
                ),
                element if tag in _TEXT_TAGS else parent_ctx.text_element,
            )
        )
    return contexts


def _tokenize_element_names(element: Element) -> list[str]:
    if not element.attributes or element.tag in ("html", "body"):
        return []
    names = " ".join(
        element.attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return [
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", names))
    ]


def _densest_subtree_mask(
    elements: Sequence[Element], paragraphs: Sequence[tuple[Element, float]]
) -> list[bool]:
    """Return a mask of the elements in the subtree whose root has the highest text score.

    An element's score is the non-link text length of its children plus half that of its grandchildren.
    The score is doubled for the parent of a title.
    """
    scores = [0.0] * len(elements)
    title_parents = set()
    for container, n_chars in paragraphs:
        parent = container.parent or container
        scores[parent.number] += n_chars
        if parent.parent:
            scores[parent.parent.number] += n_chars / 2
        if container.tag == "h1":
            title_parents.add(parent.number)
    best = max(
        range(len(elements)),
        key=lambda index: scores[index] * (1 + (index in title_parents)),
    )
    mask = [best == 0]
    for element in elements[1:]:
        mask.append(element.number == best or mask[element.parent.number])
    return mask
