"""Select the nodes of a page layout that contain the article, based on importance scores."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from starloom.llm.page_tree import Role


@dataclass(frozen=True)
class PruningConfig:
    """Settings for boilerplate removal.

    A branch is pruned if its importance is below ``least_importance`` times that of the page's main
    text. ``attenuation`` is the fraction of a single-style node's importance that comes from the
    text in its subtree. ``trust_markup`` lets tags and class names, such as ``nav`` or ``comments``,
    exclude a branch even if it differs on every page, and guides selection on single-page sites.
    """

    least_importance: float = 0.35
    attenuation: float = 0.9
    trust_markup: bool = True


@dataclass(frozen=True)
class LayoutNode:
    """A layout node, with the mean size of its own text and its entropies across the site.

    Nodes of the same ``kind`` differ only in their position among similar siblings.
    """

    parent: int
    kind: int
    role: int
    has_headline: bool
    size: float
    link_size: float
    styles: int
    presentation: float
    content: float

    @property
    def own_importance(self) -> float:
        """The entropy of the node's own text, discounted by link density except in headlines."""
        link_size = 0 if self.has_headline else self.link_size
        return self.content * max(1 - link_size / self.size, 0) if self.size else 0.0


def kept_branches(branches: Sequence[LayoutNode], pruning: PruningConfig) -> list[bool]:
    """Return whether each node's own text belongs to the article, in document order."""
    roles = [branch.role if pruning.trust_markup else Role.PLAIN for branch in branches]
    in_content = _propagate_flags(
        branches, [role in (Role.ARTICLE, Role.MAIN) for role in roles]
    )
    is_boilerplate = _flag_boilerplate(branches, roles, in_content)
    importance = composite_importance(branches, pruning.attenuation)

    def score_candidate(index: int) -> float:
        branch = branches[index]
        boost = (10 if in_content[index] else 1) * (2 if branch.has_headline else 1)
        return (
            boost
            * branch.size
            * (min(importance[index], branch.own_importance) + 0.001)
        )

    candidates = [
        i for i, branch in enumerate(branches) if branch.size and not is_boilerplate[i]
    ]
    if not candidates:
        return [False] * len(branches)
    main_index = max(candidates, key=score_candidate)

    threshold = pruning.least_importance * branches[main_index].own_importance
    main_path = set(_iter_ancestors(branches, main_index))
    below_threshold = [
        value < threshold and index not in main_path
        for index, value in enumerate(importance)
    ]
    is_pruned = _propagate_flags(branches, below_threshold)
    kept_indices = {
        i
        for i in candidates
        if not is_pruned[i] and branches[i].own_importance >= threshold
    }
    article_range = _find_article_range(branches, roles, main_index, kept_indices)
    return [
        index in kept_indices and index in article_range
        for index in range(len(branches))
    ]


def composite_importance(
    branches: Sequence[LayoutNode], attenuation: float
) -> list[float]:
    """Score each node by blending its presentation entropy with its subtree's text importance."""
    sizes = [branch.size for branch in branches]
    weighted_sums = [branch.size * branch.own_importance for branch in branches]
    importance = [0.0] * len(branches)
    for index in reversed(range(len(branches))):
        branch = branches[index]
        subtree_weight = attenuation**branch.styles
        subtree_importance = weighted_sums[index] / sizes[index] if sizes[index] else 0
        importance[index] = (
            1 - subtree_weight
        ) * branch.presentation + subtree_weight * subtree_importance
        if index:
            sizes[branch.parent] += sizes[index]
            weighted_sums[branch.parent] += sizes[index] * importance[index]
    return importance


def _flag_boilerplate(
    branches: Sequence[LayoutNode], roles: list[int], in_content: list[bool]
) -> list[bool]:
    """Flag the nodes inside elements that the markup identifies as boilerplate.

    A header inside the content counts as content. A nested article is treated as a comment, making
    it suspect like a form or an element with a boilerplate-like name. Suspect elements are flagged
    unless they contain the headline or the main element. If the page has neither, the first article
    is used instead.
    """
    articles = [index for index, role in enumerate(roles) if role == Role.ARTICLE]
    in_article = _propagate_flags(branches, [role == Role.ARTICLE for role in roles])
    nested_articles = {
        index for index in articles if in_article[branches[index].parent]
    }
    wraps_content = [
        branch.has_headline or role == Role.MAIN
        for branch, role in zip(branches, roles)
    ]
    if articles and not any(wraps_content):
        wraps_content[articles[0]] = True
    for index in range(len(branches) - 1, 0, -1):
        wraps_content[branches[index].parent] |= wraps_content[index]

    def is_boilerplate(index: int) -> bool:
        if roles[index] == Role.SUSPECT or index in nested_articles:
            return not wraps_content[index]
        if roles[index] == Role.HEADER:
            return not in_content[index]
        return roles[index] == Role.FURNITURE

    return _propagate_flags(
        branches, [is_boilerplate(index) for index in range(len(branches))]
    )


def _find_article_range(
    branches: Sequence[LayoutNode],
    roles: list[int],
    main_index: int,
    kept_indices: set[int],
) -> range:
    """Return the index range from the headline to the end of the last article body element.

    The body is the article element enclosing the main text, and its headline is only searched for
    within the same parent. Without an article element, the body is the outermost enclosing element
    that has prose of its own, together with all elements of the same kind.
    """
    ancestors, min_headline_index = list(_iter_ancestors(branches, main_index)), 0
    if articles := [index for index in ancestors if roles[index] == Role.ARTICLE]:
        body_indices = {articles[0]}
        min_headline_index = branches[articles[0]].parent or articles[0]
    else:
        prose_indices = (
            i
            for i in ancestors[:-1]
            if i in kept_indices and not branches[i].has_headline
        )
        body_kind = branches[min(prose_indices, default=main_index)].kind
        body_indices = {
            index for index, branch in enumerate(branches) if branch.kind == body_kind
        }
    in_body = _propagate_flags(
        branches, [index in body_indices for index in range(len(branches))]
    )
    last_index = max(index for index, is_in_body in enumerate(in_body) if is_in_body)
    headlines = [
        i
        for i in kept_indices
        if branches[i].has_headline and min_headline_index <= i <= last_index
    ]
    return range(min(*body_indices, max(headlines, default=last_index)), last_index + 1)


def _iter_ancestors(branches: Sequence[LayoutNode], index: int) -> Iterator[int]:
    while index >= 0:
        yield index
        index = branches[index].parent


def _propagate_flags(branches: Sequence[LayoutNode], flags: list[bool]) -> list[bool]:
    """Return whether each node or any of its ancestors is flagged."""
    result = list(flags)
    for index in range(1, len(branches)):
        result[index] |= result[branches[index].parent]
    return result
