"""Main text extraction from web pages using tag path ratios.

Each tag path from the root has two ratios: text and punctuation per text node (see
``tag_paths``). Prose has high ratios; menus, buttons and notices have low ones.

1. Find the *peak*, the flow with the most prose, giving extra weight to prose under the headline.
2. Smooth each path's ratios towards those of its flow, so that headings and lists are included.
3. Combine the two smoothed ratios into a score by taking their geometric mean.
4. Keep a path if its score, weighted by its element names and its proximity to the peak, reaches a
   fraction of the peak's score. Names on the peak's own ancestors carry no penalty.
5. Cap each heading's score at the best score in its section, so that the heading of a menu or a
   comment section is dropped along with it.
"""

import math
from collections import Counter
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.llm.columns import map_blocks, to_valid_unicode
from colophon.llm.html_nodes import (
    BOILERPLATE_WEIGHT,
    HEADING_TAGS,
    PROSE_TAGS,
    TABLE_TAGS,
)
from colophon.llm.tag_paths import Ratios, TagPath, TagPaths, normalize_whitespace

THRESHOLD = 0.35

# Smoothing factors: towards a path's own flow, and towards the peak for a nested container.
_FLOW_SHARE, _BOX_SHARE = 0.8, 0.05
# Proximity weights for paths outside the peak but in its story, and for paths further away.
_NEAR, _FAR = 0.7, 0.02

# Peak selection weights for headings and for text outside prose tags, relative to paragraphs.
_HEADING, _BARE = 0.02, 0.25
# Boosts for a flow that is named as content, is in the headline's story, or contains the headline.
_NAMED, _IN_STORY, _AT_HEADLINE = 3, 8, 3
# Sentences next to a headline count as a lead-in if another flow has this many times their prose.
_DOMINANCE_RATIO = 5

Weights = dict[TagPath, float]


def score_paths(page: TagPaths) -> Weights:
    """Score each path that has text by its weighted, smoothed ratios, relative to the peak."""
    if not (peak := _find_peak_path(page)):
        return {}
    peak_headline = (
        [page.headline] if page.headline and page.headline.flow is peak.flow else []
    )
    weights = page.weights(forgiven={*peak.upwards(), *peak_headline})
    proximity = _proximity_weights(page, peak.flow, weights)
    scores = {}
    peak_ratios = _flow_ratios(page.flows[peak.flow], weights)
    for flow, paths in page.flows.items():
        flow_ratios = _flow_ratios(paths, weights)
        is_near = proximity[flow] > _FAR
        is_cell = flow.tag in TABLE_TAGS and peak.flow.tag not in TABLE_TAGS
        for path in paths:
            tag = path.parent.tag if path.tag == "a" else path.tag
            smoothed = path.ratios()
            if not _is_navigation(path):
                smoothed = smoothed.towards(flow_ratios, _FLOW_SHARE)
                # Tables, figures and headings are often wrapped in their own containers.
                is_structure = (
                    is_cell or tag in TABLE_TAGS or tag in PROSE_TAGS and tag != "p"
                )
                if is_near and is_structure or page.headline in (path, path.parent):
                    smoothed = smoothed.towards(peak_ratios, _FLOW_SHARE)
                elif is_near:
                    smoothed = smoothed.towards(peak_ratios, _BOX_SHARE)
            scores[path] = (
                weights[path] * proximity[flow] * smoothed.fused() / peak_ratios.fused()
            )
    return scores | _heading_scores(page, scores, peak)


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the text of a page's content paths in order, with a blank line between blocks."""
    page = TagPaths(html)
    scores = score_paths(page)
    blocks = (
        normalize_whitespace(
            text
            for path, text in runs
            if scores.get(path, 0) >= threshold or text.isspace()
        )
        for runs in page.blocks
    )
    return "\n\n".join(filter(None, blocks))


def extract_main_text(
    pages: DataFrame, threshold: float = THRESHOLD, html_column: str = "html"
) -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``.

    A path is kept if its score is at least ``threshold`` times the peak's. Character references
    are decoded, and whitespace within a block is collapsed to one space. A null or all-boilerplate
    page gives an empty string. If flows tie for the peak, the first is used. Each row is parsed in
    full and independently, so duplicate rows give identical texts and empty input returns no rows.
    """

    def extract_block(block: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, threshold) for html in block.to_pylist()], pa.string()
        )

    extracted = pages.withColumn(
        "text",
        map_blocks(to_valid_unicode(html_column), "string", lambda: extract_block),
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _is_navigation(path: TagPath) -> bool:
    """Return whether a path is a menu, or a link path with more text nodes than its parent.

    A link that fills a paragraph or a heading counts as prose instead.
    """
    if path.tag != "a":
        return path.tag == "menu"
    parent = path.parent
    is_prose = parent.tag == "p" or parent.tag in HEADING_TAGS
    return not is_prose and len(path.places) > len(parent.places)


def _heading_scores(page: TagPaths, scores: Weights, peak: TagPath) -> Weights:
    """Return capped scores for headings whose parent has at least two text nodes per heading."""
    max_scores, node_counts = Counter(), Counter()
    for path in reversed(page.paths):
        if path.tag not in HEADING_TAGS:
            max_scores[path.parent] = max(
                max_scores[path.parent], max_scores[path], scores.get(path, 0)
            )
            node_counts[path.parent] += node_counts[path] + len(path.places)
    ancestors = page.above(filter(None, [peak, page.headline]))
    headings = (
        path
        for path in scores
        if path.tag in HEADING_TAGS and path.parent not in ancestors
    )
    return {
        path: min(scores[path], max_scores[path.parent])
        for path in headings
        if node_counts[path.parent] >= 2 * len(path.places)
    }


def _flow_ratios(paths: list[TagPath], weights: Weights) -> Ratios:
    """Return the mean ratios of a flow's paths, weighted by path weight and text length."""
    mean, total_weight = Ratios(), 0
    for path in paths:
        if weight := weights[path] * path.characters:
            total_weight += weight
            mean = mean.towards(path.ratios(), weight / total_weight)
    return mean


def _measure_prose(page: TagPaths, anchor: TagPath | None) -> Weights:
    """Score the prose in each path, down-weighting boilerplate and ignoring fragments within it.

    An element containing both the anchor and a sentence is not boilerplate, unless it is a header.
    """
    with_sentences = page.above(path for path in page.paths if path.sentences)
    wrappers = with_sentences & page.above([anchor] if anchor else [])
    weights = page.weights(forgiven={p for p in wrappers if p.tag != "header"})
    scores = {}
    for flow, paths in page.flows.items():
        weight_cutoff = 0 if page.has_body(flow) else BOILERPLATE_WEIGHT
        # Prose spread over many repeated elements is a listing rather than an article.
        boost = (_NAMED if flow.role == "body" else 1) / math.sqrt(
            max(flow.elements, 1)
        )
        for path in paths:
            tag_weight = (
                _HEADING
                if path.tag in HEADING_TAGS
                else 1 if path.tag in PROSE_TAGS else _BARE
            )
            weight = weights[path] if weights[path] > weight_cutoff else 0
            scores[path] = (
                boost * tag_weight * weight * len(path.places) * path.ratios().fused()
            )
    return scores


def _find_peak_path(page: TagPaths) -> TagPath | None:
    """Return the top-scoring path of the flow with the most prose.

    Return None if the page contains only boilerplate fragments.
    """
    body_flows = [flow for flow in page.flows if page.has_body(flow)]
    anchor = page.headline
    if body_flows and not anchor:
        first_body = min(body_flows, key=lambda flow: flow.tag != "article")
        anchor = max(page.flows[first_body], key=lambda path: path.sentences)
    get_path_score = _measure_prose(page, anchor).get
    flow_scores = {
        flow: sum(map(get_path_score, paths)) for flow, paths in page.flows.items()
    }
    if not (max_score := max(flow_scores.values(), default=0)):
        return None
    if anchor:
        # The story extends up from the headline to the nearest ancestor containing body text.
        is_h1 = anchor.tag == "h1"
        body_ancestors = page.above(
            flow
            for flow in body_flows
            if _DOMINANCE_RATIO * flow_scores[flow] >= max_score
        )
        story_roots = (
            p
            for p in anchor.upwards()
            if p in body_ancestors or is_h1 and p.tag == "article"
        )
        for flow in page.below(next(story_roots, None)) & flow_scores.keys():
            flow_scores[flow] *= _IN_STORY
        if is_h1 or anchor.flow in body_ancestors:
            flow_scores[anchor.flow] *= _AT_HEADLINE
    return max(page.flows[max(flow_scores, key=flow_scores.get)], key=get_path_score)


def _proximity_weights(page: TagPaths, peak: TagPath, weights: Weights) -> Weights:
    """Weight each flow: 1 within the peak, ``_NEAR`` within its story, and ``_FAR`` elsewhere.

    The story is the element enclosing the peak that has the story role, plus everything between
    the headline and that element. If there is no such element, it is the smallest one containing
    both the peak and the headline, from the headline onwards.
    """
    positions = [position for path in page.flows[peak] for position in path.places]
    first = min(positions)
    last = max(positions)
    ancestors = {*peak.upwards()}
    headline = page.headline
    story_root = next((path for path in peak.upwards() if path.role == "story"), None)
    peak_paths, story_paths, headline_scope = (
        page.below(peak),
        page.below(story_root),
        set(),
    )
    has_headline = (
        headline
        and weights[headline] > BOILERPLATE_WEIGHT
        and page.headline_place <= first
    )
    if has_headline:
        headline_branch = [
            *takewhile(lambda path: path not in ancestors, headline.upwards())
        ]
        if headline_branch and not any(
            path.tag == "article" for path in headline_branch
        ):
            headline_scope = page.below(headline_branch[-1].parent)
    comment_paths = (
        _find_comment_list_paths(page, ancestors) if page.has_body(peak) else set()
    )

    def get_proximity(flow: TagPath) -> float:
        after_peak = all(path.places[0] > last for path in page.flows[flow])
        before_headline = all(
            path.places[-1] < page.headline_place for path in page.flows[flow]
        )
        if after_peak and flow in comment_paths:
            return _FAR
        if before_headline and has_headline and headline.tag == "h1" and not story_root:
            return _FAR
        if flow in peak_paths:
            return 1
        follows_headline = (
            flow in headline_scope
            and not before_headline
            and not (after_peak and story_root)
        )
        return _NEAR if flow in story_paths or follows_headline else _FAR

    return {flow: get_proximity(flow) for flow in page.flows}


def _find_comment_list_paths(
    page: TagPaths, peak_ancestors: set[TagPath]
) -> set[TagPath]:
    """Return the paths in reader comment lists, detected as repeated containers without headings.

    A list needs three containers, or two if they have both a sentence and a byline (a text
    fragment outside prose tags).
    """
    with_heading = page.above(path for path in page.paths if path.tag in ("h2", "h3"))
    comment_paths = set()
    fragments = (path for path in page.paths if path.places and not path.sentences)
    with_byline = page.above(
        path for path in fragments if path.tag in ("article", "div", "header")
    )
    with_byline &= page.above(path for path in page.paths if path.sentences)
    for path in page.paths[1:]:
        min_elements = (2 if path in with_byline else 3) * path.parent.flow.elements
        is_entry = path.tag in ("article", "div") and path.elements >= min_elements
        if (
            path.parent in comment_paths
            or is_entry
            and path.parent not in peak_ancestors
            and path not in with_heading
        ):
            comment_paths.add(path)
    return comment_paths
