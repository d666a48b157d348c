"""Test main-content container selection against scoring each container independently. All pages are synthetic."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry.llm.extraction import extract_main_text

ANCESTOR_WEIGHTS = (Fraction(1), Fraction(1, 2), Fraction(1, 6), Fraction(1, 9))

# Paragraphs are (letter, comma, link character) counts; containers are lists. Link density never exceeds 50%.
PARAGRAPHS = st.tuples(st.integers(30, 400), st.integers(0, 9), st.integers(0, 30))
TREES = st.recursive(
    PARAGRAPHS,
    lambda children: st.lists(children, min_size=1, max_size=4),
    max_leaves=20,
)


def build_paragraph_texts(node, path=()) -> dict[tuple, tuple[str, str]]:
    """Map each paragraph's path from the root to its plain and link text. A path prefix makes each text unique."""
    if isinstance(node, tuple):
        num_letters, num_commas, num_link_chars = node
        return {
            path: (
                ".".join(map(str, path)) + "x" * num_letters + "," * num_commas,
                "y" * num_link_chars,
            )
        }
    return {
        leaf_path: text
        for n, child in enumerate(node)
        for leaf_path, text in build_paragraph_texts(child, (*path, n)).items()
    }


def render_html(node, texts, path=()) -> str:
    if isinstance(node, tuple):
        return "<p>{}<a href=x>{}</a></p>".format(*texts[path])
    return (
        "<div>"
        + "".join(render_html(child, texts, (*path, n)) for n, child in enumerate(node))
        + "</div>"
    )


def below(container: tuple, texts: dict) -> dict:
    return {
        path: text
        for path, text in texts.items()
        if path[: len(container)] == container
    }


def score(container: tuple, texts: dict) -> Fraction:
    content_score = num_chars = num_link_chars = 0
    for path, (plain_text, link_text) in below(container, texts).items():
        length = len(plain_text + link_text)
        distance = len(path) - len(container) - 1
        num_chars = num_chars + length
        num_link_chars = num_link_chars + len(link_text)
        if distance < len(ANCESTOR_WEIGHTS):
            content_score += (
                1 + plain_text.count(",") + min(Fraction(length, 100), 3)
            ) * ANCESTOR_WEIGHTS[distance]
    return content_score * (1 - Fraction(num_link_chars, num_chars))


@settings(deadline=None, max_examples=500)
@given(st.lists(TREES, min_size=1, max_size=4))
def test_extracts_top_scoring_container_and_complete_siblings(tree):
    texts = build_paragraph_texts(tree)
    lines = extract_main_text(render_html(tree, texts)).split("\n")
    extracted_paths = {path for path, text in texts.items() if "".join(text) in lines}
    assert lines == ["".join(texts[path]) for path in sorted(extracted_paths)]

    def matches_extraction(candidate: tuple) -> bool:
        paragraph_paths = below(candidate, texts).keys()
        while candidate and below(candidate[:-1], texts).keys() == paragraph_paths:
            candidate = candidate[:-1]
        siblings = {path[: len(candidate)] for path in below(candidate[:-1], texts)}
        high_scoring_siblings = {
            sibling
            for sibling in siblings
            if scores.get(sibling, 0) > max(scores[candidate] / 5, 5)
        }
        selected_nodes = {
            candidate,
            *high_scoring_siblings,
            *(siblings & {path[: len(candidate)] for path in extracted_paths}),
        }
        return extracted_paths == {
            path for node in selected_nodes for path in below(node, texts)
        }

    scores = {
        path[:depth]: score(path[:depth], texts)
        for path in texts
        for depth in range(len(path))
    }
    assert any(
        matches_extraction(container)
        for container, container_score in scores.items()
        if container_score == max(scores.values())
    )
