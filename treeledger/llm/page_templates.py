"""Build a template from a layout's equivalence classes and extract a page's main text from its slots."""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh64_intdigest

from treeledger.llm.page_tokens import CONTAINER_TAGS, HEADING_TAGS, Token

# Words in a class, id or role attribute that mark a slot as boilerplate, even if its text varies between pages.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer menu nav navbar navigation newsletter notice popup promo related share sidebar social "
    "sponsor sponsored widget".split()
)
# Share of its parent's text a child must exceed to be selected as the main content.
# The lower threshold applies if the child is or contains an <article> or <main>.
_DOMINANT_SHARE, _DECLARED_SHARE = 0.7, 0.3


class TemplateToken(NamedTuple):
    """A template token's equivalence class, its position in that class, and its subtree's mean slot and total characters."""

    group: int
    place: int
    slot_chars: int
    all_chars: int


Template = Mapping[int, TemplateToken]


class Layout(NamedTuple):
    """A page's layout signature, structural token positions (`frame`) and per-token boilerplate flags (`furniture`)."""

    signature: int
    frame: set[int]
    furniture: list[bool]


def detect_page_layout(tokens: Sequence[Token]) -> Layout:
    """Derive a page's layout from its containers, stopping at articles and at those with paragraphs and no deeper <h1>.

    The signature ignores boilerplate and container repeat counts, since both vary between pages with the same layout.
    """
    is_boilerplate = _flag_boilerplate(tokens)
    content_containers = {token.parent for token in tokens if token.tag == "p"}
    content_containers -= {
        tokens[i].parent
        for i in _find_elements_containing(tokens, ["h1"])
        if tokens[i].tag in CONTAINER_TAGS
    }
    path_hashes, position_by_path = {0: 0}, {}
    for position, token in enumerate(tokens):
        if (
            token.parent in path_hashes
            and not is_boilerplate[position]
            and (token.tag in CONTAINER_TAGS or token.is_control())
        ):
            path_hash = xxh64_intdigest(
                f"{token.tag} {token.names}".encode(), path_hashes[token.parent]
            )
            position_by_path.setdefault(path_hash, position)
            if token.tag != "article" and position not in content_containers:
                path_hashes[position] = path_hash
    return Layout(
        sum(position_by_path) % 2**63, set(position_by_path.values()), is_boilerplate
    )


def build_template(classes: Sequence[Mapping]) -> bytes:
    """Build a serialized template from equivalence classes, each with a `pages` count and `tokens` sorted by mean position.

    Only properly nested tokens are kept: each token's parent must belong to the same class or an enclosing one.
    A text token also needs a parent that always contains it, and must occur on most pages of the enclosing class. This
    keeps lines shared by many articles, and heavily duplicated articles, out of the template. A structural element
    (`frames`) uses its own page count as the enclosing count, regardless of how many pages have other layouts.
    """
    tokens = [
        {
            **token,
            "group": class_id,
            "place": position,
            "pages": equiv_class["pages"],
            "slot_chars": token["chars"],
        }
        for class_id, equiv_class in enumerate(classes)
        for position, token in enumerate(equiv_class["tokens"])
    ]
    tokens_by_role = {}
    for token in sorted(tokens, key=lambda token: token["depth"]):
        parent = tokens_by_role.get(token["parent"])
        if token["depth"] == 0:
            tokens_by_role[token["role"]] = {**token, "enclosing_pages": token["pages"]}
        elif parent:
            enclosing_pages = (
                parent["enclosing_pages"]
                if parent["pages"] == token["pages"]
                else parent["pages"]
            )
            always_in_parent = (
                parent["group"] == token["group"]
                or parent["steady"]
                and parent["pages"] == token["pages"]
            )
            if (
                not token["is_text"]
                or always_in_parent
                and 2 * token["pages"] > enclosing_pages
            ):
                tokens_by_role[token["role"]] = {
                    **token,
                    "enclosing_pages": (
                        token["pages"] if token["frames"] else enclosing_pages
                    ),
                }
    for token in reversed(tokens_by_role.values()):
        if token["is_text"]:
            token["slot_chars"] = 0
        if token["depth"]:
            tokens_by_role[token["parent"]]["slot_chars"] -= (
                token["chars"] - token["slot_chars"]
            )
    rows = [
        (
            role,
            token["group"],
            token["place"],
            token["slot_chars"] // token["pages"],
            token["chars"] // token["pages"],
        )
        for role, token in tokens_by_role.items()
    ]
    return np.array(rows, "<i8").tobytes()


def load_template(stored: bytes | None) -> Template:
    """Deserialize the output of `build_template`. None, used for hosts with too few pages, gives an empty template."""
    rows = np.frombuffer(stored or b"", "<i8").reshape(
        -1, 1 + len(TemplateToken._fields)
    )
    return {role: TemplateToken(*fields) for role, *fields in rows.tolist()}


def count_non_link_chars(tokens: Sequence[Token], ignored: Sequence[bool]) -> list[int]:
    """Return the number of non-link characters in each token's subtree, including the token itself."""
    char_counts = [
        0 if skip else len(token.text) - token.linked_chars
        for token, skip in zip(tokens, ignored)
    ]
    for position in range(len(tokens) - 1, 0, -1):
        char_counts[tokens[position].parent] += char_counts[position]
    return char_counts


def extract_article_text(tokens: Sequence[Token], template: Template) -> str:
    """Extract the text blocks of the page's main content slot, excluding template text and boilerplate."""
    template_tokens = _align_to_template(tokens, template)
    is_boilerplate = _flag_boilerplate(tokens)
    is_template_text = [
        bool(template_token and token.text)
        for token, template_token in zip(tokens, template_tokens)
    ]
    char_counts = count_non_link_chars(
        tokens, [*map(max, is_boilerplate, is_template_text)]
    )
    if not char_counts[0] and template_tokens[0] and not template_tokens[0].slot_chars:
        return extract_article_text(tokens, {})
    main_position = _find_main_element(
        tokens, template_tokens, is_boilerplate, char_counts
    )
    # If the article is mostly identical across pages, the pages are duplicates, so treat its template text as content.
    is_duplicate = (
        template_tokens[main_position]
        and 2 * template_tokens[main_position].slot_chars
        < template_tokens[main_position].all_chars
    )

    blocks = []
    headline = []
    main_subtree = {main_position}
    for position, token in enumerate(tokens):
        parent_tag = tokens[token.parent].tag
        if token.parent in main_subtree:
            main_subtree.add(position)
        if not token.text or is_boilerplate[position]:
            continue
        if position in main_subtree:
            is_menu = (
                token.linked_chars > 0.8 * len(token.text)
                and parent_tag != "p"
                and parent_tag not in HEADING_TAGS
            )
            if parent_tag == "h1":
                headline = []
            elif (
                is_template_text[position]
                and not is_duplicate
                or is_menu
                and tokens[main_position].tag != "article"
            ):
                continue
            blocks.append(token.text)
        elif (
            parent_tag == "h1"
            and position < main_position
            and not is_template_text[position]
        ):
            headline = [token.text]
    return "\n".join(headline + blocks)


def _align_to_template(
    tokens: Sequence[Token], template: Template
) -> list[TemplateToken | None]:
    """Map each token to its template token or None. A token that appears too early for its class is treated as page data."""
    first_occurrences = {
        token.role: template[token.role] for token in tokens if token.role in template
    }
    next_position_by_class, aligned = {}, {}
    for role, template_token in reversed(first_occurrences.items()):
        if template_token.place <= next_position_by_class.get(
            template_token.group, template_token.place
        ):
            next_position_by_class[template_token.group], aligned[role] = (
                template_token.place,
                template_token,
            )
    return [aligned.get(token.role) for token in tokens]


def _find_elements_containing(tokens: Sequence[Token], tags: Sequence[str]) -> set[int]:
    """Return the positions of elements with any of the given tags, and of their ancestors."""
    positions = set()
    for position in range(len(tokens) - 1, 0, -1):
        if position in positions or tokens[position].tag in tags:
            positions |= {position, tokens[position].parent}
    return positions


def _flag_boilerplate(tokens: Sequence[Token]) -> list[bool]:
    """Flag tokens in elements whose tag or names indicate boilerplate, unless that element wraps the whole page."""
    char_counts = count_non_link_chars(tokens, [False] * len(tokens))
    wrappers = _find_elements_containing(tokens, ["main"]) | {
        i
        for i in _find_elements_containing(tokens, ["h1"])
        if char_counts[i] > 0.8 * char_counts[0]
    }
    is_boilerplate, in_article = [False], [False]
    for position, token in enumerate(tokens[1:], 1):
        in_article.append(in_article[token.parent] or token.tag in ("article", "main"))
        names = token.names.split()
        if token.tag == "header" or names[:1] == ["header"]:
            has_boilerplate_marker = not in_article[position]
        else:
            has_boilerplate_marker = (
                token.is_control() or not _BOILERPLATE_NAMES.isdisjoint(names)
            )
        is_boilerplate.append(
            is_boilerplate[token.parent]
            or has_boilerplate_marker
            and position not in wrappers
        )
    return is_boilerplate


def _find_main_element(
    tokens: Sequence[Token],
    template_tokens: Sequence[TemplateToken | None],
    is_boilerplate: Sequence[bool],
    char_counts: Sequence[int],
) -> int:
    """Descend from the root while one container has most of the slot text, on this page and on similar pages.

    Stops at an article, or at the parent of a repeated container (such as a section) so that its siblings are included.
    """
    children = defaultdict(list)
    semantic_elements = _find_elements_containing(tokens, ["article", "main"])
    for position, token in enumerate(tokens):
        if not is_boilerplate[position]:
            children[token.parent].append(position)
    main_position = 0
    while children[main_position] and tokens[main_position].tag != "article":
        weights = Counter(
            {
                i: char_counts[i]
                + (template_tokens[i].slot_chars if template_tokens[i] else 0)
                for i in children[main_position]
            }
        )
        ((best_child, weight),) = weights.most_common(1)
        same_kind_children = [
            i
            for i in children[main_position]
            if tokens[i].kind == tokens[best_child].kind
        ]
        class_ids = {
            template_tokens[i].group if template_tokens[i] else -i
            for i in same_kind_children
        }
        is_layout_div = (
            tokens[best_child].tag == "div"
            and not tokens[best_child].names
            and any(tokens[i].tag for i in children[best_child])
        )
        threshold = (
            _DECLARED_SHARE if best_child in semantic_elements else _DOMINANT_SHARE
        ) * weights.total()
        if (
            tokens[best_child].tag not in CONTAINER_TAGS
            or weight <= threshold
            or len(class_ids) > 1
            and not is_layout_div
        ):
            break
        main_position = best_child
    return main_position
