"""Executor-side kernels for template inference. See `starsift.llm.html_extraction`."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from starsift.kernels.arrays import Batches, flatten_lists, list_lengths
from starsift.llm.kernels.articles import (
    EMPTY_TEMPLATE,
    Template,
    extract_article_blocks,
    get_text_containers,
    prose_length,
)
from starsift.llm.kernels.buffers import (
    is_run_start,
    owners,
    split_batches,
    explode_structs,
)
from starsift.llm.kernels.markup import HEADING_TAGS, Page, hash_token
from starsift.llm.kernels.text import mix64

# A token with a null `tag` is a text block, and `home` is the container it is attributed to.
_TOKEN_TYPE = pa.struct(
    {
        "token": pa.int64(),
        "parent": pa.int64(),
        "tag": pa.string(),
        "home": pa.int64(),
        "prose": pa.int64(),
        "count": pa.int64(),
    }
)
SKELETONS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "page": pa.int64(),
        "article": pa.int64(),
        "sequence": pa.list_(pa.int64()),
        "tokens": pa.list_(_TOKEN_TYPE),
    }
)
TOKEN_POSITIONS_SCHEMA = "host string, token bigint, first bigint, last bigint"
_CLASS_TYPE = pa.struct(
    {
        "class_id": pa.int64(),
        "parent_id": pa.int64(),
        "is_record": pa.bool_(),
        "elements": pa.list_(pa.int64()),
        "texts": pa.list_(pa.int64()),
    }
)
TEMPLATES_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "classes": pa.list_(_CLASS_TYPE),
        "slots": pa.list_(pa.struct({"element": pa.int64(), "prose": pa.float64()})),
    }
)
ARTICLES_SCHEMA = (
    "page_id bigint, url string, text string, n_blocks bigint, n_template_blocks bigint"
)

_RECORD_TAGS = ("article", "div")


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    return (Page(html.decode(errors="replace")) for html in batch["html"].to_pylist())


def skeletons(batches: Batches) -> Batches:
    """Reduce each page to its tokens and a hash of the `article` extracted without a template."""
    for batch in split_batches(batches, "html"):
        rows = [
            (_article_hash(page), page.tokens, _distinct_tokens(page))
            for page in _parse_pages(batch)
        ]
        yield pa.record_batch(
            [batch["host"], batch["page"], *map(list, zip(*rows))], SKELETONS_SCHEMA
        )


def _article_hash(page: Page) -> int:
    """Hash the article with its headlines, in case long boilerplate is mistaken for it on every page."""
    headlines = [
        b for b in page.blocks if b.element.tag in ("h1", "h2") and not b.n_links
    ]
    return hash_token(
        0,
        str(
            [b.token for b in headlines + extract_article_blocks(page, EMPTY_TEMPLATE)]
        ),
    )


def _distinct_tokens(page: Page) -> list[tuple]:
    counts = Counter(page.tokens)
    containers = get_text_containers(page)
    fields_by_token = {
        element.token: (element.parent and element.parent.token, element.tag, None, 0)
        for element in page.elements
    }
    for block in page.blocks:
        element = block.element
        fields_by_token[block.token] = (
            element.token,
            None,
            containers[element].token,
            prose_length(block),
        )
    return [
        (token, *fields, counts[token]) for token, fields in fields_by_token.items()
    ]


def places_in_classes(batches: Batches) -> Batches:
    """Compute the min (`first`) and max (`last`) position of each member within a class occurrence.

    On a page, the tokens of an ordered class with n `members` repeat one sequence of length n. A
    member is therefore ordered if and only if its position among them, modulo n, is constant.
    """
    for batch in batches:
        row, member, class_id, class_size = explode_structs(
            batch["members"], "token", "class_id", "size"
        )
        if not len(member):
            continue
        page = owners(list_lengths(batch["sequence"]))
        token = flatten_lists(batch["sequence"])
        member_keys = _hash_row_token_pairs(row, member)
        token_keys = _hash_row_token_pairs(page, token)
        order = np.argsort(member_keys)
        matches = order[
            np.searchsorted(member_keys[order], token_keys).clip(
                max=len(member_keys) - 1
            )
        ]
        matches = matches[member_keys[matches] == token_keys]
        group_keys = _hash_row_token_pairs(row[matches], class_id[matches])
        order = np.argsort(group_keys, kind="stable")
        matches, position = matches[order], np.arange(len(matches))
        position -= np.maximum.accumulate(position * is_run_start(group_keys[order]))
        columns = {
            "host": batch["host"].take(row[matches]),
            "token": member[matches],
            "at": position % class_size[matches],
        }
        min_max = pa.table(columns).group_by(["host", "token"], use_threads=False)
        min_max = min_max.aggregate([("at", "min"), ("at", "max")])
        yield from min_max.rename_columns(
            {"at_min": "first", "at_max": "last"}
        ).to_batches()


def _hash_row_token_pairs(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return mix64(rows) ^ hashes.view(np.uint64)


def nest_classes(batches: Batches) -> Batches:
    """Build each host's template from its frequent `tokens`."""
    for batch in batches:
        rows = []
        for host, host_tokens in zip(batch["host"].to_pylist(), batch["tokens"]):
            tokens = {
                fields["token"]: SimpleNamespace(**fields)
                for fields in host_tokens.as_py()
            }
            fixed_texts = _find_fixed_texts(tokens)
            classes = _build_class_hierarchy(tokens, fixed_texts)
            slots = _compute_slots(tokens, fixed_texts)
            rows.append({"host": host, "classes": classes, "slots": slots})
        yield pa.RecordBatch.from_pylist(rows, TEMPLATES_SCHEMA)


def _find_fixed_texts(tokens: dict) -> list[SimpleNamespace]:
    """Return the ordered text tokens that have an ancestor element in their own class.

    If an element of another class sits between the text and that ancestor, the two classes
    interleave. That element is then assumed to have two roles, like a paragraph that contains a
    notice. However, if such texts are longer than a non-empty variable remainder, the pages are
    versions of the same article, and the texts are treated as article content.
    """
    candidates, fixed_lengths = [], Counter()
    for text in tokens.values():
        if text.tag is None and text.is_ordered:
            ancestor = tokens.get(text.parent)
            while ancestor and ancestor.class_id != text.class_id:
                ancestor = tokens.get(ancestor.parent)
            if ancestor:
                candidates.append(text)
                fixed_lengths[text.parent] += text.prose
    return [
        text
        for text in candidates
        if not 0
        < tokens[text.parent].prose - fixed_lengths[text.parent]
        < fixed_lengths[text.parent]
        or tokens[text.parent].class_id == text.class_id
    ]


def _build_class_hierarchy(
    tokens: dict, fixed_texts: list[SimpleNamespace]
) -> list[dict]:
    """Return the valid classes, each with its parent class.

    A class is valid if all its root elements are nested in a single other class. It is a record
    (e.g. a comment or teaser) if it repeats within that parent, has several fields and no heading.
    """
    members_by_class = defaultdict(list)
    child_tags = defaultdict(list)
    for token in [
        *(t for t in tokens.values() if t.tag and t.is_ordered),
        *fixed_texts,
    ]:
        members_by_class[token.class_id].append(token)
        child_tags[token.parent].append(token.tag)
    classes = []
    for class_id, members in members_by_class.items():
        elements = {member.token: member for member in members if member.tag}
        roots = [
            element for element in elements.values() if element.parent not in elements
        ]
        parent_ids = {
            tokens[root.parent].class_id for root in roots if root.parent in tokens
        }
        parent_ids.discard(class_id)
        if len(parent_ids) > 1 or not roots:
            continue
        tags = [tag for element in elements for tag in child_tags[element]]
        n_fields = len(tags) + (roots[0].prose > 0)
        is_repeated = (
            len(roots) == 1
            and roots[0].tag in _RECORD_TAGS
            and roots[0].count > roots[0].n_pages
        )
        classes.append(
            {
                "class_id": class_id,
                "parent_id": min(parent_ids, default=None),
                "is_record": is_repeated
                and n_fields > 1
                and HEADING_TAGS.isdisjoint(tags),
                "elements": list(elements),
                "texts": [member.token for member in members if not member.tag],
            }
        )
    return classes


def _compute_slots(tokens: dict, fixed_texts: list[SimpleNamespace]) -> list[dict]:
    """Compute the mean length of the variable prose in each container."""
    fixed_lengths = Counter()
    for text in fixed_texts:
        fixed_lengths[text.home] += text.prose
    return [
        {
            "element": token,
            "prose": max(0, stats.held - fixed_lengths[token]) / stats.count,
        }
        for token, stats in tokens.items()
        if stats.held
    ]


def extract(batches: Batches) -> Batches:
    """Extract each page's article text using the `classes` and `slots` of its host."""
    for batch in split_batches(batches, "html"):
        templates, rows = {}, []
        for row, (host, page) in enumerate(
            zip(batch["host"].to_pylist(), _parse_pages(batch))
        ):
            if host not in templates:
                templates[host] = _build_template(
                    batch["classes"][row].as_py(), batch["slots"][row].as_py()
                )
            template = templates[host]
            texts = [block.text for block in extract_article_blocks(page, template)]
            n_template_blocks = sum(
                block.token in template.fixed for block in page.blocks
            )
            rows.append(("\n".join(texts), len(texts), n_template_blocks))
        column_names = ["page_id", "url", "text", "n_blocks", "n_template_blocks"]
        yield pa.record_batch(
            [batch["page_id"], batch["url"], *map(list, zip(*rows))], column_names
        )


def _build_template(classes: list[dict] | None, slots: list[dict] | None) -> Template:
    if classes is None:
        return EMPTY_TEMPLATE
    return Template(
        {text for token_class in classes for text in token_class["texts"]},
        {slot["element"]: slot["prose"] for slot in slots},
        {
            element
            for token_class in classes
            if token_class["is_record"]
            for element in token_class["elements"]
        },
    )
