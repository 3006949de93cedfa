"""Load a tokenizer file and broadcast it to the executors."""

from __future__ import annotations

import json
import os
from dataclasses import asdict, dataclass
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

# The regex that word-level BPE tokenizers use to split text into words, digits and punctuation.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Steps that process each word independently, so a text's ids are its words' ids concatenated.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)


@dataclass(frozen=True)
class TokenizerSpec:
    """A tokenizer definition for the `tokenizers` library, and the end-of-document token id.

    Token ids match `encode(text, add_special_tokens=False)` exactly and are never truncated. If
    the tokenizer is known to encode words independently (`by_word`), each worker caches token ids
    by word, which is several times faster.
    """

    definition: str
    by_word: bool
    end_id: int
    id_bytes: int

    @classmethod
    def from_file(
        cls, name: str, end_id: int, folder: str | None = None
    ) -> TokenizerSpec:
        """Read the JSON file `name` in `folder`, which defaults to `$TOKENIZER_DIR`."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            "utf-8"
        )
        config = json.loads(definition)
        vocabulary = config["model"]["vocab"]
        ids = (
            vocabulary.values()
            if isinstance(vocabulary, dict)
            else range(len(vocabulary))
        )
        max_id = max([end_id, *ids, *(token["id"] for token in config["added_tokens"])])
        return cls(
            definition,
            _supports_wordwise_encoding(config),
            end_id,
            2 if max_id < 2**16 else 4,
        )

    def broadcast(self, spark: SparkSession) -> Broadcast:
        return spark.sparkContext.broadcast(asdict(self))


def _supports_wordwise_encoding(config: dict) -> bool:
    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        return stage.get(steps_key, [stage]) if stage else []

    def matches_any(step: dict, patterns: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in pattern.items())
            for pattern in patterns
        )

    def is_split_safe(token: dict) -> bool:
        is_context_dependent = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return not is_context_dependent and not any(
            c.isspace() or c in ",." for c in token["content"]
        )

    normalizers = get_steps(config["normalizer"], "normalizers")
    splitter, *remaining_steps = get_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    return (
        all(matches_any(step, _LOCAL_NORMALIZERS) for step in normalizers)
        and matches_any(splitter, _WORD_PRE_TOKENIZERS)
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(map(is_split_safe, config["added_tokens"]))
        and not config["model"].get("dropout")
    )
