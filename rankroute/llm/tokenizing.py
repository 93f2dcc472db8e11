"""Encode full texts as token ids using any tokenizer file from the ``tokenizers`` library."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split pattern used by the byte-level pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Runs of twice this many characters of the same class are too long for the fast encoder.
LONG_RUN = 1000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextEncoder:
    """Encode text to the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    The tokenizer file is read once and its content is serialized with the tasks. Plain byte-level
    BPE vocabularies use ``tiktoken``, which produces the same ids in a third of the time.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._ranks = _is_plain_byte_level(config) and _build_byte_ranks(
            config["model"]["vocab"]
        )
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

    def __call__(self, text: str) -> np.ndarray:
        if self._ranks and not _has_long_run(text):
            ids = self._fast.encode_to_numpy(text, allowed_special="all")
        else:
            ids = self._general.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        return np.asarray(ids, "<u4")

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        special_ids = set(self._specials.values())
        ranks = {raw: id_ for raw, id_ in self._ranks.items() if id_ not in special_ids}
        return tiktoken.Encoding(
            "bpe",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._specials,
        )

    @cached_property
    def _general(self) -> Tokenizer:
        return load_tokenizer(self._definition)


def _is_plain_byte_level(config: dict) -> bool:
    """Check for byte-level BPE with no text preprocessing and ids that increase in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merge_ids == sorted(set(merge_ids))


def _build_byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Map token bytes to ids. The vocabulary encodes unprintable bytes as code points >= 256."""
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    unprintable = sorted(set(range(256)) - set(printable))
    byte_decoder = dict(enumerate(unprintable, start=256))
    return {
        token.translate(byte_decoder).encode("latin-1"): id_
        for token, id_ in vocabulary.items()
    }


def _has_long_run(text: str) -> bool:
    chunks = (
        text[end - LONG_RUN : end] for end in range(LONG_RUN, len(text) + 1, LONG_RUN)
    )
    return any(" " not in chunk or chunk.isspace() for chunk in chunks)
