"""Streaming byte-level BPE encoding and decoding with bounded state.

Unread text can affect earlier tokens only through a chain of merges of increasing rank, each
extending one token further back. The longest such chain in the merge list gives a sufficient
lookahead (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023): a token that ends at
least that many bytes before the unread text is final and can be emitted.
"""

import codecs
import json
import re
import sys
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from marginkit.llm.batches import (
    WorkerLocal,
    to_flat_bytes,
    counts_to_offsets,
    text_udf,
)
from marginkit.llm.corpus import unwrap_rows

# Number of characters or token ids per chunk passed to the streaming encoder or decoder.
CHUNK_SIZE = 16_384
# Bytes of a long word merged per step, in addition to the lookahead.
_STRIDE = 128
# Keeps the encoded word cache under about 150 MB per worker.
_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 32
_NO_MERGE = sys.maxsize
_FIRST_ASTRAL = 0x10000
# Pre-tokenizer pattern; merges never cross words. L, N and S are letters, numbers and whitespace.
_WORD_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# Bytes that map to themselves in a vocabulary file; the rest map to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `ids`, the token ids of each full `text`, matching the tokenizers library's output.

    Null or empty text gives an empty array. Special token strings in the text are encoded as those
    tokens. Rows are encoded independently without a shuffle, so duplicate rows and null document
    ids need no special handling.
    """
    codec = _load_codec(docs, tokenizer_path)
    encode_udf = text_udf(lambda texts: codec.get().encode_all(texts), "array<int>")
    return docs.withColumn("ids", encode_udf("text"))


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `decoded`, the text decoded from each `ids` array, including special tokens.

    Null arrays decode to an empty string, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    codec = _load_codec(df, tokenizer_path)

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return codec.get().decode_all(ids)

    return df.withColumn("decoded", decode_udf("ids"))


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `ids` and `decoded` in a single UDF pass, equivalent to `encode` followed by `decode`."""
    codec = _load_codec(docs, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.get().encode_all(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.get().decode_all(ids)], ["ids", "decoded"]
        )

    round_trip_col = text_udf(encode_and_decode, "ids array<int>, decoded string")(
        "text"
    )
    wrapped_df = docs.select(F.struct("*").alias("row"), round_trip_col.alias("trip"))
    return unwrap_rows(wrapped_df, ids=F.col("trip.ids"), decoded=F.col("trip.decoded"))


def compute_lookahead(merges: Iterable[Sequence[str]]) -> int:
    """Return the maximum number of bytes before the unread text that a merge chain can affect.

    `lookaheads` maps each token to how far before the unread text it can start while being the
    first non-final token. A merge with its left neighbour is then also undecided.
    """
    lookaheads: dict[str, int] = {}
    for left, right in merges:
        if left + right in lookaheads or any(
            len(p) > 1 and p not in lookaheads for p in (left, right)
        ):
            raise ValueError(
                f"the merge of {left!r} and {right!r} is repeated or out of order"
            )
        lookaheads[left] = lookaheads[left + right] = max(
            lookaheads.get(left, 0), lookaheads.get(right, 0) + len(left)
        )
    return max(lookaheads.values(), default=0)


class Codec:
    """Streaming BPE encoder and decoder loaded from a tokenizer file."""

    def __init__(self, tokenizer_path: str):
        with open(tokenizer_path, encoding="utf-8") as file:
            config = json.load(file)
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {
            chr(0x100 + index): byte for index, byte in enumerate(non_printable)
        }

        self.lookahead = compute_lookahead(merges)
        self._byte_ids = [
            vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged_ids = [vocab[left + right] for left, right in merges]

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._special = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._astral = re.compile(f"[{chr(_FIRST_ASTRAL)}-{chr(sys.maxunicode)}]")
        char_classes = _character_classes()
        self._word = _word_pattern(char_classes, below=sys.maxunicode + 1)
        self._basic_plane_word = _word_pattern(char_classes, below=_FIRST_ASTRAL)
        # A word boundary depends on at most one contraction and one special token after it.
        self._open_characters = max(map(len, special_tokens), default=0) + len("'ll")
        self._known = {
            text: array("i", [token_id]).tobytes()
            for text, token_id in special_tokens.items()
        }

        id_to_bytes = {
            token_id: text.encode() for text, token_id in special_tokens.items()
        }
        for token in vocab.keys() - special_tokens.keys():
            id_to_bytes[vocab[token]] = bytes(map(char_to_byte.get, token))
        self._spellings = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 1)]
        )

    def encode_stream(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Encode text chunks, yielding token ids as packed 32-bit integers once they are final.

        The only buffered state is the trailing characters whose word boundaries may still change,
        preceded by any bytes of a long word that fall within the lookahead.
        """
        unmerged, pending = b"", ""
        for chunk in chunks:
            words, pending = self._words(pending + chunk), ""
            while words and len(pending) < self._open_characters:
                pending = words.pop() + pending
            if words:
                yield self._encode_words(unmerged, words)
                unmerged = b""
            # Keep two stable characters of an incomplete word, enough to match the rest of it.
            stable_length = len(pending) - self._open_characters - 2
            if stable_length > _MAX_CACHED_WORD_LENGTH:
                ids, unmerged = self._stable_ids(
                    unmerged + pending[:stable_length].encode()
                )
                pending = pending[stable_length:]
                yield ids
        yield self._encode_words(unmerged, self._words(pending))

    def decode_stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode chunks of token ids, buffering at most one incomplete UTF-8 character."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in chunks:
            valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))]
            yield decoder.decode(
                to_flat_bytes(self._spellings.take(valid_ids))[0].tobytes()
            )
        yield decoder.decode(b"", final=True)

    def encode_all(self, texts: pa.Array) -> pa.Array:
        encoded = [
            b"".join(self.encode_stream(_chunks(text))) for text in texts.to_pylist()
        ]
        offsets = counts_to_offsets([len(ids) // 4 for ids in encoded]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), np.int32)
        )

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        spans = pairwise(
            counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        texts = [
            "".join(self.decode_stream(_chunks(ids[start:end]))) for start, end in spans
        ]
        return pa.array(texts, pa.string())

    def _words(self, text: str) -> list[str]:
        # Without astral characters, a regex class compiles to one bitmap and is several times faster.
        pattern = self._word if self._astral.search(text) else self._basic_plane_word
        words = []
        for index, part in enumerate(self._special.split(text)):
            words += [part] if index % 2 else pattern.findall(part)
        return words

    def _encode_words(self, unmerged: bytes, words: list[str]) -> bytes:
        """Encode complete words, prepending the `unmerged` bytes to the first one."""
        if unmerged:
            return self._all_ids(unmerged + words[0].encode()) + self._encode_words(
                b"", words[1:]
            )
        get_cached = self._known.get
        return b"".join([get_cached(word) or self._learn(word) for word in words])

    def _learn(self, word: str) -> bytes:
        ids = self._all_ids(word.encode())
        if len(word) <= _MAX_CACHED_WORD_LENGTH and len(self._known) < _CACHED_WORDS:
            self._known[word] = ids
        return ids

    def _all_ids(self, word: bytes) -> bytes:
        stable_ids, rest = (
            self._stable_ids(word) if len(word) > self.lookahead else (b"", word)
        )
        return stable_ids + array("i", self._merge(rest)).tobytes()

    def _stable_ids(self, word_prefix: bytes) -> tuple[bytes, bytes]:
        """Return the token ids that further input cannot change, and the remaining bytes."""
        stable_ids, buffer = array("i"), b""
        for chunk in _chunks(word_prefix, _STRIDE):
            buffer += chunk
            for token in self._merge(buffer):
                token_length = len(self._spellings[token].as_py())
                if len(buffer) - token_length < self.lookahead:
                    break
                stable_ids.append(token)
                buffer = buffer[token_length:]
        return stable_ids.tobytes(), buffer

    def _merge(self, data: bytes) -> list[int]:
        """Repeatedly apply the lowest-rank merge, leftmost first, until none applies."""
        get_rank = self._ranks.get
        tokens = [self._byte_ids[byte] for byte in data]
        ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(min_rank)
            tokens[index] = merged = self._merged_ids[min_rank]
            del tokens[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], merged), _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((merged, tokens[index + 1]), _NO_MERGE)
        return tokens


def _load_codec(df: DataFrame, tokenizer_path: str) -> WorkerLocal[Codec]:
    """Load the file on the driver so executors need no copy. Each worker has its own word cache."""
    codec = Codec(tokenizer_path)
    return WorkerLocal(df.sparkSession, lambda: codec)


def _chunks(values: Sequence, size: int = CHUNK_SIZE) -> Iterator:
    return (values[start : start + size] for start in range(0, len(values), size))


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        model.get("ignore_merges"),
        *(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _character_classes() -> dict[str, np.ndarray]:
    """Return each class's code points according to the tokenizers library's own Unicode version."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    char_classes = {}
    for name, pattern in {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}.items():
        members = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        char_classes[name] = np.frombuffer(members.encode("utf-32-le"), "<u4")
    return char_classes


def _word_pattern(char_classes: dict[str, np.ndarray], below: int) -> re.Pattern:
    """Compile the pre-tokenizer regex for text whose code points are all less than `below`."""
    ranges = {}
    for name, code_points in char_classes.items():
        code_points = code_points[code_points < below]
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        ranges[name] = "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)
    return re.compile(_WORD_TEMPLATE.format(**ranges))
