"""Tokenisation, token counting and symbol encoding for the language model."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# End-of-text token. Words are lower-cased, so none can collide with it.
END_TOKEN = "END"
NUM_SUFFIX_BUCKETS = 251
# Each task buffers partial counts up to this size before aggregating and flushing them.
COMBINED_BYTES = 16 << 20


@dataclass(frozen=True)
class FrequentTokens:
    """The frequent-token vocabulary shared by all tasks, with fallback symbols for rare tokens."""

    tokens: pa.Array
    symbols: np.ndarray
    # log10(count + 1) and log10 P(token | symbol), respectively.
    log_counts: np.ndarray
    log_shares: np.ndarray
    ending_symbols: np.ndarray
    ending_log_masses: np.ndarray


def tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct tokens and each occurrence's dictionary index, including END_TOKEN."""
    lowered = pc.ascii_lower(texts.fill_null(""))
    terminated = pc.binary_join_element_wise(
        lowered, *pa.array([END_TOKEN, " "], lowered.type)
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated)).flatten()
    encoded = tokens.dictionary_encode()
    return encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy()


def assign_suffix_buckets(tokens: pa.Array) -> np.ndarray:
    """Bucket tokens by their last two bytes, which hint at language and punctuation."""
    suffixes = pc.binary_slice(tokens.cast(pa.binary()), -2).dictionary_encode()
    buckets = [
        int.from_bytes(suffix) % NUM_SUFFIX_BUCKETS
        for suffix in suffixes.dictionary.to_pylist()
    ]
    return np.array(buckets, np.int32)[suffixes.indices.to_numpy()]


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial token counts (token, ending, count) for the ``text`` column."""

    def aggregate_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by("token", use_threads=False)
        sums = grouped.aggregate([("n", "sum")])
        tokens = sums["token"].combine_chunks()
        counts = pa.table(
            {
                "token": tokens,
                "ending": assign_suffix_buckets(tokens),
                "count": sums["n_sum"],
            }
        )
        return counts.to_batches(max_chunksize=100_000)

    buffer = []
    for batch in batches:
        tokens, token_ids = tokenise(batch["text"])
        buffer.append(pa.table({"token": tokens, "n": np.bincount(token_ids)}))
        if sum(table.nbytes for table in buffer) > COMBINED_BYTES:
            yield from aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield from aggregate_counts(buffer)


def encode_texts(vocab: FrequentTokens, texts: pa.Array) -> pa.StructArray:
    """Return each text's packed symbols, summed log statistics and list of rare tokens."""
    tokens, token_ids = tokenise(texts)
    ends = np.flatnonzero(token_ids == tokens.index(END_TOKEN).as_py()) + 1
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    vocab_idx = pc.index_in(tokens, vocab.tokens).fill_null(-1).to_numpy()
    in_vocab = vocab_idx >= 0
    suffix_buckets = assign_suffix_buckets(tokens)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[token_ids], offsets[:-1])

    symbols = np.where(
        in_vocab, vocab.symbols[vocab_idx], vocab.ending_symbols[suffix_buckets]
    )
    buffers = [
        None,
        pa.py_buffer(2 * offsets),
        pa.py_buffer(symbols.astype("<u2")[token_ids]),
    ]
    rare_offsets = np.cumsum(
        [0, *sum_per_text((~in_vocab).astype(np.int32))], dtype=np.int32
    )
    fields = {
        "symbols": pa.Array.from_buffers(pa.binary(), len(texts), buffers),
        "log_counts": sum_per_text(
            np.where(in_vocab, vocab.log_counts[vocab_idx], 0.0)
        ),
        "log_shares": sum_per_text(
            np.where(
                in_vocab,
                vocab.log_shares[vocab_idx],
                -vocab.ending_log_masses[suffix_buckets],
            )
        ),
        "rare": pa.ListArray.from_arrays(
            rare_offsets, tokens.take(token_ids[~in_vocab[token_ids]])
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def unpack_symbols(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols of all texts and the number of symbols in each text."""
    lengths = pc.binary_length(packed).to_numpy().astype(np.int64) // 2
    return np.frombuffer(b"".join(packed.to_pylist()), "<u2"), lengths
