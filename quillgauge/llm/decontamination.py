"""Benchmark decontamination of training data by n-gram overlap.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. Each benchmark item is
split into word n-grams; a non-empty item with fewer than n words is a single n-gram. The n-gram hashes are broadcast
and probed at every position of every document, and each match is verified against the actual words.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from quillgauge.functions.basics import named, once
from quillgauge.llm.arrays import (
    lists,
    lengths_to_offsets,
    records,
    mix_hash64,
    concat_ranges,
    segment_sums,
)
from quillgauge.llm.frames import chunk_slices, stored, utf8, with_struct_fields
from quillgauge.llm.words import PUNCTUATION_TABLE, TokenizedTexts, hash_windows
from quillgauge.operators.relational import union_all, make_temp_column_name

WINDOW_WORDS = 10
# Bytes of benchmark text per broadcast. The resulting n-gram index is about 20 times as large.
PART_BYTES = 8 * 2**20

_SPANS = "array<struct<start: long, end: long>>"
_FINDINGS = f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS}"
_FILTER_SLOTS_PER_WINDOW = 16


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Annotate each document with the overlap between its `text` and the benchmark (`item_id`, `text`).

    Adds `n_words`, `n_hit` (the number of words covered by a matching n-gram), `item_ids` (the matching items, as
    sorted strings) and `spans` (runs of matched words, as zero-based code point ranges). Existing columns with
    these names are replaced.

    A benchmark larger than `part_bytes` is split into parts, with one document scan per part. Earlier scans
    materialize only their matches, without the text, and these are joined to the documents once for the final scan.

    A null text has no words. An item with a null ID still matches but is omitted from `item_ids`. Benchmark items are
    deduplicated; documents are not. An empty benchmark matches nothing. Texts are never truncated.
    """
    scanned_df, result_col = _scan_documents(
        documents, benchmark, ngram_size, part_bytes
    )
    return with_struct_fields(scanned_df, col(result_col)).drop(result_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the documents for which `find_contamination` finds no match, with all columns unchanged."""
    scanned_df, result_col = _scan_documents(
        documents, benchmark, ngram_size, part_bytes
    )
    return scanned_df.where(col(result_col).n_hit == 0).drop(result_col)


def cut_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove the `spans` reported by `find_contamination` from each document's `text`. A null text stays null."""

    def remove_spans(text: str, spans: list[dict]) -> str:
        bounds = [0, *(bound for span in spans for bound in span.values()), len(text)]
        return "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [text and remove_spans(text, doc_spans) for text, doc_spans in rows],
            pa.string(),
        )

    scanned_df, result_col = _scan_documents(
        documents, benchmark, ngram_size, part_bytes
    )
    return scanned_df.withColumn(
        "text", remove_spans_udf("text", col(result_col).spans)
    ).drop(result_col)


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int, part_bytes: int
) -> tuple[DataFrame, str]:
    """Return the documents with an added struct column of match results, and the name of that column."""
    items_df = benchmark.select(
        col("item_id").cast("string"), utf8().alias("text")
    ).distinct()
    item_bytes = octet_length("text").cast("long") + coalesce(
        octet_length("item_id"), lit(0)
    )
    n_parts = (items_df.agg(F.sum(item_bytes)).first()[0] or 0) // part_bytes + 1
    result_col, join_key = (
        f"{make_temp_column_name(documents)}_{name}" for name in ("findings", "key")
    )
    empty_ids = array().cast("array<string>")
    empty_spans = array().cast(_SPANS)
    text_hash = unhex(sha2(utf8(), 256)).alias(join_key)

    def broadcast_index(part: int) -> Broadcast:
        part_df = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(n_parts)) == part
        )
        return documents.sparkSession.sparkContext.broadcast(
            vars(_build_ngram_index(part_df.toArrow(), ngram_size))
        )

    def materialize_hits(part: int) -> DataFrame:
        index_bc = broadcast_index(part)
        results_df = documents.select(
            text_hash,
            once(_make_search_udf(index_bc)(utf8(), empty_ids, empty_spans)).alias(
                "own"
            ),
        )
        hits_df = stored(
            results_df.where("own.n_hit > 0")
            .select(join_key, "own.item_ids", "own.word_spans")
            .distinct()
        )
        index_bc.destroy()
        return hits_df

    input_df = documents
    prior_hits = [empty_ids, empty_spans]
    if n_parts > 1:
        merged_hits = struct(
            *(
                flatten(collect_list(name)).alias(name)
                for name in ("item_ids", "word_spans")
            )
        )
        hits_df = stored(
            union_all(map(materialize_hits, range(1, n_parts)))
            .groupBy(join_key)
            .agg(merged_hits.alias(result_col))
        )
        input_df = documents.select("*", text_hash).join(hits_df, join_key, "left")
        prior_hits = [
            coalesce(col(result_col).item_ids, empty_ids),
            coalesce(col(result_col).word_spans, empty_spans),
        ]
    result = once(_make_search_udf(broadcast_index(0))(utf8(), *prior_hits)).alias(
        result_col
    )
    scanned_df = input_df.select(*map(named, documents.columns), result)
    return (
        scanned_df.withColumn(result_col, col(result_col).dropFields("word_spans")),
        result_col,
    )


def _make_search_udf(index_bc: Broadcast) -> Callable[..., Column]:
    """Build a UDF that matches texts against one benchmark part and merges in the matches from other parts."""

    @arrow_udf(f"{_FINDINGS}, word_spans {_SPANS}")
    def search(texts: pa.Array, item_ids: pa.Array, word_spans: pa.Array) -> pa.Array:
        index = _NgramIndex(**index_bc.value)
        results = [
            _find_matches(
                texts[chunk].to_pylist(), item_ids[chunk], word_spans[chunk], index
            )
            for chunk in chunk_slices(texts)
        ]
        return pa.concat_arrays(results)

    return search


@dataclass(frozen=True)
class _NgramIndex:
    """Inverted index from distinct n-grams, sorted by hash, to benchmark items. `spellings` holds the n-gram text.

    `is_taken` is a bitmap prefilter on the low bits of the hashes. It rejects most positions in uncontaminated text.
    """

    widths: list[int]
    hashes: np.ndarray
    is_taken: np.ndarray
    spellings: pa.Array
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    def occurrences(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word index, exclusive end word index and n-gram ID of every verified match."""
        matches = [np.empty((3, 0), np.int64)]
        word_hashes = words.hashes()
        for ngram_size in self.widths:
            hashes = mix_hash64(hash_windows(word_hashes, ngram_size))
            starts = np.flatnonzero(
                self.is_taken[(hashes & (len(self.is_taken) - 1)).view(np.int64)]
            )
            starts = starts[
                starts + ngram_size <= words.offsets[words.text_of(starts) + 1]
            ]
            low, high = (
                np.searchsorted(self.hashes, hashes[starts], side)
                for side in ("left", "right")
            )
            starts, ngram_ids = np.repeat(starts, high - low), concat_ranges(
                low, high - low
            )
            is_match = pc.equal(
                _ngram_strings(words, starts, ngram_size),
                self.spellings.take(ngram_ids),
            )
            matches.append(
                np.stack([starts, starts + ngram_size, ngram_ids])[
                    :, is_match.to_numpy(zero_copy_only=False)
                ]
            )
        return tuple(np.concatenate(matches, axis=1))


def _ngram_strings(
    words: TokenizedTexts, starts: np.ndarray, ngram_size: int
) -> pa.Array:
    """Return the space-joined n-grams that start at the given word indices."""
    columns = (words.spelled(starts + offset) for offset in range(ngram_size))
    return pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.large_binary()))


def _build_ngram_index(items: pa.Table, ngram_size: int) -> _NgramIndex:
    words = TokenizedTexts(items["text"].to_pylist(), PUNCTUATION_TABLE)
    word_hashes = words.hashes()
    item_ngram_sizes = np.minimum(words.counts, ngram_size)
    sizes = sorted(set(item_ngram_sizes.tolist()) - {0})
    hashes = [np.empty(0, np.uint64)]
    ngrams = [pa.array([], pa.large_binary())]
    item_indices = [np.empty(0, np.int64)]
    for size in sizes:
        selected_items = np.flatnonzero(item_ngram_sizes == size)
        starts = concat_ranges(
            words.offsets[selected_items], words.counts[selected_items] - size + 1
        )
        hashes.append(mix_hash64(hash_windows(word_hashes, size)[starts]))
        ngrams.append(_ngram_strings(words, starts, size))
        item_indices.append(words.text_of(starts))
    hashes = np.concatenate(hashes)
    item_indices = np.concatenate(item_indices)
    order = np.argsort(hashes)
    encoded = pa.concat_arrays(ngrams).take(order).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    distinct_hashes = np.zeros(len(encoded.dictionary), np.uint64)
    distinct_hashes[codes] = hashes[order]
    prefilter = np.zeros(
        2 ** (_FILTER_SLOTS_PER_WINDOW * len(distinct_hashes)).bit_length(), bool
    )
    prefilter[distinct_hashes & (len(prefilter) - 1)] = True
    ngram_ids, postings = _distinct_pairs(codes, item_indices[order])
    item_ids = items["item_id"].combine_chunks()
    item_offsets = lengths_to_offsets(np.bincount(ngram_ids))
    return _NgramIndex(
        sizes,
        distinct_hashes,
        prefilter,
        encoded.dictionary,
        item_offsets,
        postings,
        item_ids,
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique((left << 32) | right), 2**32)


def _find_matches(
    texts: list[bytes],
    item_ids: pa.ListArray,
    word_spans: pa.ListArray,
    index: _NgramIndex,
) -> pa.Array:
    words = TokenizedTexts(texts, PUNCTUATION_TABLE)
    starts, ends, ngram_ids = index.occurrences(words)

    matched_ids = [set(prior_ids) for prior_ids in item_ids.to_pylist()]
    doc_indices, ngram_ids = _distinct_pairs(words.text_of(starts), ngram_ids)
    n_items = index.item_offsets[ngram_ids + 1] - index.item_offsets[ngram_ids]
    item_indices = index.items[concat_ranges(index.item_offsets[ngram_ids], n_items)]
    doc_indices, item_indices = _distinct_pairs(
        np.repeat(doc_indices, n_items), item_indices
    )
    for doc_index, item_id in zip(
        doc_indices.tolist(), index.item_ids.take(item_indices).to_pylist()
    ):
        matched_ids[doc_index].add(item_id)

    base_offsets = np.repeat(words.offsets[:-1], word_spans.value_lengths())
    prior_starts, prior_ends = (
        bound.to_numpy() + base_offsets for bound in word_spans.flatten().flatten()
    )
    starts, ends = _merge_spans(
        np.append(starts, prior_starts), np.append(ends, prior_ends), words
    )
    doc_indices = words.text_of(starts)
    offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts)))
    byte_spans = (
        np.column_stack([words.starts[starts], words.ends[ends - 1]])
        - words.origins[doc_indices, None]
    )
    spans = np.empty_like(byte_spans)
    for doc_index in np.unique(doc_indices):
        doc_slice = slice(offsets[doc_index], offsets[doc_index + 1])
        spans[doc_slice] = _to_code_point_offsets(
            texts[doc_index], byte_spans[doc_slice]
        )
    return records(
        n_words=words.counts,
        n_hit=segment_sums(ends - starts, offsets),
        item_ids=pa.array(
            [sorted(ids - {None}) for ids in matched_ids], pa.list_(pa.string())
        ),
        spans=lists(records(start=spans[:, 0], end=spans[:, 1]), offsets),
        word_spans=lists(
            records(
                start=starts - words.offsets[doc_indices],
                end=ends - words.offsets[doc_indices],
            ),
            offsets,
        ),
    )


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word ranges within each text."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > max_ends[:-1]) | (
        np.diff(words.text_of(starts)) > 0
    )
    return starts[is_span_start], max_ends[np.roll(is_span_start, -1)]


def _to_code_point_offsets(text: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    continuation_bytes = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
