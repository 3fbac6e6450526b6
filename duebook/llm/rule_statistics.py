"""Text statistics used by the quality rules: length, symbols, uppercase letters and repetition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.llm.arrays import combine_hashes, duplicate_masks, segment_sums
from duebook.llm.corpus import with_batch_columns
from duebook.llm.words import Words, byte_class, hash_spans

# Every code point has exactly one byte outside the UTF-8 continuation range 0x80-0xBF.
CHARACTER_CLASSES = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_non_letters": byte_class(rb"[!-@\[-`{-~]"),
}
REPEAT_WINDOW = 3
STATISTICS = ("n_words", *CHARACTER_CLASSES, "n_lines", "n_dup_lines", "n_repeat_words")


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace the `STATISTICS` columns, computed over each full `text`.

    Words are delimited by ASCII whitespace. Characters are code points; capitals and non-letters are
    ASCII only. Lines are split on line feeds and counted only if they contain a word. `n_dup_lines`
    counts lines that duplicate an earlier one. `n_repeat_words` counts words covered by a trigram that
    occurs more than once in the text. All counts are 0 for a null or blank text.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return with_batch_columns(
        docs,
        lambda batches: (compute_statistics(batch["text"]) for batch in batches),
        schema,
    )


def compute_statistics(texts: pa.Array) -> pa.RecordBatch:
    words = Words(texts)
    char_counts = [
        segment_sums(words.bytes_in(class_table), words.text_offsets)
        for class_table in CHARACTER_CLASSES.values()
    ]
    return pa.record_batch(
        [words.counts, *char_counts, *_count_lines(words), _count_repeat_words(words)],
        STATISTICS,
    )


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    newline_offsets = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    starts = np.sort(np.append(words.text_offsets[:-1], newline_offsets + 1))
    ends = np.sort(np.append(words.text_offsets[1:], newline_offsets))
    first_word = np.searchsorted(words.starts, starts)
    has_words = first_word < np.searchsorted(words.starts, ends)
    row = words.rows[first_word[has_words]]
    _, is_representative = duplicate_masks(
        combine_hashes(hash_spans(words.data, starts[has_words], ends[has_words]), row)
    )
    return np.bincount(row, minlength=len(words.counts)), np.bincount(
        row[~is_representative], minlength=len(words.counts)
    )


def _count_repeat_words(words: Words) -> np.ndarray:
    starts, hashes = words.shingles(REPEAT_WINDOW)
    is_repeated, _ = duplicate_masks(combine_hashes(hashes, words.rows[starts]))
    is_covered = np.zeros(len(words.starts), bool)
    is_covered[starts[is_repeated, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(is_covered, words.offsets)
