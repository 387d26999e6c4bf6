"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character 1-, 2- and 3-grams of lowercased words, with a space
marking each word boundary. Frequency ties are broken by length and then by code points. A text is
assigned the language whose profile has the smallest out-of-place distance from its own.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwork.llm.chunks import iter_chunks, decoded, apply_text_udf, text_bytes
from tillwork.llm.words import expand_run_lengths

UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_BETWEEN_WORDS = regex.compile(r"[^\p{L}\p{M} ]")
_SEGMENT_PATTERN = regex.compile(r"(?s).{1,1000000}[\p{L}\p{M}]*")
_CODE_POINT_BITS = 21
_MAX_PROFILE_ROWS = 1_000_000
_TEXT_BATCH_SIZE = 32


def learn_profiles(labelled_docs: DataFrame, size: int = 1000) -> DataFrame:
    """Compute the ``size`` most frequent n-grams per ``lang`` over the full text of its documents.

    Returns ``lang``, ``gram`` (code points packed into an integer) and a 0-based ``rank``. Rows
    with no language or no letters are ignored, and duplicate rows are counted each time.
    """

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for chunk in iter_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    grams, counts = _count_ngrams(b" ".join(chunk))
                    columns = {
                        "lang": pa.repeat(lang, len(grams)),
                        "gram": grams,
                        "count": counts,
                    }
                    yield pa.record_batch(columns)

    texts = labelled_docs.filter("lang IS NOT NULL").select(
        "lang", text_bytes().alias("text")
    )
    partial_counts = texts.mapInArrow(count_grams, "lang string, gram long, count long")
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    top_grams = totals.withColumn("place", row_number).filter(F.col("place") <= size)
    return top_grams.select("lang", "gram", (F.col("place") - 1).alias("rank"))


def identify_languages(
    docs: DataFrame, profiles: DataFrame, size: int = 400
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``margin`` per row, using only its full text.

    Each of a text's ``size`` most frequent n-grams adds its rank difference to the distance, or the
    length of the longest profile if it is missing from the language. ``score`` is 1 minus the
    distance as a fraction of the maximum possible, and ``margin`` is the lead over the runner-up.
    Ties go to the language that sorts first. The result is ``und`` with score 0 for null texts,
    texts with no letters, and all texts if ``profiles`` is empty.
    """
    model = (
        profiles.select("lang", "gram", "rank").limit(_MAX_PROFILE_ROWS + 1).toArrow()
    )
    if len(model) > _MAX_PROFILE_ROWS:
        raise ValueError(
            f"profiles go to every task, and may hold {_MAX_PROFILE_ROWS} n-grams"
        )
    index = _ProfileIndex(model, size)
    prediction = apply_text_udf(
        index.nearest, "struct<lang_pred: string, score: double, margin: double>"
    )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


class _NgramCounts(NamedTuple):
    """N-gram counts by text index (``owners``). Each text's n-grams are in ascending order."""

    owners: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


class _ProfileIndex:
    """All language profiles, sorted by n-gram so that texts look up only matching entries."""

    def __init__(self, model: pa.Table, text_profile_size: int):
        model = model.sort_by("gram")
        self.grams = model["gram"].to_numpy()
        self.ranks = model["rank"].to_numpy()
        self.languages, self.owners = np.unique(
            model["lang"].to_numpy(), return_inverse=True
        )
        self.size = text_profile_size
        self.penalty = max(int(self.ranks.max(initial=0)) + 1, text_profile_size)

    def nearest(self, texts: list[bytes]) -> list[tuple[str, float, float]]:
        """Return each text's language, score and margin. Texts are batched to keep arrays small."""
        predictions = [(UNDETERMINED, 0.0, 0.0)] * len(texts)
        if not len(self.languages):
            return predictions
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            text_ids, scores = self._scores(
                _count_ngrams_by_text(texts[start : start + _TEXT_BATCH_SIZE])
            )
            best_lang_ids = scores.argmax(axis=0)
            best_scores = scores.max(axis=0)
            runner_up = np.sort(scores, axis=0)[:-1].max(axis=0, initial=0)
            results = zip(
                self.languages[best_lang_ids],
                best_scores.tolist(),
                (best_scores - runner_up).tolist(),
            )
            for text_id, prediction in zip(start + text_ids, results):
                predictions[text_id] = prediction
        return predictions

    def _scores(self, ngram_counts: _NgramCounts) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of texts with n-grams, and their scores with one row per language."""
        grams, ranks, sizes = _build_text_profiles(ngram_counts, self.size)
        text_ids = np.flatnonzero(sizes)
        starts = np.flatnonzero(ranks == 0)
        # Texts share many n-grams, so dictionary-encode them to look each one up only once.
        encoded = pc.dictionary_encode(grams)
        distinct_grams = encoded.dictionary.to_numpy()
        gram_ids = np.asarray(encoded.indices, np.intp)
        distances = [
            np.add.reduceat(
                np.minimum(np.abs(lang_ranks[gram_ids] - ranks), self.penalty), starts
            )
            for lang_ranks in self._ranks_by_language(distinct_grams)
        ]
        max_distances = self.penalty * sizes[text_ids]
        return text_ids, (max_distances - np.array(distances)) / max_distances

    def _ranks_by_language(self, grams: np.ndarray) -> np.ndarray:
        """Return one row of n-gram ranks per language, with ``-penalty`` for missing n-grams."""
        starts = np.searchsorted(self.grams, grams, "left")
        gram_ids, offsets = expand_run_lengths(
            np.searchsorted(self.grams, grams, "right") - starts
        )
        entries = starts[gram_ids] + offsets
        ranks = np.full((len(self.languages), len(grams)), -self.penalty)
        ranks[self.owners[entries], gram_ids] = self.ranks[entries]
        return ranks


def _build_text_profiles(
    ngram_counts: _NgramCounts, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's top ``size`` n-grams concatenated, their ranks, and the profile sizes."""
    rarity = ngram_counts.counts.max(initial=0) - ngram_counts.counts
    # The stable sort breaks ties by input order, and is much faster on narrow integer types.
    sort_keys = [
        key.astype(np.min_scalar_type(key.max(initial=0)))
        for key in (rarity, ngram_counts.owners)
    ]
    sizes = np.bincount(ngram_counts.owners)
    _, ranks = expand_run_lengths(sizes)
    in_profile = ranks < size
    return (
        ngram_counts.grams[np.lexsort(sort_keys)[in_profile]],
        ranks[in_profile],
        np.minimum(sizes, size),
    )


def _count_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's distinct n-grams in ascending order, and their counts."""
    ngram_counts = _count_ngrams_by_text([text])
    return ngram_counts.grams, ngram_counts.counts


def _count_ngrams_by_text(texts: list[bytes]) -> _NgramCounts:
    """Count the n-grams of several texts, keyed by text index.

    Long texts are split at word boundaries and counted one segment at a time to bound memory use.
    """

    def merge_counts(left: _NgramCounts, right: _NgramCounts) -> _NgramCounts:
        text_ids, grams, counts = map(np.concatenate, zip(left, right))
        grams, index = np.unique(grams, return_inverse=True)
        pairs, index = np.unique(index * len(texts) + text_ids, return_inverse=True)
        counts = np.bincount(index, counts).astype(np.int64)
        return _NgramCounts(pairs % len(texts), grams[pairs // len(texts)], counts)

    decoded_texts = map(decoded, texts)
    segments = [
        _SEGMENT_PATTERN.findall(text) if _LETTER.search(text) else [""]
        for text in decoded_texts
    ]
    return reduce(
        merge_counts, map(_count_segment_ngrams, zip_longest(*segments, fillvalue=""))
    )


def _count_segment_ngrams(segments: Sequence[str]) -> _NgramCounts:
    """Count the n-grams in one segment of each text, using a single sort.

    Only the three-character windows are sorted. Windows with a common prefix are then adjacent, so
    shorter n-grams are counted by summing over each run.
    """
    alphabet, windows = _encode_windows(segments)
    windows, counts = np.unique(windows, return_counts=True)
    counts_by_length = [_windows_to_ngrams(windows, counts, alphabet, 3)]
    for length in (2, 1):
        prefixes = windows // len(alphabet)
        starts = np.flatnonzero(np.append(True, prefixes[1:] != prefixes[:-1]))
        windows = prefixes[starts]
        counts = np.add.reduceat(counts, starts)
        counts_by_length.insert(
            0, _windows_to_ngrams(windows, counts, alphabet, length)
        )
    return _NgramCounts(*map(np.concatenate, zip(*counts_by_length)))


def _encode_windows(segments: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the segments' alphabet and an integer code for each three-character window.

    In base ``len(alphabet)``, each code is the segment index followed by one digit per character.
    """
    padded = [f" {_normalize_special_casing(segment)} " for segment in segments]
    alphabet, digits = _dictionary_encode("".join([*padded, "  "]))
    needs_int64 = len(padded) * len(alphabet) ** 3 > np.iinfo(np.int32).max
    windows = np.arange(len(padded), dtype=np.int64 if needs_int64 else np.int32)
    windows = windows.repeat([len(text) for text in padded])
    for offset in range(3):
        windows *= len(alphabet)
        windows += digits[offset : offset + len(windows)]
    return alphabet, windows


def _windows_to_ngrams(
    windows: np.ndarray, counts: np.ndarray, alphabet: np.ndarray, length: int
) -> _NgramCounts:
    """Convert counted windows to n-grams, dropping those that are all spaces or span two words."""
    digits = []
    for _ in range(length):
        prefixes = windows // len(alphabet)
        digits.insert(0, windows - prefixes * len(alphabet))
        windows = prefixes
    grams = reduce(
        lambda gram, code_point: gram << _CODE_POINT_BITS | code_point,
        map(alphabet.take, digits),
    )
    valid_indices = np.flatnonzero((digits[1] if length == 3 else sum(digits)) > 0)
    return _NgramCounts(
        windows[valid_indices], grams[valid_indices], counts[valid_indices]
    )


def _dictionary_encode(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted code points of the lowercased words, and the text as indices into them.

    Index 0 is the space. Each distinct character is classified and lowercased only once.
    """
    code_points = _code_points(text)
    distinct_points = np.flatnonzero(np.bincount(code_points))
    lowercased = _code_points(_lower_words("".join(map(chr, distinct_points.tolist()))))
    alphabet, indices = np.unique(lowercased, return_inverse=True)
    lookup_table = np.zeros(distinct_points[-1] + 1, np.min_scalar_type(len(alphabet)))
    lookup_table[distinct_points] = indices
    return alphabet, lookup_table.take(code_points)


def _normalize_special_casing(text: str) -> str:
    """Lowercase the text up front if it has a capital with no one-to-one lowercase mapping.

    Sigma's form depends on its position in the word, and a dotted I becomes two characters.
    """
    return _lower_words(text) if "Σ" in text or "İ" in text else text


def _lower_words(text: str) -> str:
    return _BETWEEN_WORDS.sub(" ", text).lower()


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
