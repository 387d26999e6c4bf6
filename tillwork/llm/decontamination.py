"""Detect benchmark contamination in documents, even when numbers, names or units were changed.

Documents and benchmark items are normalized to *templates*: lowercased words without punctuation,
with a typed placeholder in each *slot* that holds a number, name or unit. A name is a known given
name or a capitalised word, and a unit is a known unit or the word after a numeral; function words
are neither. Template windows are joined on their hashes, and matches with the same offset between
document and item position form an *alignment*. An alignment counts only if its slots map
consistently: a value repeated in the item maps to one repeated value in the document, and distinct
names stay distinct.

Windows are also joined on their literal words. This finds verbatim copies regardless of case, and
is the only way to match a window that is mostly slots. Only built-in functions are used, and as
long as the benchmark can be broadcast, only matching windows are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm import lexicon
from tillwork.llm.frames import might_contain, store
from tillwork.operators.joins import null_safe_join
from tillwork.sources.scratch import release

_NUMBER = "<number>"
_NAME = "<name>"
_UNIT = "<unit>"
_SLOT_WORDS = {
    _NUMBER: lexicon.NUMBER_WORDS,
    _NAME: [name.lower() for names in lexicon.GIVEN_NAMES.values() for name in names],
    _UNIT: [unit + s for unit in lexicon.REGULAR_UNITS for s in ("", "s")]
    + lexicon.OTHER_UNITS,
}
_LISTED_WORDS = [*lexicon.FUNCTION_WORDS, *chain.from_iterable(_SLOT_WORDS.values())]
# Kana and Han are written without spaces, so each character counts as a word.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_LETTER = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]"
_NUMERAL = r"\d++(?:[.,]\d++){0,6}"
_ONES, _TEENS, _TENS, _SCALES = (
    f"(?:{'|'.join(words)})(?!{_LETTER})"
    for words in (lexicon.ONES, lexicon.TEENS, lexicon.TENS, lexicon.SCALES)
)
# A multiword number fills a single slot, e.g. "forty-two", "six hundred" or "1.5 million".
_COMPOUND_NUMBER = rf"{_TENS}[ -]{_ONES}"
_SCALED_NUMBER = (
    rf"(?:{_NUMERAL}|{_COMPOUND_NUMBER}|{_ONES}|{_TEENS}|{_TENS})(?: {_SCALES}){{1,2}}"
)
# A lookahead at the next word lets most words skip these alternatives.
_NUMBER_LOOKAHEAD = (
    rf"(?=\d|[efnost][a-z]{{2,8}}+[ -](?=[befhmnost])(?:{_ONES}|{_SCALES}))"
)
_MULTIWORD_NUMBER = rf"(?i:{_NUMBER_LOOKAHEAD}(?:{_SCALED_NUMBER}|{_COMPOUND_NUMBER}))"
# Cased letters need one table lookup each, several times cheaper than the full character class.
_WORD = rf"\p{{LC}}++(?= )|\p{{LC}}++{_LETTER}*+|{_LETTER}++"
# Consume the trailing space with each token so that no alternative is tried at that position.
_TOKEN = rf"({_MULTIWORD_NUMBER}|{_WORD}|{_NUMERAL}|[%$€£¥{_CJK_RANGES}]) ?+"
# The text hash distinguishes rows with null or duplicate ids.
_DOC_KEYS = ("doc_id", "text_hash")
_ITEM_KEYS = ("item_id", "item_hash", "item_words")
_INDEX_BYTES_PER_WINDOW = 100


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Consistent windows of ``window`` words must cover ``min_coverage`` of the item, or at least
    ``enough_words`` of its words. An item shorter than ``window`` is a single window. A template
    window needs ``min_literals`` non-slot words, and items with fewer words than that are ignored.
    If the measured index size exceeds ``broadcast_bytes``, a shuffle join replaces the broadcast.
    """

    window: int = 8
    min_literals: int = 4
    min_coverage: float = 0.5
    enough_words: int = 13
    min_consistency: float = 0.9
    broadcast_bytes: int = 128 << 20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document and benchmark ``item_id`` that it contains.

    Each row also has ``doc_id``, ``text_hash``, the item's ``matched_words`` count, that count as
    a fraction of the item (``coverage``), and whether any slot value changed (``reparameterised``).
    Null and empty texts never match on either side, and duplicate rows count once.
    """
    index = store(_build_benchmark_index(benchmark, config))
    row_bytes = F.octet_length(F.to_json("slots")) + _INDEX_BYTES_PER_WINDOW
    index_bytes, widths = index.agg(F.sum(row_bytes), F.collect_set("width")).first()
    probes = _build_probes(docs, sorted(widths) or [config.window])
    if (index_bytes or 0) <= config.broadcast_bytes:
        joined = probes.join(F.broadcast(index), "key")
    else:
        joined = probes.filter(might_contain(index, F.col("key"))).join(index, "key")

    hits = joined.select(
        *_DOC_KEYS,
        *_ITEM_KEYS,
        (F.col("position") - F.col("start")).alias("shift"),
        F.struct("start", "slots", F.slice("seen", 1, "width").alias("seen")).alias(
            "window"
        ),
    )
    alignments = hits.groupBy(*_DOC_KEYS, *_ITEM_KEYS, "shift").agg(
        F.collect_set("window").alias("windows")
    )
    covered = F.array_distinct(F.flatten(F.collect_set("covered")))
    matches = (
        _filter_consistent_alignments(alignments, config.min_consistency)
        .groupBy(*_DOC_KEYS, *_ITEM_KEYS)
        .agg(
            F.size(covered).alias("matched_words"),
            F.bool_or("changed").alias("reparameterised"),
        )
        .withColumn("coverage", F.col("matched_words") / F.col("item_words"))
    )
    is_long_match = F.col("matched_words") >= config.enough_words
    leaks = matches.filter(is_long_match | (F.col("coverage") >= config.min_coverage))
    leaks = store(
        leaks.select(
            *_DOC_KEYS, "item_id", "matched_words", "coverage", "reparameterised"
        )
    )
    release(index)
    return leaks


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, sorted ``item_ids`` and maximum ``coverage`` per row.

    ``reparameterised`` is true if any of the row's ``find_leaks`` matches changed a slot value.
    Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    leaks_by_doc = leaks.groupBy(*_DOC_KEYS).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        F.bool_or("reparameterised").alias("reparameterised"),
    )
    return null_safe_join(
        docs.select(*_row_key()), leaks_by_doc, _DOC_KEYS, "left"
    ).select(
        "doc_id",
        F.isnotnull("coverage").alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows that ``flag_contaminated`` marks clean, unchanged. Most bypass the join."""
    keyed_docs = docs.select(*_row_key(), F.struct("*").alias("doc"))
    is_candidate = might_contain(leaks, F.col("text_hash"))
    false_positives = null_safe_join(
        keyed_docs.filter(is_candidate),
        leaks.select(*_DOC_KEYS),
        _DOC_KEYS,
        "left_anti",
    )
    return false_positives.union(keyed_docs.filter(~is_candidate)).select("doc.*")


def with_templates(df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Select ``passthrough_cols`` plus the text's ``words`` and a parallel ``template`` array."""

    def is_numeral(word: Column) -> Column:
        return ((word < ":") & (word >= "0")) | word.contains("-") | word.contains(" ")

    def to_template_token(word: Column, position: Column) -> Column:
        lexicon_token = F.when(word.isin(lexicon.FUNCTION_WORDS), word)
        for kind, known_words in _SLOT_WORDS.items():
            lexicon_token = lexicon_token.when(word.isin(known_words), kind)
        token = F.get("tokens", position)
        return (
            F.when(word.isin(_LISTED_WORDS), lexicon_token)
            .when(is_numeral(word), _NUMBER)
            .when((token != word) & (F.ascii(token) != F.ascii(word)), _NAME)
            .when(is_numeral(F.get("words", position - 1)), _UNIT)
            .otherwise(word)
        )

    tokens = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(_TOKEN), 1)
    return (
        df.select(*passthrough_cols, tokens.alias("tokens"))
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
        .withColumn("template", F.transform("words", to_template_token))
        .drop("tokens")
    )


def _row_key() -> tuple[Column, Column]:
    return F.col("doc_id"), F.xxhash64("text").alias("text_hash")


def _build_benchmark_index(
    benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return one row per item window and join ``key``, with the window's ``slots``."""
    distinct_items = benchmark.select("item_id", "text").distinct()
    items = with_templates(
        distinct_items, "item_id", F.xxhash64("text").alias("item_hash")
    )
    items = items.withColumns(
        {
            "item_words": F.size("words"),
            "width": F.least(F.size("words"), F.lit(config.window)),
        }
    )
    starts = F.sequence(F.lit(0), F.col("item_words") - F.col("width"))
    has_min_words = F.col("item_words") >= max(1, config.min_literals)
    windows = items.withColumn(
        "start", F.explode(F.when(has_min_words, starts))
    ).withColumns(
        {
            name: F.slice(name, F.col("start") + 1, "width")
            for name in ("words", "template")
        }
    )

    def build_slot(kind: Column, position: Column) -> Column:
        slot = F.struct(
            position.alias("at"),
            kind.alias("kind"),
            F.get("words", position).alias("original"),
        )
        return F.when(kind.isin(*_SLOT_WORDS), slot)

    windows = windows.withColumn(
        "slots", F.array_compact(F.transform("template", build_slot))
    )
    literal_hash, template_hash = (
        _window_hash(form, F.lit(0), config.window) for form in ("words", "template")
    )
    has_min_literals = F.col("width") - F.size("slots") >= config.min_literals
    keys = F.array(
        literal_hash, F.when(has_min_literals, template_hash).otherwise(literal_hash)
    )
    key = F.explode(F.array_distinct(keys)).alias("key")
    return windows.select(key, *_ITEM_KEYS, "start", "width", "slots")


def _build_probes(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return each window's ``position``, words (``seen``) and literal or template join ``key``."""
    forms = with_templates(docs, *_row_key()).select(
        *_DOC_KEYS,
        "words",
        F.explode(F.array_distinct(F.array("words", "template"))).alias("form"),
    )
    last_start = F.size("form") - min(widths)
    windows = forms.withColumn(
        "position", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    keys = F.array(
        *(_window_hash("form", F.col("position"), width) for width in widths)
    )
    window_words = F.slice("words", F.col("position") + 1, max(widths)).alias("seen")
    return windows.select(
        *_DOC_KEYS, "position", window_words, F.explode(keys).alias("key")
    )


def _window_hash(words_col: str, start: Column, width: int) -> Column:
    """Hash a window of words. Positions past the last word are null and do not affect the hash."""
    return F.xxhash64(*(F.get(words_col, start + offset) for offset in range(width)))


def _filter_consistent_alignments(
    alignments: DataFrame, min_consistency: float
) -> DataFrame:
    """Keep consistent alignments, adding the ``covered`` item positions and a ``changed`` flag.

    One conflict is counted for each extra document value bound to the same item value, and for
    each extra item name bound to the same document name.
    """

    def get_bindings(window: Column) -> Column:
        def bind_slot(slot: Column) -> Column:
            binding = slot.withField("found", F.get(window["seen"], slot["at"]))
            return binding.withField("at", window["start"] + slot["at"])

        return F.transform(window["slots"], bind_slot)

    def get_positions(window: Column) -> Column:
        return F.sequence(window["start"], window["start"] + F.size(window["seen"]) - 1)

    def flat_map_distinct(func: Callable[[Column], Column]) -> Column:
        return F.array_distinct(F.flatten(F.transform("windows", func)))

    def count_distinct(slots: Column, *fields: str) -> Column:
        values = F.transform(
            slots, lambda slot: F.concat_ws(" ", *(slot[f] for f in fields))
        )
        return F.size(F.array_distinct(values))

    slots = F.col("slots")
    name_slots = F.filter(slots, lambda slot: slot["kind"] == _NAME)
    split_conflicts = count_distinct(slots, "original", "found") - count_distinct(
        slots, "original"
    )
    merge_conflicts = count_distinct(name_slots, "original", "found") - count_distinct(
        name_slots, "found"
    )
    return (
        alignments.withColumn("slots", flat_map_distinct(get_bindings))
        .filter(
            F.size(slots) - split_conflicts - merge_conflicts
            >= min_consistency * F.size(slots)
        )
        .withColumn("covered", flat_map_distinct(get_positions))
        .withColumn(
            "changed", F.exists(slots, lambda slot: slot["original"] != slot["found"])
        )
    )
