"""Replacing personal data by keyed surrogates that read like the real thing.

E-mail addresses, phone, card, account and social security numbers and IP addresses keep their
format, and get valid check digits. Known given names are exchanged for others of the same gender
and script. Family names are recognised after a title or a known given name, and then anywhere in
that text, in capitals too; they become invented names of the same script and grammatical gender.
Initials and particles such as "van" may stand in between, and stay.

*Coreference:* an entity has one surrogate throughout the corpus, however its digits are spaced.
*Distinctness:* no two entities of a kind share a surrogate, and, given names aside, no surrogate
is a real entity of the corpus. Everything runs on built-in functions, and only texts that hold
personal data are shuffled.
"""

import hashlib
import hmac
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm import entities
from tillwork.llm.entities import GIVEN_NAME, ENTITY_TYPES, KeyedRandom, EntityType
from tillwork.llm.frames import collection_literal, might_contain, store
from tillwork.llm.lexicon import GIVEN_NAMES
from tillwork.operators.joins import null_safe_join, spread, union_all
from tillwork.sources.scratch import release

_MAX_ATTEMPTS = 48
_ENTITY_KEY = ["kind", "value"]


def replace_personal_data(
    docs: DataFrame, key: bytes, report: str | None = None
) -> DataFrame:
    """All rows with all their columns, and surrogates in place of the personal data in ``text``.

    The same key and corpus always give the same result. Whoever holds the key, or sees the query
    plans, can test guesses of the originals. Null texts, and texts without personal data, are
    unchanged; repeated rows stay repeated, and ids play no part. ``report`` names a column to add,
    or to replace, that lists the kind of each replacement in text order.
    """
    is_suspect = entities.may_contain_pii(F.col("text"))
    suspects = store(
        docs.filter(is_suspect).select(
            F.monotonically_increasing_id().alias("row"),
            F.struct("*").alias("doc"),
            entities.extract_personal_names(F.col("text")).alias("names"),
        )
    )
    pattern = entities.build_mention_pattern(F.col("names"))
    found = F.posexplode(F.regexp_extract_all("doc.text", pattern, 0)).alias(
        "place", "mention"
    )
    mentions = store(_normalize_mentions(suspects.select("row", found)))

    replaced = null_safe_join(
        mentions, assign_surrogates(mentions, key), _ENTITY_KEY, "left"
    )
    mention = F.col("mention")
    value = F.col("value")
    surrogate = F.col("surrogate")
    rendered = _dispatch_by_kind(lambda kind: kind.render(mention, value, surrogate))
    edit = F.struct(
        "place",
        F.when(surrogate.isNull(), mention).otherwise(rendered).alias("text"),
        F.when(surrogate.isNotNull(), F.col("kind")).alias("kind"),
    )
    edits = replaced.groupBy("row").agg(
        F.sort_array(F.collect_list(edit)).alias("edits")
    )

    between = F.split("doc.text", pattern)
    inserted = F.coalesce("edits.text", F.array())
    text = F.array_join(
        F.zip_with(between, inserted, lambda a, b: F.concat_ws("", a, b)), ""
    )
    rewritten = suspects.join(edits, "row", "left").select(
        F.col("doc").withField("text", text).alias("doc"),
        F.array_compact(F.coalesce("edits.kind", F.array())).alias("kinds"),
    )
    # A text's hash clears most other rows, so that they need not be searched a second time.
    others = docs.filter(
        ~might_contain(suspects.select("doc.text"), F.col("text")) | ~is_suspect
    )
    result = rewritten.union(
        others.select(F.struct("*"), F.array().cast("array<string>"))
    )
    if report:
        result = result.withColumn(
            "doc", F.col("doc").withField(report, F.col("kinds"))
        )
    return result.select("doc.*")


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """The ``surrogate`` of each distinct non-null ``kind`` and ``value``.

    Every entity proposes one. A proposal fails if it is a real value or already taken, and of
    equal proposals the lowest value wins. The losers propose again, in a roomier format once
    their own has proved too crowded.
    """
    real = store(mentions.select(_ENTITY_KEY).dropna().distinct())
    taken = [
        real.filter(F.col("kind") != GIVEN_NAME).selectExpr(
            "kind", "value AS surrogate"
        )
    ]
    waiting = real
    settled = []
    unsettled = real.count()
    for attempt in range(_MAX_ATTEMPTS):
        proposals = store(
            _generate_candidates(spread(waiting, *_ENTITY_KEY), key, attempt)
        )
        free = proposals.join(union_all(taken), ["kind", "surrogate"], "left_anti")
        settled.append(
            store(free.groupBy("kind", "surrogate").agg(F.min("value").alias("value")))
        )
        release(proposals)
        unsettled -= settled[-1].count()
        if not unsettled:
            release(real)
            return union_all(settled)
        taken.append(settled[-1].select("kind", "surrogate"))
        waiting = real.join(union_all(settled), _ENTITY_KEY, "left_anti")
    raise RuntimeError(
        f"{unsettled} entities found no free surrogate in {_MAX_ATTEMPTS} attempts"
    )


def _normalize_mentions(mentions: DataFrame) -> DataFrame:
    mention = F.col("mention")
    kinds = (
        F.when(mention.rlike(f"^(?:{kind.pattern})$"), name)
        for name, kind in ENTITY_TYPES.items()
    )
    typed = mentions.withColumn("kind", F.coalesce(*kinds))
    return typed.withColumn(
        "value", _dispatch_by_kind(lambda kind: kind.value(mention))
    )


def _generate_candidates(waiting: DataFrame, key: bytes, attempt: int) -> DataFrame:
    seeded = waiting.withColumn(
        "seed", _hmac(key, F.concat_ws(":", F.lit(attempt), *_ENTITY_KEY))
    )
    value = F.col("value")
    dice = KeyedRandom(F.col("seed"), attempt)
    exchanged = collection_literal(_build_name_mapping(key), "map<string, string>")[
        value
    ]
    surrogate = _dispatch_by_kind(
        lambda kind: kind.invent(value, dice) if kind.invent else exchanged
    )
    return seeded.select(*_ENTITY_KEY, surrogate.alias("surrogate"))


def _build_name_mapping(key: bytes) -> dict[str, str]:
    """Each given name's successor in a keyed circle of the names of its script and gender."""
    exchange = {}
    for names in GIVEN_NAMES.values():
        circle = sorted(
            map(str.lower, names), key=lambda n: hmac.digest(key, n.encode(), "sha256")
        )
        exchange.update(zip(circle, [*circle[1:], circle[0]]))
    return exchange


def _hmac(key: bytes, message: Column) -> Column:
    """HMAC-SHA-256 (RFC 2104)."""
    block = (key if len(key) <= 64 else hashlib.sha256(key).digest()).ljust(64, b"\0")
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = F.unhex(
            F.sha2(F.concat(F.lit(bytes(b ^ pad for b in block)), digest), 256)
        )
    return digest


def _dispatch_by_kind(expression: Callable[[EntityType], Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("kind") == name, expression(k))
            for name, k in ENTITY_TYPES.items()
        )
    )
