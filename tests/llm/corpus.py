"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    doc row m kind value kept root bucket buckets cell size count key words template position names
    stratum good cutoffs n_words verdict score secrets piece n_tokens tokens repeat text_hash digest
""".split()


def prose(seed, num_words=60):
    """Generate random pseudo-words that are unlikely to overlap between seeds."""
    rng = random.Random(seed)
    syllables = [c + v for c in "bdfgklmnprstvz" for v in "aeiou"]
    stems = (
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )
    return " ".join(f"{stem}q" for stem in stems)


def documents(spark, texts, lang="en"):
    """Create a documents DataFrame from texts (IDs start at 0) or ``(doc_id, text)`` pairs."""
    pairs = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    rows = [
        (n, text, lang, "web", None if text is None else len(text)) for n, text in pairs
    ]
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def make_edge_case_documents(spark):
    """Create documents with nulls in every column, blank or huge texts, and duplicate rows/IDs."""
    rows = [
        (1, prose(1), "en", "web", 1),
        (1, prose(1), "en", "web", 1),
        (2, prose(2), None, None, None),
        (2, prose(22), "de", "web", 1),
        (3, None, "en", "web", None),
        (4, "", "en", "web", 0),
        (5, " \n\t ", "en", "web", 4),
        (6, prose(6, 150_000), "en", "web", 1),
        (7, "ünï 漢字 🙂 \0 İ " + prose(7), "fr", "web", 1),
        (None, prose(8), "en", "web", 1),
        (None, None, None, None, None),
    ]
    extra_columns = {
        name: F.lit(f"my {name}") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
    }
    return make_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(extra_columns)


def collect_by_doc_id(df, column=None):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row[column] if column else row for row in rows}
