"""Builders of small document tables for the tests; all texts are made up."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None):
    """Documents with ids from 0, or of (doc_id, text) pairs."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    sources = sources or ["web"] * len(rows)
    return spark.createDataFrame(
        [(i, t, "en", s, None if t is None else len(t)) for (i, t), s in zip(rows, sources)], DOCUMENTS
    )


def words(start, count):
    """A line of ``count`` distinct words, other than those of any other start."""
    return " ".join(f"w{start}x{k}" for k in range(count))
