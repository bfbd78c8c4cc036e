"""Small tables for the corpus tests."""

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts, extra=None):
    """Documents with ids in order; a (id, text) pair sets the id itself."""
    rows = []
    for i, text in enumerate(texts):
        doc_id, text = text if isinstance(text, tuple) else (i, text)
        rows.append((doc_id, text, "en", "web", None if text is None else len(text)))
    return spark.createDataFrame(rows, DOCUMENTS)
