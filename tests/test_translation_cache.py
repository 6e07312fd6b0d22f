"""The lasting translation cache: what each run sends, and what it remembers."""

from revlens.operators.translation import TranslationCache
from revlens.session import fresh_work_path


def test_runs_send_only_what_is_missing(spark):
    # Made-up texts; a backend that refuses those with an exclamation mark until it is told not to.
    texts = ["ሀ", "ሁ!", "ሂ", "ሁ!", "plain", None, "", "ሃ"]
    store = spark.createDataFrame([(t,) for t in texts], "content string")
    known = spark.createDataFrame([("ሀ", "one"), ("unused", "two")] * 2, "source_text string, translated_text string")
    path = fresh_work_path(spark, "tests", "cache")

    def backend(refused):
        def translate(batch):
            if any(refused in t for t in batch):
                raise ValueError("refused")
            return [t.lower() + "?" for t in batch]
        return lambda: translate

    cache = TranslationCache(spark, path, known)
    state = lambda: {r.source_text: (r.translated_text, r.calls) for r in TranslationCache(spark, path, known).table().collect()}
    assert state() == {"ሀ": ("one", 0), "unused": ("two", 0)}
    cache.update(store, backend("!"))
    first = {"ሀ": ("one", 0), "unused": ("two", 0), "ሂ": ("ሂ?", 1), "ሃ": ("ሃ?", 1)}
    assert state() == first | {"ሁ!": (None, 1)}
    TranslationCache(spark, path, known).update(store, backend("!"))
    assert state() == first | {"ሁ!": (None, 2)}
    cache.update(store, backend("nothing"))
    cache.update(store, backend("nothing"))
    assert state() == first | {"ሁ!": ("ሁ!?", 3)}
