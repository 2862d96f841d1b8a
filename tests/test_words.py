"""Word counts over the text line feed."""

from collections import Counter

import model
from helpers import assert_same
from sensorlake.plans import text_queries as q


def _words(folder):
    return [(r["received"], w) for r in model.load(folder, "socket_lines") for w in r["value"].split(" ")]


def test_word_count_splits_on_single_spaces(spark, folder):
    counts = Counter(w for _, w in _words(folder))
    assert_same(q.word_count(spark, folder), [{"word": w, "count": n} for w, n in counts.items()])


def test_top_words(spark, folder):
    counts = Counter(w for _, w in _words(folder))
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    expected = [{"rank": i + 1, "word": w, "estimate": n} for i, (w, n) in enumerate(ordered)]
    assert_same(q.approx_word_frequencies(spark, folder), expected)


def test_word_count_per_second(spark, folder):
    counts = Counter((model.floor_seconds(t, 1), w) for t, w in _words(folder))
    expected = [{"batch_start": b, "word": w, "count": n} for (b, w), n in counts.items()]
    assert_same(q.word_count_per_second(spark, folder), expected)
