"""Text quality: held-out accuracy on made-up good and bad texts, word vectors, odd rows."""

import random

import numpy as np

from ledgerloom.llm.quality import SLOTS, fit_quality_model, score_quality, slots, word_vectors
from ledgerloom.llm.bytescan import text_slices
import pyarrow as pa

#: Words of made-up good and bad prose.
GOOD, BAD = "river stone walks slowly under bright morning cloud near the old mill".split(), "WIN!! $$$ click now now FREE xxx !!! casino ### best".split()


def test_words_used_alike_get_like_vectors(spark):
    rng = random.Random(1)
    texts = [f"{rng.choice('abcdefgh')} the {rng.choice(['cat', 'dog'])} runs {rng.choice('abcdefgh')} over {rng.choice(['red', 'blue'])} hills" for _ in range(2000)]
    vectors = word_vectors(spark.createDataFrame([(t,) for t in texts], "text string"))
    _, data, offsets = next(text_slices(pa.array(["cat dog red blue"])))
    cat, dog, red, blue = (v / np.linalg.norm(v) for v in vectors[slots(data, offsets)[1]])
    assert vectors.shape[0] == SLOTS and cat @ dog > 0.9 and red @ blue > 0.9 and cat @ red < 0.7


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(GOOD if i % 4 else BAD, k=rng.randrange(4, 60))), int(i % 4 > 0)) for i in range(800)]
    rows += [(900, None, 1), (901, "", None), (902, " ".join(BAD * 9000), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = fit_quality_model(docs, docs.filter("doc_id < 500").select("doc_id", "label"))
    found = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    tested = [r for r in rows if 500 <= r[0] < 900]
    assert sum((found[i] >= 0.5) == (y == 1) for i, _, y in tested) >= 0.97 * len(tested)
    assert all(0 <= s <= 1 for s in found.values()) and found[902] < 0.5
    untaught = fit_quality_model(docs.limit(0), docs.limit(0).select("doc_id", "label"))
    assert {r.score for r in score_quality(docs, untaught).collect()} == {0.5}
